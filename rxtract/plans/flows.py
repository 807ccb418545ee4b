"""Multi-stage pipelines in which each job reads the tables written by the previous one."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from rxtract.environment import (
    export_chat_tables,
    write_examples_if_missing,
    write_chat_tables,
)
from rxtract.functions.cleaning import literal_list
from rxtract.functions.metrics import to_non_null_entity_set
from rxtract.inference.batch import TextModel, run_inference
from rxtract.models import lexicon
from rxtract.names import (
    EXAMPLE_TABLES,
    INGESTED_TABLES,
    RESULTS_TABLE,
    STANDARD_PROMPT,
    TRAIN_SPLIT,
)
from rxtract.plans.baseline_results import import_baseline_csv
from rxtract.plans.loading import ingest_annotation_files, load_annotated_splits
from rxtract.plans.streams import stream_chat_rows
from rxtract.sources.dataset import Dataset
from rxtract.sources.workspace import Workspace, table_name
from rxtract.tracking.comparisons import log_against_stored_baseline
from rxtract.tracking.releases import LEXICON_MODEL, LexiconReleases
from rxtract.tracking.tracker import Tracker


def annotations_to_training_files(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    prompt: str = STANDARD_PROMPT,
    train_tables: tuple[str, ...] = ("train_data",),
    eval_tables: tuple[str, ...] = ("eval_data",),
) -> DataFrame:
    """Export batch-loaded and streamed annotations to a training service's input directories.

    Loads the splits, converts the given tables (which may include ingested ones) to chat format
    and exports them. Then streams the available annotation lines into the chat tables and exports
    everything again. Returns the full contents of both export directories.
    """
    workspace = Workspace(spark, namespace)
    load_annotated_splits(spark, data_dir, namespace=workspace.namespace)
    train_df = workspace.read_all(train_tables)
    eval_df = workspace.read_all(eval_tables)
    write_chat_tables(
        workspace, train_df, eval_df, Dataset(spark, data_dir).prompt(prompt)
    )
    export_chat_tables(workspace)
    stream_chat_rows(spark, data_dir, namespace=workspace.namespace, prompt=prompt)
    return export_chat_tables(workspace)


def evaluate_on_imported_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    model_name: str = LEXICON_MODEL,
    model: TextModel | None = None,
    prompt: str = STANDARD_PROMPT,
    experiment: str = "/shared/imported-baseline",
    run: str | None = None,
) -> DataFrame:
    """Run inference on every imported baseline sentence and compare the model with the baseline.

    Uses the text ``model`` if given, otherwise the latest registered lexicon version, fitting one
    if none exists. The baseline results are imported if needed. Raw replies are saved alongside
    the baseline columns once per import, run and version, then cleaned, scored and logged to
    ``run``. Use a separate ``run`` for each text model.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    columns = (
        workspace.read(RESULTS_TABLE).columns if workspace.exists(RESULTS_TABLE) else []
    )
    if "file_id" not in columns:
        import_baseline_csv(spark, data_dir, namespace=workspace.namespace)
    baseline_table = f"numbered_results_{workspace.version_of(RESULTS_TABLE)}"
    imported_df = workspace.read(RESULTS_TABLE).withColumn(
        "row_id", monotonically_increasing_id()
    )
    workspace.create_if_missing(baseline_table, imported_df)

    baseline_df = workspace.read(baseline_table)
    releases = LexiconReleases(workspace)
    run = run or ("text_model" if model else "lexicon")
    (run_id,) = Tracker(workspace).open_runs(experiment, run)
    if model:
        version = None
        output_table = table_name(baseline_table, str(run_id), prompt)
        run_inference(
            workspace,
            f"{output_table}_calls",
            baseline_df,
            "row_id",
            model,
            dataset.prompt(prompt),
        )
        replies_df = workspace.read(f"{output_table}_calls")
    else:
        version = releases.latest(model_name)
        version = version or releases.fit(model_name, run_id, dataset.train_examples)
        output_table = table_name(baseline_table, model_name, str(version))
        replies_df = lexicon.replies(
            baseline_df, releases.load(model_name, version), "row_id"
        )
    workspace.create_if_missing(
        output_table, baseline_df.join(replies_df.select("row_id", "reply"), "row_id")
    )
    return log_against_stored_baseline(
        Tracker(workspace),
        experiment,
        run,
        workspace.read(output_table),
        literal_list("reply"),
        version,
    )


def retrain_and_release(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    model_name: str = LEXICON_MODEL,
    endpoint: str = "lexicon_endpoint",
    force_update: bool = False,
    then_force: bool = True,
    experiment: str = "/shared/releases",
) -> DataFrame:
    """Refit the lexicon with ingested annotations, release it and diff the extracted entities.

    An initial version is fitted on the loaded training split and deployed. After ingestion, the
    next version is registered and the endpoint is deployed twice: with ``force_update``, then with
    ``then_force``. An existing endpoint is updated only when forced. After each deployment, the
    served version extracts entities from the full feed. A restart skips completed steps; a new or
    reset experiment creates a new release.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    releases = LexiconReleases(workspace)
    train_table = EXAMPLE_TABLES[TRAIN_SPLIT]
    fit_run_id, refit_run_id = Tracker(workspace).open_runs(
        experiment, model_name, f"{model_name} refit"
    )
    write_examples_if_missing(dataset, workspace)
    if releases.latest(model_name) is None:
        releases.fit(model_name, fit_run_id, workspace.read(train_table))
    releases.deploy(endpoint, model_name)
    ingest_annotation_files(spark, data_dir, namespace=workspace.namespace)
    releases.fit(
        model_name,
        refit_run_id,
        workspace.read_all([train_table, INGESTED_TABLES[TRAIN_SPLIT]]),
    )
    feed_df = (
        dataset.table("incoming_sentences").select("sentence_id", "sentence").distinct()
    )

    def deploy_and_extract(step: str, force: bool) -> DataFrame:
        table = table_name("extraction", endpoint, str(refit_run_id), step, str(force))
        if not workspace.exists(table):
            releases.deploy(endpoint, model_name, force)
            _, name, version = releases.served(endpoint)
            predictions_df = lexicon.predict(
                feed_df, releases.load(name, version), ["sentence_id"]
            )
            workspace.overwrite(
                table, predictions_df.withColumn("model_version", lit(version))
            )
        return workspace.read(table).alias(step)

    def subtract_entities(left_alias: str, right_alias: str) -> Column:
        entity_sets = [
            to_non_null_entity_set(f"{step}.predicted")
            for step in (left_alias, right_alias)
        ]
        return sort_array(array_except(*entity_sets))

    old_df = deploy_and_extract("old", force_update)
    new_df = deploy_and_extract("new", then_force)
    return old_df.join(new_df, "sentence_id").select(
        "sentence_id",
        col("old.model_version").alias("old_version"),
        col("new.model_version").alias("new_version"),
        "new.predicted",
        subtract_entities("new", "old").alias("gained_entities"),
        subtract_entities("old", "new").alias("lost_entities"),
    )
