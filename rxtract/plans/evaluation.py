"""End-to-end evaluation jobs that score model predictions and log experiment runs for comparison."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from rxtract.environment import write_examples_if_missing
from rxtract.functions.cleaning import literal_list, strict_list
from rxtract.models import lexicon
from rxtract.models.capitals import capitalised_tokens
from rxtract.names import (
    BASELINE_ENDPOINT,
    BASELINE_RUN,
    COMPARISON_EXPERIMENT,
    EVAL_SPLIT,
    EXAMPLE_TABLES,
    STANDARD_PROMPT,
    STORED_PREDICTION_COL,
    TRAIN_SPLIT,
    GROUND_TRUTH_COL,
    TUNED_ENDPOINT,
)
from rxtract.operators.predictions import with_latest_reply
from rxtract.operators.scoring import with_scores
from rxtract.session import map_concurrently
from rxtract.sources.dataset import Dataset
from rxtract.sources.workspace import Workspace
from rxtract.tracking.comparisons import log_against_stored_baseline
from rxtract.tracking.registry import ModelRegistry
from rxtract.tracking.releases import LEXICON_MODEL, LexiconReleases
from rxtract.tracking.runs import METRIC, PARAM, TEXT
from rxtract.tracking.tracker import (
    EVALUATION_LOG_KEYS,
    LogEntry,
    Tracker,
    evaluation,
    build_param_entries,
    texts,
)

PROMPT_FILE = "system_prompt.txt"
BASELINE_PREDICTIONS = "baseline_predictions"
TUNED_REPLIES = "tuned_replies"


def baseline_evaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    endpoint: str = BASELINE_ENDPOINT,
    prompt: str = STANDARD_PROMPT,
    experiment: str = COMPARISON_EXPERIMENT,
) -> DataFrame:
    """Evaluate the prompt-only model from its logged replies and record it as the baseline.

    The latest replies are parsed strictly and saved with the evaluation examples; unanswered
    examples score 0. The experiment is then reset, and a single ``baseline`` run is logged with the
    model, prompt and scores. Returns that run as read back from the tracker.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    replies = with_latest_reply(
        dataset.eval_examples, "example_id", dataset.replies, endpoint, prompt
    )
    predictions = replies.withColumn(STORED_PREDICTION_COL, strict_list("reply")).drop(
        "reply"
    )
    workspace.overwrite(BASELINE_PREDICTIONS, predictions)
    scored = with_scores(workspace.read(BASELINE_PREDICTIONS), STORED_PREDICTION_COL)
    metric_entries = evaluation(scored, answered_count=count_if("answered"))

    endpoint_config = dataset.endpoint(endpoint)
    model_name = endpoint_config.model_name if endpoint_config else None
    tracker = Tracker(workspace)
    tracker.import_runs(dataset.table("experiment_runs"))
    tracker.reset_experiment(experiment)
    run_id = tracker.start_run(experiment, BASELINE_RUN, model_name)
    config_entries = [
        *build_param_entries(model=model_name),
        *texts({PROMPT_FILE: dataset.prompt(prompt)}),
    ]
    tracker.log({run_id: config_entries + metric_entries})

    run = tracker.search(
        experiment,
        model=(PARAM, "model"),
        prompt_text=(TEXT, PROMPT_FILE),
        answered_count=(METRIC, "answered_count"),
        **EVALUATION_LOG_KEYS,
    )
    count_cols = [
        col(name).cast("bigint") for name in ("example_count", "answered_count")
    ]
    return run.select(
        "run_name",
        "model",
        "prompt_text",
        *count_cols,
        "macro_precision",
        "macro_recall",
    )


def tuned_evaluation(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    endpoint: str = TUNED_ENDPOINT,
    prompt: str = STANDARD_PROMPT,
    experiment: str = COMPARISON_EXPERIMENT,
    run: str = "finetuned",
    resume: bool = False,
) -> DataFrame:
    """Evaluate the tuned model against the stored baseline on the same rows.

    The tuned model's raw replies are joined to the stored results and saved, and both models are
    scored from that table. With ``resume``, an existing table from an interrupted run is reused.
    Scores are logged to the ``stored_baseline`` and ``run`` runs, replacing earlier ones, and the
    comparison is built from the logged values. No other run is modified.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    if not (resume and workspace.exists(TUNED_REPLIES)):
        replies = with_latest_reply(
            dataset.stored_results, "result_id", dataset.replies, endpoint, prompt
        )
        workspace.overwrite(TUNED_REPLIES, replies)

    return log_against_stored_baseline(
        Tracker(workspace),
        experiment,
        run,
        workspace.read(TUNED_REPLIES),
        literal_list("reply"),
    ).drop("model_version")


def train_register_evaluate(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    experiment: str = "/shared/lexicon-comparison",
) -> DataFrame:
    """Load the examples, fit and register a lexicon, and compare it with the capitalisation rule.

    Each stage writes a table or log entry and is skipped if that output exists, so rerunning the
    job resumes an interrupted pipeline without registering duplicate versions. A new or reset
    experiment trains the next model version.
    """
    workspace = Workspace(spark, namespace)
    tracker = Tracker(workspace)
    releases = LexiconReleases(workspace)
    write_examples_if_missing(Dataset(spark, data_dir), workspace)
    train_df, eval_df = (
        workspace.read(EXAMPLE_TABLES[split]) for split in (TRAIN_SPLIT, EVAL_SPLIT)
    )

    baseline_run_id, lexicon_run_id = tracker.open_runs(
        experiment, BASELINE_RUN, "lexicon"
    )
    releases.fit(LEXICON_MODEL, lexicon_run_id, train_df)

    latest_model = releases.load(LEXICON_MODEL, releases.latest(LEXICON_MODEL))
    predictions = {
        baseline_run_id: eval_df.select(
            "example_id", capitalised_tokens("sentence").alias("predicted")
        ),
        lexicon_run_id: lexicon.predict(
            eval_df.drop(GROUND_TRUTH_COL), latest_model, ["example_id"]
        ),
    }

    def predict_and_score(run_id: int) -> list[LogEntry]:
        workspace.create_if_missing(f"predictions_{run_id}", predictions[run_id])
        predictions_with_truth = workspace.read(f"predictions_{run_id}").join(
            eval_df, "example_id"
        )
        return evaluation(with_scores(predictions_with_truth, "predicted"))

    if not all(tracker.has_logged(run_id, "recall") for run_id in predictions):
        metric_entries = map_concurrently(spark, predict_and_score, predictions)
        tracker.log(dict(zip(predictions, metric_entries, strict=True)))

    runs = tracker.search(experiment, **EVALUATION_LOG_KEYS).filter(
        col("run_id").isin(*predictions)
    )
    return runs.join(ModelRegistry(workspace).versions, "run_id", "left").select(
        "run_name",
        col("model_version").cast("int"),
        col("example_count").cast("bigint"),
        "macro_precision",
        "macro_recall",
    )
