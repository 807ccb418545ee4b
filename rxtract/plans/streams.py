"""Streaming jobs that process all available data in an input table and then stop.

When rerun in the same namespace, each job resumes from its checkpoint and processes new files.
To run one continuously, start its job from :mod:`rxtract.streaming` with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from rxtract.models import lexicon
from rxtract.names import STANDARD_PROMPT, STORED_PREDICTION_COL
from rxtract.sources.dataset import Dataset
from rxtract.sources.partitioned import NUM_PARTITIONS
from rxtract.sources.workspace import Workspace
from rxtract.streaming import extraction, quality, training
from rxtract.streaming.running import estimate_backlog, read_input_stream
from rxtract.streaming.sinks import BATCH_ID_COL

STREAM_LEXICON = "stream_lexicon"


def stream_clean_replies(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Clean replies as they arrive and append each one to a table exactly once."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    stream_df = read_input_stream(dataset, "model_replies", workspace)
    backlog = estimate_backlog(
        dataset, "model_replies", workspace, extraction.CLEANED_REPLIES_TABLE
    )
    extraction.clean_replies(workspace, stream_df, dataset.endpoints, backlog).drain()
    return workspace.read(extraction.CLEANED_REPLIES_TABLE).drop(BATCH_ID_COL)


def stream_extract_entities(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Extract drug names from the sentence feed and write each sentence's entities exactly once.

    The lexicon is saved before the stream first starts and is reused by every later run.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    workspace.create_if_missing(STREAM_LEXICON, lexicon.fit(dataset.train_examples))
    stream_df = read_input_stream(dataset, "incoming_sentences", workspace)
    backlog = estimate_backlog(
        dataset, "incoming_sentences", workspace, extraction.EXTRACTED_NAMES_TABLE
    )
    extraction.extract_names(
        workspace, stream_df, workspace.read(STREAM_LEXICON), backlog
    ).drain()
    return workspace.read(extraction.EXTRACTED_NAMES_TABLE).drop(BATCH_ID_COL)


def stream_chat_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    prompt: str = STANDARD_PROMPT,
) -> DataFrame:
    """Append incoming annotation lines to each split's chat table and quarantine invalid lines."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    stream_df = read_input_stream(dataset, "annotation_lines", workspace)
    extraction.append_to_chat_tables(
        workspace, stream_df, dataset.prompt(prompt)
    ).drain()
    return workspace.read_all(extraction.STREAMING_CHAT_TABLES.values()).drop(
        "table_name", BATCH_ID_COL
    )


def stream_macro_metrics(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Incrementally update the baseline's macro precision and recall as its results arrive."""
    workspace = Workspace(spark, namespace)
    stream_df = read_input_stream(
        Dataset(spark, data_dir), "stored_baseline", workspace
    )
    quality.running_scores(workspace, stream_df, STORED_PREDICTION_COL).drain()
    return workspace.read(quality.RUNNING_SCORES)


def stream_model_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    partitions: int = NUM_PARTITIONS,
) -> DataFrame:
    """Maintain a running score per model, using only the latest reply for each example."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    stream_df = read_input_stream(dataset, "model_replies", workspace)
    scores = quality.ModelScores(workspace, partitions)
    scores.job(stream_df, dataset.endpoints, dataset.eval_examples).drain()
    return scores.read()


def stream_daily_quality(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Monitor each model's daily failures, unusable replies and scores, including late data."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    stream_df = read_input_stream(dataset, "model_replies", workspace)
    daily_quality = quality.DailyQuality(workspace)
    daily_quality.job(stream_df, dataset.endpoints, dataset.eval_examples).drain()
    return daily_quality.read()


def stream_run_status(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Update every run's status from the training event stream instead of polling each run."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    stream_df = read_input_stream(dataset, "run_events", workspace)
    statuses = training.RunStatuses(workspace)
    statuses.job(stream_df).drain()
    return statuses.read()


def stream_training_progress(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Track each training run's latest and best epoch as its losses arrive."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    stream_df = read_input_stream(dataset, "run_logs", workspace)
    progress = training.TrainingProgress(workspace)
    progress.job(stream_df).drain()
    return progress.read()
