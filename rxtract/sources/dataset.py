"""Input tables of an extraction project, read with explicit schemas."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from rxtract.names import EVAL_SPLIT, STANDARD_PROMPT, TRAIN_SPLIT, GROUND_TRUTH_COL

_log = logging.getLogger(__name__)

SCHEMAS = {
    "annotated_sentences": """
        example_id bigint, split string, sentence string,
        spans array<struct<span_id: int, text: string, char_start: int, char_end: int>>""",
    "annotation_lines": "line_id bigint, split string, json_line string",
    "incoming_sentences": """
        sentence_id bigint, article_id bigint, published_at timestamp, received_at timestamp,
        sentence string""",
    "model_replies": """
        reply_id bigint, example_id bigint, endpoint_name string, prompt_name string,
        requested_at timestamp, logged_at timestamp, status_code int, latency_ms int,
        input_tokens int, output_tokens int, reply string""",
    "stored_baseline": """
        result_id bigint, example_id bigint, sentence string,
        human_annotated_entities array<string>, baseline_predictions_cleaned array<string>""",
    "baseline_exports": "file_id bigint, file_name string, file_text string",
    "experiment_runs": """
        run_id bigint, experiment string, run_name string, base_model string, model_schema string,
        started_at timestamp, lifecycle string""",
    "run_logs": """
        log_id bigint, run_id bigint, logged_at timestamp, log_kind string, log_key string,
        step int, value_num double, value_text string""",
    "run_events": """
        event_id bigint, run_id bigint, event_time timestamp, received_at timestamp,
        event_type string, detail string""",
    "model_versions": """
        model_name string, model_version string, run_id bigint, created_at timestamp""",
    "serving_endpoints": """
        endpoint_name string, model_kind string, model_name string, served_version int,
        max_tokens_per_s int, scale_to_zero boolean""",
    "system_prompts": "prompt_name string, prompt_text string",
}


@dataclass(frozen=True)
class Dataset:
    """A folder of input tables, each stored as a ``<name>.parquet`` file or subfolder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table using its schema from :data:`SCHEMAS`."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def examples(self, split: str | None = None) -> DataFrame:
        """Return ``example_id``, ``sentence`` and span texts in stored order.

        All splits are included unless ``split`` is given.
        """
        annotated_df = self.table("annotated_sentences")
        if split is not None:
            annotated_df = annotated_df.filter(col("split") == split)
        return annotated_df.select(
            "example_id", "sentence", col("spans.text").alias(GROUND_TRUTH_COL)
        )

    @property
    def train_examples(self) -> DataFrame:
        """The examples in the training split."""
        return self.examples(TRAIN_SPLIT)

    @property
    def eval_examples(self) -> DataFrame:
        """The examples in the evaluation split."""
        return self.examples(EVAL_SPLIT)

    @property
    def replies(self) -> DataFrame:
        """The endpoints' request log."""
        return self.table("model_replies")

    @property
    def endpoints(self) -> DataFrame:
        """The model serving endpoints."""
        return self.table("serving_endpoints")

    @property
    def stored_results(self) -> DataFrame:
        """The cleaned baseline predictions from a previous run, with their ground truth."""
        return self.table("stored_baseline")

    def prompt(self, name: str = STANDARD_PROMPT) -> str | None:
        """Return a prompt's text, or log a warning and return None if it is not found."""
        row = self._setting("system_prompts", "prompt_name", name)
        return row.prompt_text if row else None

    def endpoint(self, name: str) -> Row | None:
        """Return an endpoint's settings, or log a warning and return None if it is not found."""
        return self._setting("serving_endpoints", "endpoint_name", name)

    def _setting(self, table_name: str, key_col: str, name: str) -> Row | None:
        row = self.table(table_name).filter(col(key_col) == name).first()
        if row is None:
            _log.warning("%s does not list %r", table_name, name)
        return row
