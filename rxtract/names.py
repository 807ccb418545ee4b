"""Column names, table names and constants shared across the library."""

GROUND_TRUTH_COL = "human_annotated_entities"
STORED_PREDICTION_COL = "baseline_predictions_cleaned"
TUNED_PREDICTION_COL = "finetuned_predictions_cleaned"

TRAIN_SPLIT = "train"
EVAL_SPLIT = "test"
SPLITS = (TRAIN_SPLIT, EVAL_SPLIT)

EXAMPLE_TABLES = {TRAIN_SPLIT: "train_data", EVAL_SPLIT: "eval_data"}
INGESTED_TABLES = {split: f"ingested_{split}" for split in SPLITS}
CHAT_TABLES = {TRAIN_SPLIT: "chat_train", EVAL_SPLIT: "chat_eval"}
STREAMING_CHAT_TABLES = {
    split: f"{table}_arrivals" for split, table in CHAT_TABLES.items()
}
RESULTS_TABLE = "baseline_eval_results"

STANDARD_PROMPT = "standard"
BASELINE_KIND = "baseline"
BASELINE_ENDPOINT = "baseline_small"
TUNED_ENDPOINT = "tuned_small"
STATUS_OK = 200
STATUS_THROTTLED = 429

# Default cutoff at which the merge jobs split a log into historical and recent rows.
SECOND_LOAD_START = "2025-03-17T00:00:00Z"

COMPARISON_EXPERIMENT = "/shared/baseline-comparison"
BASELINE_RUN = "baseline"
ACTIVE = "active"
DELETED = "deleted"
