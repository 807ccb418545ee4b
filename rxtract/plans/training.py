"""Jobs that fit, tune and apply the models trained in Spark."""

from pyspark.sql import DataFrame, SparkSession

from rxtract.models import lexicon, prediction_filter, suffix_tagger
from rxtract.models.classifier import Classifier
from rxtract.models.entity_tagger import EntityTagger
from rxtract.names import COMPARISON_EXPERIMENT
from rxtract.operators.predictions import get_latest_replies, filter_untuned_models
from rxtract.operators.scoring import with_scores
from rxtract.session import consume_in_background
from rxtract.sources.dataset import Dataset
from rxtract.sources.storage import Scratch, materialize
from rxtract.sources.workspace import Workspace
from rxtract.tracking.tracker import (
    Tracker,
    evaluation,
    build_metric_entries,
    build_param_entries,
)

LEXICON = "lexicon"


def fit_lexicon(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    min_count: int = lexicon.MIN_COUNT,
    min_rate: float = lexicon.MIN_RATE,
) -> DataFrame:
    """Fit the frequency-based lexicon on the training split and save it as the ``lexicon`` table.

    Keeps tokens with at least ``min_count`` occurrences and a label rate of at least ``min_rate``.
    """
    workspace = Workspace(spark, namespace)
    train_df = Dataset(spark, data_dir).train_examples
    workspace.overwrite(LEXICON, lexicon.fit(train_df, min_count, min_rate))
    return workspace.read(LEXICON)


def lexicon_inference(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Apply the saved lexicon to the evaluation split and format its output as tuned-model replies.

    The lexicon is fitted first if the namespace has none.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    workspace.create_if_missing(LEXICON, lexicon.fit(dataset.train_examples))
    replies_df = lexicon.replies(
        dataset.eval_examples, workspace.read(LEXICON), "example_id"
    )
    workspace.overwrite("lexicon_predictions", replies_df)
    return workspace.read("lexicon_predictions")


def drug_mention_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract drug names from the full unlabelled feed and index where and when each one occurs."""
    dataset = Dataset(spark, data_dir)
    lexicon_df = materialize(lexicon.fit(dataset.train_examples))
    return lexicon.build_mention_index(dataset.table("incoming_sentences"), lexicon_df)


def lexicon_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    min_counts: tuple[int, ...] = (1, 3, 10, 30),
    min_percents: tuple[int, ...] = (25, 50, 75, 95),
) -> DataFrame:
    """Run a grid search over the lexicon's two thresholds on the evaluation split."""
    dataset = Dataset(spark, data_dir)
    train_df = dataset.train_examples
    eval_df = dataset.eval_examples
    return lexicon.sweep_thresholds(train_df, eval_df, min_counts, min_percents)


def lexicon_cross_validation(
    spark: SparkSession, data_dir: str, *, folds: int = 5
) -> DataFrame:
    """Cross-validate the lexicon on the training split to estimate its scores and variability."""
    return lexicon.cross_validate(Dataset(spark, data_dir).train_examples, folds)


def train_tagger_epochs(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    experiment: str = COMPARISON_EXPERIMENT,
    epochs: int = 20,
) -> DataFrame:
    """Train the suffix tagger, log both losses after each epoch and save the final weights."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    tracker = Tracker(workspace)
    run_id = tracker.start_run(experiment, "suffix_tagger")

    def on_epoch_end(epoch: suffix_tagger.Epoch) -> None:
        tracker.log({run_id: build_metric_entries(epoch.number, **epoch.losses())})
        if epoch.number == epochs:
            workspace.overwrite("suffix_tagger_weights", epoch.weights())

    with Scratch(spark) as scratch:
        epoch_results = suffix_tagger.train(
            dataset.train_examples, dataset.eval_examples, epochs, scratch
        )
        consume_in_background(spark, on_epoch_end, epoch_results)
    return tracker.loss_curves(run_id)


def learned_entity_tagger(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    experiment: str = COMPARISON_EXPERIMENT,
) -> DataFrame:
    """Train a tagger that can detect unseen entities and apply it to the evaluation split.

    The model is saved and reloaded before inference. Its path and scores are logged to a new run.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, namespace)
    model_dir = workspace.new_folder("entity_tagger")
    EntityTagger.fit(dataset.train_examples).save(model_dir)
    tagged_df = EntityTagger.load(spark, model_dir).predict(
        dataset.eval_examples, "example_id"
    )
    workspace.overwrite("entity_tagger_predictions", tagged_df)

    predictions_df = workspace.read("entity_tagger_predictions")
    tracker = Tracker(workspace)
    scored_df = with_scores(
        predictions_df.join(dataset.eval_examples, "example_id"), "predicted"
    )
    run_id = tracker.start_run(experiment, "entity_tagger")
    tracker.log(
        {run_id: [*build_param_entries(model=model_dir), *evaluation(scored_df)]}
    )
    return predictions_df


def learned_prediction_filter(
    spark: SparkSession, data_dir: str, *, namespace: str | None = None
) -> DataFrame:
    """Train a classifier to filter untuned models' entities and score the evaluation candidates."""
    dataset = Dataset(spark, data_dir)
    model_dir = Workspace(spark, namespace).new_folder("prediction_filter")
    latest_replies_df = materialize(
        get_latest_replies(filter_untuned_models(dataset.replies, dataset.endpoints))
    )
    prediction_filter.fit(latest_replies_df, dataset.train_examples).save(model_dir)
    return prediction_filter.score_candidate_entities(
        latest_replies_df, dataset.eval_examples, Classifier.load(model_dir)
    )
