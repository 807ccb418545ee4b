"""Logistic regression on hashed text features, shared by the trainable models.

Feature hashing keeps the model size fixed regardless of vocabulary size.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit, regexp_replace, right

from rxtract.sources.local import create_local_df
from rxtract.sources.storage import Scratch

_TRAINING_SCHEMA = "terms array<string>, label boolean, count bigint"


def named_features(**features: Column) -> Column:
    """Build an array of ``name=value`` strings. A null value is encoded as just the name."""
    return array(
        *[
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in features.items()
        ]
    )


def suffix_features(word: Column | str) -> dict[str, Column]:
    """Return suffixes of 2-6 characters. Drug names, even unseen ones, end in their class stem."""
    return {f"ending{length}": right(word, lit(length)) for length in range(2, 7)}


def word_shape(word: Column | str) -> Column:
    """Collapse runs of uppercase, lowercase and digit characters to ``A``, ``a`` and ``0``."""
    for pattern, replacement in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\d+", "0")):
        word = regexp_replace(word, pattern, replacement)
    return word


@dataclass(frozen=True)
class Classifier:
    """A fitted binary classifier over :func:`named_features`."""

    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        num_features: int = 2**16,
        max_iter: int = 12,
        reg_param: float = 1e-4,
    ) -> "Classifier":
        """Fit on ``terms array<string>`` and a boolean ``label``, weighting rows by ``count``."""
        spark = examples.sparkSession
        # One featureless example per class keeps the fit well-defined when a class is missing.
        prior = create_local_df(
            spark, [([], False, 1), ([], True, 1)], _TRAINING_SCHEMA
        )
        vectors = _hash_features(
            examples.select(*prior.columns).unionByName(prior.coalesce(1)), num_features
        )
        estimator = LogisticRegression(
            weightCol="count",
            maxIter=max_iter,
            regParam=reg_param,
            standardization=False,
        )
        with Scratch(spark) as scratch:
            training = vectors.select("features", col("label").cast("double"), "count")
            return cls(estimator.fit(scratch.save(training)))

    @classmethod
    def load(cls, model_dir: str) -> "Classifier":
        """Load a classifier written by :meth:`save`."""
        return cls(LogisticRegressionModel.load(model_dir))

    def save(self, model_dir: str) -> None:
        """Save the classifier to a new directory."""
        self.model.save(model_dir)

    def with_probability(self, df: DataFrame, terms: Column) -> DataFrame:
        """Add the ``probability`` of the positive class.

        It is rounded because its last digits depend on the order in which training tasks finished.
        """
        vectors = _hash_features(df.withColumn("terms", terms), self.model.numFeatures)
        positive_prob = F.round(vector_to_array(col("probability"))[1], 6)
        return self.model.transform(vectors).select(
            *df.columns, positive_prob.alias("probability")
        )


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features
    ).transform(df)
