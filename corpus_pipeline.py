"""Corpus preprocessing pipeline, from raw documents to token ids.

Each stage takes the session, the previous stage's output, and the directory containing the labels
and the benchmark. All stages but the last preserve their input columns. Null and blank texts are
never flagged as toxic, duplicate or contaminated; they pass through and produce no tokens. Rows
with the same id and text are deduplicated in the second stage. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from rxtract.llm.bpe import BytePairCodec
from rxtract.llm.corpus import Corpus
from rxtract.llm.decontamination import drop_contaminated
from rxtract.llm.jaccard_join import drop_near_duplicates
from rxtract.llm.suffix_dedup import deduplicate_text
from rxtract.llm.toxicity import drop_toxic, fit_toxicity_model
from rxtract.sources.storage import Scratch, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled corpus documents and drop the documents it flags."""
    corpus = Corpus(spark, sf_dir)
    return drop_toxic(
        docs, fit_toxicity_model(corpus.documents, corpus.labels("toxic"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 100-byte passage, and drop documents this empties."""
    deduplicated_df = deduplicate_text(docs)
    if "n_chars" not in deduplicated_df.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).table("benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, its token ``ids``, ``n_tokens``, and the text ``decoded`` from the ids."""
    codec = BytePairCodec()
    encoded_df = docs.select("doc_id", codec.encode("text").alias("ids"))
    return encoded_df.withColumns(
        {"n_tokens": size("ids").cast("long"), "decoded": codec.decode("ids")}
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor
    recomputes at most part of one stage. Intermediate results are deleted at the end.
    """
    docs = Corpus(spark, sf_dir).documents
    *filter_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
