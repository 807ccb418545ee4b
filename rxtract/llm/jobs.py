"""Jobs that run each corpus operator on a full table and report one row per input row.

Reports contain counts and hashes instead of texts and token ids, so runs are cheap to compare. The
classifiers exclude one fold of labels from training and flag its rows ``held_out`` for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from rxtract.llm import toxicity
from rxtract.llm.bpe import BytePairCodec
from rxtract.llm.corpus import Corpus
from rxtract.llm.decontamination import find_benchmark_matches
from rxtract.llm.jaccard_join import jaccard_join
from rxtract.llm.language_id import fit_language_profiles
from rxtract.llm.page_labels import label_pages
from rxtract.llm.quality_classifier import fit_quality_model
from rxtract.llm.quality_rules import (
    apply_rules,
    learn_rules,
    compute_document_statistics,
)
from rxtract.llm.suffix_dedup import remove_duplicate_substrings
from rxtract.llm.support.columns import fold
from rxtract.llm.token_files import read_token_files, write_token_files
from rxtract.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_template_tree,
    classify_urls,
)
from rxtract.sources.storage import ManagedFolder, get_shared_folder

QUALITY_THRESHOLD = 0.3
END_ID = 1
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 75%."""
    joined = jaccard_join(Corpus(spark, data_dir).documents)
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash the token ids and the decoded text."""
    codec = BytePairCodec(tokenizer)
    encoded = Corpus(spark, data_dir).documents.select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, passage_words: int = 0
) -> DataFrame:
    """List the benchmark items that each document contains, allowing an edit rate of up to 10%.

    With ``passage_words``, a matching passage of that many words counts as a match for its item.
    """
    corpus = Corpus(spark, data_dir)
    matches = find_benchmark_matches(
        "text", corpus.table("benchmark"), passage_words=passage_words
    )
    return corpus.documents.select("doc_id", matches.alias("matches")).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        col("matches.item_id").alias("item_ids"),
        array_min("matches.distance").alias("min_edit_distance"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on four fifths of the documents, and classify all documents."""
    docs = Corpus(spark, data_dir).documents
    held_out = fold("doc_id", 5).eqNullSafe(0)
    prediction = fit_language_profiles(docs.filter(~held_out)).identify("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on two thirds of the labels, and score all documents."""
    corpus = Corpus(spark, data_dir)
    held_out = fold("doc_id", 3).eqNullSafe(1)
    model = toxicity.fit_toxicity_model(
        corpus.documents, corpus.labels("toxic").filter(~held_out)
    )
    return _build_predictions(
        corpus.documents, held_out, model.score("text"), toxicity.THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on four fifths of the labels, and score all documents."""
    corpus = Corpus(spark, data_dir)
    held_out = fold("doc_id", 5).eqNullSafe(0)
    model = fit_quality_model(
        corpus.documents, corpus.labels("quality").filter(~held_out)
    )
    return _build_predictions(
        corpus.documents, held_out, model.score("text"), QUALITY_THRESHOLD
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as binary token files, then read them back and checksum the token ids.

    If no ``folder`` is given, the files are temporary and are deleted when the application exits.
    """
    temp_folder = (
        None if folder else ManagedFolder(spark, f"{get_shared_folder(spark)}/tokens")
    )
    folder = folder or temp_folder.location
    write_token_files(Corpus(spark, data_dir).documents, folder, END_ID, tokenizer)
    if temp_folder:
        temp_folder.remove_at_exit()
    return read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, using static rules and templates learned from content."""
    pages = Corpus(spark, data_dir).table("pages")
    return classify_urls(pages, fit_template_tree(label_pages(pages)), URL_RULES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more, and hash each document's remaining text."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(
        Corpus(spark, data_dir).documents.select("doc_id", "text")
    ).select(
        "document.doc_id",
        (octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics, and flag the documents that pass the base and learned rules."""
    corpus = Corpus(spark, data_dir)
    statistics = compute_document_statistics(corpus.documents)
    return apply_rules(
        statistics, learn_rules(statistics, corpus.labels("quality"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def _build_predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
