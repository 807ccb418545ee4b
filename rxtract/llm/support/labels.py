"""Label deduplication and size-bounded sampling of classifier training data."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from rxtract.llm.support.columns import release_memory
from rxtract.relational.rows import uniform_sample
from rxtract.sources.local import create_local_df
from rxtract.sources.storage import Scratch


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Only 0 and 1 are valid, and conflicts resolve to 1."""
    label = col("label").cast("int")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample full texts and their labels. Sampling and ordering depend only on the ids.

    At most ``max_documents`` labelled ids are sampled, fewer if their texts exceed ``max_bytes``.
    Only ids and sizes are shuffled. Null texts count as empty, and duplicate rows count once.
    """
    text = coalesce("text", lit(""))
    doc_sizes = (
        docs.select("doc_id", xxhash64(text), (octet_length(text) + 1).alias("bytes"))
        .distinct()
        .join(deduplicate_labels(labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.sum("bytes").alias("bytes"))
    )
    with Scratch(docs.sparkSession) as scratch:
        doc_sizes = scratch.save(doc_sizes)
        candidates = uniform_sample(
            doc_sizes, "doc_id", max_documents, doc_sizes.count(), seed=0
        ).collect()

    selected, remaining_bytes = [], max_bytes
    for doc_id, label, size in candidates:
        if size <= remaining_bytes:
            selected.append((doc_id, label, len(selected)))
            remaining_bytes -= size
    ids = create_local_df(
        docs.sparkSession, selected, "doc_id bigint, label int, turn int"
    )
    texts = (
        docs.select("doc_id", text.alias("text"))
        .join(broadcast(ids), "doc_id")
        .distinct()
    )
    sample = texts.toArrow().sort_by([("turn", "ascending"), ("text", "ascending")])
    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_numpy()
    # Training shares a machine with the JVM, which retains its heap until the next full GC.
    del sample
    release_memory()
    docs.sparkSession._jvm.System.gc()
    return texts, targets
