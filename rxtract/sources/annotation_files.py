"""Read and write annotated sentences in JSON Lines format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    when,
    xxhash64,
)

from rxtract.functions.cleaning import STRICT_JSON
from rxtract.functions.text import prevent_inlining, is_blank
from rxtract.names import GROUND_TRUTH_COL
from rxtract.relational.rows import union_all
from rxtract.session import map_concurrently

# Variants preserve the JSON type; string fields would silently coerce numbers and objects to text.
RECORD_SCHEMA = "sentence: variant, spans: array<struct<text: variant>>"


def parse_annotations(lines_df: DataFrame, line_col: str = "json_line") -> DataFrame:
    """Replace a JSON line column with ``accepted``, ``sentence``, ground truth and ``bad_line``.

    A line is accepted if it is exactly one JSON object with a string ``sentence`` and an array
    ``spans`` of objects with a string ``text``. Invalid lines are kept unchanged in ``bad_line``.
    """
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the line in
    # an array and append a sentinel, which must parse as the second and last element.
    sentinel = xxhash64(line_col).cast("string")
    wrapped_json = concat(
        lit("["), line_col, lit(',{"end_mark":"'), sentinel, lit('"}]')
    )
    schema = f"array<struct<{RECORD_SCHEMA}, end_mark: string>>"

    record = get("values", 0)
    is_valid = (
        (size("values") == 2)
        & (get("values", 1)["end_mark"] == sentinel)
        & _is_string(record["sentence"])
        & forall(record["spans"], lambda span: _is_string(span["text"]))
    )
    is_accepted = col("accepted")
    return (
        lines_df.withColumn(
            "values", prevent_inlining(from_json(wrapped_json, schema, STRICT_JSON))
        )
        .withColumn("accepted", coalesce(is_valid, lit(False)))
        .withColumns(
            {
                "sentence": when(is_accepted, record["sentence"].cast("string")),
                GROUND_TRUTH_COL: when(
                    is_accepted, record["spans"]["text"].cast("array<string>")
                ),
                "bad_line": when(~is_accepted, col(line_col)),
            }
        )
        .drop("values", line_col)
    )


def read_annotation_files(
    spark: SparkSession, folder: str, splits: Sequence[str]
) -> DataFrame:
    """Read each split's subfolder and parse its non-blank lines with :func:`parse_annotations`."""
    reader = spark.read.schema("json_line string")
    lines_df = union_all(
        reader.text(f"{folder}/{split}").withColumn("split", lit(split))
        for split in splits
    )
    return parse_annotations(lines_df.filter(~is_blank("json_line")))


def write_annotation_files(
    lines_df: DataFrame, folder: str, splits: Sequence[str]
) -> None:
    """Write non-null ``json_line`` values verbatim to one subfolder per split."""

    def write_split(split: str) -> None:
        split_df = lines_df.filter(col("split") == split).dropna(subset="json_line")
        # Readers strip a byte order mark at the start of a file; prepend a blank line to keep it.
        line = regexp_replace("json_line", "^\ufeff", "\n\ufeff")
        split_df.select(line).write.text(f"{folder}/{split}")

    map_concurrently(lines_df.sparkSession, write_split, splits)


def _is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"
