"""Exact deduplication by most-significant-digit (MSD) radix partitioning. Compares text bytes rather than hashes.

Each pass splits every group by the next digit, a byte range 32 times as long as the previous one, so
five passes cover 128 MiB. A document is resolved once it is a singleton or its group's texts are fully consumed.
Most resolve after the first digit, and only the remaining suffixes of the others go into the next pass.
Groups are only counted and joined, never collected, so a single group can hold any fraction of the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sha2,
    struct,
    substr,
    substring,
    when,
)

from netweir.llm.corpus import (
    select_representatives,
    filter_kept_documents,
    read_table,
    row_key,
    sanitize_text,
)
from netweir.plans.stored import LargeLookup, Lookup, ScratchScope, MaterializedFrame

WHITE_SPACE = "\t\n\x0b\x0c\r "
FIRST_DIGIT_BYTES = 128
_DIGIT_GROWTH = 32
_LONGEST_DIGIT = 1 << 30
_BUCKET = ["part", "digit", "ended"]


def remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def _split_by_digit(
    unresolved: DataFrame, width: int, lookup_cls: type[Lookup], scratch: ScratchScope
) -> DataFrame:
    """Run one radix pass, setting `part` to null for singletons and `rest` to null for all resolved rows."""
    digits = unresolved.select(
        "row",
        "part",
        substring("rest", 1, width).alias("digit"),
        (length("rest") <= width).alias("ended"),
        substr("rest", lit(width + 1)).alias("rest"),
    )
    duplicate_keys = digits.groupBy(*_BUCKET).count().filter("count > 1")
    buckets = scratch.adopt(
        lookup_cls(
            duplicate_keys.select(
                *_BUCKET, monotonically_increasing_id().alias("bucket")
            )
        )
    )
    suffix = when(col("bucket").isNotNull() & ~col("ended"), col("rest"))
    bucketed = buckets.join_spread(digits, _BUCKET, "left")
    return scratch.store(
        bucketed.select("row", col("bucket").alias("part"), suffix.alias("rest"))
    )


def _group_identical_rows(df: DataFrame, width: int) -> DataFrame:
    """Return the fields of each `row`, a unique `serial`, and a `group` shared only by rows with identical `rest`."""
    unresolved = df.withColumn("part", lit(0).cast("long"))
    resolved = []
    with ScratchScope() as scratch:
        while not resolved or not unresolved.isEmpty():
            # Use LargeLookup after the first pass, when the digits make up much of the remaining text.
            bucketed = _split_by_digit(
                unresolved, width, LargeLookup if resolved else Lookup, scratch
            )
            group = when(
                col("part").isNotNull(),
                struct(lit(len(resolved)).alias("depth"), "part"),
            )
            resolved.append(
                bucketed.filter("rest IS NULL").select("row.*", group.alias("group"))
            )
            unresolved, width = bucketed.filter("rest IS NOT NULL"), min(
                width * _DIGIT_GROWTH, _LONGEST_DIGIT
            )
        return MaterializedFrame(
            reduce(DataFrame.union, resolved).withColumn(
                "serial", monotonically_increasing_id()
            )
        ).rows


def find_exact_duplicates(
    docs: DataFrame,
    extra_cols: Mapping[str, Column] | None = None,
    first_digit_bytes: int = FIRST_DIGIT_BYTES,
) -> DataFrame:
    """Return one row per document with `doc_id`, `keep_id`, `group_size`, `kept`, `row_key` and any `extra_cols`.

    Texts of any length are duplicates if they match after removing ASCII whitespace, so null, empty and blank
    texts all match. Each group keeps the text with the most code points, breaking ties by smallest id, nulls
    last. Duplicate rows all count towards `group_size`, but only one is kept. Other columns are ignored.
    """
    text, extra_cols = sanitize_text(), extra_cols or {}
    extra_fields = [
        value.alias(f"carried_{name}") for name, value in extra_cols.items()
    ]
    row = struct(
        row_key().alias("row_key"), length(text).alias("length"), *extra_fields
    )
    normalized = docs.select(
        row.alias("row"), remove_whitespace(text).cast("binary").alias("rest")
    )
    return select_representatives(
        _group_identical_rows(normalized, first_digit_bytes), -col("length")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "row_key",
        *[col(f"carried_{name}").alias(name) for name in extra_cols],
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents with `find_exact_duplicates`, preserving all original columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's representative and a SHA-256 digest for matching its text across corpora."""
    digest = sha2(remove_whitespace(sanitize_text()), 256)
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), {"text_sha256": digest}
    ).drop("row_key")
