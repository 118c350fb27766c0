"""Helpers for reading corpus tables, applying keep/drop decisions to documents and sampling training data."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from netweir.plans.stored import Lookup
from netweir.sources.datasets import dataset_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `pages` table from a data directory."""
    return spark.read.parquet(dataset_path(data_dir, name))


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def sanitize_text(text_col: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(text_col).cast("string")), lit(""))


def row_key() -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. Only duplicate rows share it."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def select_representatives(df: DataFrame, *sort_keys: Column) -> DataFrame:
    """Mark the first row of each `group`, in ascending order of `sort_keys` and then id, with null ids last.

    Requires `row_key` and a unique `serial`, and adds `doc_id`, `keep_id`, `group_size` and `kept`.
    A row with a null group is treated as a singleton.
    """
    doc_id = col("row_key.doc_id")
    ranked = df.withColumn(
        "rank", struct(*sort_keys, doc_id.isNull(), "row_key", "serial")
    )
    groups = (
        ranked.dropna(subset="group")
        .groupBy("group")
        .agg(F.min("rank").alias("best"), count("*").alias("size"))
    )
    best_rank = coalesce("best", "rank")
    decision_cols = {
        "doc_id": doc_id,
        "keep_id": best_rank["row_key"]["doc_id"],
        "group_size": coalesce("size", lit(1)),
        "kept": best_rank["serial"] == col("serial"),
    }
    joined = Lookup(groups.filter("size > 1")).join_spread(ranked, "group", "left")
    return joined.withColumns(decision_cols).drop("rank", "best", "size")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by the `kept` flag for their `row_key` in `decisions`, preserving all columns.

    Rows with the same id and text are deduplicated, keeping the one whose JSON representation sorts first.
    """
    by_key = decisions.groupBy("row_key").agg(
        bool_or("kept").alias("kept"), count("*").alias("repeats")
    )
    dropped_or_duplicate_keys = Lookup(
        by_key.filter("NOT kept OR repeats > 1").drop("repeats")
    )
    keyed_docs = docs.select(row_key().alias("row_key"), struct("*").alias("row"))
    result = dropped_or_duplicate_keys.join(keyed_docs, "row_key", "left_anti").select(
        "row"
    )
    if not dropped_or_duplicate_keys.rows.filter("kept").isEmpty():
        duplicates = (
            dropped_or_duplicate_keys.join(keyed_docs, "row_key")
            .filter("kept")
            .groupBy("row_key")
        )
        result = result.union(
            duplicates.agg(min_by("row", to_json("row")).alias("row")).select("row")
        )
    return result.select("row.*")


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping nulls and ids with conflicting labels."""
    votes = labels.select(
        col("doc_id").cast("long"),
        (col(label_col).cast("int") > 0).cast("int").alias("label"),
    )
    ranges = (
        votes.dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
    )
    return ranges.filter("label = highest").drop("highest")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Deterministically sample `doc_id`, `text` and `label` for up to `sample_size` ids from `get_consistent_labels`."""
    sampled_labels = labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)
    return docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )


def collect_training_data(
    sample: DataFrame, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect `features` and labels of a `sample_labelled_documents` sample as arrays, one row per id, sorted by id."""
    table = (
        sample.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, num_features),
        table["label"].to_numpy(),
    )
