"""Clean, deduplicate and pack raw documents into training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage processes the full output of the previous one. Results are materialized as Parquet in the shared
`spark.checkpoint.dir` directory, so losing an executor only reruns that executor's tasks. All stages except
the last preserve their input columns, including extra ones, and return empty output for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from netweir.llm.corpus import read_table
from netweir.llm.exact_duplicates import drop_exact_duplicates
from netweir.llm.near_duplicates import drop_near_duplicates
from netweir.llm.packing import pack_for_training
from netweir.llm.pii import mask_pii
from netweir.llm.shingles import JaccardSimilarity
from netweir.llm.toxicity import train_toxicity_model, drop_toxic
from netweir.plans.stored import MaterializedFrame
from netweir.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those it flags. Null and empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, data_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per cluster at 80% Jaccard similarity of five-word shingles. Blank texts never match."""
    return drop_near_duplicates(docs, JaccardSimilarity(words=5, percent=80))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask PII with placeholder tags. No rows are dropped, and rows with no PII or null text are unchanged."""
    return mask_pii(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Chunk each document's tokens and pack them into sequences of up to 2,048. Null text yields one EOS token."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("pii", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, deleting each stage's files once the next stage is materialized."""
    docs = read_table(spark, data_dir, "documents")
    previous = None
    for _, stage in STAGES:
        result = MaterializedFrame(stage(spark, docs, data_dir))
        if previous:
            previous.discard()
        docs, previous = result.rows, result
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate and pack a corpus for training."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.data).write.parquet(
        arguments.output, compression="zstd"
    )
