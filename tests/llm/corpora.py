"""Small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from netweir.sources.datasets import create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two\twords \n",
    "It's 3.14, isn't it?  We'll   see\n\n\nΣΊΣΥΦΟΣ İstanbul",
    "no\xa0break\u2003space\x1cand\x85more\x00nul \u0301 e\u0301",
    "日本語のテキスト 🙂🙂 👩‍👩‍👧 ﬁ ▁ \U00011de0\u058b",
    "a" * 301 + " " + "ab" * 200 + " " * 70 + "!" * 99,
    "<|endoftext|> <s> <0x0A>",
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = """
    bad bad_share base_failed best bitmap clean component_id count decoded digit draw ended group group_size host
    keep_id kept label leader length n_shingles n_tokens n_words node offset page part path pool predicted rank rest
    route row row_key rule score sequence_id serial spans start template tiles token_ids verdict wrapper _key _salt
    """.split()


def make_random_text(seed: int, num_words: int) -> str:
    """Generate lower-case nonsense words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha vo pel gi dor an es".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = make_random_text(
            rng.getrandbits(32), rng.randint(0, 2)
        ).split()
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            **dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")),
            "tags": create_map(lit("a"), lit(1)),
        }
    )


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build documents from `(doc_id, text)` rows, with null `lang` and `source` and extra conflicting columns."""
    full_rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in rows
    ]
    schema = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
    return with_conflicting_columns(
        create_local_table(spark, full_rows, schema).coalesce(3)
    )


def make_edge_case_rows(*extra_texts: str) -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case texts, a very long text, `extra_texts`, a duplicate row, a duplicate id and a null id."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, make_random_text(0, 30_000), *extra_texts])
    )
    return [
        *rows,
        rows[5],
        (3, "another text under the same id"),
        (None, "a text without an id"),
    ]


def records(df: DataFrame, *columns: str) -> list[dict]:
    return df.select(*columns or df.columns).toArrow().to_pylist()


def read_stored_rows(
    data_dir: str, table_name: str, columns: Sequence[str]
) -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*[table[column].to_pylist() for column in columns]))


def run_sql_on_documents(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(data_dir, "documents.parquet"))
        )
        return pa.table(connection.sql(sql))
