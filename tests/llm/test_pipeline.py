"""Tests that each pipeline stage correctly processes the output of the previous stage."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import STAGES, run
from netweir.llm.corpus import read_table
from netweir.llm.shingles import JaccardSimilarity
from netweir.plans.stored import MaterializedFrame
from tests.compare import as_rows, to_multiset
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    make_random_text,
    records,
)
from tests.llm.plain import (
    assert_all_tokens_preserved,
    reference_exact_dedup,
    reference_near_dedup,
    sequence_sizes,
)


def test_each_stage_filters_or_redacts_target_rows_and_preserves_other_rows(
    spark, medium_dir
):
    # The toxic terms and the email address are synthetic test data.
    text = make_random_text(1, 200)
    toxic_terms = "idiot moron loser scum trash"
    pii_text = "write to jo@example.org"
    rows = make_edge_case_rows(
        f"{make_random_text(2, 80)} {toxic_terms}",
        text,
        text + "\n",
        text + " more",
        pii_text,
    )
    toxic_row, duplicate_row, _, near_duplicate_row, pii_row = rows[11:16]
    removed_by_stage = {
        "toxicity": [toxic_row],
        "exact_dedup": [*rows[:2], rows[5], duplicate_row],
        "near_dedup": [near_duplicate_row],
        "pii": [pii_row],
    }
    docs_df = make_documents(spark, rows)
    expected = Counter(rows)
    expected_dtypes = docs_df.dtypes
    for name, stage in STAGES[:-1]:
        docs_df = MaterializedFrame(stage(spark, docs_df, medium_dir)).rows
        expected = (
            expected
            - Counter(removed_by_stage[name])
            + Counter([(pii_row[0], "write to <EMAIL>")] * (name == "pii"))
        )
        assert (docs_df.dtypes, to_multiset(docs_df.select("doc_id", "text"))) == (
            expected_dtypes,
            expected,
        ), name
    assert_all_tokens_preserved(
        records(STAGES[-1][1](spark, docs_df, medium_dir)), list(expected.elements())
    )


def test_each_stage_handles_empty_input(spark, small_dir):
    docs_df = make_documents(spark, [])
    for _, stage in STAGES:
        docs_df = MaterializedFrame(stage(spark, docs_df, small_dir)).rows
        assert docs_df.isEmpty()


def test_pipeline_packs_documents_retained_by_reference_deduplication(spark, small_dir):
    def filter_retained_rows(rows: list[tuple], dedup_results: Counter) -> list[tuple]:
        retained_ids = {
            doc_id for doc_id, *_, is_retained in dedup_results if is_retained
        }
        return [row for row in rows if row[0] in retained_ids]

    rows = as_rows(
        STAGES[0][1](
            spark, read_table(spark, small_dir, "documents"), small_dir
        ).select("doc_id", "text")
    )
    rows = filter_retained_rows(rows, reference_exact_dedup(rows))
    rows = filter_retained_rows(
        rows, reference_near_dedup(rows, JaccardSimilarity(5, 80))
    )
    pieces = records(run(spark, small_dir))
    assert {piece["doc_id"] for piece in pieces} == {doc_id for doc_id, _ in rows}
    assert sum(token_count < size for token_count, size in sequence_sizes(pieces)) <= 1
