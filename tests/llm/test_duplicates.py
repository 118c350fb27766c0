"""Tests for exact and near-duplicate detection against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from netweir.llm import near_duplicates
from netweir.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicates,
    find_exact_duplicates,
)
from netweir.llm.near_duplicates import (
    find_similarity_links,
    find_near_duplicates,
    near_duplicate_groups,
)
from netweir.llm.shingles import (
    ShingleFrequencies,
    JaccardSimilarity,
    fold_bitmaps,
    overlap_upper_bound,
)
from netweir.sql import get_job_sql
from tests.compare import as_rows, assert_same_table, to_multiset
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    make_random_text,
    run_sql_on_documents,
    read_stored_rows,
)
from tests.llm.plain import (
    reference_exact_dedup,
    reference_similarity_links,
    reference_near_dedup,
)


def exact_duplicate_rows() -> list[tuple]:
    text, word = make_random_text(1, 3000), "x" * 4
    suffix_variants = [
        text,
        text + "a",
        text + "b",
        text.replace(" ", "\n\n"),
        text + "a\r\n",
        text[:-1],
    ]
    digit_boundary_cases = [
        word,
        word + "x",
        word * 33,
        word * 33 + " ",
        word * 33 + "\x00",
        "xxxé",
        "xxxè",
        "xxx\xa0x",
    ]
    return [
        *make_edge_case_rows(
            *suffix_variants, *digit_boundary_cases, "ONE", "o n e", "on  e"
        ),
        (None, "one"),
        (None, "o\tn\te"),
    ]


def test_exact_dedup_ignores_only_whitespace(spark):
    rows = exact_duplicate_rows()
    assert to_multiset(
        find_exact_duplicates(make_documents(spark, rows), first_digit_bytes=4).drop(
            "row_key"
        )
    ) == reference_exact_dedup(rows)


def test_exact_dedup_keeps_one_of_many_copies_and_preserves_columns(spark, as_at_scale):
    rows = [
        *((doc_id, "the same") for doc_id in range(100, 3000)),
        *make_edge_case_rows("the  same"),
    ]
    docs = make_documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = Counter(
        (doc_id, "theirs")
        for doc_id, _, _, is_kept in reference_exact_dedup(rows).elements()
        if is_kept
    )
    assert to_multiset(deduplicated_df.select("doc_id", "kept")) == expected


def test_exact_duplicates_job_matches_sql(spark, medium_dir):
    assert_same_table(
        exact_duplicates(spark, medium_dir),
        run_sql_on_documents(medium_dir, get_job_sql(exact_duplicates)),
    )


@settings(deadline=None)
@given(
    st.integers(1, 3000),
    st.integers(0, 200),
    st.integers(0, 200),
    st.sampled_from([50, 80, 90, 100]),
)
def test_signatures_never_prune_similar_pairs(overlap, only_left, only_right, percent):
    rng = np.random.default_rng(overlap)
    similarity = JaccardSimilarity(3, percent)
    hashes = rng.integers(0, 1 << 64, only_left + overlap + only_right, np.uint64)
    sets = [np.sort(hashes[: only_left + overlap]), np.sort(hashes[only_left:])]
    sizes = np.array([shingles.size for shingles in sets])
    indices = np.arange(2)
    assert (
        overlap_upper_bound(
            fold_bitmaps([similarity.bitmap(shingles) for shingles in sets]),
            sizes,
            indices,
            indices,
        )[0, 1]
        >= overlap
    )
    assert similarity.jaccard(*sets) == (
        overlap / hashes.size if 100 * overlap >= percent * hashes.size else None
    )
    if similarity.jaccard(*sets):
        frequencies = ShingleFrequencies(
            np.sort(hashes[::2]), rng.integers(1, 9, hashes[::2].size, np.uint8)
        )
        assert np.intersect1d(
            *[similarity.tiles(shingles, frequencies) for shingles in sets]
        ).size


def near_duplicate_texts() -> list[str]:
    words = [f"w{i}" for i in range(102)]
    threshold_cases = [" ".join(words[:count]) for count in (102, 92, 82, 12, 11, 9)]
    edit_chain = [make_random_text(2, 120)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 1))
    clusters = [
        apply_random_edits(make_random_text(base, 40 * base), seed, seed % (2 * base))
        for base in (3, 4)
        for seed in range(110)
    ]
    mostly_boilerplate = [
        f"{make_random_text(5, 150)} {make_random_text(seed, seed % 25)}"
        for seed in range(150)
    ]
    return [
        *threshold_cases,
        *edit_chain,
        *clusters,
        *mostly_boilerplate,
        "TWO words",
        "words two",
        "É",
        "é",
        "a a a a a",
    ]


@pytest.mark.parametrize(
    "similarity, cell_side",
    [(JaccardSimilarity(3, 90), 4), (JaccardSimilarity(5, 80), 512)],
)
def test_near_duplicates_match_brute_force(request, spark, similarity, cell_side):
    if cell_side == 4:
        request.getfixturevalue("as_at_scale")
    rows = make_edge_case_rows(
        apply_random_edits(make_random_text(0, 30_000), 1, 100), *near_duplicate_texts()
    )
    result_df = find_near_duplicates(make_documents(spark, rows), similarity, cell_side)
    assert to_multiset(result_df.drop("row_key")) == reference_near_dedup(
        rows, similarity
    )


@pytest.mark.parametrize(
    "similarity, cell_side",
    [(JaccardSimilarity(3, 90), 8), (JaccardSimilarity(5, 80), 512)],
)
def test_pairs_and_link_counts_match_brute_force(request, spark, similarity, cell_side):
    if cell_side == 8:
        request.getfixturevalue("as_at_scale")
    rows = [
        *make_edge_case_rows(
            apply_random_edits(make_random_text(0, 30_000), 1, 100),
            *near_duplicate_texts(),
        ),
        (None, make_random_text(2, 120) + " more"),
    ]
    members, pairs = find_similarity_links(
        make_documents(spark, rows), similarity, cell_side
    )
    assert (
        to_multiset(members),
        Counter(map(tuple, pairs.collect())),
    ) == reference_similarity_links(rows, similarity)


def test_exact_copies_count_as_links_without_emitting_pairs(spark):
    base = make_random_text(7, 100)
    members, pairs = find_similarity_links(
        make_documents(
            spark, [(0, base + " more"), *((doc_id, base) for doc_id in range(1, 2001))]
        )
    )
    assert to_multiset(members.select("class_id", "n_links")) == Counter(
        {(0, 2000): 1, (1, 2000): 2000}
    )
    assert as_rows(pairs.drop("jaccard")) == [(0, 1)]


def test_empty_input_returns_no_links(spark):
    assert list(map(as_rows, find_similarity_links(make_documents(spark, [])))) == [
        [],
        [],
    ]


def test_full_pass_alone_finds_all_links(spark, monkeypatch):
    original_links = near_duplicates._TiledJoin._links

    def full_pass_only(join, members, quick):
        return original_links(join, members.limit(0) if quick else members, quick)

    monkeypatch.setattr(near_duplicates._TiledJoin, "_links", full_pass_only)
    rows = list(enumerate(near_duplicate_texts()))
    similarity = JaccardSimilarity(3, 90)
    result_df = find_near_duplicates(
        make_documents(spark, rows), similarity, cell_side=16
    )
    assert to_multiset(result_df.drop("row_key")) == reference_near_dedup(
        rows, similarity
    )


def test_verified_pair_count_is_linear_in_cluster_size(spark, monkeypatch):
    original_verified = near_duplicates._TiledJoin._verified
    pair_counts = []

    def count_and_verify(join, pairs, scratch):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs, scratch)

    monkeypatch.setattr(near_duplicates._TiledJoin, "_verified", count_and_verify)
    base = make_random_text(6, 100)
    result_df = find_near_duplicates(
        make_documents(spark, [(doc_id, f"{base} {doc_id}") for doc_id in range(3000)])
    )
    assert set(as_rows(result_df.select("component_id", "component_size"))) == {
        (0, 3000)
    }
    assert sum(pair_counts) < 10 * 3000


def test_near_duplicates_job_matches_brute_force(spark, medium_dir):
    rows = read_stored_rows(medium_dir, "documents", ["doc_id", "text"])
    assert to_multiset(
        near_duplicate_groups(spark, medium_dir)
    ) == reference_near_dedup(rows, JaccardSimilarity(3, 90))


@pytest.mark.parametrize("find", [find_exact_duplicates, find_near_duplicates])
def test_empty_input_returns_no_duplicates(spark, find):
    assert as_rows(find(make_documents(spark, []))) == []
