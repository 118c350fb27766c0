"""Tests that sequence packing preserves all tokens, respects context sizes and minimizes padding."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from netweir.llm.corpus import tokenizer_file
from netweir.llm.packing import (
    Piece,
    TextEncoder,
    assemble_sequences,
    balance_steps,
    fill_windows,
    pack_documents,
    packed_sequences,
)
from netweir.plans.stored import MaterializedFrame
from tests.compare import to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_rows,
    make_random_text,
    records,
    read_stored_rows,
)
from tests.llm.plain import (
    WORD_TOKENIZER_PATH,
    assert_all_tokens_preserved,
    sequence_sizes,
    token_ids,
)


@given(st.lists(st.integers(1, 70), max_size=40))
def test_fill_windows_places_each_token_once_with_at_most_one_partial_window(lengths):
    windows = fill_windows(lengths, [4, 8, 16])
    pieces = [piece for tier in windows.values() for window in tier for piece in window]
    tokens = sorted(
        (doc, start + offset)
        for length, doc, start in pieces
        for offset in range(length)
    )
    assert tokens == [
        (doc, position)
        for doc, length in enumerate(lengths)
        for position in range(length)
    ]
    pad_lengths = [
        size - sum(piece.length for piece in window)
        for size, tier in windows.items()
        for window in tier
    ]
    assert (
        min(pad_lengths, default=0) >= 0
        and sum(pad_length > 0 for pad_length in pad_lengths) <= 1
    )


def test_fill_windows_prefers_whole_short_documents_over_splitting():
    assert fill_windows([13, 3, 4, 2, 2], [4, 16]) == {
        16: [[Piece(13, 0, 0), Piece(3, 1, 0)]],
        4: [[Piece(4, 2, 0)], [Piece(2, 4, 0), Piece(2, 3, 0)]],
    }


def test_balance_steps_pairs_high_and_low_cost_windows():
    high_cost = [Piece(8, 0, 0)]
    low_cost = [Piece(4, 0, 0)] * 2
    assert balance_steps(
        [high_cost, high_cost, low_cost, low_cost, [Piece(1, 0, 0)] * 8], per_step=2
    ) == [0, 1, 0, 1, 2]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_text_encoder_matches_tokenizers_library(name):
    texts = EDGE_CASE_TEXTS[1:]
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    actual = TextEncoder(tokenizer_file(name).read_text()).encode(pa.array(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_packing_is_order_independent_with_edge_cases_and_skewed_pool(spark):
    rows = (
        make_edge_case_rows(*(make_random_text(seed, seed % 90) for seed in range(200)))
        + [(7000, make_random_text(1, 40))] * 300
    )
    docs_df = make_documents(spark, rows)
    options = {"end_id": 1, "tiers": (32, 128), "step_tokens": 256, "pool_bytes": 8000}
    packed_df = pack_documents(docs_df, WORD_TOKENIZER_PATH, **options)
    assert_all_tokens_preserved(pieces := records(packed_df), rows)
    assert {size for _, size in sequence_sizes(pieces)} == {32, 128}
    tokens_per_step = Counter()
    for piece in pieces:
        tokens_per_step[piece["step_id"], piece["context_size"]] += piece["length"]
    assert max(tokens_per_step.values()) == 256 and len(tokens_per_step) == len(
        {step for step, _ in tokens_per_step}
    )
    assert to_multiset(
        pack_documents(docs_df.orderBy("text"), WORD_TOKENIZER_PATH, **options)
    ) == to_multiset(packed_df)


def test_pack_documents_handles_empty_input(spark):
    assert (
        records(
            pack_documents(make_documents(spark, []), WORD_TOKENIZER_PATH, end_id=1)
        )
        == []
    )


def test_packing_job_splits_documents_into_contiguous_pieces_with_valid_checksums(
    spark, small_dir
):
    pieces = sorted(
        records(packed_sequences(spark, small_dir)), key=lambda piece: piece["start"]
    )
    ids_by_doc = {
        doc_id: token_ids(text)
        for doc_id, text in read_stored_rows(small_dir, "documents", ["doc_id", "text"])
    }
    packed_token_counts = Counter()
    for piece in pieces:
        doc_token_ids, start = ids_by_doc[piece["doc_id"]], piece["start"]
        assert (start, piece["doc_tokens"]) == (
            packed_token_counts[piece["doc_id"]],
            doc_token_ids.size,
        )
        assert piece["ids_crc32"] == zlib.crc32(
            doc_token_ids[start : start + piece["length"]].tobytes()
        )
        packed_token_counts[piece["doc_id"]] += piece["length"]
    assert packed_token_counts == {
        doc_id: doc_token_ids.size for doc_id, doc_token_ids in ids_by_doc.items()
    }
    assert sum(token_count < size for token_count, size in sequence_sizes(pieces)) <= 1


def test_assemble_sequences_concatenates_pieces_in_order_and_right_pads(spark):
    pieces_df = MaterializedFrame(
        pack_documents(
            make_documents(spark, make_edge_case_rows()), WORD_TOKENIZER_PATH, end_id=1
        )
    ).rows
    sorted_pieces = records(pieces_df.orderBy("offset"))
    sequences = records(
        assemble_sequences(
            pieces_df.withColumn("pieces", pieces_df.start), pad_id=70_000
        )
    )
    assert sorted(sequence["sequence_id"] for sequence in sequences) == sorted(
        {row["sequence_id"] for row in sorted_pieces}
    )
    assert (
        sum(
            sum(sequence["lengths"]) < sequence["context_size"]
            for sequence in sequences
        )
        == 1
    )
    for sequence in sequences:
        sequence_pieces = [
            piece
            for piece in sorted_pieces
            if piece["sequence_id"] == sequence["sequence_id"]
        ]
        padding = (70_000).to_bytes(4, "little") * (
            sequence["context_size"] - sum(sequence["lengths"])
        )
        assert (
            sequence["token_ids"]
            == b"".join(piece["token_ids"] for piece in sequence_pieces) + padding
        )
        assert list(zip(sequence["doc_ids"], sequence["lengths"])) == [
            (row["doc_id"], row["length"]) for row in sequence_pieces
        ]
    assert assemble_sequences(pieces_df.limit(0)).isEmpty()
