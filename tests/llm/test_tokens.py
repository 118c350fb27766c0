"""Tests that token counts and BPE token IDs match the reference tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import random
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers.models import Unigram

from netweir.llm.batches import WordCache, slice_by_bytes
from netweir.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    byte_pair_round_trip,
    decode_documents,
    encode_documents,
)
from netweir.llm.corpus import tokenizer_file
from netweir.llm.token_counts import UnigramCounter, count_tokens, unigram_token_counts
from tests.compare import as_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    records,
    read_stored_rows,
)

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")
PIECES = tokenizer_file("piece_bpe_32k.model")
TRICKY_TEXT = st.text(
    st.sampled_from(" \n\taab'st0.é") | st.characters(codec="utf-8"), max_size=40
)


def build_tiktoken_encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def encoding() -> tiktoken.Encoding:
    return build_tiktoken_encoding(RANKS.read_bytes())


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec(RANKS.read_bytes())


@pytest.fixture(scope="module")
def counter() -> UnigramCounter:
    return UnigramCounter(PIECES.read_bytes())


@pytest.fixture(scope="module")
def library_count():
    """Return a tokenizers Unigram counter. Reserved pieces are excluded because, unlike sentencepiece, it matches them in text."""
    model = SentencePieceProcessor(model_file=str(PIECES))
    pieces = [
        (model.id_to_piece(i), model.get_score(i))
        for i in range(259, model.get_piece_size())
    ]
    unigram = Unigram([("\x01unknown\x01", 0.0), *pieces], unk_id=0)

    def count(text: str | None) -> int:
        tokens = unigram.tokenize(model.normalize(text or ""))
        return sum(
            len(token.value.encode()) if token.id == 0 else 1 for token in tokens
        )

    return count


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TRICKY_TEXT, max_size=4))
def test_bpe_encoding_matches_tiktoken_and_round_trips(codec, encoding, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        pack_token_ids(encoding.encode_ordinary(text)) for text in texts
    ]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(5))
def test_bpe_merges_match_tiktoken_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(40)}
    )
    tokens = rng.sample(
        [bytes([byte]) for byte in range(256)] + merged_tokens, 256 + len(merged_tokens)
    )
    rank_file = b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    texts = ["".join(rng.choices("ab", k=length)) for length in range(1, 90)]
    expected = [
        pack_token_ids(ids)
        for ids in build_tiktoken_encoding(rank_file).encode_ordinary_batch(texts)
    ]
    assert BytePairCodec(rank_file).encode(pa.array(texts)).to_pylist() == expected


def test_bpe_merges_long_pre_token_in_near_linear_time(codec, encoding):
    word = "".join(random.Random(1).choices("aeinrst", k=200_000))
    start_time = time.process_time()
    ids = codec.merge(word.encode())
    assert time.process_time() - start_time < 10
    assert encoding.decode(ids) == word
    assert codec.merge(word[:20_000].encode()) == encoding.encode_ordinary(
        word[:20_000]
    )


def test_decode_rejects_out_of_vocabulary_id(codec):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([pack_token_ids([60_000])]))


def test_edge_case_rows_round_trip(spark, encoding):
    rows = make_edge_case_rows()
    decoded_df = decode_documents(
        encode_documents(make_documents(spark, rows), RANKS), RANKS
    )
    actual = records(
        decoded_df, "doc_id", "text", "token_ids", "n_tokens", "decoded", "score"
    )
    assert [(row["doc_id"], row["text"], row["score"]) for row in actual] == [
        (*row, "theirs") for row in rows
    ]
    for row in actual:
        ids = encoding.encode_ordinary(text := row["text"] or "")
        assert (row["token_ids"], row["n_tokens"], row["decoded"]) == (
            pack_token_ids(ids),
            len(ids),
            text.encode(),
        )


def test_round_trip_job_digests_match_tiktoken(spark, small_dir, encoding):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = encoding.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = read_stored_rows(small_dir, "documents", ["doc_id", "text"])
    assert sorted(as_rows(byte_pair_round_trip(spark, small_dir))) == sorted(
        build_expected_row(*row) for row in rows
    )


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TRICKY_TEXT, max_size=4))
def test_unigram_counts_match_tokenizers_library(counter, library_count, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(library_count, texts)
    )


@pytest.mark.parametrize("seed", range(12))
def test_unigram_counts_match_sentencepiece_for_ties_and_unknown_characters(seed):
    rng, model = random.Random(seed), ModelProto()
    model.normalizer_spec.name, model.normalizer_spec.remove_extra_whitespaces = (
        "identity",
        False,
    )
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    if seed % 2:
        model.trainer_spec.byte_fallback = True
        for byte in range(256):
            model.pieces.add(
                piece=f"<0x{byte:02X}>", type=ModelProto.SentencePiece.BYTE
            )
    suffix_chars = "abé" if seed % 3 else "abé▁"
    random_pieces = {
        rng.choice("abé▁") + "".join(rng.choices(suffix_chars, k=rng.randint(1, 3)))
        for _ in range(40)
    }
    # Scores close to the negative piece length produce many tied segmentations.
    for piece in sorted(random_pieces | {"a", "▁"}):
        model.pieces.add(piece=piece, score=-len(piece) - rng.choice([0, 0, 1]))
    texts = ["".join(rng.choices("aabé ü", k=rng.randint(0, 30))) for _ in range(300)]
    expected = SentencePieceProcessor(model_proto=model.SerializeToString()).encode(
        texts, num_threads=1
    )
    assert UnigramCounter(model.SerializeToString()).count(
        pa.array(texts)
    ).tolist() == list(map(len, expected))


def test_count_tokens_handles_edge_case_rows(spark, library_count):
    rows = make_edge_case_rows()
    counts_df = count_tokens(make_documents(spark, rows), PIECES).select(
        "doc_id", "n_tokens"
    )
    assert as_rows(counts_df) == [
        (doc_id, library_count(text)) for doc_id, text in rows
    ]


def test_token_count_job_matches_reference_on_full_documents(
    spark, small_dir, library_count
):
    expected = {
        doc_id: library_count(text)
        for doc_id, text in read_stored_rows(small_dir, "documents", ["doc_id", "text"])
    }
    assert dict(as_rows(unigram_token_counts(spark, small_dir))) == expected


def test_counting_and_encoding_handle_empty_input(spark):
    assert as_rows(count_tokens(make_documents(spark, []), PIECES)) == []
    assert (
        as_rows(encode_documents(make_documents(spark, []), RANKS, round_trip=True))
        == []
    )


def test_cache_eviction_retains_frequent_words_and_preserves_results():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words)
        or pa.array(map(len, words), pa.int64()),
        capacity=8,
    )
    for batch in range(20):
        words = ["the", f"{batch}a", f"{batch}bb", "the"]
        assert cache(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache_misses.count("the") == 1


def test_slice_by_bytes_covers_all_texts_and_splits_at_byte_limit():
    texts = pa.array(["aaa", "bb", "", "c" * 9, "d", "eeee", "f"])
    assert [(chunk.start, chunk.stop) for chunk in slice_by_bytes(texts, 5)] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]
