"""Byte-level BPE tokenizer that loads a merge rank file and produces the same ids as tiktoken.

Merges are ordered by a bucket queue with one bucket per rank and a two-level bitmap of non-empty buckets.
Finding the next merge never scans the symbols, so a pre-token of a million bytes costs about as much
per byte as a short word.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, the training input format.
"""

from __future__ import annotations

import base64
import unicodedata
from array import array
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from netweir.llm.batches import (
    WordCache,
    compute_columns,
    concat_by_offsets,
    lengths_to_offsets,
    per_worker,
    split_by,
)
from netweir.llm.corpus import read_table, tokenizer_file, sanitize_text

# Pre-tokenization pattern for the public 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BITS = 256


class BytePairCodec:
    """Encodes and decodes Arrow arrays. Each line of `rank_data` holds a base64-encoded token and its rank."""

    def __init__(self, rank_data: bytes, pattern: str = SPLIT_PATTERN):
        lines = [line.split() for line in rank_data.splitlines() if line]
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        ranks = range(max(tokens_by_rank) + 1)
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in ranks], pa.binary()
        )
        # The queue is drained after each pre-token, so it is allocated once and reused.
        self._buckets: list[list[int]] = [[] for _ in ranks]
        self._leaves = [0] * (len(ranks) // _LEAF_BITS + 1)
        self._bits = [1 << pos for pos in range(max(_LEAF_BITS, len(self._leaves)))]
        self._pattern = regex.compile(pattern)
        self._splitter = Split(Regex(pattern), "removed", invert=True)
        self._encoded = WordCache(
            lambda words: pa.array(
                [self._packed(word.encode()) for word in words], pa.binary()
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        pre_tokens, offsets = split_by(texts, self._split)
        return concat_by_offsets(self._encoded(pre_tokens), offsets)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode token ids to bytes. Null decodes to empty bytes, and an unknown id raises ValueError."""
        packed = token_ids.fill_null(b"").to_pylist()
        ids = np.frombuffer(b"".join(packed), "<u4")
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("an id is not in the vocabulary")
        return concat_by_offsets(
            tokens, lengths_to_offsets([len(value) // 4 for value in packed])
        )

    def _split(self, text: str) -> list[str]:
        # `regex` is faster but has newer Unicode tables than the tokenizer libraries; use it only for older characters.
        if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
            return self._pattern.findall(text)
        return [pre_token for pre_token, _ in self._splitter.pre_tokenize_str(text)]

    def _packed(self, pre_token: bytes) -> bytes:
        token_id = self._ranks.get(pre_token)
        return array(
            "I", self.merge(pre_token) if token_id is None else [token_id]
        ).tobytes()

    def merge(self, pre_token: bytes) -> list[int]:
        """Return a pre-token's ids by merging the lowest-ranked pair, leftmost first, until no ranked pair remains.

        Symbols form a doubly linked list indexed by the position of their first byte. `pair_ranks` holds the
        rank of the pair currently starting at each position. Queue entries that don't match it are stale.
        """
        get_rank = self._ranks.get
        buckets = self._buckets
        leaves = self._leaves
        bits = self._bits
        size = len(pre_token)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        pair_ranks: list[int | None] = [None] * size
        root, changed = 0, range(size - 1)
        while True:
            for pos in changed:
                end = next_pos[next_pos[pos]]
                rank = pair_ranks[pos] = (
                    get_rank(pre_token[pos:end]) if end <= size else None
                )
                if rank is not None:
                    heappush(buckets[rank], pos)
                    leaf = rank // _LEAF_BITS
                    leaves[leaf] |= bits[rank % _LEAF_BITS]
                    root |= bits[leaf]

            while root:
                leaf = (root & -root).bit_length() - 1
                leaf_mask = leaves[leaf]
                lowest_bit = leaf_mask & -leaf_mask
                rank = leaf * _LEAF_BITS + lowest_bit.bit_length() - 1
                pos = heappop(bucket := buckets[rank])
                if not bucket:
                    leaves[leaf] = leaf_mask ^ lowest_bit
                    if leaf_mask == lowest_bit:
                        root ^= bits[leaf]
                if pair_ranks[pos] == rank:
                    break
            else:
                break

            right_pos = next_pos[pos]
            pair_ranks[right_pos] = None
            next_pos[pos] = end = next_pos[right_pos]
            prev_pos[end] = pos
            changed = (prev_pos[pos], pos) if pos else (pos,)

        ids, pos = [], 0
        while pos < size:
            ids.append(get_rank(pre_token[pos : next_pos[pos]]))
            pos = next_pos[pos]
        return ids


def encode_documents(
    docs: DataFrame,
    ranks_path: str | Path,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize `text` and add `token_ids` and `n_tokens`. With `round_trip`, also add the `decoded` bytes.

    There are no special tokens and no length limit. Null or empty text produces no tokens. Rows are encoded
    independently, so duplicate rows and null ids are preserved. Existing columns of the same names are replaced.
    """
    rank_data = Path(ranks_path).read_bytes()

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        codec = per_worker(BytePairCodec, rank_data, pattern)
        token_ids = codec.encode(texts)
        return {
            "token_ids": token_ids,
            **({"decoded": codec.decode(token_ids)} if round_trip else {}),
        }

    columns = compute_columns(
        encode, "token_ids BINARY" + ", decoded BINARY" * round_trip, sanitize_text()
    )
    return docs.withColumns(
        {**columns, "n_tokens": (length(columns["token_ids"]) / 4).cast("long")}
    )


def decode_documents(df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Add or replace `decoded`, the bytes decoded from `token_ids`. Null ids decode to empty bytes."""
    rank_data = Path(ranks_path).read_bytes()

    def decode(token_ids: pa.Array) -> dict[str, pa.Array]:
        return {
            "decoded": per_worker(BytePairCodec, rank_data, SPLIT_PATTERN).decode(
                token_ids
            )
        }

    return df.withColumns(compute_columns(decode, "decoded BINARY", col("token_ids")))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests for verifying that the round trip is lossless."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, tokenizer_file("byte_bpe_50k.tiktoken"), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
