"""Pack documents into training sequences of several context sizes (tiers).

Documents are hash-partitioned into pools, which mixes the sources and makes the result independent of
the input file layout and row order. Within each pool:

1. Each document is assigned to the smallest tier it fits in. Documents longer than the largest tier are
   first split into full windows and a remainder.
2. From the largest tier down, each window starts with the longest pending document of its tier.
3. The remaining space is filled best-fit with whole documents from the same or a smaller tier. A document
   is split only when none fits, so all windows but a pool's last are full and need no padding.
4. The windows of each tier are grouped into training steps with equal token counts and similar attention
   cost, to avoid stragglers in the training job.
"""

from __future__ import annotations

import heapq
import math
import os
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from netweir.llm.batches import (
    WordCache,
    concat_by_offsets,
    map_batches,
    per_worker,
    slice_by_bytes,
    split_words,
)
from netweir.llm.corpus import read_table, tokenizer_file, sanitize_text
from netweir.session import parallelism

CONTEXT_SIZES = (256, 512, 1024, 2048)
POOL_BYTES = 4 << 20
_POOLS_PER_TASK = 32
_WORDS_PER_BATCH = 1000
_ID_BYTES = 4
_POSITION_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "context_size",
    "step_id",
)
_PIECE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        *((name, pa.int64()) for name in _POSITION_COLUMNS),
        ("token_ids", pa.binary()),
    ]
)


class Piece(NamedTuple):
    """A slice of `length` tokens from the document at index `doc`, beginning at token offset `start`."""

    length: int
    doc: int
    start: int


class TextEncoder:
    """Encodes texts as little-endian 32-bit token ids using a serialised Hugging Face tokenizer."""

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so a thread pool would only waste memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # A tokenizer that discards whitespace encodes a word the same way in any context.
        probe = " One\ttwo,\n\nthree \x0b\x0c\r4 "
        self._by_word = self._ids(probe) == list(
            chain.from_iterable(map(self._ids, probe.split()))
        )
        if self._by_word:
            # Words never contain a newline, so it is a safe delimiter for encoding many words in one call.
            tokenizer.add_special_tokens(["\n"])
            self._encoded = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return [
                np.array(self._ids(text), "<u4").tobytes() for text in texts.to_pylist()
            ]
        words, offsets = split_words(texts)
        return concat_by_offsets(self._encoded(words), offsets).to_pylist()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: Sequence[str]) -> pa.Array:
        batch_texts = [
            "\n".join(batch) + "\n" for batch in batched(words, _WORDS_PER_BATCH)
        ]
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in batch_texts
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        is_delimiter = token_ids == self._tokenizer.token_to_id("\n")
        offsets = np.append(0, np.flatnonzero(is_delimiter) - np.arange(len(words)))
        buffers = [(offsets * _ID_BYTES).astype(np.int32), token_ids[~is_delimiter]]
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )


def fill_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Bin-pack documents by length into windows for each of the ascending `tiers`. At most one is partial."""
    max_size = tiers[-1]
    windows: dict[int, list[list[Piece]]] = {size: [] for size in tiers}
    pending = []
    for doc_idx, length in enumerate(lengths):
        remainder = length % max_size
        windows[max_size] += [
            [Piece(max_size, doc_idx, start)]
            for start in range(0, length - remainder, max_size)
        ]
        if remainder:
            pending.append(Piece(remainder, doc_idx, length - remainder))
    pending.sort()

    def pop_best_fit(capacity: int) -> Piece:
        if num_fitting := bisect_right(pending, (capacity, math.inf)):
            return pending.pop(num_fitting - 1)
        length, doc_idx, start = pending.pop(0)
        insort(pending, Piece(length - capacity, doc_idx, start))
        return Piece(capacity, doc_idx, start + length - capacity)

    for size, smaller_size in reversed(list(zip(tiers, [0, *tiers]))):
        while pending and pending[-1].length > smaller_size:
            window, capacity = [], size
            while capacity and pending:
                window.append(pop_best_fit(capacity))
                capacity -= window[-1].length
            windows[size].append(window)
    return windows


def balance_steps(windows: Sequence[Sequence[Piece]], per_step: int) -> list[int]:
    """Return each window's step index, assigning by descending cost to the least-loaded step with capacity.

    A piece's attention cost is its length squared. Any leftover windows, the cheapest, form a final partial step.
    """
    costs = [sum(piece.length**2 for piece in window) for window in windows]
    num_full_steps = len(windows) // per_step
    steps = [num_full_steps] * len(windows)
    load_heap = [(0, step, 0) for step in range(num_full_steps)]
    for window_idx in sorted(range(len(windows)), key=costs.__getitem__, reverse=True)[
        : num_full_steps * per_step
    ]:
        load, steps[window_idx], num_assigned = heapq.heappop(load_heap)
        if num_assigned + 1 < per_step:
            heapq.heappush(
                load_heap,
                (load + costs[window_idx], steps[window_idx], num_assigned + 1),
            )
    return steps


def _iter_pool_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per pool. Pools skewed by duplicate rows are split into batches of about `max_bytes`."""
    buffer, buffered_bytes, current_pool = [], 0, None
    for batch in batches:
        start = 0
        text_sizes = pc.binary_length(batch["text"]).to_pylist()
        for row_idx, (pool, length) in enumerate(
            zip(batch["pool"].to_pylist(), text_sizes)
        ):
            if buffered_bytes and (pool != current_pool or buffered_bytes >= max_bytes):
                yield pa.concat_batches([*buffer, batch[start:row_idx]])
                buffer, buffered_bytes, start = [], 0, row_idx
            current_pool = pool
            buffered_bytes = buffered_bytes + length + _ID_BYTES
        buffer.append(batch[start:])
    if buffered_bytes:
        yield pa.concat_batches(buffer)


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    tiers: Sequence[int] = CONTEXT_SIZES,
    step_tokens: int = 16_384,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each `text`, append `end_id` and pack into sequences, returning one row per document piece.

    Each row has the `doc_id`, the piece's `start` and `length` within the document's `doc_tokens`, and its
    `token_ids` as little-endian 32-bit integers. The piece begins at `offset` in sequence `sequence_id`, which
    holds up to `context_size` tokens and belongs to `step_id`. Sequence and step ids are unique but not consecutive.

    A null or empty text yields only `end_id`. Long texts are split, never truncated. All rows are packed,
    including duplicates and rows with null ids. Length ties are broken by a hash of id and text. Other
    columns are ignored.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or any(step_tokens % size for size in tiers):
        raise ValueError("tiers must be positive and divide step_tokens")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    end_bytes = end_id.to_bytes(_ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = per_worker(TextEncoder, tokenizer_json)
        sequence_id = 0
        for pool_batch in _iter_pool_batches(batches, 4 * pool_bytes):
            texts = pool_batch["text"]
            token_ids = [
                encoded + end_bytes
                for chunk in slice_by_bytes(texts)
                for encoded in encoder.encode(texts[chunk])
            ]
            lengths = [len(encoded) // _ID_BYTES for encoded in token_ids]
            doc_ids, rows = pool_batch["doc_id"].to_pylist(), []
            sequence_id = max(sequence_id, pool_batch["pool"][0].as_py() << 32)
            for size, windows in fill_windows(lengths, tiers).items():
                first_step_id = sequence_id
                for window, step in zip(
                    windows, balance_steps(windows, step_tokens // size)
                ):
                    offset = 0
                    for length, doc_idx, start in window:
                        position = (
                            start,
                            length,
                            lengths[doc_idx],
                            sequence_id,
                            offset,
                            size,
                            first_step_id + step,
                        )
                        rows.append(
                            (
                                doc_ids[doc_idx],
                                *position,
                                token_ids[doc_idx][
                                    start * _ID_BYTES : (start + length) * _ID_BYTES
                                ],
                            )
                        )
                        offset += length
                    sequence_id += 1
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=_PIECE_SCHEMA
            )

    texts_df = docs_df.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    total_bytes = (
        texts_df.agg(F.sum(octet_length("text").cast("long") + _ID_BYTES)).first()[0]
        or 1
    )
    num_pools = math.ceil(total_bytes / pool_bytes)
    num_partitions = max(
        min(num_pools, parallelism(docs_df.sparkSession)),
        math.ceil(num_pools / _POOLS_PER_TASK),
    )
    hashed_df = texts_df.withColumn("draw", xxhash64("doc_id", "text")).withColumn(
        "pool", pmod("draw", lit(num_pools))
    )
    partitioned_df = hashed_df.repartitionById(
        num_partitions, (col("pool") % num_partitions).cast("int")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("pool", "draw", "doc_id"),
        pack_partition,
        from_arrow_schema(_PIECE_SCHEMA),
    )


def assemble_sequences(pieces_df: DataFrame, pad_id: int = 0) -> DataFrame:
    """Aggregate the output of `pack_documents` into one row per training sequence.

    Each row has `sequence_id`, `step_id`, `context_size` and `token_ids` padded to that size with `pad_id`.
    The ordered `doc_ids` and `lengths` of its pieces mark the attention boundaries and the start of padding.
    Null ids are preserved in `doc_ids`. Empty input gives empty output, and other columns are ignored.
    """
    # The collected list is bounded because a sequence cannot have more pieces than tokens.
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    num_bytes = (col("context_size") * _ID_BYTES).cast("int")
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    group_keys = ("sequence_id", "step_id", "context_size")
    sequences_df = pieces_df.groupBy(*group_keys).agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        *group_keys,
        rpad(token_ids, num_bytes, padding).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def pack_for_training(docs_df: DataFrame) -> DataFrame:
    """Run `pack_documents` with the word-level 49k vocabulary and end-of-document id 1, and add `ids_crc32`."""
    pieces_df = pack_documents(docs_df, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return pieces_df.select(
        "doc_id",
        *_POSITION_COLUMNS[:2],
        crc32("token_ids").alias("ids_crc32"),
        *_POSITION_COLUMNS[2:],
        "token_ids",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("token_ids")
