"""Working on Arrow batches of texts inside tasks, a bounded number of bytes at a time."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property, lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from netweir.llm.shipping import ship_package

SLICE_BYTES = 3 << 20
MAX_CACHED_WORDS = 500_000


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Where each of a row of parts starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of strings or binaries of at most `limit` bytes. A longer value is a run of its own."""
    bounds = lengths_to_offsets(pc.binary_length(values).fill_null(0))
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def compute_columns(
    compute: Callable[..., Mapping[str, ArrayLike]], fields: str, *sources: Column
) -> dict[str, Column]:
    """Columns, declared in DDL, that one Python function computes together. The first source sets the slices."""
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = (
            compute(*[values[part] for values in columns])
            for part in slice_by_bytes(columns[0])
        )
        parts = [
            pa.record_batch(result, schema=arrow_schema).to_struct_array()
            for result in _iter_with_cleanup(results)
        ]
        return pa.chunked_array(parts, pa.struct(arrow_schema)).combine_chunks()

    ship_package(SparkSession.active())
    result = arrow_udf(compute_batch, schema)(*sources)
    return {name: result[name] for name in schema.fieldNames()}


def map_batches(
    rows: DataFrame,
    convert: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """`mapInArrow` with a function that needs this package on the executors."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(lambda batches: _iter_with_cleanup(convert(batches)), schema)


@lru_cache(maxsize=2)
def per_worker[T](build: Callable[..., T], *arguments: bytes | str) -> T:
    """An object that a Python worker builds once and keeps, with its caches, from task to task."""
    return build(*arguments)


def _iter_with_cleanup[T](results: Iterable[T]) -> Iterator[T]:
    """A worker outlives its tasks. So after each result it frees memory, and drops what other operators built."""
    asked = per_worker.cache_info()
    for result in results:
        if per_worker.cache_info() == asked and asked.currsize:
            per_worker.cache_clear()
            gc.collect()
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        yield result


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, size: int = 1000
) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, size):
        yield pa.record_batch([list(column) for column in zip(*some)], schema=schema)


def concat_by_offsets(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """The concatenation of each run of binaries between neighbouring offsets."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, parts), pa.scalar(b"", parts.type)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space in all texts, and the offsets at which the texts start."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(lists))
    real = pc.binary_length(words).to_numpy() > 0
    return (
        (words, offsets)
        if real.all()
        else (words.filter(real), lengths_to_offsets(real)[offsets])
    )


def split_by(
    texts: pa.Array, split: Callable[[str], list[str]]
) -> tuple[pa.Array, np.ndarray]:
    """The parts into which a function cuts all texts, and the offsets at which the texts start."""
    parts = [pa.array(split(text), pa.string()) for text in texts.to_pylist()]
    return pa.chunked_array(parts, pa.string()).combine_chunks(), lengths_to_offsets(
        [len(part) for part in parts]
    )


def totals(values: ArrayLike, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of whole numbers between neighbouring offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


class EncodedWords:
    """The words of some texts as `codes` into a `vocabulary`, so that each different word is studied once."""

    def __init__(self, texts: pa.Array):
        words, self.offsets = split_words(texts)
        encoded = words.dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The number of the text in which each word stands."""
        return np.repeat(np.arange(self.counts.size), self.counts)

    def total(self, by_entry: ArrayLike) -> np.ndarray:
        """Per text, the sum over its words of a whole number that is given per entry of the vocabulary."""
        return totals(np.asarray(by_entry)[self.codes], self.offsets)


class WordCache:
    """Remembers what a costly function gave for the most used words, in two compact Arrow arrays.

    Forgetting a word only means computing it again.
    """

    def __init__(
        self,
        compute: Callable[[Sequence[str]], pa.Array],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._values = compute([])
        self._uses = np.zeros(0, np.float32)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.cast(pa.string()).dictionary_encode()
        wanted = encoded.dictionary
        # The known words are looked up among the wanted ones, whose hash table is much the smaller.
        found = pc.index_in(self._words, wanted).fill_null(-1).to_numpy()
        places = np.full(len(wanted), -1)
        places[found[found >= 0]] = np.flatnonzero(found >= 0)
        new = wanted.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new))
        self._values = pa.concat_arrays([self._values, self._compute(new.to_pylist())])
        self._words, self._uses = pa.concat_arrays([self._words, new]), np.pad(
            self._uses, (0, len(new))
        )
        self._uses[places] += 1
        values = self._values.take(places).take(encoded.indices)
        if (
            len(self._words) > self._capacity
            or self._words.nbytes > 32 * self._capacity
        ):
            self._forget()
        return values

    def _forget(self) -> None:
        most_used = np.argsort(-self._uses, kind="stable")[: self._capacity * 3 // 4]
        sizes = pc.binary_length(self._words).to_numpy()[most_used]
        kept = most_used[np.cumsum(sizes) <= 16 * self._capacity]
        self._words, self._values, self._uses = (
            self._words.take(kept),
            self._values.take(kept),
            self._uses[kept] * 0.9,
        )
