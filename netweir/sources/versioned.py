"""A Parquet table updated incrementally by a stream, at a cost proportional to the batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, xxhash64
from pyspark.sql.types import StructType

from netweir.sources.datasets import create_local_table
from netweir.sources.storage import Outputs

# A change row with this column set to true deletes its key from the table.
TOMBSTONE_COLUMN = "_removed"

_BATCH_COLUMN = "_batch"
_SNAPSHOT_LEVEL = 99


class VersionedTable:
    """A merge-on-read table stored as layers of changes.

    Each batch is written at most once, so replaying one after a restart is a no-op.
    With a `key`, changes are upserts; without one, the table is append-only.
    Files are sorted by `cluster_by`, so filters on that column skip most of them. Each batch adds a
    level 0 layer, and `fold_after` layers at one level are compacted into one at the next. A year
    of batches therefore leaves a few dozen layers and rewrites each row only a few times.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        cluster_by: str | None = None,
        fold_after: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.cluster_by = cluster_by
        self.fold_after = fold_after
        self._outputs = Outputs(spark, folder)

    def is_new(self) -> bool:
        """Return True if nothing has been committed yet."""
        return not self._outputs.complete()

    def has_batch(self, batch_id: int) -> bool:
        return any(
            label >= _format_label(batch_id, 0) for label in self._outputs.complete()
        )

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the table's current rows.

        `prefilter` drops stored rows before the merge to avoid shuffling them. If it keeps
        one version of a key, it must also keep all later versions.
        """
        layers = self._current_layers()
        if not layers:
            return create_local_table(self.spark, [], self.schema)
        df = self._versions(layers.values())
        if prefilter:
            df = prefilter(df)
        if len(layers) > 1:
            df = self._latest(df).filter(~col(TOMBSTONE_COLUMN))
        return df.select(self.schema.fieldNames())

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write a batch of changes, with at most one row per key and an optional `TOMBSTONE_COLUMN`."""
        if self.is_new():
            self.replace(changes_df, batch_id)
        elif not self.has_batch(batch_id):
            self._discard_superseded()
            self._write(changes_df, batch_id, level=0)
            self._fold(batch_id, level=0)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Overwrite the table with `rows` as of `batch_id`. Batch -1 is the initial state before the stream starts."""
        self._discard_superseded()
        self._write(
            (
                rows.filter(~col(TOMBSTONE_COLUMN))
                if TOMBSTONE_COLUMN in rows.columns
                else rows
            ),
            batch_id,
            _SNAPSHOT_LEVEL,
        )

    def _current_layers(self) -> dict[str, str]:
        """Return the paths of layers that have not been compacted or overwritten, keyed by label."""
        layers, max_level = {}, 0
        for label, path in sorted(self._outputs.complete().items(), reverse=True):
            if max_level < _SNAPSHOT_LEVEL and _parse_level(label) >= max_level:
                layers[label], max_level = path, _parse_level(label)
        return layers

    def _discard_superseded(self) -> None:
        """Delete superseded layers. This is deferred by one batch because a reader may still be using them."""
        for label in self._outputs.complete().keys() - self._current_layers().keys():
            self._outputs.discard(label)

    def _versions(self, paths: Iterable[str]) -> DataFrame:
        stored_schema = (
            StructType(list(self.schema))
            .add(TOMBSTONE_COLUMN, "boolean")
            .add(_BATCH_COLUMN, "long")
        )
        return self.spark.read.schema(stored_schema).parquet(*paths)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        if not self.key:
            return versions_df
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc(_BATCH_COLUMN))
        )
        return versions_df.withColumn("_age", version_rank).filter("_age = 1")

    def _fold(self, batch_id: int, level: int) -> None:
        paths = [
            path
            for label, path in self._current_layers().items()
            if _parse_level(label) == level
        ]
        if len(paths) < self.fold_after:
            return
        compacted_df = self._latest(self._versions(paths))
        if self.cluster_by:
            # The hash mitigates skew by splitting rows that share a timestamp across tasks.
            compacted_df = compacted_df.repartitionByRange(
                self.cluster_by, xxhash64(*self.schema.fieldNames())
            )
        self._write(compacted_df, batch_id, level + 1)
        self._fold(batch_id, level + 1)

    def _write(self, rows: DataFrame, batch_id: int, level: int) -> None:
        is_deleted = (
            col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in rows.columns else lit(False)
        )
        output_df = rows.select(
            *self.schema.fieldNames(),
            is_deleted.alias(TOMBSTONE_COLUMN),
            lit(batch_id).cast("long").alias(_BATCH_COLUMN),
        )
        if self.cluster_by:
            output_df = output_df.sortWithinPartitions(self.cluster_by)
        self._outputs.write_once(
            _format_label(batch_id, level),
            output_df.write.option("compression", "zstd").parquet,
        )


def _format_label(batch_id: int, level: int) -> str:
    """Return a layer label that sorts lexicographically in write order."""
    return f"{batch_id + 1:012d}-{level:02d}"


def _parse_level(label: str) -> int:
    return int(label.rpartition("-")[2])
