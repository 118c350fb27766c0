"""Intermediate results materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from netweir.session import parallelism, scoped_settings
from netweir.sources.storage import ManagedFolder, Storage, shared_folder

BROADCAST_LIMIT_SETTING = "spark.netweir.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20

# Intermediate results are read in full, so Parquet statistics would only slow down writes.
_NO_STATISTICS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

# Hot keys are detected from a sample and get one salt value per _SAMPLES_PER_SALT sampled rows.
_HOT_KEY_SAMPLE_FRACTION = 0.02
_SAMPLES_PER_SALT = 5


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(spark, f"{shared_folder(spark)}/netweir_scratch", "rows")


class MaterializedFrame:
    """A DataFrame that is computed once and written to Parquet, which truncates its lineage.

    The files are deleted by `discard`, or otherwise when the application exits.
    """

    _options = {"compression": "snappy", **_NO_STATISTICS}

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark)
        rows.write.options(**self._options).parquet(self._folder.path)
        self._folder.remove_at_exit()
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def discard(self) -> None:
        self._folder.remove()


def read_materialized_parts(parts: Sequence[MaterializedFrame]) -> DataFrame:
    """Read several materialized frames with the same schema in a single scan."""
    first_df = parts[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *[part._folder.path for part in parts]
    )


class Lookup(MaterializedFrame):
    """A materialized lookup table that is broadcast in joins if small enough, and shuffled otherwise.

    It is written without compression or dictionary encoding, so the file size reflects the size of
    the data.
    """

    _options = {
        "compression": "none",
        "parquet.enable.dictionary": "false",
        **_NO_STATISTICS,
    }

    def __init__(self, rows: DataFrame):
        super().__init__(rows)
        spark = rows.sparkSession
        broadcast_limit = int(
            spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        self.is_small = Storage(spark).size(self._folder.path) <= broadcast_limit
        self._hot_keys: list[MaterializedFrame] = []

    def hinted(self, subset: DataFrame) -> DataFrame:
        """Add a broadcast or sort-merge join hint to a subset of this lookup, based on the lookup's size."""
        return broadcast(subset) if self.is_small else subset.hint("merge")

    def join(
        self, facts: DataFrame, on: str | Sequence[str] | Column, how: str = "inner"
    ) -> DataFrame:
        """Join `facts` (the left side) with this lookup."""
        return facts.join(
            self.hinted(self.rows),
            on if isinstance(on, (str, Column)) else list(on),
            how,
        )

    def join_spread(
        self,
        facts: DataFrame,
        keys: str | Sequence[str],
        how: str = "inner",
        subset: DataFrame | None = None,
    ) -> DataFrame:
        """Run a skew-tolerant inner, left, semi or anti join with this lookup or a `subset` of it.

        If the join needs a shuffle, each hot key's fact rows are salted across tasks in proportion to
        their count, and its lookup rows are replicated for every salt. This costs an extra scan of the
        fact keys. Hot key detection affects only partitioning, never the result. Streaming input isn't
        salted, since its batch limit bounds the rows per key.
        """
        keys = [keys] if isinstance(keys, str) else list(keys)
        subset = self.rows if subset is None else subset
        if self.is_small or facts.isStreaming:
            return facts.join(self.hinted(subset), keys, how)
        self._hot_keys.append(MaterializedFrame(_hot_keys(facts.select(*keys))))
        hot_keys = broadcast(self._hot_keys[-1].rows)
        num_salts = coalesce("_shares", lit(1))

        def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
            joined = rows.withColumn("_key", xxhash64(*keys)).join(
                hot_keys, "_key", "left"
            )
            return joined.withColumn("_salt", salt).drop("_key", "_shares")

        hashable_cols = [
            facts[index]
            for index, (_, dtype) in enumerate(facts.dtypes)
            if "map<" not in dtype
        ]
        cast_lookup = subset.withColumns(
            {
                key: col(key).cast(facts.schema[key].dataType.simpleString())
                for key in keys
            }
        )
        left = add_salt(facts, pmod(F.hash(*hashable_cols), num_salts))
        right = add_salt(cast_lookup, explode(sequence(lit(0), num_salts - 1)))
        return left.join(self.hinted(right), [*keys, "_salt"], how).drop("_salt")

    def discard(self) -> None:
        super().discard()
        for frame in self._hot_keys:
            frame.discard()


class LargeLookup(Lookup):
    """A lookup that is about as large as the table it is joined to. It is compressed and never broadcast."""

    _options = MaterializedFrame._options

    def __init__(self, rows: DataFrame):
        super().__init__(rows)
        self.is_small = False


def _hot_keys(keys_df: DataFrame) -> DataFrame:
    """Return the hash and salt count of the most frequent keys.

    The result is capped at two keys per task, since no key beyond that can fill half a task.
    """
    num_tasks = parallelism(keys_df.sparkSession)
    sample_counts = (
        keys_df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*keys_df.columns).alias("_key"))
        .count()
    )
    top_keys = (
        sample_counts.filter(col("count") >= 2 * _SAMPLES_PER_SALT)
        .orderBy(desc("count"))
        .limit(2 * num_tasks)
    )
    return top_keys.select(
        "_key",
        least(col("count") / _SAMPLES_PER_SALT, lit(num_tasks))
        .cast("int")
        .alias("_shares"),
    )


class ScratchScope:
    """A context manager that deletes its materialized frames and lookups on exit, such as after a micro-batch."""

    def __init__(self):
        self._stored: list[MaterializedFrame] = []

    def store(self, rows: DataFrame) -> DataFrame:
        return self.adopt(MaterializedFrame(rows)).rows

    def lookup(self, rows: DataFrame) -> Lookup:
        return self.adopt(Lookup(rows))

    def adopt[S: MaterializedFrame](self, frame: S) -> S:
        """Register an existing materialized frame for cleanup when the scope exits."""
        self._stored.append(frame)
        return frame

    def release[S: MaterializedFrame](self, frame: S) -> S:
        """Unregister a materialized frame so that it is not deleted when the scope exits."""
        self._stored.remove(frame)
        return frame

    def __enter__(self) -> ScratchScope:
        return self

    def __exit__(self, *exc_info) -> None:
        for frame in self._stored:
            frame.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame on the executors for the duration of a `with` block. Lost partitions are recomputed."""
    # The cache is read only a few times, so compression isn't worth the cost.
    with scoped_settings(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()
