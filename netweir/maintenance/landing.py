"""Land a stream as Avro for fast writes, and serve completed days as Parquet.

The stream's table and checkpoint are never modified. Each rewritten day is a partition of a second table,
labelled with the number of landing files it was built from. A view reads the day from that table while the
file count still matches, and falls back to the landing files otherwise. Readers therefore see every row
exactly once and each day in a single format, even with late-arriving data.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from netweir.maintenance.compaction import TARGET_FILE_BYTES, rewrite_partitions
from netweir.maintenance.file_sets import FileSet
from netweir.sources.storage import ManagedFolder, Storage
from netweir.sources.tables import Table, literal, parse_partition_values, quoted
from netweir.streaming.ingest import ingest_archive
from netweir.workspace import Workspace


@dataclass(frozen=True)
class LandingTable:
    """A streaming sink table partitioned by `flow_day`, and the name of the `view` that readers query."""

    landed: Table
    view: str
    target_bytes: int = TARGET_FILE_BYTES

    def __post_init__(self):
        if self.landed.partition_by != ("flow_day",):
            raise ValueError(
                f"{self.landed.identifier} is not partitioned by flow_day alone"
            )

    @property
    def identifier(self) -> str:
        return replace(self.landed, name=self.view).identifier

    @property
    def finished(self) -> Table:
        name = f"{self.view}_finished"
        return replace(
            self.landed,
            name=name,
            file_format="parquet",
            partition_by=("flow_day", "landed_files"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Refresh and read the view, returning all committed rows with their source `file_format`."""
        for table in (self.landed, self.finished):
            spark.catalog.refreshTable(table.identifier)
        return spark.table(self.identifier)

    def rewrite_days_before(self, spark: SparkSession, open_day: date) -> int:
        """Rewrite the days before `open_day` that have new files and return their count. Skip the null partition."""
        source = FileSet.committed(spark, self.landed)
        sizes = source.sizes()
        self.finished.ensure(
            spark, StructType(list(source.rows.schema)).add("landed_files", "long")
        )
        existing_partitions = set(self.finished.partitions(spark))
        folder = self.finished.location(spark)
        target_names = {
            name: f"{name}/landed_files={size.files}" for name, size in sizes.items()
        }
        days = {
            name: parse_partition_values(name)["flow_day"] or str(open_day)
            for name in sizes
        }
        pending_sizes = {
            name: size
            for name, size in sizes.items()
            if days[name] < str(open_day)
            and target_names[name] not in existing_partitions
        }
        storage = Storage(spark)
        with ManagedFolder(spark, folder, "_rewrite") as staging_dir:
            rewrite_partitions(
                source, pending_sizes, f"{staging_dir}/rows", self.target_bytes
            )
            for name in pending_sizes:
                if not storage.exists(f"{folder}/{target_names[name]}"):
                    storage.move(
                        f"{staging_dir}/rows/{name}", f"{folder}/{target_names[name]}"
                    )
        self.finished.add_partitions(
            spark, map(target_names.get, pending_sizes), folder
        )
        self._define_view(
            spark,
            [
                target
                for name, target in target_names.items()
                if name in pending_sizes or target in existing_partitions
            ],
        )
        return len(pending_sizes)

    def _define_view(
        self, spark: SparkSession, rewritten_partitions: list[str]
    ) -> None:
        columns = ", ".join(map(quoted, spark.table(self.landed.identifier).columns))
        # This subquery lists files without opening them. Spark uses its result for partition pruning on both tables.
        current_partitions_sql = f"""(
            SELECT concat_ws('', collect_list(concat(label, ' '))) FROM (
                SELECT concat(element_at(split(path, '/'), -2), '/landed_files=', count(*)) AS label
                FROM binaryFile.{quoted(self.landed.location(spark))}
                GROUP BY element_at(split(path, '/'), -2)
            ) WHERE label IN ({", ".join(map(literal, ["", *rewritten_partitions]))}))"""
        ddl_command = (
            "ALTER VIEW"
            if spark.catalog.tableExists(self.identifier)
            else "CREATE VIEW"
        )
        spark.sql(
            f"""{ddl_command} {self.identifier} AS
            SELECT {columns}, 'parquet' AS file_format FROM {self.finished.identifier}
            WHERE contains({current_partitions_sql}, concat('flow_day=', flow_day, '/landed_files=', landed_files, ' '))
            UNION ALL
            SELECT {columns}, {literal(self.landed.file_format)} FROM {self.landed.identifier}
            WHERE flow_day IS NULL OR NOT contains({current_partitions_sql}, concat('flow_day=', flow_day, '/'))"""
        )


def avro_landing_to_parquet(
    spark: SparkSession, data_dir: str, open_day: date = date(2025, 3, 10)
) -> DataFrame:
    """Ingest the flow topic as Avro for fast writes, then convert the days before `open_day` to Parquet for readers."""
    workspace = Workspace(spark, "avro_landing_to_parquet")
    table = LandingTable(
        workspace.table("landing", file_format="avro", partition_by=("flow_day",)),
        view="flows",
    )
    ingest_archive(spark, data_dir, table.landed, workspace.catch_up())
    table.rewrite_days_before(spark, open_day)
    return table.read(spark)
