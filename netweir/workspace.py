"""Per-run storage for a job's tables, topics, checkpoints and reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from netweir.sources.storage import ManagedFolder, Storage, shared_folder
from netweir.sources.tables import Table
from netweir.streaming.runner import StreamRun

log = logging.getLogger(__name__)


class Workspace:
    """A new folder in shared storage, and a database of the same name, for one run of `job`."""

    def __init__(self, spark: SparkSession, job: str):
        self._storage = Storage(spark)
        self._folder = ManagedFolder(spark, shared_folder(spark), job)
        self.root = self._folder.path
        self.name = f"{job}_{self.root[-12:]}"
        log.info("%s writes to %s", job, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def holds(self, path: str) -> bool:
        """Return whether `path` is inside the workspace and therefore owned by this run."""
        return self._storage.qualify(path).startswith(f"{self.root}/")

    def remove(self, path: str) -> None:
        """Remove a folder created by this run. Raise `ValueError` for a path outside the workspace."""
        if not self.holds(path):
            raise ValueError(f"{path} wasn't written by this run")
        self._folder.remove(self._storage.qualify(path).removeprefix(self.root))

    def table(self, name: str, **table_options) -> Table:
        """Return a table in this run's database. `table_options` are passed to `Table`."""
        return Table(self.name, name, warehouse=self.root, **table_options)

    def catch_up(self, stream_name: str = "stream") -> StreamRun:
        """Return settings for a stream that stops after reading all available data, with one checkpoint per name."""
        return StreamRun(self.path(f"checkpoints/{stream_name}"), until_caught_up=True)

    def report(self, name: str, df: DataFrame) -> None:
        """Write a side output, such as rejected records, as Parquet alongside the run's tables."""
        path = self.path(f"reports/{name}")
        df.write.parquet(path, compression="zstd")
        log.info("report %s is in %s", name, path)

    def report_figures(self, name: str, metrics: Mapping[str, object]) -> None:
        """Log metrics and write them as JSON alongside the run's tables."""
        metrics_json = json.dumps(metrics)
        self._storage.write_text(self.path(f"reports/{name}.json"), metrics_json)
        log.info("%s: %s", name, metrics_json)
