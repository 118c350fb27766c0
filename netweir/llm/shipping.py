"""Distribute this package to the executors so that tasks can import it."""

from __future__ import annotations

import io
import threading
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from netweir.plans.stored import create_scratch_folder
from netweir.sources.storage import Storage

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources to shared storage and register them with `addPyFile`, once per application.

    Does nothing if the package was itself imported from an archive.
    """
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        with ZipFile(
            zip_buffer := io.BytesIO(), "w", ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        scratch_folder = create_scratch_folder(spark)
        Storage(spark).write_bytes(
            zip_path := f"{scratch_folder.path}/netweir-sources.zip",
            zip_buffer.getvalue(),
        )
        scratch_folder.remove_at_exit()
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
