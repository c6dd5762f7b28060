"""Distribute this package to the executors' Python workers, regardless of how the session was started."""

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from varve.scratch import scratch_root
from varve.sources.storage import Storage

_PACKAGE = Path(__file__).parent
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to current and future executors, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            # If the package was imported from an archive, this finds no files, but --py-files already shipped it.
            for source_file in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(_PACKAGE.parent).as_posix(),
                    source_file.read_bytes(),
                )
        # Executors added later still need the archive, so store it outside any temporary directory.
        archive_path = f"{scratch_root(spark)}/code-{uuid.uuid4().hex}.zip"
        Storage(spark).create_bytes(archive_path, zip_buffer.getvalue())
        sc.addPyFile(archive_path)
        _shipped_app_ids.add(sc.applicationId)
