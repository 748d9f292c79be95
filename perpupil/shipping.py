"""Distribute this library to the executors' Python workers, where it may not be installed."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from perpupil import files
from perpupil.scratch import get_application_dir

_ARCHIVE_NAME = "perpupil-sources.zip"
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's source files to the executors, once per application.

    Does nothing if the library was imported from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    with _shipping_lock:
        if package_dir.is_dir() and not any(
            path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles
        ):
            app_dir = get_application_dir(spark)
            files.write_bytes(spark, app_dir, _ARCHIVE_NAME, _zip_package(package_dir))
            spark.sparkContext.addPyFile(f"{app_dir}/{_ARCHIVE_NAME}")


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    return buffer.getvalue()
