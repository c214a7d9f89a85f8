"""Distribute this package to executors so that their Python workers can import it."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from vanelake.storage import generate_unique_path, write_file

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and ship it to the executors, once per application.

    The archive is written to shared storage so that executors started later can also fetch it.
    """
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    # A package imported from an archive was already submitted with the application.
    if context in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    archive_path = write_file(
        spark, f"{generate_unique_path(spark, package_dir.name)}.zip", buffer.getvalue()
    )
    context.addPyFile(archive_path)
    _shipped_contexts.add(context)
