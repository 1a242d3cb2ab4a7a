"""Make this package importable in the executors' Python workers, whether or not it is installed there."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from fleetlens.storage import write_scratch_file

_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to current and future executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    # If the package is not a directory, it was submitted as an archive that the executors already have.
    if sc in _SHIPPED_CONTEXTS or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    sc.addPyFile(write_scratch_file(spark, ".zip", buffer.getvalue()))
    _SHIPPED_CONTEXTS.add(sc)
