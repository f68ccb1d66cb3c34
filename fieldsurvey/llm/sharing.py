"""Making this package importable on the executors, and keeping their disks free."""

from __future__ import annotations

import gc
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import fieldsurvey


def share_package(spark: SparkSession) -> None:
    """Send the package to the executors, once for each application.

    Operators that run Python on executors import it there. Clusters that
    install it on every machine lose nothing by this.
    """
    name = f"{fieldsurvey.__name__}_package.zip"
    if not any(path.endswith(name) for path in spark.sparkContext.listFiles):
        package = Path(fieldsurvey.__file__).parent
        zipped = shutil.make_archive(str(Path(tempfile.mkdtemp()) / name[:-4]), "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(zipped)


def release_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of earlier steps.

    Spark does so once its driver has collected the objects that stand for them,
    by default every half hour (``spark.cleaner.periodicGC.interval``). Jobs
    with many short steps would pile up files until then.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
