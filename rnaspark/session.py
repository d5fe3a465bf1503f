"""Session helpers: a tuned SparkSession builder and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rnaspark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time.

    ``master`` is left to the launcher (``spark-submit``) when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    set with ``setCheckpointDir``). Only a local-mode session without one gets
    a fresh folder of its own; a cluster session without one is an error,
    because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="rnaspark-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared work folder for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/rnaspark-work/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(place)) if files.exists(place) else []


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Renames a file or folder within its file system, making the folder it goes to."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = make(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(make(target).getParent())
    if not files.rename(make(source), make(target)):
        raise OSError(f"can't move {source} to {target}")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``rnaspark`` importable in Python workers (once per context).

    Python tasks (``mapInArrow`` scoring) unpickle objects defined in this
    package, so executors need it on their path; ``addPyFile`` distributes a
    zip of the package from the driver.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="rnaspark-package-")
    archive = shutil.make_archive(os.path.join(staging, "rnaspark"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="rnaspark")
    sc.addPyFile(archive)
    _SHIPPED.add(key)


# Tables that this process has written with ``materialize`` and not deleted yet.
_WRITTEN: list[str] = []


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` as a Parquet table under the shared work folder and read
    it back: later passes (iterative fits, repeated scans) read the compact
    table instead of recomputing the plan, and lost executors recompute
    nothing upstream of it."""
    path = work_path(spark, name)
    _WRITTEN.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes at its end the tables that ``materialize`` has written since its
    start, in any thread of this process, also after a failure. Results may read
    them, so write what is to be kept inside the block. Stored examples, models,
    submissions and other outputs of jobs stay."""
    before = len(_WRITTEN)
    try:
        yield
    finally:
        make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for path in _WRITTEN[before:]:
            make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(make(path), True)
        del _WRITTEN[before:]
