"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the operators are written against.  Timestamps are rendered and
# windowed in UTC; adaptive execution coalesces small shuffles and splits
# skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (counts per token, last reading per sensor) grows with
    # the number of keys; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "eddy", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so that windows and rendering are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present.  Only when it is unset on a
    local master is a private folder created and registered, so that local
    runs and tests work without extra configuration.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir() or folder
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="eddy-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one run of a job."""
    base = shared_folder(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Operators that run Python on executors (grouped or mapped pandas
    functions) call this.  It zips the installed package and adds it with
    ``addPyFile``, the same as passing it to ``--py-files``; where the
    package is already installed on the executors it is harmless.
    """
    sc = spark.sparkContext
    if getattr(sc, "_eddy_shipped", False):
        return
    import os
    import zipfile

    import eddy

    pkg_dir = os.path.dirname(os.path.abspath(eddy.__file__))
    out_dir = tempfile.mkdtemp(prefix="eddy-pkg-")
    archive = os.path.join(out_dir, "eddy.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    sc._eddy_shipped = True
