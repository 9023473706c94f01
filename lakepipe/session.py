"""Session settings and working folders.

Every job that writes intermediate or output data asks ``work_dir`` for a
fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  Only when that setting is missing on a local
master does the library create a private temporary folder and register it,
which is what happens in unit tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the jobs are written against.  UTC keeps timestamp parsing and
# rendering independent of the machine; AQE coalesces small shuffle
# partitions and splits skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
}


def build_session(master: str | None = None, app_name: str = "lakepipe",
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  If
    neither is set and the master is local, a private temporary folder is
    created and registered; on a cluster the setting is required.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that "
            "every executor can reach before running lakepipe jobs")
    root = tempfile.mkdtemp(prefix="lakepipe-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job (not yet created)."""
    return f"{checkpoint_root(spark)}/lakepipe/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a one-file Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one input table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


_SHIPPED: set = set()


def ship_package(spark: SparkSession, module) -> None:
    """Make a pure-Python package importable in the executors' Python workers.

    Zips the package that ``module`` belongs to into the shared checkpoint
    folder and adds it with ``addPyFile`` (once per session).  Needed when
    the code is not installed on the executors, e.g. when it runs from a
    source checkout; clusters that install the package can skip it.
    """
    import importlib
    import io
    import os
    import zipfile

    from lakepipe import storage

    top = module.__name__.split(".")[0]
    key = (id(spark.sparkContext), top)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(importlib.import_module(top).__file__))
    base = os.path.dirname(pkg_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for f in sorted(files):
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, base))
    target = f"{checkpoint_root(spark)}/lakepipe/code/{top}-{uuid.uuid4().hex[:8]}.zip"
    storage.write_bytes_exclusive(spark, target, buffer.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
