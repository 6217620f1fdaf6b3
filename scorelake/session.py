"""Session helpers: shipping the package to Python workers and locating the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED_KEY = "scorelake.shipped"


def build_session(master: str = "local[*]", app_name: str = "scorelake", **conf: str) -> SparkSession:
    """Create a session with settings suited to page and file extraction.

    Arrow batches are kept small because one row can hold a whole web page or workbook.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``scorelake`` importable on Python workers (once per Spark context)."""
    sc = spark.sparkContext
    if sc.getLocalProperty(_SHIPPED_KEY) == "1" or getattr(sc, "_scorelake_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="scorelake-pyfiles-")
    zip_path = os.path.join(out_dir, "scorelake.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(zip_path)
    sc._scorelake_shipped = True


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints: ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system (a missing setting is an error).
    In a local session where it is unset, a fresh folder is created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
        root = tempfile.mkdtemp(prefix="scorelake-work-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
