"""Small helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from scorelake.session import ship_package, work_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, with this package available to Python workers."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(taken: Iterable[str], base: str) -> str:
    """``base``, with underscores appended until no column (in any case) has that name."""
    used = {c.lower() for c in taken}
    while base.lower() in used:
        base += "_"
    return base


def stored(df: DataFrame) -> DataFrame:
    """The same rows read back from the session's shared checkpoint folder, so they are computed once."""
    work_root(df.sparkSession)
    return df.checkpoint()


def make_folder(folder: str) -> None:
    """Create a shared folder given as URI or path."""
    store, root = file_store(folder)
    store.create_dir(root, recursive=True)


def file_store(folder: str):
    """The file system of a folder given as URI or path, and the folder's path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def write_file(folder: str, name: str, data: bytes) -> None:
    """Write a file into a shared folder given as URI or path; a repeated attempt replaces it whole."""
    store, root = file_store(folder)
    part = f"{root}/_{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part, compression=None) as out:
        out.write(data)
    store.move(part, f"{root}/{name}")
