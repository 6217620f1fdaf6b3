"""Load modes for stored tables on a shared file system.

* **append by new keys**: anti-join the batch against the stored keys, then append. Reruns
  add nothing, and a job that fails before its commit leaves nothing visible.
* **full refresh**: write a complete new *version* folder; readers always take the highest
  committed version (one with Spark's ``_SUCCESS`` marker), so they see either the old or the
  new table, never a partial one. Old versions are left in place.
* **slice replace**: write only the new rows, as one *load*. The version is then a short list
  that names, for every slice, the loads holding its rows; publishing it swaps all slices of
  the load at once, and a load that fails before leaves the table as it was.
* **versioned files**: writing an existing name adds a version instead of overwriting.

Table folders are paths chosen by the caller; nothing here deletes files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.operators.relational import anti_join
from scorelake.session import work_root

VERSION_DIR = "version={n}"
_VERSION_RE = re.compile(r"^version=(\d+)$")
#: The column that numbers loads of a table kept by slices; its rows lie under ``rows``.
LOAD = "__load"
_LOAD_RE = re.compile(rf"^{LOAD}=(\d+)$")
#: Incoming keys up to which stored files are searched by key.
PROBED = 500
#: Characters that Spark escapes in the names of partition folders, besides control characters.
ESCAPED = frozenset("\"#%'*/:=?\\\x7f{[]^")


# ----------------------------------------------------------------------------------------
# file-system helpers (metadata only, on the driver)
# ----------------------------------------------------------------------------------------
def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path names an existing folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and fs.getFileStatus(p).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write committed (``_SUCCESS`` present)."""
    out = []
    for name in list_dirs(spark, root):
        m = _VERSION_RE.match(name)
        if m and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(m.group(1)))
    return sorted(out)


def all_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(m.group(1)) for m in (_VERSION_RE.match(n) for n in list_dirs(spark, root)) if m)


def stored_versions(spark: SparkSession, root: str, key: str) -> DataFrame:
    """The highest version under every ``<root>/<key>=<name>/version=<n>``: ``(<key>, stored)``."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], f"{key} string, stored int")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    part = lambda i: F.regexp_extract("path", f"/{key}=([^/]*)/version=([0-9]+)/", i)
    name = F.url_decode(F.replace(part(1), F.lit("+"), F.lit("%2B")))  # folder names are escaped
    return files.select(name.alias(key), part(2).try_cast("int").alias("n")).groupBy(key).agg(F.max("n").alias("stored"))


def folder_of(key: str, value: str) -> str:
    """The folder that a writer partitioned by ``key`` uses for ``value``."""
    escaped = "".join(f"%{ord(c):02X}" if c in ESCAPED or ord(c) < 32 else c for c in value)
    return f"{key}={escaped}"


def version_path(root: str, n: int) -> str:
    return f"{root}/{VERSION_DIR.format(n=n)}"


# ----------------------------------------------------------------------------------------
# versioned tables
# ----------------------------------------------------------------------------------------
def write_version(df: DataFrame, root: str, fmt: str = "parquet", partition_by: Sequence[str] = (), **options) -> int:
    """Write ``df`` as the next version of the table at ``root``; returns the version number."""
    spark = df.sparkSession
    existing = all_versions(spark, root)
    n = (existing[-1] + 1) if existing else 1
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version_path(root, n))
    return n


def read_current(spark: SparkSession, root: str, schema: T.StructType | None = None, fmt: str = "parquet", **options) -> DataFrame | None:
    """The highest committed version of the table at ``root``; None when there is none."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    path = version_path(root, versions[-1])
    if fmt == "parquet" and is_folder(spark, f"{root}/rows"):
        slices = spark.read.parquet(path)
        if LOAD in slices.columns:
            return _rows_of_slices(slices, root)
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _same_slice(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Whether rows agree in the columns, where null equals null."""
    return reduce(lambda a, b: a & b, [left[f"`{c}`"].eqNullSafe(right[f"`{c}`"]) for c in columns])


def _rows_of_slices(slices: DataFrame, root: str) -> DataFrame:
    """The rows that a list of slices names, from the loads that hold them."""
    rows = slices.sparkSession.read.parquet(f"{root}/rows")
    return rows.join(slices, _same_slice(rows, slices, slices.columns), "left_semi").drop(LOAD)


def full_refresh(df: DataFrame, root: str) -> int:
    """Replace all rows of the table at ``root`` atomically (a new version)."""
    return write_version(df, root)


def _write_load(rows: DataFrame, root: str) -> tuple[DataFrame, int]:
    """Store rows as the next load of the table at ``root``; no reader sees them yet."""
    spark = rows.sparkSession
    taken = [int(m.group(1)) for m in map(_LOAD_RE.match, list_dirs(spark, f"{root}/rows")) if m]
    n = max(taken, default=0) + 1
    path = f"{root}/rows/{LOAD}={n}"
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), n


def _publish(root: str, slice_cols: Sequence[str], stored: DataFrame, load: int, slices: DataFrame | None) -> int:
    """Show the rows of a new load, in place of what ``slices`` (by default those of the load) held before."""
    spark, named = stored.sparkSession, stored.select(*slice_cols).distinct()
    shown = named.withColumn(LOAD, F.lit(load))
    versions = committed_versions(spark, root)
    if versions:
        before = spark.read.parquet(version_path(root, versions[-1]))
        if LOAD not in before.columns:  # written whole so far
            before, first = _write_load(before, root)
            before = before.select(*slice_cols).distinct().withColumn(LOAD, F.lit(first))
        replaced = named if slices is None else slices.select(*slice_cols).distinct()
        shown = before.join(replaced, _same_slice(before, replaced, slice_cols), "left_anti").unionByName(shown)
    return write_version(shown, root)


def replace_where(new_rows: DataFrame, root: str, slice_cols: Sequence[str], slices: DataFrame | None = None) -> int:
    """Replace whole slices of the table at ``root`` and keep every other slice unchanged.

    ``slices`` lists the slice keys being replaced (so a slice can be emptied); by default
    the keys present in ``new_rows``. Only the new rows are written, and all slices change in one step.
    """
    stored, load = _write_load(new_rows, root)
    return _publish(root, list(slice_cols), stored, load, slices)


def append_and_replace(
    added: DataFrame, replacing: DataFrame, root: str, keys: Sequence[str], slices: DataFrame
) -> dict[str, int]:
    """Load one batch into the table at ``root``: new keys are added, whole slices replaced.

    ``slices`` lists the slices that ``replacing`` replaces, even where it brings no rows for them.
    ``added`` rows whose key is stored already, or lacks a value, are left out. Both changes appear
    together. Only new rows are written. Returns ``incoming``, ``written`` and ``total`` row counts.
    """
    spark, added = added.sparkSession, added.dropna(subset=list(keys))
    current = read_current(spark, root)
    new = added if current is None else anti_join(added, current, keys)
    stored, load = _write_load(new.unionByName(replacing).select(*added.columns), root)
    _publish(root, slices.columns, stored, load, slices)
    return {"incoming": added.count() + replacing.count(), "written": stored.count(), "total": read_current(spark, root).count()}


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """An append-mode table, or None when nothing was committed yet."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def any_of(conditions: list[Column]) -> Column:
    """Whether one of the conditions holds, as a tree of little depth."""
    half = len(conditions) // 2
    return any_of(conditions[:half]) | any_of(conditions[half:]) if half else conditions[0]


def rows_with_keys(stored: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The stored rows that can share a key with ``new``.

    A batch of few keys is looked up by value, so files whose Bloom filter or value range rules them all out are
    not read. A larger one meets most files anyway and is compared with all.
    """
    wanted = new.select(*keys).dropna().distinct().limit(PROBED + 1).collect()
    if len(wanted) > PROBED:
        return stored
    same = [reduce(lambda a, b: a & b, [F.col(f"`{k}`") == F.lit(v) for k, v in zip(keys, row, strict=True)]) for row in wanted]
    return stored.filter(any_of(same)) if same else stored.limit(0)


def append_new_keys(new: DataFrame, path: str, keys: Sequence[str] | str, reject_null_keys: bool = True) -> dict[str, int]:
    """Append the rows of ``new`` whose key is not stored yet; never updates stored rows.

    Returns ``incoming``, ``written`` and ``total`` row counts. Several incoming rows with one
    new key are all appended (a batch is not de-duplicated). Every file gets a Bloom filter of its keys.
    """
    spark = new.sparkSession
    keys = [keys] if isinstance(keys, str) else list(keys)
    work_root(spark)
    new = new.checkpoint()  # read several times below
    if reject_null_keys:
        nulls = new.filter(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]))
        if nulls.limit(1).count():
            raise ValueError(f"incoming rows with NULL key {keys}")
    stored = read_stored(spark, path)
    before = stored.count() if stored is not None else 0
    todo = anti_join(new, rows_with_keys(stored, new, keys), keys) if stored is not None else new
    filters = {f"parquet.bloom.filter.enabled#{k}": "true" for k in keys} | {"parquet.bloom.filter.adaptive.enabled": "true"}
    todo.write.mode("append").options(**filters).parquet(path)
    incoming = new.count()
    total = spark.read.parquet(path).count()
    return {"incoming": incoming, "written": total - before, "total": total}


# ----------------------------------------------------------------------------------------
# plain sinks
# ----------------------------------------------------------------------------------------
def csv_sink(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write CSV with a header line and no row index."""
    df.write.mode("errorifexists").option("header", "true").option("sep", sep).csv(path)


def csv_field(c: Column, sep: str = ",") -> Column:
    """One CSV field: quoted (with doubled quotes) when it holds the separator, a quote or a line break."""
    text = F.coalesce(c.cast("string"), F.lit(""))
    needs = text.contains(sep) | text.contains('"') | text.contains("\n") | text.contains("\r")
    return F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def csv_line(values: Column, sep: str = ",") -> Column:
    """An ``array<string>`` rendered as one CSV line."""
    return F.array_join(F.transform(values, lambda v: csv_field(v, sep)), sep, "")


def parquet_snapshot_sink(df: DataFrame, root: str, name: str, run_date: str) -> int:
    """Save ``df`` as ``<root>/<name>_<run_date>``; a rerun on the same date adds a version."""
    return write_version(df, f"{root}/{name}_{run_date}")


def conform_to_schema(df: DataFrame, schema: T.StructType, required: Sequence[str] = ()) -> DataFrame:
    """Select the target's columns by name with casts; a NULL in a required column fails the job."""
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`").cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)
        if f.name in required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)
