"""Parquet archives keyed by time window, run or scan.

Three layouts are used:

* **Window files** (solar readings): every window is its own Parquet folder at
  the window's archive path, so a reader of one window lists nothing else and
  rewriting a window replaces exactly that folder.
* **Partitioned tables** (forecast runs, satellite scans): ``partitionBy`` with
  dynamic partition overwrite, so a rewrite replaces only the partitions written.
* **Committed appends** (satellite scans, streams): rows carry the id of the
  batch that wrote them and a small commit table lists the finished
  ``(key, batch)`` pairs.  Readers keep only committed rows, so a batch that
  failed half-way is invisible and is simply written again under a new id.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sunvault.session import fresh_dir

# Windows written concurrently: each write is its own Spark job.
WINDOW_WRITE_THREADS = 4
# Archives are zstd-compressed Parquet.
ARCHIVE_CODEC = "zstd"


def is_missing(err: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored at its path."""
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def read_window(spark: SparkSession, root: str, path: str, schema: str) -> DataFrame | None:
    """Rows of one stored window, or None when the window was never written or holds no row.

    A window first built before its data arrived is empty; it must be built again.

    A window counts as stored only when its folder, or one that a stream added inside it, holds the
    ``_SUCCESS`` marker that Spark's output committer writes at job commit, so a folder left
    by a writer that died half-way is treated as absent and written again.
    Only a missing path means "not stored"; any other read error is raised.
    """
    try:
        spark.read.text(f"{root}/{path}/{{_SUCCESS,*/_SUCCESS}}")
        stored = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{root}/{path}")
        return None if stored.isEmpty() else stored
    except AnalysisException as err:
        if is_missing(err):
            return None
        raise


def write_windows(
    df: DataFrame,
    root: str,
    window_col: str = "window_start",
    path_col: str = "path",
) -> list[Row]:
    """Write every window of ``df`` to ``{root}/{path}``; report rows and path per window.

    The rows are first staged once as a table partitioned by path in the shared
    work folder, so each window's write reads only its own partition.  Writing a
    window again overwrites exactly its folder.
    """
    spark = df.sparkSession
    staging = fresh_dir(spark, "staged-windows")
    key = "_window_key"
    (
        df.withColumn(key, F.regexp_replace(F.col(path_col), "[^A-Za-z0-9_.]", "-"))
        .write.partitionBy(key)
        .parquet(staging)
    )
    staged = spark.read.parquet(staging)
    windows = (
        staged.groupBy(key, window_col, path_col).agg(F.count(F.lit(1)).alias("row_count")).collect()
    )
    data_cols = [c for c in df.columns if c not in (window_col, path_col)]

    def write_one(w: Row) -> Row:
        target = f"{root}/{w[path_col]}"
        (
            staged.where(F.col(key) == w[key])
            .select(*data_cols)
            .write.mode("overwrite")
            .option("compression", ARCHIVE_CODEC)
            .parquet(target)
        )
        return Row(**{window_col: w[window_col], "path": w[path_col], "row_count": w["row_count"]})

    with ThreadPoolExecutor(max_workers=WINDOW_WRITE_THREADS) as pool:
        return list(pool.map(write_one, sorted(windows, key=lambda r: r[key])))


def write_window(df: DataFrame, root: str, path: str, window_start, schema: str,
                 window_col: str = "window_start", path_col: str = "path") -> list[Row]:
    """Write rows already cut to one window straight to ``{root}/{path}``; report it.

    With a single window there is nothing to split, so no staging copy is made;
    the row count is read back from the written folder.
    """
    data_cols = [c for c in df.columns if c not in (window_col, path_col)]
    df.select(*data_cols).write.mode("overwrite").option("compression", ARCHIVE_CODEC).parquet(f"{root}/{path}")
    n = df.sparkSession.read.schema(schema).parquet(f"{root}/{path}").count()
    return [Row(**{window_col: window_start, "path": path, "row_count": n})] if n else []


def new_batch_id() -> str:
    """A unique id for one append batch."""
    return uuid.uuid4().hex


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, or an empty one of ``schema`` if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if is_missing(err):
            return spark.createDataFrame([], schema)
        raise


def set_aside(rows: DataFrame, root: str, name: str) -> None:
    """Store what a job leaves out of its result, with the reason, as table ``name`` next to what it keeps."""
    rows.write.mode("append").option("compression", ARCHIVE_CODEC).parquet(f"{root}/{name}")
