"""Windowed tables that are replaced as a whole and keep their earlier versions.

A commit first writes its rows as new files under ``data/PIECE/window=KEY`` and then one small file under ``log/version=N``, which lists the
pieces that make up every window.  That file's appearance is the commit: a reader sees the version before it or the one after
it, and a writer that dies leaves nothing visible.  No commit changes a piece, so each version stays readable.  A window that has
gathered many pieces is merged into one by the commit that adds to it; other windows are neither read nor written.  One writer at a time may commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunvault.sources import archive

LOG_SCHEMA = "window string, piece string, changed boolean, version int"
#: Pieces of a window that are merged into one.
MERGE_FROM = 4


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of every window in every version, and whether that version ``changed`` the window.

    There is a row per version, window and piece, so the log is small and grows with the number of windows, not of rows.
    """
    return archive.read_or_empty(spark, f"{root}/log", LOG_SCHEMA).where(F.col("piece").isNotNull())


def latest_version(spark: SparkSession, root: str) -> int:
    """Number of the last committed version; 0 if there is none."""
    return archive.read_or_empty(spark, f"{root}/log", LOG_SCHEMA).agg(F.max("version")).first()[0] or 0


def read_pieces(spark: SparkSession, root: str, schema: str, pieces: list[tuple[str, str]]) -> DataFrame:
    """Rows of some pieces, given as (window, piece), with their ``window`` and ``piece``; opens no other file."""
    if not pieces:
        return spark.createDataFrame([], f"{schema}, piece string, window string")
    paths = sorted(f"{root}/data/piece={piece}/window={window}" for window, piece in set(pieces))
    return spark.read.schema(f"{schema}, piece string, window string").option("basePath", f"{root}/data").parquet(*paths)


def read_version(spark: SparkSession, root: str, schema: str, version: int | None = None, windows: list[str] | None = None) -> DataFrame:
    """Rows of a committed version, the latest by default, with their ``window``; of some ``windows`` only if given."""
    log = read_log(spark, root).where(F.col("version") == (latest_version(spark, root) if version is None else version))
    if windows is not None:
        log = log.where(F.col("window").isin(windows))
    return read_pieces(spark, root, schema, [(r["window"], r["piece"]) for r in log.collect()]).drop("piece")


def _write_piece(rows: DataFrame, root: str) -> tuple[str, list[str]]:
    """Write ``rows`` as one new piece of each of their windows; its name and the windows it has rows of."""
    piece = archive.new_batch_id()
    path = f"{root}/data/piece={piece}"
    # Files of an even size, however unlike the windows are.
    rows.hint("rebalance", "window").write.option("compression", archive.ARCHIVE_CODEC).partitionBy("window").parquet(path)
    written = archive.read_or_empty(rows.sparkSession, path, "window string").distinct().collect()
    return piece, [r["window"] for r in written]


def commit(rows: DataFrame, root: str, schema: str, replace: bool = False, merge_from: int = MERGE_FROM) -> int:
    """Add ``rows``, which have a ``window`` besides the columns of ``schema``, as the next version; returns its number.

    With ``replace``, they take the place of all earlier rows of their windows.  Without rows the new version equals the one before.
    """
    spark = rows.sparkSession
    before = latest_version(spark, root)
    held: dict[str, list[str]] = {}
    for r in read_log(spark, root).where(F.col("version") == before).collect():
        held.setdefault(r["window"], []).append(r["piece"])
    piece, changed = _write_piece(rows, root)
    for window in changed:
        held[window] = [piece] if replace else [*held.get(window, []), piece]
    crowded = [w for w in changed if len(held[w]) >= merge_from]
    if crowded:
        merged, _ = _write_piece(read_pieces(spark, root, schema, [(w, p) for w in crowded for p in held[w]]).drop("piece"), root)
        held.update({w: [merged] for w in crowded})
    # A version without any window still has a line.
    log = [(w, p, w in changed) for w, pieces in held.items() for p in pieces] or [(None, None, False)]
    path = f"{root}/log/version={before + 1}"
    spark.createDataFrame(log, "window string, piece string, changed boolean").coalesce(1).write.parquet(path)
    return before + 1
