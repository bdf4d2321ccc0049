"""Air-quality weekly archive: complete each week's files in the landing area."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunvault.operators import landing
from sunvault.sources import archive
from sunvault.sources.tables import SCHEMAS


@dataclass
class WeekResult:
    report: DataFrame      # per week: held, missing, total bytes, complete (before fetching)
    fetched: DataFrame     # per fetched file: target, ok, attempts, size_bytes, error


def land(fetched: DataFrame, landing_root: str) -> None:
    """Append successfully fetched files to the landing table (``path``, size, time, content)."""
    (
        fetched.where("ok")
        .select(F.col("target").alias("path"), "size_bytes", F.current_timestamp().alias("modified_at"), "content")
        .write.mode("append")
        .parquet(landing_root)
    )


def complete_weeks(
    weeks: DataFrame,
    files: DataFrame,
    landing_root: str,
    opener: Callable[[str], bytes] | None = None,
    retries: int = 5,
) -> WeekResult:
    """Report each week's files, then fetch only the targets not yet held and land them.

    Targets already held (landed and non-empty) are skipped; each fetched
    file's size is reported.  ``opener`` reads a request and returns the file
    (the provider's client, in production).
    """
    manifest = landing.cams_manifest(weeks)
    report = landing.cams_weekly_archive(manifest, files)
    todo = landing.pending_files(manifest, files).where(F.col("status") == "to_fetch")
    fetched = landing.fetch_files(todo, retries=retries, opener=opener)
    fetched = fetched.checkpoint()
    land(fetched, landing_root)
    return WeekResult(report, fetched.drop("content"))


def complete_from_answers(manifest: DataFrame, files: DataFrame, answers: DataFrame, landing_root: str) -> DataFrame:
    """Land each missing target of ``manifest`` whose provider has answered in full; report the weeks as they are then.

    ``files`` is the index of what has landed before.  Fetched files are stored under ``landing_root``, a part of the same landing area, and count
    from then on: a second run fetches nothing that is held.  Targets that their provider doesn't know stay missing.
    """
    spark = manifest.sparkSession
    landed = archive.read_or_empty(spark, landing_root, SCHEMAS["landed_files"]).select("path", "size_bytes")
    known = files.select("path", "size_bytes").unionByName(landed)
    land(landing.fetch_answers(answers.join(manifest.select("target"), "target", "left_semi"), known), landing_root)
    landed = archive.read_or_empty(spark, landing_root, SCHEMAS["landed_files"]).select("path", "size_bytes")
    return landing.cams_weekly_archive(manifest, files.select("path", "size_bytes").unionByName(landed)).select(
        "week_start", "held", "missing", "total_bytes", "complete"
    )
