"""Sinks: whole-table writes into fresh run folders, text reports, and finding the latest run.

Outputs are never overwritten in place.  A job writes into a new run folder (see
:func:`kestrel.session.output_dir`) and marks it complete once every table is written;
:func:`latest_output` returns the newest complete run, so a rerun supersedes the previous one
without deleting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COMPLETE_MARKER = "_COMPLETE"


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to the new folder ``path``.

    With ``sort_by`` the rows are range-partitioned and sorted, so reading the part files in
    name order lists the rows in that order; the sort is distributed, not done in one task.
    """
    if sort_by:
        df = df.orderBy(*sort_by)
    df.write.parquet(path)


def write_text_lines(lines: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Write the first column of ``lines`` as text files, one line per row, in ``sort_by``
    order across the part files."""
    if sort_by:
        lines = lines.orderBy(*sort_by)
    lines.select(lines.columns[0]).write.text(path)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def mark_complete(spark: SparkSession, run_dir: str) -> None:
    """Create the completion marker of a run folder once all of its outputs are written."""
    fs, path = _filesystem(spark, f"{run_dir}/{COMPLETE_MARKER}")
    fs.create(path, False).close()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern, sorted by name (empty when none match)."""
    fs, path = _filesystem(spark, pattern)
    statuses = fs.globStatus(path)
    return sorted(str(status.getPath().toString()) for status in statuses) if statuses else []


def latest_output(spark: SparkSession, base: str) -> str | None:
    """The newest complete run folder under ``base``, or None."""
    runs = glob_paths(spark, f"{base.rstrip('/')}/run-*/{COMPLETE_MARKER}")
    return runs[-1].rsplit("/", 1)[0] if runs else None
