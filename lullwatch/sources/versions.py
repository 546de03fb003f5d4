"""Stored results that are replaced as a whole or not at all.

Every write goes to a new version folder under the result's own folder and
ends with a marker file. Readers take the newest version that has its marker.
A job stopped at any point leaves the earlier version in force, and a result
without rows replaces one with rows. Several tables can share a version, so
they become visible together. Older versions are kept; nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

MARKER = "_FINISHED"


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or ())


def publish(spark: SparkSession, folder: str, tables: Mapping[str, DataFrame], *folder_columns: str,
            check: Callable[[str], None] | None = None) -> str:
    """Write ``tables`` as the next version of ``folder`` and return the version's path.

    Each value of ``folder_columns`` gets a folder of its own in every table.
    ``check`` gets the version's path once all is written; if it raises, the
    version stays unfinished, so nobody reads it.
    """
    earlier = _matching(spark, f"{folder}/version-*")
    number = int(earlier[-1].rpartition("-")[2]) + 1 if earlier else 1
    version = f"{folder}/version-{number:08d}"
    for name, rows in tables.items():
        rows.write.partitionBy(*folder_columns).parquet(f"{version}/{name}")
    if check:
        check(version)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{version}/{MARKER}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()
    return version


def finished(spark: SparkSession, folders: str) -> list[str]:
    """Path of the newest finished version in each folder that matches the pattern ``folders``."""
    newest: dict[str, str] = {}
    for marker in _matching(spark, f"{folders}/version-*/{MARKER}"):
        version = marker.rpartition("/")[0]
        newest[version.rpartition("/")[0]] = version
    return list(newest.values())
