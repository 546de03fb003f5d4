"""Readers for the input tables.

A source is either a DataFrame (used as is), the name of a catalog table, or a
path. Paths are checked against the declared schema from the file footers
before any data is read, so a mismatching file fails fast and cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lullwatch.sources import schemas


class SchemaMismatch(ValueError):
    """A file's columns do not match the declared schema."""


class DuplicateKey(ValueError):
    """A column declared unique holds a value twice."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet file or folder per table."""
    return os.path.join(tables_dir, f"{name}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise SchemaMismatch if a declared column is missing or has another type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_table(spark: SparkSession, source, schema: T.StructType,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``source`` bound to ``schema`` and keep ``columns`` (all by default).

    Selecting columns here lets Parquet read only those columns.
    """
    if isinstance(source, DataFrame):
        df = source
        check_schema(df.schema, T.StructType(
            [f for f in schema.fields if columns is None or f.name in columns]),
            "DataFrame")
    elif "/" not in source and spark.catalog.tableExists(source):
        df = spark.table(source)
        check_schema(df.schema, schema, source)
    else:
        # Footers only: no data is scanned to learn the file schema. The
        # checked DataFrame is the one returned, so the files are listed once.
        df = spark.read.parquet(source)
        check_schema(df.schema, schema, source)
    return df.select(*(columns or schema.fieldNames()))


def load(spark: SparkSession, tables_dir: str, name: str,
         columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from a folder of tables with its declared schema."""
    return read_table(spark, table_path(tables_dir, name), schemas.BY_NAME[name], columns)


def scan_profiles(spark, source, columns=None) -> DataFrame:
    """Identities, local or remote."""
    return read_table(spark, source, schemas.PROFILES, columns)


def scan_accounts(spark, source, columns=None) -> DataFrame:
    """Local logins; ``id`` equals the profile id."""
    return read_table(spark, source, schemas.ACCOUNTS, columns)


def scan_notices(spark, source, columns=None) -> DataFrame:
    """Posts, the large fact table."""
    return read_table(spark, source, schemas.NOTICES, columns)


def scan_activity(spark, source, columns=("profile_id", "created")) -> DataFrame:
    """Author and time of each post: the two notice columns the inactivity report reads."""
    return read_table(spark, source, schemas.NOTICES, list(columns))


def scan_requests(spark, source, columns=None) -> DataFrame:
    """Reminder requests, one row per click (possibly delivered twice)."""
    return read_table(spark, source, schemas.REMINDER_REQUESTS, columns)


def scan_templates(spark, source, columns=None) -> DataFrame:
    """Reminder mail templates, one row per language."""
    return read_table(spark, source, schemas.MAIL_TEMPLATES, columns)


def assert_unique_columns(df: DataFrame, keys: list[str], what: str) -> None:
    """Fail if any column in ``keys`` repeats a value in ``df`` (NULL counts as a value).

    One aggregation with one grouping set per column, combined on each task
    before the shuffle, so a table with two unique columns is scanned once;
    only one offending value (if any) comes back to the driver.
    """
    flags = [F.grouping(k).alias(f"_g{i}") for i, k in enumerate(keys)]
    dup = (df.groupingSets([[k] for k in keys], *keys)
             .agg(F.count(F.lit(1)).alias("n"), *flags)
             .where(F.col("n") > 1).limit(1).collect())
    if dup:
        row = dup[0]
        key = next(k for i, k in enumerate(keys) if row[f"_g{i}"] == 0)
        raise DuplicateKey(f"{what}.{key} repeats, e.g. {row[key]!r} x{row['n']}")


def assert_unique(df: DataFrame, key: str, what: str) -> None:
    """Fail if ``key`` repeats in ``df``."""
    assert_unique_columns(df, [key], what)


def assert_keys(spark: SparkSession, tables_dir, checks: dict[str, list[str]]) -> None:
    """Fail if any declared-unique column repeats, e.g. ``{"accounts": ["id", "nickname"]}``.

    One pass per table. Run before anything is written, so bad input leaves
    earlier output intact.
    """
    for name, keys in checks.items():
        assert_unique_columns(load(spark, tables_dir, name, keys), keys, name)


class MissingDefault(ValueError):
    """The templates lack the default language."""


def check_templates(templates: DataFrame, default_language: str) -> int:
    """Templates must be unique by language and include ``default_language``.

    One aggregation answers both checks and also returns the number of rows,
    so a caller can decide on a broadcast without another pass.
    """
    per_language = templates.groupBy("language").agg(F.count(F.lit(1)).alias("n"))
    stats = per_language.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.max("n").alias("most"),
        F.max_by("language", "n").alias("repeated"),
        F.coalesce(F.max(F.col("language") == F.lit(default_language)), F.lit(False)).alias("has_default"),
    ).first()
    if stats["most"] is not None and stats["most"] > 1:
        raise DuplicateKey(f"mail_templates.language repeats, e.g. {stats['repeated']!r} x{stats['most']}")
    if not stats["has_default"]:
        raise MissingDefault(f"mail_templates has no '{default_language}' row")
    return stats["rows"]
