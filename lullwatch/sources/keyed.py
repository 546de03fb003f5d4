"""A Parquet table kept current by key: insert, update and delete.

A merge joins the stored rows with the changes and publishes the outcome as
the table's next version, so a merge stopped midway changes nothing. With a
table format that supports ``MERGE INTO`` the same merge would be one statement.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lullwatch.sources.versions import finished, publish


class KeyedTable:
    """Table at ``path`` with unique non-NULL ``key`` and the columns of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.key = key
        self.schema = schema

    def exists(self) -> bool:
        return bool(finished(self.spark, self.path))

    def read(self) -> DataFrame:
        """The stored rows; none before the first write."""
        versions = finished(self.spark, self.path)
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{versions[0]}/rows")

    def create(self, rows: DataFrame) -> None:
        """Store ``rows`` (one per key) as the whole table, replacing any earlier one."""
        publish(self.spark, self.path, {"rows": rows.select(*self.schema.fieldNames())})

    def merge(self, changes: DataFrame,
              values: Callable[[str], Column],
              delete: Column | None = None) -> None:
        """Apply ``changes`` (one row per key) to the stored rows.

        After a full outer join on the key, stored columns are ``old.<name>``
        and changed ones ``new.<name>``; ``values(name)`` gives the result
        column for each non-key column, and rows where ``delete`` is true are
        removed. Keys only in the stored table keep their row unless
        ``values`` or ``delete`` says otherwise.
        """
        old, new = F.col(f"old.{self.key}"), F.col(f"new.{self.key}")
        joined = self.read().alias("old").join(changes.alias("new"), old == new, "full_outer")
        if delete is not None:
            joined = joined.where(new.isNull() | ~F.coalesce(delete, F.lit(False)))
        self.create(joined.select(*[
            F.coalesce(old, new).alias(name) if name == self.key
            else F.when(new.isNull(), F.col(f"old.{name}")).otherwise(values(name)).alias(name)
            for name in self.schema.fieldNames()]))
