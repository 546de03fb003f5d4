"""A table kept current by key, stored as the changes of each batch.

A batch writes only the rows it changed, whatever the size of the table. The
newest row of a key counts. Now and then the rows in force are stored as a new
base, so that a reader never has to go through many batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lullwatch.sources.versions import finished, publish

BASE_AFTER = 20  # batches after which the rows in force are stored together


class ChangeLog:
    """Changes at ``path`` to a table with the unique, non-NULL ``key`` and the columns of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType):
        self.spark, self.path, self.key, self.schema = spark, path, key, schema

    def _stored(self, kind: str) -> dict[int, str]:
        return {int(path.split(f"{kind}=")[1].split("/")[0]): path for path in finished(self.spark, f"{self.path}/{kind}=*")}

    def _parts(self, before: int | None) -> list[tuple[int, str]]:
        """Newest base and the batches after it, of those numbered below ``before``."""
        old = lambda found: {n: path for n, path in found.items() if before is None or n < before}
        bases, batches = old(self._stored("base")), old(self._stored("batch"))
        last = max(bases, default=float("-inf"))
        return [(n, path) for n, path in bases.items() if n == last] + [(n, path) for n, path in batches.items() if n > last]

    def is_empty(self) -> bool:
        """Whether no batch has been stored yet."""
        return not self._parts(None)

    def read(self, before: int | None = None) -> DataFrame:
        """The newest row of every key, as it was before the batch numbered ``before``."""
        parts = self._parts(before)
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        columns = self.schema.fieldNames()
        rows = self.spark.read.schema(T.StructType([*self.schema, T.StructField("_batch", T.LongType())])) \
            .parquet(*(f"{path}/rows" for _, path in parts))
        if len(parts) == 1:
            return rows.select(columns)
        return rows.groupBy(self.key).agg(F.max_by(F.struct(*columns), "_batch").alias("row")).select("row.*")

    def write(self, batch: int, rows: DataFrame) -> None:
        """Store what ``batch`` changed, one row per key. Batches are numbered upwards; a repeated one replaces itself."""
        publish(self.spark, f"{self.path}/batch={batch}", {"rows": rows.select(*self.schema.fieldNames(), F.lit(batch).cast("long").alias("_batch"))})
        if len(self._parts(None)) > BASE_AFTER:
            publish(self.spark, f"{self.path}/base={batch}", {"rows": self.read().withColumn("_batch", F.lit(batch).cast("long"))})
