"""The scheduled run: rebuild the report and the outbox for one run date.

Order of work: read every input with its declared schema and check the
unique keys first, so bad input stops the run before anything is written.
Then the report and the outbox are written as one version of the run date and
become visible together: a run stopped midway leaves the earlier outputs in
force, and a rerun replaces both, also by empty ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch import settings
from lullwatch.functions.columns import inactivity_months
from lullwatch.operators import ranking
from lullwatch.plans.report import REPORT_COLUMNS, report_rows
from lullwatch.plans.reminders import compose_outbox, templates_for_join
from lullwatch.sources import schemas
from lullwatch.sources.sinks import fresh_dir
from lullwatch.sources.tables import assert_keys, load
from lullwatch.sources.versions import publish


def nightly_dormancy_run(spark: SparkSession, tables_dir: str, as_of=settings.AS_OF,
                         months=settings.MONTHS, base_url: str = settings.BASE_URL,
                         domain: str = settings.DOMAIN, out_dir: str | None = None) -> DataFrame:
    """Rebuild both outputs for ``as_of`` under ``out_dir``; return rows written to each."""
    for name in schemas.BY_NAME:
        load(spark, tables_dir, name)
    assert_keys(spark, tables_dir, {"profiles": ["id"], "accounts": ["id", "nickname"]})
    templates_for_join(spark, tables_dir)
    months = inactivity_months(months)
    out_dir = out_dir or fresh_dir(spark, "nightly")

    report = ranking.with_position(report_rows(spark, tables_dir, as_of, months),
                                   ranking.inactivity_order())
    outbox = compose_outbox(spark, tables_dir, base_url, domain)
    version = publish(spark, f"{out_dir}/run_date={as_of}",
                      {"report": report.select(*REPORT_COLUMNS), "outbox": outbox})

    def written(output: str) -> DataFrame:
        return spark.read.parquet(f"{version}/{output}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(output).alias("output"), F.col("row_count").cast("bigint"))

    return written("report").unionByName(written("outbox"))
