"""Lines that a site repeats on many of its pages: menus, footers, notices.

The frequency of a line is relative to its site: the pages that hold it,
divided by all pages of the site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lullwatch.llm.frames import read_table, stored

MAX_RATIO = 0.05  # a line on a larger share of a site's pages is boilerplate
WHITE = " \t\r\x0b\x0c"  # a line of nothing else is blank
MIN_PAGES = 5  # a line on fewer pages never is, however small the site


def _line_hashes(text: Column) -> Column:
    """Hashes of the different lines that aren't blank."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def boilerplate_lines(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """``(site, lines)``: per site a map from a boilerplate line's hash to the first page with it.

    A site has at most its mean number of lines per page, divided by
    ``max_ratio``, of such lines. Blank lines are left out.
    """
    pages = docs.select(F.col(site).alias("site"), F.col("doc_id").alias("page"), "text")
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    held = pages.select("site", "page", F.explode(_line_hashes(F.col("text"))).alias("line")) \
        .groupBy("site", "line").agg(F.count("*").alias("found"), F.min("page").alias("first")) \
        .where(F.col("found") >= min_pages)
    return held.alias("h").join(totals.alias("t"), F.col("h.site").eqNullSafe(F.col("t.site"))) \
        .where(F.col("found") > max_ratio * F.col("pages")) \
        .groupBy("h.site").agg(F.map_from_entries(F.collect_list(F.struct("line", "first"))).alias("lines"))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO,
                     min_pages: int = MIN_PAGES, keep_first: bool = False) -> DataFrame:
    """``docs`` without boilerplate lines, plus ``dropped_lines``, their number in each document.

    With ``keep_first``, the page with the smallest ``doc_id`` keeps the line, so
    each text stays in the corpus once even if a site consists of copies. All documents are
    returned, also those left empty. NULL texts stay NULL; documents without
    a site count as one site; an empty table gives an empty result.
    """
    common = stored(boilerplate_lines(docs, site, max_ratio, min_pages), "boilerplate") \
        .select(F.col("site").alias("_site"), F.col("lines").alias("_common"))
    lines = F.split("text", "\n")
    first = lambda line: F.element_at("_common", F.xxhash64(line))
    kept = F.when(F.col("_common").isNull(), lines) \
        .otherwise(F.filter(lines, lambda line: first(line).isNull() | (F.lit(keep_first) & (first(line) == F.col("doc_id")))))
    return docs.join(common, F.col(site).eqNullSafe(F.col("_site")), "left") \
        .withColumn("_kept", kept) \
        .withColumn("dropped_lines", F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0))) \
        .withColumn("text", F.array_join("_kept", "\n")) \
        .drop("_site", "_common", "_kept")


def documents_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without its source's boilerplate, and how many lines went."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs).select("doc_id", "source", "dropped_lines", "text")
