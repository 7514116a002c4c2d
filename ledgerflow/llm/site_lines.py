"""Boilerplate lines: lines that many of a site's pages carry, above all headers and footers.

For each site the pages that contain a line are divided by all pages of the site. A line above the
boilerplate ratio is dropped from every page of that site. A line above the much lower header ratio is
dropped too if it mostly stands in a header or footer: only lines as common lie between it and the top
or end of the page, and they don't make up most of the page. So a licence note on one page in fifty goes,
while a short sentence that as many texts happen to use, or a line of a much copied article, stays. Copies
of one page count as one page, so a page that was stored many times doesn't become boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.staging import staged, table


def line_key(line: Column) -> Column:
    """Hash of a line without the white space around it; null for a blank line."""
    bare = F.regexp_replace(line, "^[ \\t-\\r]+|[ \\t-\\r]+$", "")
    return F.when(bare != "", F.xxhash64(bare))


def common_lines(pages: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """Lines on more than ``ratio`` of a site's pages, and on ``least_pages`` or more.

    ``pages`` has ``site``, ``page`` (a hash of the text) and ``keys`` (hashes of its lines). Returns
    ``site, key, pages, site_pages``.
    """
    lines = pages.select("site", "page", F.explode(F.array_distinct("keys")).alias("key"))
    counted = lines.groupBy("site", "key").agg(F.count_distinct("page").alias("pages"))
    sites = pages.groupBy(F.col("site").alias("of_site")).agg(F.count_distinct("page").alias("site_pages"))
    return (
        counted.where(F.col("pages") >= least_pages)
        .join(sites, F.col("site").eqNullSafe(F.col("of_site")))
        .where(F.col("pages") > ratio * F.col("site_pages"))
        .select("site", "key", "pages", "site_pages")
    )


def line_places(pages: DataFrame, common: DataFrame) -> DataFrame:
    """Where common lines stand: ``site, page, key, often, outer``, one row per page and line.

    ``often`` comes from ``common``; ``outer`` tells whether the line is in the page's header or footer.
    """
    found = (
        pages.select("site", "page", F.size("keys").alias("lines"), F.posexplode("keys").alias("at", "key"))
        .join(common.select(F.col("site").alias("in_site"), "key", "often"), "key")
        .where(F.col("site").eqNullSafe(F.col("in_site")))
        .groupBy("site", "page")
        .agg(F.max("lines").alias("lines"), F.sort_array(F.collect_set(F.struct("at", "key", "often"))).alias("found"))
    )
    # The nth common line is the nth line of the page only if all lines before it are common; so from the end.
    n = F.size("found")
    placed = F.transform(
        "found",
        lambda x, i: F.struct(
            x["key"].alias("key"), x["often"].alias("often"),
            ((2 * n <= F.col("lines")) & ((x["at"] == i) | (F.col("lines") - x["at"] == n - i))).alias("outer"),
        ),
    )
    return (
        found.select("site", "page", F.explode(placed).alias("x")).select("site", "page", "x.*")
        .groupBy("site", "page", "key").agg(F.max("often").alias("often"), F.max("outer").alias("outer"))
    )


def drop_boilerplate(
    docs: DataFrame, site: str = "source", ratio: float = 0.1, header_ratio: float = 0.01, least_pages: int = 5
) -> DataFrame:
    """``docs`` with boilerplate lines removed from ``text``, and ``dropped_lines``, how many went.

    All other columns and all rows stay; ``n_chars``, if there, follows the new text, and an earlier
    ``dropped_lines`` is replaced. A text may end
    up empty. Null texts stay null, rows without a site form one site, and a site with fewer than
    ``least_pages`` different pages has no boilerplate.
    """
    keys = F.array_compact(F.transform(F.split("text", "\n"), line_key))
    pages = staged(
        docs.select(F.col(site).alias("site"), F.xxhash64("text").alias("page"), keys.alias("keys")).where("keys is not null"),
        "page-lines",
    )
    often = F.col("pages") > ratio * F.col("site_pages")
    common = staged(common_lines(pages, min(ratio, header_ratio), least_pages).withColumn("often", often), "common-lines")
    places = staged(line_places(pages, common), "line-places")
    found = places.groupBy(F.col("site").alias("in_site"), "key").agg(
        (F.max("often") | (F.count_if("outer") > F.count("*") / 2)).alias("boilerplate")
    )
    # Each page that has such lines, with their keys; equal texts of one site share the row.
    hits = (
        places.join(staged(found.where("boilerplate"), "boilerplate"), "key")
        .where(F.col("site").eqNullSafe(F.col("in_site")))
        .groupBy(F.col("site").alias("_site"), F.col("page").alias("_page")).agg(F.collect_set("key").alias("_drop"))
    )
    marked = docs.join(hits, (F.xxhash64("text") == F.col("_page")) & F.col(site).eqNullSafe(F.col("_site")), "left")
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.coalesce(F.array_contains("_drop", line_key(x)), F.lit(False)))
    new = marked.withColumn("_kept", F.when(F.col("_drop").isNotNull(), kept))
    text = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n"))
    dropped = F.when(F.col("_drop").isNull(), F.lit(0)).otherwise(F.size(F.split("text", "\n")) - F.size("_kept"))
    new = new.withColumn("_text", text).withColumn("_dropped", dropped)
    columns = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return new.select(
        *[columns[c].alias(c) if c in columns else F.col(c) for c in docs.columns if c != "dropped_lines"],
        F.col("_dropped").alias("dropped_lines"),
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the headers, footers and other lines that many of its source's documents share."""
    return drop_boilerplate(table(spark, data_dir, "documents"))
