"""Boilerplate lines by their frequency within a site.

For every host, the pages that contain a line are divided by the host's pages; lines above
a share are boilerplate (menus, footers, banners) and are removed from the host's pages.
Lines are compared without the spaces around them and counted once per page.

Whole copies of a page also repeat its lines. They are known by a hash of their text and
count as one page, so they stay as they are; removing copies is the task of document
deduplication. A page with nothing but boilerplate becomes empty.

Everything runs on built-in functions. Counts are partial aggregates and only hashes of
lines are shuffled, so a host with most of the pages is spread over all tasks. Pages with
a null host or text keep all their lines, and so do lines on fewer than ``min_pages``
different pages, where a share says nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands between two pieces of visible text in a page's source.
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"


def host(url: Column) -> Column:
    """Lower-case host of an address, without user and port; null if it has none."""
    found = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    return F.nullif(F.lower(found), F.lit(""))


def page_text(html: Column) -> Column:
    """Visible text of a page, one line for each stretch between tags."""
    lines = F.transform(F.split(F.regexp_replace(html, MARKUP, "\n"), "\n", -1), lambda x: F.trim(x))
    return F.array_join(F.filter(lines, lambda x: x != ""), "\n")


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def drop_boilerplate(pages: DataFrame, id_col: str, host_col: str, text_col: str = "text",
                     max_share: float = 0.02, min_pages: int = 3) -> DataFrame:
    """The rows and columns of ``pages``, with boilerplate lines removed from the text."""
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(host_col, text_col).alias("text"))
    known = pages.select(key.alias("_page"), F.col(host_col).alias("_host"),
                         F.col(text_col).alias("_text")).filter("_host is not null and _text is not null")
    hashes = F.array_distinct(F.transform(
        F.filter(_lines(F.col("_text")), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(F.trim(x))))
    lines = known.select("_page", "_host", F.explode(hashes).alias("_line"))
    different = (known.select("_host", F.col("_page.text").alias("_copy"), hashes.alias("_lines"))
                 .groupBy("_host", "_copy").agg(F.first("_lines").alias("_lines")))
    totals = different.groupBy("_host").agg(F.count(F.lit(1)).alias("_pages"))
    common = (different.select("_host", F.explode("_lines").alias("_line")).groupBy("_host", "_line").agg(F.count(F.lit(1)).alias("_with"))
              .filter(F.col("_with") >= min_pages).join(totals, "_host")
              .filter(F.col("_with") > max_share * F.col("_pages")).select("_host", "_line"))
    drops = (lines.join(common, ["_host", "_line"]).groupBy("_page")
             .agg(F.collect_set("_line").alias("_drop")))
    kept = F.filter(_lines(F.col(text_col)),
                    lambda x: ~F.array_contains(F.col("_drop"), F.xxhash64(F.trim(x))))
    cleaned = F.array_join(kept, "\n")
    return (pages.withColumn("_page", key).join(drops, "_page", "left")
            .withColumn(text_col, F.when(F.col("_drop").isNull(), F.col(text_col)).otherwise(cleaned))
            .select(*pages.columns))
