"""Drop boilerplate lines: those that many pages of one site share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrade.llm.staging import staged

#: What is trimmed off both ends of a line.
BLANKS = " \t\r\f\v"


def page_lines(html: Column) -> Column:
    """The text lines of a page: markup out, one line per block, blanks trimmed."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", " ")
    text = F.regexp_replace(text, r"(?i)</?(p|div|li|ul|h[1-6]|br|tr|nav|article|title|body|head|footer)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANKS))), lambda line: line != "")


def drop_site_boilerplate(pages: DataFrame, max_ratio: float = 0.3, min_pages: int = 3) -> DataFrame:
    """Pages (``page_id, url, html``) as text without the lines that their host repeats.

    A line goes if more than ``max_ratio`` of its host's pages, and ``min_pages``
    at least, contain it.  Returns ``page_id, url, host, text, n_lines, n_dropped``.
    Each row is a page, repeated rows too.  A page whose url names no host keeps
    all its lines; null html has none.

    A page of n lines adds at most n to its host's counts, so a host has at most
    n / ``max_ratio`` boilerplate lines: they travel to its pages as one short list.
    Both tables are written first: markup is taken out once, and Spark sees whether
    the lists are small enough to go to the pages instead of pages going to them.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    lined = staged(pages.select("page_id", "url", host.alias("host"), page_lines(F.col("html")).alias("lines")), "page-lines")
    # a null line stands for the page itself
    lines = F.concat(F.array(F.lit(None).cast("long")), F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x))))
    counts = (lined.where("host != ''").select("host", F.explode(lines).alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("n")))
    totals = counts.where("line is null").select("host", F.col("n").alias("total"))
    common = staged(counts.where(F.col("line").isNotNull() & (F.col("n") >= min_pages)).join(totals, "host")
                    .where(F.col("n") > F.lit(max_ratio) * F.col("total"))
                    .groupBy("host").agg(F.collect_list("line").alias("common")), "common-lines")
    kept = F.filter("lines", lambda x: ~F.coalesce(F.array_contains("common", F.xxhash64(x)), F.lit(False)))
    return (lined.join(common, "host", "left").withColumn("kept", kept)
            .select("page_id", "url", "host", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).alias("n_dropped")))
