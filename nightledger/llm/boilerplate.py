"""Drop lines that most pages of a site repeat.

For each host, the share of its pages that contain a line tells menus and notices from content. The share is
relative to the site, so a line common on the web but rare on a site stays. Hosts are aggregated with map-side
combining; at a given ratio a host has only so many such lines (lines per page divided by the ratio), so its list
travels to its pages however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.url_filter import host_and_path
from nightledger.session import with_known_size

#: Elements whose content is no text, comments, and tags that end a line.
HIDDEN = r"(?is)<(script|style|head)\b.*?</\1\s*>|<!--.*?-->"
BREAKS = r"(?i)</?(?:p|div|br|li|ul|ol|nav|h[1-6]|tr|td|table|article|section|header|footer|aside)\b[^>]*>"
#: What is trimmed off lines.
BLANKS = " \t\n\x0b\f\r"
TAGS = r"<[^>]*>"


def html_lines(html: Column) -> Column:
    """Visible lines of a page: text between elements that break lines. Null has none."""
    visible = F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, " ")
    lines = F.split(F.regexp_replace(F.regexp_replace(visible, BREAKS, "\n"), TAGS, ""), "\n+")
    return F.filter(F.transform(lines, lambda line: F.btrim(line, F.lit(BLANKS))), lambda line: line != "")


def drop_boilerplate_lines(
    pages: DataFrame, lines: Column, host: Column, id_col: str, max_share: float = 0.3, least_pages: int = 2
) -> DataFrame:
    """One row per row of `pages`: id, host, text (its remaining lines), n_lines and n_dropped.

    A line goes if more than `max_share` of the host's pages have it, and at least `least_pages` do: a line on one
    page alone is no repeat. Repeats on one page count once. Rows count as pages even if they repeat an id; a null
    host is a host of its own.
    """
    # Parsing costs the most, so it happens once; what follows reads only the columns it needs.
    split = with_known_size(pages.select(F.col(id_col), host.alias("host"), lines.alias("lines")))
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    seen = split.select("host", F.explode(hashes).alias("line")).groupBy("host", "line").agg(F.count("*").alias("with_line"))
    totals = split.groupBy("host").agg(F.count("*").alias("pages"))
    common = seen.where(F.col("with_line") >= least_pages).alias("s").join(totals.alias("t"), F.col("s.host").eqNullSafe(F.col("t.host")))
    repeated = common.where(F.col("with_line") > max_share * F.col("pages")).groupBy(F.col("s.host").alias("site")).agg(F.collect_list("line").alias("common"))
    marked = split.join(with_known_size(repeated), F.col("host").eqNullSafe(F.col("site")), "left")
    left = F.filter("lines", lambda line: ~F.coalesce(F.array_contains(F.col("common"), F.xxhash64(line)), F.lit(False)))
    kept = marked.withColumn("left", left)
    return kept.select(id_col, "host", F.array_join("left", "\n").alias("text"), F.size("lines").alias("n_lines"), (F.size("lines") - F.size("left")).alias("n_dropped"))


def page_lines_without_boilerplate(pages: DataFrame, max_share: float = 0.3) -> DataFrame:
    """drop_boilerplate_lines for raw web pages with page_id, url and html."""
    return drop_boilerplate_lines(pages, html_lines(F.col("html")), host_and_path(F.col("url"))[0], "page_id", max_share)
