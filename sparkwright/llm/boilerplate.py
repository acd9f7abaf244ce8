"""Removal of boilerplate lines by how common they are on their own site.

A line is boilerplate where the share of its site's pages that contain it
exceeds a ratio, not counting the first few of them. Copies of a text are one
page, so a document is not taken for boilerplate because it repeats. Nor is one
with slightly edited copies: a page that such lines make up for the most part is
a copy and not a template with a story of its own, and all copies of a site count
as one page when its lines are judged a second time.

Everything here is DataFrame functions: copies are merged before and after their
shuffle, and the lines to drop travel back as one short list per site (a page
holds few lines, so few of them can be on a notable share of the pages).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.llm.tables import WORD
from sparkwright.operators.layout import stored

#: Share of a site's pages above which a line is boilerplate. Menus and footers
#: of one section or language are on a few hundredths of a site; below that,
#: whole paragraphs of lightly edited copies are as common.
MAX_SHARE = 0.02
#: Pages a line must be on before it can be boilerplate, so that the lines of
#: a site with a page or two are kept. Only from this page on do a line's pages
#: count towards the share, which asks for more of them on small sites.
MIN_PAGES = 3
#: Share of a page's words above which its common lines make it a copy.
COPY_SHARE = 0.5


def line_key(line: Column) -> Column:
    """Two 64-bit hashes of a line without the spaces around it, or null for a
    blank line."""
    bare = F.trim(line)
    return F.when(
        bare != "", F.struct(F.xxhash64(bare).alias("x"), F.xxhash64(F.lit(1), bare).alias("y"))
    )


def page_lines(text: Column) -> Column:
    """The lines of a text column, blank ones included."""
    return F.split(text, "\n", -1)


def in_list(line: Column, lines: Column) -> Column:
    """Whether a line's key is in a list of keys, which can be null."""
    return F.coalesce(F.array_contains(lines, line_key(line)), F.lit(False))


def common_lines(pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """Per site: ``lines``, those on more than ``max_share`` of its pages.

    ``pages``: ``site``, ``page`` and the distinct keys of its lines, ``keys``;
    rows of one page add up to one."""
    sites = stored(
        pages.select("site", "page").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("pages")),
        "site-pages",
    )
    counts = stored(
        pages.select("site", "page", F.explode("keys").alias("line"))
        .where(F.col("line").isNotNull())
        .distinct()
        .groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("pages_with"))
        .where(F.col("pages_with") >= min_pages),
        "line-pages",
    )
    totals = sites.withColumnRenamed("site", "of_site")
    common = counts.join(totals, F.col("site").eqNullSafe(F.col("of_site"))).where(
        F.col("pages_with") - (min_pages - 1) > max_share * F.col("pages")
    )
    return stored(common.groupBy("site").agg(F.collect_list("line").alias("lines")), "site-lines")


def boilerplate_lines(
    docs: DataFrame,
    site_col: str = "source",
    text_col: str = "text",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Per site: ``lines``, the keys of its boilerplate lines.

    Null sites form a site of their own. A line counts once per page, and rows
    of a site with the same text are one page, as are all pages of which more
    than ``COPY_SHARE`` of the words are in common lines; null texts are one
    page without lines."""
    text = F.col("text")
    page = F.struct(F.xxhash64("text").alias("x"), F.xxhash64(F.lit(1), "text").alias("y"))
    pages = docs.select(F.col(site_col).alias("site"), F.col(text_col).alias("text")).withColumn("page", page)
    keys = F.array_distinct(F.transform(page_lines(text), line_key))
    common = common_lines(pages.select("site", "page", keys.alias("keys")), max_share, min_pages)

    listed = common.select(F.col("site").alias("of_site"), "lines")
    known = pages.join(listed, F.col("site").eqNullSafe(F.col("of_site")))
    repeated = F.filter(page_lines(text), lambda line: in_list(line, F.col("lines")))
    is_copy = F.regexp_count(F.array_join("repeated", " "), F.lit(WORD)) > COPY_SHARE * F.regexp_count(text, F.lit(WORD))
    judged = known.withColumn("repeated", repeated).select(
        "site",
        F.when(~F.coalesce(is_copy, F.lit(False)), F.col("page")).alias("page"),
        F.array_distinct(F.transform("repeated", line_key)).alias("keys"),
    )
    return common_lines(judged, max_share, min_pages)


def drop_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    text_col: str = "text",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``docs`` with their boilerplate lines cut from the text column.

    Adds no column but ``dropped_lines`` (0 for a null text, which stays
    null), in place of any column of that name. A page made of boilerplate
    only becomes an empty text. Blank lines stay where they are."""
    common = boilerplate_lines(docs, site_col, text_col, max_share, min_pages)
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(
        common, F.col(f"row.`{site_col}`").eqNullSafe(F.col("site")), "left"
    )
    text = F.col(f"row.`{text_col}`")
    kept = F.filter(
        page_lines(text),
        lambda line: ~in_list(line, F.col("lines")),
    )
    cut = joined.withColumn("kept", F.when(F.col("lines").isNotNull(), kept))
    columns = [
        F.coalesce(F.array_join("kept", "\n"), text).alias(name)
        if name == text_col
        else F.col(f"row.`{name}`")
        for name in docs.columns
        if name != "dropped_lines"
    ]
    dropped = F.coalesce(F.size(page_lines(text)) - F.size("kept"), F.lit(0))
    return cut.select(*columns, dropped.alias("dropped_lines"))
