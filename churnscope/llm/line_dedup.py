"""Boilerplate lines: lines that a large share of a site's pages contain.

A menu or a licence line is common on its own site and rare elsewhere, so a
line is judged by the pages of the site that contain it, divided by all pages
of the site. Copies and near copies of a page count as one page: however often a
page is stored, with a word or a date changed, its own lines are not boilerplate.
Pages that are alike only because they share a long menu are different pages, so
copies are told by what a page has beside the site's frequent lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm import simhash
from churnscope.llm.frames import stored, unused_name

#: A line is boilerplate if more than this share of its site's pages contain it ...
RATIO = 0.05
#: ... and at least so many pages do, so that the few pages of a small site keep their lines.
MIN_PAGES = 5

#: Near copies are the same page if so few of their word pairs are not in the site's frequent lines: a date for instance ...
OWN_PAIRS = 8
#: ... or, on a long page, single words that were changed, which is this share of its words.
OWN_SHARE = 0.02


def _page_lines(docs: DataFrame, host_column: str, text_column: str) -> DataFrame:
    """Each page's lines, once per page, without white space at their ends; blank lines are left out."""
    lines = F.array_distinct(F.transform(F.split("text", "\n"), _trimmed))
    return _pages(docs, host_column, text_column).select("host", "page", F.explode(lines).alias("line")).where("line != ''")


def _pages(docs: DataFrame, host_column: str, text_column: str) -> DataFrame:
    """``host``, ``text`` and ``page`` of every row; the copies of a page have the same ``page``."""
    return docs.select(
        F.col(host_column).alias("host"), F.xxhash64(text_column).alias("page"), F.col(text_column).alias("text")
    )


def _near_copies(pages: DataFrame) -> DataFrame:
    """``copy`` and ``original`` for every page of a group of near copies: the page that stands for its group."""
    groups = simhash.near_duplicates(pages, id_column="page", text_column="text")
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("copy"), F.col("component_id").alias("original"))
    copies = stored(copies.distinct(), "line-near-copies")
    return copies.unionByName(copies.select(F.col("original").alias("copy"), "original").distinct())


def _word_pairs(text) -> Column:
    """The hashes of all words with the word after them."""
    words = F.filter(F.split(text, r"\s+"), lambda word: word != "")
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda word, after: F.xxhash64(word, after))


def _same_pages(pages: DataFrame, copies: DataFrame, frequent: DataFrame) -> DataFrame:
    """``host``, ``copy`` and ``original`` for near copies that have no more than a few words beside ``frequent`` lines.

    A copy with more text of its own is known by the least hash of its own
    word pairs, which two texts share as often as they share word pairs.
    """
    known = frequent.groupBy(F.col("host").alias("site")).agg(
        F.collect_set("line_hash").alias("hashes"), F.array_distinct(F.flatten(F.collect_list(_word_pairs("line")))).alias("pairs")
    )
    none = F.array().cast("array<long>")
    own_lines = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(F.coalesce("hashes", none), F.xxhash64(_trimmed(line))))
    rows = pages.join(copies, F.col("page") == F.col("copy")).join(known, F.col("host").eqNullSafe(F.col("site")), "left")
    rows = rows.select(
        "host",
        "copy",
        "original",
        F.size(F.split("text", " ")).alias("words"),
        F.array_except(_word_pairs(F.array_join(own_lines, " ")), F.coalesce("pairs", none)).alias("own"),
    )
    different = F.size("own") > F.greatest(F.lit(OWN_PAIRS), OWN_SHARE * F.col("words"))
    return rows.select("host", "copy", F.xxhash64("original", F.when(different, F.array_min("own"))).alias("original")).distinct()


def _different_pages(rows: DataFrame, copies: DataFrame, *keys: str) -> DataFrame:
    """The number of ``pages`` in ``rows`` for each of ``keys``, with near copies counted as one."""
    same = F.col("page") == F.col("copy")
    if "host" in copies.columns:
        copies = copies.withColumnRenamed("host", "copy_host")
        same &= F.col("host").eqNullSafe(F.col("copy_host"))
    rows = rows.select(*keys, "page").distinct().join(copies, same, "left")
    return rows.groupBy(*keys).agg(F.count_distinct(F.coalesce("original", "page")).alias("pages"))


def _trimmed(line):
    return F.btrim(line, F.lit(" \t\r"))


def boilerplate_lines(
    docs: DataFrame,
    host_column: str = "source",
    text_column: str = "text",
    ratio: float = RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """The boilerplate lines of every site: ``host``, ``line``, ``pages`` with the line, ``host_pages`` and ``ratio``.

    Lines are first counted by a 64-bit hash, which keeps the shuffle small;
    the few hashes that reach the ratio are then counted again by the line
    itself. Pages without a host form one site. Copies and near copies of a
    page count once, and so do all pages without text of a site. The first
    count takes near copies apart for a line and as one for its site: it is
    never too low, so no line is missed.
    """
    pages = _pages(docs, host_column, text_column)
    copies = _near_copies(pages)
    lines = _page_lines(docs, host_column, text_column).withColumn("line_hash", F.xxhash64("line"))

    def site_pages(copies: DataFrame) -> DataFrame:
        counts = _different_pages(pages, copies, "host")
        return stored(counts.select(F.col("host").alias("site"), F.col("pages").alias("host_pages")), "line-site-pages")

    def frequent(counts: DataFrame, host_pages: DataFrame) -> DataFrame:
        enough = (F.col("pages") > ratio * F.col("host_pages")) & (F.col("pages") >= min_pages)
        return counts.join(host_pages, F.col("host").eqNullSafe(F.col("site"))).where(enough).drop("site")

    likely = frequent(lines.groupBy("host", "line_hash").agg(F.count_distinct("page").alias("pages")), site_pages(copies))
    likely = stored(likely.select(F.col("host").alias("site"), F.col("line_hash").alias("likely_hash")), "line-hashes")
    same_line = F.col("host").eqNullSafe(F.col("site")) & (F.col("line_hash") == F.col("likely_hash"))
    lines = lines.join(likely, same_line, "left_semi")
    known = stored(lines.select("host", "line", "line_hash").distinct(), "line-frequent")
    copies = stored(_same_pages(pages, copies, known), "line-same-pages")
    counted = _different_pages(lines, copies, "host", "line")
    return frequent(counted, site_pages(copies)).withColumn("ratio", F.col("pages") / F.col("host_pages"))


def without_boilerplate(
    docs: DataFrame,
    host_column: str = "source",
    text_column: str = "text",
    ratio: float = RATIO,
    min_pages: int = MIN_PAGES,
    dropped_column: str | None = None,
) -> DataFrame:
    """``docs`` without the boilerplate lines of each page's site; all rows and columns stay.

    ``dropped_column`` names a column to add with the number of lines dropped
    from the page. A page that has no other lines keeps an empty text; a NULL
    text stays NULL. Repeated rows all lose the same lines.

    A site has few boilerplate lines (at most its mean lines per page divided
    by the ratio), so they are joined to its pages as one array.
    """
    site, known = unused_name(docs, "site"), unused_name(docs, "site_boilerplate")
    found = boilerplate_lines(docs, host_column, text_column, ratio, min_pages)
    found = stored(found.groupBy(F.col("host").alias(site)).agg(F.collect_list("line").alias(known)), "line-boilerplate")
    lines = F.split(text_column, "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(known, _trimmed(line)))
    joined = docs.join(found, docs[host_column].eqNullSafe(found[site]), "left")
    columns = [
        F.when(F.col(known).isNull(), F.col(c)).otherwise(F.array_join(kept, "\n")).alias(c) if c == text_column else F.col(c)
        for c in docs.columns
    ]
    if dropped_column:
        columns.append(F.when(F.col(known).isNull(), 0).otherwise(F.size(lines) - F.size(kept)).alias(dropped_column))
    return joined.select(*columns)
