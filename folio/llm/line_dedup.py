"""Removing site boilerplate: lines that many pages of one site share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.common import WORD_GAP, filled, join_settled, settle

# Least hashes of three-word shingles that stand for a page.
_SKETCH = 16


def _line_hashes(text: str) -> Column:
    """Hashes of the different lines of a text, blank ones left out."""
    return F.array_compact(F.array_distinct(F.transform(
        F.split(filled(text), "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))))


def different_pages(pages: DataFrame) -> DataFrame:
    """``site``, ``page`` and ``original`` for rows of ``site``, ``page`` (a
    hash of the text) and ``text``: near copies share their ``original``.

    A page's original is the first page that holds most of its sketch; pages
    that share only a menu or a footer agree on less. Copies are held against
    one page each, never against each other.
    """
    # The outer transform binds the words, so that a text is split once, not once per shingle.
    shingles = F.transform(F.array(F.split("text", WORD_GAP)), lambda words: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 2, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, 3))))[0]
    sketches = settle(pages.select("site", "page", F.slice(F.sort_array(F.array_distinct(shingles)), 1, _SKETCH).alias("sketch"))
                      .distinct())
    parts = sketches.select("site", "page", F.size("sketch").alias("size"), F.explode("sketch").alias("part"))
    firsts = parts.groupBy(F.col("site").alias("of"), F.col("part").alias("shared")).agg(
        F.min("page").alias("original"), F.count(F.lit(1)).alias("holders")).filter("holders > 1")
    agreed = (parts.join(firsts, F.col("site").eqNullSafe(F.col("of")) & (F.col("part") == F.col("shared")))
              .groupBy("site", "page", "size", "original").agg(F.count(F.lit(1)).alias("votes"))
              .filter("2 * votes > size").select(F.col("site").alias("of"), F.col("page").alias("copy"), "original"))
    return (sketches.join(agreed, F.col("site").eqNullSafe(F.col("of")) & (F.col("page") == F.col("copy")), "left")
            .select("site", "page", F.coalesce("original", "page").alias("original")))


def boilerplate_lines(docs: DataFrame, max_ratio: float, min_pages: int,
                      site_col: str = "source", text_col: str = "text") -> DataFrame:
    """Per site, the hashes of the lines found on more than ``max_ratio`` of
    its different pages and on at least ``min_pages`` of them. Copies and near
    copies of a page count as one page, so their text isn't boilerplate.

    A site has at most (distinct lines per page / ``max_ratio``) such lines,
    however many pages it has. Rows are counted first, combined before the
    shuffle; only lines on enough rows are then counted by different pages.
    """
    source = docs.select(F.col(site_col).alias("site"), filled(text_col).alias("text")).withColumn("page", F.xxhash64("text"))
    originals = settle(different_pages(source))
    pages = settle(originals.groupBy(F.col("site").alias("whole")).agg(F.count_distinct("original").alias("pages")))
    enough = (F.col("found") >= min_pages) & (F.col("found") > max_ratio * F.col("pages"))

    def frequent(found: DataFrame) -> DataFrame:
        return (join_settled(found.filter(F.col("found") >= min_pages), pages, F.col("site").eqNullSafe(F.col("whole")))
                .filter(enough).groupBy("site").agg(F.collect_set("line").alias("lines")))

    rows = source.select("site", F.explode(_line_hashes("text")).alias("line")).groupBy("site", "line").agg(F.count(F.lit(1)).alias("found"))
    likely = settle(frequent(rows).withColumnRenamed("site", "of"))
    held = (join_settled(source, likely, F.col("site").eqNullSafe(F.col("of")))
            .select("site", "page", F.explode(F.array_intersect(_line_hashes("text"), "lines")).alias("line")).distinct())
    by_page = originals.select(F.col("site").alias("of"), F.col("page").alias("copy"), "original")
    found = (held.join(by_page, F.col("site").eqNullSafe(F.col("of")) & (F.col("page") == F.col("copy")))
             .select("site", "line", "original").distinct().groupBy("site", "line").agg(F.count(F.lit(1)).alias("found")))
    return frequent(found).withColumnRenamed("lines", "boilerplate")


def drop_boilerplate(docs: DataFrame, max_ratio: float = 0.03, min_pages: int = 3,
                     site_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` with boilerplate lines taken out of the text, and
    ``n_removed_lines``. All rows and other columns stay.

    Lines are compared without the blanks around them; blank lines are never
    boilerplate. Null texts stay null and lose nothing; rows without a site
    count as one site of their own; copies of a page count as one page.
    Sites with under ``min_pages`` different pages keep every line: what only
    two pages share may be a quotation.
    """
    per_site = settle(boilerplate_lines(docs, max_ratio, min_pages, site_col, text_col)
                      .select(F.struct("site", "boilerplate").alias("_site")))
    n = per_site.count()
    joined = join_settled(docs, per_site, docs[site_col].eqNullSafe(F.col("_site.site")), "left", n)
    lines = F.split(F.col(text_col), "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("_site.boilerplate"), F.xxhash64(F.trim(line))))
    return (joined.withColumn("_kept", F.when(F.col("_site").isNotNull(), kept).otherwise(lines))
            .withColumn("n_removed_lines", F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).cast("long"))
            .withColumn(text_col, F.when(F.col("n_removed_lines") > 0, F.array_join("_kept", "\n")).otherwise(F.col(text_col)))
            .drop("_kept", "_site"))
