"""Remove boilerplate lines repeated across a site's pages, such as menus, footers and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskhours.llm.documents import (
    digest,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from deskhours.operators.joins import join_null_safe
from deskhours.workspace import materialize, scratch

_OUTPUT_COLUMNS = ("n_lines", "n_removed", "clean_text")


def _split_lines() -> Column:
    return F.split("text", "\n")


def _line_hashes() -> Column:
    """Hash each line after trimming whitespace. Blank lines map to null."""
    trimmed = F.transform(_split_lines(), lambda line: F.btrim(line, F.lit(" \t\r")))
    return F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))


def _deduplicate_pages(df: DataFrame) -> DataFrame:
    """Deduplicate texts per site into ``site, page, keys, copies``; ``keys`` holds line hashes."""
    hashed = df.select("site", digest().alias("page"), _line_hashes().alias("keys"))
    return hashed.groupBy("site", "page", "keys").agg(F.count("*").alias("copies"))


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return ``site, line`` for each line that is boilerplate on a site."""
    line_counts = (
        pages.select(
            "site", "copies", F.explode(F.array_distinct("keys")).alias("line")
        )
        .filter(F.col("line").isNotNull())
        .groupBy("site", "line")
        .agg(F.sum("copies").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    site_totals = pages.groupBy("site").agg(F.sum("copies").alias("site_pages"))
    line_stats = join_null_safe(line_counts, site_totals, ["site"])
    return line_stats.filter(F.col("pages") / F.col("site_pages") > max_ratio).select(
        "site", "line"
    )


def _find_lines_to_drop(pages: DataFrame, frequent_lines: DataFrame) -> DataFrame:
    """Return ``site, page, dropped``, with the boilerplate line indices of each distinct page."""
    lines = pages.select("site", "page", F.posexplode("keys").alias("number", "line"))
    matches = join_null_safe(
        lines.dropna(subset="line"), frequent_lines, ["site", "line"], "semi"
    )
    return matches.groupBy("site", "page").agg(
        F.collect_list("number").alias("dropped")
    )


def find_boilerplate(
    docs: DataFrame,
    *,
    site: str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 5,
    count_copies: bool = True,
) -> DataFrame:
    """Add ``n_lines``, ``n_removed`` and ``clean_text``, the text without its site's boilerplate.

    ``site`` names the column holding each page's host or other site identifier. A line is
    boilerplate if the fraction of the site's pages containing it exceeds ``max_ratio``. It must
    also appear on at least ``min_pages`` pages; otherwise a small site would lose every line.

    Lines are split on line feeds and trimmed for comparison. Blank lines are always kept. A line
    counts at most once per page, and duplicate rows count as separate pages. Pages with a null
    site are grouped as one site. A null or empty text has no lines and is left unchanged, but
    still counts as a page.

    An article duplicated often enough within a site would lose all its lines in every copy. If
    deduplication runs later, disable ``count_copies`` to count a site's identical texts as one page.

    Only line hashes are aggregated, keyed by site and line, so a large site does not cause skew.
    """
    df = alias_passthrough_columns(docs)
    df = df.withColumn("site", F.col(df.columns[docs.columns.index(site)]))
    with scratch(docs.sparkSession, "boilerplate") as checkpoint:
        pages = checkpoint(_deduplicate_pages(df), "pages")
        if not count_copies:
            pages = pages.withColumn("copies", F.lit(1))
        frequent_lines = checkpoint(
            _find_frequent_lines(pages, max_ratio, min_pages), "frequent"
        )
        lines_to_drop = materialize(
            _find_lines_to_drop(pages, frequent_lines), "boilerplate-lines"
        )

    df = join_null_safe(
        df.withColumn("page", digest()), lines_to_drop, ["site", "page"], "left"
    )
    df = df.withColumn("lines", _split_lines())
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    clean_text = F.array_join(
        F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
    )
    df = df.withColumns(
        {
            "n_lines": F.when(F.col("text") != "", F.size("lines"))
            .otherwise(0)
            .cast("long"),
            "n_removed": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
            "clean_text": F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
                clean_text
            ),
        }
    )
    return restore_passthrough_columns(df, docs, _OUTPUT_COLUMNS)


def strip_boilerplate(
    docs: DataFrame, *, site: str = "source", **options: float | bool
) -> DataFrame:
    """Clean ``text`` using ``find_boilerplate`` and update ``n_chars`` if present.

    Pages containing only boilerplate are dropped. Pages without boilerplate are unchanged.
    """
    df = alias_passthrough_columns(docs)
    aliases = dict(zip(docs.columns, df.columns))
    annotated = find_boilerplate(df, site=aliases[site], **options)
    is_unchanged = F.col("n_removed") == 0
    annotated = annotated.filter(is_unchanged | F.col("clean_text").rlike(r"\S"))
    if length_col := aliases.get("n_chars"):
        new_length = F.when(is_unchanged, F.col(length_col)).otherwise(
            F.length("clean_text")
        )
        annotated = annotated.withColumn(length_col, new_length)
    return restore_passthrough_columns(
        annotated.withColumn("text", F.col("clean_text")), docs
    )
