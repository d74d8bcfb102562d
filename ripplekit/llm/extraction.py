"""Main content extraction from web pages, using the most common content containers for each host.

Scoring a page in isolation is unreliable, for example when a short article has long comments. Pages on a host share
templates, so each page votes for the path of its best container and text is extracted from the top-voted path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
)

from ripplekit.llm.html_page import Page
from ripplekit.llm.stages import materialize_stage
from ripplekit.llm.texts import (
    unique_column_name,
    map_texts,
    valid_text,
    with_struct_fields,
)
from ripplekit.operators.lineage import tidy
from ripplekit.operators.skew import salted_join

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


@tidy
def extract_main_text(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Add or replace ``text`` (the article extracted from ``html``) and ``path`` (its source container).

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are removed.
    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are separated
    by a blank line.

    Each page uses the first matching path from its host's `select_content_paths`. It falls back to its own best
    container if none matches, or if its ``url`` is null or has no host. HTML that is null or has no text yields an
    empty string. Every row is returned and counts towards the vote, including duplicates.
    """
    host_col = unique_column_name(pages, "host")
    paths_col = unique_column_name(pages, "paths")
    host_paths_df = materialize_stage(
        select_content_paths(pages, min_votes, min_share).toDF(host_col, paths_col)
    )
    joined_df = salted_join(
        pages.withColumn(host_col, _extract_host()), host_paths_df, host_col, "left"
    )
    extracted = map_texts(
        _extract_main_text,
        "text STRING, path STRING",
        valid_text("html"),
        col(paths_col),
    )
    return with_struct_fields(joined_df, extracted).drop(host_col, paths_col)


def select_content_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.1
) -> DataFrame:
    """Return (host, paths) rows listing the paths with at least ``min_votes`` and ``min_share`` of the host's votes.

    Paths are sorted by descending vote count, with the inner path first when nested paths tie. A host has at most
    ``1 / min_share`` paths, regardless of its page count.
    """
    if min_share <= 0:
        raise ValueError("min_share must be positive")
    best_path = map_texts(
        lambda source: Page(source).best_path(), "STRING", valid_text("html")
    )
    votes_df = pages.filter(_extract_host() != "").select(
        _extract_host().alias("host"), best_path.alias("path")
    )
    counts_df = materialize_stage(
        votes_df.filter("path IS NOT NULL")
        .groupBy("host", "path")
        .agg(count("*").alias("votes"))
    )
    host_totals_df = materialize_stage(
        counts_df.groupBy("host").agg(F.sum("votes").alias("turnout"))
    )
    candidates_df = salted_join(
        counts_df.filter(col("votes") >= min_votes), host_totals_df, "host"
    )
    ranking = sort_array(collect_list(struct("votes", "path")), asc=False)
    candidates_df = candidates_df.filter(col("votes") >= min_share * col("turnout"))
    return candidates_df.groupBy("host").agg(ranking.path.alias("paths"))


def _extract_host() -> Column:
    return lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))


def _extract_main_text(
    source: str, winners: list[str] | None
) -> tuple[str, str | None]:
    page = Page(source)
    for path in winners or ():
        if (text := page.text_at(path)) is not None:
            return text, path
    path = page.best_path()
    return ("", None) if path is None else (page.text_at(path), path)
