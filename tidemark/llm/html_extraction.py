"""Extract the main text of web pages using each host's most common content DOM paths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import slices
from tidemark.llm.page import Page
from tidemark.llm.steps import written_steps
from tidemark.operators.frames import ensure_parallelism
from tidemark.operators.skew import salted_join
from tidemark.sources.scratch import materialize

BROADCAST_PATHS = 1_000_000
HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)


def extract_main_text(
    pages_df: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return one row per input row with ``page_id``, ``url``, the article ``text`` and ``n_chars`` (in code points).

    Each page votes for the generalised tag-and-class path of its best container. A path is selected for a host if it
    gets at least ``min_votes`` votes and ``min_share`` of the host's total. A second pass extracts each page using
    the top-ranked selected path it contains, which recovers short articles next to long comment threads. Pages with
    no such path fall back to their own best container.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed. Character references
    are decoded, whitespace within a block is collapsed to one space, and blocks are joined with newlines. Null HTML
    and pages without an article yield an empty string. Pages whose URL has no host neither vote nor use selected
    paths. Duplicate rows each vote and are each returned. Other columns are ignored.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    pages_df = ensure_parallelism(
        pages_df.select("page_id", "url", F.make_valid_utf8("html")).toDF(
            "page_id", "url", "html"
        )
    )
    pages_df = pages_df.withColumn("host", host_key(F.col("url")))
    with written_steps(pages_df.sparkSession) as materializer:
        votes_df = (
            pages_df.select("host", "html")
            .mapInArrow(_emit_path_votes, "host bigint, path bigint")
            .dropna()
        )
        vote_counts_df = materializer(
            votes_df.groupBy("host", "path").agg(F.count("*").alias("votes"))
        ).read()
        top_paths = materialize(
            _select_top_paths(vote_counts_df, min_votes, min_share),
            "host-paths",
            paths=F.sum(F.size("paths")),
        )

    if (top_paths.metrics["paths"] or 0) <= BROADCAST_PATHS:
        joined_df = pages_df.join(F.broadcast(top_paths.read()), "host", "left")
    else:
        joined_df = salted_join(
            pages_df, top_paths.read(), ["host"], "left", ["page_id"]
        )
    schema = f"{pages_df.select('page_id', 'url').schema.toDDL()}, text string"
    return joined_df.mapInArrow(_extract_text_batches, schema).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def host_key(url: Column) -> Column:
    """Hash the URL's host, ignoring case, user info, port and a leading ``www.``. Return null if there is no host."""
    host = F.regexp_extract(F.lower(url), HOST_PATTERN, 1)
    return F.when(host != "", F.xxhash64(host))


def _select_top_paths(
    vote_counts_df: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return each host's qualifying ``paths`` (at most 1 / ``min_share``), ordered by descending vote count."""
    host_totals_df = vote_counts_df.groupBy("host").agg(F.sum("votes").alias("turnout"))
    candidates_df = salted_join(
        vote_counts_df.filter(F.col("votes") >= min_votes),
        host_totals_df,
        ["host"],
        spread_by=["path"],
    )
    top_paths_df = candidates_df.filter(F.col("votes") >= min_share * F.col("turnout"))
    ranked_paths = F.sort_array(F.collect_list(F.struct("votes", "path")), asc=False)
    return top_paths_df.groupBy("host").agg(ranked_paths["path"].alias("paths"))


def _emit_path_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        paths = [Page(html or "").best_path() for html in batch["html"].to_pylist()]
        yield pa.record_batch(
            {"host": batch["host"], "path": pa.array(paths, pa.int64())}
        )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        html_with_paths = zip(
            batch["html"].to_pylist(), batch["paths"].to_pylist(), strict=True
        )
        texts = [
            Page(html or "").main_text(paths or ()) for html, paths in html_with_paths
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
