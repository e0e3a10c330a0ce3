"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Near duplicates are found with a segment-partition join (Li, Deng, Wang and Feng, 2011): if a line is split into k + 1
segments, any line within k edits of it contains one of them unchanged, at nearly the same position. The implementation
uses only the DataFrame API. The join shuffles only hashes; text is fetched just for the few lines that share a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.edit_distance import (
    BIT_FLIPS_PER_EDIT,
    MAX_SUPPORTED_EDITS,
    bigram_parity,
    within_edit_distance,
)
from tidemark.llm.steps import Materializer, written_steps
from tidemark.operators.frames import union_all
from tidemark.operators.skew import salted_join
from tidemark.sources.scratch import WriteResult, materialize

TRIM_CHARS = " \t\r"
POINT_ENCODING, POINT_WIDTH = "UTF-32", 4
LINES_PER_BLOCK = 256
# Lines longer than this many bytes count proportionally more towards a block's size.
TYPICAL_LINE_LENGTH = 4096
# Each pass over an oversized bucket multiplies the number of blocks searched for its unmatched lines by this factor.
PASS_GROWTH_FACTOR = 8


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_near_length: int = 30,
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Remove every line within ``max_edits`` edits of an earlier line in the same or any other document.

    Lines are split on line feeds, trimmed for comparison, and ordered by ``doc_id`` and position. Lines shorter than
    ``min_near_length`` code points must match exactly, since a few edits can turn any short line into another. Blank
    lines are always kept.

    Returns one row per input row: the input columns with the cleaned ``text``, plus ``n_lines`` (before cleaning),
    ``n_repeats_removed`` and ``n_near_removed``. Input columns with these names are replaced. A null text stays null
    and has no lines; a text with all lines removed becomes empty. Null ids sort first. Rows with the same id and text
    are treated as one document and get the same result; different texts with the same id are ordered by their hash.
    """
    if not 0 <= max_edits <= min(MAX_SUPPORTED_EDITS, min_near_length - 1):
        raise ValueError(
            f"max_edits must lie from 0 to {MAX_SUPPORTED_EDITS}, and below min_near_length"
        )
    with written_steps(docs.sparkSession) as hold:
        lines = hold(_get_distinct_lines(docs, max_edits)).read()
        buckets = hold(
            _find_candidate_buckets(
                lines.filter(F.col("length") >= min_near_length), max_edits
            )
        ).read()
        texts = hold(
            _fetch_line_texts(
                lines.join(buckets.select("line_id").distinct(), "line_id"), docs
            )
        ).read()
        near_duplicates = _find_near_duplicates(
            buckets, texts, max_edits, lines_per_block, hold
        ).withColumn("near", F.lit(True))
        flagged_lines = lines.select("line_id", "place.*").join(
            near_duplicates, "line_id", "left"
        )
        dedup_results = flagged_lines.groupBy("doc").agg(
            F.collect_list(F.when(F.col("near").isNull(), F.col("position"))).alias(
                "kept"
            ),
            F.count("near").alias("near"),
        )
        return _rebuild_documents(docs, materialize(dedup_results, "kept-lines").read())


def segment_keys(
    code_points: Column, max_edits: int, split_offsets: Column | None = None
) -> Column:
    """Return the hashes of a line's ``max_edits`` + 1 segments, followed by the hashes of its probe substrings.

    A line probes the segments of lines of equal length or up to ``max_edits`` shorter. There is always an unchanged
    segment i with at most i edits before it and at most ``max_edits`` - i after it, so each segment only needs to be
    probed at a few offsets. This holds whether lines are split evenly or at ``split_offsets``.

    ``code_points`` is the line in a fixed-width encoding, which allows random access to any position.
    """
    n_segments = max_edits + 1

    def get_boundary(length: Column, index: int) -> Column:
        if split_offsets is None or index in (0, n_segments):
            return (
                (length / n_segments * index).cast("int")
                if index < n_segments
                else length
            )
        return F.least(split_offsets[index - 1], length)

    def hash_segment(length_diff: int, segment: int, shift: int) -> Column:
        length = _code_point_count(code_points) - length_diff
        start = get_boundary(length, segment)
        end = get_boundary(length, segment + 1)
        return F.xxhash64(
            length,
            start,
            code_points.substr(
                (start + shift) * POINT_WIDTH + 1, (end - start) * POINT_WIDTH
            ),
        )

    probes = [
        hash_segment(length_diff, segment, shift)
        for length_diff in range(n_segments)
        for segment in range(n_segments)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
        and (length_diff, shift) != (0, 0)
    ]
    return F.array(
        *(hash_segment(0, segment, 0) for segment in range(n_segments)), *probes
    )


def _document_key() -> Column:
    """Return the join and sort key of a document. It is a struct, so rows with a null id still match in joins."""
    return F.struct(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("version")
    ).alias("doc")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(TRIM_CHARS))


def _code_point_count(code_points: Column) -> Column:
    return (F.octet_length(code_points) / POINT_WIDTH).cast("int")


def _get_distinct_lines(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``line_id``, first occurrence (``place``), ``length`` and segment ``keys`` of each distinct line.

    Short lines get keys too, because a conditional would make the generated code too large for the JVM to compile.
    """
    exploded_lines = F.posexplode(F.transform(F.split("text", "\n"), _trim_line)).alias(
        "position", "line"
    )
    lines = (
        docs.select(_document_key(), "text")
        .select("doc", exploded_lines)
        .filter("line != ''")
    )
    hashed = lines.withColumn("points", F.encode("line", POINT_ENCODING)).select(
        F.xxhash64("line").alias("digest"),
        F.xxhash64("points").alias("second_digest"),
        _code_point_count(F.col("points")).alias("length"),
        F.struct("doc", "position").alias("place"),
        segment_keys(F.col("points"), max_edits).alias("keys"),
    )
    grouped = hashed.groupBy("digest", "second_digest", "length")
    first_occurrences = grouped.agg(
        F.min("place").alias("place"), F.first("keys").alias("keys")
    )
    return first_occurrences.select(
        F.monotonically_increasing_id().alias("line_id"), "place", "length", "keys"
    )


def _find_candidate_buckets(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return ``bucket`` and ``line_id`` for both lines wherever one line's key matches another's indexed segment."""
    index = (
        lines.select(
            "line_id", F.explode(F.slice("keys", 1, max_edits + 1)).alias("bucket")
        )
        .groupBy("bucket")
        .agg(F.min("line_id").alias("owner"))
    )
    probes = lines.select("line_id", F.explode("keys").alias("bucket"))
    matches = salted_join(probes, index, ["bucket"], spread_by=["line_id"]).filter(
        "line_id != owner"
    )
    return matches.select(
        "bucket", F.explode(F.array("line_id", "owner")).alias("line_id")
    ).distinct()


def _fetch_line_texts(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Return an ``entry`` struct per ``line_id`` with the line's location, text and ``bigram_parity``."""
    lines_by_doc = lines.groupBy("place.doc").agg(
        F.collect_list(F.struct("line_id", "place")).alias("wanted")
    )
    source_docs = (
        docs.select(_document_key(), "text")
        .join(lines_by_doc, "doc")
        .dropDuplicates(["doc"])
    )
    line_texts = source_docs.select(
        F.split("text", "\n").alias("lines"), "wanted"
    ).select("lines", F.inline("wanted"))
    line_texts = line_texts.select(
        "line_id",
        "place",
        _trim_line(F.get("lines", F.col("place.position"))).alias("line"),
    )
    entry = F.struct(
        "line_id", "place", "line", bigram_parity(F.col("line")).alias("parity")
    )
    return line_texts.select("line_id", entry.alias("entry"))


def _find_near_duplicates(
    buckets: DataFrame,
    texts: DataFrame,
    max_edits: int,
    lines_per_block: int,
    hold: Materializer,
) -> DataFrame:
    """Return the ``line_id`` of each line that is a near duplicate of an earlier line in the same bucket.

    Candidate pairs are never materialized. Each bucket is split into blocks of bounded size, and a line is compared
    with its own block first. Only unmatched lines are compared with further blocks, so a large group of near
    duplicates takes linear time. Buckets skewed by templated lines are broken up by resegmenting those lines at the
    positions where they differ.
    """

    def explode_matched_ids(probe_col: str) -> Column:
        matches = F.filter(
            probe_col,
            lambda line: F.exists(
                "entries", lambda other: _is_near_duplicate(line, other, max_edits)
            ),
        )
        return F.explode(matches["line_id"]).alias("line_id")

    blocks = _blocks(buckets, texts, lines_per_block, hold)
    single_block_buckets = []
    if blocks.metrics["most"] > PASS_GROWTH_FACTOR:
        lines = hold(
            _resegment_by_differences(blocks.read().filter("blocks > 1"), max_edits)
        ).read()
        resegmented_blocks = _blocks(
            hold(_find_candidate_buckets(lines, max_edits)).read(),
            texts,
            lines_per_block,
            hold,
        )
        if resegmented_blocks.metrics["visits"] < blocks.metrics["visits"]:
            blocks, single_block_buckets = resegmented_blocks, [
                blocks.read().filter("blocks = 1")
            ]

    matches_by_pass = [
        hold(
            union_all([blocks.read(), *single_block_buckets]).select(
                explode_matched_ids("entries")
            )
        ).read()
    ]
    blocks_searched = 1
    while blocks_searched < blocks.metrics["most"]:
        large_buckets = blocks.read().filter(F.col("blocks") > blocks_searched)
        lines = large_buckets.select(
            "bucket", "blocks", "block", F.explode("entries").alias("entry")
        )
        unmatched = lines.withColumn("line_id", F.col("entry.line_id")).join(
            union_all(matches_by_pass), "line_id", "left_anti"
        )
        block_offsets = F.sequence(
            F.lit(blocks_searched),
            F.least(F.lit(blocks_searched * PASS_GROWTH_FACTOR), F.col("blocks")) - 1,
        )
        probes = (
            unmatched.groupBy("bucket", "blocks", "block")
            .agg(F.collect_list("entry").alias("seekers"))
            .withColumn("step", F.explode(block_offsets))
            .select(
                "bucket",
                F.pmod(F.col("block") + F.col("step"), "blocks").alias("block"),
                "seekers",
            )
        )
        matches_by_pass.append(
            hold(
                probes.join(large_buckets, ["bucket", "block"]).select(
                    explode_matched_ids("seekers")
                )
            ).read()
        )
        blocks_searched *= PASS_GROWTH_FACTOR
    return union_all(matches_by_pass).distinct()


def _blocks(
    buckets: DataFrame, texts: DataFrame, lines_per_block: int, hold: Materializer
) -> WriteResult:
    """Hash-partition each bucket into blocks and materialize the ``entries`` of each ``block``.

    Reports two metrics: ``most``, the maximum number of blocks in a bucket, and ``visits``, the worst-case number of
    cross-block comparisons.
    """
    entries = hold(buckets.join(texts, "line_id")).read()
    weight = F.greatest(F.octet_length("entry.line") / TYPICAL_LINE_LENGTH, F.lit(1))
    block_counts = entries.groupBy("bucket").agg(
        F.ceil(F.sum(weight) / lines_per_block).alias("blocks")
    )
    assignments = salted_join(entries, block_counts, ["bucket"], spread_by=["line_id"])
    assignments = assignments.withColumn(
        "block", F.pmod(F.xxhash64("line_id"), "blocks")
    )
    blocks = assignments.groupBy("bucket", "blocks", "block").agg(
        F.collect_list("entry").alias("entries")
    )
    return hold(
        blocks,
        most=F.zeroifnull(F.max("blocks")),
        visits=F.zeroifnull(F.sum(F.col("blocks") - 1)),
    )


def _resegment_by_differences(blocks: DataFrame, max_edits: int) -> DataFrame:
    """Recompute ``keys`` per ``line_id`` so that each segment covers an equal share of its bucket's differences.

    Differences are measured between adjacent lines in one block, which serves as a random sample of the bucket.
    """
    char_arrays = F.transform("entries.line", lambda line: F.split(line, ""))
    sample = (
        blocks.groupBy("bucket")
        .agg(F.min_by("entries", "block").alias("entries"))
        .withColumn("lines", char_arrays)
    )
    adjacent_lines = F.arrays_zip(
        "lines", F.array_append(F.slice("lines", 2, F.size("lines")), F.col("lines")[0])
    )
    pairs = sample.select("bucket", F.inline(adjacent_lines).alias("one", "other"))
    char_diffs = pairs.select(
        "bucket",
        F.posexplode(F.zip_with("one", "other", lambda left, right: left != right)),
    )
    quantiles = [index / (max_edits + 1) for index in range(1, max_edits + 2)]
    split_offsets = char_diffs.groupBy("bucket").agg(
        F.percentile(F.when(F.col("col"), F.col("pos")), quantiles).alias("cuts")
    )

    lines = salted_join(blocks, split_offsets, ["bucket"], spread_by=["block"]).select(
        "cuts", F.inline("entries")
    )
    lines = lines.select(
        "line_id",
        F.col("cuts").cast("array<int>"),
        F.encode("line", POINT_ENCODING).alias("points"),
    )
    return lines.select(
        "line_id", segment_keys(F.col("points"), max_edits, F.col("cuts")).alias("keys")
    )


def _is_near_duplicate(line: Column, other: Column, max_edits: int) -> Column:
    """Check if ``other`` precedes ``line`` and is within ``max_edits``. A cheap parity prefilter rejects most pairs."""
    is_candidate = (
        F.bit_count(line["parity"].bitwiseXOR(other["parity"]))
        <= BIT_FLIPS_PER_EDIT * max_edits
    )
    is_earlier = other["place"] < line["place"]
    return F.when(
        is_candidate & is_earlier,
        within_edit_distance(line["line"], other["line"], max_edits),
    ).otherwise(False)


def _rebuild_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Rebuild each document from its blank lines and the lines at the ``kept`` positions, and add line counts."""
    joined = docs.select(_document_key(), F.struct("*").alias("row")).join(
        dedup_results, "doc", "left"
    )
    joined = joined.select(
        "row",
        "kept",
        F.zeroifnull("near").alias("near"),
        F.split("row.text", "\n").alias("lines"),
    )
    blank_positions = F.array_compact(
        F.transform(
            "lines", lambda line, position: F.when(_trim_line(line) == "", position)
        )
    )
    joined = joined.withColumn(
        "kept", F.sort_array(F.concat(F.coalesce("kept", F.array()), blank_positions))
    )

    n_lines, n_kept = (
        F.zeroifnull(F.array_size(name)).cast("bigint") for name in ("lines", "kept")
    )
    result_columns = {
        "text": F.array_join(
            F.transform("kept", lambda position: F.get("lines", position)), "\n"
        ),
        "n_lines": n_lines,
        "n_repeats_removed": n_lines - n_kept - F.col("near"),
        "n_near_removed": F.col("near"),
    }
    input_columns = {
        name.lower(): F.col("row")[name].alias(name) for name in docs.columns
    }
    return joined.select(
        *(
            input_columns
            | {name: value.alias(name) for name, value in result_columns.items()}
        ).values()
    )
