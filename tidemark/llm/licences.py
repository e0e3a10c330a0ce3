"""Detect licences by matching the digests of canonicalized text against a catalogue."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from importlib.resources import files

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.arrays import slices
from tidemark.operators.frames import ensure_parallelism, union_all
from tidemark.operators.skew import salted_join
from tidemark.session import create_local_df
from tidemark.sources.scratch import materialize

BROADCAST_DIGESTS = 1_000_000

# Maps words and spellings that are interchangeable in a licence to their canonical form.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
    "&": "and",
}
WORD_PATTERN = re.compile(r"[^\W_]+|&")
# Matches a copyright notice, but not a clause that wraps just before the word "copyright" or a list item (c).
COPYRIGHT_LINE_PATTERN = re.compile(
    r"\W*?(?:(?:portions )?copyright\b[ :]*(?:©|\(c\)|[0-9<\[{])|©|\(c\) *(?:\d|copyright))"
)
# At the start of a text, after at most a title, any line beginning with "copyright" counts as a copyright notice.
OPENING_COPYRIGHT_PATTERN = re.compile(r"\W*+copyright\b")
MAX_TITLE_LENGTH = 40
LIST_MARKER_PATTERN = re.compile(
    r"\W*+(?!v\.\s*\d)(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\s+(?=\S)"
)
COPYRIGHT_CONTINUATIONS = ("allrightsreserved", "rightsreserved", "reserved")
# Matches the copyright holder's name where it is repeated in the BSD non-endorsement clause.
COPYRIGHT_HOLDER_PATTERN = re.compile(r"(neitherthenameof).{1,80}?(northenamesof)")


def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Find documents that match a known licence text in full or contain a line matching a known licence notice.

    Each ``catalogue`` row has a ``licence`` name and either its ``text`` or the ``digest`` from a previous scan of it.
    The default is the union of ``load_known_licences`` and ``load_known_digests``. Both sides are canonicalized and
    joined on digest, so the cost does not depend on the number of licences. There is no fuzzy matching: changing a
    single term prevents a match.

    Returns per document: ``doc_id``; ``digest``, the hash of its full canonical text; ``licence``, the full-text match
    or null; and ``licences``, the sorted names matched by the full text or by any single line. If the full text
    matches several names, ``licence`` is the first in sort order. Text that is null or has no words gets a null digest
    and matches nothing. Rows with the same id (including null) and canonical text are deduplicated. Other columns are
    ignored.
    """
    if catalogue is None:
        catalogue = union_all(
            [
                load_known_licences(docs.sparkSession),
                load_known_digests(docs.sparkSession),
            ]
        )
    lookup = materialize(_build_catalogue_probes(catalogue), "licences")

    digests = _compute_digests(
        ensure_parallelism(
            docs.select("doc_id", F.make_valid_utf8("text")).toDF("doc_id", "text")
        )
    )
    probe = F.explode(F.array_append("line_digests", F.col("digest"))).alias("probe")
    probes = digests.select("doc_id", "digest", probe)
    if lookup.rows <= BROADCAST_DIGESTS:
        joined = probes.join(F.broadcast(lookup.read()), "probe", "left")
    else:
        joined = salted_join(
            materialize(probes, "digests").read(),
            lookup.read(),
            ["probe"],
            "left",
            ["doc_id"],
        )

    is_full_text = F.col("probe").eqNullSafe(F.col("digest"))
    relevant_probes = joined.filter(is_full_text | F.col("name").isNotNull())
    findings = relevant_probes.groupBy("doc_id", "digest").agg(
        F.min(F.when(is_full_text, F.col("name"))).alias("licence"),
        F.sort_array(F.collect_set("name")).alias("licences"),
    )
    return findings.withColumn("digest", F.lower(F.hex("digest")))


def load_known_licences(spark: SparkSession) -> DataFrame:
    """Load the bundled catalogue of short licence texts, standard file headers and one-line notices."""
    bundled, rows = _load_bundled_catalogue(), []
    for licence, entry in bundled["licences"].items():
        notices = [
            notice.format(name)
            for notice in bundled["notices"]
            for name in [licence, *entry.get("names", ())]
        ]
        texts = entry.get("texts", [])
        titled_texts = [
            f"{title}\n{text}" for title in entry.get("titles", ()) for text in texts
        ]
        rows += [(licence, text) for text in notices + texts + titled_texts]
    return create_local_df(spark, rows, "licence string, text string").coalesce(1)


def load_known_digests(spark: SparkSession) -> DataFrame:
    """Load the bundled digests of long licences, such as the Apache, GNU and Mozilla licences."""
    rows = [
        (licence, digest)
        for licence, digests in _load_bundled_catalogue()["digests"].items()
        for digest in digests
    ]
    return create_local_df(spark, rows, "licence string, digest string").coalesce(1)


def canonicalize_lines(text: str) -> Iterator[str]:
    """Yield the letters and digits of each line, with case and spelling normalized.

    Copyright lines and list markers are dropped. Whitespace is also removed, so neither line wrapping nor hyphenation
    affects the concatenated result.
    """
    after_copyright, char_count = False, 0
    for line in unicodedata.normalize("NFKC", text).casefold().splitlines():
        if (
            COPYRIGHT_LINE_PATTERN.match(line)
            or char_count <= MAX_TITLE_LENGTH
            and OPENING_COPYRIGHT_PATTERN.match(line)
        ):
            after_copyright = True
            continue
        marker = LIST_MARKER_PATTERN.match(line)
        words = WORD_PATTERN.findall(line, marker.end() if marker else 0)
        if canonical := "".join(map(EQUIVALENT_WORDS.get, words, words)):
            if not (after_copyright and canonical in COPYRIGHT_CONTINUATIONS):
                char_count += len(canonical)
                yield canonical
            after_copyright = False


def canonicalize_text(lines: Iterable[str]) -> str:
    """Concatenate canonical lines and remove the copyright holder's name from the BSD non-endorsement clause."""
    return COPYRIGHT_HOLDER_PATTERN.sub(r"\1\2", "".join(lines))


def _load_bundled_catalogue() -> dict:
    return yaml.safe_load(
        (files(__package__) / "licences.yaml").read_text(encoding="utf-8")
    )


def _build_catalogue_probes(catalogue: DataFrame) -> DataFrame:
    """Build a lookup table of each licence ``name`` and its digests, with the digest as the ``probe`` join key."""
    entries = union_all(
        [
            catalogue,
            create_local_df(catalogue.sparkSession, [], "text string, digest string"),
        ]
    )
    entries = _compute_digests(
        entries.select("licence", F.unhex("digest"), "text").toDF(
            "name", "listed", "text"
        )
    )
    return (
        entries.select("name", F.coalesce("digest", "listed").alias("probe"))
        .dropna()
        .distinct()
    )


def _compute_digests(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its full-text ``digest`` and its ``line_digests``."""

    def hash_text(canonical: str) -> bytes | None:
        return (
            blake2b(canonical.encode(), digest_size=16).digest() if canonical else None
        )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            documents = [
                list(canonicalize_lines(text or ""))
                for text in batch["text"].to_pylist()
            ]
            doc_digests = pa.array(
                [hash_text(canonicalize_text(lines)) for lines in documents],
                pa.binary(),
            )
            line_digests = pa.array(
                [[*map(hash_text, lines)] for lines in documents], pa.list_(pa.binary())
            )
            yield batch.drop_columns("text").append_column(
                "digest", doc_digests
            ).append_column("line_digests", line_digests)

    schema = f"{texts.drop('text').schema.toDDL()}, digest binary, line_digests array<binary>"
    return texts.mapInArrow(hash_batches, schema)
