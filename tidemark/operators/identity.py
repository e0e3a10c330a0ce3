"""Entity resolution for people and households.

Avoids pairwise comparison by generating a few blocking keys per record. Records that share a key are linked to
that key's minimum record ID, and the clusters are the connected components of the resulting graph.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.people import deletion_variants, normalize_name, within_one_edit
from tidemark.operators.frames import unpivot_columns
from tidemark.operators.graph import clusters
from tidemark.operators.skew import salted_join
from tidemark.sources.scratch import WriteResult, materialize, temporary_tables

# When matching without names, a contact shared by more people than this is treated as a placeholder.
PLACEHOLDER_THRESHOLD = 20
# Prior probability that a record belongs to a previously seen person, weighed against the chance of a name collision.
RETURN_RATE = 0.1
# Smoothing term for name frequencies: assume this many additional people, all with other names.
UNSEEN_PEOPLE = 1000

_CONTACT_COLUMNS = ["kind", "value"]
# The stem is a surname up to its first hyphen.
_NAME_COLUMNS = ["first", "last", "stem"]


def cluster_by_shared_contacts(
    records: DataFrame,
    id_col: str,
    contacts: Mapping[str, Column],
    placeholder_holders: int = PLACEHOLDER_THRESHOLD,
) -> DataFrame:
    """Return each record's ``cluster_id`` and ``cluster_size``, linking records that share a non-null contact.

    Contacts are only compared for equality, so they may be hashed.
    """
    contact_exprs = [value.alias(name) for name, value in contacts.items()]
    records = materialize(records.select(id_col, *contact_exprs), "contacts").read()
    contacts_df = unpivot_columns(
        records,
        {name: F.col(name) for name in contacts},
        *_CONTACT_COLUMNS,
        keep=[id_col],
    ).dropna()
    # One row over the threshold is enough to detect a placeholder. Spark also applies the rank filter before the
    # shuffle, so a placeholder's remaining rows, which would not be linked anyway, cannot skew a single task.
    contact_window = Window.partitionBy("value", "kind")
    ranked_df = contacts_df.withColumn(
        "place", F.row_number().over(contact_window.orderBy(id_col))
    )
    edges = (
        ranked_df.filter(F.col("place") <= placeholder_holders + 1)
        .withColumns(
            {
                "b": F.min(id_col).over(contact_window),
                "holders": F.count("*").over(contact_window),
            }
        )
        .filter(F.col("holders") <= placeholder_holders)
        .select(F.col(id_col).alias("a"), "b")
    )
    return clusters(records.select(id_col), id_col, edges)


def match_people(
    records: DataFrame,
    id_col: str,
    first_name_col: str,
    last_name_col: str,
    contacts: Mapping[str, Column],
    weak_contacts: Sequence[str] = (),
    min_score: float = 0.5,
) -> DataFrame:
    """Return each record's ``person_id``, that person's ``records`` count, ``matched_on`` contacts and ``score``.

    Two records match if they share a contact and their names agree, ignoring case, accents, spacing and order,
    and allowing one typo or a second surname. An initial or partial name matches only if it is unambiguous for
    that contact. A name alone is insufficient because different people share names, as is a contact alone because
    households share contacts. Matching is transitive, so a person is tracked across a change of phone and then of
    address. ``weak_contacts``, such as a home address, require an exact match on the full name. Null and empty
    contacts never match.

    Frequent contacts are down-weighted rather than excluded. A link's score is the probability that it is not a
    name collision, and decreases with the number of names for the contact and the name's frequency elsewhere.
    Links scoring at least ``min_score`` are kept, and each record gets its highest link score, or null. A name that
    occurs nowhere else always scores at least 2/3. Only IDs and digests are persisted, and the result identifies
    people only by ID.
    """
    normalized_df = records.select(
        id_col,
        normalize_name(F.col(first_name_col)).alias("first"),
        normalize_name(F.col(last_name_col)).alias("last"),
        normalize_name(F.substring_index(last_name_col, "-", 1)).alias("stem"),
        *(value.alias(name) for name, value in contacts.items()),
    )
    is_weak = F.col("kind").isin(*weak_contacts)
    contacts_df = unpivot_columns(
        normalized_df,
        {name: F.col(name) for name in contacts},
        *_CONTACT_COLUMNS,
        keep=[id_col, *_NAME_COLUMNS],
    )
    with temporary_tables(records.sparkSession) as write_temp:
        digests_df = write_temp(_compute_digests(contacts_df, id_col, is_weak)).read()
        record_ids = materialize(
            digests_df.filter(F.col("kind") == next(iter(contacts))).select(id_col),
            "records",
        ).read()
        valid_df = digests_df.dropna(subset="contact")
        spellings = valid_df.groupBy("spelling", "kind", "contact", "name").agg(
            F.min(id_col).alias("leader"), F.count("*").alias("holders")
        )
        candidates = write_temp(
            _score_spellings(write_temp(spellings)).filter(F.col("score") >= min_score)
        ).read()

        duplicate_spellings = candidates.filter("holders > 1").select(
            "spelling", "leader", "score"
        )
        exact_matches = salted_join(valid_df, duplicate_spellings, ["spelling"]).select(
            id_col, "leader", "kind", "score"
        )
        names_df = normalized_df.select(F.col(id_col).alias("leader"), *_NAME_COLUMNS)
        fuzzy_matches = _link_similar_spellings(
            candidates.filter(~is_weak & (F.col("names") > 1)).join(names_df, "leader")
        )
        edges = materialize(fuzzy_matches.union(exact_matches), "links").read()

    matched_on = F.array_join(F.sort_array(F.collect_set("kind")), ",").alias(
        "matched_on"
    )
    match_summary = edges.groupBy(F.col("a").alias(id_col)).agg(
        matched_on, F.max("score").alias("score")
    )
    clustered_df = clusters(record_ids, id_col, edges).join(
        match_summary, id_col, "left"
    )
    return clustered_df.withColumnsRenamed(
        {"cluster_id": "person_id", "cluster_size": "records"}
    )


def _compute_digests(contacts_df: DataFrame, id_col: str, is_weak: Column) -> DataFrame:
    """Hash each ``contact``, the ``name`` scoped to the contact type, and the ``spelling`` scoped to the contact.

    ``contact`` is null if the row cannot be used for matching.
    """

    def digest(*parts: str | Column) -> Column:
        return F.unhex(
            F.left(F.sha2(F.concat_ws("\n", "kind", *parts), 256), F.lit(32))
        )

    has_first = F.col("first") != ""
    has_last = F.col("last") != ""
    is_valid = (F.col("value") != "") & F.when(is_weak, has_first & has_last).otherwise(
        has_first | has_last
    )
    spelling = F.when(is_weak, _canonical_full_name()).otherwise(
        F.concat_ws(" ", *_NAME_COLUMNS)
    )
    return contacts_df.select(
        id_col,
        "kind",
        F.when(is_valid, digest("value")).alias("contact"),
        digest(_canonical_full_name()).alias("name"),
        digest("value", spelling).alias("spelling"),
    )


def _score_spellings(spellings: WriteResult) -> DataFrame:
    """Return spellings whose contact has multiple records, with its ``names`` count and a match ``score``."""
    df = spellings.read()
    contact_counts = df.groupBy("contact").agg(
        F.count("*").alias("names"), F.sum("holders").alias("givers")
    )
    name_counts = (
        df.groupBy("name")
        .agg((F.count_distinct("contact") - 1).alias("elsewhere"))
        .filter("elsewhere > 0")
    )
    candidates = salted_join(
        salted_join(df, contact_counts.filter("givers > 1"), ["contact"]),
        name_counts,
        ["name"],
        "left",
    )
    kind_counts = F.broadcast(df.groupBy("kind").agg(F.count("*").alias("population")))

    name_frequency = (F.zeroifnull("elsewhere") + RETURN_RATE / 2) / (
        F.col("population") + UNSEEN_PEOPLE
    )
    expected_collisions = (F.col("names") - 1) * name_frequency
    return candidates.join(kind_counts, "kind").withColumn(
        "score", RETURN_RATE / (RETURN_RATE + expected_collisions)
    )


def _link_similar_spellings(spellings: DataFrame) -> DataFrame:
    """Return edges (``a``, ``b``, ``kind``, ``score``) between spelling leaders sharing a contact and blocking key.

    Partitioning by both contact and key distributes a frequent contact's names across tasks, avoiding skew.
    """
    keyed_df = spellings.select(
        "contact", "kind", "score", "leader", F.inline(_build_name_blocking_keys())
    ).dropna(subset="key")
    block_window = Window.partitionBy("key", "contact")
    blocks_df = keyed_df.withColumns(
        {
            "b": F.min("leader").over(block_window),
            "shared": F.min("leader").over(block_window)
            != F.max("leader").over(block_window),
            "disagrees": ~within_one_edit(
                F.col("left_out"), F.min("left_out").over(block_window)
            ),
        }
    )
    matched_df = (
        blocks_df.filter("shared")
        .withColumn("doubts", F.count_if("disagrees").over(block_window))
        .filter("doubts = 0")
    )
    return matched_df.select(
        F.col("leader").alias("a"), "b", "kind", "score"
    ).distinct()


def _build_name_blocking_keys() -> Column:
    """Build the blocking keys shared by variants of a name, each with its omitted name part in ``left_out``.

    A key links spellings only if all those that include the omitted part agree on it: "J. Park" matches "Jo Park"
    unless there is also a "Jun Park". A key is null if a required name part is missing.
    """
    first, last, stem = (F.nullif(F.col(part), F.lit("")) for part in _NAME_COLUMNS)
    null_string = F.lit(None).cast("string")
    wildcard = F.lit("?")
    surname_variants = F.array_append(deletion_variants(last), stem)
    initial = F.concat(F.left(first, F.lit(1)), F.lit("."))
    full_first_name = F.when(F.length(first) > 1, first)

    def build_key(
        given_name: Column, surname: Column, omitted_part: Column = null_string
    ) -> Column:
        return F.struct(
            F.concat(given_name, F.lit(" "), surname).alias("key"),
            omitted_part.alias("left_out"),
        )

    exact_keys = F.array(
        F.struct(_canonical_full_name().alias("key"), null_string.alias("left_out"))
    )
    key_arrays = F.array(
        exact_keys,
        F.transform(
            deletion_variants(first), lambda given_name: build_key(given_name, last)
        ),
        F.transform(surname_variants, lambda surname: build_key(first, surname)),
        F.transform(
            surname_variants,
            lambda surname: build_key(initial, surname, full_first_name),
        ),
        F.array(
            build_key(wildcard, stem, first), build_key(full_first_name, wildcard, stem)
        ),
    )
    return F.flatten(F.array_compact(key_arrays))


def _canonical_full_name() -> Column:
    """Concatenate the first and last name in sorted order so that swapped names compare equal."""
    return F.concat_ws(" ", F.least("first", "last"), F.greatest("first", "last"))
