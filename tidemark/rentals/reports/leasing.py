"""Leasing reports: rent roll, renewal chains and resident identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.calendar import MonthStarts
from tidemark.functions.masking import sha256_mask
from tidemark.functions.people import normalize_email, normalize_phone
from tidemark.operators.diagnostics import normalize_key
from tidemark.operators.graph import find_root_ancestors
from tidemark.operators.identity import match_people, cluster_by_shared_contacts
from tidemark.operators.skew import salted_join
from tidemark.operators.versions import (
    get_latest_rows,
    get_monthly_versions,
    prune_columns,
)
from tidemark.rentals.raw import REPORTING_MONTHS, RawTables
from tidemark.rentals.tables import LEASE, PROPERTY, RESIDENT
from tidemark.sources.scratch import materialize


def monthly_rent_roll(
    spark: SparkSession, folder: str, months: MonthStarts = REPORTING_MONTHS
) -> DataFrame:
    """Compute active lease counts and total rent per market as of each month start.

    Uses the latest version of each lease and property before that date, so later changes do not restate past months.
    """
    raw = RawTables(spark, folder)
    terms = [
        "property_id",
        "lease_status",
        "lease_start_date",
        "lease_end_date",
        "monthly_rent_usd",
    ]
    first_month = F.greatest(
        "first_month", months.last_until(F.date_sub("lease_start_date", 1)) + 1
    )
    last_month = F.least("last_month", months.last_until(F.col("lease_end_date")))
    per_property_df = (
        get_monthly_versions(raw.of(LEASE), LEASE, terms, months)
        .filter("lease_status = 'ACTIVE' AND lease_start_date <= lease_end_date")
        .withColumn(
            "month",
            F.explode(
                F.when(first_month <= last_month, F.sequence(first_month, last_month))
            ),
        )
        .groupBy("property_id", "month")
        .agg(F.count("*").alias("leases"), F.sum("monthly_rent_usd").alias("rent"))
    )
    # Both sides of the join have at most one row per property and month.
    markets_df = get_monthly_versions(
        raw.of(PROPERTY), PROPERTY, ["market_code"], months
    )
    join_condition = F.expr(
        "property_id = home AND month BETWEEN first_month AND last_month"
    )
    return (
        per_property_df.join(
            markets_df.withColumnRenamed("property_id", "home"), join_condition, "left"
        )
        .groupBy(months.date_of(F.col("month")).alias("as_of"), "market_code")
        .agg(
            F.sum("leases").alias("active_leases"),
            F.count("property_id").alias("leased_properties"),
            F.sum("rent").cast("decimal(20,2)").alias("rent_total"),
        )
    )


def lease_renewal_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lease with the root lease of its renewal chain, its renewal number and the cumulative rent change.

    A lease is a renewal if it starts the day after a lease for the same property and resident ends.
    """
    raw = RawTables(spark, folder)
    tenancy_keys = ["property_id", "primary_resident_id"]
    current_df = raw.current(
        LEASE, *tenancy_keys, "lease_start_date", "lease_end_date", "monthly_rent_usd"
    )
    leases_df = materialize(
        current_df.filter("lease_start_date <= lease_end_date"), "leases"
    ).read()

    keyed_df = leases_df.dropna(subset=tenancy_keys)
    next_start = F.date_add("lease_end_date", 1).alias("lease_start_date")
    parents_df = keyed_df.groupBy(*tenancy_keys, next_start).agg(
        F.min("lease_id").alias("parent")
    )
    edges_df = salted_join(
        keyed_df, parents_df, [*tenancy_keys, "lease_start_date"]
    ).selectExpr("lease_id AS node", "parent")

    terms = F.struct("lease_id", "lease_start_date", "monthly_rent_usd")
    roots_df = leases_df.select(F.col("lease_id").alias("root"), terms.alias("first"))
    renewals_df = salted_join(find_root_ancestors(edges_df), roots_df, ["root"])
    root_lease = F.coalesce("first", terms)
    return leases_df.join(
        renewals_df, F.col("lease_id") == F.col("node"), "left"
    ).select(
        "lease_id",
        root_lease["lease_id"].alias("root_lease_id"),
        F.zeroifnull("steps").cast("int").alias("renewal_number"),
        root_lease["lease_start_date"].alias("tenancy_start"),
        (F.col("monthly_rent_usd") - root_lease["monthly_rent_usd"]).alias(
            "rent_change_usd"
        ),
    )


def resident_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster residents into people or households by shared email and phone hashes.

    Matching is transitive, and each cluster is identified by its minimum resident ID. Empty contact values and those
    shared by more than 20 residents are ignored.
    """
    contact_cols = ("email_address", "phone_number")
    # Convert the hex digests to binary to halve their shuffle size.
    contacts = {
        name: F.unhex(F.nullif(F.col(name), sha256_mask(F.lit(""))))
        for name in contact_cols
    }
    return cluster_by_shared_contacts(
        RawTables(spark, folder).current(RESIDENT, *contact_cols),
        "resident_id",
        contacts,
    )


def match_residents_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve resident records to people by fuzzy matching on raw names and contact details.

    Returning residents get a new ID, and any typo or edit changes a hash, so matching runs before masking. Each person
    is identified by their minimum resident ID, and ``matched_on`` lists the contact types that linked the record.
    """
    raw_df, spec = prune_columns(
        RawTables(spark, folder).of(RESIDENT), RESIDENT, ["phone_number"]
    )
    contacts = {
        "email": normalize_email(F.col("email_addr")),
        "phone": normalize_phone(F.col("phone_num")),
        "home": normalize_key(F.col("prop_id")),
    }
    residents_df = get_latest_rows(raw_df, spec).withColumnRenamed(
        "res_id", "resident_id"
    )
    return match_people(
        residents_df,
        "resident_id",
        "first_nm",
        "last_nm",
        contacts,
        weak_contacts=["home"],
    )
