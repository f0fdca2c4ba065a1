"""Reports on the user dataset. ``raw_users_df`` holds its rows with file metadata, before deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    trim,
    when,
)

from rillway.functions.text import ascii_lower
from rillway.functions.times import DAY, period_start
from rillway.operators.components import connected_components
from rillway.operators.dedup import last_by
from rillway.operators.joins import enrich, join_null_safe
from rillway.operators.profile import profile, profile_by_group
from rillway.operators.rows import count_by
from rillway.schemas import COUNT_COLUMN, FILE_ORDER
from rillway.storage import materialize, scratch_folder

_RANGED_FIELDS = ("registration_dttm", "salary")


def get_current_users(
    raw_users_df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return ``columns`` from the latest row per id, plus any ``extra_aggs`` computed over all of its rows."""
    extra_order_cols = [name for name in FILE_ORDER if name not in columns]
    valid_df = raw_users_df.where(col("id").isNotNull()).select(
        *columns, *extra_order_cols
    )
    return last_by(valid_df, ["id"], FILE_ORDER, *extra_aggs).drop(*extra_order_cols)


def profile_users(users_df: DataFrame) -> DataFrame:
    """Return one row with the non-null id count and the ranges of registration time and salary."""
    return profile(users_df, ["id"], _RANGED_FIELDS)


def profile_users_by_country(users_df: DataFrame) -> DataFrame:
    """Return row counts, id counts and value ranges per country and for the whole table."""
    return profile_by_group(users_df, "country", "id", _RANGED_FIELDS)


def reconcile_counts(stored_counts_df: DataFrame, raw_users_df: DataFrame) -> DataFrame:
    """Reconcile stored daily counts with counts recomputed from the current users, for stored days only.

    The ``verdict`` for a day and country is the first that applies: ``missing`` (not in the stored table),
    ``repeated`` (duplicated in it), ``extra`` (no matching users), ``equal`` or ``different``.
    """
    keys = ["window_start", "country"]
    stored_df = stored_counts_df.groupBy(*keys).agg(
        count("*").alias("stored_rows"), F.max(COUNT_COLUMN).alias("stored_count")
    )
    users_df = get_current_users(raw_users_df, ["id", "registration_dttm", "country"])
    day = period_start("registration_dttm", DAY).alias("window_start")
    stored_days_df = stored_counts_df.select("window_start").distinct()
    actual_df = count_by(users_df, [day, "country"], "actual_count").join(
        stored_days_df, "window_start", "left_semi"
    )
    verdict = (
        when(col("stored_rows") == 0, "missing")
        .when(col("stored_rows") > 1, "repeated")
        .when(col("actual_count") == 0, "extra")
        .when(col("actual_count") == col("stored_count"), "equal")
        .otherwise("different")
    )
    joined_df = join_null_safe(stored_df, actual_df, keys, "full").fillna(
        0, ["stored_rows", "actual_count"]
    )
    return joined_df.withColumn("verdict", verdict)


def linked_accounts(raw_users_df: DataFrame) -> DataFrame:
    """Group ids that are linked, directly or transitively, by a shared email or card number.

    Each ``id`` gets the minimum id of its connected component as ``person_id`` and the component size as
    ``n_accounts``. Both identifiers are trimmed before matching, and emails are ASCII case-insensitive.
    """
    accounts_df = raw_users_df.where(col("id").isNotNull())
    with scratch_folder(raw_users_df.sparkSession) as scratch_dir:
        components_df = connected_components(
            _build_edges(accounts_df, scratch_dir)
        ).withColumnRenamed("node", "id")
    people_df = components_df.groupBy("component").agg(
        F.min("id").alias("person_id"), count("*").alias("n_accounts")
    )
    return (
        accounts_df.select("id")
        .distinct()
        .join(enrich(components_df, people_df, ["component"]), "id", "left")
        .select(
            "id",
            coalesce("person_id", "id").alias("person_id"),
            coalesce("n_accounts", lit(1)).alias("n_accounts"),
        )
    )


def _build_edges(accounts_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Build an edge from each id to the minimum id for each shared identifier, avoiding all-pairs edges."""
    identifiers = {"email": ascii_lower(trim("email")), "cc": trim("cc")}
    match_keys = [
        when(value != "", concat(lit(f"{kind}:"), value))
        for kind, value in identifiers.items()
    ]
    contacts_df = accounts_df.select(
        "id", "file_row", explode(array(*match_keys)).alias("contact")
    ).dropna()
    id_ranges_df = contacts_df.groupBy("contact").agg(
        F.min("id").alias("least_id"), F.max("id").alias("greatest_id")
    )
    shared_df = materialize(
        id_ranges_df.where(col("least_id") < col("greatest_id")).drop("greatest_id"),
        scratch_dir,
    )
    edges_df = enrich(contacts_df, shared_df, ["contact"]).where(
        col("id") != col("least_id")
    )
    return edges_df.select("id", "least_id").distinct()
