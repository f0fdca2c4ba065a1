"""Reports on the archived sales topic. Each assumes that sales may be heavily skewed towards one buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_diff,
    desc,
    lit,
    when,
)

from rillway import events
from rillway.functions.times import DAY, HOUR, utc_date
from rillway.operators.changes import PRECEDENCE, drop_preimages
from rillway.operators.frequent import find_frequent_values
from rillway.operators.joins import enrich, enrich_as_of, unmatched
from rillway.operators.rows import count_by, top_per_group
from rillway.operators.sketches import build_slot_sketches, estimate_trailing_distinct
from rillway.operators.windows import with_trailing_sums
from rillway.reports.registrations import signups
from rillway.reports.users import get_current_users
from rillway.schemas import CHANGE_COLUMNS, DELETE, POSITION_COLUMNS
from rillway.storage import materialize


def unknown_buyers(messages_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Return sales totals for each user id missing from ``users_df``. Null user ids form one group."""
    buyers_df = (
        events.sales(messages_df, keep=[])
        .where("readable")
        .groupBy("user_id")
        .agg(
            *events.sales_aggregates(),
            F.min("sale_ts").alias("first_sale_ts"),
            F.max("sale_ts").alias("last_sale_ts"),
        )
    )
    return unmatched(
        buyers_df, users_df.select(col("id").alias("user_id")), ["user_id"]
    )


def top_buyers(
    messages_df: DataFrame, users_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` known users by revenue in each country, breaking ties by lowest id."""
    sales_df = events.sales(
        messages_df, ["user_id", "price"], keep=[], required=["user_id", "price"]
    )
    current_users_df = get_current_users(
        users_df, ["id", "country", "email"]
    ).withColumnRenamed("id", "user_id")
    buyers_df = (
        sales_df.groupBy("user_id")
        .agg(*events.sales_aggregates())
        .join(current_users_df, "user_id")
    )
    ranked_df = top_per_group(
        buyers_df, ["country"], [desc("revenue"), "user_id"], top_n
    )
    return ranked_df.select(
        "country", "rank_no", "user_id", "email", "n_sales", "revenue"
    )


def sales_with_user_as_of(
    messages_df: DataFrame, user_changes_df: DataFrame
) -> DataFrame:
    """Enrich each parseable sale with the user's country, title and salary as of the sale time."""
    user_columns = ["country", "title", "salary"]
    sales_df = materialize(
        events.sales(messages_df, keep=POSITION_COLUMNS)
        .where("readable")
        .drop("readable")
    )
    versions_df = drop_preimages(user_changes_df).select(
        col("id").alias("user_id"), *CHANGE_COLUMNS, *user_columns
    )
    enriched_df = enrich_as_of(
        sales_df, versions_df, "user_id", "sale_ts", "commit_ts", PRECEDENCE
    )
    user_exists = coalesce(col("version.change_type") != DELETE, lit(False))
    return enriched_df.select(
        *sales_df.columns,
        user_exists.alias("user_found"),
        *[
            when(user_exists, col("version")[name]).alias(name)
            for name in ("commit_version", *user_columns)
        ],
    )


def trailing_spend(messages_df: DataFrame) -> DataFrame:
    """Return each sale with the user's trailing 24-hour sale count and spend, including that sale."""
    sales_df = events.sales(
        messages_df, keep=POSITION_COLUMNS, required=["user_id", "sale_ts"]
    ).drop("readable")
    sums = {"sales_24h": lit(1), "spend_24h": col("price")}
    return with_trailing_sums(
        materialize(sales_df), "user_id", "sale_ts", DAY, sums
    ).drop("price")


def cohort_sales(user_messages_df: DataFrame, sale_messages_df: DataFrame) -> DataFrame:
    """Compute buyer counts and revenue by registration date cohort and days since registration.

    Sales before a user's registration are excluded. Day 0 is always included, even if it has no sales.
    """
    signups_df = materialize(
        signups(user_messages_df).select(col("id").alias("user_id"), "registration_ts")
    )
    sales_df = materialize(
        events.sales(
            sale_messages_df, keep=POSITION_COLUMNS, required=["user_id", "sale_ts"]
        )
    )
    cohort_date = utc_date("registration_ts")
    activity_df = (
        enrich(sales_df, signups_df, ["user_id"])
        .where(col("sale_ts") >= col("registration_ts"))
        .groupBy(
            cohort_date.alias("cohort_date"),
            date_diff(utc_date("sale_ts"), cohort_date).alias("day_no"),
        )
        .agg(
            count_distinct("user_id").alias("n_buyers"), F.sum("price").alias("revenue")
        )
    )
    cohort_sizes_df = count_by(
        signups_df, [cohort_date.alias("cohort_date")], "cohort_size"
    )
    return (
        cohort_sizes_df.withColumn("day_no", lit(0))
        .join(activity_df, ["cohort_date", "day_no"], "full")
        .withColumn(
            "cohort_size", F.max("cohort_size").over(Window.partitionBy("cohort_date"))
        )
        .fillna(0, ["n_buyers", "revenue"])
        .withColumn("buyer_share", col("n_buyers") / col("cohort_size"))
    )


def find_heavy_buyers(messages_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find users with at least ``min_share`` of all sales, using memory independent of the user count.

    ``approx_sales`` overestimates the true count by at most ``total_sales * min_share / 5``.
    """
    sales_df = events.sales(messages_df, ["user_id"], keep=[], required=["user_id"])
    heavy_hitters_df = find_frequent_values(
        sales_df, col("user_id"), min_share, max_error=min_share / 5
    )
    return heavy_hitters_df.toDF("user_id", "approx_sales", "total_sales")


def build_hourly_buyer_sketches(messages_df: DataFrame) -> DataFrame:
    """Summarize each hour of sale time as a sale count and a bounded-size sketch of distinct buyers."""
    fields = ["user_id", "sale_ts"]
    return build_slot_sketches(
        events.sales(messages_df, fields, keep=[], required=fields),
        "user_id",
        "sale_ts",
        HOUR,
    )


def estimate_trailing_buyers(sketches_df: DataFrame) -> DataFrame:
    """Return the trailing 24-hour sale count and approximate distinct buyers at the end of each input hour."""
    return estimate_trailing_distinct(sketches_df, HOUR, DAY).toDF(
        "as_of", "n_sales", "approx_buyers"
    )
