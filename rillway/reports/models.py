"""Statistical models for salary imputation, load forecasting and buyer segmentation."""

from __future__ import annotations

import sys
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    floor,
    lit,
    ln,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    when,
)

from rillway import events
from rillway.functions.times import (
    DAY,
    HOUR,
    to_epoch_micros,
    timestamp_literal,
    to_micros,
    period_start,
)
from rillway.operators.clustering import with_cluster
from rillway.operators.regression import MedianPolish
from rillway.operators.rows import count_by, union_with_labels
from rillway.reports.users import get_current_users
from rillway.storage import materialize

_BIRTH_YEAR = r"\A\d{1,2}/\d{1,2}/(\d{4})\z"
_YEARS_PER_AGE_BAND = 5
# Exponential decay factor for forecasts: each day's weight relative to the following day.
_DAILY_DECAY = 0.9


def estimate_salaries(users_df: DataFrame, test_from: datetime) -> DataFrame:
    """Predict each current user's salary with a multiplicative model of title, country and age.

    Users with a positive, finite salary form the training set (``split_name`` is ``train``), or the test set
    (``test``) if they registered at or after ``test_from``. All other users need imputation (``fill``).
    """
    salary = col("salary")
    has_valid_salary = coalesce(
        (salary > 0) & (salary <= sys.float_info.max), lit(False)
    )
    is_held_out = col("registration_dttm") >= timestamp_literal(test_from)
    birth_year = regexp_extract("birthdate", _BIRTH_YEAR, 1).try_cast("int")
    fields = ["id", "registration_dttm", "salary", "title", "country", "birthdate"]
    features_df = materialize(
        get_current_users(users_df, fields).select(
            "id",
            when(~has_valid_salary, "fill")
            .when(is_held_out, "test")
            .otherwise("train")
            .alias("split_name"),
            "salary",
            "title",
            "country",
            floor(birth_year / _YEARS_PER_AGE_BAND).alias("age_band"),
        )
    )
    train_df = features_df.where(col("split_name") == "train").withColumn(
        "log_salary", ln(salary)
    )
    model = MedianPolish.fit(train_df, "log_salary", ["title", "country", "age_band"])
    estimate = exp("log_estimate")
    clamped_estimate = (
        when(estimate > sys.float_info.max, sys.float_info.max)
        .when(estimate < sys.float_info.min, sys.float_info.min)
        .otherwise(estimate)
    )
    predictions_df = model.predict(features_df, "log_estimate")
    return predictions_df.select(
        "id", "split_name", "salary", clamped_estimate.alias("predicted_salary")
    )


def forecast_load(
    archives: Mapping[str, DataFrame], forecast_start: datetime, history_days: int = 6
) -> DataFrame:
    """Return forecast and actual hourly message counts per source for the 24 hours from ``forecast_start``.

    Each forecast is an exponentially weighted mean of the same hour on previous days, favouring recent days.
    """
    start = forecast_start - history_days * DAY
    end = forecast_start + DAY

    def count_by_hour(messages_df: DataFrame) -> DataFrame:
        in_range_df = messages_df.where(
            (col("msg_ts") >= timestamp_literal(start))
            & (col("msg_ts") < timestamp_literal(end))
        )
        counts_df = count_by(
            in_range_df,
            [period_start("msg_ts", HOUR).alias("hour_start")],
            "n_messages",
        )
        calendar_df = messages_df.sparkSession.range(
            to_epoch_micros(start), to_epoch_micros(end), to_micros(HOUR), 1
        )
        hours_df = calendar_df.select(timestamp_micros("id").alias("hour_start"))
        return hours_df.join(counts_df, "hour_start", "left").fillna(0)

    hourly_counts_df = union_with_labels(
        {source: count_by_hour(df) for source, df in archives.items()}
    )
    elapsed_micros = unix_micros("hour_start") - to_epoch_micros(start)
    weight = F.pow(_DAILY_DECAY, history_days - floor(elapsed_micros / to_micros(DAY)))
    same_hour_window = Window.partitionBy(
        "source", elapsed_micros % to_micros(DAY)
    ).orderBy("hour_start")
    history_window = same_hour_window.rowsBetween(Window.unboundedPreceding, -1)
    forecast = F.sum(weight * col("n_messages")).over(history_window) / F.sum(
        weight
    ).over(history_window)
    return hourly_counts_df.withColumn("forecast", forecast).where(
        col("hour_start") >= timestamp_literal(forecast_start)
    )


def segment_buyers(sale_messages_df: DataFrame, n_segments: int = 5) -> DataFrame:
    """Cluster buyers by log-transformed purchase count and average price."""
    sales_df = events.sales(
        sale_messages_df, ["user_id", "price"], keep=[], required=["user_id"]
    )
    features_df = (
        sales_df.where(col("price") > 0)
        .groupBy("user_id")
        .agg(
            ln(count("*")).alias("log_sales"),
            ln(F.sum("price") / count("*")).alias("log_price"),
        )
    )
    return with_cluster(
        materialize(features_df), ["log_sales", "log_price"], n_segments, "segment"
    )
