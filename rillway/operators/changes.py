"""Build and query change data capture (CDC) feeds.

A change feed has the columns of its table plus ``commit_version``, ``commit_ts`` and ``change_type``. An
update appears as two rows, a preimage and a postimage; a delete carries the old row. If a commit has several
rows for a key, the alphabetically last change type takes precedence. Row comparison is exact and null-safe:
null equals only null, and NaN equals NaN.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from rillway.functions.times import timestamp_literal
from rillway.operators.dedup import last_by
from rillway.operators.joins import join_null_safe
from rillway.operators.ordered import with_preceding_aggregates
from rillway.schemas import CHANGE_COLUMNS, DELETE, INSERT, POSTIMAGE, PREIMAGE
from rillway.storage import materialize

PRECEDENCE = ("commit_version", "change_type")

_ROW_CHANGED_EXPR = "_old IS DISTINCT FROM _new"


def diff(
    before: DataFrame | None,
    after: DataFrame,
    keys: Sequence[str],
    deletes: bool = True,
    record_equal: bool = False,
) -> DataFrame:
    """Return the change rows, tagged with ``change_type``, that turn ``before`` into ``after``.

    If ``deletes`` is false, keys missing from ``after`` are ignored, as in an upsert. Unchanged rows are
    omitted, or emitted as updates if ``record_equal`` is true.
    """
    if before is None:
        return after.select(lit(INSERT).alias("change_type"), "*")
    row = struct(*after.columns)
    pairs = join_null_safe(
        after.select(*keys, row.alias("_new")),
        before.select(*keys, row.alias("_old")),
        keys,
        "full" if deletes else "left",
    )
    return _explode_row_images(
        pairs if record_equal else pairs.where(_ROW_CHANGED_EXPR)
    )


def diff_successive_versions(
    before: DataFrame, sources: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the change rows from upserting ``sources`` into ``before`` in ``commit_version`` order.

    ``sources`` must have at most one row per key and version. Each row is shuffled once regardless of the
    number of versions, since its preimage is the previous row for the same key.
    """
    row = struct(*before.columns).alias("_new")
    states = sources.select(*keys, "commit_version", row).unionByName(
        before.select(*keys, row), allowMissingColumns=True
    )
    window = Window.partitionBy(*keys).orderBy(asc_nulls_first("commit_version"))
    pairs = states.withColumn("_old", lag("_new").over(window))
    return _explode_row_images(
        pairs.where(col("commit_version").isNotNull()).where(_ROW_CHANGED_EXPR),
        "commit_version",
    )


def _explode_row_images(pairs: DataFrame, *keep: str) -> DataFrame:
    """Emit one change row for each non-null ``_old`` or ``_new`` struct."""
    images_expr = f"""inline(array(
        struct(if(_new IS NULL, '{DELETE}', '{PREIMAGE}') AS change_type, _old AS _row),
        struct(if(_old IS NULL, '{INSERT}', '{POSTIMAGE}') AS change_type, _new AS _row)))"""
    return (
        pairs.selectExpr(*keep, images_expr)
        .where("_row IS NOT NULL")
        .select(*keep, "change_type", "_row.*")
    )


def drop_preimages(feed: DataFrame) -> DataFrame:
    """Keep only the rows that set a key's new state: inserts, postimages and deletes."""
    return feed.where(col("change_type").isin(INSERT, POSTIMAGE, DELETE))


def get_latest_changes(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest insert, postimage or delete for each key."""
    return last_by(drop_preimages(feed), keys, PRECEDENCE)


def is_delete() -> Column:
    """Return a predicate that matches delete rows."""
    return col("change_type") == DELETE


def row_count_delta() -> Column:
    """Return a change row's effect on the table's row count: 1, -1, or 0 for an unknown change type."""
    change_type = col("change_type")
    return (
        when(change_type.isin(INSERT, POSTIMAGE), 1)
        .when(change_type.isin(DELETE, PREIMAGE), -1)
        .otherwise(0)
    )


def get_version_as_of(feed: DataFrame, timestamp: datetime) -> int | None:
    """Return the highest version committed at or before ``timestamp``, or ``None`` if there is none."""
    return (
        feed.where(col("commit_ts") <= timestamp_literal(timestamp))
        .agg(F.max("commit_version"))
        .first()[0]
    )


def get_snapshot_as_of(
    feed: DataFrame, keys: Sequence[str], version: int | None
) -> DataFrame:
    """Return the change rows that form the snapshot at ``version``. ``None`` means before the first commit."""
    return get_latest_changes(
        feed.where(col("commit_version") <= lit(version)), keys
    ).where(~is_delete())


def net_changes(
    feed: DataFrame, keys: Sequence[str], old_version: int, new_version: int
) -> DataFrame:
    """Return one row per key that differs between two versions, collapsing any intermediate commits.

    ``net_change`` is insert, delete or update, and each value column appears with the prefixes ``old_`` and
    ``new_``. Both states are computed in a single aggregation over the feed.
    """
    value_columns = _value_columns(feed, keys)
    state = when(~is_delete(), struct(*value_columns))

    def state_as_of(version: int) -> Column:
        return max_by(
            state, when(col("commit_version") <= version, struct(*PRECEDENCE))
        )

    states = (
        drop_preimages(feed)
        .where(col("commit_version") <= max(old_version, new_version))
        .groupBy(*keys)
        .agg(
            state_as_of(old_version).alias("_old"),
            state_as_of(new_version).alias("_new"),
        )
    )
    old, new = col("_old"), col("_new")
    return states.where(_ROW_CHANGED_EXPR).select(
        *keys,
        when(old.isNull(), INSERT)
        .when(new.isNull(), DELETE)
        .otherwise("update")
        .alias("net_change"),
        *[old[name].alias(f"old_{name}") for name in value_columns],
        *[new[name].alias(f"new_{name}") for name in value_columns],
    )


def history(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and validity interval.

    ``from_version`` and ``valid_from`` come from the commit that opened the interval. ``to_version`` and
    ``valid_to`` come from the commit that closed it, and are null while it is open. No-op updates do not
    start a new interval. The window holds at most three rows per key and commit, regardless of commit size.
    """
    value_columns = _value_columns(feed, keys)
    window = Window.partitionBy(*keys).orderBy(*PRECEDENCE)
    state = col("_state")
    return (
        drop_preimages(feed)
        .select(
            *keys,
            *CHANGE_COLUMNS,
            when(~is_delete(), struct(*value_columns)).alias("_state"),
        )
        .withColumn("_next_version", lead("commit_version").over(window))
        .where(~col("commit_version").eqNullSafe(col("_next_version")))
        .withColumn("_previous_state", lag(state).over(window))
        .where(~state.eqNullSafe(col("_previous_state")))
        .withColumn(
            "_closing", lead(struct("commit_version", "commit_ts")).over(window)
        )
        .where(state.isNotNull())
        .select(
            *keys,
            "_state.*",
            col("commit_version").alias("from_version"),
            col("_closing.commit_version").alias("to_version"),
            col("commit_ts").alias("valid_from"),
            col("_closing.commit_ts").alias("valid_to"),
        )
    )


def with_consistency_verdict(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``verdict`` column stating whether each row is ``consistent`` with its key's prior state.

    An insert for an existing key is ``already_present``. A preimage or delete is ``absent`` if the key does
    not exist, or ``other_values`` if its values differ from the prior state. Any of these means that commits
    were lost, duplicated or reordered.
    """
    change_type = col("change_type")
    values = struct(*_value_columns(feed, keys))
    state_change = when(
        change_type.isin(INSERT, POSTIMAGE, DELETE),
        struct(*PRECEDENCE, values.alias("row")),
    )
    window = Window.partitionBy(*keys).orderBy("commit_version")
    previous_change = F.max(state_change).over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    previous_state = when(col("_earlier.change_type") != DELETE, col("_earlier.row"))
    has_old_values = change_type.isin(PREIMAGE, DELETE)
    verdict = (
        when((change_type == INSERT) & previous_state.isNotNull(), "already_present")
        .when(has_old_values & previous_state.isNull(), "absent")
        .when(has_old_values & ~values.eqNullSafe(previous_state), "other_values")
        .otherwise("consistent")
    )
    return feed.withColumn("_earlier", previous_change).select(
        *feed.columns, verdict.alias("verdict")
    )


def summarize_commits(feed: DataFrame, key: str) -> DataFrame:
    """Return the insert, update, delete and no-op update counts and the table's row count per commit."""
    change_type = col("change_type")
    values = struct(*_value_columns(feed, [key]))
    counts = feed.groupBy("commit_version").agg(
        F.max("commit_ts").alias("commit_ts"),
        count_if(change_type == INSERT).alias("n_inserted"),
        count_if(change_type == POSTIMAGE).alias("n_updated"),
        count_if(change_type == DELETE).alias("n_deleted"),
    )
    unchanged = (
        feed.where(change_type.isin(PREIMAGE, POSTIMAGE) & col(key).isNotNull())
        .groupBy("commit_version", key, values)
        .agg(
            (
                bool_or(change_type == PREIMAGE) & bool_or(change_type == POSTIMAGE)
            ).alias("_both_images")
        )
        .groupBy("commit_version")
        .agg(count_if("_both_images").alias("n_unchanged"))
    )
    commits = materialize(
        counts.join(unchanged, "commit_version", "left").fillna({"n_unchanged": 0})
    )
    row_delta = col("n_inserted") - col("n_deleted")
    running_totals = with_preceding_aggregates(
        commits, [], ["commit_version"], sums={"table_rows": row_delta}
    )
    return running_totals.withColumn("table_rows", col("table_rows") + row_delta)


def _value_columns(feed: DataFrame, keys: Sequence[str]) -> list[str]:
    return [name for name in feed.columns if name not in (*keys, *CHANGE_COLUMNS)]
