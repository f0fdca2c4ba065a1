"""Skew-aware joins between facts and dimensions of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from rillway.operators.skew import HotKeys


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the Spark optimizer's size estimate for ``rows``. For a table, this is its total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``, so that Spark broadcasts it."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each key column appears once in the result."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    joined = left.join(right.withColumnsRenamed(key_aliases), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def semi_join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``other``, using null-safe equality."""
    return join_null_safe(rows, other.select(*keys), keys, "left_semi")


def prefilter_by_keys(
    table: DataFrame, probe: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large ``table`` to the keys in ``probe`` if a broadcast semi join can avoid shuffling it.

    This lets a small micro-batch join a large stored table at the cost of a scan.
    """
    if fits_broadcast(table) or not fits_broadcast(probe.select(*keys)):
        return table
    return semi_join_null_safe(table, probe, keys)


def unmatched(
    rows: DataFrame, known: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is null or not in ``known``. Pre-aggregate ``rows`` if keys may be skewed."""
    if known is None:
        return rows
    known = known.select(*keys)
    if not fits_broadcast(known):
        known = (
            known if rows.isStreaming else prefilter_by_keys(known, rows, keys)
        ).distinct()
    return rows.join(known, list(keys), "left_anti").select(*rows.columns)


def enrich(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    found: str | None = None,
    hot_dimension: HotKeys | None = None,
) -> DataFrame:
    """Left-join ``dimension`` to ``facts``. Null keys never match; ``found`` names an optional match flag.

    A small dimension is broadcast. Otherwise the facts are scanned once to detect hot keys, which are then
    salted, so ``facts`` should be cheap to read twice. If the dimension has duplicate keys, pass
    ``hot_dimension`` to salt its hot keys too. The join keys must have the same types on both sides.
    """
    _require_same_key_types(facts, dimension, keys)
    columns = [
        *facts.columns,
        *[name for name in dimension.columns if name not in keys],
    ]
    if found:
        columns.append(col("_found").isNotNull().alias(found))
    dimension = dimension.withColumn("_found", lit(True))
    if facts.isStreaming or fits_broadcast(dimension):
        return facts.join(dimension, list(keys), "left").select(*columns)

    dimension = prefilter_by_keys(dimension, facts, keys)
    fact_salter = HotKeys.of(facts, keys)
    left = fact_salter.scatter(facts, keys, "_fact_piece")
    right = fact_salter.replicate(dimension, keys, "_fact_piece")
    if hot_dimension is None:
        return left.join(right, [*keys, "_fact_piece"], "left").select(*columns)

    # A fact is replicated to every salt of a hot dimension key, and is unmatched only if the key has no rows.
    left = hot_dimension.replicate(left, keys, "_dimension_piece")
    right = hot_dimension.scatter(right, keys, "_dimension_piece")
    joined = left.join(right, [*keys, "_fact_piece", "_dimension_piece"], "left")
    return joined.where(col("_found") | (hot_dimension.piece_count(keys) == 1)).select(
        *columns
    )


def enrich_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time: str,
    version_time: str,
    precedence: Sequence[str],
) -> DataFrame:
    """As-of join ``versions`` to ``facts``, adding the row valid at each fact's time as a ``version`` struct.

    The match is the highest row by ``precedence`` with the same key and a time at or before the fact's; the
    struct is null if there is none. Facts and versions are unioned and sorted to avoid a many-to-many join.
    Hot keys are salted, and their versions are replicated to every salt.
    """
    _require_same_key_types(facts, versions, [key])
    salter = HotKeys.of(facts, [key])
    value_columns = [
        name
        for name in versions.columns
        if name not in (key, version_time, *precedence)
    ]
    version_structs = versions.dropna(subset=[key, version_time]).select(
        key,
        col(version_time).alias(fact_time),
        struct(*precedence, *value_columns).alias("_version"),
    )
    timeline = salter.scatter(facts, [key], "_piece").unionByName(
        salter.replicate(version_structs, [key], "_piece"), allowMissingColumns=True
    )
    is_fact = col("_version").isNull()
    window = Window.partitionBy(key, "_piece").orderBy(fact_time, is_fact)
    effective_version = F.max("_version").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn("version", effective_version)
        .where(is_fact)
        .select(*facts.columns, "version")
    )


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    for key in keys:
        left_type, right_type = (
            side.schema[key].dataType.simpleString() for side in (left, right)
        )
        if left_type != right_type:
            raise TypeError(f"{key} is {left_type} and {right_type}")
