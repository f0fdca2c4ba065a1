"""Static dimension tables, prepared once and joined with every micro-batch of a query."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from rillway.operators.joins import enrich, fits_broadcast
from rillway.operators.skew import HotKeys
from rillway.session import get_shuffle_partitions
from rillway.sinks.bucketed import read_bucketed, write_bucketed
from rillway.storage import StoragePath, materialize


class StaticDimension:
    """A dimension table whose join ``key`` need not be unique.

    If ``rows`` is too large to broadcast, it is copied to ``folder`` and bucketed by the join key, so only the
    micro-batch is shuffled. Hot keys on either side are joined separately and salted across many tasks.
    """

    def __init__(self, rows: DataFrame, key: str, folder: str):
        self._rows = rows.dropna(subset=key)
        self._key = key
        self.is_small = fits_broadcast(rows)
        if not self.is_small:
            spark = rows.sparkSession
            table_path = StoragePath(spark, folder) / uuid.uuid4().hex
            n_buckets = get_shuffle_partitions(spark)
            self._hot = HotKeys.of(self._rows, [key])
            is_hot = self._hot.piece_count([key]) > 1
            write_bucketed(
                self._rows.where(~is_hot).repartition(n_buckets, key),
                table_path,
                [key],
                n_buckets,
            )
            self._hot_rows = materialize(self._rows.where(is_hot), folder)
            self._rows = read_bucketed(
                table_path, rows.schema.toNullable().toDDL(), [key], n_buckets
            )

    def enrich(self, facts: DataFrame, found: str) -> DataFrame:
        """Left join ``facts`` to the dimension, like :func:`rillway.operators.joins.enrich`.

        ``facts`` is scanned multiple times unless the dimension is small enough to broadcast.
        """
        join_keys = [self._key]
        if self.is_small:
            return enrich(facts, self._rows, join_keys, found)
        is_hot = (HotKeys.of(facts, join_keys).piece_count(join_keys) > 1) | (
            self._hot.piece_count(join_keys) > 1
        )
        # The number of hot keys is bounded, and an IN filter on them enables bucket and row group pruning.
        hot_keys = facts.where(is_hot).agg(collect_set(self._key)).first()[0]
        hot_dim_df = self._rows.where(col(self._key).isin(hot_keys)).unionByName(
            self._hot_rows
        )
        salted_join_df = enrich(
            facts.where(is_hot), hot_dim_df, join_keys, found, self._hot
        )
        bucketed_join_df = facts.where(~is_hot).join(
            self._rows.withColumn(found, lit(True)), join_keys, "left"
        )
        return salted_join_df.unionByName(bucketed_join_df.fillna({found: False}))
