"""Hot key salting to mitigate data skew."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, when, xxhash64

from rillway.operators.frequent import find_frequent_values
from rillway.session import get_shuffle_partitions

# Salt buckets are several times smaller than a shuffle partition, since buckets can hash to the same one.
_SALT_BUCKETS_PER_PARTITION = 4
# Keys with a smaller fraction of the rows are left to Spark's adaptive (AQE) skew handling.
_MIN_HOT_KEY_FRACTION = 1e-4


@dataclass(frozen=True)
class HotKeys:
    """Salts skewed join keys. ``pieces`` maps each hot key's hash to its number of salt buckets.

    Apply :meth:`scatter` to one side of a join and :meth:`replicate` to the other; joining on the key and
    the salt then matches the same rows as joining on the key alone. All other keys use a single bucket.
    """

    pieces: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys in one scan. The result has at most 20,000 entries, regardless of input size."""
        bucket_fraction = max(
            1 / (get_shuffle_partitions(df.sparkSession) * _SALT_BUCKETS_PER_PARTITION),
            _MIN_HOT_KEY_FRACTION,
        )
        hot_keys = find_frequent_values(
            df, xxhash64(*keys), bucket_fraction, bucket_fraction / 2
        ).collect()
        return cls(
            {
                row.value: math.ceil(row.estimate / row.total / bucket_fraction)
                for row in hot_keys
            }
        )

    def scatter(self, df: DataFrame, keys: Sequence[str], salt_col: str) -> DataFrame:
        """Assign each row a salt by hashing its values, so that retries are deterministic."""
        hashable_cols = [
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        return df.withColumn(
            salt_col, pmod(F.hash(*hashable_cols), self.piece_count(keys))
        )

    def replicate(self, df: DataFrame, keys: Sequence[str], salt_col: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return df.withColumn(
            salt_col, explode(sequence(lit(0), self.piece_count(keys) - 1))
        )

    def piece_count(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for each row's key."""
        if not self.pieces:
            return lit(1)
        key_hash = xxhash64(*keys)
        bucket_counts = expr(
            "map("
            + ", ".join(f"{key}L, {count}" for key, count in self.pieces.items())
            + ")"
        )
        return when(key_hash.isin(*self.pieces), bucket_counts[key_hash]).otherwise(1)
