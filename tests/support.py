"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import importlib
import json
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rillway.plans.recording import TABLES, table_path
from rillway.schemas import MESSAGE
from rillway.sources.topics import stream_topics

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def jan_ts(day_and_time: str) -> datetime:
    """Parse a day and time as a timestamp in January 2024, e.g. ``jan_ts("24 10:30")``."""
    return datetime.fromisoformat(f"2024-01-{day_and_time}")


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_parquet(path: Path, schema: StructType, records: Sequence[dict]) -> None:
    """Write a Parquet file atomically so that a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), temp_path
    )
    temp_path.rename(path)


def to_multiset(rows: DataFrame | Iterable[Sequence[object]]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison.

    NaNs compare equal, and other floats are rounded to ten significant digits.
    """

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.10g}")
        return bytes(value) if isinstance(value, bytearray) else value

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize, row)) for row in collected_rows)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection.sql(sql)


def get_reference_sql(plan_name: str) -> str | None:
    """Return the reference SQL for a plan, or None if it has none."""
    module_name, _, function_name = plan_name.partition(".")
    return getattr(
        importlib.import_module(f"rillway.plans.{module_name}_sql"),
        function_name.upper(),
        None,
    )


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    expected_rows = expected.fetchall()
    assert expected_rows, "an empty result would prove nothing"
    assert to_multiset(actual_df) == to_multiset(expected_rows)


def delete_last_commit(checkpoint_dir: str | Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the sink write, forcing a batch replay."""
    commits = [
        entry
        for entry in Path(checkpoint_dir, "commits").glob("*")
        if entry.name.isdigit()
    ]
    if commits:
        last_commit = max(commits, key=lambda entry: int(entry.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


class FakeTopic:
    """A file-backed, single-partition topic that tests can append to while jobs consume it."""

    def __init__(self, spark: SparkSession, folder: Path, name: str = "events"):
        self.path = str(folder)
        self._spark = spark
        self._folder = folder
        self._name = name
        self._next_offset = 0
        folder.mkdir(parents=True)

    def send(
        self,
        arrival_ts: datetime,
        *payloads: dict | bytes | None,
        key: bytes | None = None,
    ) -> None:
        records = [
            {
                "msg_offset": self._next_offset + index,
                "msg_partition": 0,
                "topic": self._name,
                "msg_ts": arrival_ts,
                "msg_ts_type": 1,
                "msg_key": key,
                "msg_value": (
                    json.dumps(value, default=str).encode()
                    if isinstance(value, dict)
                    else value
                ),
            }
            for index, value in enumerate(payloads)
        ]
        write_parquet(
            self._folder / f"from-{self._next_offset}.parquet", MESSAGE, records
        )
        self._next_offset += len(payloads) + 1

    def stream(self) -> DataFrame:
        return stream_topics(self._spark, self.path)


def registration(
    user_id: int | None, time: datetime | None, country: str | None = "A"
) -> dict:
    return {"id": user_id, "registration_dttm": time, "country": country}


def sale(user_id: int | None, time: datetime | None, price: int | None = 1) -> dict:
    return {"user_id": user_id, "sale_dt": time, "price": price}
