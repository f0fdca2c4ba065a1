"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return coalesce(make_valid_utf8(column), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for each array element."""
    return transform(array(value), lambda x: body(x))[0]


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes different texts even if they share an id."""
    return struct(
        col(id_column).alias("id"),
        xxhash64(sanitize_text(text_column)).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def build_output_schema(
    df: DataFrame, passthrough_columns: list[str], added_ddl: str
) -> StructType:
    """Build a schema of the ``passthrough_columns`` of ``df``, followed by the columns in ``added_ddl``."""
    return StructType(
        [*df.select(*passthrough_columns).schema, *StructType.fromDDL(added_ddl)]
    )
