"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Hashable, Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

_SYLLABLES = "ka lo mi ne ra su to vé ßa ñu".split()
# Names that collide with the operators' intermediate and output columns, or that need quoting.
_CLASHING_NAMES = (
    "a.b back`tick block canonical component_id count digest end id ids kept key line_no line_nos n_dropped "
    "n_words node offset others part rank Result ROW row_ score share slot spans stretch verdict word"
).split()


def generate_prose(rng: Random, n_words: int) -> str:
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(words).capitalize() + "."


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and long texts, unusual whitespace and Unicode, and duplicate rows and IDs."""
    rng = Random(1)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two  words",
        "\n\nÉTÉ İstanbul ΟΔΟΣ, e\u0301 \u212a 😀 漢字\u00a0nbsp\u2003em\x1cfs\x85nel \x00 it's 3.14... <|endoftext|>\r\n",
        "x" * 3000,
        "\n".join(generate_prose(rng, 100) for _ in range(400)),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 50, generate_prose(rng, 30))
    shared_id = first_id + 51
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (shared_id, generate_prose(rng, 20)),
        (shared_id, generate_prose(rng, 25)),
        (None, generate_prose(rng, 15)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence[object]], n_partitions: int = 3
) -> DataFrame:
    return with_clashing_columns(
        create_df(spark, "doc_id bigint, text string", rows).repartition(n_partitions)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit(None).cast("date").alias(name) for name in _CLASHING_NAMES]
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple[Hashable, Hashable]]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def least_id(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
