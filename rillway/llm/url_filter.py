"""URL filtering with host and path allow/block rules and an arbitrarily large URL blocklist.

Uses only built-in Spark expressions and joins, with no Python UDFs.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from rillway.llm.columns import ascii_lower
from rillway.operators.skew import HotKeys
from rillway.storage import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[^=]*|dclid|fbclid|gclid|msclkid)(=|$)"
# Each Bloom filter block is one cache line of eight 64-bit words. A URL sets one bit per word.
_BLOOM_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_BITS_PER_URL = 16


class UrlRule(NamedTuple):
    """A rule matching ``host`` (must be lowercase) and its subdomains, for paths with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocklist: DataFrame,
    max_blocks: int = 1 << 20,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, matching ``rule``, ``verdict`` and ``listed`` flag.

    The longest matching rule applies, and block rules win ties. If no rule matches, a URL is blocked when it is
    ``listed``, meaning that it matches a URL in the ``url_column`` of ``blocklist`` after :func:`canonicalize_url`.

    Pages are prefiltered with a broadcast blocked Bloom filter of at most ``max_blocks`` 64-byte blocks. Only
    candidate matches are shuffled, for a hash join with the blocklist that removes false positives. An
    undersized filter makes that join larger but does not affect the results.

    A URL that is null, empty or missing ``://`` has an empty host and path, is allowed and is never listed.
    Long URLs are not truncated. All rows are returned, including duplicates and rows with null ids. Duplicates
    and nulls in the blocklist have no effect. Empty input gives empty output, and an empty blocklist blocks
    nothing. Other columns are ignored.
    """
    listed_urls = blocklist.select(
        canonicalize_url(col(url_column)).alias("canonical")
    ).distinct()
    listed_urls = materialize(listed_urls).dropna()
    n_blocks = min(
        max(
            math.ceil(
                listed_urls.count() * _BITS_PER_URL / (64 * len(_BLOOM_WORD_COLUMNS))
            ),
            1,
        ),
        max_blocks,
    )

    url = col(url_column)
    parsed = pages.select(
        id_column, extract_host(url), extract_path(url), canonicalize_url(url)
    )
    probed = probe_bloom_filter(
        parsed.toDF("id", "host", "path", "canonical"), listed_urls, n_blocks
    )
    unmatched = probed.where("NOT possible").withColumn("listed", lit(False))
    checked = unmatched.unionByName(
        _confirm_blocklist_matches(materialize(probed.where("possible")), listed_urls)
    )

    rule = _match_longest_rule(col("host"), col("path"), rules)
    return checked.select(
        col("id").alias(id_column),
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], when(col("listed"), BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "listed",
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, ``www.``, default ports, fragment, tracking parameters and duplicate or
    trailing slashes, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(?s:.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(
        _extract_url_part(url, 1) != "", concat_ws("?", concat(host, path), query)
    )


def probe_bloom_filter(
    df: DataFrame, listed_urls: DataFrame, n_blocks: int
) -> DataFrame:
    """Add a ``possible`` flag for rows whose ``canonical`` may be in ``listed_urls``, with no false negatives."""
    block = pmod(xxhash64("canonical"), n_blocks)
    bit_hash = xxhash64(lit(1), "canonical")
    masks = {
        word: call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int"),
        )
        for i, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
    blocks = listed_urls.groupBy(block.alias("block")).agg(
        *[bit_or(masks[word]).alias(word) for word in _BLOOM_WORD_COLUMNS]
    )
    all_bits_set = reduce(
        operator.and_,
        [col(word).bitwiseAND(masks[word]) != 0 for word in _BLOOM_WORD_COLUMNS],
    )
    probed = df.withColumn("block", block).join(
        broadcast(materialize(blocks)), "block", "left"
    )
    return probed.select(
        *df.columns, coalesce(all_bits_set, lit(False)).alias("possible")
    )


def _confirm_blocklist_matches(
    candidates: DataFrame, listed_urls: DataFrame
) -> DataFrame:
    """Add the ``listed`` flag with an exact join, salting hot URLs to avoid skew."""
    salter = HotKeys.of(candidates, ["canonical"])
    salted_blocklist = salter.replicate(listed_urls, ["canonical"], "piece").withColumn(
        "listed", lit(True)
    )
    joined = salter.scatter(candidates, ["canonical"], "piece").join(
        salted_blocklist.hint("shuffle_hash"), ["canonical", "piece"], "left"
    )
    return joined.select(*candidates.columns, col("listed").isNotNull().alias("listed"))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
