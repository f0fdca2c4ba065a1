from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from rillway.llm.simhash import drop_near_duplicates, simhash_components
from tests.llm.corpus import (
    find_connected_components,
    documents,
    least_id,
    ascii_lower,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    split_words,
)
from tests.support import to_multiset


def fingerprint(text, shingle_size):
    words = split_words(ascii_lower(text))
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_near_duplicate_chain():
    """Generate chains of near-duplicate documents by replacing one word at a time."""
    rng, texts = Random(0), []
    for _ in range(4):
        words = generate_prose(rng, 400).split()
        for _ in range(40):
            words[rng.randrange(400)] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0].upper()] * 80
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("size", "radius", "shard_rows"), [(3, 2, 2048), (2, 3, 4)])
def test_matches_brute_force(spark, request, size, radius, shard_rows):
    if shard_rows == 4:
        request.getfixturevalue("as_if_large")
    rows = make_near_duplicate_chain() + make_edge_case_rows()
    hashes = [fingerprint(text, size) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= radius
    ]
    components = find_connected_components(range(len(rows)), edges)
    assert any(
        (hashes[a] ^ hashes[b]).bit_count() > radius
        for a in components
        for b in components[a]
    )

    result = simhash_components(
        documents(spark, rows), size, radius, shard_rows
    ).collect()
    assert to_multiset(
        (doc_id, value % 2**64, component) for doc_id, value, component in result
    ) == to_multiset(
        (rows[n][0], hashes[n], least_id(rows[member][0] for member in components[n]))
        for n in range(len(rows))
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    a = generate_prose(Random(0), 50)
    b = generate_prose(Random(1), 50)
    source_df = documents(
        spark,
        [(3, a), (2, a), (2, a), (None, a), (None, b), (None, b), (8, ""), (7, None)],
    )
    deduped_df = drop_near_duplicates(source_df)
    assert (
        deduped_df.columns == source_df.columns
        and get_physical_plan(deduped_df).count("Exchange hashpartitioning") == 2
    )
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(2, a), (None, b), (7, None)]
    )


def test_handles_empty_input(spark):
    assert simhash_components(documents(spark, [])).collect() == []
