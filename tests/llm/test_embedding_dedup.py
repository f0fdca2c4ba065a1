import math

import numpy as np

from rillway.llm.embedding_dedup import PivotIndex, embedding_components
from rillway.session import session_settings
from tests.llm.corpus import find_connected_components, with_clashing_columns
from tests.support import to_multiset, create_df


def embeddings(spark, rows):
    return with_clashing_columns(
        create_df(spark, "vec_id bigint, embedding array<double>, label int", rows)
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def run(spark, vectors, labels, **options):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    actual = np.array(
        sorted(embedding_components(embeddings(spark, rows), **options).collect())
    )
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    return actual, adjacency


def test_recall_at_threshold_and_in_large_cluster(spark):
    rng = np.random.default_rng(0)
    points = l2_normalize(rng.normal(size=(1000, 64)))
    cluster = make_vectors_at_cosine(
        rng, np.repeat(l2_normalize(rng.normal(size=(1, 64))), 1500, axis=0), 0.99
    )
    vectors = np.vstack(
        [
            points,
            7 * make_vectors_at_cosine(rng, points, 0.9801),
            make_vectors_at_cosine(rng, points, 0.9799),
            cluster,
        ]
    )
    actual, adjacency = run(spark, vectors, np.zeros(len(vectors), int))
    assert (actual[:, 1] <= adjacency.sum(axis=1)).all()
    assert actual[:1000, 1].sum() >= 0.95 * adjacency[:1000].sum() > 0
    assert actual[3000:, 1].sum() >= 0.95 * adjacency[3000:].sum() > 0


def test_counts_each_pair_once_across_inverted_lists_and_shards(spark, as_if_large):
    rng = np.random.default_rng(1)
    vectors = np.repeat(
        rng.normal(size=(450, 3)), rng.choice([1, 1, 1, 3], 450), axis=0
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        actual, adjacency = run(spark, vectors, labels, index=PivotIndex(max_pivots=3))
    components = find_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    assert to_multiset(actual.tolist()) == to_multiset(
        (n, adjacency[n].sum(), min(components[n]), n == min(components[n]))
        for n in components
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 100)]
    rows += [
        (200, [1.0, 2.0], None),
        (201, [1.0, 2.0], None),
        (202, [1.0, 2.0], 2),
        (203, [1.0, 2.0, 0.0], 1),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (5, [1.0, 2.0], 1),
        (5, [1.0, 2.0], 1),
        (6, [1e200, 2e200], 1),
        (None, [1e-200, 2e-200], 1),
    ]
    rows += [(None, [-1.0, 0.0], 1)]
    expected_components = [
        (5, 3, 5, True),
        (5, 3, 5, True),
        (6, 3, 5, False),
        (None, 3, 5, False),
        (None, 0, None, True),
    ]
    assert to_multiset(embedding_components(embeddings(spark, rows))) == to_multiset(
        expected_singletons + expected_components
    )


def test_handles_empty_input(spark):
    assert (
        embedding_components(embeddings(spark, []), label_column=None).collect() == []
    )
