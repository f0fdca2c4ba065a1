from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rillway.llm.quality_classifier import QualityClassifier
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import create_df

# Corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = (
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(word for word in words[:10] for _ in range(8)),
    lambda words: "\n".join([" ".join(words[:12]) + "."] * 6),
)


def make_labelled_texts(count):
    rng = Random(0)
    for doc_id in range(count):
        text = generate_prose(rng, rng.randint(40, 200))
        yield (
            (doc_id, text, 1)
            if doc_id % 3
            else (doc_id, rng.choice(TEXT_CORRUPTIONS)(text.split()), 0)
        )


def labels(spark, rows):
    return with_clashing_columns(create_df(spark, "doc_id bigint, quality int", rows))


def test_scores_match_exact_knn_and_are_accurate_on_holdout(spark):
    texts = list(make_labelled_texts(600))
    rows = [(doc_id, text) for doc_id, text, _ in texts] + make_edge_case_rows()
    training_labels = [(doc_id, label) for doc_id, _, label in texts[:400]] + [
        (None, 1),
        (500, None),
        (501, 7),
        (9999, 1),
    ]
    classifier = QualityClassifier.fit(
        documents(spark, rows), labels(spark, training_labels), max_examples=300
    )
    assert len(classifier.examples) in (299, 300)

    result = classifier.score(documents(spark, rows), n_neighbours=40).collect()
    assert sorted(str(row.doc_id) for row in result) == sorted(
        str(doc_id) for doc_id, _ in rows
    )
    scores = dict(result)
    assert (
        scores[1000]
        == scores[1001]
        == scores[1002]
        == pytest.approx(classifier.labels.mean())
    )
    for doc_id, text, _ in texts[400:]:
        similarities = classifier.examples @ classifier.embed(pa.array([text]))[0]
        nearest = np.argsort(similarities)[-40:]
        assert scores[doc_id] == pytest.approx(
            np.average(classifier.labels[nearest], weights=similarities[nearest])
        )

    scores = dict(classifier.score(documents(spark, rows)).collect())
    assert (
        np.mean([(scores[doc_id] >= 0.5) == label for doc_id, _, label in texts[400:]])
        >= 0.98
    )


def test_includes_tied_neighbours_and_averages_duplicate_labels(spark):
    rows = [(1, "the same text"), (2, "the same text"), (2, "the same text"), (3, None)]
    classifier = QualityClassifier.fit(
        documents(spark, rows), labels(spark, [(1, 1), (2, 1), (2, 0), (3, 0)])
    )
    assert [
        row.score for row in classifier.score(documents(spark, rows), 1).collect()
    ] == pytest.approx([0.75] * 4)


def test_handles_empty_labels_and_documents(spark):
    classifier = QualityClassifier.fit(documents(spark, []), labels(spark, []))
    assert classifier.score(documents(spark, [(1, "text")])).collect() == [(1, 0.5)]
    assert classifier.score(documents(spark, [])).collect() == []
