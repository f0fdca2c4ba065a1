import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rillway.llm.language_model import score_texts
from rillway.llm.log_bilinear import ModelConfig, LogBilinear
from tests.llm.corpus import (
    documents,
    ascii_lower,
    make_edge_case_rows,
    generate_prose,
    split_words,
)


def small_model():
    model = LogBilinear(np.arange(1, 6) / 15, ModelConfig(n_dimensions=3))
    model.state[: len(model.state) // 2] = np.random.default_rng(0).normal(
        size=len(model.state) // 2
    )
    return model


def compute_logits(model, prev_id, second_prev_id):
    context_vectors, position_weights, target_vectors = (
        matrix.astype(float) for matrix in model.weights()
    )
    return target_vectors @ [
        *np.concatenate([context_vectors[prev_id], context_vectors[second_prev_id]])
        @ position_weights,
        1,
    ]


def test_probabilities_match_full_softmax():
    model, bos_id = small_model(), 5
    expected = []
    for token_ids in [3, 0, 4, 4], [2], [1, 2]:
        for second_prev_id, prev_id, target in zip(
            [bos_id] * 2 + token_ids, [bos_id, *token_ids], token_ids
        ):
            weights = model.unigram * np.exp(
                compute_logits(model, prev_id, second_prev_id)
            )
            expected.append(math.log10(weights[target] / weights.sum()))
    actual = model.log10_probabilities(
        np.array([3, 0, 4, 4, 2, 1, 2]), np.array([4, 1, 2])
    )
    assert actual == pytest.approx(expected)


def test_noise_contrastive_gradient_matches_finite_differences():
    model = small_model()
    contexts = np.array([[[5, 5], [1, 5], [1, 1]]])
    targets = np.array([[1, 1, 3]])
    noise = np.array([[0, 3, 3]])

    def compute_objective():
        log_odds = [
            compute_logits(model, *context) - math.log(3) for context in contexts[0]
        ]
        return -sum(
            np.logaddexp(0, -o[t]) + np.logaddexp(0, o[noise[0]]).sum()
            for o, t in zip(log_odds, targets[0])
        )

    for index, derivative in enumerate(model.gradient(contexts, targets, noise)):
        weight, values = model.state[index], []
        for delta in 0.002, -0.002, 0:
            model.state[index] = weight + delta
            values.append(compute_objective())
        assert derivative == pytest.approx((values[0] - values[1]) / 0.004, abs=0.01)


def test_counts_and_base_scores_match_brute_force(spark, as_if_large):
    rng = Random(0)
    rows = (
        [(n, generate_prose(rng, 80)) for n in range(100)]
        + make_edge_case_rows()
        + [(-4, "unseen " * 9000)]
    )
    tokenized_docs = [[*split_words(ascii_lower(text)), None] for _, text in rows]
    holdout_mask = [doc_id is not None and doc_id % 4 == 0 for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, holdout_mask)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            pytest.approx(
                sum(
                    math.log10((counts[token] + 1) / smoothed_total) for token in tokens
                ),
                rel=1e-9,
            ),
        )
        for (doc_id, _), tokens, is_held_out in zip(rows, tokenized_docs, holdout_mask)
    ]
    result = score_texts(
        documents(spark, rows), col("doc_id") % 4 == 0, n_common_words=200
    ).collect()
    assert sorted((row[:-1] for row in result), key=lambda row: str(row[:3])) == sorted(
        expected, key=lambda row: str(row[:3])
    )
    assert all(-math.inf < row.score < 0 for row in result)


def test_model_learns_word_order_from_training_rows_only(spark):
    rng = Random(0)

    def make_cyclic_text(step):
        start = rng.randrange(20)
        return " ".join(f"w{(start + step * n) % 20}" for n in range(200))

    rows = [(n, make_cyclic_text(1)) for n in range(1000)] + [
        (n, make_cyclic_text(-1)) for n in range(1000, 2000)
    ]
    scores = {
        row.doc_id: row
        for row in score_texts(
            documents(spark, rows, 2), col("doc_id") >= 900
        ).collect()
    }
    assert all(scores[n].score > 0.3 * scores[n].base_score for n in range(900, 1000))
    assert all(scores[n].score < scores[n].base_score for n in range(1000, 2000))


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_texts(
        documents(spark, [(1, "two words")]), lit(True), n_averagings=1
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, 0.0) and -math.inf < row.score < 0
    assert score_texts(documents(spark, []), lit(False), n_averagings=1).collect() == []
