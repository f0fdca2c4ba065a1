"""NumPy implementation of a log-bilinear model over class sequences (Mnih and Hinton, 2007).

Training uses noise-contrastive estimation (NCE; Mnih and Teh, 2012). Scoring uses exact normalization.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rillway.llm.words import lengths_to_offsets

_CONTEXT_SIZE = 2
# Number of tokens in a training step that share one noise sample.
_TOKENS_PER_SAMPLE = 64


@dataclass(frozen=True)
class ModelConfig:
    """Model and training hyperparameters."""

    n_dimensions: int = 16
    n_noise: int = 8
    step_tokens: int = 2048
    learning_rate: float = 0.1


class LogBilinear:
    """Predicts an embedding from the previous two classes and scores each class by its dot product with it.

    Scores adjust ``unigram``, which is also the noise distribution, so an untrained model is close to the unigram
    model. ``state`` holds all weights followed by their sums of squared gradients, flattened so it can be averaged.
    """

    def __init__(
        self, unigram: np.ndarray, config: ModelConfig, state: np.ndarray | None = None
    ):
        self.unigram, self.architecture = unigram, config
        n_classes, dim = len(unigram), config.n_dimensions
        # Context vectors (plus one for start-of-text padding), position matrices, and target vectors with a bias.
        self._shapes = (
            (n_classes + 1, dim),
            (_CONTEXT_SIZE * dim, dim),
            (n_classes, dim + 1),
        )
        if state is None:
            rng = np.random.default_rng(0)
            weights = [rng.normal(0, 0.1, shape) for shape in self._shapes]
            weights[-1][:, -1] = 0
            weights = np.concatenate([part.ravel() for part in weights])
            state = np.concatenate([weights, np.ones_like(weights)])
        self.state = state.astype(np.float32)

    def train(
        self, classes: np.ndarray, lengths: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one shuffled epoch on ``classes``, a concatenation of sequences with the given ``lengths``."""
        contexts = self._contexts(classes, lengths)
        samples_per_step = max(self.architecture.step_tokens // _TOKENS_PER_SAMPLE, 1)
        n_samples = -(-len(classes) // _TOKENS_PER_SAMPLE)
        order = np.resize(
            rng.permutation(len(classes)), (n_samples, _TOKENS_PER_SAMPLE)
        )
        noise = rng.choice(
            len(self.unigram), (n_samples, self.architecture.n_noise), p=self.unigram
        )
        weights, squared_grad_sums = np.split(self.state, 2)
        for start in range(0, n_samples, samples_per_step):
            batch_idx = order[start : start + samples_per_step]
            gradient = self.gradient(
                contexts[batch_idx],
                classes[batch_idx],
                noise[start : start + len(batch_idx)],
            )
            squared_grad_sums += gradient * gradient
            weights += (
                self.architecture.learning_rate * gradient / np.sqrt(squared_grad_sums)
            )

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the NCE log-likelihood gradient, contrasting each row of ``targets`` with its row of ``noise``."""
        context_vectors, position_matrices, target_vectors = self.weights()
        history, predicted = self._predict(contexts.reshape(targets.size, -1))
        predicted = predicted.reshape(*targets.shape, -1)
        positives = target_vectors.take(targets, axis=0)
        negatives = target_vectors.take(noise, axis=0)
        log_n_noise = np.float32(np.log(noise.shape[1]))
        pos_score_grad = _sigmoid(
            log_n_noise - np.einsum("std,std->st", predicted, positives)
        )[..., None]
        neg_score_grad = -_sigmoid(
            predicted @ negatives.transpose(0, 2, 1) - log_n_noise
        )

        prediction_grad = (
            pos_score_grad * positives + neg_score_grad @ negatives
        ).reshape(targets.size, -1)[:, :-1]
        target_grad = _sum_by_class(targets, pos_score_grad * predicted, target_vectors)
        target_grad += _sum_by_class(
            noise, neg_score_grad.transpose(0, 2, 1) @ predicted, target_vectors
        )
        context_grad = _sum_by_class(
            contexts, prediction_grad @ position_matrices.T, context_vectors
        )
        return np.concatenate(
            [
                part.ravel()
                for part in (context_grad, history.T @ prediction_grad, target_grad)
            ]
        )

    def log10_probabilities(
        self, classes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token's class, using a softmax over all classes.

        A logit is a sum of one term per context class, so its exponential factorizes and a single matrix
        multiplication gives the normalizers for all contexts.
        """
        context_vectors, position_matrices, target_vectors = (
            part.astype(float) for part in self.weights()
        )
        lag1_logits, lag2_logits = (
            context_vectors @ matrix @ target_vectors[:, :-1].T
            for matrix in np.split(position_matrices, _CONTEXT_SIZE)
        )
        lag1_logits += target_vectors[:, -1] + np.log(self.unigram)
        lag1_logits -= lag1_logits.max(axis=1, keepdims=True)
        lag2_logits -= lag2_logits.max(axis=1, keepdims=True)
        log_normalizers = np.log(np.exp(lag1_logits) @ np.exp(lag2_logits).T)

        lag1, lag2 = self._contexts(classes, lengths).T
        return (
            lag1_logits[lag1, classes]
            + lag2_logits[lag2, classes]
            - log_normalizers[lag1, lag2]
        ) / np.log(10)

    def weights(self) -> list[np.ndarray]:
        """Return views of the context vectors, position matrices and target vectors."""
        parts = np.split(
            self.state, np.cumsum([rows * columns for rows, columns in self._shapes])
        )
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]

    def _contexts(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        positions = np.arange(len(classes)) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        lags = range(1, _CONTEXT_SIZE + 1)
        return np.column_stack(
            [
                np.where(positions < lag, len(self.unigram), np.roll(classes, lag))
                for lag in lags
            ]
        )

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context vectors, and the predicted vectors with a trailing 1 for the bias term."""
        context_vectors, position_matrices, _ = self.weights()
        history = context_vectors.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = np.ones((len(contexts), position_matrices.shape[1] + 1), np.float32)
        predicted[:, :-1] = history @ position_matrices
        return history, predicted


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sum_by_class(
    classes: np.ndarray, vectors: np.ndarray, embeddings: np.ndarray
) -> np.ndarray:
    """Sum ``vectors`` by class into an array shaped like ``embeddings``."""
    dim = embeddings.shape[1]
    flat_idx = classes.reshape(-1, 1).astype(np.intp) * dim + np.arange(dim)
    sums = np.zeros(embeddings.size, np.float32)
    np.add.at(sums, flat_idx.ravel(), vectors.ravel())
    return sums.reshape(embeddings.shape)
