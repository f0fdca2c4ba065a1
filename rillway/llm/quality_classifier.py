"""Text quality scoring with k-nearest neighbours (k-NN) over latent semantic analysis (LSA) embeddings."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from rillway.llm.columns import build_output_schema, sanitize_text
from rillway.llm.words import (
    CHUNK_ROWS,
    EncodedWords,
    get_bytes_and_offsets,
    iter_chunks,
    hash_strings,
    split_words,
)
from rillway.tasks import map_batches

_WORD_BUCKETS = 512
# Character classes for word shape features. Lowercase and non-ASCII letters fall into class 0.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHAR_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
# Trigram frequency buckets (1, 2, 3-4, 5-8, ...), plus a final term for consecutive duplicate words.
_REPETITION_TERMS = 8
_N_TERMS = _WORD_BUCKETS + _N_CHAR_CLASSES**3 + _REPETITION_TERMS
_BLOCK_ROWS = 128


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN classifier that stores its labelled examples as unit-length embeddings.

    The features are hashed words, word shapes (such as ``Aa.`` or ``A!!``) and word trigram repetition
    counts. ``projection`` applies inverse document frequency (IDF) weights and projects the features onto
    the top singular vectors of the training examples.
    """

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 10_000,
        n_dimensions: int = 48,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> QualityClassifier:
        """Fit on a deterministic random sample of at most ``max_examples`` labelled ids; label 1 is high quality.

        The limit bounds the size of the model, which is broadcast. Labels are ignored if they are not 0 or 1,
        have a null id, or have no matching text that contains words. If an id has several labels, their mean
        is used; if it has several texts, the lexicographically greatest is used.
        """
        labelled = labels.select(id_column, col(label_column).cast("double")).toDF(
            "id", "label"
        )
        labelled = (
            labelled.where("id IS NOT NULL AND label IN (0, 1)")
            .groupBy("id")
            .agg(avg("label").alias("label"))
        )
        sample = labelled.orderBy(xxhash64("id"), "id").limit(max_examples)
        texts = documents.select(id_column, sanitize_text(text_column)).toDF(
            "id", "text"
        )
        texts = (
            texts.join(broadcast(sample), "id")
            .groupBy("id", "label")
            .agg(F.max("text").alias("text"))
        )
        features = map_batches(
            texts,
            _featurize_examples,
            build_output_schema(texts, ["id", "label"], "terms binary"),
        )
        table = features.toArrow().sort_by("id")

        terms = np.frombuffer(b"".join(table["terms"].to_pylist()), np.float32).reshape(
            -1, _N_TERMS
        )
        idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
        _, eigenvectors = np.linalg.eigh((terms.T @ terms) * np.outer(idf, idf))
        projection = idf[:, None] * eigenvectors[:, -n_dimensions:]
        return cls(
            projection, _normalize_rows(terms @ projection), table["label"].to_numpy()
        )

    def score(
        self,
        documents: DataFrame,
        n_neighbours: int = 15,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each row's id and ``score``, the mean label of its nearest neighbours weighted by cosine similarity.

        The search is brute force and needs no shuffle. The score depends only on the full text, so duplicate
        rows are preserved and score the same. All examples tied for the k-th neighbour are included. Null or
        empty texts, and texts with no similar example, fall back to the mean label, or 0.5 if the model has no
        examples. Null ids pass through, empty input gives empty output, and other columns are ignored.
        """
        texts = documents.select(id_column, sanitize_text(text_column)).toDF(
            "id", "text"
        )
        model = documents.sparkSession.sparkContext.broadcast(self)
        schema = build_output_schema(texts, ["id"], "score double")
        scores = map_batches(
            texts, _score_batches, schema, model=model, n_neighbours=n_neighbours
        )
        return scores.withColumnRenamed("id", id_column)

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed a chunk of texts as unit vectors. Texts without words map to the zero vector."""
        return _normalize_rows(_compute_term_weights(texts) @ self.projection)

    def vote(self, vectors: np.ndarray, n_neighbours: int) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        cosines = vectors @ self.examples.T
        kth_index = max(len(self.labels) - n_neighbours, 0)
        cutoff = np.partition(cosines, kth_index, axis=1)[:, [kth_index]]
        rows, neighbours = np.divmod(
            np.flatnonzero(cosines >= np.maximum(cutoff - 1e-12, 1e-12)),
            len(self.labels),
        )
        weights = cosines[rows, neighbours]
        total, positive = (
            np.bincount(rows, w, len(vectors))
            for w in (weights, weights * self.labels[neighbours])
        )
        return np.divide(
            positive,
            total,
            out=np.full(len(vectors), self.labels.mean()),
            where=total > 0,
        )


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        terms = _compute_term_weights(chunk["text"])
        serialized = pa.array([row.tobytes() for row in terms], pa.binary())
        yield chunk.drop_columns(["text"]).append_column("terms", serialized).filter(
            terms.any(axis=1)
        )


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast, n_neighbours: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        vectors = model.value.embed(chunk["text"])
        blocks = np.split(vectors, range(_BLOCK_ROWS, len(vectors), _BLOCK_ROWS))
        scores = np.concatenate(
            [model.value.vote(block, n_neighbours) for block in blocks]
        )
        yield pa.record_batch({"id": chunk["id"], "score": scores})


def _compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of the term counts, L2-normalized per feature group to weight the groups equally."""
    words = EncodedWords.of(*split_words(texts))
    text_indices = words.owners
    hashes = hash_strings(pc.ascii_lower(words.vocabulary))

    def count_terms(
        text_indices: np.ndarray, terms: np.ndarray, n_terms: int
    ) -> np.ndarray:
        return np.bincount(
            text_indices * n_terms + terms, minlength=len(texts) * n_terms
        ).reshape(-1, n_terms)

    feature_groups = (
        count_terms(
            text_indices,
            (hashes % _WORD_BUCKETS).astype(np.int64)[words.codes],
            _WORD_BUCKETS,
        ),
        count_terms(
            text_indices, _shapes(words.vocabulary)[words.codes], _N_CHAR_CLASSES**3
        ),
        count_terms(
            *_extract_repetition_terms(text_indices, hashes[words.codes]),
            _REPETITION_TERMS,
        ),
    )
    return np.hstack(
        [_normalize_rows(np.sqrt(group)) for group in feature_groups]
    ).astype(np.float32)


def _shapes(vocabulary: pa.Array) -> np.ndarray:
    """Encode the character classes of each word's first, middle and last bytes as a single integer."""
    data, offsets = get_bytes_and_offsets(vocabulary)
    starts, ends = offsets[:-1], offsets[1:] - 1
    first, middle, last = (
        _BYTE_TO_CHAR_CLASS[data[pos]]
        for pos in (starts, starts + (ends - starts) // 2, ends)
    )
    return (first * _N_CHAR_CLASSES + middle) * _N_CHAR_CLASSES + last


def _extract_repetition_terms(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and repetition term for each word trigram and each consecutive duplicate word."""
    trigram_bits = 64 - CHUNK_ROWS.bit_length()
    trigrams = (hashes[:-2] + 3 * hashes[1:-1] + 9 * hashes[2:]) >> (64 - trigram_bits)
    keys = (text_indices[2:].astype(np.uint64) << trigram_bits | trigrams)[
        text_indices[:-2] == text_indices[2:]
    ]
    keys, counts = np.unique(keys, return_counts=True)
    buckets = np.minimum(np.ceil(np.log2(counts)), _REPETITION_TERMS - 2).astype(
        np.int64
    )
    dup_word_text_indices = text_indices[1:][
        (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    ]
    return (
        np.concatenate(
            [
                np.repeat((keys >> trigram_bits).astype(np.int64), counts),
                dup_word_text_indices,
            ]
        ),
        np.concatenate(
            [
                np.repeat(buckets, counts),
                np.full(len(dup_word_text_indices), _REPETITION_TERMS - 1),
            ]
        ),
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
