"""Vectorized word operations on batches of texts, using Arrow and NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, floor, log2, octet_length
from xxhash import xxh64_intdigest

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 2048
_MAX_COMMON_WORD_BYTES = 64


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so task memory scales with the longest value, not the batch size."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in iter_chunk_slices(pc.binary_length(batch[column]).to_numpy())
        )


def iter_chunk_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Yield row slices within ``CHUNK_BYTES`` and ``CHUNK_ROWS``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        max_end = (
            np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right") - 1
        )
        end = int(np.clip(max_end, start + 1, start + CHUNK_ROWS))
        yield slice(start, end)
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh64_intdigest, values, repeat(seed)), np.uint64, len(values)
    )


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``strings`` and the string offsets into that buffer."""
    strings = strings.cast(pa.string())
    _, offsets, content = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: text i has ``counts[i]`` consecutive ``codes`` that index ``vocabulary``.

    This lets per-word values be computed once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, counts: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_by_text(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        return np.bincount(self.owners, vocab_values[self.codes], len(self.counts))

    def concatenate_by_text(self, vocab_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate the lists of each text's words, given one list per vocabulary entry."""
        word_lists = vocab_lists.take(self.codes)
        return pa.ListArray.from_arrays(
            word_lists.offsets.take(lengths_to_offsets(self.counts)), word_lists.values
        )

    def select_by_text(self, vocab_mask: np.ndarray) -> pa.ListArray:
        """Filter each text's words by a boolean mask over the vocabulary."""
        word_mask = vocab_mask[self.codes]
        offsets = lengths_to_offsets(word_mask)[lengths_to_offsets(self.counts)]
        return pa.ListArray.from_arrays(
            offsets, self.vocabulary.take(self.codes[word_mask])
        )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return the flattened words and the word count per text."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return parts.values.filter(is_word), np.diff(
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    )


class Lexicon:
    """An immutable list of distinct words, compact to broadcast and indexed by hash for fast lookups."""

    def __init__(self, words: pa.Array):
        hashes = hash_strings(words)
        self._words = words.cast(pa.string())
        self._order = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._order]

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index, or -1 if absent. If two entries' hashes collide, only one is found."""
        if not len(self._words):
            return np.full(len(words), -1)
        indices = self._order[
            np.searchsorted(self._hashes, hash_strings(words)) % len(self._order)
        ]
        return np.where(
            pc.equal(self._words.take(indices), words).to_numpy(zero_copy_only=False),
            indices,
            -1,
        )


def collect_common_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short words in ``counts`` (``word``, ``count``, ...).

    Tasks look these up locally, which leaves few words and no hot keys for the join with the full table.
    Words that occur only once are never worth broadcasting.
    """
    bucket = floor(log2("count") * 16)
    candidates = counts.where(
        (octet_length("word") <= _MAX_COMMON_WORD_BYTES) & (col("count") > 1)
    )
    remaining = limit
    for bucket_id, n_words in sorted(
        candidates.groupBy(bucket).agg(count("*")).collect(), reverse=True
    ):
        remaining -= n_words
        if remaining < 0:
            return candidates.where(bucket > bucket_id).toArrow()
    return candidates.toArrow()
