"""Tokenize documents and split the token ids into pieces that each fit in one training sequence."""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from rillway.llm.columns import build_output_schema, sanitize_text
from rillway.llm.words import (
    EncodedWords,
    get_bytes_and_offsets,
    iter_chunks,
    lengths_to_offsets,
    split_words,
)
from rillway.tasks import map_batches

_WORD_CACHE_SIZE = 1_000_000
_PROBE_TEXT = " It's a Test,\tof\n\nwords  and ÉTÉ marks. No. 12.5, etc..."


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    word_by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each text, append ``end_id``, and split into pieces of ``capacity`` tokens; the last may be shorter.

    Each output row has the document id, the ``piece`` index, its ``start`` offset in the document, its
    ``length`` and its ``token_ids`` as little-endian uint32 values. ``tokenizer_path`` points to a Hugging Face
    ``tokenizers`` JSON file; the loaded tokenizer is broadcast. ``word_by_word`` caches the ids of each distinct
    word. This is several times faster, but requires a tokenizer that ignores case and whitespace; other
    tokenizers raise ``ValueError``.

    Null and empty texts yield one piece containing only ``end_id``; long texts are not truncated. Rows are
    encoded independently, including duplicates and rows with null ids. Empty input gives empty output. Other
    columns are ignored.
    """
    texts = documents.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    encoder = (_CachingWordEncoder if word_by_word else _Encoder)(
        Tokenizer.from_file(tokenizer_path)
    )
    pieces = map_batches(
        texts,
        _tokenize_and_split_batches,
        build_output_schema(
            texts, ["id"], "piece int, start bigint, length bigint, token_ids binary"
        ),
        encoder=documents.sparkSession.sparkContext.broadcast(encoder),
        end_id=end_id,
        capacity=capacity,
    )
    return pieces.withColumnRenamed("id", id_column)


class _Encoder:
    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _unpack_token_ids(
            [array("I", self._ids(text)).tobytes() for text in texts.to_pylist()]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class _CachingWordEncoder(_Encoder):
    """Encoder with a bounded cache of token ids per word. When broadcast, tasks on a worker reuse the cache."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._known: dict[str, bytes] = {}
        if self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [self._ids(_PROBE_TEXT)]:
            raise ValueError(
                "this tokenizer gives other ids when it is applied word by word"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        # Evict in LIFO order, since frequent words tend to be cached early.
        while len(self._known) > _WORD_CACHE_SIZE:
            self._known.popitem()
        words = EncodedWords.of(*split_words(texts))
        parts = _split_and_normalize_words(words.vocabulary)
        get_cached = self._known.get
        part_ids = [
            get_cached(part) or self._learn(part)
            for part in parts.vocabulary.to_numpy(zero_copy_only=False)
        ]
        return words.concatenate_by_text(
            parts.concatenate_by_text(_unpack_token_ids(part_ids))
        )

    def _learn(self, word: str) -> bytes:
        # Fast path: a-z words need no normalization or pre-tokenization, which cost more than the model itself.
        is_ascii_alpha = word.isascii() and word.isalpha()
        ids = (
            [token.id for token in self._tokenizer.model.tokenize(word)]
            if is_ascii_alpha
            else self._ids(word)
        )
        return self._known.setdefault(word, array("I", ids).tobytes())


def _split_and_normalize_words(words: pa.Array) -> EncodedWords:
    """Split off a trailing period or comma after an ASCII letter, and lowercase parts with only ASCII letters."""
    data, offsets = get_bytes_and_offsets(words)
    last_pos = offsets[1:] - 1
    follows_letter = (last_pos > offsets[:-1]) & np.isin(
        data[last_pos - 1], list(string.ascii_letters.encode())
    )
    should_split = follows_letter & np.isin(data[last_pos], list(b".,"))
    part_offsets = np.sort(np.concatenate([offsets, last_pos[should_split]]))
    parts = pa.StringArray.from_buffers(
        len(part_offsets) - 1, pa.py_buffer(part_offsets), pa.py_buffer(data)
    )
    return EncodedWords.of(
        pc.if_else(pc.ascii_is_alpha(parts), pc.ascii_lower(parts), parts),
        1 + should_split,
    )


def _unpack_token_ids(encoded: list[bytes]) -> pa.ListArray:
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(sizes // 4), np.frombuffer(b"".join(encoded), np.uint32)
    )


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        encoded = encoder.value.encode(chunk["text"])
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        ).astype("<u4")
        n_tokens = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        n_pieces = -(-n_tokens // capacity)
        text_indices = np.repeat(np.arange(len(chunk)), n_pieces)
        piece_indices = (
            np.arange(len(text_indices)) - lengths_to_offsets(n_pieces)[text_indices]
        )
        lengths = np.minimum(
            n_tokens[text_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "id": chunk["id"].take(text_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "token_ids": [
                    piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])
                ],
            }
        )
