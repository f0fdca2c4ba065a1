"""Lookup tables for a SentencePiece model: its pieces, their costs, and the boundaries no piece can span."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from rillway.llm.words import (
    get_bytes_and_offsets,
    iter_chunk_slices,
    lengths_to_offsets,
)

# A BPE state packs, from high to low bits, the piece's preorder number, its start position in the word, and its id.
PER_NUMBER, PER_PLACE = 1 << 42, 1 << 21

_SPACE_MARK = "▁"
_PieceType = ModelProto.SentencePiece


class PieceModel:
    """A unigram or BPE model with byte fallback and no normalization, so it can encode any text losslessly.

    ``ids`` maps each piece, written with literal spaces, to its id. ``table`` has one row per usable ``piece``,
    with its ``id`` and ``cost`` (negative log probability) for a unigram model, or the columns of
    :func:`_build_merge_table` for a BPE model.
    """

    def __init__(self, model_file: str):
        proto = ModelProto.FromString(Path(model_file).read_bytes())
        _validate_model(proto)
        self.adds_prefix = proto.normalizer_spec.add_dummy_prefix
        self.is_bpe = proto.trainer_spec.model_type == TrainerSpec.BPE

        surfaces = [b""] * len(proto.pieces)
        ids = {}
        scores = {}
        self.byte_ids = [0] * 256
        for piece_id, entry in enumerate(proto.pieces):
            if entry.type == _PieceType.BYTE:
                surfaces[piece_id] = bytes.fromhex(entry.piece[3:5])
                self.byte_ids[surfaces[piece_id][0]] = piece_id
            elif entry.type == _PieceType.NORMAL:
                piece = entry.piece.replace(_SPACE_MARK, " ")
                surfaces[piece_id], ids[piece], scores[piece] = (
                    piece.encode(),
                    piece_id,
                    entry.score,
                )
        self.speller = PieceDecoder(pa.array(surfaces, pa.binary()), self.adds_prefix)

        self.ids = ids
        self.table = (_build_merge_table if self.is_bpe else _build_cost_table)(
            ids, scores
        )


def _validate_model(proto: ModelProto) -> None:
    normalizer = proto.normalizer_spec
    trainer = proto.trainer_spec
    pieces = {entry.piece for entry in proto.pieces if entry.type == _PieceType.NORMAL}
    checks = {
        "is neither a unigram nor a BPE model": trainer.model_type
        not in (trainer.UNIGRAM, trainer.BPE),
        "has no byte fallback": not trainer.byte_fallback,
        "normalises its input": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "puts spaces at the ends of pieces": trainer.treat_whitespace_as_suffix,
        "has user-defined pieces": any(
            entry.type == _PieceType.USER_DEFINED for entry in proto.pieces
        ),
        "has characters that are no piece of their own": not set("".join(pieces))
        <= pieces,
    }
    for message, failed in checks.items():
        if failed:
            raise ValueError(f"the SentencePiece model {message}")


def _build_cost_table(ids: dict[str, int], scores: dict[str, float]) -> pa.Table:
    costs = [-scores[piece] for piece in ids]
    return pa.table(
        {"piece": list(ids), "id": pa.array(ids.values(), pa.int32()), "cost": costs}
    )


def _build_merge_table(ids: dict[str, int], scores: dict[str, float]) -> pa.Table:
    """Build a table of every piece that BPE can produce, with its ``state`` and merge condition.

    A merge applies if no earlier merge has consumed its left half. That holds when the text before the right half
    (``right_chars`` characters long) ends in the left half, or in a piece that only consumes it in a later merge.
    Pieces are numbered in preorder so that the matching states form the contiguous range ``[low, high)``.
    """
    merges = {
        piece: pair for piece in scores if (pair := _find_merge_pair(piece, scores))
    }
    if any(
        len(half) > 1 and scores[half] < scores[piece]
        for piece in merges
        for half in merges[piece]
    ):
        raise ValueError(
            "the SentencePiece model ranks a piece before one of its halves"
        )
    # Map each piece to the pieces that have it as their right half, in reverse merge order.
    children = defaultdict(list)
    for piece in sorted(merges, key=scores.get):
        children[merges[piece][1]].append(piece)
    preorder, subtree_ends = {}, {}

    def number_subtree(piece: str) -> None:
        preorder[piece] = len(preorder)
        for child in children[piece]:
            number_subtree(child)
        subtree_ends[piece] = len(preorder)

    def get_merge_condition(piece: str) -> tuple[int, int, int]:
        if piece not in merges:
            return 1, 0, len(preorder)
        left, right = merges[piece]
        n_later = bisect_left(children[left], scores[piece], key=scores.get)
        return (
            len(right),
            preorder[left],
            (
                subtree_ends[children[left][n_later - 1]]
                if n_later
                else preorder[left] + 1
            ),
        )

    for char in (piece for piece in scores if len(piece) == 1):
        number_subtree(char)
    right_chars, low, high = np.array(
        [get_merge_condition(piece) for piece in preorder], np.int64
    ).T
    return pa.table(
        {
            "piece": list(preorder),
            "right_chars": right_chars.astype(np.int32),
            "low": low * PER_NUMBER,
            "high": high * PER_NUMBER,
            "state": [preorder[piece] * PER_NUMBER + ids[piece] for piece in preorder],
        }
    )


def _find_merge_pair(piece: str, scores: dict[str, float]) -> tuple[str, str] | None:
    """Return the pair that BPE merges into ``piece``, or None if merging its characters does not produce it."""
    parts = list(piece)
    while len(parts) > 2:
        candidates = [
            (-scores[a + b], idx)
            for idx, (a, b) in enumerate(pairwise(parts))
            if a + b in scores
        ]
        if not candidates:
            return None
        _, idx = min(candidates)
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
    return tuple(parts) if len(parts) == 2 else None


class PreTokenizer:
    """Splits texts into words between any two characters that are never adjacent within a piece.

    No piece spans such a boundary, so words can be encoded independently. An out-of-vocabulary character
    always forms its own word. Runs without a boundary are split every ``max_chars`` characters.
    """

    def __init__(self, pieces: list[str], max_chars: int):
        bigrams = np.array(
            [(ord(a), ord(b)) for piece in pieces for a, b in pairwise(piece)], np.int64
        )
        alphabet, indices = np.unique(bigrams.reshape(-1, 2), return_inverse=True)
        self._letter_of = np.zeros(alphabet.max(initial=0) + 2, np.int32)
        self._letter_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self._apart = np.ones((len(alphabet) + 1,) * 2, bool)
        self._apart[indices[:, 0] + 1, indices[:, 1] + 1] = False
        self._max_chars = max_chars

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words in ``texts`` and the word count of each text."""
        content, offsets = get_bytes_and_offsets(texts)
        char_offsets = np.flatnonzero(np.append(content, np.uint8(0)) & 0xC0 != 0x80)
        text_boundaries = np.searchsorted(char_offsets, offsets)
        code_points = np.frombuffer(
            content.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_ids = self._letter_of.take(code_points, mode="clip")

        is_boundary = np.ones(len(char_offsets), bool)
        is_boundary[1:-1] = self._apart.take(
            char_ids[:-1] * len(self._apart) + char_ids[1:]
        )
        is_boundary[text_boundaries] = True
        boundaries = np.flatnonzero(is_boundary)
        for word_idx in np.flatnonzero(np.diff(boundaries) > self._max_chars):
            is_boundary[
                boundaries[word_idx] : boundaries[word_idx + 1] : self._max_chars
            ] = True
        boundaries = np.flatnonzero(is_boundary)

        buffers = pa.py_buffer(char_offsets[boundaries].astype(np.int32)), pa.py_buffer(
            content
        )
        words = pa.StringArray.from_buffers(len(boundaries) - 1, *buffers)
        return words, np.diff(np.searchsorted(boundaries, text_boundaries))


class PieceDecoder:
    """Decodes lists of ids to bytes, skipping control ids, unknown ids and nulls."""

    def __init__(self, surfaces: pa.Array, strips_prefix: bool):
        self._surfaces = pa.concat_arrays([surfaces, pa.array([b""])])
        self._strips_prefix = strips_prefix

    def spell(self, id_lists: pa.ListArray) -> pa.Array:
        sizes = 4 * id_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        chunks = [
            self._spell_chunk(id_lists[rows]) for rows in iter_chunk_slices(sizes)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    def _spell_chunk(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._surfaces) - 1
        pieces = self._surfaces.take(np.minimum(ids.view(np.uint32), empty_id))
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces, mask=id_lists.is_null()), b""
        )
        if not self._strips_prefix:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )
