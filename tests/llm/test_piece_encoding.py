from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from rillway.llm.piece_encoding import decode, encode
from rillway.llm.piece_model import PieceModel
from tests.llm.corpus import documents, make_edge_case_rows, tokenizer_file
from tests.support import to_multiset, create_df


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


def hard_rows(processor):
    """Return adversarial rows: random piece sequences and repetitions where identical merges overlap."""
    rng = Random(0)
    pieces = [
        processor.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(processor))
    ]
    texts = [
        "".join(rng.choices(pieces[: rng.choice([300, 3000, None])], k=20))
        for _ in range(400)
    ]
    texts += [
        f"{unit * n}x{unit * n}"
        for unit in ("a", " ", "-", "ab", "=", ".", "la")
        for n in range(1, 40)
    ]
    return list(enumerate([*texts, "<s> <0x41> </s> <unk>", "\U0010ffff\ue000"]))


def as_tuples(encoded_df):
    return to_multiset((row.doc_id, tuple(row.ids)) for row in encoded_df.collect())


def test_bpe_ids_match_sentencepiece_and_round_trip(
    spark, as_if_large, model, model_file
):
    processor = SentencePieceProcessor(model_file=model_file)
    rows = hard_rows(processor) + make_edge_case_rows()
    encoded_df = encode(documents(spark, rows), model, n_common_words=300)
    assert as_tuples(encoded_df) == to_multiset(
        (doc_id, tuple(processor.encode(text or ""))) for doc_id, text in rows
    )
    assert to_multiset(
        decode(encoded_df, model).select("doc_id", "text")
    ) == to_multiset((n, text or "") for n, text in rows)


def test_unigram_segmentation_scores_match_sentencepiece(spark, model_file, tmp_path):
    proto = ModelProto.FromString(Path(model_file).read_bytes())
    rng = Random(0)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    # Assign synthetic log probabilities.
    for entry in proto.pieces:
        entry.score = -rng.uniform(3, 15)
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    processor = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))

    rows = hard_rows(processor)
    actual_ids = dict(
        encode(documents(spark, rows), PieceModel(tmp_path / "unigram.model")).collect()
    )
    for doc_id, text in rows:
        assert processor.decode(actual_ids[doc_id]) == text
        assert sum(processor.get_score(actual_ids[doc_id])) == pytest.approx(
            sum(processor.get_score(processor.encode(text)))
        )


def test_round_trip_preserves_long_words_and_whitespace_marker(spark, model):
    rows = [(1, "la" * 100_000), (2, "▁a ▁ b▁"), (3, " " * 5000)]
    assert to_multiset(
        decode(encode(documents(spark, rows), model), model).select("doc_id", "text")
    ) == to_multiset(rows)
    assert [
        row.round_trip
        for row in encode(documents(spark, [*rows, (4, None)]), model, True).collect()
    ] == [True] * 4


def test_decode_handles_edge_case_ids(spark, model):
    letter_id = model.ids["a"]
    invalid_byte_id = model.byte_ids[0xFF]
    cases = [
        (None, None),
        ([], ""),
        ([1, letter_id, None, -5, 10**6, letter_id, 2], "aa"),
        ([invalid_byte_id], "\ufffd"),
    ]
    decoded = decode(
        create_df(spark, "ids array<int>, expected string", cases), model
    ).collect()
    assert [row.text for row in decoded] == [row.expected for row in decoded]


def test_handles_empty_input(spark, model):
    assert decode(encode(documents(spark, []), model), model).collect() == []


def test_rejects_model_with_lossy_normalization(model_file, tmp_path):
    proto = ModelProto.FromString(Path(model_file).read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="normalises"):
        PieceModel(tmp_path / "lossy.model")


def test_rejects_model_with_invalid_merge_order(model_file, tmp_path):
    proto = ModelProto.FromString(Path(model_file).read_bytes())
    next(entry for entry in proto.pieces if entry.piece == "▁the").score = 1
    (tmp_path / "unordered.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="halves"):
        PieceModel(tmp_path / "unordered.model")
