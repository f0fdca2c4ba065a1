import math
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rillway.llm.linear_grouping import pack_best_fit_decreasing, plan_sequences
from rillway.llm.packing import assemble_sequences, pack
from rillway.llm.tokenizing import tokenize_into_pieces
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import to_multiset, create_df


def n_sequences(patterns):
    return sum(pattern.count for pattern in patterns)


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 100), st.integers(1, 5) | st.integers(1, 10**11), max_size=40
    ),
    st.sampled_from([0.1, 1 / 3]),
    st.sampled_from([1, 8, 256]),
)
def test_plan_packs_each_piece_once_within_capacity(histogram, large_share, n_groups):
    packed_counts = Counter()
    for pattern in plan_sequences(histogram, 100, large_share, n_groups):
        assert 0 < pattern.used <= 100
        for length, repeats in pattern.contents:
            packed_counts[length] += repeats * pattern.count
    assert packed_counts == histogram


def test_plan_beats_best_fit_decreasing_on_its_worst_case():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert n_sequences(pack_best_fit_decreasing([], histogram, 100)) == 1100
    assert (
        n_sequences(plan_sequences(histogram, 100, large_share=0.2, n_groups=5)) == 900
    )


def test_plan_is_near_optimal_for_lognormal_lengths():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 1, 200_000).astype(int).clip(1, 4096)
    )
    plan = plan_sequences(Counter(lengths.tolist()), 4096, 1 / 3, 256)
    assert n_sequences(plan) <= 1.001 * lengths.sum() / 4096


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_piece_token_ids_match_tokenizer(spark, name, word_by_word):
    rng = Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    fragments = [
        "a",
        "B",
        "st",
        "é",
        "\u0301",
        "'",
        "'S",
        ".",
        ",",
        " ",
        "\n",
        "7",
        "-",
        "Σ",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    rows = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(300)
    ] + make_edge_case_rows()
    rows += [(-n, "a " * n) for n in (62, 63, 64, 127)] + [
        (-1, "J\u030c W\u030a I\u0307")
    ]
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 64)):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(ids[start : start + 64]),
                    ids[start : start + 64].tobytes(),
                )
            )
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), tokenizer_file(name), 1, 64, word_by_word
    )
    assert to_multiset(pieces_df) == to_multiset(expected)


def test_word_by_word_mode_rejects_whitespace_sensitive_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        tokenize_into_pieces(
            documents(spark, []),
            tokenizer_file("byte_bpe_50k.json"),
            1,
            word_by_word=True,
        )


def test_sequences_are_contiguous_and_preserve_piece_order(spark):
    rng = Random(0)
    rows = (
        [(n, generate_prose(rng, rng.randint(1, 60))) for n in range(600)]
        + [(-1, "same")] * 300
        + make_edge_case_rows()
    )
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), tokenizer_file("word_bpe_49k.json"), 1, 128, True
    )
    packed_df = pack(pieces_df, 128)
    assert get_physical_plan(packed_df).count(
        "Exchange hashpartitioning"
    ) == 1 and "Bucketed: true" in get_physical_plan(packed_df)
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(
        pieces_df
    )

    sequences = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, end = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and end <= 128
    n_tokens = sum(row.length for pieces in sequences.values() for row in pieces)
    assert len(sequences) <= math.ceil(1.01 * n_tokens / 128)
    assert {
        row.sequence_id: (row.token_ids, row.lengths)
        for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: (
            b"".join(row.token_ids for row in pieces),
            [row.length for row in pieces],
        )
        for sequence_id, pieces in sequences.items()
    }


def test_handles_edge_case_lengths_and_empty_input(spark):
    def make_pieces(*lengths):
        rows = [(None, None, length) for length in lengths]
        return with_clashing_columns(
            create_df(spark, "doc_id bigint, piece int, length bigint", rows)
        )

    packed_df = pack(make_pieces(None, 0, 5, 5), 10)
    assert packed_df.columns == [*make_pieces().columns, "sequence_id"]
    assert to_multiset(
        packed_df.select("length", "sequence_id", "offset")
    ) == to_multiset([(None, None, None), (0, None, None), (5, 0, 0), (5, 0, 5)])
    assert pack(make_pieces(), 10).collect() == []
    with pytest.raises(ValueError, match="longer than a sequence"):
        pack(make_pieces(11), 10)
