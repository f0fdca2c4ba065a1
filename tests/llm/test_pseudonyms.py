"""Tests for PII pseudonymization. All personal data and secrets are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillway.llm.feistel import FeistelCipher
from rillway.llm.pseudonyms import pseudonymize, replace_values, depseudonymize
from tests.llm.corpus import documents, make_edge_case_rows, get_physical_plan
from tests.support import to_multiset, create_df

CIPHER = FeistelCipher("secret")
INVERSE = FeistelCipher("secret", step=-1)
PII_SAMPLES = {
    "Jo.Doe+7@mail.example.com": "email",
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (212) 555-0147": "phone",
    "212.555.0147": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "ssn",
    "192.0.2.17": "ipv4",
    "2024-02-29": "date",
    "03/07/1985": "date",
    "07.03.1985": "date",
}


def pseudonym(value, cipher=CIPHER):
    return replace_values(value, cipher)[0]


def format_mask(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", value)))


def extract_digits(value):
    return re.sub(r"\D", "", value)


@pytest.mark.parametrize("bound", [2, 3, 10, 97, 1000])
def test_cipher_is_permutation_without_fixed_points(bound):
    ciphertexts = [
        CIPHER.permute(plaintext, bound, "tweak") for plaintext in range(bound)
    ]
    assert sorted(ciphertexts) == list(range(bound)) and all(
        ciphertext != plaintext for plaintext, ciphertext in enumerate(ciphertexts)
    )
    assert [
        INVERSE.permute(ciphertext, bound, "tweak") for ciphertext in ciphertexts
    ] == list(range(bound))


@pytest.mark.parametrize(("value", "kind"), PII_SAMPLES.items())
def test_pseudonym_is_valid_and_preserves_format(value, kind):
    text, spans = replace_values(f"É 😀 ({value}).", CIPHER)
    assert (
        spans == [(kind, 5, len(value))]
        and value not in text
        and format_mask(text[5:-2]) == format_mask(value)
    )
    assert replace_values(text, INVERSE) == (f"É 😀 ({value}).", spans)
    assert pseudonym(value) != pseudonym(value, FeistelCipher("other secret"))


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "DE88370400440532013000",
        "666-05-1120",
        "256.1.1.1",
        "1.2.3.4.5",
        "2023-02-29",
    ]
    + [
        "Version 2.0.",
        "x4111111111111111",
        "1234567890",
        "in 1985",
        "a@b",
        "...@example.com",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert replace_values(text, CIPHER) == (text, [])


def test_pseudonym_is_consistent_across_formats():
    assert extract_digits(pseudonym("4111 1111 1111 1111")) == pseudonym(
        "4111111111111111"
    )
    assert extract_digits(pseudonym("+1 (212) 555-0147")) == "1" + extract_digits(
        pseudonym("212.555.0147")
    )
    assert pseudonym("JO@Example.com").lower() == pseudonym("jo@example.com")
    year, month, day = pseudonym("1985-03-07").split("-")
    assert pseudonym("3/7/1985") == f"{int(month)}/{int(day)}/{year}"
    assert pseudonym("1985-03-07T10:00") == f"{year}-{month}-{day}T10:00"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(list(PII_SAMPLES)), max_size=5),
    st.sampled_from([" ", ", ", "\n", ". "]),
)
def test_detects_adjacent_values(values, separator):
    assert pseudonym(separator.join(values)) == separator.join(map(pseudonym, values))


def test_pseudonymization_is_consistent_across_documents_and_reversible(spark):
    rows = [
        (n, f"Write to {value}, please.") for n, value in enumerate([*PII_SAMPLES] * 2)
    ] + make_edge_case_rows()
    rows += [
        (None, "word " * 100_000 + "192.0.2.17"),
        (-1, "1" * 100_000),
        (-2, "a." * 50_000 + "@"),
    ]
    source_df = documents(spark, rows)
    pseudonymized_df = pseudonymize(source_df, "secret")
    assert pseudonymized_df.columns == source_df.columns
    assert to_multiset(pseudonymized_df.select("doc_id", "text")) == to_multiset(
        (n, text and pseudonym(text)) for n, text in rows
    )
    assert (
        sum(len(row.spans) for row in pseudonymized_df.collect())
        == 2 * len(PII_SAMPLES) + 1
    )
    assert to_multiset(
        depseudonymize(pseudonymized_df, "secret").select("doc_id", "text")
    ) == to_multiset(rows)


def test_handles_empty_input_and_does_not_shuffle(spark):
    assert pseudonymize(documents(spark, []), "secret").collect() == []
    assert "Exchange" not in get_physical_plan(
        pseudonymize(create_df(spark, "text string", [("a",)]), "secret")
    )
