"""Keyed, format-preserving pseudonymization of PII such as personal numbers, dates and addresses.

A pseudonym depends only on the value and the secret, so equal values map consistently across documents,
runs and machines without a lookup table or a shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8, when

from rillway.llm.columns import unique_column_name
from rillway.llm.feistel import FeistelCipher
from rillway.tasks import ship_library

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_RESULT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, length: int>>"
)
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())])
)


def pseudonymize(
    documents: DataFrame, secret: str, text_column: str = "text"
) -> DataFrame:
    """Replace the PII in each text and record the replacements in ``spans`` (kind, zero-based start, length).

    Only valid values of the following kinds are replaced, each with another valid value in the same format:

    - ``email``: the letters and digits before the ``@`` are replaced;
    - ``card``: 16 digits, or 13 to 19 starting with 2 to 6, with a Luhn check digit; the first digit is preserved;
    - ``iban``: requires valid check digits; the country code is preserved;
    - ``phone``: North American numbers, and other numbers starting with ``+``, which keep their first two digits;
    - ``ssn``: United States social security numbers in the issuable ranges;
    - ``ipv4``: each octet keeps its number of digits;
    - ``date``: dates from 1900 to 2099, formatted as yyyy-mm-dd, m/d/yyyy or d.m.yyyy.

    A value gets the same pseudonym regardless of punctuation and never maps to itself. Anyone with ``secret`` can
    :func:`depseudonymize` the texts. Low-cardinality kinds, such as dates, are vulnerable to frequency analysis.

    Null, empty and PII-free texts are unchanged and have no spans; long texts are scanned in full. When matches
    overlap, the leftmost takes precedence. Rows are processed independently, so duplicates are kept and get
    identical results. Empty input gives empty output. Other columns, including their nulls, pass through, but
    an existing ``spans`` column is overwritten.
    """
    return _apply_cipher(documents, FeistelCipher(secret), text_column)


def depseudonymize(
    documents: DataFrame, secret: str, text_column: str = "text"
) -> DataFrame:
    """Reverse :func:`pseudonymize`. Dates originally written without leading zeros may come back zero-padded."""
    return _apply_cipher(documents, FeistelCipher(secret, step=-1), text_column)


def _apply_cipher(
    documents: DataFrame, cipher: FeistelCipher, text_column: str
) -> DataFrame:
    @arrow_udf(_RESULT_SCHEMA)
    def replace_pii(texts: pa.Array) -> pa.Array:
        results = [
            (None, []) if text is None else replace_values(text, cipher)
            for text in texts.to_pylist()
        ]
        return pa.array(
            results, pa.struct([("text", pa.string()), ("spans", _SPANS_TYPE)])
        )

    ship_library(documents.sparkSession)
    text = col(text_column)
    result_col = unique_column_name(documents, "result")
    # Prefilter in the JVM so that only texts that might contain PII are sent to Python.
    candidate_text = when(text.rlike("[0-9@]"), make_valid_utf8(text))
    rewritten = documents.withColumn(result_col, replace_pii(candidate_text))
    return rewritten.withColumns(
        {
            text_column: coalesce(col(result_col)["text"], text),
            "spans": col(result_col)["spans"],
        }
    ).drop(result_col)


def replace_values(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with PII replaced, and the (kind, start, length) span of each pseudonym in the new text."""
    parts, spans = [], []
    input_offset = search_offset = output_offset = 0
    while candidate := _PII_PATTERN.search(text, search_offset):
        search_offset = candidate.start() + 1
        for kind, pattern, replace in _PII_TYPES:
            match = pattern.match(text, candidate.start())
            if match and (pseudonym := replace(match[0], cipher)):
                parts += text[input_offset : match.start()], pseudonym
                spans.append(
                    (kind, output_offset + match.start() - input_offset, len(pseudonym))
                )
                output_offset = spans[-1][1] + len(pseudonym)
                input_offset = search_offset = match.end()
                break
    return "".join([*parts, text[input_offset:]]), spans


def _extract_alphanumeric(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_format(value: str, symbols: Iterable[str]) -> str:
    symbols = iter(symbols)
    return "".join(next(symbols) if char.isalnum() else char for char in value)


def _permute_within_char_classes(
    symbols: str, cipher: FeistelCipher, tweak: str
) -> str:
    """Apply the cipher, mapping digits to digits and letters to letters of the same case."""
    alphabets = [
        string.digits if symbol.isdigit() else string.ascii_lowercase
        for symbol in symbols
    ]
    permuted = cipher.permute_symbols(symbols.lower(), alphabets, tweak)
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(symbols, permuted)
    )


def _pseudonymize_email(value: str, cipher: FeistelCipher) -> str | None:
    user, _, domain = value.partition("@")
    if not _extract_alphanumeric(user):
        return None
    permuted = _permute_within_char_classes(
        _extract_alphanumeric(user), cipher, f"email {domain.lower()}"
    )
    return f"{_restore_format(user, permuted)}@{domain}"


def _luhn_check_digit(digits: str) -> str:
    terms = (
        sum(divmod(int(digit) * (2 - idx % 2), 10))
        for idx, digit in enumerate(reversed(digits))
    )
    return str(-sum(terms) % 10)


def _pseudonymize_card(value: str, cipher: FeistelCipher) -> str | None:
    digits = _extract_alphanumeric(value)
    if _luhn_check_digit(digits[:-1]) != digits[-1]:
        return None
    permuted = digits[0] + _permute_within_char_classes(
        digits[1:-1], cipher, f"card {digits[0]}"
    )
    return _restore_format(value, permuted + _luhn_check_digit(permuted))


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(symbol, 36)) for symbol in f'{account}{country}00')) % 97:02}"


def _pseudonymize_iban(value: str, cipher: FeistelCipher) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = _extract_alphanumeric(value[4:])
    if len(account) < 11 or _iban_check_digits(country, account) != check_digits:
        return None
    permuted = _permute_within_char_classes(account, cipher, f"iban {country}")
    return _restore_format(
        value, country + _iban_check_digits(country, permuted) + permuted
    )


def _pseudonymize_north_american_phone(value: str, cipher: FeistelCipher) -> str:
    digits = _extract_alphanumeric(value)
    prefix, number = digits[:-10], digits[-10:]
    # Valid area codes and exchanges start with 2 to 9. Preserve whether the input follows that rule.
    alphabets = [
        ("01" if digit in "01" else "23456789") if idx in (0, 3) else string.digits
        for idx, digit in enumerate(number)
    ]
    return _restore_format(
        value, [*prefix, *cipher.permute_symbols(number, alphabets, "phone 1")]
    )


def _pseudonymize_international_phone(value: str, cipher: FeistelCipher) -> str | None:
    digits = _extract_alphanumeric(value)
    if not 8 <= len(digits) <= 15:
        return None
    return _restore_format(
        value,
        digits[:2]
        + _permute_within_char_classes(digits[2:], cipher, f"phone {digits[:2]}"),
    )


def _pseudonymize_ssn(value: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in value.split("-")]
    valid_ranges = (
        [area for area in range(1, 900) if area != 666],
        range(1, 100),
        range(1, 10_000),
    )
    if not all(part in allowed for part, allowed in zip(parts, valid_ranges)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.permute_symbols(parts, valid_ranges, "ssn")
    )


def _pseudonymize_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    octets = value.split(".")
    valid_ranges = [
        (range(10), range(10, 100), range(100, 256))[len(octet) - 1] for octet in octets
    ]
    if not all(int(octet) in allowed for octet, allowed in zip(octets, valid_ranges)):
        return None
    return ".".join(
        map(str, cipher.permute_symbols(list(map(int, octets)), valid_ranges, "ipv4"))
    )


def _pseudonymize_date(value: str, cipher: FeistelCipher) -> str | None:
    separator = next(char for char in value if not char.isdigit())
    field_order = {
        "-": ("year", "month", "day"),
        "/": ("month", "day", "year"),
        ".": ("day", "month", "year"),
    }
    parts = dict(zip(field_order[separator], value.split(separator)))
    try:
        parsed_date = date(**{field: int(part) for field, part in parts.items()})
    except ValueError:
        return None
    if not _FIRST_DAY <= parsed_date <= _LAST_DAY:
        return None
    n_days = (_LAST_DAY - _FIRST_DAY).days + 1
    permuted = _FIRST_DAY + timedelta(
        cipher.permute((parsed_date - _FIRST_DAY).days, n_days, "date")
    )
    width = min(map(len, parts.values()))
    return separator.join(str(getattr(permuted, field)).zfill(width) for field in parts)


def _add_number_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` in lookarounds so it cannot match inside a longer word or dotted number."""
    return rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{pattern})(?![0-9A-Za-z]|\.\d)"


# Each entry is a PII kind, its regex, and a function that returns the pseudonym, or None for an invalid value.
_PII_TYPES: list[tuple[str, re.Pattern, Callable[[str, FeistelCipher], str | None]]] = [
    (kind, re.compile(pattern, re.ASCII), replace)
    for kind, pattern, replace in (
        (
            "email",
            r"(?<![\w%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
            _pseudonymize_email,
        ),
        (
            "card",
            _add_number_boundaries(
                r"\d{16}|[2-6]\d{12,18}|\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
            ),
            _pseudonymize_card,
        ),
        (
            "iban",
            _add_number_boundaries(
                r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)"
            ),
            _pseudonymize_iban,
        ),
        (
            "phone",
            _add_number_boundaries(
                r"\+1 ?\d{10}|(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
            ),
            _pseudonymize_north_american_phone,
        ),
        (
            "phone",
            _add_number_boundaries(
                r"\+[2-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}(?![/-]\d)"
            ),
            _pseudonymize_international_phone,
        ),
        ("ssn", _add_number_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
        (
            "ipv4",
            _add_number_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
            _pseudonymize_ipv4,
        ),
        (
            "date",
            _add_number_boundaries(
                r"\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}"
            ),
            _pseudonymize_date,
        ),
        ("date", r"(?<![0-9A-Za-z])\d{4}-\d\d-\d\d(?=T\d\d:)", _pseudonymize_date),
    )
]
_PII_PATTERN = re.compile(
    "(?<![0-9A-Za-z])(?:"
    + "|".join(pattern.pattern for _, pattern, _ in _PII_TYPES)
    + ")",
    re.ASCII,
)
