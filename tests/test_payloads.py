"""Tests for payload decoding and parsing. All malformed payloads are synthetic."""

from __future__ import annotations

import json
from datetime import datetime
from random import Random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rillway.functions.times import parse_timestamp
from rillway.operators.payloads import (
    decode_payloads,
    find_invalid_payloads,
    decode_key_value,
    parse_payloads,
    explode_payload_fields,
)
from tests.support import create_df


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("n int, x double, s string")


def numbered(spark, payloads):
    encoded = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    return create_df(spark, "position int, msg_value binary", enumerate(encoded))


def in_order(df):
    return [tuple(row)[1:] for row in df.orderBy("position").collect()]


def test_invalid_field_does_not_affect_other_fields(spark, schema):
    cases = {
        '{"n":1,"x":2,"s":"1E+02"}': (1, 2.0, "1E+02"),
        ' {\n"s" : "" , "n" : -0 }\r\n': (0, None, ""),
        '{"n":"1","x":"2","s":"\\u00e9\\n"}': (None, None, "é\n"),
        '{"n":1.0,"x":1e2,"s":null}': (None, 100.0, None),
        '{"n":1e2,"x":"NaN","s":"}"}': (None, None, "}"),
        '{"n":2147483648,"x":true,"s":"kept"}': (None, None, "kept"),
        '{"n":{"n":1,"s":"inner"},"x":[1,[2]],"s":"outer"}': (None, None, "outer"),
        '{"N":1,"other":{"n":2}}': (None, None, None),
        "{ }": (None, None, None),
    }
    parsed_df = parse_payloads(numbered(spark, cases), schema, ["position"])
    assert in_order(parsed_df) == [(*fields, True) for fields in cases.values()]


def test_payload_must_be_single_valid_json_object(spark, schema):
    cases = [
        None,
        "",
        " ",
        "null",
        "7",
        '"n"',
        '[{"n":1}]',
        '{"n":1',
        '{"n":1,}',
        "{'n':1}",
        "{,}",
        "}",
    ]
    cases += [
        '{"n":1}x',
        '{"n":1}}',
        '{"n":1}{"n":2}',
        '{"n":1},"x":{}',
        '{"n":1,"o":{"a":1}',
        '{"x":NaN}',
    ]
    cases += [
        '{"n":01}',
        '{"n":1,"o":"\t"}',
        '{"n":1,"o":"\\x"}',
        '\ufeff{"n":1}',
        b'{"n":1,"s":"\xff"}',
    ]
    cases += ['{"n":1,"_rillway_end":0} junk}']
    parsed_df = parse_payloads(numbered(spark, cases), schema, ["position"])
    assert in_order(parsed_df) == [(None, None, None, False)] * len(cases)


def test_parsing_fuzzed_payloads_matches_stdlib_json(spark, schema):
    def make_fuzzed_payload(rng: Random) -> str:
        text = '{"n":12,"o":{"a":[1,"b\\"c"]},"x":-1.5e1,"t":true}'
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ 0.e-'])
                + text[pos + rng.randint(0, 2) :]
            )
        return text

    def parse_with_stdlib(text: str) -> tuple:
        try:
            value = json.loads(text)
        except ValueError:
            value = None
        if not isinstance(value, dict):
            return None, None, False
        n, x = value.get("n"), value.get("x")
        return (
            n if type(n) is int else None,
            float(x) if type(x) in (int, float) else None,
            True,
        )

    rng = Random(0)
    cases = [make_fuzzed_payload(rng) for _ in range(20_000)]
    parsed_df = parse_payloads(numbered(spark, cases), schema, ["position"]).drop("s")
    assert dict(zip(cases, in_order(parsed_df))) == {
        text: parse_with_stdlib(text) for text in cases
    }


def test_parse_timestamp_with_default_formats(spark):
    noon = datetime(2024, 2, 29, 12)
    cases = {
        "2024-02-29T12:00:00Z": noon,
        "2024-02-29 12:00:00": noon,
        "2024-02-29T17:30:00+05:30": noon,
        "2024-02-29 07:00:00.5-05:00": noon.replace(microsecond=500_000),
        "1969-12-31T23:59:59.999999": datetime(1969, 12, 31, 23, 59, 59, 999_999),
    }
    invalid = [
        "2023-02-29 12:00:00",
        "2024-02-29 24:00:00",
        "2024-02-29 12:00:60",
        "2024-02-29",
        "",
        "now",
        None,
    ]
    invalid += [
        "2024-02-29 12:00:00.1234567",
        "2024-2-9 12:00:00",
        "2024-02-29 12:00:00\n",
        "29/02/2024 12:00",
    ]
    cases |= dict.fromkeys(invalid)
    parsed_df = create_df(spark, "text string", zip(cases)).select(
        "text", parse_timestamp(col("text"))
    )
    assert dict(parsed_df.collect()) == cases


def test_parse_timestamp_with_custom_format(spark):
    df = create_df(spark, "text string", [("29/02/2024 13:00 +01",), ("pending",)])
    parsed_df = df.select(parse_timestamp(col("text"), "dd/MM/yyyy HH:mm X"))
    assert [time for time, in parsed_df.collect()] == [datetime(2024, 2, 29, 12), None]


def test_charset_is_detected_per_payload(spark):
    all_bytes = bytes(range(256))
    messages = numbered(
        spark, ["Perú", "Perú".encode("iso-8859-1"), "", None, all_bytes]
    )
    assert in_order(decode_payloads(messages, ["position"])) == [
        ("utf-8", "Perú", 5, 4),
        ("iso-8859-1", "Perú", 4, 4),
        ("utf-8", "", 0, 0),
        (None, None, None, None),
        ("iso-8859-1", all_bytes.decode("iso-8859-1"), 256, 256),
    ]


def test_invalid_keys_and_values_become_null(spark):
    pairs = [(b" aaa", b"100"), (b"", None), (b"\xed\xa0\x80", b"\xc0\xaf")]
    decoded_df = decode_key_value(
        create_df(spark, "msg_key binary, msg_value binary", pairs), keep=[]
    )
    assert decoded_df.collect() == [(" aaa", "100"), ("", None), (None, None)]


def test_invalid_payloads_report_first_error_and_all_invalid_fields(spark):
    payload_schema = StructType.fromDDL("t timestamp, n int")
    cases = [
        None,
        "",
        b"\xff",
        "[",
        '{"t":"","n":"1"}',
        '{"t":5}',
        '{"t":null}',
        "{}",
        '{"n":1,"extra":[]}',
    ]
    invalid_df = find_invalid_payloads(numbered(spark, cases), payload_schema).drop(
        "msg_value"
    )
    assert in_order(invalid_df) == [
        ("no_value", None),
        ("no_value", None),
        ("bad_encoding", None),
        ("bad_json", None),
        ("bad_field", "n,t"),
        ("bad_field", "t"),
    ]


def test_exploded_fields_report_json_types(spark):
    cases = [
        '{"a":"1","A":1.5,"":null,"b":{"c":1},"d":[],"e":false}',
        "{}",
        '{"f":1} {}',
    ]
    fields_df = explode_payload_fields(numbered(spark, cases), keep=[])
    expected = {
        "a": "string",
        "A": "number",
        "": "null",
        "b": "object",
        "d": "array",
        "e": "boolean",
    }
    assert dict(fields_df.collect()) == expected
