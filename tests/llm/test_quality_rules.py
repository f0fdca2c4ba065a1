import re
from collections import Counter
from random import Random

from rillway.llm.quality_rules import QualityRules, clean_documents
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    split_words,
)
from tests.support import to_multiset

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = Random(0)
    fragments = ["a ", "a ", "b ", "A ", "é#", "\n", "\n", "\t", "<|>"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 80)))) for n in range(300)
    ] + make_edge_case_rows()
    rows += [(-n, "a " * n) for n in range(4, 8)]
    result = clean_documents(documents(spark, rows)).select("doc_id", *METRIC_COLUMNS)
    assert to_multiset(result) == to_multiset(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )


def test_line_rules_classify_and_remove_failing_lines(spark):
    body = generate_prose(Random(0), 200)
    cases = {
        "Copyright 2020. All Rights Reserved.": "boilerplate",
        "Home | Products | About us | Contact.": "navigation",
        "Shop > Garden > Tools": "navigation",
        "» Read more...": "navigation",
        "a heading without any mark": "punctuation",
        "version 2.5 of example.org": "punctuation",
        "WIN!! NOW!! FREE!!": "punctuation",
        "cheap### pills$$$ here.***": "punctuation",
        "It costs $5.": None,
        'She said "stop!" and left': None,
        "これは文です。": None,
        "  ": None,
        f"{body[:300]} They changed the privacy policy.": None,
    }
    rows = [
        (n, f"{line}\n{generate_prose(Random(1), 200)}") for n, line in enumerate(cases)
    ]
    result = sorted(
        clean_documents(documents(spark, rows)).collect(), key=lambda row: row.doc_id
    )
    for row, (_, text), (line, expected_rule) in zip(result, rows, cases.items()):
        failed_rules = [
            name
            for name in ("boilerplate", "navigation", "punctuation")
            if row[f"n_{name}_lines"]
        ]
        assert failed_rules == ([expected_rule] if expected_rule else []), line
        assert row.text == (text.removeprefix(f"{line}\n") if expected_rule else text)
        assert row.kept and row.lost_chars == (len(line) if expected_rule else 0)


def test_max_lost_percent_is_inclusive(spark):
    valid_line = "a b c d e f g h i j " + "k" * 48 + "."
    rows = [
        (1, f"{valid_line}\n{'x' * 30}"),
        (2, f"{valid_line}\n{'x' * 31}"),
        (3, None),
        (4, "Too short."),
    ]
    result = clean_documents(documents(spark, rows), QualityRules(max_lost_percent=30))
    assert to_multiset(result.select("doc_id", "base_failed", "kept")) == to_multiset(
        [(1, False, True), (2, False, False), (3, True, False), (4, True, False)]
    )


def test_preserves_input_columns_and_avoids_shuffles_and_python_udfs(spark, data_root):
    empty_df = documents(spark, [])
    cleaned_df = clean_documents(
        empty_df, QualityRules(navigation_phrases=(), boilerplate_phrases=())
    )
    assert (
        cleaned_df.columns[: len(empty_df.columns)] == empty_df.columns
        and cleaned_df.collect() == []
    )

    plan = get_physical_plan(
        clean_documents(
            spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
        ).where("kept")
    )
    downstream_plan, _ = plan.split("Generate")
    assert not re.search("Exchange|Python|Arrow", plan) and plan.count(" Filter ") == 1
    assert "Filter" in downstream_plan and "regexp" not in downstream_plan
