"""Rule-based quality filtering: remove non-prose lines, then reject documents that lose too much text.

All rules are row-level built-in Spark expressions, so they need no shuffle and no Python UDFs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    exists,
    explode_outer,
    get,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from rillway.llm.columns import WORD_PATTERN, let, sanitize_text, unique_column_name

VIOLATION_TYPES = ("boilerplate", "navigation", "punctuation")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NOISE_PATTERN = rf"{_SYMBOL_PATTERN}|[!?]{{2,}}"
# Sentence terminators: Latin, Arabic and Indic marks at the end of a word, or Chinese and Japanese marks anywhere.
_SENTENCE_END_PATTERN = r"[.!?…؟।](?![\p{L}\p{N}])|[。！？]"
_MENU_SEPARATOR_PATTERN = r"\||\s[>›•·/]\s"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for :func:`clean_documents`. Phrases must be lowercase."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_percent: int = 30
    max_noise_percent: int = 10
    min_menu_items: int = 3
    max_menu_item_chars: int = 25
    max_boilerplate_chars: int = 200
    # Link and button labels, matched against the whole line.
    navigation_phrases: tuple[str, ...] = (
        "back to top",
        "home",
        "log in",
        "menu",
        "next page",
        "previous page",
        "read more",
        "share this",
        "sign in",
        "sign up",
        "skip to content",
    )
    # Phrases from site notices, matched as substrings of short lines.
    boilerplate_phrases: tuple[str, ...] = (
        "all rights reserved",
        "cookie policy",
        "enable javascript",
        "lorem ipsum",
        "privacy policy",
        "subscribe to our newsletter",
        "terms of service",
        "terms of use",
        "uses cookies",
    )


def clean_documents(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that violate the rules, and add metrics for the original text and pass/fail flags.

    Each non-blank line is assigned its first matching violation, counted in ``n_<violation>_lines``:

    - ``boilerplate``: a short line that contains a boilerplate phrase;
    - ``navigation``: a navigation phrase, or several short items delimited by separators such as ``|``;
    - ``punctuation``: no sentence terminator, or too many symbols and runs such as ``!!``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line), ``n_repeat_words`` (words covered by duplicate 5-grams) and ``lost_chars``.
    ``base_failed`` flags texts that are too short or too repetitive. ``kept`` flags texts that pass both checks
    and do not lose too many characters to line removal.

    Rows are evaluated independently and without truncation, so duplicates are preserved and get the same
    result. Empty input gives empty output. Null text is treated as empty, so it has no words and is rejected.
    A metric equal to its threshold passes. Other columns pass through, including nulls, unless an output column
    overwrites them.
    """
    result_column = unique_column_name(documents, "verdict")
    # A generator blocks predicate pushdown, so filtering on the result does not evaluate it twice.
    result_array = transform(
        array(sanitize_text(text_column)), lambda text: _evaluate_quality(text, rules)
    )
    evaluated = documents.withColumn(result_column, explode_outer(result_array))
    fields = evaluated.schema[result_column].dataType.names
    return evaluated.withColumns(
        {
            text_column if field == "text" else field: col(result_column)[field]
            for field in fields
        }
    ).drop(result_column)


def _evaluate_quality(text: Column, rules: QualityRules) -> Column:
    lines = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("text"), _detect_line_violation(line, rules).alias("fault")
        ),
    )
    stats = let(regexp_extract_all(text, lit(WORD_PATTERN), 0), _compute_word_stats)
    return let(
        lines,
        lambda lines: let(
            stats, lambda stats: _build_quality_result(text, lines, stats, rules)
        ),
    )


def _build_quality_result(
    text: Column, lines: Column, word_stats: Column, rules: QualityRules
) -> Column:
    non_blank_lines = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))
    lost_chars = _array_sum(
        transform(
            F.filter(lines, lambda line: line["fault"].isNotNull())["text"], F.length
        )
    )
    counts = {
        "n_words": word_stats["n_words"],
        "word_chars": word_stats["word_chars"],
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(non_blank_lines) - size(array_distinct(non_blank_lines)),
        "n_repeat_words": word_stats["n_repeat_words"],
    }
    counts = {name: count.cast("bigint") for name, count in counts.items()}
    base_failed = (counts["n_words"] < rules.min_words) | _exceeds_percent(
        counts["n_repeat_words"], rules.max_repeat_percent, counts["n_words"]
    )
    return struct(
        array_join(
            F.filter(lines, lambda line: line["fault"].isNull())["text"], "\n"
        ).alias("text"),
        *[count.alias(name) for name, count in counts.items()],
        base_failed.alias("base_failed"),
        (
            ~base_failed
            & ~_exceeds_percent(lost_chars, rules.max_lost_percent, F.length(text))
        ).alias("kept"),
        *[
            _count_occurrences(lines["fault"], violation).alias(f"n_{violation}_lines")
            for violation in VIOLATION_TYPES
        ],
        lost_chars.alias("lost_chars"),
    )


def _detect_line_violation(line: Column, rules: QualityRules) -> Column:
    length, lowercased = F.length(line), lower(line)
    boilerplate_phrases = array(*map(lit, rules.boilerplate_phrases))
    is_boilerplate = (length <= rules.max_boilerplate_chars) & let(
        lowercased,
        lambda lowercased: exists(
            boilerplate_phrases, lambda phrase: lowercased.contains(phrase)
        ),
    )
    is_nav_label = (length <= rules.max_menu_item_chars) & regexp_replace(
        lowercased, r"^\W+|\W+$", ""
    ).isin(*rules.navigation_phrases)
    is_menu = let(
        regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)).cast("bigint") + 1,
        lambda n_items: (n_items >= rules.min_menu_items)
        & (length <= n_items * rules.max_menu_item_chars),
    )
    # Allow up to two symbols regardless of line length, as they are normal in prices and percentages.
    is_noisy = let(
        length - F.length(regexp_replace(line, _NOISE_PATTERN, "")),
        lambda noise_chars: (noise_chars > 2)
        & _exceeds_percent(noise_chars, rules.max_noise_percent, length),
    )
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(is_boilerplate, "boilerplate")
        .when(is_nav_label | is_menu, "navigation")
        .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
    )


def _compute_word_stats(words: Column) -> Column:
    return struct(
        size(words).alias("n_words"),
        F.length(array_join(words, "")).alias("word_chars"),
        _count_repeat_words(words).alias("n_repeat_words"),
    )


def _count_repeat_words(words: Column) -> Column:
    """Count words covered by duplicate n-grams. Sorting makes duplicates adjacent, keeping the cost near-linear."""
    n_ngrams = size(words) - (_REPEAT_WINDOW - 1)
    starts = sequence(lit(1), n_ngrams)

    def build_ngram(start: Column) -> Column:
        return array_join(F.slice(words, start, _REPEAT_WINDOW), " ")

    def find_dup_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(ordered, i - 1)["window"], get(ordered, i + 1)["window"]
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        return _array_sum(
            transform(
                dup_starts,
                lambda start, i: least(
                    get(dup_starts, i + 1) - start, lit(_REPEAT_WINDOW)
                ),
            )
        )

    def count_repeats(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda text, i: struct(text.alias("window"), i.alias("start"))
        )
        all_distinct = size(array_distinct(ngrams)) == n_ngrams
        return when(all_distinct, 0).otherwise(
            let(let(sort_array(indexed), find_dup_starts), count_covered_words)
        )

    return when(n_ngrams < 2, 0).otherwise(
        let(transform(starts, build_ngram), count_repeats)
    )


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("bigint")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _exceeds_percent(value: Column, percent: int, total: Column) -> Column:
    return 100 * value.cast("bigint") > percent * total.cast("bigint")
