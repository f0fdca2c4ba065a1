from collections import defaultdict
from pathlib import Path
from random import Random

import pytest

from rillway.llm.line_dedup import LineIndex, dedup_lines, drop_lines, hash_lines
from rillway.session import session_settings
from tests.llm.corpus import (
    documents,
    ascii_lower,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
)
from tests.support import to_multiset, create_df


@pytest.fixture(autouse=True)
def few_buckets(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


def brute_force_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_matches_brute_force_across_batches(spark, as_if_large):
    rng = Random(0)
    line_pool = [generate_prose(rng, 12) for _ in range(40)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "😀" * 20,
        "",
    ]
    transforms = [str, str.upper, " {}\r".format, "\u00a0{}".format, str, str]
    rows = [
        (
            n,
            "\n".join(
                rng.choice(transforms)(line)
                for line in rng.choices(line_pool, k=rng.randint(1, 8))
            ),
        )
        for n in range(-40, 40)
    ]
    below_threshold_line = generate_prose(rng, 12)
    frequent_line = generate_prose(rng, 12)
    rows += [
        (n, f"{below_threshold_line}\n{below_threshold_line}")
        for n in (100, 101, 102, 103, 103, None)
    ]
    rows += [
        (n, f"{frequent_line}\nown\n{frequent_line}")
        for n in [*range(200, 260), None, 1051]
    ] + make_edge_case_rows()
    source_df = documents(spark, rows)
    result_df = dedup_lines(source_df)
    assert result_df.columns == [*source_df.columns, "n_lines"]
    assert to_multiset(
        result_df.select("doc_id", "text", "n_lines", "n_dropped")
    ) == to_multiset(brute_force_dedup(rows))


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_index_compacts_into_levels_and_is_not_reshuffled(spark, places):
    def make_batch(batch_id):
        return create_df(
            spark,
            "doc_id bigint, text string",
            [(batch_id, f"shared\nline {batch_id}\nline {batch_id + 1}")],
        )

    index = LineIndex(spark, places.index, fanout=2)
    for batch_id in 0, 1, 2, 2:
        index.add(hash_lines(make_batch(batch_id), min_chars=1), batch_id)
    assert [run[:3] for run in index.runs] == [(0, 1, 1), (2, 2, 0)]
    assert sorted(path.name for path in Path(places.index).iterdir()) == [
        run.name for run in index.runs
    ]
    with index.one_task_per_bucket():
        plan = get_physical_plan(index.unseen(hash_lines(make_batch(3), min_chars=1)))
    assert (
        plan.count("SortMergeJoin"),
        plan.count("Exchange"),
        plan.count("Sort ["),
    ) == (2, 1, 1)

    LineIndex(spark, places.index, fanout=2).add(
        hash_lines(make_batch(3), min_chars=1), 3
    )
    reopened_index = LineIndex(spark, places.index, fanout=2)
    assert [run[:3] for run in reopened_index.runs] == [(0, 3, 2)]
    combined_df = make_batch(0).union(make_batch(3))
    for min_documents, expected_text in (
        (2, "line 4"),
        (4, "line 3\nline 4"),
        (5, "shared\nline 3\nline 4"),
    ):
        cleaned_df = drop_lines(
            combined_df,
            reopened_index.surplus(hash_lines(combined_df, min_chars=1), min_documents),
        )
        assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
            [(0, "shared\nline 0\nline 1"), (3, expected_text)]
        )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("bucketed")
    ]
