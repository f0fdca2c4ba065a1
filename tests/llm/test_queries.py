import re
import zlib
from random import Random

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rillway.llm import queries, queries_sql, stages
from rillway.session import session_settings
from rillway.storage import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    tokenizer_file,
)
from tests.support import to_multiset


@pytest.fixture
def data_dir(spark, data_root):
    # Dummy secret for tests only.
    with session_settings(
        spark, {stages.SECRET_SETTING: "secret", "spark.sql.shuffle.partitions": "3"}
    ):
        yield str(data_root / "sf0.01")


def run_sql(data_dir, sql):
    connection = duckdb.connect()
    for name in "documents", "labels":
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(sql)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.quality_verdicts, queries_sql.TEXT_METRICS, id="measures"),
        pytest.param(
            queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES, id="lines"
        ),
    ],
)
def test_queries_match_reference_sql(spark, data_dir, query, statement):
    expected = run_sql(data_dir, statement)
    result = query(spark, data_dir).select(*expected.columns)
    assert [dtype.replace("string", "varchar") for _, dtype in result.dtypes] == [
        str(t).lower() for t in expected.types
    ]
    assert to_multiset(result) == to_multiset(expected.fetchall())


def test_rules_and_classifier_meet_accuracy_thresholds(spark, data_dir):
    labels = dict(run_sql(data_dir, "SELECT doc_id, quality FROM labels").fetchall())
    rule_results = [
        row
        for row in queries.quality_verdicts(spark, data_dir).collect()
        if not row.base_failed
    ]
    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id]
                for row in rule_results
                if row.doc_id in labels
            ]
        )
        >= 0.99
    )
    held_out = queries.quality_scores(spark, data_dir).where("held_out").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out)
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in held_out
                if row.doc_id in labels
            ]
        )
        >= 0.95
    )


def test_neural_model_outperforms_unigram_baseline_on_held_out_texts(spark, data_dir):
    held_out = queries.text_likelihoods(spark, data_dir).where("held_out").collect()
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_encoding_packing_and_dedup_queries_cover_all_input_rows(spark, data_dir):
    n_documents = queries.table(spark, data_dir, "documents").count()
    assert (
        queries.piece_encodings(spark, data_dir).where("round_trip").count()
        == n_documents
    )
    assert (
        queries.packed_pieces(spark, data_dir)
        .where("piece = 0 AND offset >= 0")
        .count()
        == n_documents
    )
    assert (
        queries.near_duplicates(spark, data_dir)
        .where("fingerprint RLIKE '^[0-9a-f]{16}$'")
        .count()
        == n_documents
    )
    assert (
        queries.embedding_duplicates(spark, data_dir).count()
        == queries.table(spark, data_dir, "embeddings").count()
    )


def test_pseudonymization_removes_pii_and_preserves_other_documents(spark, data_dir):
    def passes_luhn(number):
        return (
            sum(
                map(
                    int,
                    "".join(str(2 * int(digit)) for digit in number[::2])
                    + number[1::2],
                )
            )
            % 10
            == 0
        )

    masked = dict(
        queries.pseudonymized_documents(spark, data_dir)
        .select("doc_id", "text")
        .collect()
    )
    for doc_id, text in run_sql(
        data_dir, "SELECT doc_id, text FROM documents"
    ).fetchall():
        pii_values = re.findall(r"\S+@\S+|\d+\.\d+\.\d+\.\d+|\(\d+\) \d+-\d+", text)
        pii_values += filter(passes_luhn, re.findall(r"\b\d{16}\b", text))
        assert not any(value in masked[doc_id] for value in pii_values) and (
            pii_values or masked[doc_id] == text
        )


def test_each_pipeline_stage_produces_expected_output(spark, data_dir):
    rng = Random(0)
    footer = generate_prose(rng, 12)
    duplicate_text = generate_prose(rng, 3000)
    rows = [
        (n, f"{generate_prose(rng, 60)}\nHome | News | Contact\n{footer}")
        for n in range(6)
    ]
    rows += [
        (10, duplicate_text),
        (11, f"{duplicate_text} More."),
        (12, "BUY!! NOW!! " * 20),
    ]
    # The email address is synthetic.
    rows += [
        (13, f"{generate_prose(rng, 30)} Ask jo.doe@example.com."),
        *make_edge_case_rows(),
    ]
    source_df = documents(spark, rows).selectExpr(
        "*", "CAST(NULL AS bigint) AS n_chars"
    )

    current_df, stage_outputs = source_df, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current_df = materialize(stage(spark, current_df, data_dir))
        assert current_df.dtypes == source_df.dtypes
        stage_outputs[name] = current_df.select("doc_id", "text", "n_chars").collect()
        assert all(row.n_chars == len(row.text) for row in stage_outputs[name])
    cleaned, line_deduped, doc_deduped, masked = stage_outputs.values()
    expected_ids = [*range(6), 10, 13, 1007, 1050, 1051, 1051, None]
    assert to_multiset(row[:1] for row in cleaned if row.doc_id != 1005) == to_multiset(
        zip([*expected_ids, 11, 1050])
    )
    assert not any("Home |" in row.text for row in cleaned)
    assert [row.doc_id for row in line_deduped if footer in row.text] == [5] and len(
        line_deduped
    ) == len(cleaned)
    assert to_multiset(
        row[:1] for row in doc_deduped if row.doc_id != 1005
    ) == to_multiset(zip(expected_ids))
    assert [row.doc_id for row in set(masked) - set(doc_deduped)] == [13]

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    packed = corpus_pipeline.STAGES[-1][1](spark, current_df, data_dir).collect()
    assert sum(row.length for row in packed) == sum(
        len(tokenizer.encode(row.text)) + 1 for row in masked
    )
    assert all(
        row.ids_crc32 == zlib.crc32(row.token_ids) and row.offset + row.length <= 4096
        for row in packed
    )


def test_pipeline_handles_empty_input(spark, data_dir, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_warns_when_secret_is_missing(spark):
    with pytest.warns(UserWarning, match="anybody can undo"):
        stages.get_pseudonym_secret(spark)
