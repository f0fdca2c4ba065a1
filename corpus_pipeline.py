"""Convert raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=... --conf spark.rillway.pseudonyms.secret=... \
        corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from rillway.llm import stages
from rillway.session import build_session
from rillway.storage import materialize, scratch_folder

STAGES = [
    ("quality_rules", stages.keep_clean_documents),
    ("line_dedup", stages.drop_shared_lines),
    ("simhash_near_dedup", stages.drop_near_copies),
    ("pii_pseudonyms", stages.hide_personal_data),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in ``sf_dir``. Each reads the table that the one before wrote."""
    df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with scratch_folder(spark) as scratch_dir:
        for _, stage in STAGES[:-1]:
            df = materialize(stage(spark, df, sf_dir), scratch_dir)
        return materialize(STAGES[-1][1](spark, df, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
