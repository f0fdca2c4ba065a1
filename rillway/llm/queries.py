"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, size

from rillway.llm import piece_encoding, stages
from rillway.llm.embedding_dedup import embedding_components
from rillway.llm.language_model import score_texts
from rillway.llm.line_dedup import dedup_lines
from rillway.llm.packing import pack
from rillway.llm.piece_model import PieceModel
from rillway.llm.pseudonyms import pseudonymize
from rillway.llm.quality_classifier import QualityClassifier
from rillway.llm.quality_rules import clean_documents
from rillway.llm.simhash import simhash_components

# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
QUALITY_SCORE_THRESHOLD = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line violation counts and pass/fail flags."""
    return clean_documents(_read_texts(spark, data_dir)).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = stages.tokenize_with_checksums(spark, _read_texts(spark, data_dir))
    return pack(pieces.drop("token_ids"), stages.SEQUENCE_LENGTH)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on four of five folds."""
    documents = _read_texts(spark, data_dir)
    held_out = _assign_fold(5) == 0
    classifier = QualityClassifier.fit(
        documents, table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    return classifier.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of same-label embeddings, linking pairs with cosine similarity of at least 0.98."""
    return embedding_components(table(spark, data_dir, "embeddings"), min_cosine=0.98)


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to the original text."""
    model = PieceModel(stages.resolve_tokenizer_path(spark, "piece_bpe_32k.model"))
    encoded = piece_encoding.encode(_read_texts(spark, data_dir), model, verify=True)
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and connected component (Hamming distance <= 2)."""
    components = simhash_components(
        _read_texts(spark, data_dir), shingle_words=3, radius=2
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, along with the replacement spans."""
    pseudonymized = pseudonymize(
        _read_texts(spark, data_dir), stages.get_pseudonym_secret(spark)
    )
    return pseudonymized.withColumn("n_replaced", size("spans").cast("bigint"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log probability under language models trained on six of seven folds."""
    return score_texts(_read_texts(spark, data_dir), held_out=_assign_fold(7) == 2)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents; return line counts and a hash of each remaining text."""
    deduplicated = dedup_lines(
        _read_texts(spark, data_dir), min_chars=40, min_documents=5
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )
