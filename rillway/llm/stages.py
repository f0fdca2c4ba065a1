"""Pipeline stages that apply the corpus operators to documents with production settings.

Every stage processes texts without truncation and returns empty output for empty input. All stages except packing
preserve the input columns, whatever their names and including nulls, and recompute ``n_chars`` when they rewrite
the text.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from rillway.llm.line_dedup import dedup_lines
from rillway.llm.packing import pack
from rillway.llm.pseudonyms import pseudonymize
from rillway.llm.quality_rules import clean_documents
from rillway.llm.simhash import drop_near_duplicates
from rillway.llm.tokenizing import tokenize_into_pieces

SECRET_SETTING = "spark.rillway.pseudonyms.secret"
TOKENIZER_SETTING = "spark.rillway.tokenizers"
SEQUENCE_LENGTH = 4096
EOD_TOKEN_ID = 1

_INSECURE_DEFAULT_SECRET = "not secret: for trial runs only"


def keep_clean_documents(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Return the documents that pass the quality rules, with violating lines removed.

    Null and empty texts are dropped. Rows are evaluated independently, including duplicates and rows with null ids.
    """
    return _restore_passthrough_columns(
        documents, clean_documents(_nest_passthrough_columns(documents)).where("kept")
    )


def drop_shared_lines(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate long lines found in five or more documents, keeping them only in the one with the highest id.

    All documents are returned, and null text becomes empty. Rows that share an id count as one document; rows with
    null ids are not counted.
    """
    return _restore_passthrough_columns(
        documents, dedup_lines(_nest_passthrough_columns(documents))
    )


def drop_near_copies(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the minimum id in each SimHash component (Hamming distance <= 2).

    Null and empty texts share a component. Identical rows are deduplicated, and non-null ids take precedence.
    """
    return drop_near_duplicates(documents, shingle_words=3, radius=2)


def hide_personal_data(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Pseudonymize PII (personal numbers, dates and addresses) in all documents.

    Null and empty texts are unchanged, and duplicate rows get the same pseudonyms.
    """
    return _restore_passthrough_columns(
        documents,
        pseudonymize(_nest_passthrough_columns(documents), get_pseudonym_secret(spark)),
    )


def pack_sequences(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids and position in the training sequences.

    Null or empty text yields only the end-of-document token. Duplicate rows and rows with null ids each get their
    own positions.
    """
    return pack(tokenize_with_checksums(spark, documents), SEQUENCE_LENGTH)


def tokenize_with_checksums(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of at most ``SEQUENCE_LENGTH`` tokens, each with a CRC-32 of its token ids."""
    tokenizer_path = resolve_tokenizer_path(spark, "word_bpe_49k.json")
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, EOD_TOKEN_ID, SEQUENCE_LENGTH, word_by_word=True
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def resolve_tokenizer_path(spark: SparkSession, filename: str) -> str:
    """Resolve a file in the session's tokenizer directory, falling back to the TOKENIZER_DIR environment variable."""
    return os.path.join(
        spark.conf.get(TOKENIZER_SETTING, None) or os.environ["TOKENIZER_DIR"], filename
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret from the session config, or warn and fall back to an insecure, hard-coded default."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if secret is None:
        warnings.warn(
            f"{SECRET_SETTING} is not set, so anybody can undo the pseudonyms",
            stacklevel=2,
        )
    return _INSECURE_DEFAULT_SECRET if secret is None else secret


def _nest_passthrough_columns(documents: DataFrame) -> DataFrame:
    """Select the id and text, and nest all non-text columns in a struct so that operators cannot overwrite them."""
    passthrough_columns = [
        _quote_identifier(name) for name in documents.columns if name != "text"
    ]
    return documents.select(
        "doc_id", "text", struct(*passthrough_columns).alias("others")
    )


def _restore_passthrough_columns(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Restore the columns nested by :func:`_nest_passthrough_columns`, with updated ``text`` and ``n_chars``."""
    updated = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return results.select(
        *[
            updated.get(name, col("others")[name]).alias(name)
            for name in documents.columns
        ]
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
