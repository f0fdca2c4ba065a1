"""Encode a corpus to SentencePiece ids and decode it back to text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from rillway.llm.columns import row_key, build_output_schema, sanitize_text
from rillway.llm.piece_lattice import segment_words
from rillway.llm.piece_model import PieceModel, PieceDecoder, PreTokenizer
from rillway.llm.words import (
    Lexicon,
    EncodedWords,
    iter_chunk_slices,
    iter_chunks,
    collect_common_words,
    lengths_to_offsets,
)
from rillway.session import session_settings
from rillway.sinks.bucketed import materialize_in_buckets
from rillway.storage import materialize, scratch_folder
from rillway.tasks import map_batches, ship_library

_CODEC = "zstd"


def encode(
    documents: DataFrame,
    model: PieceModel,
    verify: bool = False,
    max_word_chars: int = 256,
    n_common_words: int = 1 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and the SentencePiece ``ids`` of its text.

    With ``verify``, the ids are decoded in the same pass and ``round_trip`` reports whether the text hashes match.

    Texts are read once and stored in dictionary-encoded blocks of words. Each distinct word in the corpus is
    segmented once by :func:`segment_words`. The ids of up to ``n_common_words`` frequent words are broadcast, and
    the ids of the remaining words are joined to their blocks. The blocks are never shuffled.

    :func:`decode` recovers every text exactly. The ids match the SentencePiece library with two exceptions:
    U+2581, which the library converts to a space, is encoded with byte fallback, and runs of more than
    ``max_word_chars`` characters with no safe split point get a forced piece boundary at that interval.

    Null and empty texts have no ids; long texts are not truncated. All rows are returned, including duplicates
    and rows with a null id. Empty input gives empty output. Other columns are ignored.
    """
    spark = documents.sparkSession
    text = sanitize_text(text_column)
    prefixed = when(text == "", "").otherwise(
        concat(lit(" " * model.adds_prefix), text)
    )
    texts = documents.select(
        row_key(id_column, text_column).alias("row"), prefixed.alias("text")
    )
    schema = StructType.fromDDL(
        "vocabulary array<string>, codes binary, counts array<bigint>"
    )
    schema.add("rows", ArrayType(texts.schema["row"].dataType))
    blocks = map_batches(
        texts,
        _split_blocks,
        schema,
        splitter=PreTokenizer(list(model.ids), max_word_chars),
    )

    with scratch_folder(spark) as folder, session_settings(
        spark, {"spark.sql.parquet.compression.codec": _CODEC}
    ):
        blocks = materialize_in_buckets(
            blocks.withColumn("block", monotonically_increasing_id()), "block"
        )
        word_counts = (
            blocks.select(explode("vocabulary").alias("word")).groupBy("word").count()
        )
        segmented_words = segment_words(word_counts, model, folder)
        common_words = collect_common_words(segmented_words, n_common_words)
        lexicon = spark.sparkContext.broadcast(
            Lexicon(common_words["word"].combine_chunks())
        )
        common_ids = spark.sparkContext.broadcast(
            common_words["ids"].combine_chunks().cast(pa.list_(pa.int32()))
        )

        schema = "block bigint, place int, word string"
        rare_words = map_batches(
            blocks.select("block", "vocabulary"),
            _find_rare_words,
            schema,
            lexicon=lexicon,
        )
        rare_words = (
            rare_words.join(segmented_words, "word")
            .groupBy("block")
            .agg(collect_list(struct("place", "ids")))
        )
        rare_words = materialize(rare_words.toDF("block", "rare"))

    enriched_blocks = blocks.join(rare_words.hint("shuffle_hash"), "block", "left")
    schema = build_output_schema(texts, ["row"], "ids array<int>, decoded binary")
    decoder = model.speller if verify else None
    encoded = map_batches(
        enriched_blocks,
        _assemble_token_ids,
        schema,
        lexicon=lexicon,
        common_ids=common_ids,
        speller=decoder,
    )
    checks = (
        [(xxhash64("decoded") == col("row.text_hash")).alias("round_trip")]
        if verify
        else []
    )
    return encoded.select(col("row.id").alias(id_column), "ids", *checks)


def decode(
    df: DataFrame, model: PieceModel, ids_column: str = "ids", text_column: str = "text"
) -> DataFrame:
    """Decode each row's ids into ``text_column``, preserving all rows and all other columns.

    A null id array decodes to null. Control ids, out-of-range ids and null elements are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = model.speller

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return decoder.spell(ids)

    ship_library(df.sparkSession)
    decoded = decode_ids(col(ids_column).cast("array<int>"))
    return df.withColumn(text_column, make_valid_utf8(decoded.cast("string")))


def _split_blocks(
    batches: Iterator[pa.RecordBatch], splitter: PreTokenizer
) -> Iterator[pa.RecordBatch]:
    """Pre-tokenize each Arrow batch into one dictionary-encoded row. Spark bounds the batch size."""
    for batch in batches:
        word_chunks, counts = zip(
            *[splitter.split(chunk["text"]) for chunk in iter_chunks([batch])]
        )
        words = EncodedWords.of(pa.concat_arrays(word_chunks), np.concatenate(counts))
        yield pa.record_batch(
            {
                "vocabulary": pa.ListArray.from_arrays(
                    [0, len(words.vocabulary)], words.vocabulary
                ),
                "codes": [_pack_codes(words.codes)],
                "counts": [words.counts],
                "rows": pa.ListArray.from_arrays([0, len(batch)], batch["row"]),
            }
        )


def _pack_codes(codes: np.ndarray) -> bytes:
    """Compress ``codes``, first grouping bytes by significance (byte stream split) to improve the ratio."""
    return pa.compress(
        codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(),
        _CODEC,
        asbytes=True,
    )


def _unpack_codes(packed: pa.Buffer, n_codes: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 4 * n_codes, _CODEC), np.uint8
    ).reshape(4, -1)
    return np.stack(byte_planes, axis=1).view("<i4").ravel()


def _find_rare_words(
    batches: Iterator[pa.RecordBatch], lexicon: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, vocabulary in zip(
            batch["block"].to_pylist(), batch["vocabulary"]
        ):
            indices = np.flatnonzero(lexicon.value.find(vocabulary.values) < 0).astype(
                np.int32
            )
            words = vocabulary.values.take(indices)
            yield pa.record_batch(
                {
                    "block": np.full(len(indices), block_id),
                    "place": indices,
                    "word": words,
                }
            )


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch],
    lexicon: Broadcast,
    common_ids: Broadcast,
    speller: PieceDecoder | None,
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_struct_array()):
        vocabulary = block["vocabulary"].values
        counts = block["counts"].values.to_numpy()
        id_lookup = common_ids.value
        indices = lexicon.value.find(vocabulary)
        if rare_words := block["rare"].values:
            indices[rare_words.field("place").to_numpy()] = len(id_lookup) + np.arange(
                len(rare_words)
            )
            id_lookup = pa.concat_arrays(
                [id_lookup, rare_words.field("ids").cast(id_lookup.type)]
            )
        ids_by_word = id_lookup.take(indices)
        offsets = lengths_to_offsets(counts)
        codes = _unpack_codes(block["codes"].as_buffer(), offsets[-1])
        for rows in iter_chunk_slices(4 * counts):
            words = EncodedWords(
                vocabulary,
                codes[offsets[rows.start] : offsets[rows.stop]],
                counts[rows],
            )
            ids = words.concatenate_by_text(ids_by_word)
            decoded = speller.spell(ids) if speller else pa.nulls(len(ids), pa.binary())
            yield pa.record_batch(
                {"row": block["rows"].values[rows], "ids": ids, "decoded": decoded}
            )
