"""Score texts with a neural language model trained on the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from rillway.llm.columns import build_output_schema, sanitize_text
from rillway.llm.log_bilinear import ModelConfig, LogBilinear
from rillway.llm.words import (
    Lexicon,
    EncodedWords,
    get_bytes_and_offsets,
    iter_chunks,
    collect_common_words,
    split_words,
)
from rillway.storage import materialize, scratch_folder
from rillway.tasks import map_batches

_SUFFIX_BYTES = 3
_SUFFIX_CLASSES = 509


def score_texts(
    documents: DataFrame,
    held_out: Column,
    architecture: ModelConfig = ModelConfig(),
    n_word_classes: int = 515,
    n_averagings: int = 4,
    n_epochs: int = 1,
    n_common_words: int = 1 << 19,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score all rows.

    Each text is tokenized into ASCII-lowercased words plus an end-of-text token. The result contains the id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two log10
    probabilities: ``base_score`` under a unigram model with add-one smoothing, and ``score`` under the neural model.

    The neural model is class-factored. The ``n_word_classes`` most frequent words each get their own class, and
    the rest are bucketed by suffix. :class:`LogBilinear` predicts the class; a word's probability within it comes
    from exact counts with add-one smoothing, with one pseudocount reserved for unknown words. Each epoch covers
    every training token in ``n_averagings`` document shards. For each shard, tasks train in parallel and Spark
    averages their weights, so ``score``, unlike the other columns, varies slightly with the partitioning.

    Only the model and at most ``n_common_words`` counts are broadcast; rarer words are joined to the full counts.

    Null and empty texts consist of the end-of-text token only; long texts are not truncated. Duplicate rows and
    rows with a null id are trained on and returned like any other. A null ``held_out`` is treated as false.
    Frequency ties are broken by byte order. With no training rows, every token is unknown. Empty input produces
    empty output. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(
        id_column, coalesce(held_out, lit(False)), sanitize_text(text_column)
    )
    texts = texts.toDF("id", "held_out", "text")
    with scratch_folder(spark) as folder:
        counts = materialize(_count_tokens(texts), folder)
        vocabulary = _Vocabulary.of(counts, n_word_classes, n_common_words)
        added_ddl = "n_tokens bigint, n_known bigint, log_counts double, classes binary, rare array<string>"
        schema = build_output_schema(texts, ["id", "held_out"], added_ddl)
        encoded = map_batches(
            texts,
            _encode_batches,
            schema,
            vocabulary=spark.sparkContext.broadcast(vocabulary),
        )
        encoded = materialize(
            encoded.withColumn("row", monotonically_increasing_id()), folder
        )

        model = LogBilinear(vocabulary.masses / vocabulary.masses.sum(), architecture)
        for step in range(n_epochs * n_averagings):
            in_shard = ~col("held_out") & (
                pmod(xxhash64("row"), n_averagings) == step % n_averagings
            )
            model = _train_and_average(
                encoded.where(in_shard).select("classes"), model, step
            )

        passthrough_columns = [
            "row",
            "id",
            "held_out",
            "n_tokens",
            "n_known",
            "log_counts",
        ]
        scored = map_batches(
            encoded.select(*passthrough_columns, "classes"),
            _score_classes,
            build_output_schema(encoded, passthrough_columns, "class_score double"),
            model=model,
            masses=vocabulary.masses,
        )
        log_counts = col("log_counts") + zeroifnull("rare_log_counts")
        log_total = float(np.log10(vocabulary.n_tokens + vocabulary.n_types + 1))
        results = scored.join(
            _look_up_rare_words(encoded, counts), "row", "left"
        ).select(
            col("id").alias(id_column),
            "held_out",
            "n_tokens",
            (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
            lit(vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("class_score")).alias("score"),
        )
        return materialize(results)


@dataclass(frozen=True)
class _Vocabulary:
    """Vocabulary statistics broadcast to tasks. ``masses`` holds the sum of add-one smoothed counts per class."""

    common: Lexicon
    counts: np.ndarray
    classes: np.ndarray
    masses: np.ndarray
    n_tokens: int
    n_types: int

    @classmethod
    def of(
        cls, counts: DataFrame, n_word_classes: int, n_common_words: int
    ) -> _Vocabulary:
        common = collect_common_words(counts, n_common_words)
        common = common.sort_by([("train_count", "descending"), ("word", "ascending")])
        train_counts = common["train_count"].to_numpy()
        classes = common["suffix"].to_numpy().copy()
        totals = (
            counts.where("train_count > 0")
            .groupBy("suffix")
            .agg(F.sum("train_count"), count("*"))
        )
        suffixes, n_tokens, n_types = (
            np.array(totals.collect(), np.int64).reshape(-1, 3).T
        )

        n_top_words = min(n_word_classes, np.count_nonzero(train_counts))
        masses = np.concatenate(
            [np.ones(_SUFFIX_CLASSES, np.int64), train_counts[:n_top_words] + 1]
        )
        masses[suffixes] += n_tokens + n_types
        np.subtract.at(masses, classes[:n_top_words], train_counts[:n_top_words] + 1)
        classes[:n_top_words] = _SUFFIX_CLASSES + np.arange(n_top_words)
        lexicon = Lexicon(common["word"].combine_chunks())
        return cls(
            lexicon,
            train_counts,
            classes,
            masses,
            int(n_tokens.sum()),
            int(n_types.sum()),
        )


def _tokenize(texts: pa.Array) -> EncodedWords:
    """Split each text into ASCII-lowercased words and append the empty string as the end-of-text token."""
    words = EncodedWords.of(*split_words(pc.ascii_lower(texts)))
    codes = np.insert(words.codes, np.cumsum(words.counts), len(words.vocabulary))
    return EncodedWords(
        pa.concat_arrays([words.vocabulary, pa.array([""])]), codes, words.counts + 1
    )


def _compute_suffix_classes(words: pa.Array) -> np.ndarray:
    content, offsets = get_bytes_and_offsets(words)
    suffixes = np.zeros(len(words), np.int32)
    for suffix_len in range(1, _SUFFIX_BYTES + 1):
        word_indices = np.flatnonzero(np.diff(offsets) >= suffix_len)
        suffixes[word_indices] = (
            suffixes[word_indices] * 211
            + content[offsets[word_indices + 1] - suffix_len]
        )
    return suffixes % _SUFFIX_CLASSES


def _count_tokens(texts: DataFrame) -> DataFrame:
    schema = "word string, suffix int, count bigint, train_count bigint"
    partial_counts = map_batches(
        texts.select("held_out", "text"), _count_tokens_in_batches, schema
    )
    return partial_counts.groupBy("word", "suffix").agg(
        *[F.sum(name).alias(name) for name in ("count", "train_count")]
    )


def _count_tokens_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens = _tokenize(chunk["text"])
        is_held_out = np.repeat(
            chunk["held_out"].to_numpy(zero_copy_only=False), tokens.counts
        )
        yield pa.record_batch(
            {
                "word": tokens.vocabulary,
                "suffix": _compute_suffix_classes(tokens.vocabulary),
                "count": np.bincount(tokens.codes),
                "train_count": np.bincount(
                    tokens.codes[~is_held_out], minlength=len(tokens.vocabulary)
                ),
            }
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode each text as class ids, aggregate the counts of its common words, and list its rare words."""
    vocab: _Vocabulary = vocabulary.value
    for chunk in iter_chunks(batches):
        tokens = _tokenize(chunk["text"])
        indices = vocab.common.find(tokens.vocabulary)
        is_common = indices >= 0
        counts = np.zeros(len(indices), np.int64)
        classes = _compute_suffix_classes(tokens.vocabulary)
        counts[is_common], classes[is_common] = (
            vocab.counts[indices[is_common]],
            vocab.classes[indices[is_common]],
        )
        classes_by_text = np.split(
            classes.astype("<u2")[tokens.codes], np.cumsum(tokens.counts)[:-1]
        )
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "held_out": chunk["held_out"],
                "n_tokens": tokens.counts,
                "n_known": tokens.sum_by_text(counts > 0).astype(np.int64),
                "log_counts": tokens.sum_by_text(np.log10(counts + 1)),
                "classes": [text_classes.tobytes() for text_classes in classes_by_text],
                "rare": tokens.select_by_text(~is_common),
            }
        )


def _look_up_rare_words(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    rare_words = encoded.select("row", explode("rare").alias("word"))
    return (
        rare_words.join(counts.where("train_count > 0"), "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("train_count") + 1)).alias("rare_log_counts"),
        )
    )


def _unpack_classes(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    counts = pc.binary_length(chunk["classes"]).to_numpy() // 2
    return np.frombuffer(b"".join(chunk["classes"].to_pylist()), "<u2"), counts


def _train_and_average(texts: DataFrame, model: LogBilinear, step: int) -> LogBilinear:
    """Train a copy of the model on each partition, then average the model states weighted by token count."""
    schema = "place int, value float, n_tokens bigint"
    states = map_batches(texts, _train_partition, schema, model=model, step=step)
    weighted_mean = F.sum(col("value").cast("double") * col("n_tokens")) / F.sum(
        "n_tokens"
    )
    state = (
        states.groupBy("place")
        .agg(weighted_mean.alias("value"))
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )
    return (
        LogBilinear(model.unigram, model.architecture, state) if len(state) else model
    )


def _train_partition(
    batches: Iterator[pa.RecordBatch], model: LogBilinear, step: int
) -> Iterator[pa.RecordBatch]:
    model = LogBilinear(model.unigram, model.architecture, model.state)
    rng = np.random.default_rng([step, TaskContext.get().partitionId()])
    n_tokens = 0
    for chunk in iter_chunks(batches, "classes"):
        classes, counts = _unpack_classes(chunk)
        model.train(classes, counts, rng)
        n_tokens += len(classes)
    if n_tokens:
        indices = np.arange(len(model.state), dtype=np.int32)
        yield pa.record_batch(
            {
                "place": indices,
                "value": model.state,
                "n_tokens": np.full(len(indices), n_tokens),
            }
        )


def _score_classes(
    batches: Iterator[pa.RecordBatch], model: LogBilinear, masses: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute each text's ``class_score``: the sum of log10(class probability / class mass) over its tokens."""
    for chunk in iter_chunks(batches, "classes"):
        classes, counts = _unpack_classes(chunk)
        token_scores = (
            model.log10_probabilities(classes, counts) - np.log10(masses)[classes]
        )
        text_scores = np.add.reduceat(token_scores, np.cumsum(counts) - counts)
        yield chunk.drop_columns(["classes"]).append_column(
            "class_score", pa.array(text_scores)
        )
