"""An n-gram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

N-grams are counted with Spark, and each shard of the counts is stored as a sorted hash array. Each order
passes its continuation counts and context statistics to the next lower order, so a single entry holds all
the statistics for an n-gram. Workers memory-map the arrays and compute probabilities at scoring time.
The model is not pruned. If it is too large for one executor, each maps only the shards it serves lookups for.

Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended to each text.
Null texts are treated as empty. The initial context is padded with begin tokens, and all out-of-vocabulary
words map to a single unknown token.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postloom.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_struct_array,
)
from postloom.llm.counting import BLOCK_SCHEMA, KeyCounts, reduce_shards
from postloom.llm.documents import TextBatchFunction, split_batches, make_text_udf
from postloom.llm.hash_arrays import MAX_MAPPED_SHARDS, ShardedHashTable, hash_rows
from postloom.llm.lookups import LookupGenerator, run_lookup_steps, map_with_lookups
from postloom.llm.words import TokenizedTexts
from postloom.session import default_settings, get_shuffle_partitions
from postloom.storage import files
from postloom.storage.scratch import (
    EAGER_SHUFFLE_CLEANUP_CONF,
    scratch_path,
    scratch_scope,
)

# Id 0 is reserved for unknown words, because a lookup miss returns 0.
_BEGIN_ID, _FIRST_WORD_ID = 1, 2
_END_TOKEN_HASH = 0
_TOKENS_PER_SHARD = 1 << 20
_COUNTING_BATCH_BYTES = 8 << 20
_SCORING_BATCH_BYTES = 2 << 20
_SCORING_WAVES = 8
# Below the highest order, an entry holds its own count, the sum of its successors' counts, the part of
# that sum from counts above 1, and the numbers of successors with a count of 2 and of 3 or more.
_CONTEXT_WIDTH = 5
# Fallback discounts for counts of 0, 1, 2 and 3 or more, used when there is too little text to estimate them.
_DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, unigram_score double, score double, perplexity double"


@dataclass(frozen=True)
class NgramModel:
    """A trained n-gram model.

    ``vocabulary`` maps each token to its count and id. ``tables`` and ``discounts`` have one entry per
    order, starting with unigrams.
    """

    vocabulary: ShardedHashTable
    tables: tuple[ShardedHashTable, ...]
    discounts: tuple[tuple[float, ...], ...]
    empty_context: tuple[int, ...]
    n_tokens: int
    n_types: int


def train_ngram_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    max_mapped_shards: int = MAX_MAPPED_SHARDS,
) -> NgramModel:
    """Train a model on all texts and write its count tables to ``folder``, which defaults to scratch space.

    The folder must not exist yet and must be accessible from every executor.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select("text")
    folder = files.get_qualified_uri(spark, folder or scratch_path(spark, "ngrams"))
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    # With one shard per input partition, each shard receives about as many words as one partition emits.
    n_partitions = (
        texts.select(F.spark_partition_id().alias("id")).agg(F.max("id")).first()[0]
        or 0
    ) + 1
    min_shard_bits = (
        max(n_partitions, get_shuffle_partitions(spark), 2).bit_length() - 1
    )
    vocabulary = ShardedHashTable(f"{folder}/vocabulary", min_shard_bits, 2)
    _count_words(texts, vocabulary)
    n_tokens, n_types, *_ = _summarize_tables(spark, [vocabulary])[0]

    shard_bits = max(min_shard_bits, (n_tokens // _TOKENS_PER_SHARD).bit_length())
    tables = [
        ShardedHashTable(
            f"{folder}/order-{length}",
            shard_bits if length > 1 else min_shard_bits,
            _CONTEXT_WIDTH,
        )
        for length in range(1, order)
    ]
    tables.append(ShardedHashTable(f"{folder}/order-{order}", shard_bits, 1))
    with scratch_scope(spark):
        _count_ngrams(texts, vocabulary, tables, max_mapped_shards)
    summaries = _summarize_tables(spark, tables)
    total, n_seen, n1, n2, *_ = summaries[0]
    discounts = tuple(_estimate_discounts(summary[2:]) for summary in summaries)
    empty_context = (total, total - n1, n2, n_seen - n1 - n2)
    return NgramModel(
        vocabulary, tuple(tables), discounts, empty_context, n_tokens, n_types
    )


def ngram_score(model: NgramModel, text: Column | str = "text") -> Column:
    """Return a struct column with a text's ``n_tokens``, ``n_known`` tokens, ``score`` and per-token ``perplexity``.

    ``score`` is the log10 probability of the text. ``unigram_score`` is a baseline: the same measure under
    an add-one smoothed unigram model. A model trained on no text gives every text a score of 0.
    Every task memory-maps the whole model, so use ``with_ngram_score`` for large models.
    """

    def make_scorer() -> TextBatchFunction:
        readers = [
            [model.vocabulary.reader()],
            [table.reader() for table in model.tables],
        ]
        return lambda texts: run_lookup_steps(_score_texts(model, texts), readers)

    return make_text_udf(make_scorer, _SCORE_SCHEMA, _SCORING_BATCH_BYTES)(text)


def with_ngram_score(
    docs: DataFrame, model: NgramModel, max_mapped_shards: int = MAX_MAPPED_SHARDS
) -> DataFrame:
    """Replace ``text`` with a ``scored`` column that holds its ``ngram_score``, for a model of any size.

    An existing ``scored`` column is overwritten.
    """
    passthrough_cols = (
        docs[f"`{name}`"] for name in docs.columns if name not in ("text", "scored")
    )
    # The placeholder literal ensures that the struct is never empty.
    rows = docs.select(
        F.struct(*passthrough_cols, F.lit(True).alias("text")).alias("row"), "text"
    )

    def score_batch(batch: pa.RecordBatch) -> LookupGenerator:
        return batch.select(["row"]).append_column(
            "scored", (yield from _score_texts(model, batch["text"]))
        )

    schema = StructType([rows.schema["row"]]).add(
        "scored", StructType.fromDDL(_SCORE_SCHEMA)
    )
    lookup_steps = [[model.vocabulary], model.tables]
    scored = map_with_lookups(
        rows,
        score_batch,
        lookup_steps,
        schema,
        _SCORING_BATCH_BYTES,
        max_mapped_shards,
        _SCORING_WAVES,
    )
    return scored.select("row.*", "scored").drop("text")


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes as a single-column key, and the offsets of the texts."""
    words = TokenizedTexts.of(texts)
    return np.insert(words.hashes, words.offsets[1:], _END_TOKEN_HASH).view(np.int64)[
        None
    ], lengths_to_offsets(words.counts + 1)


def _build_ngrams(token_ids: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each token, as columns of token ids."""
    grams = np.array([np.roll(token_ids, lag) for lag in reversed(range(order))])
    for lag in range(1, order):
        grams[
            -1 - lag, concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))
        ] = _BEGIN_ID
    return grams


def _count_words(texts: DataFrame, vocabulary: ShardedHashTable) -> None:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _COUNTING_BATCH_BYTES):
            tokens, counts = np.unique(
                _hash_tokens(batch["text"])[0], return_counts=True
            )
            yield KeyCounts.summed(tokens[None], counts[None]).blocks(vocabulary)

    def write_shard(shard: int, word_counts: KeyCounts) -> None:
        # Give frequent words small ids so that the n-grams compress well.
        ranks = np.argsort(np.argsort(-word_counts.counts[0], kind="stable"))
        token_ids = _FIRST_WORD_ID + ranks * vocabulary.n_shards + shard
        vocabulary.write(
            shard, word_counts.hashes, np.array([word_counts.counts[0], token_ids])
        )

    _execute_shard_writes(
        reduce_shards(
            texts.mapInArrow(count_batches, BLOCK_SCHEMA), vocabulary, 1, 1, write_shard
        )
    )


def _count_ngrams(
    texts: DataFrame,
    vocabulary: ShardedHashTable,
    tables: list[ShardedHashTable],
    max_mapped_shards: int,
) -> None:
    def count_batch(batch: pa.RecordBatch) -> LookupGenerator:
        tokens, offsets = _hash_tokens(batch["text"])
        grams = _build_ngrams((yield [hash_rows(tokens)])[0][1], offsets, len(tables))
        return KeyCounts.summed(grams, np.ones_like(tokens, np.uint8)).blocks(
            tables[-1]
        )

    schema = StructType.fromDDL(BLOCK_SCHEMA)
    blocks = map_with_lookups(
        texts,
        count_batch,
        [[vocabulary]],
        schema,
        _COUNTING_BATCH_BYTES,
        max_mapped_shards,
    )
    for length, table in reversed(list(enumerate(tables, 1))):
        write_shard = functools.partial(
            _store_ngrams, table, tables[length - 2] if length > 1 else None
        )
        blocks = reduce_shards(blocks, table, length, table.width, write_shard)
    _execute_shard_writes(blocks)


def _execute_shard_writes(blocks: DataFrame) -> None:
    """Trigger the stages that write the shards. The final stage emits no blocks, so the collected result is empty."""
    with default_settings(blocks.sparkSession, EAGER_SHUFFLE_CLEANUP_CONF):
        blocks.collect()


def _store_ngrams(
    table: ShardedHashTable,
    lower: ShardedHashTable | None,
    shard: int,
    grams: KeyCounts,
) -> pa.RecordBatch | None:
    """Write a shard, and emit suffix continuation counts and context statistics for the next lower order.

    The highest order uses raw counts, so an (n-1)-gram occurs as often as a context as it does as a suffix.
    Its total can therefore come from the suffix records, and the many n-grams seen once need no context
    record. The exception is contexts of begin tokens, which never occur as a suffix.
    """
    table.write(shard, grams.hashes, grams.counts)
    if lower is None:
        return None
    is_observed = grams.counts[0] > 0
    is_highest_order = table.width == 1
    keys = grams.keys.compress(is_observed, axis=1)
    counts = grams.counts[0][is_observed]
    adds_to_total = (keys[-2] == _BEGIN_ID) | (not is_highest_order)
    context_indices = np.flatnonzero(adds_to_total | (counts > 1))
    context_counts = counts[context_indices]
    ones = np.ones(len(counts), bool)
    zeros = np.zeros(len(counts), bool)
    suffix_stats = (ones, counts * is_highest_order, zeros, zeros, zeros)
    context_stats = (
        zeros[context_indices],
        context_counts * adds_to_total[context_indices],
        context_counts * (context_counts > 1),
        context_counts == 2,
        context_counts > 2,
    )
    columns = [
        np.concatenate(pair) for pair in zip(suffix_stats, context_stats, strict=True)
    ]
    return KeyCounts.summed(
        np.hstack((keys[1:], keys[:-1, context_indices])), columns
    ).blocks(lower)


def _summarize_tables(
    spark: SparkSession, tables: list[ShardedHashTable]
) -> list[list[int]]:
    """Return each table's total count, number of nonzero counts, and counts of counts for 1, 2, 3 and 4."""
    stat_names = ["total", "seen", "once", "twice", "thrice", "four_times"]

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            for table_index, table in enumerate(tables):
                if shard_id < table.n_shards:
                    shard = table.open(shard_id, keep_copy=False)
                    counts = shard.rows[:, 0]
                    sums = (
                        np.array(
                            [
                                counts,
                                counts > 0,
                                *(counts == count for count in range(1, 5)),
                            ]
                        )
                        @ shard.uses
                    )
                    yield pa.record_batch(
                        [[table_index], *sums[:, None]], ["place", *stat_names]
                    )

    shard_ids = spark.range(max(table.n_shards for table in tables))
    shard_stats = shard_ids.mapInArrow(
        summarize_shards, ", ".join(f"{name} bigint" for name in ("place", *stat_names))
    )
    return [
        sums
        for _, *sums in sorted(
            shard_stats.groupBy("place").agg(*map(F.sum, stat_names)).collect()
        )
    ]


def _estimate_discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    if not all(counts_of_counts):
        return _DEFAULT_DISCOUNTS
    n1, n2, *_ = counts_of_counts
    ratios = np.divide(counts_of_counts[1:], counts_of_counts[:-1]).tolist()
    discounts = [
        count - (count + 1) * n1 / (n1 + 2 * n2) * ratio
        for count, ratio in enumerate(ratios, 1)
    ]
    return (0.0, *discounts) if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _score_texts(model: NgramModel, texts: pa.Array) -> LookupGenerator:
    """Score texts in two lookup steps: first the words, then the n-grams of every order.

    Each order's lookup ends with an extra n-gram of only begin tokens, the context at the start of a text.
    """
    tokens, offsets = _hash_tokens(texts)
    ((word_counts, token_ids),) = yield [hash_rows(tokens)]
    grams = np.pad(
        _build_ngrams(token_ids, offsets, len(model.tables)),
        ((0, 0), (0, 1)),
        constant_values=_BEGIN_ID,
    )
    entries = yield [hash_rows(grams[-length:]) for length in range(1, len(grams) + 1)]
    scores = row_sums(
        np.log10(_interpolate_probabilities(model, entries, offsets)), offsets, float
    )
    n_tokens = np.diff(offsets)
    add_one_total = model.n_tokens + model.n_types + 1
    return to_struct_array(
        n_tokens=n_tokens,
        n_known=row_sums(word_counts > 0, offsets),
        unigram_score=row_sums(np.log10(word_counts + 1), offsets, float)
        - n_tokens * math.log10(add_one_total),
        score=scores,
        perplexity=10 ** (-scores / n_tokens),
    )


def _interpolate_probabilities(
    model: NgramModel, entries: list[np.ndarray], offsets: np.ndarray
) -> np.ndarray:
    """Interpolate token probabilities from the uniform distribution up, skipping orders whose context is unseen."""
    probabilities = np.full(offsets[-1], 1 / (model.n_types + 1))
    context = np.array(model.empty_context)[:, None]
    for columns, discounts in zip(entries, model.discounts, strict=True):
        total, repeated_total, n2, n3_plus = context
        discounted_counts = columns[0, :-1] - np.take(
            discounts, columns[0, :-1], mode="clip"
        )
        backoff_mass = (
            discounts[1] * (total - repeated_total)
            + discounts[2] * n2
            + discounts[3] * n3_plus
        )
        probabilities = np.where(
            total > 0,
            (discounted_counts + backoff_mass * probabilities) / np.maximum(total, 1),
            probabilities,
        )
        # The next order's context is this order's n-gram at the previous token.
        context = np.roll(columns[1:, :-1], 1, axis=1)
        context[:, offsets[:-1]] = columns[1:, -1:]
    return probabilities
