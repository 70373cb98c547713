"""Spark helpers shared by the operators: input tables, row keys and text UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from postloom.llm.arrays import slice_by_weight
from postloom.llm.words import TokenizedTexts, byte_lengths
from postloom.operators.joins import MAX_BROADCAST_ROWS, SaltedRows, broadcast_if_small
from postloom.storage.scratch import materialize, materialize_and_measure

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Quality labels for a subset of documents: 1 is good, 0 is junk.
    "labels": "doc_id bigint, quality int",
    # Evaluation items, which must be excluded from the training data.
    "benchmark": "item_id bigint, text string",
    # Embedding vectors, each with the class label of the encoded item.
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
# Text is processed in batches of this many bytes, which bounds task memory and improves CPU cache locality.
TEXT_BATCH_BYTES = 1 << 20
# Each pair compares whole arrays, so salting pays off at a lower row count than for a typical join key.
_HOT_KEY_PAIR_THRESHOLD = 200

TextBatchFunction = Callable[[pa.Array], pa.Array]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def row_key() -> Column:
    """Return a key that sorts by ``doc_id`` and distinguishes rows with null or duplicate ids if their texts differ."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def in_fold(modulus: int, remainder: int) -> Column:
    """Test whether the CRC-32 of ``doc_id``, cast to string, has the given remainder. A null id is in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder,
        F.lit(False),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep rows whose ``row_key`` is (``left_semi``) or is not (``left_anti``) in the single column of ``keys``.

    A small key set is broadcast to avoid shuffling the texts; a large one uses a shuffle join.
    """
    key_column = unique_column_name(docs, "key")
    return docs.join(
        broadcast_if_small(materialize(keys.toDF(key_column))),
        row_key() == F.col(key_column),
        how,
    )


def join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join the values of ``node`` and ``other`` onto each pair as ``one`` and ``two``.

    If ``pairs`` is small enough to broadcast, only the values it references are shuffled.

    The center of a large cluster is paired with every member, so the first join is salted. By the second
    join the rows have their full size, which lets adaptive query execution detect the skew.
    """
    pairs, metrics = materialize_and_measure(pairs, n=F.count("*"))
    left_df, right_df = values.toDF("node", "one"), values.toDF("other", "two")
    if metrics["n"] <= MAX_BROADCAST_ROWS:
        left_df, right_df = (
            df.join(F.broadcast(pairs), df.columns[0], "left_semi")
            for df in (left_df, right_df)
        )
    return (
        SaltedRows(pairs, "node", "other", _HOT_KEY_PAIR_THRESHOLD)
        .join(left_df)
        .join(right_df, "other")
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split the input into batches of about ``max_bytes`` bytes of ``text``. A single text is never split."""
    for batch in batches:
        for row_slice in slice_by_weight(byte_lengths(batch["text"]), max_bytes):
            yield batch[row_slice]


def make_text_udf(
    fn_factory: Callable[[], TextBatchFunction],
    return_type: str,
    max_bytes: int = TEXT_BATCH_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF over texts. Each task calls ``fn_factory`` once and applies the result to every batch."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = fn_factory()
        for texts in batches:
            for row_slice in slice_by_weight(byte_lengths(texts), max_bytes):
                yield batch_fn(texts[row_slice]).cast(arrow_type)

    # Marked nondeterministic only to stop the optimizer from copying the UDF into a filter and evaluating it twice.
    return F.arrow_udf(process_batches, spark_type).asNondeterministic()


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return make_text_udf(
        lambda: lambda texts: pa.array(TokenizedTexts.of(texts).counts), "bigint"
    )(text)
