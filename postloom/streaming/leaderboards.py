"""Live leaderboards over a stream of posts.

Scores only grow, so the new top k is always among the old top k and the keys that a batch touched.
The counts therefore run in update mode and each batch is merged with the last board: its cost
follows the size of the batch, where complete mode would sort every key ever seen. The board of
every batch is stored, and ``on_update``, if given, is called with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.ranking import top_counts, top_k_per_group
from postloom.operators.sketches import merge_frequent_terms
from postloom.operators.terms import (
    count_by,
    explode_hashtags,
    explode_terms,
    explode_urls,
    find_lexicon_hits,
)
from postloom.storage.scratch import materialize
from postloom.storage.tables import BatchTable
from postloom.streaming.jobs import StreamJob, create_foreach_batch_job

UpdateCallback = Callable[[DataFrame], None]


def hashtag_leaderboard(
    posts: DataFrame, folder: str, k: int = 20, on_update: UpdateCallback | None = None
) -> StreamJob:
    """The ``k`` most used hashtags."""
    return _create_top_k_job(
        count_by(explode_hashtags(posts), "hashtag"), folder, k, on_update
    )


def url_leaderboard(
    posts: DataFrame, folder: str, k: int = 1, on_update: UpdateCallback | None = None
) -> StreamJob:
    """The ``k`` most mentioned URLs."""
    return _create_top_k_job(count_by(explode_urls(posts), "url"), folder, k, on_update)


def negative_word_leaderboard(
    posts: DataFrame,
    lexicon: DataFrame,
    folder: str,
    k: int | None = None,
    on_update: UpdateCallback | None = None,
) -> StreamJob:
    """The hits of every listed word, or of the first ``k``. The list is read once, when the job is made."""
    return _create_top_k_job(
        count_by(find_lexicon_hits(posts, lexicon), "word"), folder, k, on_update
    )


def liked_post_leaderboard(
    posts: DataFrame, folder: str, k: int = 20, on_update: UpdateCallback | None = None
) -> StreamJob:
    """The ``k`` posts with the most likes. A like count is a total already, so the board is the only state."""
    counted = posts.filter("post_id IS NOT NULL AND like_count IS NOT NULL").select(
        "post_id", "like_count"
    )
    return _create_top_k_job(counted, folder, k, on_update)


def distinct_post_leaderboard(
    posts: DataFrame, folder: str, k: int = 20, on_update: UpdateCallback | None = None
) -> StreamJob:
    """The ``k`` hashtags with the most different posts.

    A redelivery may come at any distance, so every pair of post and hashtag stays in the state store.
    """
    pairs = _deduplicate_within_batches(
        explode_hashtags(posts.filter("post_id IS NOT NULL"), "post_id")
    )
    counts = (
        pairs.dropDuplicates().groupBy("hashtag").agg(F.count("*").alias("n_posts"))
    )
    return _create_top_k_job(counts, folder, k, on_update)


def term_leaderboards(
    posts: DataFrame,
    lexicon: DataFrame,
    folder: str,
    k: int = 20,
    on_update: UpdateCallback | None = None,
) -> StreamJob:
    """The top ``k`` hashtags, URLs and listed words together, from one pass over the posts."""
    counts = count_by(explode_terms(posts, lexicon), "kind", "term")

    def ranked(rows: DataFrame) -> DataFrame:
        return top_k_per_group(rows, ["kind"], [F.desc("n"), "term"], k)

    return _create_leaderboard_job(
        counts,
        folder,
        ranked,
        lambda board: ranked(board).orderBy("kind", "rank"),
        on_update,
    )


def heavy_hitter_leaderboard(
    posts: DataFrame,
    folder: str,
    min_share: float = 0.004,
    capacity: int = 999,
    on_update: UpdateCallback | None = None,
) -> StreamJob:
    """The hashtags and URLs that make up ``min_share`` of their kind, in a state of fixed size.

    ``n`` is too low by at most ``total / (capacity + 1)``, however many rare terms go by.
    """
    table = BatchTable(
        posts.sparkSession, folder, "kind string, term string, n bigint, total bigint"
    )

    def heavy(summary: DataFrame) -> DataFrame:
        return summary.filter(F.col("n") >= F.col("total") * min_share).orderBy(
            "kind", F.desc("n"), "term"
        )

    def step(batch: DataFrame, number: int) -> None:
        counts = materialize(count_by(explode_terms(batch, None), "kind", "term"))
        table.commit(
            number, merge_frequent_terms(table.read_load(number - 1), counts, capacity)
        )
        if on_update:
            on_update(heavy(table.read_load(number)))

    return create_foreach_batch_job(
        posts.select("text"), table, step, lambda: heavy(table.read_latest())
    )


def _deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop repeats inside each Arrow batch.

    A stream's ``dropDuplicates`` has no step before its shuffle, so a flood of copies would all go to one task.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(distinct, rows.schema)


def _create_top_k_job(
    scores: DataFrame, folder: str, k: int | None, on_update: UpdateCallback | None
) -> StreamJob:
    key, score = scores.columns

    def ranked(rows: DataFrame) -> DataFrame:
        return top_counts(rows, key, score, k)

    return _create_leaderboard_job(scores, folder, ranked, ranked, on_update)


def _create_leaderboard_job(
    scores: DataFrame,
    folder: str,
    select_best: Callable[[DataFrame], DataFrame],
    present: Callable[[DataFrame], DataFrame],
    on_update: UpdateCallback | None,
) -> StreamJob:
    """Keep the best rows of a stream whose last column is a growing score of the others."""
    *keys, score = scores.columns
    table = BatchTable(scores.sparkSession, folder, scores.schema)

    def step(batch: DataFrame, number: int) -> None:
        known = (
            batch.unionByName(table.read_load(number - 1))
            .groupBy(*keys)
            .agg(F.max(score).alias(score))
        )
        table.commit(number, select_best(known))
        if on_update:
            on_update(present(table.read_load(number)))

    return create_foreach_batch_job(
        scores, table, step, lambda: present(table.read_latest()), "update"
    )
