"""Explode posts into one row per occurrence of a token, hashtag, URL or lexicon word.

Every count in the library builds on these functions. ``keep_cols`` names the columns to pass through to
each output row. The functions that list occurrences are stateless, so they work in both batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.functions import text
from postloom.operators.joins import (
    broadcast_if_small,
    collect_if_small,
    join_lookup_table,
)

# A lexicon up to this size is inlined into an expression. A larger one is matched with a join.
MAX_INLINED_WORDS = 5_000


def explode_tokens(posts: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per ``token`` in each text."""
    return posts.select(*keep_cols, F.explode(text.extract_tokens()).alias("token"))


def explode_hashtags(posts: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per ``hashtag`` in each text, including duplicates."""
    return posts.select(*keep_cols, F.explode(text.extract_hashtags()).alias("hashtag"))


def explode_urls(posts: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per ``url`` in each text, including duplicates."""
    return posts.select(*keep_cols, F.explode(text.extract_urls()).alias("url"))


def get_post_hashtags(posts: DataFrame) -> DataFrame:
    """Return the distinct ``post_id`` and ``hashtag`` pairs across all deliveries of each post."""
    return explode_hashtags(posts.filter("post_id IS NOT NULL"), "post_id").distinct()


def get_hashtag_adoptions(posts: DataFrame) -> DataFrame:
    """Return the earliest non-null post creation time per ``hashtag`` and ``author_id``, as ``adopted_at``."""
    occurrences = explode_hashtags(
        posts.filter("author_id IS NOT NULL AND created_at IS NOT NULL"),
        "author_id",
        "created_at",
    )
    return occurrences.groupBy("hashtag", "author_id").agg(
        F.min("created_at").alias("adopted_at")
    )


def _get_distinct_words(lexicon: DataFrame) -> DataFrame:
    return lexicon.select("word").filter("word != ''").distinct()


def prepare_lexicon_words(lexicon: DataFrame) -> DataFrame:
    """Return the distinct non-empty values of ``word`` for joining with tokens, broadcast if small enough."""
    return broadcast_if_small(_get_distinct_words(lexicon))


def find_lexicon_hits(
    posts: DataFrame, lexicon: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return one row per token that equals a lexicon ``word``, with its ``position`` among the tokens."""
    tokens = posts.select(
        *keep_cols, F.posexplode(text.extract_tokens()).alias("position", "word")
    )
    return tokens.join(prepare_lexicon_words(lexicon), "word", "left_semi")


def with_lexicon_hits(
    posts: DataFrame, lexicon: DataFrame, max_inlined_words: int = MAX_INLINED_WORDS
) -> DataFrame:
    """Add ``hits`` to a batch DataFrame: the tokens in each row's text that equal a lexicon word, including duplicates.

    A lexicon of typical size is inlined into the expression as a hash set, which avoids a shuffle. A larger
    one is joined with the tokens, and the hits for each distinct text are joined back to its rows.
    """
    words = collect_if_small(_get_distinct_words(lexicon), max_inlined_words)
    if words is None:
        keyed_posts = posts.withColumn("text_key", text.text_digest())
        hits = find_lexicon_hits(keyed_posts, lexicon, "text_key").distinct()
        with_hits = join_lookup_table(
            keyed_posts,
            hits.groupBy("text_key").agg(F.collect_list("word").alias("hits")),
            "text_key",
            "left",
        )
    else:
        with_hits = posts.withColumn(
            "hits", text.extract_matching_tokens(words["word"].to_pylist())
        )
    return with_hits.select(*posts.columns, F.coalesce("hits", F.array()).alias("hits"))


def explode_terms(
    posts: DataFrame, lexicon: DataFrame | None, *keep_cols: str
) -> DataFrame:
    """Return one row per ``term`` occurrence and ``kind``, in a single pass over the texts.

    The kinds are ``hashtag``, ``url`` and, given a lexicon, ``negative_word``. A token may match
    several kinds.
    """
    tokens = explode_tokens(posts, *keep_cols)
    predicates = {"hashtag": text.is_hashtag("token"), "url": text.is_url("token")}
    if lexicon is not None:
        tokens = tokens.join(
            prepare_lexicon_words(lexicon), F.col("token") == F.col("word"), "left"
        )
        predicates["negative_word"] = F.isnotnull("word")
    kinds = F.array(
        *(F.when(predicate, kind) for kind, predicate in predicates.items())
    )
    terms = tokens.filter(F.greatest(*predicates.values()))
    return terms.select(
        *keep_cols, F.explode(kinds).alias("kind"), F.col("token").alias("term")
    ).filter("kind IS NOT NULL")


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Count the rows per key as ``n``. Partial aggregation before the shuffle mitigates skew from hot terms."""
    return df.groupBy(*keys).count().withColumnRenamed("count", "n")
