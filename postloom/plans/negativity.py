"""Reports on negative language and on the lexicon used to detect it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postloom.operators import audience, lexicon_upkeep, negativity, periods
from postloom.sources.catalog import read_table
from postloom.sources.word_list import parse_word_lines


def _read_posts_and_lexicon(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "lexicon")


def negative_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each lexicon word in the archive."""
    return negativity.count_negative_words(*_read_posts_and_lexicon(spark, data_dir))


def negative_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived posts that contain lexicon words, with their hit counts."""
    return negativity.find_negative_posts(*_read_posts_and_lexicon(spark, data_dir))


def negative_words_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each lexicon word per hour."""
    return periods.count_lexicon_words_per_window(
        *_read_posts_and_lexicon(spark, data_dir)
    )


def negative_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of lexicon words and phrases, ignoring case and punctuation."""
    return negativity.count_negative_phrases(*_read_posts_and_lexicon(spark, data_dir))


def hashtag_negativity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each hashtag's posts that are negative."""
    return negativity.compute_hashtag_negativity(
        *_read_posts_and_lexicon(spark, data_dir)
    )


def author_negativity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the authors of negative posts, with their profile and the share of their posts that are negative."""
    return negativity.compute_author_negativity(
        *_read_posts_and_lexicon(spark, data_dir),
        read_table(spark, data_dir, "accounts"),
    )


def negative_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions of each name, overall and in negative posts."""
    return negativity.count_negative_mentions(*_read_posts_and_lexicon(spark, data_dir))


def negativity_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the negative posts that each user receives from the accounts they follow."""
    return audience.compute_negativity_exposure(
        *_read_posts_and_lexicon(spark, data_dir),
        read_table(spark, data_dir, "accounts"),
    )


def lexicon_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per word, the posts that the new lexicon version would flag or unflag."""
    new_lexicon = parse_word_lines(read_table(spark, data_dir, "lexicon_lines"))
    return lexicon_upkeep.compute_lexicon_change_impact(
        *_read_posts_and_lexicon(spark, data_dir), new_lexicon
    )


def lexicon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon's precision and recall against human labels, at thresholds of one, two and three hits."""
    labels = read_table(spark, data_dir, "post_labels")
    return lexicon_upkeep.evaluate_lexicon(
        *_read_posts_and_lexicon(spark, data_dir), labels
    )


def lexicon_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest 50 words outside the lexicon that are associated with posts labeled negative."""
    labels = read_table(spark, data_dir, "post_labels")
    return lexicon_upkeep.suggest_lexicon_words(
        *_read_posts_and_lexicon(spark, data_dir), labels
    )
