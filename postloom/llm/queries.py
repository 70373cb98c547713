"""Queries that run each operator on a directory of tables, with settings suited to a full corpus."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.llm.decontamination import measure_contamination
from postloom.llm.documents import in_fold, read_table
from postloom.llm.jaccard_join import find_near_duplicate_groups
from postloom.llm.kneser_ney import train_ngram_model, with_ngram_score
from postloom.llm.language_id import detect_language, train_language_model
from postloom.llm.licenses import license_labels, scan_licenses
from postloom.llm.line_dedup import dedup_lines
from postloom.llm.mixing import mix_sources
from postloom.llm.pii import find_pii_spans, train_tagger
from postloom.llm.pii_patterns import PATTERN_KINDS
from postloom.llm.quality import quality_score, train_quality_model
from postloom.llm.token_counts import Vocabulary, token_count

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
# License names for which exact matches are counted.
BASE_LICENSE_NOTICES = ("MIT License", "Apache License", "General Public License")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report ``n_chars_removed``."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "n_chars_removed", F.length("text").cast("bigint")
    )
    n_chars_removed = F.coalesce(F.col("n_chars_removed") - F.length("text"), F.lit(0))
    return dedup_lines(docs).withColumn("n_chars_removed", n_chars_removed)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 5-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-based matches."""
    docs = read_table(spark, data_dir, "documents")
    detected = docs.select("doc_id", find_pii_spans(train_tagger(docs)).alias("found"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return detected.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        _hash_strings(format_spans(filter_spans(*PATTERN_KINDS))).alias("base_sha256"),
        F.array_join(format_spans(F.col("found")), ",").alias("spans"),
        F.size("found").cast("bigint").alias("n_spans"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same word count so no source dominates, with one row per document and epoch."""
    return mix_sources(read_table(spark, data_dir, "documents")).rows


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = train_language_model(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), detect_language(model).alias("found")
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "found.language AS lang_pred",
        "found.score",
        "found.bits_per_byte",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items, with a digest of the matched item ids."""
    report = measure_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _hash_strings(sorted_item_ids).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The labels of a third of the documents are held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Return ``n_tokens`` per document, by default using the 32,000-piece vocabulary in ``TOKENIZER_DIR``."""
    if vocabulary is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"pass a vocabulary, or set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}"
            )
        vocabulary = Vocabulary.read(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).with_zipf_scores()
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", "source", token_count(vocabulary).alias("n_tokens"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model. A seventh of the documents are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_ngram_model(docs.filter(~held_out))
    return with_ngram_score(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    ).selectExpr(
        "doc_id",
        "held_out",
        "scored.n_tokens",
        "scored.n_known",
        f"{model.n_tokens}L AS train_tokens",
        "scored.unigram_score AS base_score",
        "scored.score",
        "scored.perplexity",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and spans, plus the positions of exact ``BASE_LICENSE_NOTICES`` matches."""
    docs = read_table(spark, data_dir, "documents")
    scanned = docs.select("doc_id", scan_licenses().alias("scan")).select(
        "doc_id", "scan.*"
    )
    matches = F.col("matches")
    base_matches = F.filter(
        matches,
        lambda match: match["phrase"].isin(*BASE_LICENSE_NOTICES)
        & (match["n_edits"] == 0),
    )
    spans = F.transform(
        matches,
        lambda match: F.concat_ws(":", match["label"], match["start"], match["end"]),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        F.array_join(license_labels(base_matches), ",").alias("base_labels"),
        F.array_join(license_labels(matches), ",").alias("labels"),
        F.coalesce(F.array_max(matches["likeness"]), F.lit(0.0)).alias("score"),
        F.array_join(spans, ",").alias("spans"),
    )


def _hash_strings(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
