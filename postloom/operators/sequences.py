"""Sequential pattern mining over the order in which authors adopt hashtags, to predict what they adopt next.

Each pass extends sequences by one hashtag, using the occurrence lists of the shorter ones (Zaki, "SPADE", 2001).
An author's history is never collected into a single row. A sequence can be frequent only if its prefix is frequent
and its last hashtag ends a shorter frequent sequence. All other candidates are pruned before the join on author.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postloom.operators.joins import SaltedRows, join_lookup_table
from postloom.operators.terms import get_hashtag_adoptions, count_by
from postloom.storage.scratch import materialize, materialize_and_measure

_HOT_AUTHOR_ROWS = 200


def mine_hashtag_sequences(
    posts: DataFrame,
    min_support: float = 0.002,
    min_authors: int = 3,
    max_length: int = 3,
) -> DataFrame:
    """Return each frequent ``sequence`` of 2 to ``max_length`` hashtags, space-separated in adoption order.

    An author adopts a hashtag with their first dated post that contains it. Gaps are allowed, and adoptions with
    the same timestamp are unordered. ``n_authors`` is at least ``min_authors`` and at least the fraction
    ``min_support`` of all authors with a hashtag. ``confidence`` is ``n_authors`` divided by the author count of the
    prefix, the first ``length - 1`` hashtags. The number of frequent hashtags cannot exceed the average number of
    hashtags per author divided by ``min_support``, which bounds the work for a high-volume author.
    """
    if max_length < 2 or min_authors < 1 or not 0 < min_support <= 1:
        raise ValueError(
            "max_length must be at least 2, min_authors at least 1, and min_share above 0 and at most 1"
        )
    adoptions = materialize(get_hashtag_adoptions(posts))
    min_count = max(
        min_authors,
        math.ceil(
            adoptions.select("author_id").distinct().count()
            * Fraction(str(min_support))
        ),
    )
    occurrences = adoptions.selectExpr(
        "author_id", "hashtag AS sequence", "adopted_at AS ended_at"
    )
    frequent = materialize(
        count_by(occurrences, "sequence").filter(F.col("n") >= min_count)
    )
    results = []
    for length in range(2, max_length + 1):
        prefixes = frequent
        last_hashtags = prefixes.select(
            F.substring_index("sequence", " ", -1).alias("hashtag")
        ).distinct()
        adoptions = materialize(
            join_lookup_table(adoptions, last_hashtags, "hashtag", "left_semi")
        )
        prefix_occurrences = materialize(
            occurrences.join(prefixes, "sequence", "left_semi")
        )
        occurrences = (
            SaltedRows(prefix_occurrences, "author_id", "sequence", _HOT_AUTHOR_ROWS)
            .expand(adoptions)
            .filter("adopted_at > ended_at")
            .selectExpr(
                "author_id",
                "concat(sequence, ' ', hashtag) AS sequence",
                "adopted_at AS ended_at",
            )
        )
        counts = count_by(occurrences, "sequence").filter(F.col("n") >= min_count)
        frequent, metrics = materialize_and_measure(counts, n_common=F.count("*"))
        results.append(
            frequent.withColumn("start", F.substring_index("sequence", " ", length - 1))
            .join(prefixes.toDF("start", "n_started"), "start")
            .selectExpr(
                "sequence",
                f"{length} AS length",
                "n AS n_authors",
                "n / n_started AS confidence",
            )
        )
        if not metrics["n_common"]:
            break
    return reduce(DataFrame.union, results)
