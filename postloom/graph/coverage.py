"""Maximum coverage: select a few seed accounts for an announcement that together have the most followers.

The greedy algorithm achieves at least 63% of the optimum (Nemhauser, Wolsey and Fisher, 1978). An account's
marginal gain can only decrease as others are selected, so the edges need not be rescanned for every selection.
One pass shortlists the accounts with the highest gain and encodes each user as a bitmask of those they follow.
Selection continues on the bitmasks while the best gain beats the upper bound for accounts outside the shortlist.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from postloom.graph.follows import get_follow_edges
from postloom.operators.joins import join_lookup_table
from postloom.operators.ranking import top_counts
from postloom.operators.terms import count_by
from postloom.storage.scratch import materialize

# The number of bits in a long, excluding the sign bit.
MAX_SHORTLIST_SIZE = 63


def select_max_coverage_accounts(
    accounts: DataFrame, k: int = 20, shortlist: int = MAX_SHORTLIST_SIZE
) -> DataFrame:
    """Greedily select up to ``k`` accounts by marginal follower coverage, breaking ties by smallest ``user_id``.

    Rows are ordered by ``rank``. ``n_followers`` excludes self-follows, ``n_new`` is the marginal gain, and ``reach``
    is the cumulative coverage. Accounts do not need a profile. Selection stops early if no account adds coverage.
    """
    if k < 1 or not 1 <= shortlist <= MAX_SHORTLIST_SIZE:
        raise ValueError(
            f"k must be at least 1, and shortlist from 1 to {MAX_SHORTLIST_SIZE}"
        )
    edges = uncovered_edges = materialize(
        get_follow_edges(accounts, self_follows=False)
    )
    selected: dict[str, int] = {}
    while candidates := top_counts(
        count_by(uncovered_edges, "friend_id"), "friend_id", k=shortlist + 1
    ).collect():
        selected.update(
            islice(
                _iter_greedy_selections(
                    uncovered_edges, candidates[:shortlist], candidates[shortlist:]
                ),
                k - len(selected),
            )
        )
        if len(selected) == k:
            break
        covered_users = (
            uncovered_edges.filter(F.col("friend_id").isin(list(selected)))
            .select("user_id")
            .distinct()
        )
        uncovered_edges = materialize(
            join_lookup_table(uncovered_edges, covered_users, "user_id", "left_anti")
        )
    rank_rows = zip(
        range(1, k + 1),
        selected,
        selected.values(),
        accumulate(selected.values()),
        strict=False,
    )
    ranks = accounts.sparkSession.createDataFrame(
        list(rank_rows), "rank long, friend_id string, n_new long, reach long"
    )
    follower_counts = count_by(
        edges.filter(F.col("friend_id").isin(list(selected))), "friend_id"
    )
    result = follower_counts.join(F.broadcast(ranks), "friend_id")
    return result.selectExpr(
        "rank", "friend_id AS user_id", "n AS n_followers", "n_new", "reach"
    ).orderBy("rank")


def _iter_greedy_selections(
    edges: DataFrame, shortlisted: list[Row], runners_up: list[Row]
) -> Iterator[tuple[str, int]]:
    """Yield ``(account id, marginal gain)`` until a runner-up might rank higher. Always yields at least once."""
    ids = [row.friend_id for row in shortlisted]
    bit_index = (F.array_position(F.lit(ids), F.col("friend_id")) - 1).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    user_masks = (
        edges.filter(F.col("friend_id").isin(ids))
        .groupBy("user_id")
        .agg(F.bit_or(bit).alias("mask"))
    )
    mask_counts = materialize(count_by(user_masks, "mask"))
    set_bits = mask_counts.selectExpr(
        "*", f"explode(sequence(0, {len(ids) - 1})) AS place"
    ).filter("getbit(mask, place) = 1")
    gains = [(index, row.n) for index, row in enumerate(shortlisted)]
    selected_mask = 0
    while gains:
        index, gain = min(gains, key=lambda entry: (-entry[1], ids[entry[0]]))
        if any((-row.n, row.friend_id) < (-gain, ids[index]) for row in runners_up):
            return
        yield ids[index], gain
        selected_mask |= 1 << index
        gains = (
            set_bits.filter(f"mask & {selected_mask}L = 0")
            .groupBy("place")
            .sum("n")
            .collect()
        )
