"""Greedy maximum coverage: select a few sets that together cover the most members.

Selecting one set per pass would scan the data once per step. Instead, each pass shortlists the
largest sets and counts members by a bitmask of the shortlisted sets that contain them. That small table
yields successive exact greedy steps until a set outside the shortlist could be the better choice.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from townsift.operators.skew import salted_join
from townsift.sources.scratch import materialize
from townsift.sources.tables import create_local_table

# The table of bitmask counts has at most 2 ** SHORTLIST_SIZE rows, regardless of input size.
SHORTLIST_SIZE = 18


def greedy_cover(
    df: DataFrame,
    set_col: str,
    member_col: str,
    max_steps: int,
    shortlist_size: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Greedily select up to ``max_steps`` sets by most new members, breaking ties by the lowest set ID.

    Returns ``step``, the set ID, ``added``, ``covered`` and ``covered_share``. Stops early
    when no set adds a member.
    """
    uncovered = materialize(
        df.select(
            F.col(set_col).alias("set"), F.col(member_col).alias("member")
        ).distinct()
    )
    set_type = uncovered.schema["set"].dataType.simpleString()
    total_members = uncovered.select("member").distinct().count()

    selected, covered_count = [], 0
    while len(selected) < max_steps and covered_count < total_members:
        if selected:
            covered_members = uncovered.where(
                F.col("set").isin([row[1] for row in selected])
            ).select("member")
            uncovered = materialize(
                salted_join(uncovered, covered_members, "member", "left_anti")
            )
        set_sizes = uncovered.groupBy("set").agg(F.count("*").alias("size"))
        largest_sets = (
            set_sizes.orderBy(F.desc("size"), "set").limit(shortlist_size + 1).collect()
        )
        candidates = sorted(row.set for row in largest_sets[:shortlist_size])
        for set_id, gain in _select_from_shortlist(
            uncovered, candidates, largest_sets[shortlist_size:]
        ):
            covered_count += gain
            selected.append(
                (
                    len(selected) + 1,
                    set_id,
                    gain,
                    covered_count,
                    covered_count / total_members,
                )
            )
    schema = f"step int, `{set_col}` {set_type}, added bigint, covered bigint, covered_share double"
    return create_local_table(df.sparkSession, selected[:max_steps], schema)


def _select_from_shortlist(
    uncovered: DataFrame, candidates: list, excluded_sets: Sequence[Row]
) -> Iterator[tuple[object, int]]:
    """Greedily yield ``(set, gain)`` from sorted candidates while the gain beats the largest excluded set's size."""
    bit_by_set = F.create_map(
        *(
            F.lit(value)
            for index, set_id in enumerate(candidates)
            for value in (set_id, 1 << index)
        )
    )
    counts = (
        uncovered.where(F.col("set").isin(candidates))
        .groupBy("member")
        .agg(F.bit_or(bit_by_set[F.col("set")]).alias("holders"))
        .groupBy("holders")
        .count()
        .toArrow()
    )
    bitmasks, member_counts = counts["holders"].to_numpy(), counts["count"].to_numpy()
    while len(bitmasks):
        gains = [
            int(member_counts[bitmasks & (1 << index) != 0].sum())
            for index in range(len(candidates))
        ]
        best_index = int(np.argmax(gains))
        if any(
            (-row.size, row.set) < (-gains[best_index], candidates[best_index])
            for row in excluded_sets
        ):
            return
        yield candidates[best_index], gains[best_index]
        is_uncovered = bitmasks & (1 << best_index) == 0
        bitmasks, member_counts = bitmasks[is_uncovered], member_counts[is_uncovered]
