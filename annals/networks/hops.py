"""Shortest paths, via shared studies, from each investigator to one with an ownership interest in a payer."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.functions.aggregates import exprs
from annals.networks.studies import explode_investigators
from annals.operators.frames import union_all
from annals.operators.skew import Lookup
from annals.runtime import ScratchSpace, checkpoint
from annals.sources.records import read_ownership_interests, read_research_payments

_MIN_OWNER = "min(nearest_owner) AS nearest_owner"


def compute_shortest_hops(memberships: DataFrame, owners: DataFrame) -> DataFrame:
    """Return investigators reachable from ``owners``, with minimum ``hops`` and the lowest-ID ``nearest_owner``.

    Runs a multi-source breadth-first search, measuring the frontier and broadcasting it while it is small.
    A study is marked visited when a level first reaches it, and only the next level can reach it again.
    Each hop only reads the memberships, which are rewritten once over half belong to visited studies.
    """
    level = owners.selectExpr("profile_id", "profile_id AS nearest_owner")
    levels = []
    visited, stored_count = [], memberships.count()
    unvisited_count = stored_count
    with ScratchSpace(owners.sparkSession, "hops") as scratch:
        for hops in itertools.count():
            frontier = Lookup(level, ["profile_id"])
            levels.append(
                frontier.frame.selectExpr(
                    "profile_id", f"{hops} AS hops", "nearest_owner"
                )
            )
            if frontier.is_empty:
                return union_all(levels)
            studies = (
                frontier.join(memberships).groupBy("study_id").agg(F.expr(_MIN_OWNER))
            )
            visited.append(
                Lookup(
                    visited[-1].join(studies, "anti") if visited else studies,
                    ["study_id"],
                )
            )
            candidates = (
                visited[-1]
                .join(memberships)
                .groupBy("profile_id")
                .agg(*exprs(_MIN_OWNER, "count(*) AS n"))
            )
            # Writing to a table resets Spark's size estimates; with checkpoints they would square at each hop.
            candidates = scratch.store(candidates, "offered")
            level = frontier.join(candidates.drop("n"), "anti")
            unvisited_count -= candidates.agg(F.sum("n")).first()[0] or 0
            if 2 * unvisited_count < stored_count:
                all_visited = Lookup(
                    union_all(
                        [studies.frame.select("study_id") for studies in visited]
                    ),
                    ["study_id"],
                )
                memberships = scratch.store(
                    all_visited.join(memberships, "anti"), "memberships"
                )
                visited, stored_count = [], unvisited_count


def distance_to_owners(
    research_payments: DataFrame, ownership_interests: DataFrame
) -> DataFrame:
    """Return each investigator's hop count to the nearest one with an ownership interest, or null if unreachable."""
    memberships = checkpoint(explode_investigators(research_payments).distinct())
    investigators = memberships.select("profile_id").distinct()
    owners = investigators.join(
        ownership_interests.select("profile_id").distinct(), "profile_id"
    )
    return investigators.join(
        compute_shortest_hops(memberships.dropna(), owners), "profile_id", "left"
    )


def hops_from_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each investigator's distance, via shared studies, to the nearest one with an ownership interest."""
    return distance_to_owners(
        read_research_payments(spark, data_dir),
        read_ownership_interests(spark, data_dir),
    )
