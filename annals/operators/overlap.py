"""Exact set overlap join using prefix filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.functions.aggregates import exprs
from annals.operators.skew import find_hot_keys, salted_join
from annals.runtime import checkpoint, task_count

_HOLDERS_PER_SLICE = 256


def find_overlapping_sets(memberships: DataFrame, min_overlap: int) -> DataFrame:
    """Find pairs of ``holder`` values that share at least ``min_overlap`` distinct ``item`` values.

    Returns ``holder_a`` < ``holder_b``, ``shared``, ``size_a`` and ``size_b``.

    An item with k holders would generate O(k^2) candidate pairs. However, any qualifying pair must share
    an item that is not among either holder's ``min_overlap - 1`` most frequent items. Those items are
    therefore excluded from candidate generation and looked up afterwards for the candidates only. As a
    result, an item common to all holders generates no candidates.
    """
    if min_overlap < 2:
        raise ValueError("Sets must share at least two items")
    edges = checkpoint(memberships.select("holder", "item").distinct())
    item_counts = edges.groupBy("item").agg(F.expr("count(*) AS reach"))
    edges_with_counts = checkpoint(salted_join(edges, item_counts, ["item"]))
    hot_holders = find_hot_keys(edges, ["holder"])
    holders = checkpoint(_get_excluded_items(edges_with_counts, min_overlap))

    def with_holder_stats(df: DataFrame, side: str) -> DataFrame:
        holder_stats = holders.selectExpr(
            "holder", *(f"{c} AS {c}_{side}" for c in holders.columns[1:])
        )
        keyed_df = df.withColumn("holder", F.col(f"holder_{side}"))
        pair_keys = ["holder_a", "holder_b"]
        return salted_join(
            keyed_df, holder_stats, ["holder"], spread_by=pair_keys, hot=hot_holders
        ).drop("holder")

    cutoffs = holders.select("holder", "cut")
    shared_edges = salted_join(
        edges_with_counts.filter("reach > 1"), cutoffs, ["holder"], hot=hot_holders
    )
    candidates = _count_pairs(shared_edges.filter("struct(reach, item) < cut"))
    # Any shared item excluded by either holder is in the excluded list of the one with the lower cutoff.
    probes = with_holder_stats(with_holder_stats(candidates, "a"), "b").selectExpr(
        "holder_a",
        "holder_b",
        "found",
        "size_a",
        "size_b",
        "IF(cut_a <= cut_b, holder_b, holder_a) AS holder",
        "explode(IF(cut_a <= cut_b, aside_a, aside_b)) AS item",
    )
    return (
        salted_join(
            checkpoint(probes),
            edges.withColumn("held", F.lit(True)),
            ["holder", "item"],
            "left",
        )
        .groupBy("holder_a", "holder_b", "size_a", "size_b")
        .agg(F.expr("max(found) + count(held) AS shared"))
        .filter(f"shared >= {min_overlap}")
    )


def _get_excluded_items(edges_with_counts: DataFrame, min_overlap: int) -> DataFrame:
    """Return each holder's ``size``, excluded items (``aside``) and least frequent excluded item (``cut``).

    Holders with fewer than ``min_overlap`` items are dropped.
    """
    rank_sql = "row_number() OVER (PARTITION BY holder ORDER BY reach DESC, item DESC)"
    excluded_items = (
        edges_with_counts.withColumn("place", F.expr(rank_sql))
        .filter(f"place < {min_overlap}")
        .groupBy("holder")
        .agg(*exprs("collect_list(item) AS aside", "min(struct(reach, item)) AS cut"))
    )
    set_sizes = edges_with_counts.groupBy("holder").agg(F.expr("count(*) AS size"))
    return set_sizes.filter(f"size >= {min_overlap}").join(excluded_items, "holder")


def _count_pairs(edges: DataFrame) -> DataFrame:
    """Count shared items per holder pair, salting frequent items to avoid skew in the self-join.

    Items with identical holder sets, identified by a 128-bit fingerprint, are deduplicated before
    the join and weighted by their count.
    """
    edges = checkpoint(edges.select("item", "holder", "reach"))
    fingerprint = exprs(
        "bit_xor(xxhash64(1, holder)) AS low", "bit_xor(xxhash64(2, holder)) AS high"
    )
    item_groups = edges.groupBy("item").agg(*fingerprint).groupBy("low", "high")
    weights = item_groups.agg(*exprs("min(item) AS item", "count(*) AS weight")).select(
        "item", "weight"
    )
    edges = checkpoint(salted_join(edges, weights, ["item"]))
    num_slices = f"reach DIV {_HOLDERS_PER_SLICE} + 1"
    left = edges.selectExpr(
        "item",
        "weight",
        "holder AS holder_a",
        f"pmod(xxhash64(holder), {num_slices}) AS slice",
    )
    right = edges.selectExpr(
        "item", "holder AS holder_b", f"explode(sequence(0, {num_slices} - 1)) AS slice"
    )
    num_partitions = task_count(edges.sparkSession)
    left, right = (
        df.repartition(num_partitions, "item", "slice") for df in (left, right)
    )
    return (
        left.join(right.hint("merge"), ["item", "slice"])
        .filter("holder_a < holder_b")
        .groupBy("holder_a", "holder_b")
        .agg(F.expr("sum(weight) AS found"))
    )
