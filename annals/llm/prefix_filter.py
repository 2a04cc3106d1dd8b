"""Prefix filtering to split large candidate groups into components of possible matches (Xiao et al., 2008).

Pages built from one template collide in many LSH bands even when no pair reaches the threshold ``t``. Two
similar texts share at least ``t`` of the higher-weight text's total weight and ``2t / (1 + t)`` of the other's.
Under a common shingle ordering, their first shared shingle therefore lies in the *probe prefix* of the former
and the shorter *index prefix* of the latter: the positions from which the respective fraction of weight remains.

This holds for any ordering, so there are no false negatives. With the rarest shingles first, an index prefix
contains only page-specific shingles, which leaves most pages with no candidate pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from annals.llm.blocks import KeyCounts
from annals.llm.vectors import flatten_binary_column
from annals.operators.components import connected_components
from annals.operators.skew import Lookup, salted_join
from annals.runtime import ScratchSpace

_COUNT_SCHEMA = pa.schema(
    {
        "home": pa.binary(),
        "lots": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_PREFIX_SCHEMA = pa.schema(
    {
        "home": pa.binary(),
        "seat": pa.binary(),
        "prefix": pa.list_(pa.int32()),
        "n_short": pa.int32(),
    }
)


def split_into_circles(
    seats: DataFrame, vectors: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Keep group members with overlapping prefixes and set ``home`` to their connected component.

    Each row of ``seats`` maps a text ``id`` to a candidate group (``home``) and gives the number of task-sized
    partitions (``lots``) the group needs. Shingle frequencies are estimated from each group's first partition.
    """
    partitioned_df = seats.selectExpr(
        "home", "id", "lots", "pmod(xxhash64(id), lots) AS lot"
    )
    member_vectors_df = partitioned_df.join(
        vectors.select("id", "total", "keys", "weights"), "id"
    )
    counts_df = (
        member_vectors_df.where("lot = 0")
        .groupBy("home")
        .applyInArrow(_count_repeated_keys, from_arrow_schema(_COUNT_SCHEMA))
    )
    replicated_counts_df = scratch.store(counts_df, "rarities").withColumn(
        "lot", F.expr("explode(sequence(0L, lots - 1))")
    )
    cogrouped = member_vectors_df.groupBy("home", "lot").cogroup(
        replicated_counts_df.groupBy("home", "lot")
    )
    prefixes_df = cogrouped.applyInArrow(
        lambda lot, counts_table: _compute_prefixes(lot, counts_table, threshold),
        from_arrow_schema(_PREFIX_SCHEMA),
    )
    prefixes_df = scratch.store(prefixes_df, "prefixes")

    postings_df = prefixes_df.selectExpr(
        "*", "posexplode(prefix) AS (place, key)"
    ).selectExpr("seat", "xxhash64(home, key) AS token", "place < n_short AS is_short")
    tokens_df = postings_df.groupBy("token").agg(
        F.expr("count(*) > 1 AND bool_or(is_short) AS is_shared")
    )
    shared_tokens = Lookup(tokens_df.where("is_shared").select("token"), ["token"])
    shared_postings_df = scratch.store(
        shared_tokens.join(postings_df, "semi", ["seat"]), "sharing"
    )
    representatives_df = shared_postings_df.groupBy("token").agg(
        F.min("seat").alias("hub")
    )
    components_df = connected_components(
        salted_join(shared_postings_df, representatives_df, ["token"]).select(
            "seat", "hub"
        )
    )
    members_df = components_df.union(
        components_df.selectExpr("root AS node", "root").distinct()
    )
    assigned_df = seats.withColumn("node", F.concat("home", "id")).join(
        members_df, "node"
    )
    return assigned_df.withColumn("home", F.col("root")).select(*seats.columns)


def _count_repeated_keys(lot: pa.Table) -> pa.Table:
    keys, counts = np.unique(
        flatten_binary_column(lot["keys"], np.uint32), return_counts=True
    )
    serialized = {
        "keys": keys[counts > 1].astype(np.uint64).tobytes(),
        "counts": counts[counts > 1].tobytes(),
    }
    return pa.Table.from_pylist(
        [
            {
                "home": lot["home"][0].as_py(),
                "lots": lot["lots"][0].as_py(),
                **serialized,
            }
        ],
        _COUNT_SCHEMA,
    )


def _compute_prefixes(
    lot: pa.Table, counts_table: pa.Table, threshold: float
) -> pa.Table:
    # This tolerance is wider than the rounding tolerance used during verification.
    key_counts = KeyCounts(counts_table)
    min_similarity = threshold - 1e-6
    prefix_rows = []
    for row in lot.to_pylist():
        keys = np.frombuffer(row["keys"], np.uint32)
        order = np.lexsort([keys, key_counts.of(keys.astype(np.uint64))])
        remaining_fraction = (
            np.frombuffer(row["weights"], np.float32)[order[::-1]].cumsum(dtype=float)[
                ::-1
            ]
            / row["total"]
        )
        prefix_rows.append(
            {
                "home": row["home"],
                "seat": row["home"] + row["id"],
                "prefix": keys[order[remaining_fraction >= min_similarity]].view(
                    np.int32
                ),
                "n_short": np.count_nonzero(
                    remaining_fraction >= 2 * min_similarity / (1 + min_similarity)
                ),
            }
        )
    return pa.Table.from_pylist(prefix_rows, _PREFIX_SCHEMA)
