"""Near-duplicate clustering with LSH banding, without materializing every pair in a bucket.

Texts with an identical signature band share a bucket. Each text is first verified against the leaders
of its buckets, which resolves even a very large group of near duplicates in linear time. In buckets that
still contain multiple clusters, texts outside the leader's cluster are then verified against all other
members, so no link that banding can find is lost. Large groups are partitioned into tiles of bounded
size, and each task returns only the links that merge two clusters. Oversized groups that would need many
tile rows are first split with an exact prefix filter.

Texts are identified by ``id``, a content digest, so exact duplicates are treated as one text throughout.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annals.llm.corpus import to_keyed_rows, row_key, text_digest, without
from annals.llm.prefix_filter import split_into_circles
from annals.llm.vectors import flatten_binary_column, lengths_to_offsets, concat_ranges
from annals.operators.components import connected_components
from annals.operators.skew import Lookup
from annals.runtime import ScratchSpace

# A signature stores 126 samples of 16 bits each, in 21 bands. Two texts share at least one band
# with probability 0.998 at similarity 0.8, and almost always at similarity 0.9.
BANDS, BAND_SAMPLES = 21, 6
NUM_SAMPLES = BANDS * BAND_SAMPLES
SIMILARITY_THRESHOLD = 0.8

VECTOR_TYPE = pa.struct(
    {
        "signature": pa.binary(),
        "total": pa.float64(),
        "keys": pa.binary(),
        "weights": pa.binary(),
    }
)
VECTOR_DDL = "signature binary, total double, keys binary, weights binary"

TILE_BYTES = 4 << 20
_ROW_BYTES = 2048

# Up to this many tile rows, the cost is linear without the prefix filter. The links are the same either way.
_UNFILTERED_ROWS = 2


def build_vector(
    signature: np.ndarray, total: float, keys: np.ndarray, weights: np.ndarray
) -> dict:
    """Serialize a text's signature, total weight and potentially shared shingles for verification."""
    _, unique_indices = np.unique(keys.astype(np.uint32), return_index=True)
    return {
        "signature": signature.astype("<u2").tobytes(),
        "total": total,
        "keys": keys[unique_indices].astype(np.uint32).tobytes(),
        "weights": weights[unique_indices].astype(np.float32).tobytes(),
    }


def prepare_document_rows(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the columns needed for a cluster table. Materialize the result before use to keep ``serial`` stable."""
    serial = F.monotonically_increasing_id().alias("serial")
    return docs.select(
        "doc_id",
        row_key().alias("key"),
        text_digest().alias("id"),
        serial,
        *extra_columns,
    )


def find_shared_buckets(sketches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the members of each non-singleton LSH bucket, given distinct ``id, signature, size, order`` rows.

    A bucket's ``leader`` is its member with the lowest ``order``.
    """
    band_bytes = 2 * BAND_SAMPLES
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(BANDS)
    ]
    banded = sketches.select(
        "id", "size", "order", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    shared_buckets = scratch.store(
        banded.groupBy("bucket").count().filter("count > 1").select("bucket"), "buckets"
    )
    members = scratch.store(
        Lookup(shared_buckets, ["bucket"]).join(banded, "semi", ["id"]), "members"
    )
    leaders = members.groupBy("bucket").agg(
        F.min(F.struct("order", "id"))["id"].alias("leader")
    )
    return scratch.store(
        Lookup(leaders, ["bucket"]).join(members.drop("order"), spread_by=["id"]), "led"
    )


def build_verified_clusters(
    members: DataFrame, vectors: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the smallest id in its connected component of verified links."""
    candidates = members.selectExpr(
        "leader AS home", "id", "size", "id AS class", "id = leader AS is_pivot"
    )
    clusters = _find_components(
        _verify_candidates(candidates, vectors, threshold, scratch)
    )

    clustered_members = (
        Lookup(clusters, ["id"])
        .join(members, "left")
        .withColumn("class", F.coalesce("root", "id"))
    )
    bucket_status = clustered_members.groupBy("bucket").agg(
        F.expr("max(IF(id = leader, class, NULL)) AS home"),
        F.expr("min(class) != max(class) AND count(*) > 2 AS is_open"),
    )
    unresolved = Lookup(
        bucket_status.filter("is_open").drop("is_open"), ["bucket"]
    ).join(clustered_members, spread_by=["id"])
    candidates = unresolved.selectExpr(
        "home", "id", "size", "class", "class != home AS is_pivot"
    )
    links = _verify_candidates(candidates, vectors, threshold, scratch)
    return clusters if links.isEmpty() else _find_components(links.union(clusters))


def build_cluster_table(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``doc_id, key, class_id, class_size, keep`` for the materialized output of ``prepare_document_rows``."""
    clustered_rows = Lookup(clusters, ["id"]).join(
        rows.select("doc_id", "key", "id", "serial"), "left", ["serial"]
    )
    clustered_rows = clustered_rows.withColumn("root", F.coalesce("root", "id"))
    first_row = F.min(
        F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "id", "serial")
    )
    representatives = (
        clustered_rows.groupBy("root")
        .agg(first_row.alias("head"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    representatives = representatives.selectExpr(
        "root", "head.doc_id AS head_id", "head.serial AS head_serial", "members"
    )
    return (
        Lookup(representatives, ["root"])
        .join(clustered_rows, "left", ["serial"])
        .selectExpr(
            "doc_id",
            "key",
            "coalesce(head_id, doc_id) AS class_id",
            "coalesce(members, 1) AS class_size",
            "coalesce(head_serial = serial, true) AS keep",
        )
    )


def deduplicate_by_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``build_cluster_table`` marked ``keep``, preserving all columns."""
    duplicate_clusters = clusters.filter("class_size > 1")
    key_stats = duplicate_clusters.groupBy("key").agg(
        F.bool_or("keep").alias("kept"), F.count("*").alias("n")
    )
    unique_docs = without(docs, key_stats.filter("NOT kept OR n > 1"))
    duplicate_keys = key_stats.filter("kept AND n > 1").select("key")
    if duplicate_keys.isEmpty():
        return unique_docs
    deduplicated = (
        Lookup(duplicate_keys, ["key"])
        .join(to_keyed_rows(docs), "semi")
        .dropDuplicates(["key"])
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links).toDF("id", "root")


def _plan_tiles(candidates: DataFrame) -> Lookup:
    """Compute ``tile_rows`` and ``tile_columns`` for each candidate group (``home``) that exceeds one tile."""
    tile_fraction_sql = f"(size + {_ROW_BYTES}) / {TILE_BYTES}"
    tile_counts = candidates.groupBy("home").agg(
        F.expr(
            f"greatest(ceil(sum(IF(is_pivot, {tile_fraction_sql}, 0))), 1) AS tile_rows"
        ),
        F.expr(f"ceil(sum({tile_fraction_sql})) AS tile_columns"),
    )
    return Lookup(tile_counts.filter("tile_columns > 1"), ["home"])


def _attach_tile_counts(
    candidates: DataFrame, vectors: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Split oversized groups, then join each candidate to its group's tile counts from ``_plan_tiles``."""
    tile_counts = _plan_tiles(candidates)
    is_oversized = F.expr(f"coalesce(tile_rows, 1) > {_UNFILTERED_ROWS}")
    with_counts = tile_counts.join(candidates, "left", ["id"])
    if tile_counts.is_empty or tile_counts.frame.filter(is_oversized).isEmpty():
        return with_counts
    oversized = with_counts.filter(is_oversized).withColumn(
        "lots", F.col("tile_columns")
    )
    regrouped = with_counts.filter(~is_oversized).unionByName(
        split_into_circles(oversized, vectors, threshold, scratch).drop("lots")
    )
    regrouped = scratch.store(regrouped.select(*candidates.columns), "circles")
    return _plan_tiles(regrouped).join(regrouped, "left", ["id"])


def _verify_candidates(
    candidates: DataFrame, vectors: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Return links that connect each pivot to all similar texts in its candidate group (``home``)."""
    tiled = _attach_tile_counts(
        scratch.store(candidates.distinct(), "seats"), vectors, threshold, scratch
    ).selectExpr(
        "home",
        "id",
        "class",
        "is_pivot",
        "sequence(0, coalesce(tile_rows, 1) - 1) AS all_rows",
        "sequence(0, coalesce(tile_columns, 1) - 1) AS all_columns",
        "pmod(xxhash64(id, 1), coalesce(tile_rows, 1)) AS own_row",
        "pmod(xxhash64(id, 2), coalesce(tile_columns, 1)) AS own_column",
    )
    # Replicate each text as a target across its tile column, and each pivot also as a probe across its tile row.
    tile_coords_sql = """array_union(
        transform(all_rows, r -> struct(r AS tile_row, own_column AS tile_column)),
        IF(is_pivot, transform(all_columns, c -> struct(own_row AS tile_row, c AS tile_column)), array()))"""
    tile_assignments = tiled.selectExpr("*", f"inline({tile_coords_sql})").selectExpr(
        "home",
        "tile_row",
        "tile_column",
        "id",
        "class",
        "is_pivot AND tile_row = own_row AS is_probe",
        "tile_column = own_column AS is_target",
    )
    groups = tile_assignments.join(vectors, "id").groupBy(
        "home", "tile_row", "tile_column"
    )
    return scratch.store(
        groups.applyInArrow(
            lambda tile: _links(tile, threshold), "id binary, root binary"
        ),
        "links",
    )


def _links(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's probes against its targets in other clusters using exact (weighted) Jaccard similarity."""
    tile = tile.sort_by("id")
    signatures = flatten_binary_column(tile["signature"], np.uint16).reshape(
        len(tile), NUM_SAMPLES
    )
    lengths = pc.binary_length(tile["keys"]).to_numpy() // 4
    offsets = lengths_to_offsets(lengths)
    vocabulary, vocab_indices = np.unique(
        flatten_binary_column(tile["keys"], np.uint32), return_inverse=True
    )
    weights = flatten_binary_column(tile["weights"], np.float32).astype(float)
    totals = tile["total"].to_numpy()
    max_overlaps = np.add.reduceat(weights, offsets[:-1])
    cluster_ids = (
        tile["class"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    is_pending = tile["is_target"].to_numpy().copy()
    # Five standard deviations below the expected signature agreement for a pair at the threshold.
    min_agreement = NUM_SAMPLES * threshold - 5 * math.sqrt(
        NUM_SAMPLES * threshold * (1 - threshold)
    )
    probe_weights = np.zeros(len(vocabulary))
    links = []

    def is_similar(intersection: np.ndarray, combined_weight: np.ndarray) -> np.ndarray:
        return intersection >= (threshold - 1e-9) * (combined_weight - intersection)

    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        is_pending[probe] = False
        can_match = is_similar(
            np.minimum(max_overlaps, max_overlaps[probe]), totals + totals[probe]
        )
        targets = np.flatnonzero(
            is_pending & can_match & (cluster_ids != cluster_ids[probe])
        )
        targets = targets[
            (signatures[targets] == signatures[probe]).sum(axis=1) >= min_agreement
        ]
        if len(targets):
            probe_slice = slice(offsets[probe], offsets[probe + 1])
            target_positions = concat_ranges(offsets[targets], lengths[targets])
            probe_weights[vocab_indices[probe_slice]] = weights[probe_slice]
            overlaps = np.minimum(
                probe_weights[vocab_indices[target_positions]],
                weights[target_positions],
            )
            probe_weights[vocab_indices[probe_slice]] = 0
            intersection = np.add.reduceat(
                overlaps, lengths_to_offsets(lengths[targets])[:-1]
            )
            matches = targets[is_similar(intersection, totals[targets] + totals[probe])]
            matched_clusters, first_indices = np.unique(
                cluster_ids[matches], return_index=True
            )
            links += [(probe, target) for target in matches[first_indices]]
            cluster_ids[np.isin(cluster_ids, matched_clusters)] = cluster_ids[probe]
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.table(
        {
            "id": tile["id"].take(endpoints[:, 0]),
            "root": tile["id"].take(endpoints[:, 1]),
        }
    )
