"""Build a prefix trie of conversations and count the words that prefix sharing would save.

Each conversation is encoded as a path of 128-bit turn digests to avoid shuffling text. Paths are range-partitioned
into shards. A shard is a padded matrix of turn ids: ``lexsort`` sorts its rows, a row starts a new node at every
depth from its first difference with the previous row, and ``reduceat`` aggregates the nodes at each depth. Only
nodes on a shard's first or last row (*open* nodes) can span shards, and those are merged by path.

A matrix is one *band* of turns wide. A longer conversation has one path per additional band, rooted at a
*prefix digest* of all its earlier turns. Subtree statistics from deeper bands are propagated to each band's paths.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from annals.llm.conversations import (
    SEGMENT_TURNS,
    null_safe_join,
    number_turns,
    normalize_turns,
)
from annals.llm.digests import concat_sha256_by_key
from annals.llm.vectors import lengths_to_offsets, concat_ranges, to_utf8_buffers
from annals.operators.frames import union_all
from annals.operators.running import with_running_sums
from annals.operators.skew import Lookup
from annals.runtime import ScratchSpace, materialize

BAND_TURNS = 32
SHARD_PATHS = 100_000

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DIGEST_BYTES = 16
_EMPTY_PATH_EXPRS = ("X'' AS path", "CAST(array() AS array<int>) AS words")
_SUBTREE_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    *_SUBTREE_COLUMNS,
    "n_words",
    "n_ends",
)
_PARTIAL_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            (
                "band",
                "column",
                "conv_id",
                "parent_conv_id",
                "n_convs",
                *_SUBTREE_COLUMNS,
                "n_words",
            ),
            pa.int64(),
        ),
        "goes_on": pa.bool_(),
        "members": pa.list_(pa.int64()),
        "path": pa.binary(),
        "parent_path": pa.binary(),
    }
)


class PrefixTrie(NamedTuple):
    """A ``table`` of trie nodes, with the conversations that end at each node.

    A node contained in one shard stores those inline as ``members``. The few nodes that span shards can have an
    unbounded number, so theirs are stored separately in ``runs``. This way no query needs to shuffle every node.
    """

    table: DataFrame
    runs: DataFrame

    @property
    def nodes(self) -> DataFrame:
        return self.table.select(*_NODE_COLUMNS)

    @property
    def ends(self) -> DataFrame:
        """Each node's ``conv_id`` and ``depth``, with the ``members`` that end there in ascending runs of bounded size."""
        return (
            self.table.where("size(members) > 0")
            .select(*self.runs.columns)
            .union(self.runs)
        )

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a digest of the ascending, comma-separated ids that end at each."""
        keys = ["conv_id", "depth"]
        members_csv = "array_join(members, ',')"
        runs = self.runs.selectExpr(
            *keys, "false AS is_whole", "members[0] AS part", f"{members_csv} AS text"
        )
        digests = concat_sha256_by_key(runs.where("part IS NOT NULL"), keys, ",")
        cross_shard = null_safe_join(
            self.table.where("members IS NULL"), digests, keys, "left"
        )
        single_shard = self.table.where("members IS NOT NULL").selectExpr(
            *_NODE_COLUMNS, f"sha2({members_csv}, 256) AS ends_sha256"
        )
        return single_shard.union(
            cross_shard.selectExpr(*_NODE_COLUMNS, "coalesce(sha256, sha2('', 256))")
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    band_turns: int = BAND_TURNS,
    shard_paths: int = SHARD_PATHS,
    stretch_turns: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns, compared by role and text. The root has depth 0.

    A node is identified by its ``depth`` and ``conv_id``, the minimum id among its ``n_convs`` members. It also has
    ``parent_conv_id``, ``n_children``, ``n_words`` (the word count of its last turn) and ``n_ends`` (the number of
    members that end there). ``n_leaves`` and ``saved_tokens`` aggregate over its subtree, including the node
    itself; each node saves ``(n_convs - 1) * n_words``.

    Ids in ``conversations`` are members of the root even if they have no turns. Ids are integers, and a null id
    sorts last. Texts are never truncated, and empty input produces no nodes. See ``conversations`` for the
    handling of ordering, ties, nulls, duplicates and extra columns. The three size parameters bound the data
    held per task and do not affect the result.
    """
    spark = turns.sparkSession
    with ScratchSpace(spark, "trie") as scratch:
        paths = scratch.store(
            _build_paths(turns, band_turns, stretch_turns, scratch), "paths"
        )
        top_paths, deep_paths = paths.where("band = 0"), paths.where("band > 0")
        if conversations is not None:
            conv_ids = conversations.selectExpr("bigint(conv_id) AS conv_id").distinct()
            empty_convs = null_safe_join(
                conv_ids, top_paths.select("conv_id"), ["conv_id"], "anti"
            )
            top_paths = top_paths.union(
                empty_convs.selectExpr(
                    "conv_id", "0L AS band", *_EMPTY_PATH_EXPRS, "false AS goes_on"
                )
            )
        rooted = top_paths.withColumn(
            "path", F.concat(F.lit(bytes(_DIGEST_BYTES)), "path")
        )
        if not deep_paths.isEmpty():
            is_full = F.size("words") == band_turns
            deep_paths = scratch.store(
                _prepend_prefix_digests(paths.where(is_full | (F.col("band") > 0))),
                "deep",
            )
            band_roots = _merge_partial_nodes(
                _parts(deep_paths, shard_paths, scratch)
            ).where("column = 0")
            rooted = union_all(
                [
                    rooted.where(~is_full),
                    _attach_subtree_stats(
                        rooted.where(is_full).union(deep_paths), band_roots
                    ),
                ]
            )
        partial_nodes = _parts(scratch.store(rooted, "rooted"), shard_paths, scratch)

        def with_depth(df: DataFrame) -> DataFrame:
            """Add ``depth`` and drop the roots of deeper bands, which duplicate the last node of the previous band."""
            return df.where("column > 0 OR band = 0").withColumn(
                "depth", F.expr(f"band * {band_turns} + column")
            )

        nodes = with_depth(_merge_partial_nodes(partial_nodes)).select(
            *_NODE_COLUMNS, "members"
        )
        return PrefixTrie(
            materialize(nodes, "trie-nodes"),
            materialize(_group_open_runs(with_depth(partial_nodes)), "trie-ends"),
        )


def _build_paths(
    turns: DataFrame, band_turns: int, stretch_turns: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per ``conv_id`` and ``band`` with its digest ``path``, per-turn ``words`` and ``goes_on`` flag."""
    normalized = normalize_turns(turns).withColumn(
        "conv_id", F.col("conv_id").cast("long")
    )
    tied_turns = (
        normalized.groupBy("conv_id", "turn")
        .agg(F.expr("count(*) > 1 AS is_tied"))
        .where("is_tied")
    )
    # Only turns with a duplicate turn number keep their text, which is needed as a tie-breaker.
    hashed = (
        Lookup(tied_turns, ["conv_id", "turn"], nulls_match=True)
        .join(normalized, "left")
        .select(
            "conv_id",
            "turn",
            F.expr("IF(is_tied, struct(role, text), NULL) AS tie"),
            F.expr(
                f"left(unhex(sha2(concat(length(role), ':', role, text), 256)), {_DIGEST_BYTES}) AS digest"
            ),
            F.regexp_count("text", F.lit(WORD_PATTERN)).alias("words"),
        )
    )
    numbered = number_turns(hashed, scratch, ("turn", "tie"), stretch_turns)
    banded = numbered.groupBy(
        "conv_id", F.expr(f"position DIV {band_turns} AS band")
    ).agg(
        F.expr(
            "sort_array(collect_list(struct(position, hex(digest) AS digest, words))) AS turns"
        ),
        F.expr("bool_and(position + 1 < total) AS goes_on"),
    )
    path_expr = "struct(band, unhex(array_join(turns.digest, '')) AS path, turns.words AS words, goes_on)"
    # A conversation ending exactly on a band boundary is a member of the next band's root, but does not end there.
    next_band_expr = (
        f"struct(band + 1 AS band, {', '.join(_EMPTY_PATH_EXPRS)}, true AS goes_on)"
    )
    count_expr = f"IF(size(turns) = {band_turns} AND NOT goes_on, 2, 1)"
    return banded.selectExpr(
        "conv_id",
        f"inline(slice(array({path_expr}, {next_band_expr}), 1, {count_expr}))",
    )


def _prepend_prefix_digests(paths: DataFrame) -> DataFrame:
    """Return the paths after the first band, each prefixed with a digest of the summed hashes of its earlier bands."""
    digest_expr = "sha2(concat(band, ':', hex(path)), 256)"
    halves = {
        name: F.expr(
            f"CAST(conv(substr({digest_expr}, {start}, 16), 16, 10) AS decimal(38, 0))"
        )
        for name, start in (("high", 1), ("low", 17))
    }
    summed = with_running_sums(
        paths.withColumns(halves),
        ["conv_id"],
        "band",
        "shiftright(band, 12)",
        list(halves),
    )
    prefix_expr = (
        "unhex(md5(concat_ws(':', band, running_high - high, running_low - low)))"
    )
    return (
        summed.where("band > 0")
        .withColumn("path", F.expr(f"concat({prefix_expr}, path)"))
        .select(*paths.columns)
    )


def _attach_subtree_stats(paths: DataFrame, band_roots: DataFrame) -> DataFrame:
    """Add the subtree statistics below each path's last turn. Only a band root's minimum ``conv_id`` receives them."""
    subtree_stats = band_roots.selectExpr(
        "conv_id", "band - 1 AS band", *_SUBTREE_COLUMNS
    )
    joined = null_safe_join(paths, subtree_stats, ["conv_id", "band"], "left")
    summed = with_running_sums(
        joined,
        ["conv_id"],
        "-band",
        "shiftright(-band, 12)",
        ["n_leaves", "saved_tokens"],
    )
    return summed.selectExpr(
        *paths.columns,
        "n_children",
        "running_n_leaves AS n_leaves",
        "running_saved_tokens AS saved_tokens",
    )


def _parts(paths: DataFrame, shard_paths: int, scratch: ScratchSpace) -> DataFrame:
    """Build each shard's partial nodes. The partition key includes ``conv_id`` so duplicate paths can be split too."""
    num_shards = max(
        -(-paths.count() // shard_paths),
        paths.sparkSession.sparkContext.defaultParallelism,
    )
    subtree_stats = {
        name: F.coalesce(name, F.lit(0)) if name in paths.columns else F.lit(0)
        for name in _SUBTREE_COLUMNS
    }
    partitioned = paths.repartitionByRange(
        num_shards, "path", F.asc_nulls_last("conv_id")
    ).withColumns(subtree_stats)
    return scratch.store(
        partitioned.mapInArrow(
            _build_shard_nodes, from_arrow_schema(_PARTIAL_NODE_SCHEMA)
        ),
        "parts",
    )


def _build_shard_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the nodes of one shard, deepest column first.

    A node on the first or last row is *open*. ``path`` is set only for open nodes, and ``parent_path`` only
    for their children. The statistics in ``_SUBTREE_COLUMNS`` exclude the open nodes' own contributions.
    """
    non_empty_batches = [batch for batch in batches if len(batch)]
    if not non_empty_batches:
        return
    shard = pa.concat_batches(non_empty_batches)
    turn_ids, word_counts = _build_shard_matrices(shard)
    members = shard["conv_id"].sort()
    ranks = pc.index_in(shard["conv_id"], members).to_numpy()
    order = np.lexsort([ranks, *turn_ids[::-1]])
    turn_ids, word_counts, ranks, shard = (
        turn_ids[:, order],
        word_counts[:, order],
        ranks[order],
        shard.take(order),
    )
    differs_from_prev = np.ones(turn_ids.shape, bool)
    differs_from_prev[:, 1:] = turn_ids[:, 1:] != turn_ids[:, :-1]
    starts_node = np.logical_or.accumulate(differs_from_prev, axis=0)

    lengths = np.count_nonzero(turn_ids, axis=0)
    has_continuation = shard["goes_on"].to_numpy(zero_copy_only=False)
    child_counts, leaf_counts, saved_tokens = (
        shard[name].to_numpy().astype(np.int64) for name in _SUBTREE_COLUMNS
    )
    boundary_paths = [shard["path"][row].as_py() for row in (0, -1)]

    def path_if_open(column: int, nodes: np.ndarray, num_nodes: int) -> pa.Array:
        prefixes = pa.array(
            [path[: (column + 1) * _DIGEST_BYTES] for path in boundary_paths]
        )
        return prefixes.take(
            pa.array(np.minimum(nodes, 1), mask=(nodes > 0) & (nodes < num_nodes - 1))
        )

    for column in reversed(range(len(turn_ids))):
        node_starts = np.flatnonzero(starts_node[column])
        nodes = np.flatnonzero(turn_ids[column, node_starts])
        closed = nodes[(nodes > 0) & (nodes < len(node_starts) - 1)]
        sizes = np.diff(node_starts, append=len(shard))
        is_end = (lengths == column + 1) & ~has_continuation
        end_counts = np.add.reduceat(is_end, node_starts, dtype=np.int64)
        # Record each node's contribution on its first row, which is within every ancestor's row range.
        leaf_counts[node_starts[closed]] += end_counts[closed] == sizes[closed]
        saved_tokens[node_starts[closed]] += (sizes[closed] - 1) * word_counts[
            column, node_starts[closed]
        ]
        node_data = {
            "band": shard["band"].take(node_starts[nodes]),
            "column": np.full(len(nodes), column),
            "conv_id": members.take(np.minimum.reduceat(ranks, node_starts)[nodes]),
            "parent_conv_id": pa.nulls(len(nodes), pa.int64()),
            "n_convs": sizes[nodes],
            "n_children": np.add.reduceat(child_counts, node_starts)[nodes],
            "n_leaves": np.add.reduceat(leaf_counts, node_starts)[nodes],
            "saved_tokens": np.add.reduceat(saved_tokens, node_starts)[nodes],
            "n_words": word_counts[column, node_starts[nodes]],
            "goes_on": end_counts[nodes] < sizes[nodes],
            "members": pa.ListArray.from_arrays(
                lengths_to_offsets(end_counts[nodes]), members.take(ranks[is_end])
            ),
            "path": path_if_open(column, nodes, len(node_starts)),
            "parent_path": pa.nulls(len(nodes), pa.binary()),
        }
        if column:
            parent_starts = np.flatnonzero(starts_node[column - 1])
            parents = np.searchsorted(parent_starts, node_starts[nodes], "right") - 1
            node_data["parent_conv_id"] = members.take(
                np.minimum.reduceat(ranks, parent_starts)[parents]
            )
            node_data["parent_path"] = path_if_open(
                column - 1, parents, len(parent_starts)
            )
        yield pa.RecordBatch.from_pydict(node_data, _PARTIAL_NODE_SCHEMA)
        child_counts = np.bincount(node_starts[closed], minlength=len(shard))


def _build_shard_matrices(shard: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded turn id and word count matrices, indexed by column and path. Ids preserve digest order."""
    digests, offsets = to_utf8_buffers(shard["path"])
    lengths = np.diff(offsets) // _DIGEST_BYTES
    columns = concat_ranges(np.zeros_like(lengths), lengths)
    path_indices = np.repeat(np.arange(len(shard)), lengths)
    turn_ids, word_counts = np.zeros((2, lengths.max(), len(shard)), np.int32)
    turn_ids[columns, path_indices] = (
        np.unique(digests.view(f"S{_DIGEST_BYTES}"), return_inverse=True)[1] + 1
    )
    word_counts[columns[columns > 0], path_indices[columns > 0]] = (
        shard["words"].flatten().to_numpy()
    )
    return turn_ids, word_counts


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge per-shard partial nodes into complete nodes. Each shard has at most two open nodes per column."""
    partial_nodes = partial_nodes.withColumn("n_ends", F.size("members").cast("long"))
    merged = (
        partial_nodes.where("path IS NOT NULL")
        .groupBy("path", "parent_path", "band", "column", "n_words")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.bool_or("goes_on").alias("goes_on"),
            *(
                F.sum(name).alias(name)
                for name in ("n_convs", "n_ends", *_SUBTREE_COLUMNS)
            ),
        )
    )
    ancestors = merged.selectExpr("*", "explode(sequence(0L, column)) AS above")
    open_stats = ancestors.groupBy(
        F.expr(f"left(path, int(above + 1) * {_DIGEST_BYTES}) AS path")
    ).agg(
        F.expr("count_if(above = column - 1) AS own_n_children"),
        F.expr("count_if(NOT goes_on) AS own_n_leaves"),
        F.expr("sum((n_convs - 1) * n_words) AS own_saved_tokens"),
    )
    completed = merged.join(open_stats, "path").withColumns(
        {name: F.expr(f"{name} + own_{name}") for name in _SUBTREE_COLUMNS}
    )
    nodes = union_all([partial_nodes.where("path IS NULL"), completed])
    parent_ids = Lookup(
        merged.selectExpr("path AS parent_path", "conv_id AS least"), ["parent_path"]
    )
    with_parent = parent_ids.join(
        nodes.where("parent_path IS NOT NULL"), spread_by=["conv_id"]
    )
    return union_all(
        [
            nodes.where("parent_path IS NULL"),
            with_parent.withColumn("parent_conv_id", F.col("least")),
        ]
    )


def _group_open_runs(partial_nodes: DataFrame) -> DataFrame:
    """Return each open node's member runs, one per shard, keyed by its minimum ``conv_id`` across all shards."""
    runs = partial_nodes.where("path IS NOT NULL")
    min_conv_ids = runs.groupBy("path").agg(F.min("conv_id").alias("conv_id"))
    non_empty_runs = runs.where("size(members) > 0").select("path", "depth", "members")
    return (
        Lookup(min_conv_ids, ["path"])
        .join(non_empty_runs, spread_by=["members"])
        .select("conv_id", "depth", "members")
    )
