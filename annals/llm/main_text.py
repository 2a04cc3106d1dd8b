"""Main text extraction from web pages, using boosted trees over DOM nodes and tree-constrained decoding.

The model predicts the log-odds that each node contains main text. Classifying nodes independently could
keep a paragraph inside a dropped sidebar, so the decoder selects the ancestor-closed set of nodes
with the highest total log-odds.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.llm.boosting import BoostedTrees, fit_trees
from annals.llm.corpus import read_table, text_or_empty
from annals.llm.dom import Forest, Tree
from annals.llm.layouts import SyntheticPage
from annals.llm.vectors import pieces

TRAINING_PAGES = 1200


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = TRAINING_PAGES, first_seed: int = 0
) -> DataFrame:
    """Generate pages with varied layouts, returning each page's ``html`` and main ``text``."""

    @F.arrow_udf("html string, text string")
    def generate_pages(seeds: pa.Array) -> pa.Array:
        return pa.array(
            [
                {"html": page.html, "text": page.text}
                for page in map(SyntheticPage, seeds.to_pylist())
            ]
        )

    return (
        spark.range(first_seed, first_seed + num_pages)
        .select(generate_pages("id").alias("page"))
        .select("page.*")
    )


def fit_extractor(
    labelled_df: DataFrame,
    max_pages: int = TRAINING_PAGES,
    max_page_bytes: int = 100_000,
) -> BoostedTrees:
    """Train the extractor on pages labelled with their main ``text``, one block per line.

    Samples at most ``max_pages`` pages by hash, excluding any larger than ``max_page_bytes``.
    """
    eligible_df = labelled_df.select("html", text_or_empty().alias("text")).filter(
        F.octet_length("html") <= max_page_bytes
    )
    sample = eligible_df.orderBy(F.xxhash64("html"), "text").limit(max_pages).collect()
    if not sample:
        raise ValueError("There is no labelled page to learn from.")
    forest = Forest([page.html for page in sample])
    tree = Tree(forest)
    lines_by_root = {
        root: set(page.text.split("\n"))
        for root, page in zip(forest.roots, sample, strict=True)
    }
    is_main = np.zeros(len(forest.nodes), np.int64)
    is_main[
        [
            node
            for node, text in forest.blocks.items()
            if text in lines_by_root[tree.root[node]]
        ]
    ] = 1
    return fit_trees(tree.features(), tree.up(is_main, np.maximum))


def decode(tree: Tree, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the highest-scoring node set that includes every selected node's ancestors."""
    gains = log_odds.copy()
    for level in reversed(tree.levels):
        np.add.at(gains, tree.parent[level], np.maximum(gains[level], 0))
    return tree.down(gains > 0, np.logical_and)


def predict_main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    forest = Forest(pages)
    tree = Tree(forest)
    keep_mask = decode(tree, model.log_odds(tree.features())).tolist()
    roots = tree.root.tolist()
    blocks_by_root: dict[int, list[str]] = {root: [] for root in forest.roots}
    for runs in forest.lines:
        if words := "".join([text for leaf, text in runs if keep_mask[leaf]]).split():
            blocks_by_root[roots[runs[0][0]]].append(" ".join(words))
    return ["\n".join(texts) for texts in blocks_by_root.values()]


def extract_main_text(pages_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of ``html`` for each row, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty and boilerplate-only pages yield empty text, and truncated pages are
    parsed up to the cutoff. There is no limit on page length or depth. Duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.
    """

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array(
            [
                text
                for _, chunk in pieces(column)
                for text in predict_main_texts(chunk.to_pylist(), model)
            ],
            pa.string(),
        )

    return pages_df.select(
        "page_id", "url", extract(text_or_empty("html")).alias("text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length, excluding menus, ads, comments and other boilerplate."""
    extracted_df = extract_main_text(
        read_table(spark, data_dir, "pages"),
        fit_extractor(generate_synthetic_pages(spark)),
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
