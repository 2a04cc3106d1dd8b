"""End-to-end and per-stage tests for the corpus pipeline. The credential is fake."""

import corpus_pipeline
from annals.llm.corpus import read_table
from annals.runtime import ScratchSpace, shared_folder
from annals.sinks.hadoop import Folder
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    corpus,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)


def collect_stage_results(spark, docs_df, data_dir: str) -> dict[str, list]:
    results, input_columns = {}, docs_df.columns
    with ScratchSpace(spark, "stages") as scratch:
        for name, stage in corpus_pipeline.STAGES:
            docs_df = scratch.store(stage(spark, docs_df, data_dir), name)
            assert name == "packing" or docs_df.columns == input_columns
            results[name] = docs_df.collect()
    return results


def test_each_stage_handles_its_target_rows_and_preserves_clean_rows(spark, sample_dir):
    benchmark_item = read_table(spark, sample_dir, "benchmark").first().text
    clean_rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(100, 120)]
    dirty_rows = [
        (200, "1234 5678"),
        (201, clean_rows[0][1]),
        (202, apply_random_edits(clean_rows[1][1], 0, 1)),
        (203, f"{generate_text(203, 300)} {benchmark_item}"),
        (204, f"{generate_text(204, 99)} password: hunter22"),
    ]
    results = collect_stage_results(
        spark,
        corpus(spark, [*make_edge_case_rows(), *clean_rows, *dirty_rows], "xx"),
        sample_dir,
    )
    ids_by_stage = {
        name: {row.doc_id for row in rows} for name, rows in results.items()
    }
    assert [sorted(ids & set(range(200, 205))) for ids in ids_by_stage.values()] == [
        [201, 202, 203, 204],
        [203, 204],
        [204],
        [204],
        [204],
    ]
    assert (
        ids_by_stage["packing"]
        == ids_by_stage["secret_scan"]
        >= {doc_id for doc_id, _ in clean_rows} | {None, 9, 10}
    )
    assert [row.text[-18:] for row in results["secret_scan"] if row.doc_id == 204] == [
        "password: [SECRET]"
    ]


def test_empty_corpus(spark, sample_dir):
    assert not any(collect_stage_results(spark, corpus(spark, []), sample_dir).values())


def test_run_packs_most_sample_documents_and_leaves_only_output_table(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    shared_dir = Folder(spark, shared_folder(spark))
    initial_table_count = len(shared_dir.glob("*/_SUCCESS"))
    packed_ids = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir).filter("piece = 0"), "doc_id"
    )
    assert len(shared_dir.glob("*/_SUCCESS")) == initial_table_count + 1
    docs_df = read_table(spark, data_dir, "documents")
    assert (
        0.8 * docs_df.count()
        <= len(set(packed_ids))
        == len(packed_ids)
        < docs_df.select("text").distinct().count()
    )
