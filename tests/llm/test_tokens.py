"""Tests for token counting and sequence packing, checked against the tokenizer libraries on unchunked text."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from annals.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    packed_documents,
    plan_best_fit,
)
from annals.llm.token_counts import count_tokens, token_counts
from annals.llm.tokenizer import tokenizer_path
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)


def load_reference_encoder(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    model = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: model.encode(text, add_special_tokens=False).ids


def make_tokenizer_edge_case_rows() -> list[tuple]:
    fragments = [
        " ",
        "  ",
        "\n",
        "\xa0",
        " ",
        "\x1c",
        "\x85",
        "▁",
        "é",
        "🦩",
        "語",
        "'s",
        "the",
        "ing",
        "12",
        "<|endoftext|>",
        "<s>",
        ".",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([3, 40, 900]))) for _ in range(60)
    ]
    return [
        *make_edge_case_rows(),
        *enumerate(
            [
                *texts,
                " " * 3000,
                generate_text(5, 99) + "=" * 2000 + generate_text(6, 99),
            ],
            100,
        ),
    ]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rows = make_tokenizer_edge_case_rows()
    encode = load_reference_encoder(name)
    counts_df = count_tokens(
        corpus(spark, rows), tokenizer_path(name), chunk_size=300, overlap=16
    )
    assert_same_rows(
        collect_sorted_rows(counts_df),
        [(i, len((t or "").encode()), len(encode(t or ""))) for i, t in rows],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert (
        count_tokens(corpus(spark, []), tokenizer_path("piece_bpe_32k.model")).collect()
        == []
    )
    assert (
        pack_pieces(
            tokenize_and_split(corpus(spark, []), tokenizer_path("byte_bpe_50k.json"))
        ).collect()
        == []
    )


@settings(max_examples=300)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_packing_plan_matches_reference_best_fit_decreasing(lengths):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        capacity = min(
            (capacity for capacity in free_capacities if capacity >= length), default=16
        )
        if capacity < 16:
            free_capacities.remove(capacity)
        free_capacities.append(capacity - length)
    sequence_lengths = Counter()
    for step in plan_best_fit(Counter(lengths), 16):
        for sequence_id in range(
            step.first_sequence, step.first_sequence + step.sequences
        ):
            assert sequence_lengths[sequence_id] == step.first_offset
            sequence_lengths[sequence_id] += step.each * step.length
    assert sorted(16 - used for used in sequence_lengths.values()) == sorted(
        free_capacities
    )


def test_sequences_contain_every_token_once_and_in_order(spark, no_broadcast):
    rows = make_tokenizer_edge_case_rows()
    encode = load_reference_encoder("byte_bpe_50k.json")
    packed_df = pack_pieces(
        tokenize_and_split(
            corpus(spark, rows), tokenizer_path("byte_bpe_50k.json"), 256
        ),
        256,
    )
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 4 * 256
    )
    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*encode(text or ""), 0], "<u4")
        end_offsets = range(len(token_ids), 0, -256)[::-1]
        expected += [
            (doc_id, n, max(end - 256, 0), token_ids[max(end - 256, 0) : end].tobytes())
            for n, end in enumerate(end_offsets)
        ]
    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][4 * p.offset :][: 4 * p.length],
        )
        for p in packed_df.collect()
    ]
    assert_same_rows(actual, expected)
    assert sum(map(len, sequences.values())) == sum(
        len(piece[-1]) for piece in expected
    )


def test_sample_data_is_packed_with_minimal_padding(spark, sample_dir):
    encode = load_reference_encoder("byte_bpe_50k.json")
    pieces = packed_documents(spark, sample_dir).collect()
    token_ids = {
        doc_id: np.array([*encode(text), 0], "<u4")
        for doc_id, text in read_sample_rows(spark, sample_dir)
    }
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids[p.doc_id][p.start :][: p.length].tobytes())
        for p in pieces
    )
    assert sum(p.length for p in pieces) == sum(map(len, token_ids.values()))
    assert (
        len({p.sequence_id for p in pieces})
        <= 1.01 * sum(map(len, token_ids.values())) / 2048
    )


def test_token_count_report_matches_reference_on_sample_data(spark, sample_dir):
    encode = load_reference_encoder("piece_bpe_32k.model")
    counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in read_sample_rows(spark, sample_dir)
    ]
    expected = [(*row, row[2] > 4096) for row in counts]
    assert any(row[3] for row in expected)
    assert_same_rows(
        collect_sorted_rows(
            token_counts(spark, sample_dir),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        ),
        expected,
    )
