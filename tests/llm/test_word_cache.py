"""Tests for cached word-level encoding, checked against the tokenizers library's full-text encoding."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from annals.llm import tokenizer
from annals.llm.tokenizer import JsonTokenizer, tokenizer_path
from tests.llm.corpora import generate_text


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    return Path(tokenizer_path("byte_bpe_50k.json")).read_bytes()


def assert_matches_reference_tokenizer(
    vocabulary: bytes, batches: list[list[str]]
) -> None:
    caching_tokenizer = JsonTokenizer(vocabulary)
    reference_tokenizer = Tokenizer.from_buffer(vocabulary)
    for texts in batches:
        expected = [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        assert (
            caching_tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
            == expected
        )


def test_low_code_points_before_whitespace_and_punctuation_match_reference(vocabulary):
    texts = [
        f"a.{chr(code_point)}{sep}{sep}b {chr(code_point)}{sep}"
        for code_point in range(0x900)
        for sep in " \n,.;:!?"
    ]
    assert_matches_reference_tokenizer(vocabulary, [texts])


def test_random_edge_case_texts_match_reference(vocabulary):
    fragments = [
        *" \n\t\r,.;:!?'\"as7é×中😀\0\x85\xa0 ",
        "  ",
        "\n\n",
        "...",
        "'ll",
        " the",
        "<|endoftext|>",
        "<|",
        "|>",
    ]
    rng = random.Random(0)
    batches = [
        ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1000)]
        for _ in range(10)
    ]
    assert_matches_reference_tokenizer(
        vocabulary, [[], [""], ["", ""], *batches, batches[-1]]
    )


def test_hash_collisions_and_full_cache_do_not_change_token_ids(
    vocabulary, monkeypatch
):
    monkeypatch.setattr(tokenizer, "_SLOT_BITS", 8)
    monkeypatch.setattr(tokenizer, "_REMEMBERED_WORDS", 100)
    assert_matches_reference_tokenizer(
        vocabulary,
        [
            [generate_text(seed % 7, 150), generate_text(seed, 40) + "."]
            for seed in range(30)
        ],
    )
