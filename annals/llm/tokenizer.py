"""Tokenizer wrappers for Spark tasks: ``tokenizers`` for .json files, ``sentencepiece`` for .model files."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from annals.llm.vectors import (
    HASH_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffers,
)

# Approximate word cache capacity per worker. Frequent words appear early, so the newest entries are evicted.
_REMEMBERED_WORDS = 400_000
_WORD_BATCH_SIZE = 256
_LINE_BATCH_SIZE = 16
_SLOT_BITS = 21
_BYTE_WEIGHTS = mix64(np.arange(1, 65, dtype=np.uint64) * HASH_MULTIPLIER)

# The byte-level pre-tokenizer always splits before whitespace that follows a visible character, and before punctuation
# that follows a letter or digit: wherever a character's provided level meets the next byte's required level.
_SPACES, _MARKS = " \n", ",.;:!?"
_REQUIRED_SPLIT_LEVEL = np.array(
    [(c in _SPACES) + 2 * (c in _MARKS) for c in map(chr, range(0x100))], np.uint8
)
_PROVIDED_SPLIT_LEVEL = np.array(
    [(c.isprintable() and c != " ") + c.isalnum() for c in map(chr, range(0x800))],
    np.uint8,
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class BroadcastTokenizer:
    """Broadcasts a vocabulary file (a few megabytes) so that executors do not need access to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._kind = PieceTokenizer if path.endswith(".model") else JsonTokenizer
        self._shared = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def load(self) -> "PieceTokenizer | JsonTokenizer":
        """Return the tokenizer, built once per worker and cached for the lifetime of the broadcast."""
        cache = self._shared.value
        if "tokenizer" not in cache:
            cache["tokenizer"] = self._kind(cache["file"])
        return cache["tokenizer"]


class PieceTokenizer:
    """A SentencePiece tokenizer that adds no BOS or EOS tokens."""

    def __init__(self, file: bytes):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=file)
        pieces = (
            self._model.id_to_piece(i)
            for i in range(len(self._model))
            if not self._model.is_byte(i)
        )
        self._pairs = {
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _to_list_array(
            self._model.encode(texts.to_pylist(), num_threads=1, return_type="numpy")
        )

    def offsets(self, text: str) -> list[tuple[int, int]]:
        return self._model.encode(text, return_type="offset_mapping")["offsets"]

    def never_joins(self, pair: str) -> bool:
        """Return True if no token can span the two characters, so each side is encoded independently.

        This holds if no vocabulary piece contains the pair. The normaliser must also leave both
        characters unchanged, and the first must not be whitespace, which may be trimmed before a split.
        """
        escaped = pair.replace(" ", "▁")
        is_normalized = escaped + "x" in self._model.normalize(pair + "x")
        return is_normalized and escaped[0] != "▁" and escaped not in self._pairs


class JsonTokenizer:
    """A tokenizer that splits on spaces before merging, with no added special tokens, truncation or padding."""

    def __init__(self, file: bytes):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, models, pre_tokenizers

        self._model = model = Tokenizer.from_buffer(file)
        model.no_truncation()
        model.no_padding()
        added_tokens = model.get_added_tokens_decoder().values()
        pre_tokenizer = model.pre_tokenizer
        self._by_word = (
            isinstance(model.model, models.BPE)
            and model.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip
                or token.rstrip
                or set(token.content) & set(_SPACES + _MARKS)
                for token in added_tokens
            )
        )
        self._token_bytes = np.zeros(model.get_vocab_size(), np.int64)
        for token, token_id in model.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        # Each slot stores the cache index of the first word that hashed to it, or 0 (the empty word) if unused.
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = pa.array([""], pa.large_string())
        self._word_ids = _to_list_array([[]])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. Byte-level models encode each distinct word only once."""
        if not self._by_word:
            return _to_list_array(self._ids(texts.to_pylist()))
        data, offsets = to_utf8_buffers(texts)
        split_mask = _safe_split_mask(data)
        split_mask[offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        words = _split_at_offsets(data, word_offsets).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
        )

    def offsets(self, text: str) -> list[tuple[int, int]]:
        return self._model.encode(text, add_special_tokens=False).offsets

    def never_joins(self, pair: str) -> bool:
        """Return True if the pre-tokenizer splits between the two characters regardless of context."""
        return (
            self._model.pre_tokenizer is not None
            and pair[1] == " "
            and not pair[0].isspace()
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token IDs of distinct words in the cache, encoding only the cache misses."""
        if len(self._words) > _REMEMBERED_WORDS:
            num_retained = _REMEMBERED_WORDS * 9 // 10
            self._words, self._word_ids = (
                self._words[:num_retained],
                self._word_ids[:num_retained],
            )
            self._slots[self._slots >= num_retained] = 0
        slots = _hash_to_slots(words)
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(cache_indices), words).to_numpy(
                zero_copy_only=False
            )
        )
        empty_slot_misses = misses[cache_indices[misses] == 0]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._slots[slots[empty_slot_misses]] = cache_indices[empty_slot_misses]
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(words.take(misses))]
        )
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, concatenating them where safe and splitting the IDs back by byte length."""
        data, offsets = to_utf8_buffers(words)
        is_line_start = ~_safe_split_mask(data)[offsets]
        is_line_start[::_WORD_BATCH_SIZE] = True
        lines = _split_at_offsets(data, offsets[is_line_start]).to_pylist()
        batches = (
            lines[i : i + _LINE_BATCH_SIZE]
            for i in range(0, len(lines), _LINE_BATCH_SIZE)
        )
        ids = _to_list_array(
            [ids for batch in batches for ids in self._ids(batch)]
        ).values
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids.to_numpy()]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets, end included, of word starts that follow a one- or two-byte character."""
    candidates = np.flatnonzero(_REQUIRED_SPLIT_LEVEL.take(data[2:]) > 0) + 2
    last = data[candidates - 1].astype(np.int16)
    lead = data[candidates - 2].astype(np.int16)
    prev_code_points = np.where(
        last < 0x80,
        last,
        np.where(lead >> 5 == 0b110, (lead & 0x1F) << 6 | last & 0x3F, 0),
    )
    mask = np.zeros(len(data) + 1, bool)
    mask[candidates] = _PROVIDED_SPLIT_LEVEL.take(
        prev_code_points
    ) >= _REQUIRED_SPLIT_LEVEL.take(data[candidates])
    return mask


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffers(words)
    lengths = np.diff(offsets)
    weights = _BYTE_WEIGHTS.take(
        concat_ranges(np.zeros_like(lengths), lengths) % len(_BYTE_WEIGHTS)
    )
    return np.add.reduceat(weights * data, offsets[:-1]) >> (64 - _SLOT_BITS)


def _to_list_array(ids: list) -> pa.ListArray:
    return pa.array(ids, pa.list_(pa.int32()))
