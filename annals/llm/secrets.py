"""Detect and redact credentials in text using only SQL functions, without a shuffle.

Three patterns match the common formats. Any other long run of key characters is a candidate, and is
flagged if a sliding window over it reaches the Shannon entropy of a random string of its character
class, unless it matches the allow list. A prefix or path can obscure a key's character class, so when
a candidate is not flagged as a whole, its hex and single-case runs are checked as well.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.llm.corpus import read_table, text_or_empty

WINDOW_CHARS = 20

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_RUN_PATTERN = "[0-9a-f]{24,}"
BASE_KINDS = ("assign", "access", "hex")
_KINDS = (*BASE_KINDS, "entropy")
_MIN_VALUE_LENGTH = 6

_CANDIDATE_PATTERN = f"[A-Za-z0-9+/_-]{{{WINDOW_CHARS},}}={{0,2}}"
_ALPHANUMERIC_RUN_PATTERN = f"[A-Za-z0-9]{{{WINDOW_CHARS},}}"
_CLASS_RUN_PATTERNS = tuple(
    f"[0-9{letters}]{{{WINDOW_CHARS},}}" for letters in ("A-Fa-f", "A-Z", "a-z")
)

# Entropy threshold, in bits per character, that some window must reach. A candidate or run uses the first class
# it matches. Thresholds are slightly below the entropy of random strings of the class and above that of names
# and words. Plain numbers and single-case words match no class.
CHARACTER_CLASSES = {
    r"^(?=.*\d)(?=.*[A-Fa-f])[0-9A-Fa-f]+$": 3.0,
    r"^(?=.*\d.*\d)(?=.*[A-Za-z])([0-9A-Z]+|[0-9a-z]+)=*$": 3.6,
    r"^(?=.*\d)(?=.*[a-z])(?=.*[A-Z])": 3.8,
    r"^(.*?[a-z][A-Z]){4}": 4.0,
}

# Known high-entropy false positives: UUIDs, integrity hashes, alphabets, placeholders, and paths
# or names made of words and short numbers. A pattern starting with ^ applies to the whole
# candidate; any other applies only to the path segment it matches.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)abcdefgh|01234567",
    r"(?i)example|placeholder|changeme|dummy|xxxxxx",
    r"^[/_-]*+(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|v?\d{1,4}+(?![\d\p{Alpha}]))[/_-]*+)++$",
)

# A window's character counts are bit-packed as five-bit fields, twelve per long.
_COUNT_BITS, _COUNTS_PER_NUMBER = 5, 12

# Running totals are computed in chunks of this size to avoid quadratic cost in the number of matches.
_RUN = 128


def find_secret_spans(
    text: Column,
    classes: Mapping[str, float] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secrets in a text as an array of ``(start, rank, end, kind)``, sorted by start and then kind.

    Positions are zero-based code point offsets, and the end is exclusive. The kinds are ``assign`` (a value
    assigned to a password, secret, token or API key), ``access``, ``hex`` and ``entropy``. Spans of
    different kinds may overlap. The allow list suppresses only ``entropy`` spans.

    An ``entropy`` span covers either a whole candidate or each part of it, delimited by ``-``, ``_``, ``/`` or ``+``,
    that contains a high-entropy run. A hex or single-case key needs ``WINDOW_CHARS`` characters without a delimiter.
    """
    anchored_patterns = [pattern for pattern in allow_list if pattern.startswith("^")]
    segment_patterns = [
        pattern for pattern in allow_list if pattern not in anchored_patterns
    ]

    def is_allowed(
        candidate: Column, patterns: Sequence[str] = anchored_patterns
    ) -> Column:
        return reduce(
            lambda acc, pattern: acc | candidate.rlike(pattern), patterns, F.lit(False)
        )

    def mask_if_allowed(segment: Column) -> Column:
        return F.when(
            is_allowed(segment, segment_patterns),
            F.repeat(F.lit(" "), F.length(segment)),
        ).otherwise(segment)

    def scan_candidate(end: Column, path: Column) -> Column:
        def scan_masked(start: Column, masked: Column) -> Column:
            return F.flatten(
                _map_matches(
                    masked,
                    _CANDIDATE_PATTERN,
                    lambda stop, match: find_entropy_spans(start + stop, match),
                )
            )

        masked = F.array_join(F.transform(F.split(path, "/"), mask_if_allowed), "/")
        inputs = F.struct((end - F.length(path)).alias("start"), masked.alias("rest"))
        return F.when(is_allowed(path), F.array()).otherwise(
            _evaluate_once(inputs, lambda x: scan_masked(x["start"], x["rest"]))
        )

    def is_high_entropy(run: Column) -> Column:
        threshold = F.coalesce(
            *(F.when(run.rlike(pattern), bits) for pattern, bits in classes.items())
        )
        return _evaluate_once(
            threshold,
            lambda bits: bits.isNotNull()
            & ~is_allowed(run)
            & (peak_entropy(run, bits) >= bits),
        )

    def find_entropy_spans(end: Column, candidate: Column) -> Column:
        def length_if_high_entropy(part: Column) -> Column:
            runs = F.concat(
                *(
                    F.regexp_extract_all(part, F.lit(pattern), 0)
                    for pattern in _CLASS_RUN_PATTERNS
                )
            )
            unchecked_runs = F.array_remove(F.array_distinct(runs), candidate)
            return F.when(F.exists(unchecked_runs, is_high_entropy), F.length(part))

        def build_spans(start: Column) -> Column:
            full_span = F.array(_span_struct("entropy", start, end))
            part_spans = _find_secret_spans(
                candidate,
                "entropy",
                _ALPHANUMERIC_RUN_PATTERN,
                length_if_high_entropy,
                start,
            )
            return (
                F.when(is_allowed(candidate), F.array())
                .when(is_high_entropy(candidate), full_span)
                .otherwise(part_spans)
            )

        return _evaluate_once(end - F.length(candidate), build_spans)

    def assigned_value_length(match: Column) -> Column:
        length = F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
        return F.when(length >= _MIN_VALUE_LENGTH, length)

    span_arrays = [
        _find_secret_spans(text, "assign", ASSIGNMENT_PATTERN, assigned_value_length),
        _find_secret_spans(text, "access", ACCESS_KEY_PATTERN, F.length),
        _find_secret_spans(text, "hex", HEX_RUN_PATTERN, F.length),
        F.flatten(_map_matches(text, _CANDIDATE_PATTERN, scan_candidate)),
    ]
    return F.sort_array(F.concat(*span_arrays))


def peak_entropy(
    candidate: Column, stop_threshold: Column | float = math.inf
) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any ``WINDOW_CHARS`` window of an ASCII string.

    A window's entropy is ``log2(WINDOW_CHARS) - weight / WINDOW_CHARS``, where the weight is the sum of
    ``c log2 c`` over its character counts. Each step incrementally updates two counts and the weight.
    The scan stops early once the entropy reaches ``stop_threshold``.
    """

    def weight_delta(count: Column) -> Column:
        return F.lit(
            [
                (n + 1) * math.log2(n + 1) - n * math.log2(n or 1)
                for n in range(WINDOW_CHARS + 1)
            ]
        )[count]

    def locate_bit_field(code: Column) -> tuple[Column, Column]:
        return (code / _COUNTS_PER_NUMBER).cast(
            "int"
        ), code % _COUNTS_PER_NUMBER * _COUNT_BITS

    def get_count(counts: Column, code: Column) -> Column:
        slot, shift = locate_bit_field(code)
        return (
            F.call_function("shiftright", counts[slot], shift)
            .bitwiseAND((1 << _COUNT_BITS) - 1)
            .cast("int")
        )

    def get_increment(code: Column, index: Column) -> Column:
        slot, shift = locate_bit_field(code)
        return F.when(
            slot == index, F.call_function("shiftleft", F.lit(1).cast("long"), shift)
        ).otherwise(0)

    def slide_window(codes: Column, state: Column, pos: Column) -> Column:
        incoming = codes[pos]
        outgoing = F.get(codes, pos - WINDOW_CHARS)
        counts = state["counts"]
        decrease = F.when(
            pos >= WINDOW_CHARS, weight_delta(get_count(counts, outgoing) - 1)
        ).otherwise(0.0)
        weight = state["weight"] + F.when(incoming == outgoing, 0.0).otherwise(
            weight_delta(get_count(counts, incoming)) - decrease
        )
        new_counts = F.transform(
            counts,
            lambda packed, i: packed
            + get_increment(incoming, i)
            - get_increment(outgoing, i),
        )
        peak = F.greatest(
            state["peak"],
            F.when(
                pos >= WINDOW_CHARS - 1, math.log2(WINDOW_CHARS) - weight / WINDOW_CHARS
            ),
        )
        return F.struct(
            new_counts.alias("counts"), weight.alias("weight"), peak.alias("peak")
        )

    def scan(codes: Column) -> Column:
        initial_state = F.struct(
            F.lit([0] * math.ceil(128 / _COUNTS_PER_NUMBER)), F.lit(0.0), F.lit(None)
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1),
            initial_state.cast(
                "struct<counts: array<bigint>, weight: double, peak: double>"
            ),
            lambda state, pos: F.when(state["peak"] >= stop_threshold, state).otherwise(
                slide_window(codes, state, pos)
            ),
            lambda state: state["peak"],
        )

    return _evaluate_once(
        F.transform(F.split(candidate, ""), lambda character: F.ascii(character)), scan
    )


def redact_spans(text: Column, spans: Column, replacement: str = "[SECRET]") -> Column:
    """Replace each group of overlapping spans from ``find_secret_spans`` with a single ``replacement``."""

    def splice(spans: Column, utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), encoded), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            is_new_span = (index == 0) | (span["start"] > max_ends[index])
            return F.when(
                is_new_span,
                F.concat(
                    slice_text(max_ends[index], span["start"]), F.lit(replacement)
                ),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    def redact(spans: Column) -> Column:
        # UTF-32 is fixed-width, so taking a substring does not require scanning the text from the start.
        inputs = F.struct(
            F.encode(text, "UTF-32").alias("wide"),
            _cumulative_aggregate(spans["end"], F.greatest).alias("reach"),
        )
        return F.when(
            F.size(spans) > 0,
            _evaluate_once(inputs, lambda x: splice(spans, x["wide"], x["reach"])),
        ).otherwise(text)

    return _evaluate_once(spans, redact)


def scan_secrets(docs: DataFrame, **rules) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` for each input row. Null or empty text has no spans.

    Texts and encoded runs of any length are scanned in full, in linear time. Duplicate rows are preserved, other
    columns are ignored, and empty input produces no rows. ``rules`` are passed to ``find_secret_spans``.
    """
    return docs.select(
        "doc_id", find_secret_spans(text_or_empty(), **rules).alias("spans")
    )


def redact_secrets(docs: DataFrame, **rules) -> DataFrame:
    """Redact the secrets in ``text``, preserving all rows and columns.

    Null text stays null. ``n_chars``, if present, is recomputed for rows whose text changes.
    """
    redacted_text = redact_spans(
        F.col("text"), find_secret_spans(text_or_empty(), **rules)
    )
    redacted_docs = docs.select(
        F.struct("*").alias("row"), redacted_text.alias("clean")
    )
    row = F.col("row").withField("text", F.col("clean"))
    if "n_chars" in docs.columns:
        length = F.when(
            F.col("clean") != F.col("row.text"), F.length("clean")
        ).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", length)
    return redacted_docs.select(row.alias("row")).select("row.*")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind, a digest of its pattern-based spans, and the spans of all kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_by_kind("entropy")).cast("long").alias("n_entropy"),
    )


def _span_struct(kind: str, start: Column, end: Column) -> Column:
    rank = F.lit(_KINDS.index(kind))
    return F.struct(
        start.alias("start"),
        rank.alias("rank"),
        end.alias("end"),
        F.lit(kind).alias("kind"),
    )


def _find_secret_spans(
    text: Column,
    kind: str,
    pattern: str,
    secret_length: Callable,
    offset: Column | int = 0,
) -> Column:
    """Return the secret span at the end of each match, shifted by ``offset``. A null ``secret_length`` skips the match."""

    def build_span(end: Column, match: Column) -> Column:
        return _span_struct(kind, end + offset - secret_length(match), end + offset)

    return F.filter(
        _map_matches(text, pattern, build_span), lambda span: span["start"].isNotNull()
    )


def _map_matches(
    text: Column, pattern: str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(end, match)`` to every match of a pattern.

    Spark SQL has no function that returns the positions of all matches, so they are derived from the
    lengths of the matches and of the gaps between them.
    """

    def map_with_positions(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(
            _cumulative_aggregate(lengths, lambda acc, x: acc + x), 2, F.size(matches)
        )
        return F.when(F.size(matches) > 0, F.zip_with(ends, matches, func)).otherwise(
            F.array()
        )

    return _evaluate_once(
        F.regexp_extract_all(text, F.lit(pattern), 0), map_with_positions
    )


def _cumulative_aggregate(values: Column, combine: Callable) -> Column:
    """Return the running sum or maximum of a non-empty integer array, with a leading 0."""

    def scan(chunk: Column, seed: Column) -> Column:
        initial = F.array(seed).cast("array<int>")
        return F.aggregate(
            chunk,
            initial,
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks,
            lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        seeds = F.slice(scan(totals, F.lit(0)), 1, F.size(chunks))
        scanned = F.zip_with(
            chunks, seeds, lambda chunk, seed: F.slice(scan(chunk, seed), 2, _RUN)
        )
        return F.array_prepend(F.flatten(scanned), 0)

    def split_into_chunks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_RUN))
        return F.transform(starts, lambda start: F.slice(values, start, _RUN))

    return _evaluate_once(_evaluate_once(values, split_into_chunks), scan_chunks)


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
