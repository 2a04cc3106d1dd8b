"""Detect and redact personal data (PII) in text, in a single pass without a shuffle.

For each PII type, a regular expression finds candidate spans, a validator such as Luhn or mod-97 checks
them, and context keywords raise or lower their scores. Every pattern runs in time linear in the text
length, even on adversarial input.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from annals.llm.corpus import read_table, text_or_empty
from annals.llm.vectors import pieces

MIN_SCORE = 0.5

# Context window around a span, in characters, and the score boost and penalty for keywords inside it.
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
SUPPORT, DOUBT = 0.35, 0.3

# PII types that a corpus scan always reports, regardless of context.
BASE_KINDS = ("email", "ip", "card", "phone")

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)
_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"

Span = tuple[str, int, int, float]


@dataclass(frozen=True)
class Recogniser:
    """Detection rules for one PII type.

    ``propose`` yields candidate start and end offsets, and ``confirm`` validates a candidate's text. Valid
    candidates get the base ``score``, raised by nearby ``support`` keywords and lowered by ``doubt`` keywords.
    Only texts matching ``hint``, a prefilter regex that must be valid in both Java and Python, are searched.
    """

    kind: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    support: str
    doubt: str = ""
    hint: str = "[0-9]"


def matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Build a matcher that yields the spans of a pattern's leftmost non-overlapping matches."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def make_standalone_matcher(
    first_char_class: str, suffix_pattern: str
) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Build a matcher like ``matches`` that skips matches embedded in a longer word or number.

    ``first_char_class`` is passed separately because the regex engine can only skip ahead to it if
    it precedes the lookbehind.
    """
    return matches(
        rf"{first_char_class}(?<![\w+].)(?<![0-9][.,/-].)(?:{suffix_pattern})(?!\w|[.,/-][0-9])"
    )


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning back from the domain to avoid retrying a long word at every character."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    """Validate an IPv6 address, requiring at least three groups to exclude source code like ``a::b``."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len(re.findall("[^:]+", text)) >= 3


def is_card(text: str) -> bool:
    return 16 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


def is_issued_card(text: str) -> bool:
    return bool(
        re.fullmatch(_CARD_ISSUER_PATTERN, digits := extract_digits(text))
    ) and passes_luhn(digits)


def is_iban(text: str) -> bool:
    """Validate per ISO 13616: move the first four characters last, map letters to 10-35, expect 1 mod 97."""
    normalized = text.replace(" ", "")
    return (
        int(
            "".join(
                str(int(character, 36)) for character in normalized[4:] + normalized[:4]
            )
        )
        % 97
        == 1
    )


def is_social_security_number(text: str) -> bool:
    """Validate a US SSN. All-zero groups and area numbers 666 and 900-999 are never issued."""
    return not re.match("000|666|9|...00|.....0000", extract_digits(text))


def is_provider_number(text: str) -> bool:
    """Validate a National Provider Identifier with Luhn after prepending the US health card prefix."""
    return passes_luhn("80840" + text)


def is_routing_number(text: str) -> bool:
    return (
        sum(
            int(digit) * weight
            for digit, weight in zip(text, (3, 7, 1) * 3, strict=True)
        )
        % 10
        == 0
    )


def is_french_insurance_number(text: str) -> bool:
    digits = extract_digits(text)
    return int(digits[13:]) == 97 - int(digits[:13]) % 97


def is_spanish_identity_number(text: str) -> bool:
    return text[-1] == "TRWAGMYFPDXBNJZSQVHLCKE"[int(text[:8]) % 23]


def is_day(text: str) -> bool:
    """Check for a valid date from 1900 onwards in year-month-day, day-month-year or month-day-year order."""
    a, b, c = map(int, re.split("[./-]", text))
    for year, month, day in ((a, b, c), (c, b, a), (c, a, b)):
        try:
            if date(year, month, day).year >= 1900:
                return True
        except ValueError:
            continue
    return False


# Country codes grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
_IBAN_SUFFIX_PATTERN = "|".join(
    f"(?<={'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_IBAN_PATTERN = f"[A-Z](?=[0-9][0-9])(?:{_IBAN_SUFFIX_PATTERN})"

# Card number formats for Visa, Mastercard, American Express, Diners Club, JCB and Discover/UnionPay.
_CARD_ISSUER_PATTERN = (
    "4.{12}|4.{15}|5[1-5].{14}|2[2-7].{14}|3[47].{13}|3[068].{12}|35.{14}|6[0245].{14}"
)
_GROUPED_CARD_PATTERN = (
    r"[0-9]{12,15}|[0-9]{3}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5})"
)

# Context keywords in English, German, French and Spanish.
_EMAIL_KEYWORDS = "email mail mailto contact write kontakt courriel correo contacto"
_NETWORK_KEYWORDS = "ip ipv address host client login visitor adresse dirección"
_CARD_KEYWORDS = "card credit debit visa mastercard amex cvv expiry expires karte kreditkarte carte tarjeta"
_PHONE_KEYWORDS = "phone telephone tel mobile cell call fax telefon handy téléphone tél portable teléfono móvil"
_BANK_KEYWORDS = (
    "iban bank account transfer konto überweisung banque compte virement banco cuenta"
)
_PLACEHOLDER_KEYWORDS = "sample dummy fake placeholder beispiel exemple ejemplo"
_OTHER_NUMBER_KEYWORDS = f"{_PLACEHOLDER_KEYWORDS} order invoice serial tracking isbn sku bestellung rechnung commande facture pedido factura"
_VERSION_KEYWORDS = f"{_PLACEHOLDER_KEYWORDS} version release build firmware section chapter kapitel chapitre versión capítulo"

RECOGNISERS = (
    Recogniser(
        "email", addresses, bool, 0.9, _EMAIL_KEYWORDS, _PLACEHOLDER_KEYWORDS, hint="@"
    ),
    Recogniser(
        "ip",
        matches(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        is_ip,
        0.6,
        _NETWORK_KEYWORDS,
        _VERSION_KEYWORDS,
    ),
    Recogniser(
        "card",
        matches("[0-9](?:[ -]?[0-9])++"),
        is_card,
        0.7,
        _CARD_KEYWORDS,
        _OTHER_NUMBER_KEYWORDS,
    ),
    Recogniser(
        "phone",
        matches(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(extract_digits(text)) <= 15,
        0.7,
        _PHONE_KEYWORDS,
        _PLACEHOLDER_KEYWORDS,
    ),
    # Catch shorter card numbers and those adjacent to other digits, such as an expiry date.
    Recogniser(
        "issued_card",
        make_standalone_matcher("[2-6]", _GROUPED_CARD_PATTERN),
        is_issued_card,
        0.55,
        _CARD_KEYWORDS,
        _OTHER_NUMBER_KEYWORDS,
    ),
    Recogniser(
        "iban",
        make_standalone_matcher("[A-Z]", _IBAN_PATTERN),
        is_iban,
        0.85,
        _BANK_KEYWORDS,
        _PLACEHOLDER_KEYWORDS,
        hint="[A-Z]{2}[0-9]{2}",
    ),
    Recogniser(
        "ipv6",
        matches(
            r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!\w|::?\w)"
        ),
        is_ipv6,
        0.7,
        _NETWORK_KEYWORDS,
        _PLACEHOLDER_KEYWORDS,
        hint=":[0-9A-Fa-f]{0,4}:",
    ),
    Recogniser(
        "local_phone",
        make_standalone_matcher(
            "[(0-9]",
            r"(?<=\()[0-9]{2,5}\)(?:[ .-]?[0-9]){6,9}+|(?<!\()(?:[ .-]?[0-9]){8,11}+",
        ),
        lambda text: len(set(extract_digits(text))) > 1,
        0.25,
        _PHONE_KEYWORDS,
        _OTHER_NUMBER_KEYWORDS,
    ),
    Recogniser(
        "ssn",
        make_standalone_matcher("[0-8]", r"[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}"),
        is_social_security_number,
        0.3,
        "ssn ssns social taxpayer",
        _OTHER_NUMBER_KEYWORDS,
    ),
    Recogniser(
        "npi",
        make_standalone_matcher("[12]", "[0-9]{9}"),
        is_provider_number,
        0.3,
        "npi provider physician",
        _PLACEHOLDER_KEYWORDS,
    ),
    Recogniser(
        "routing",
        make_standalone_matcher("[0-36-8]", "[0-9]{8}"),
        is_routing_number,
        0.3,
        "routing aba",
        _PLACEHOLDER_KEYWORDS,
    ),
    Recogniser(
        "nir",
        make_standalone_matcher("[12]", "(?: ?[0-9]){14}"),
        is_french_insurance_number,
        0.45,
        "nir insee sécurité sociale",
        _OTHER_NUMBER_KEYWORDS,
    ),
    Recogniser(
        "dni",
        make_standalone_matcher("[0-9]", "[0-9]{7}-?[A-Z]"),
        is_spanish_identity_number,
        0.55,
        "dni nif",
        _OTHER_NUMBER_KEYWORDS,
    ),
    Recogniser(
        "birth_date",
        make_standalone_matcher("[0-9]", r"[0-9]{0,3}+([./-])[0-9]{1,2}\1[0-9]{1,4}+"),
        is_day,
        0.2,
        "born birth birthday birthdate dob geboren geburtsdatum naissance nacimiento nacido nacida",
    ),
)


def find_spans(
    text: str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    least_score: float = MIN_SCORE,
    always: Sequence[str] = (),
) -> list[Span]:
    """Return ``(kind, start, end, score)`` spans scoring at least ``least_score``, by recogniser then start.

    PII types listed in ``always`` are reported regardless of score. Any other span is skipped if an earlier
    recogniser has already reported the same offsets.
    """
    hint_matches = {
        hint: re.search(hint, text)
        for hint in {recogniser.hint for recogniser in recognisers}
    }
    spans, seen_offsets = [], set()
    for recogniser in recognisers:
        for start, end in (
            recogniser.propose(text) if hint_matches[recogniser.hint] else ()
        ):
            if recogniser.confirm(text[start:end]):
                score = _score_in_context(recogniser, text, start, end)
                if recogniser.kind in always or (
                    score >= least_score and (start, end) not in seen_offsets
                ):
                    spans.append((recogniser.kind, start, end, score))
                    seen_offsets.add((start, end))
    return spans


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each group of overlapping spans with a placeholder like ``[EMAIL]``, named for its first span."""
    parts, last_end = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= last_end:
            parts += [text[last_end:start], f"[{kind.upper()}]"]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])


def scan_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    least_score: float = MIN_SCORE,
    always: Sequence[str] = BASE_KINDS,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` detected by ``find_spans`` for each input row.

    Offsets are zero-based code point indices with an exclusive end. Spans of different types may overlap. Null
    or empty text has no spans, and long text is scanned in full. Duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans(column: pa.Array) -> pa.Array:
        texts = (text for _, chunk in pieces(column) for text in chunk.to_pylist())
        return pa.array(
            [
                find_spans(text, recognisers, least_score, always) if text else []
                for text in texts
            ],
            _SPANS_TYPE,
        )

    return docs.select(
        "doc_id", detect_spans(_prefilter_text(recognisers)).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    least_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace spans scoring at least ``least_score`` with placeholders, preserving all rows and columns.

    Null text stays null. If present, ``n_chars`` is recomputed for rows whose text changes.
    """

    @F.arrow_udf("string")
    def redact_texts(column: pa.Array) -> pa.Array:
        texts = (text for _, chunk in pieces(column) for text in chunk.to_pylist())
        detections = (
            (text, text and find_spans(text, recognisers, least_score))
            for text in texts
        )
        return pa.array(
            [redact(text, spans) if spans else None for text, spans in detections],
            pa.string(),
        )

    redacted_df = docs.select(
        F.struct("*").alias("row"),
        redact_texts(_prefilter_text(recognisers)).alias("clean"),
    )
    updated_row = F.col("row").withField("text", F.coalesce("clean", "row.text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.coalesce(F.length("clean"), "row.n_chars")
        )
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP, card and phone counts, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return scan_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def _prefilter_text(recognisers: Sequence[Recogniser]) -> Column:
    """Replace text that matches no recogniser's hint with an empty string, so it is never sent to Python."""
    hint_pattern = "|".join(sorted({recogniser.hint for recogniser in recognisers}))
    return F.when(text_or_empty().rlike(hint_pattern), text_or_empty()).otherwise("")


def _score_in_context(recogniser: Recogniser, text: str, start: int, end: int) -> float:
    # Extend the window by one character on each side to detect and exclude words truncated at the boundary.
    window_start = start - CONTEXT_BEFORE - 1
    window_end = end + CONTEXT_AFTER + 1
    words_before = (
        word
        for word in _WORD_PATTERN.finditer(text, max(window_start, 0), start)
        if word.start() > window_start
    )
    words_after = (
        word
        for word in _WORD_PATTERN.finditer(text, end, window_end)
        if word.end() < window_end
    )
    context_words = {word[0].lower() for word in (*words_before, *words_after)}
    has_boost, has_penalty = (
        not context_words.isdisjoint(keywords.split())
        for keywords in (recogniser.support, recogniser.doubt)
    )
    return round(
        min(
            max(recogniser.score + SUPPORT * has_boost - DOUBT * has_penalty, 0.0), 1.0
        ),
        6,
    )
