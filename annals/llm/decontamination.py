"""Detect benchmark contamination, including variants with different numbers, names or units, using only SQL functions.

Benchmark items and documents are normalized to templates that replace such words with typed placeholders,
then joined on sliding-window hashes. A matching window is only a seed: the full item is aligned with the
document at that offset, and all matching windows are validated slot by slot, since a true variant
substitutes each value consistently. Windows of the original words are also joined, so verbatim
copies are detected regardless of case and punctuation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annals.llm.corpus import read_table, row_key, text_or_empty, without
from annals.operators.skew import Lookup
from annals.runtime import checkpoint

WINDOW_WORDS = 8
MIN_INFORMATIVE_WORDS = WINDOW_WORDS // 2

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"
PRONOUN = "<pronoun>"

# Thai, Lao, Burmese, Khmer, kana and Chinese are written without spaces, so each character is a separate token.
UNSPACED_SCRIPT_RANGES = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_WORD_CHAR_CLASS = r"\p{L}\p{M}%°\p{Sc}"

# Matches a word, a number, a single symbol, or the entire text if it contains none of these.
TOKEN = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]++|\p{{N}}++(?:[.,]\p{{N}}++)*+|[{_WORD_CHAR_CLASS}]|\A[^{_WORD_CHAR_CLASS}\p{{N}}]++\z"

# Vocabulary for each placeholder. Digits also count as numbers, and any other word with an uppercase letter is a name.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen half twice""".split()
UNITS = """$ € £ ¥ % ° percent dollar dollars euro euros cent cents pound pounds yen
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters
    inch inches foot feet yard yards mile miles mph acre acres
    mg kg gram grams kilogram kilograms ton tons ounce ounces oz lb lbs
    ml liter liters litre litres gallon gallons cup cups pint pints
    second seconds minute minutes hour hours day days week weeks month months year years degree degrees""".split()
PRONOUNS = "he she him her his hers himself herself".split()

# These are misclassified as names when capitalized at the start of a sentence.
QUESTION_WORDS = "what who whom whose which when where why how".split()

_IN_PLACEHOLDERS_SQL = f"IN ('{NUMBER}', '{UNIT}', '{NAME}', '{PRONOUN}')"
_IN_QUESTION_WORDS_SQL = f"IN {tuple(QUESTION_WORDS)}"
_VIEWS = ("words", "template")


def canonicalize_text(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Tokenize ``text`` into lowercase ``words`` and a placeholder ``template`` of the same length."""

    def to_placeholder(raw_word: Column, word: Column) -> Column:
        vocab_placeholder = (
            F.when(word.isin(UNITS), UNIT)
            .when(word.isin(PRONOUNS), PRONOUN)
            .otherwise(NUMBER)
        )
        return (
            F.when(word.isin(NUMBER_WORDS + UNITS + PRONOUNS), vocab_placeholder)
            # Unit symbols are handled above, so only digits sort before the colon.
            .when(word < ":", NUMBER)
            .when(raw_word != word, NAME)
            .otherwise(word)
        )

    tokenized = df.select(
        F.struct(*keep_cols).alias("kept"),
        F.regexp_extract_all(text_or_empty(), F.lit(TOKEN), 0).alias("written"),
    )
    lowercased = tokenized.withColumn(
        "words", F.transform("written", lambda word: F.lower(word))
    )
    return lowercased.select(
        "kept.*",
        "words",
        F.zip_with("written", "words", to_placeholder).alias("template"),
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 13,
    min_coverage: float = 0.8,
    tolerance: float = 0.2,
) -> DataFrame:
    """Return the document ``key`` and ``item_id`` pairs whose overlap reaches ``min_words`` or ``min_coverage``.

    The result also includes ``matched_words``, ``coverage`` and whether the item was ``reparameterised``.
    Verbatim window matches always count. A template match counts if its names map one-to-one and at most
    a ``tolerance`` fraction of its changed slots substitute a number or unit inconsistently, which happens
    when two numbers in an item are equal by coincidence. Null and blank items never match, and duplicate
    items count once. Documents and items are compared in full, without truncation.

    Items shorter than ``MIN_INFORMATIVE_WORDS`` words are not checked for variants, and their words could
    appear anywhere by chance. They match only if the document has no other words or contains the exact
    item text; in the latter case, a single-word item must be on its own line.

    Placeholders alone would match any numeric table, so a template match needs at least one literal
    (non-placeholder) word. With fewer than ``MIN_INFORMATIVE_WORDS`` literal words, an alignment must
    preserve the item's question words, and the match must reach ``min_coverage``.
    """
    distinct_items = (
        benchmark.select("item_id", "text").filter(r"text RLIKE r'\S'").distinct()
    )
    items = canonicalize_text(
        distinct_items, "item_id", "text", F.xxhash64("text").alias("item")
    ).selectExpr(
        "* EXCEPT (text)",
        f"least(size(words), {WINDOW_WORDS}) AS width",
        f"IF(size(words) < {MIN_INFORMATIVE_WORDS}, {_trim_sql('text')}, NULL) AS short_text",
    )
    items = checkpoint(items)
    widths = sorted(
        row.width for row in items.select("width").distinct().collect()
    ) or [WINDOW_WORDS]

    alignments = _extend_seed_matches(
        docs, items, _find_seed_matches(docs, items, widths)
    )
    with_substitutions = alignments.selectExpr(
        "*",
        f"filter(slots, slot -> slot.kinds = '{NAME}') AS names",
        f"filter(slots, slot -> slot.kinds IN ('{NUMBER}', '{UNIT}')) AS amounts",
        "size(filter(slots, slot -> slot.given != slot.found)) AS changed",
    )
    consistent_matches = with_substitutions.filter(
        f"""size(names) = least(size(array_distinct(names.given)), size(array_distinct(names.found)))
        AND size(amounts) - size(array_distinct(amounts.given)) <= {tolerance} * changed
        AND (size(literal) >= {MIN_INFORMATIVE_WORDS}
            OR NOT exists(names, name -> name.given {_IN_QUESTION_WORDS_SQL} AND name.given != name.found))"""
    )
    leaks = consistent_matches.groupBy("key", "item_id", "item", "item_words").agg(
        F.expr("size(array_distinct(flatten(collect_set(covered)))) AS matched_words"),
        F.expr("size(array_distinct(flatten(collect_set(literal)))) AS literal_words"),
        F.expr("bool_or(changed > 0) AS reparameterised"),
    )
    is_long_match = (F.col("matched_words") >= min_words) & (
        F.col("literal_words") >= MIN_INFORMATIVE_WORDS
    )
    return (
        leaks.withColumn("coverage", F.col("matched_words") / F.col("item_words"))
        .filter(is_long_match | (F.col("coverage") >= min_coverage))
        .select("key", "item_id", "matched_words", "coverage", "reparameterised")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Return ``doc_id, contaminated, item_ids, coverage, reparameterised`` for each input row.

    ``coverage`` is the maximum over matched items, or 0 for a clean document. Null and empty texts are
    clean, and null item IDs are omitted from the list. Duplicate rows are preserved, and other columns
    are ignored. ``match_options`` are forwarded to ``find_leaks``.
    """
    leaks = (
        find_leaks(docs, benchmark, **match_options)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return (
        Lookup(leaks, ["key"])
        .join(docs.select("doc_id", row_key().alias("key")), "left")
        .selectExpr(
            "doc_id",
            "coverage IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(coverage, 0D) AS coverage",
            "coalesce(reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options
) -> DataFrame:
    """Drop the documents matched by ``find_leaks``, preserving all columns."""
    return without(
        docs, find_leaks(docs, benchmark, **match_options).select("key").distinct()
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items (including variants) and coverage."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _trim_sql(text_expr: str) -> str:
    return f"btrim({text_expr}, ' \t\r\n')"


def _explode_window_positions(df: DataFrame, width: Column) -> DataFrame:
    last_start = F.greatest(F.size("words") - width, F.lit(0))
    return df.withColumn("place", F.explode_outer(F.sequence(F.lit(0), last_start)))


def _hash_window(view: str, width: int) -> Column:
    return F.xxhash64(
        F.lit(f"{view} {width}"),
        *(F.get(view, F.col("place") + offset) for offset in range(width)),
    )


def _build_item_windows(items: DataFrame, widths: list[int]) -> DataFrame:
    """Hash the item windows that can seed a match, excluding template windows that contain only placeholders."""

    def hash_view(view: str) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("width") == width, _hash_window(view, width))
                for width in widths
            )
        )

    has_literal = F.expr(
        f"exists(slice(template, place + 1, width), kind -> NOT kind {_IN_PLACEHOLDERS_SQL})"
    )
    has_literal &= F.col("short_text").isNull()
    view_hashes = F.array_compact(
        F.array(hash_view("words"), F.when(has_literal, hash_view("template")))
    )
    return _explode_window_positions(items, F.col("width")).select(
        F.posexplode(view_hashes).alias("view", "window"),
        "item",
        "short_text",
        F.size("words").alias("item_words"),
        F.col("place").alias("item_place"),
    )


def _find_seed_matches(
    docs: DataFrame, items: DataFrame, widths: list[int]
) -> DataFrame:
    """For each document ``key``, collect the items that share a window with it, with each match's view and offset."""
    hashes = [
        _hash_window(view, width)
        for width in widths
        for view in _VIEWS[: 1 + (width >= MIN_INFORMATIVE_WORDS)]
    ]
    windows = _explode_window_positions(
        canonicalize_text(docs, row_key().alias("key")), F.lit(widths[0])
    ).select("key", "place", F.explode(F.array(*hashes)).alias("window"))
    matches = Lookup(_build_item_windows(items, widths), ["window"]).join(
        windows, spread_by=["key", "place"]
    )
    seed_cols = ["item", "item_words", "short_text", "verbatim"]
    with_offsets = matches.withColumns(
        {"verbatim": F.col("view") == 0, "shift": F.col("place") - F.col("item_place")}
    )
    # Short items are validated against the full text, so one offset per item is enough.
    offset_key = F.when(F.col("short_text").isNull(), F.col("shift"))
    seeds = with_offsets.groupBy("key", *seed_cols, offset_key).agg(
        F.min("shift").alias("shift")
    )
    return seeds.groupBy("key").agg(
        F.collect_list(F.struct(*seed_cols, "shift")).alias("seeds")
    )


def _extend_seed_matches(
    docs: DataFrame, items: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Extend each seed to an alignment with its ``covered`` item positions, their ``literal`` subset, and ``slots``."""

    def align_to_item_sql(view: str) -> str:
        slice_sql = (
            f"slice({view}, greatest(shift, 0) + 1, item_words + least(shift, 0))"
        )
        return f"concat(array_repeat(string(NULL), greatest(-shift, 0)), {slice_sql})"

    candidate_docs = Lookup(seeds, ["key"]).join(
        docs.select(row_key().alias("key"), "text"), spread_by=["key"]
    )
    matches_line_sql = (
        f"exists(split(text, char(10)), line -> {_trim_sql('line')} = seed.short_text)"
    )
    seed_filter_sql = f"""seed -> seed.short_text IS NULL OR size(words) = seed.item_words
        OR IF(seed.item_words > 1, contains(text, seed.short_text), {matches_line_sql})"""
    spans = canonicalize_text(candidate_docs, "key", "seeds", "text").selectExpr(
        "key", *_VIEWS, f"inline(filter(seeds, {seed_filter_sql}))"
    )
    spans = spans.selectExpr(
        "key",
        "item",
        "item_words",
        "verbatim",
        f"{align_to_item_sql('words')} AS found",
        f"{align_to_item_sql('template')} AS found_kinds",
    )
    pairs = Lookup(items, ["item"]).join(spans, spread_by=["key"])

    token_matches_sql = (
        "IF(verbatim, words[i] <=> get(found, i), template[i] <=> get(found_kinds, i))"
    )
    matched_range_sql = "(miss, next_miss) -> IF(next_miss - miss > width, sequence(miss + 1, next_miss - 1), array())"
    covered_sql = f"flatten(zip_with(array_prepend(misses, -1), array_append(misses, item_words), {matched_range_sql}))"
    slot_sql = "struct(template[i] AS kinds, words[i] AS given, found[i] AS found)"
    return (
        pairs.withColumn(
            "misses",
            F.expr(
                f"filter(sequence(0, item_words - 1), i -> NOT {token_matches_sql})"
            ),
        )
        .withColumn("covered", F.expr(covered_sql))
        .selectExpr(
            "key",
            "item_id",
            "item",
            "item_words",
            "covered",
            f"filter(covered, i -> verbatim OR NOT template[i] {_IN_PLACEHOLDERS_SQL}) AS literal",
            f"array_distinct(transform(filter(covered, i -> template[i] {_IN_PLACEHOLDERS_SQL}), i -> {slot_sql})) AS slots",
        )
    )
