"""Tests for benchmark decontamination. The questions are synthetic."""

import itertools
import random
import re

from annals.llm.decontamination import (
    NAME,
    NUMBER,
    NUMBER_WORDS,
    PRONOUN,
    PRONOUNS,
    QUESTION_WORDS,
    UNIT,
    UNITS,
    WINDOW_WORDS,
    benchmark_contamination,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from annals.runtime import local_frame
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    corpus,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
    read_sample_rows,
)

QUESTION_TEMPLATE = (
    "{} bought {} {} of apples and gave {} of them to {}, "
    "so how many apples does {} still have after meeting {} today?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Alice", 12, "kg", "three", "Bob", "Alice", "Bob"
)
LONG_BENCHMARK_ITEM = generate_text(50, 40)


def benchmark(spark, *items):
    return local_frame(spark, items, "item_id long, text string")


def test_flags_copies_and_consistent_variants(spark, no_broadcast):
    cases = {
        BENCHMARK_ITEM: ([1], False),
        BENCHMARK_ITEM.upper().replace(" ", "!! "): ([1], False),
        QUESTION_TEMPLATE.format("Chen", "7.5", "pounds", 2, "Dana", "Chen", "Dana"): (
            [1],
            True,
        ),
        QUESTION_TEMPLATE.format("Chen", 7, "pounds", 2, "Dana", "Erin", "Fred"): (
            [],
            False,
        ),
        QUESTION_TEMPLATE.format("Chen", 7, "pounds", 2, "Chen", "Chen", "Chen"): (
            [],
            False,
        ),
        " ".join(LONG_BENCHMARK_ITEM.split()[9:22]): ([2], False),
        " ".join(LONG_BENCHMARK_ITEM.split()[9:21]): ([], False),
        LONG_BENCHMARK_ITEM.replace(LONG_BENCHMARK_ITEM.split()[20], "one more word"): (
            [2],
            False,
        ),
        "Name the longest river there": ([3], False),
        "1 1 2 3 5 8 13 21 34 55": ([4], False),
        "9 8 7 6 5 4 3 2 1 0 Yes No": ([], False),
    }
    benchmark_df = benchmark(
        spark,
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, LONG_BENCHMARK_ITEM),
        (3, "Name the longest river there?"),
        (4, "1, 1, 2, 3, 5, 8, 13, 21, 34, 55"),
        (5, None),
        (6, "Yes"),
    )
    docs_df = corpus(
        spark,
        [
            (i, f"{generate_text(i, 20)}. {text} {generate_text(i + 20, 20)}")
            for i, text in enumerate(cases)
        ],
    )
    results = flag_contaminated(docs_df, benchmark_df).orderBy("doc_id").collect()
    assert [(row.item_ids, row.reparameterised) for row in results] == list(
        cases.values()
    )


def test_flags_variants_of_number_heavy_questions(spark):
    race_template = (
        "{} runs {} km in {} minutes. {} runs {} km in {} minutes. Who is faster?"
    )
    wage_template = "{} earns ${} per hour and works {} hours a day, {} days a week. What does {} earn?"
    mean_template = "Find the mean of " + ", ".join(["{}"] * 30)
    benchmark_df = benchmark(
        spark,
        (1, race_template.format("Tom", 5, 20, "Ann", 8, 30)),
        (2, wage_template.format("Sam", 12, 8, 5, "he")),
        (3, "What is 15% of 240 dollars?"),
        (4, mean_template.format(*range(30))),
    )
    race_variant = race_template.format("Raj", 3, 14, "Mia", 9, 41)
    cases = {
        race_variant: ([1], 1.0),
        f"{generate_text(1, 20)}. {race_variant} {generate_text(2, 20)}": ([1], 1.0),
        race_variant.removesuffix(" Who is faster?"): ([1], 14 / 17),
        race_template.format("Raj", 3, 14, "Raj", 9, 41): ([], 0.0),
        wage_template.format("Eva", 31, 6, 4, "she"): ([2], 1.0),
        wage_template.format("Eva", 31, 6, 4, "she").removeprefix("Eva earns "): (
            [2],
            18 / 20,
        ),
        "What is 35 percent of 80 euros?": ([3], 1.0),
        "It is 35 percent of 80 euros.": ([], 0.0),
        mean_template.format(*range(100, 130)): ([4], 1.0),
        "a table of " + " ".join(map(str, range(100, 120))): ([], 0.0),
        " ".join(map(str, range(100, 200))): ([], 0.0),
    }
    results = (
        flag_contaminated(corpus(spark, list(enumerate(cases))), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.item_ids, row.coverage) for row in results] == list(cases.values())
    assert all(row.reparameterised == row.contaminated for row in results)


def test_edge_case_rows_keep_all_columns(spark):
    contaminated_rows = [
        (10, BENCHMARK_ITEM),
        (10, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
    ]
    docs_df = corpus(spark, [*make_edge_case_rows(), *contaminated_rows])
    benchmark_df = benchmark(spark, (None, BENCHMARK_ITEM))
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(corpus(spark, make_edge_case_rows()))
    assert collect_sorted_rows(
        flag_contaminated(docs_df, benchmark_df).filter("contaminated"), "doc_id"
    ) == [(None,), (10,), (10,)]


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            corpus(spark, []), benchmark(spark, (1, BENCHMARK_ITEM))
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(corpus(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark))
        .first()
        .contaminated
    )


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    def normalise(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalise(row.text)
        for row in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()
    ]
    docs = [
        (doc_id, normalise(text))
        for doc_id, text in read_sample_rows(spark, sample_dir)
    ]
    report_df = benchmark_contamination(spark, sample_dir)
    expected = sorted(
        (doc_id,) for doc_id, text in docs if any(item in text for item in items)
    )
    assert (
        expected
        and collect_sorted_rows(report_df.filter("contaminated"), "doc_id") == expected
    )
    assert not uses_python_udf(report_df)


def test_short_items_and_scripts_without_spaces(spark):
    chinese = "小明有{}个苹果，他给了小红{}个，请问他还剩下多少个苹果？"
    thai = "เมืองหลวงของประเทศคืออะไร"
    texts = [
        chinese.format(12, 5),
        thai,
        "Define quantum entanglement.",
        " Photosynthesis\n",
        "?!",
        " ",
        "1.2" * 40,
    ]
    cases = {
        f"今天的练习如下{texts[0]}请写出答案": [0],
        f"练习{chinese.format(30, 7)}": [0],
        "小明今天很高兴，因为他的苹果很甜。": [],
        f"คำถาม{thai}ตอบ": [1],
        f"{generate_text(1, 20)} {texts[2]} {generate_text(2, 20)}": [2],
        "DEFINE quantum entanglement!": [2],
        f"{generate_text(3, 20)} they define quantum entanglement {generate_text(4, 20)}": [],
        f"{generate_text(5, 20)}\n Photosynthesis\r\n{generate_text(6, 20)}": [3],
        "Photosynthesis is how plants feed, and Photosynthesis needs light.": [],
        "?!": [4],
        "Really?!": [],
        " ": [],
        "1.2" * 40: [6],
    }
    result_df = flag_contaminated(
        corpus(spark, list(enumerate(cases))), benchmark(spark, *enumerate(texts))
    )
    assert [row.item_ids for row in result_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def find_reference_match(text: str, item: str) -> tuple[int, bool] | None:
    """Match an item against a text at every offset; return (matched word count, reparameterised), or None if no leak."""

    def tokenise(raw_text: str) -> list[tuple[str, str]]:
        words_by_kind = {NUMBER: NUMBER_WORDS, UNIT: UNITS, PRONOUN: PRONOUNS}
        kind_by_word = {
            word: kind for kind, words in words_by_kind.items() for word in words
        }
        return [
            (
                word.lower(),
                kind_by_word.get(
                    word.lower(),
                    NUMBER if word.isdigit() else word if word.islower() else NAME,
                ),
            )
            for word in raw_text.split()
        ]

    doc_tokens = dict(enumerate(tokenise(text)))
    item_tokens = tokenise(item)
    matched_positions = set()
    literal_positions = set()
    reparameterised = False
    window_size = min(len(item_tokens), WINDOW_WORDS)
    is_slot = [kind.startswith("<") for _, kind in item_tokens]
    for token_field, offset in itertools.product(
        (0, 1), range(-len(item_tokens), len(doc_tokens))
    ):
        is_match = [
            doc_tokens.get(i + offset, "  ")[token_field] == token[token_field]
            for i, token in enumerate(item_tokens)
        ]
        windows = [
            range(i, i + window_size)
            for i in range(len(item_tokens) - window_size + 1)
            if all(is_match[i : i + window_size])
        ]
        covered = set().union(*windows)
        covered_literals = {i for i in covered if token_field == 0 or not is_slot[i]}
        slots = {
            (item_tokens[i][1], item_tokens[i][0], doc_tokens[i + offset][0])
            for i in covered
            if is_slot[i]
        }
        name_pairs, quantity_pairs = (
            [slot[1:] for slot in slots if slot[0] in kinds]
            for kinds in ([NAME], [NUMBER, UNIT])
        )
        num_substitutions = sum(
            item_word != doc_word for _, item_word, doc_word in slots
        )
        is_one_to_one = (
            len(name_pairs)
            == len(dict(name_pairs))
            == len({doc_word for _, doc_word in name_pairs})
        )
        is_same_question = len(covered_literals) >= 4 or all(
            a == b for a, b in name_pairs if a in QUESTION_WORDS
        )
        if (
            covered_literals
            and is_one_to_one
            and is_same_question
            and len(quantity_pairs) - len(dict(quantity_pairs))
            <= 0.2 * num_substitutions
        ):
            matched_positions = matched_positions | covered
            literal_positions = literal_positions | covered_literals
            reparameterised = reparameterised or num_substitutions > 0
    is_leak = (
        len(matched_positions) >= 13
        and len(literal_positions) >= 4
        or len(matched_positions) / len(item_tokens) >= 0.8
    )
    return (len(matched_positions), reparameterised) if is_leak else None


def test_find_leaks_matches_brute_force(spark):
    rng = random.Random(0)
    vocabularies = [
        words.split()
        for words in (
            "1 2 3 ten",
            "kg miles days",
            "Ann Bob Cy Who",
            "he she",
            "has of and to a",
        )
    ]
    items = [
        [rng.choice(rng.choices(vocabularies, [2, 1, 1, 1, 5])[0]) for _ in range(n)]
        for n in range(4, 26)
    ]

    def make_variant(item: list[str]) -> list[str]:
        substitutions = {
            a: b
            for vocab in vocabularies[:4]
            for a, b in zip(vocab, rng.sample(vocab, len(vocab)), strict=True)
        }
        words = (
            [substitutions.get(word, word) for word in item]
            if rng.random() < 0.7
            else list(item)
        )
        for position in rng.sample(range(len(words)), rng.randrange(3)):
            words[position] = rng.choice(
                rng.choice(
                    [
                        *(vocab for vocab in vocabularies if words[position] in vocab),
                        ["other"],
                    ]
                )
            )
        return words[rng.choice([0, 0, 1, 3]) :]

    rows = [
        (
            doc_id,
            " ".join(make_variant(rng.choice(items)) + make_variant(rng.choice(items))),
        )
        for doc_id in range(150)
    ]
    item_rows = list(enumerate(map(" ".join, items)))
    pairs = (
        (doc_id, item_id, find_reference_match(text, item))
        for doc_id, text in rows
        for item_id, item in item_rows
    )
    expected = [(doc_id, item_id, *match) for doc_id, item_id, match in pairs if match]
    leaks_df = find_leaks(corpus(spark, rows), benchmark(spark, *item_rows))
    assert 100 < len(expected) < 250
    columns = "int(split(key, ':')[0])", "item_id", "matched_words", "reparameterised"
    assert_same_rows(collect_sorted_rows(leaks_df.selectExpr(*columns)), expected)
