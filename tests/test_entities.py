"""Tests for profile and payer entity resolution and column rename detection. All names are fictional."""

import itertools
import math
import random
import re

import pytest

from annals.entities.payers import _find_candidate_pairs, group_payer_families
from annals.entities.people import match_duplicate_profiles
from annals.quality.renames import suggest_legacy_names
from annals.runtime import local_frame
from tests.brute_force import edit_distance, read_rows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.odd_tables import write_edge_case_tables, write_table


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_duplicate_profiles_match_brute_force(spark, no_broadcast, request, folder):
    data_dir = request.getfixturevalue(folder)
    profiles = {}
    for row in read_rows(data_dir, "recipient_profiles"):
        first_name, last_name, zip_code = (
            (row[c] or "").strip(" ") for c in ("first_name", "last_name", "zip")
        )
        associated_ids = {
            row["associated_profile_id_1"],
            row["associated_profile_id_2"],
        }
        if first_name and last_name and re.match("[0-9]{5}", zip_code):
            profiles[row["profile_id"]] = (
                zip_code[:5],
                f"{first_name} {last_name}".lower(),
                associated_ids,
            )
    expected = [
        (a, b, profiles[a][0], distance, a in profiles[b][2] or b in profiles[a][2])
        for a, b in itertools.combinations(sorted(profiles), 2)
        if profiles[a][0] == profiles[b][0]
        and (distance := edit_distance(profiles[a][1], profiles[b][1])) <= 2
    ]
    assert expected
    assert_same_rows(
        collect_sorted_rows(match_duplicate_profiles(spark, data_dir)), expected
    )


def test_payer_family_requires_two_matching_signals(spark, tmp_path):
    payers = {
        "1": ("Zorvex Labs, Inc.", ["Alpha", "Beta", "Gamma"], "abcdef"),
        "2": ("ZORVEX PHARMA", [" alpha "], "x"),
        "3": ("Zorvex Holdings LLC", [None], "abc"),
        "4": ("Bought Out Ltd", ["Beta", "Gamma"], "de"),
        "5": ("Zorvex Surgical", ["Other"], "yz"),
        "6": ("Rival Labs, Inc.", ["Gamma"], "abcd"),
        "7": (None, [None], [None]),
    }
    rows = [
        {
            "payer_id": payer,
            "payer_name": name,
            "product_name_1": product,
            "profile_id": recipient,
        }
        for payer, (name, products, recipients) in payers.items()
        for product, recipient in itertools.product(products, recipients)
    ]
    write_edge_case_tables(tmp_path, empty=True)
    write_table(
        tmp_path, "general_records", [{**row, "file_name": "f"} for row in rows]
    )
    families_df = group_payer_families(spark, str(tmp_path))
    assert collect_sorted_rows(
        families_df, "payer_id", "family_id", "family_name", "family_size"
    ) == [
        *((payer, "1", "Zorvex Labs, Inc.", 4) for payer in "1234"),
        *((payer, payer, payers[payer][0], 1) for payer in "567"),
    ]


def test_payer_family_is_unaffected_by_unrelated_large_payer(
    spark, no_broadcast, tmp_path
):
    payers = {
        "1": ("Zorvex Labs", ["Alpha", "Beta"], "abc"),
        "2": ("Bought Out Ltd", ["Alpha", "Beta"], "abd"),
        "3": ("Giant Inc", [f"Other {i}" for i in range(9)], "abcdefghijk"),
    }
    rows = [
        {
            "file_name": "f",
            "payer_id": payer,
            "payer_name": name,
            "product_name_1": product,
            "profile_id": recipient,
        }
        for payer, (name, products, recipients) in payers.items()
        for product, recipient in itertools.product(products, recipients)
    ]
    write_edge_case_tables(tmp_path, empty=True)
    write_table(tmp_path, "general_records", rows)
    families_df = group_payer_families(spark, str(tmp_path))
    assert collect_sorted_rows(families_df, "payer_id", "family_id") == [
        ("1", "1"),
        ("2", "1"),
        ("3", "3"),
    ]


def test_candidate_pairs_exclude_payers_sharing_only_one_product(spark):
    grid = {
        f"{row}/{column}": (f"row {row}", f"column {column}")
        for row in range(12)
        for column in range(12)
    }
    products_by_payer = grid | {"twin": grid["3/4"]}
    rows = [
        (payer, "product", item, "", 2)
        for payer, items in products_by_payer.items()
        for item in items
    ]
    payer_items_df = local_frame(
        spark,
        rows,
        "payer_id string, kind string, item string, scope string, size bigint",
    )
    assert collect_sorted_rows(
        _find_candidate_pairs(payer_items_df), "payer_id", "partner"
    ) == [("3/4", "twin")]


def test_payer_families_match_brute_force(spark, no_broadcast, tmp_path):
    rng, payers = random.Random(0), {}
    for i in range(150):
        product_count = rng.choice([1, 2, 3, 7, 10, 64, 65, 90])
        products = {
            f"P{n}" for n in rng.sample(range(2 * product_count + 4), product_count)
        }
        recipients = {
            f"{i % 25}-{n}" for n in rng.sample(range(12), rng.choice([1, 2, 4, 8]))
        }
        payers[f"{i:03}"] = (f"Brand{rng.randrange(200)} Inc", products, recipients)

    def has_min_overlap(left: set, right: set) -> bool:
        return len(left & right) >= max(
            2, math.ceil(3 * min(len(left), len(right)) / 10)
        )

    family_ids = {payer: payer for payer in payers}
    for (a, left), (b, right) in itertools.combinations(payers.items(), 2):
        same_brand = left[0] == right[0]
        if (
            same_brand
            and left[1] & right[1]
            or has_min_overlap(left[2], right[2])
            and (same_brand or has_min_overlap(left[1], right[1]))
        ):
            merged_roots = {family_ids[a], family_ids[b]}
            family_ids = {
                payer: min(merged_roots) if root in merged_roots else root
                for payer, root in family_ids.items()
            }
    rows = [
        {
            "file_name": "f",
            "payer_id": payer,
            "payer_name": name,
            "product_name_1": product,
            "profile_id": recipient,
        }
        for payer, (name, products, recipients) in payers.items()
        for product, recipient in itertools.zip_longest(
            sorted(products), sorted(recipients)
        )
    ]
    write_edge_case_tables(tmp_path, empty=True)
    write_table(tmp_path, "general_records", rows)
    assert 20 < len(set(family_ids.values())) < 130
    assert collect_sorted_rows(
        group_payer_families(spark, str(tmp_path)), "payer_id", "family_id"
    ) == sorted(family_ids.items())


def test_detects_known_column_renames(spark, sample_dir):
    assert collect_sorted_rows(
        suggest_legacy_names(spark, sample_dir), "dataset", "old_name", "new_name"
    ) == [
        ("general", "physician_profile_id", "profile_id"),
        ("ownership", "physician_profile_id", "profile_id"),
        ("research", "amount", "total_amount_of_payment_usdollars"),
        ("research", "physician_profile_id", "profile_id"),
    ]


def test_rename_detection_requires_similar_name_and_values(spark, tmp_path):
    files = {
        "OP_DTL_GNRL_PGYR2019.csv": [
            "Paid,Day,Town",
            "1.50,01/02/2019,Ur",
            "2.50,,Ur",
            "",
            "x",
        ],
        "OP_DTL_GNRL_PGYR2020.csv": [
            "Paid On,Total Paid,Region",
            "01/02/2020,3.50,Far west",
        ],
    }
    lines = [(name, line) for name, content in files.items() for line in content[1:]]
    write_table(
        tmp_path,
        "csv_files",
        [{"file_name": name, "header": content[0]} for name, content in files.items()],
    )
    write_table(
        tmp_path,
        "csv_lines",
        [
            {"line_id": n, "file_name": name, "line": line}
            for n, (name, line) in enumerate(lines)
        ],
    )
    suggestions_df = suggest_legacy_names(spark, str(tmp_path))
    assert collect_sorted_rows(suggestions_df, "year", "old_name", "new_name") == [
        (2020, "paid", "total_paid")
    ]
