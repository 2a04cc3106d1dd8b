"""Tests that sketch and sample estimates are within their error bounds of the exact values."""

import bisect
import math
from collections import Counter, defaultdict
from statistics import mean

import pytest

from annals.estimates.sampling import draw_stratified_sample
from annals.estimates.sketches import (
    estimate_amount_quantiles,
    find_frequent_products,
    estimate_reach,
    store_reach_sketches,
)
from annals.sinks.table import Table
from annals.sources.records import read_general_payments
from tests.compare import collect_sorted_rows


@pytest.fixture(params=["odd", "large"])
def payments(request, spark, odd_dir):
    """Return edge-case payments, or a synthetic dataset large enough to force every sketch to approximate."""
    if request.param == "odd":
        return read_general_payments(spark, odd_dir)
    return spark.range(200_000).selectExpr(
        "id AS row_id",
        "string(id) AS record_id",
        "int(2020 + id % 2) AS year",
        "IF(id % 3 = 0, 'big', string(id % 101)) AS payer_id",
        "string(id % 70001) AS profile_id",
        "IF(id % 3 = 0, NULL, string(id % 5)) AS nature_of_payment",
        "CAST((hash(id) % 1000000) / 100 AS decimal(18,2)) AS amount",
        "string(floor(1 / sqrt((pmod(hash(id, 1), 100000) + 1) / 100000))) AS product_name_1",
        "string(id) AS product_name_2",
        "string(NULL) AS product_name_3",
    )


def test_yearly_and_overall_reach_are_within_error_bounds(spark, payments, tmp_path):
    recipients = defaultdict(set)
    payment_counts = Counter()
    for payer, year, recipient in collect_sorted_rows(
        payments.select("payer_id", "year", "profile_id").dropna()
    ):
        for key in ((payer, year), (payer, None)):
            recipients[key].add(recipient)
            payment_counts[key] += 1
    sketch_table = Table(spark, str(tmp_path), ("year",))
    store_reach_sketches(payments, sketch_table)
    store_reach_sketches(payments.filter("year = 2021"), sketch_table)

    actual = collect_sorted_rows(estimate_reach(sketch_table.read()))
    assert {row[:2]: row[2] for row in actual} == payment_counts
    errors = [
        (abs(row[3] - len(recipients[row[:2]])), len(recipients[row[:2]]))
        for row in actual
    ]
    assert all(error <= max(2, 0.1 * exact) for error, exact in errors)
    assert mean(error / exact for error, exact in errors) <= 0.03


def test_quantiles_are_observed_amounts_within_rank_tolerance(payments):
    amounts = defaultdict(list)
    for amount, payer in collect_sorted_rows(
        payments.select("amount", "payer_id").dropna()
    ):
        amounts[payer].append(amount)
        amounts[None].append(amount)
    actual = collect_sorted_rows(estimate_amount_quantiles(payments))
    assert len(actual) == 4 * len(amounts)
    for payer, percentile, count, amount in actual:
        sorted_amounts = amounts[payer]
        min_rank = bisect.bisect_left(sorted_amounts, amount) + 1
        max_rank = bisect.bisect_right(sorted_amounts, amount)
        tolerance = 1 + 0.005 * count
        assert count == len(sorted_amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_finds_all_frequent_products_with_counts_within_error_bounds(payments):
    mentions = defaultdict(Counter)
    columns = ("year", "product_name_1", "product_name_2", "product_name_3")
    for year, *names in collect_sorted_rows(
        payments.filter("year IS NOT NULL"), *columns
    ):
        mentions[year].update(
            {(name or "").strip(" ").upper() for name in names} - {""}
        )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(find_frequent_products(payments))
    }
    for year, counts in mentions.items():
        total = counts.total()
        assert all(
            (year, name) in actual for name, n in counts.items() if n >= 0.005 * total
        )
    for (year, name), (estimate, total) in actual.items():
        assert total == mentions[year].total()
        assert mentions[year][name] >= 0.004 * total
        assert abs(estimate - mentions[year][name]) <= 0.001 * total


def test_stratified_sample_has_exact_sizes_and_is_uniform_and_deterministic(payments):
    strata = defaultdict(list)
    for row_id, *stratum in collect_sorted_rows(
        payments, "row_id", "year", "nature_of_payment"
    ):
        strata[tuple(stratum)].append(row_id)
    sample = collect_sorted_rows(draw_stratified_sample(payments))
    sample_sizes = Counter(row[2:4] for row in sample)
    assert sample_sizes == {
        stratum: min(len(ids), max(5, math.ceil(len(ids) / 100)))
        for stratum, ids in strata.items()
    }
    relative_ranks = []
    for row_id, _, year, nature, _, stratum_rows, weight in sample:
        ids = strata[year, nature]
        assert (stratum_rows, weight) == (
            len(ids),
            len(ids) / sample_sizes[year, nature],
        )
        relative_ranks.append((bisect.bisect_left(ids, row_id) + 0.5) / len(ids))
    assert abs(mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(len(relative_ranks))
    assert (
        collect_sorted_rows(draw_stratified_sample(payments.repartition(3))) == sample
    )
    assert collect_sorted_rows(draw_stratified_sample(payments, seed=1)) != sample
