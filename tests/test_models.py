"""Tests that the models beat simple baselines on the holdout year without target leakage."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from annals.models.disputes import dispute_risks
from annals.models.forecast import forecast_totals
from annals.models.nature import classify_natures
from annals.models.segments import segment_people
from annals.sources.records import read_general_payments
from tests.compare import collect_sorted_rows


@pytest.fixture
def payments(spark, sample_dir):
    return read_general_payments(spark, sample_dir)


@pytest.fixture
def odd_payments(spark, odd_dir):
    return read_general_payments(spark, odd_dir)


def override_latest_year_values(payments, column: str, value_expr: str):
    return payments.withColumn(
        column, F.expr(f"IF(year >= 2022, {value_expr}, {column})")
    )


def test_nature_classifier_beats_majority_class_baseline(payments):
    train_labels_df = (
        payments.filter("year < 2022").select("nature_of_payment").dropna()
    )
    [((majority_class,), _)] = Counter(
        collect_sorted_rows(train_labels_df)
    ).most_common(1)
    predictions = collect_sorted_rows(classify_natures(payments))
    labeled_rows = [row for row in predictions if row[1] is not None]
    assert len(labeled_rows) >= 1000
    assert (
        sum(row[1] != row[2] for row in labeled_rows)
        <= sum(row[1] != majority_class for row in labeled_rows) / 2
    )

    masked_predictions = collect_sorted_rows(
        classify_natures(
            override_latest_year_values(payments, "nature_of_payment", "'Other'")
        )
    )
    assert [row[2] for row in masked_predictions] == [row[2] for row in predictions]


def test_edge_case_rows_are_classified_unless_training_set_is_empty(odd_payments):
    train_labels_df = (
        odd_payments.filter("year < 2022").select("nature_of_payment").dropna()
    )
    predictions = collect_sorted_rows(classify_natures(odd_payments))
    assert len(predictions) == odd_payments.count() - train_labels_df.count()
    assert {(row[2],) for row in predictions} <= set(
        collect_sorted_rows(train_labels_df)
    )
    assert all(0 <= row[3] <= 1 for row in predictions)
    assert {
        row[2:] for row in collect_sorted_rows(classify_natures(odd_payments, 1900))
    } == {(None, None)}


def test_nature_classifier_tolerates_high_cardinality_label_noise(payments):
    noisy_label = F.expr(
        "IF(year < 2022 AND row_id % 8 = 0, concat('stray ', row_id), nature_of_payment)"
    )
    noisy_df = payments.withColumn("nature_of_payment", noisy_label)
    train_labels_df = (
        noisy_df.filter("year < 2022").select("nature_of_payment").dropna()
    )
    predictions = collect_sorted_rows(classify_natures(noisy_df))
    assert (
        train_labels_df.distinct().count() > 1000
        and len(predictions) == payments.count() - train_labels_df.count()
    )
    assert all(row[2] is not None and 0 < row[3] <= 1 for row in predictions)
    assert sum(row[1] == row[2] for row in predictions) > len(predictions) / 2


def test_dispute_risks_meet_auc_threshold_and_are_calibrated(payments):
    predictions = collect_sorted_rows(dispute_risks(payments))
    disputed, undisputed = (
        np.array([r[2] for r in predictions if r[1] is label])
        for label in (True, False)
    )
    auc = (disputed[:, None] > undisputed).mean() + (
        disputed[:, None] == undisputed
    ).mean() / 2
    assert auc >= 0.7
    assert 0.5 <= (disputed.sum() + undisputed.sum()) / len(disputed) <= 2

    masked_predictions = collect_sorted_rows(
        dispute_risks(override_latest_year_values(payments, "dispute_status", "'Yes'"))
    )
    assert [row[2] for row in masked_predictions] == pytest.approx(
        [row[2] for row in predictions], abs=1e-6
    )


@pytest.mark.parametrize("status", ["dispute_status", "'No'", "string(NULL)"])
def test_edge_case_rows_get_risk_scores_for_any_label_distribution(
    odd_payments, status
):
    predictions = collect_sorted_rows(
        dispute_risks(odd_payments.withColumn("dispute_status", F.expr(status)))
    )
    assert len(predictions) == odd_payments.filter("year >= 2022").count()
    assert all(0 < row[2] < 1 for row in predictions)


def test_forecasts_beat_previous_year_baseline(payments):
    forecasts = collect_sorted_rows(forecast_totals(payments))
    previous, actual, predicted = np.log1p(
        np.array([r[1:] for r in forecasts], float).clip(0)
    ).T
    assert len(forecasts) >= 500
    assert np.linalg.norm(predicted - actual) <= 0.95 * np.linalg.norm(
        previous - actual
    )

    forecasts_without_holdout = collect_sorted_rows(
        forecast_totals(payments.filter("year < 2022"))
    )
    assert [row[3] for row in forecasts_without_holdout] == pytest.approx(
        [row[3] for row in forecasts]
    )


@pytest.mark.parametrize("years", ["true", "year >= 2021"])
def test_edge_case_profiles_get_forecasts_and_exact_totals(odd_payments, years):
    valid_df = odd_payments.filter(years).dropna(subset=["profile_id", "year"])
    totals = Counter()
    for profile_id, year, amount in collect_sorted_rows(
        valid_df, "profile_id", "year", "amount"
    ):
        totals[profile_id, year] += amount or 0
    profile_ids = sorted({profile_id for profile_id, year in totals if year < 2022})
    forecasts = collect_sorted_rows(forecast_totals(odd_payments.filter(years)))
    assert [row[:3] for row in forecasts] == [
        (p, totals[p, 2021], totals[p, 2022]) for p in profile_ids
    ]
    assert all(math.isfinite(row[3]) and row[3] >= 0 for row in forecasts)


def test_segments_have_low_within_cluster_variance(payments):
    results = np.array(
        [row[1:] for row in collect_sorted_rows(segment_people(payments))], float
    )
    features = np.column_stack([np.log1p(results[:, :3].clip(0)), results[:, 3]])
    features, segments = (features - features.mean(0)) / features.std(0), results[
        :, 4
    ].astype(int)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(features)), segments].sum()
        <= 0.3 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.9


@pytest.mark.parametrize(
    "people", ["profile_id IS NOT NULL", "profile_id = '000000001'"]
)
def test_edge_case_profiles_get_segments_and_exact_metrics(odd_payments, people):
    rows = collect_sorted_rows(
        odd_payments.filter(people),
        "profile_id",
        "amount",
        "payer_id",
        "nature_of_payment",
    )
    actual = collect_sorted_rows(segment_people(odd_payments.filter(people)))
    assert [row[0] for row in actual] == sorted({row[0] for row in rows})
    for (
        profile_id,
        payment_count,
        total_amount,
        payer_count,
        meal_share,
        segment,
    ) in actual:
        profile_rows = [row for row in rows if row[0] == profile_id]
        assert (payment_count, total_amount) == (
            len(profile_rows),
            sum(row[1] or 0 for row in profile_rows),
        )
        assert payer_count == len({row[2] for row in profile_rows} - {None})
        assert meal_share == sum(row[3] == "Meals" for row in profile_rows) / len(
            profile_rows
        )
        assert segment in range(5)


def test_earliest_year_of_history_affects_forecast(payments):
    profile_years_df = payments.select("profile_id", "year").dropna()
    profile_id, year = profile_years_df.orderBy("year", "profile_id").first()
    is_target_profile = F.col("profile_id") == profile_id
    inflated_df = payments.withColumn(
        "amount",
        F.when(is_target_profile & (F.col("year") == year), 10**9).otherwise(
            F.col("amount")
        ),
    )
    baseline_forecast, inflated_forecast = (
        forecast_totals(df).filter(is_target_profile).first().predicted_total
        for df in (payments, inflated_df)
    )
    assert year < 2017 and inflated_forecast > 1.05 * baseline_forecast


@pytest.mark.parametrize("fit", [dispute_risks, segment_people])
def test_fit_raises_when_not_converged(payments, fit):
    with pytest.raises(RuntimeError, match="not converged"):
        fit(payments, max_iterations=2)
