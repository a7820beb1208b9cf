"""Trained models outperform simple baselines on held-out data, without data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from brokerlake.learning.districts import district_imputation, impute_districts
from brokerlake.learning.dormancy import agent_dormancy_risk, predict_dormancy
from brokerlake.learning.forecast import area_volume_forecast, forecast_volumes
from brokerlake.learning.segments import (
    SHARE_COLUMN_TO_FEED,
    agent_segments,
    segment_agents,
)
from brokerlake.models.fact import AGENT_COL, read_fact
from tests.support import assert_same_rows, delivery, rows, run_sql

CUT_OFF = date(2024, 1, 1)

DORMANCY_OUTCOMES = """
-- uses: stamped_fact
SELECT agent_registration_number,
       count(*) FILTER (year(transaction_date) = 2023) AS recent_count,
       count(*) FILTER (year(transaction_date) = 2024) = 0 AS went_dormant
FROM stamped_fact GROUP BY 1 HAVING recent_count > 0
"""

MONTHLY_COUNTS = """
-- uses: stamped_fact
SELECT feed, area, make_date(2024, n, 1) AS month_start,
       count(*) FILTER (year(transaction_date) = 2024 AND month(transaction_date) = n) AS actual,
       count(*) FILTER (year(transaction_date) = 2023 AND month(transaction_date) = n) AS year_ago
FROM (SELECT *, unnest(range(1, 13)) AS n FROM stamped_fact WHERE area IS NOT NULL)
GROUP BY feed, area, n HAVING bool_or(year(transaction_date) = 2023)
"""

MOST_COMMON_BY_LOCATION = """
-- uses: stamped_fact
SELECT feed, transaction_id, property_district_number AS known_district,
       mode(property_district_number) FILTER (transaction_date < '2024-01-01')
           OVER (PARTITION BY property_general_location) AS predicted_district
FROM stamped_fact WHERE hdb_or_private = 'private'
QUALIFY (known_district IS NOT NULL AND transaction_date < '2024-01-01') IS NOT TRUE
"""


@pytest.fixture(scope="module")
def fact(spark, sample):
    return read_fact(spark, sample)


def roc_auc(scores, labels) -> float:
    positive = scores[labels].to_numpy()[:, None]
    negative = scores[~labels].to_numpy()
    return np.mean((positive > negative) + (positive == negative) / 2)


def test_segments_have_lower_inertia_than_grouping_by_main_feed(spark, sample, fact):
    result_df = agent_segments(spark, sample)
    agents = result_df.toPandas()
    shares = agents[list(SHARE_COLUMN_TO_FEED)]

    def centroid_distances(labels):
        return np.linalg.norm(shares - shares.groupby(labels).transform("mean"), axis=1)

    assert set(agents.segment) == set(range(5))
    assert agents.transaction_count.min() >= 10 and np.allclose(shares.sum(axis=1), 1)
    assert np.allclose(
        agents.distance, centroid_distances(agents.segment), rtol=0, atol=1e-12
    )
    assert np.sum(agents.distance**2) < np.sum(
        centroid_distances(shares.idxmax(axis=1)) ** 2
    )
    assert rows(segment_agents(fact.repartition(3))) == rows(result_df)


def test_agents_with_equal_shares_form_one_segment(spark, source):
    source_dir = source(
        hdb_resale=[delivery(f"{agent}{n}", agent) for agent in "ab" for n in range(10)]
    )
    assert (
        rows(agent_segments(spark, source_dir), "segment", "distance") == [(0, 0.0)] * 2
    )


def test_dormancy_risk_beats_volume_baseline_without_leakage(spark, sample, fact):
    result_df = agent_dormancy_risk(spark, sample)
    assert_same_rows(result_df.drop("risk"), run_sql(sample, DORMANCY_OUTCOMES))
    agents = result_df.toPandas()
    assert agents.risk.between(0, 1).all()
    baseline_auc = roc_auc(-agents.recent_count, agents.went_dormant)
    assert roc_auc(agents.risk, agents.went_dormant) > baseline_auc

    without_holdout_df = predict_dormancy(
        fact.where(col("transaction_date") < CUT_OFF), 2023
    )
    assert rows(without_holdout_df, AGENT_COL, "risk") == rows(
        result_df, AGENT_COL, "risk"
    )


def test_dormancy_risk_without_history_falls_back_to_volume(spark, source):
    source_dir = source(
        hdb_resale=[delivery("a", "busy"), delivery("b", "busy"), delivery("c", "rare")]
    )
    risk = dict(rows(agent_dormancy_risk(spark, source_dir), AGENT_COL, "risk"))
    assert 0 < risk["busy"] < risk["rare"] < 1


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample, fact):
    result_df = area_volume_forecast(spark, sample)
    assert_same_rows(result_df.drop("forecast"), run_sql(sample, MONTHLY_COUNTS))
    months = result_df.toPandas()
    assert np.isfinite(months.forecast).all() and (months.forecast >= 0).all()
    assert (months.forecast - months.actual).abs().sum() < 0.9 * (
        months.year_ago - months.actual
    ).abs().sum()

    without_holdout_df = forecast_volumes(
        fact.where(col("transaction_date") < CUT_OFF), 2024
    )
    assert rows(without_holdout_df.drop("actual")) == rows(result_df.drop("actual"))


def test_forecast_is_exact_for_stable_seasonality(spark, source):
    volume_by_month = {1: 3, 7: 1}
    transactions = [
        delivery(
            f"{year}-{month}-{n}", town="ALDER", transactiondate=f"{year}-0{month}-15"
        )
        for year in (2022, 2023)
        for month, volume in volume_by_month.items()
        for n in range(volume)
    ]
    forecast = rows(
        area_volume_forecast(spark, source(hdb_resale=transactions)),
        "month_start",
        "forecast",
    )
    assert forecast == [
        (date(2024, n, 1), pytest.approx(volume_by_month.get(n, 0)))
        for n in range(1, 13)
    ]


def test_older_years_contribute_to_seasonality(spark, source):
    transactions = [
        delivery(day, town="ALDER", transactiondate=day)
        for day in ("2023-01-15", "2015-07-15")
    ]
    forecast = dict(
        rows(
            area_volume_forecast(spark, source(hdb_resale=transactions)),
            "month_start",
            "forecast",
        )
    )
    assert (
        forecast[date(2024, 2, 1)]
        == 0
        < forecast[date(2024, 7, 1)]
        < forecast[date(2024, 1, 1)]
    )


def test_imputation_beats_location_mode_baseline_without_leakage(sample, fact):
    private_df = fact.where("hdb_or_private = 'private'")
    result_df = impute_districts(private_df, CUT_OFF)
    predictions = rows(result_df)
    baseline = rows(run_sql(sample, MOST_COMMON_BY_LOCATION))
    assert [row[:3] for row in predictions] == [row[:3] for row in baseline]
    assert all(predicted is not None for *_, predicted in predictions)
    assert sum(row[2] == row[3] for row in predictions) > sum(
        row[2] == row[3] for row in baseline
    )

    training_labels = when(
        col("transaction_date") < CUT_OFF, col("property_district_number")
    )
    without_holdout_df = impute_districts(
        private_df.withColumn("property_district_number", training_labels), CUT_OFF
    )
    assert rows(without_holdout_df.drop("known_district")) == rows(
        result_df.drop("known_district")
    )


@pytest.mark.parametrize(
    "cut_off, expected",
    [(CUT_OFF, {"stranger": 1, "local": 2}), (date(2000, 1, 1), {})],
)
def test_imputation_handles_unseen_locations_and_empty_training_set(
    spark, source, cut_off, expected
):
    training = [
        delivery("a", district="1"),
        delivery("b", district="1"),
        delivery("c", "R2", district="2"),
    ]
    unseen = [
        delivery(*args, generallocation="New")
        for args in (("stranger", "R9"), ("local", "R2"))
    ]
    result_df = impute_districts(
        read_fact(spark, source(private_sale=training + unseen)), cut_off
    )
    assert (
        dict(rows(result_df.select("transaction_id", "predicted_district").dropna()))
        == expected
    )


def test_segments_on_edge_case_data(spark, odd):
    agents = segment_agents(read_fact(spark, odd), min_deals=1).toPandas()
    shares = agents[list(SHARE_COLUMN_TO_FEED)]
    centroids = shares.groupby(agents.segment).transform("mean")
    assert agents.transaction_count.sum() == read_fact(spark, odd).count()
    assert np.allclose(agents.distance, np.linalg.norm(shares - centroids, axis=1))


def test_dormancy_risk_on_edge_case_data(spark, odd):
    result_df = agent_dormancy_risk(spark, odd)
    assert_same_rows(
        result_df.where("risk BETWEEN 0 AND 1").drop("risk"),
        run_sql(odd, DORMANCY_OUTCOMES),
    )


def test_forecast_on_edge_case_data(spark, odd):
    result_df = area_volume_forecast(spark, odd).where("forecast BETWEEN 0 AND 100")
    assert_same_rows(result_df.drop("forecast"), run_sql(odd, MONTHLY_COUNTS))


def test_imputation_on_edge_case_data(spark, odd):
    result_df = district_imputation(spark, odd).dropna(subset="predicted_district")
    expected = run_sql(odd, MOST_COMMON_BY_LOCATION).drop_columns("predicted_district")
    assert_same_rows(result_df.drop("predicted_district"), expected)
