"""Tests that the models outperform naive baselines on held-out rows of a full dataset."""

from statistics import median

import pytest

from areajoin.models.deal_price import learned_deal_price
from areajoin.models.footfall_forecast import learned_footfall_forecast
from areajoin.models.missing_plate import learned_missing_plate
from tests.comparing import ExpectedResults, assert_same_rows, data_folder, collect_rows


@pytest.fixture(scope="module")
def tables() -> ExpectedResults:
    return ExpectedResults(data_folder("sf0.01"))


def test_deal_price_model_halves_median_baseline_error(spark, tables, record_property):
    sales_query = """
        SELECT d.id, plate, amount::DOUBLE / floor_area::DOUBLE FROM deal_info d
        JOIN source_projects USING (source_project_id) WHERE amount > 0 AND floor_area > 0 AND x IS NOT NULL
    """
    train_rows = tables.rows(
        f"{sales_query} AND deal_date < '2024-02-01'", "source_projects"
    )
    holdout_rows = tables.rows(f"{sales_query} AND deal_date >= '2024-02-01'")
    predictions = collect_rows(learned_deal_price(spark, tables.folder))
    assert_same_rows([row[:3] for row in predictions], holdout_rows)

    median_price = median(price for *_, price in train_rows)
    error_ratio = median(abs(row[3] / row[2] - 1) for row in predictions) / median(
        abs(median_price / row[2] - 1) for row in predictions
    )
    record_property("error ratio", error_ratio)
    assert error_ratio <= 0.5


def test_forecast_beats_previous_week_baseline(spark, tables, record_property):
    query = """
        WITH daily AS (
            SELECT plate, create_time::DATE AS day, count(*) AS n FROM sightings WHERE plate <> 0 GROUP BY ALL
        )
        SELECT plate, target::DATE, sum(if(day = target, n, 0)), sum(if(day + 7 = target, n, 0))
        FROM daily, range(DATE '2024-04-22', DATE '2024-04-29', INTERVAL 1 DAY) days(target)
        GROUP BY plate, target HAVING min(day) < '2024-04-22' ORDER BY ALL
    """
    predictions = sorted(collect_rows(learned_footfall_forecast(spark, tables.folder)))
    baseline = tables.rows(query, "sightings")
    assert [row[:3] for row in predictions] == [row[:3] for row in baseline]

    error, baseline_error = (
        sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
        for rows in (predictions, baseline)
    )
    record_property("error ratio", error / baseline_error)
    assert error <= 0.75 * baseline_error


def test_predicted_plates_beat_most_frequent_plate_per_site(
    spark, tables, record_property
):
    query = """
        WITH usual AS (
            SELECT case_id, plate AS guess FROM sightings WHERE plate <> 0 AND create_time < '2024-04-15'
            GROUP BY case_id, plate QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY count(*) DESC, plate) = 1
        )
        SELECT (user_mac, case_id, create_time), plate, guess FROM sightings LEFT JOIN usual USING (case_id)
        WHERE create_time >= '2024-04-15' AND user_mac IS NOT NULL AND case_id IS NOT NULL
    """
    holdout_rows = tables.rows(query, "sightings")
    predictions = collect_rows(learned_missing_plate(spark, tables.folder))
    assert sorted(row[:3] for row in predictions) == sorted(
        {key for key, *_ in holdout_rows}
    )

    predicted = {row[:3]: row[3] for row in predictions}
    correct = sum(predicted[key] == plate for key, plate, _ in holdout_rows)
    baseline_correct = sum(row[1] == row[2] for row in holdout_rows)
    record_property("right and naively right", (correct, baseline_correct))
    assert correct > baseline_correct
