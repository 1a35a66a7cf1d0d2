"""Tests that the models beat naive baselines on held-out rows, avoid data leakage and are deterministic."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import median

import numpy as np
import pytest

from areajoin.functions.coordinates import units
from areajoin.models.activity_centres import learned_activity_centres
from areajoin.models.cycle_outlines import learned_cycle_outlines
from areajoin.models.deal_price import learned_deal_price
from areajoin.models.footfall_forecast import forecast, learned_footfall_forecast
from areajoin.models.missing_plate import learned_missing_plate
from tests import brute
from tests.comparing import collect_rows
from tests.town import sighting_row, square, write_tables

# Plate n is the unit square that starts at longitude n.
ADJACENT_PLATE_VERTICES = [
    (n, float(x), float(y), i)
    for n in range(1, 21)
    for i, (x, y) in enumerate(square(n, 0, 1))
]
FIRST_DAY = datetime(2024, 3, 4)
NULL_AREAS = (None,) * 4


def run(model, spark, folder, **tables) -> list[tuple]:
    return sorted(
        collect_rows(
            model(
                spark,
                write_tables(
                    folder, {"plate_coordinates": ADJACENT_PLATE_VERTICES, **tables}
                ),
            )
        )
    )


def test_activity_centres_are_cluster_centroids(spark, tables):
    query = """
        SELECT city, list([x / 1e12, y / 1e12]) FROM current_estimates JOIN plates ON plate = plate_id
        JOIN districts USING (district_id) WHERE place = 'work' AND city IS NOT NULL GROUP BY ALL
    """
    workplaces = {
        city: np.array(points)
        for city, points in tables.rows(query, "current_estimates")
    }
    actual = sorted(collect_rows(learned_activity_centres(spark, tables.folder)))
    assert {row[0] for row in actual} == workplaces.keys()
    for city, points in workplaces.items():
        rows = [row[1:] for row in actual if row[0] == city]
        centres = [row[1:3] for row in rows]
        assert len(centres) == min(
            8, len(np.unique(points, axis=0))
        ) and centres == sorted(centres)
        sq_distances = ((points[:, None] - centres) ** 2).sum(axis=2)
        assert (
            sq_distances.min(axis=1).sum()
            <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum() + 1e-18
        )
        for cluster_id, x, y, device_count, error in rows:
            in_cluster = sq_distances.argmin(axis=1) == cluster_id - 1
            assert (device_count, error) == (
                in_cluster.sum(),
                pytest.approx(sq_distances.min(axis=1)[in_cluster].sum()),
            )
            assert np.hypot(*(points[in_cluster].mean(axis=0) - (x, y))) <= 0.002


def test_deal_price_model_captures_location_and_trend(spark, tmp_path):
    rng, cutoff = random.Random(61), date(2024, 2, 1)
    projects = [(n, n, None, str(n % 20 + 1.5), "0.5", *NULL_AREAS) for n in range(100)]
    deals = []
    for deal_id in range(1500):
        project = rng.randrange(100)
        day = date(2022, 5, 1) + timedelta(rng.randrange(720))
        price = (
            1000
            * (project % 20 + 1)
            * 1.01 ** ((day - cutoff).days / 30)
            * rng.uniform(0.97, 1.03)
        )
        amount = round(price * 100 * rng.choices([1, 0.0001, -1], [30, 1, 1])[0])
        if project < 80 or day >= cutoff:
            deals.append(
                (deal_id, project, *NULL_AREAS, day, Decimal(100), Decimal(amount))
            )

    predictions = run(
        learned_deal_price,
        spark,
        tmp_path / "a",
        project_info=projects,
        deal_info=deals,
    )
    assert [row[0] for row in predictions] == [
        deal[0] for deal in deals if deal[-3] >= cutoff and deal[-1] > 0
    ]
    errors = {
        deal_id: abs(predicted / actual - 1)
        for deal_id, _, actual, predicted in predictions
    }
    assert median(errors.values()) < 0.05
    assert (
        median(errors[deal[0]] for deal in deals if deal[1] >= 80 and deal[0] in errors)
        < 0.05
    )

    perturbed_deals = [
        (*deal[:-1], deal[-1] * (7 if deal[-3] >= cutoff else 1))
        for deal in reversed(deals)
    ]
    rerun_predictions = run(
        learned_deal_price,
        spark,
        tmp_path / "b",
        project_info=projects,
        deal_info=perturbed_deals,
    )
    assert [row[3] for row in rerun_predictions] == [row[3] for row in predictions]


def test_predicted_price_is_null_without_training_data(spark, tmp_path):
    deal = (1, 1, *NULL_AREAS, date(2024, 3, 1), Decimal(2), Decimal(10))
    predictions = run(
        learned_deal_price,
        spark,
        tmp_path,
        project_info=[(1, 1, None, "0", "0", *NULL_AREAS)],
        deal_info=[deal],
    )
    assert predictions == [(1, 0, 5.0, None)]


def test_forecast_beats_previous_week_baseline(spark, tmp_path):
    rng = np.random.default_rng(62)
    counts = {
        (p, day): rng.poisson(p * (2 if day % 7 >= 5 else 1))
        for p in range(1, 21)
        for day in range(56)
    }
    rows = [
        sighting_row("a", p + 0.5, 0.5, FIRST_DAY + timedelta(day))
        for p, day in Counter(counts).elements()
    ]
    rows += [sighting_row(None, 1.5, 0.5, None), sighting_row("a", "N/A", 0.5)]

    predictions = run(
        learned_footfall_forecast, spark, tmp_path / "a", visitor_map=rows
    )
    holdout_keys = [(plate, day) for plate in range(1, 21) for day in range(49, 56)]
    assert [row[2] for row in predictions] == [counts[key] for key in holdout_keys]
    baseline_error = sum(
        (counts[plate, day] - counts[plate, day - 7]) ** 2
        for plate, day in holdout_keys
    )
    assert (
        sum((actual - predicted) ** 2 for *_, actual, predicted in predictions)
        <= 0.75 * baseline_error
    )

    train_rows = [row for row in rows if row[6] and row[6] < FIRST_DAY + timedelta(49)]
    rerun_predictions = run(
        learned_footfall_forecast, spark, tmp_path / "b", visitor_map=train_rows
    )
    assert [row[3] for row in rerun_predictions] == [row[3] for row in predictions]


def test_forecast_captures_trend_despite_early_outlier(spark):
    def daily_count(plate: int, day: int) -> int:
        return plate * (3000 + 10 * day) * (1300 if day % 7 >= 5 else 1000)

    start_date = FIRST_DAY.date()
    rows = [
        (plate, start_date + timedelta(day), daily_count(plate, day))
        for plate in (1, 2)
        for day in range(49)
    ]
    daily_df = spark.createDataFrame(
        [*rows, (1, start_date - timedelta(7), 1)],
        "plate_id bigint, day date, count bigint",
    )
    predictions = [
        value
        for *_, value in sorted(
            collect_rows(forecast(daily_df, start_date + timedelta(49), 7))
        )
    ]
    assert predictions == pytest.approx(
        [daily_count(plate, day) for plate in (1, 2) for day in range(49, 56)],
        rel=0.002,
    )


def test_forecast_trains_on_full_history(spark):
    start_date = FIRST_DAY.date()
    rows = [(1, start_date + timedelta(day), 1000) for day in range(63)]
    old_rows = [(2, start_date - timedelta(400 * years), 1) for years in range(1, 20)]
    daily_df = spark.createDataFrame(
        rows + old_rows, "plate_id bigint, day date, count bigint"
    )
    predictions = [
        value
        for *_, value in sorted(
            collect_rows(forecast(daily_df, start_date + timedelta(140), 7))
        )
    ]
    assert predictions[:7] == pytest.approx([1000] * 7, rel=0.04) and all(
        0 < value < 1 for value in predictions[7:]
    )


def test_missing_plates_are_imputed_from_visit_patterns(spark, tmp_path):
    rng = random.Random(63)
    cutoff = datetime(2024, 4, 15)
    labels = {}
    for _ in range(3000):
        device, site, time = (
            rng.randrange(60),
            rng.randint(1, 3),
            FIRST_DAY + timedelta(hours=rng.randrange(1344)),
        )
        usual_plate = site if 11 <= time.hour <= 17 else device % 20 + 1
        labels[f"device {device}", site, time] = (
            usual_plate if rng.random() < 0.9 else rng.randint(1, 20)
        )
    labels["newcomer", 99, cutoff] = 1

    def predict_plates(run_name: str, holdout_latitude: float | None) -> list[tuple]:
        rows = [
            sighting_row(
                device,
                plate + 0.5,
                0.5 if time < cutoff else holdout_latitude,
                time,
                site,
            )
            for (device, site, time), plate in labels.items()
        ]
        return run(
            learned_missing_plate,
            spark,
            tmp_path / run_name,
            visitor_map=[*rows, sighting_row(None, 1, 1, cutoff)],
        )

    predictions = predict_plates("with positions", 0.5)
    assert [row[:3] for row in predictions] == sorted(
        key for key in labels if key[2] >= cutoff
    )
    assert all(
        1 <= plate <= 20 and 0 <= confidence <= 1
        for *_, plate, confidence in predictions
    )
    assert np.mean([labels[row[:3]] == row[3] for row in predictions]) > 0.8
    assert predict_plates("without", None) == predictions


def test_new_and_shifted_clusters_are_outlined(spark, tmp_path):
    rng = random.Random(64)
    centres = {"known": 10.05, "shifted": 11.05, "new": 12.05}
    cluster_rows = [
        sighting_row(
            f"device {i}",
            x + rng.uniform(-0.008, 0.008),
            5.05 + rng.uniform(-0.008, 0.008),
        )
        for x in centres.values()
        for i in range(300)
    ]
    single_device_rows = [
        sighting_row("chatty", 13.05 + rng.uniform(-0.008, 0.008), 5.05)
        for _ in range(500)
    ]
    failed_fix_rows = [sighting_row(f"device {i}", 0, 0) for i in range(300)]
    rings = {"right": square(10.03, 5.03, 0.04), "misplaced": square(11.05, 5.03, 0.04)}
    cycles = [
        (name, str(x), str(y), i)
        for name, ring in rings.items()
        for i, (x, y) in enumerate(ring)
    ]

    rows = cluster_rows + single_device_rows + failed_fix_rows
    actual = run(
        learned_cycle_outlines,
        spark,
        tmp_path,
        visitor_map=rows,
        cycle_coordinates=cycles,
    )
    outlines = defaultdict(list)
    for name, lng, lat, _, status, existing, *_ in sorted(
        actual, key=lambda row: row[3]
    ):
        outlines[status, existing, name].append((units(lng), units(lat)))
    assert sorted(key[:2] for key in outlines) == [
        ("new", None),
        ("shifted", "misplaced"),
    ]
    for (status, *_), ring in outlines.items():
        assert brute.contains(ring, (units(str(centres[status])), units("5.05")))
