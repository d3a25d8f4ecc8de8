from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from playtally.models import sql
from playtally.models.churn import churn_prediction
from playtally.models.forecast import dau_forecast
from playtally.models.install_value import install_value_prediction
from playtally.models.lifecycle import lifecycle_projection
from playtally.models.retention_curve import retention_curve_fit
from playtally.models.segments import player_segments
from playtally.periods import DayRange
from tests.support.comparing import assert_matches_sql, sorted_rows
from tests.support.odd_rows import make_edge_case_tables
from tests.support.warehouses import run_sql, write_warehouse

CUTOFF_DATE = date(2024, 4, 16)

EXACT_MODELS = {
    lifecycle_projection: sql.LIFECYCLE_PROJECTION_SQL,
    retention_curve_fit: sql.RETENTION_CURVE_FIT_SQL,
}
# Per model: reference SQL for the observed columns, then the min and max allowed for the
# prediction (the last column).
ML_MODELS = {
    churn_prediction: (sql.OBSERVED_CHURN_SQL, 0, 1),
    install_value_prediction: (sql.OBSERVED_INSTALL_VALUE_SQL, -1e9, 1e9),
    dau_forecast: (sql.OBSERVED_DAILY_DEVICES_SQL, 0, 1e9),
    player_segments: (sql.OBSERVED_BEHAVIOUR_SQL, 0, 4),
}


def get_predictions(df):
    return [row[-1] for row in sorted_rows(df)]


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("model", EXACT_MODELS)
def test_exact_models_match_sql(spark, source, model):
    assert_matches_sql(model(spark, source), source, EXACT_MODELS[model])


@pytest.mark.parametrize("model", ML_MODELS)
def test_ml_models_score_expected_rows_within_bounds(spark, source, model):
    observed_sql, lower_bound, upper_bound = ML_MODELS[model]
    result_df = model(spark, source)
    assert_matches_sql(result_df.drop(result_df.columns[-1]), source, observed_sql)
    assert all(
        lower_bound <= value <= upper_bound for value in get_predictions(result_df)
    )


def test_churn_model_outperforms_idle_days_and_constant_baselines(
    spark, typical_source
):
    players_pdf = churn_prediction(spark, typical_source).toArrow().to_pandas()
    scores = players_pdf.churn_probability
    churned = players_pdf.churned
    assert compute_roc_auc(scores, churned) > compute_roc_auc(
        players_pdf.idle_days, churned
    )
    assert ((scores - churned) ** 2).mean() < churned.var(ddof=0)


def test_install_value_model_outperforms_mean_later_spend_baseline(
    spark, typical_source
):
    def score_installs(**options):
        result_df = install_value_prediction(spark, typical_source, **options)
        return np.array([row[3:] for row in sorted_rows(result_df)], dtype=float).T

    early_spend, actual, _ = score_installs(
        holdout_start=date(2024, 1, 1), run_time=datetime(2024, 3, 30, 9)
    )
    mean_later_spend = (actual - early_spend).mean()
    early_spend, actual, predicted = score_installs()
    assert ((predicted - actual) ** 2).mean() < (
        (early_spend + mean_later_spend - actual) ** 2
    ).mean()


def test_dau_forecast_outperforms_seasonal_naive_baseline(spark, typical_source):
    last_week = run_sql(
        typical_source,
        f"""
        SELECT app, platform, isodow(event_day), count(DISTINCT synthetic_id) FROM mobile_activity
        WHERE DATE '{CUTOFF_DATE}' - event_day BETWEEN 0 AND 6 GROUP BY ALL
        """,
    )
    naive_forecast = {row[:3]: row[3] for row in sorted_rows(last_week)}
    model_error = naive_error = 0
    for app, platform, day, actual, forecast in sorted_rows(
        dau_forecast(spark, typical_source)
    ):
        model_error += abs(forecast - actual)
        naive_error += abs(
            naive_forecast.get((app, platform, day.isoweekday()), 0) - actual
        )
    assert model_error < naive_error


def test_dau_forecast_reproduces_stable_weekly_seasonality(spark, tmp_path):
    activity_rows = [
        {
            "app": "Casino",
            "platform": "ipad",
            "event_day": day,
            "synthetic_id": f"d{device}",
        }
        for day in DayRange(date(2024, 1, 1), CUTOFF_DATE)
        for device in range(day.weekday())
    ]
    forecast_df = dau_forecast(
        spark, write_warehouse(tmp_path, mobile_activity=activity_rows)
    )
    expected = [day.weekday() for day in DayRange.after(CUTOFF_DATE, 14)]
    assert get_predictions(forecast_df) == pytest.approx(expected)


def test_segments_are_compact_and_match_nearest_centroid(spark, typical_source):
    rows = np.array(
        [row[2:] for row in sorted_rows(player_segments(spark, typical_source))], float
    )
    features = np.column_stack([rows[:, :2], np.log1p(rows[:, 2].clip(0))])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = rows[:, 3].astype(int)
    assert set(segments) == set(range(5))

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, np.newaxis] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2


@pytest.mark.parametrize("model", [churn_prediction, dau_forecast])
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, odd_source, tmp_path, model
):
    activity_rows = make_edge_case_tables(seed=1)["mobile_activity"]
    history_rows = [
        row
        for row in activity_rows
        if row["event_day"] and row["event_day"] <= CUTOFF_DATE
    ]
    history_predictions = get_predictions(
        model(spark, write_warehouse(tmp_path, mobile_activity=history_rows))
    )
    assert history_predictions == pytest.approx(
        get_predictions(model(spark, odd_source)), abs=1e-6
    )


def test_later_spend_does_not_leak_into_predicted_install_value(spark, tmp_path):
    tables = make_edge_case_tables(seed=1)
    for device_id, days in (("twin-a", [1, 7]), ("twin-b", [1, 7, 8, 20])):
        player = {
            "app": "Casino",
            "synthetic_id": device_id,
            "amount_paid": Decimal("5.00"),
        }
        tables["app_installs"].append({**player, "first_seen": datetime(2024, 3, 1)})
        for table in ("payments", "mobile_activity"):
            tables[table] += [
                {**player, "event_day": date(2024, 3, day)} for day in days
            ]
    result_df = install_value_prediction(spark, write_warehouse(tmp_path, **tables))
    player_a, player_b = sorted_rows(result_df.where("synthetic_id LIKE 'twin-%'"))
    assert (player_a[3:5], player_b[3:5]) == ((10, 10), (10, 20))
    assert player_a[5] == player_b[5]


@pytest.mark.parametrize(
    "model", [churn_prediction, install_value_prediction, player_segments]
)
def test_models_handle_single_player(spark, tmp_path, model):
    player = {
        "app": "Casino",
        "synthetic_id": "only",
        "first_seen": datetime(2024, 3, 20),
    }
    activity_rows = [
        {**player, "event_day": day} for day in DayRange(date(2024, 3, 20), CUTOFF_DATE)
    ]
    source = write_warehouse(
        tmp_path, app_installs=[player], mobile_activity=activity_rows
    )
    assert get_predictions(model(spark, source)) == [0]


def test_churn_prediction_runs_after_session_uses_observation(spark, tmp_path):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    activity_rows = [
        {"app": "Casino", "synthetic_id": device_id, "event_day": date(2024, 4, day)}
        for device_id, days in (("loyal", (1, 2, 10, 20)), ("gone", (1,)))
        for day in days
    ]
    predictions = churn_prediction(
        spark, write_warehouse(tmp_path, mobile_activity=activity_rows)
    ).collect()
    assert [row.synthetic_id for row in predictions] == ["loyal"]
    assert 0 < predictions[0].churn_probability < 1
