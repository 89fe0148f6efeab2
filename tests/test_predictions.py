"""Click prediction: outcomes against DuckDB SQL, probabilities against a constant one."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tallyflow.plans import predictions
from tallyflow.session import work_dir

from .oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "sf0.1"])
def test_outcomes_are_exact_and_probabilities_beat_the_average(spark, request, data_root, folder):
    tables = os.path.join(data_root, folder) if folder.startswith("sf") else request.getfixturevalue(folder)
    found = predictions.ad_click_prediction(spark, tables)
    assert found.columns == ["impression_id", "ad_id", "user_name", "served_at", "clicked", "click_probability"]
    expected = duck(tables, predictions.PREDICTED_IMPRESSIONS_SQL)
    assert_same_rows(found.drop("click_probability"), expected.drop(columns="share"))

    got = found.select("clicked", "click_probability").toPandas()

    def loss(probability) -> float:
        p = np.clip(probability, 1e-6, 1 - 1e-6)
        return float(-np.where(got["clicked"], np.log(p), np.log(1 - p)).mean())

    assert got["click_probability"].between(0, 1).all()
    assert loss(got["click_probability"]) < 0.97 * loss(np.full(len(got), expected["share"][0]))


def test_later_clicks_teach_nothing_and_the_saved_model_scores_new_impressions(spark):
    # Made-up impressions and clicks for the test.
    day = datetime.datetime(2026, 3, 1)
    shown = [(i, f"ad{i % 2}", f"user{i}", day + datetime.timedelta(hours=i)) for i in range(200)]
    shown += [(900, None, "user1", day), (901, "ad1", "user1", None), (902, "ad1", None, day + datetime.timedelta(days=60))]
    early = [(i, at, f"2026-03-01 {user} {ad}") for i, ad, user, at in shown[:100] if ad == "ad1"]
    late = [(i, at, f"2026-03-01 {user} {ad}") for i, ad, user, at in shown[100:200] if ad == "ad0"]
    impressions = spark.createDataFrame(shown, "impression_id long, ad_id string, user_name string, served_at timestamp")
    path, start = work_dir(spark, "model"), str(shown[100][3]) + "Z"
    clicks = spark.createDataFrame(early + late, "click_id long, arrived_at timestamp, line string")
    rows = predictions.predicted_clicks(clicks, impressions, path, start).collect()
    assert {r.impression_id: r.clicked for r in rows} == {**{i: i % 2 == 0 for i in range(100, 200)}, 902: False}
    assert all((r.click_probability > 0.5) == (r.ad_id == "ad1") for r in rows if r.user_name)

    new = spark.createDataFrame([("ad1", "someone"), ("ad0", "someone"), ("ad9", None)], "ad_id string, user_name string")
    scored = [r.click_probability for r in predictions.click_probabilities(new, PipelineModel.load(path)).collect()]
    assert scored[0] > 0.8 and scored[1] < 0.2 and 0 < scored[2] < 1


def test_without_earlier_impressions_every_outcome_is_open(spark):
    impressions = spark.createDataFrame(
        [(1, "ad1", "u", datetime.datetime(2026, 4, 1))], "impression_id long, ad_id string, user_name string, served_at timestamp"
    )
    clicks = spark.createDataFrame([], "click_id long, arrived_at timestamp, line string")
    (row,) = predictions.predicted_clicks(clicks, impressions, work_dir(spark, "model")).collect()
    assert not row.clicked and abs(row.click_probability - 0.5) < 0.01
    assert predictions.predicted_clicks(clicks, impressions.limit(0), work_dir(spark, "model")).count() == 0
