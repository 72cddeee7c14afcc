"""CSV exports as a starting point, clock minutes, and predictions from a saved model."""

import os

import numpy as np
import pytest

from courtline.operators.mlp import MLPState
from courtline.plans import box_scores, history, modeling
from courtline.schemas import BOX19

from .builders import box_rows


def test_exports_are_stacked_by_name(spark, scratch):
    # Made-up exports: other column orders, a missing column, quoted text and clock minutes.
    a, b = f"{scratch}/exports/a, 1.csv", f"{scratch}/exports/b.csv"
    os.mkdir(f"{scratch}/exports")
    with open(a, "w") as f:
        f.write('id,pts,min,game_id,player_id,team_full_name\n1,10,34:12,5,7,"A ""B"", C"\n2,20,17:06,5,8,\n2,20,17:06,5,8,\n')
    with open(b, "w") as f:
        f.write("pts,player_id,game_id,id\n4,7,6,3\nNaN,8,6,4\n")
    out = sorted((r["id"], r["source_file"], r["game_id"], r["pts"], r["min"], r["min_clock"])
                 for r in box_scores.run_csv_export_normalization(spark, f"{scratch}/exports", f"{scratch}/out").collect())
    assert out == [(1, "a, 1.csv", 5, 0.0, 0.0, 1.0), (2, "a, 1.csv", 5, 1.0, 0.0, 0.0), (2, "a, 1.csv", 5, 1.0, 0.0, 0.0),
                   (3, "b.csv", 6, 1.0, 0.0, 0.0), (4, "b.csv", 6, 0.0, 0.0, 0.0)]


def test_prior_minutes_by_the_clock(spark):
    box = box_rows(spark, [{"id": i, "game_id": i, "player_id": 1, "game_date": f"2020-01-0{i}", "min": m}
                           for i, m in ((1, "30:30"), (2, "10"), (3, None))])
    by_game = lambda clock: {r["game_id"]: r["avg_min"] for r in history.prior_averages(history.averaged_values(box, clock=clock)).collect()}
    assert by_game(False) == {2: None, 3: 10.0}
    assert by_game(True) == {2: 30.5, 3: 20.25}


def test_predictions_from_fixed_weights(spark, scratch):
    """One hidden unit passes points on, so the prediction is twice the z-scored points where these are positive, plus one."""
    place, d = BOX19.index("pts"), len(BOX19)
    weights = np.zeros(d + 3)
    weights[[place, d + 1, d + 2]] = 1.0, 2.0, 1.0
    state = MLPState(d, 1, weights)
    scaler = spark.createDataFrame([{f"{c}__{k}": v for c in BOX19 for k, v in (("mean", 0.25), ("std", 0.5))}])
    names = {"player_first_name": "Ann", "player_last_name": "Lee"}
    box = box_rows(spark, [{"id": 4, "pts": 10.0, **names}, {"id": 3, "pts": 5.0, **names}, {"id": 3, "pts": 5.0, **names},
                           {"id": 1, "pts": 0.0, "player_first_name": "ann", "player_last_name": "Lee"}])
    box.write.parquet(f"{scratch}/box")
    box = spark.read.parquet(f"{scratch}/box")
    requests = spark.createDataFrame([(1, " Ann\tLee Jr"), (2, "Ann Lee"), (3, "Ann"), (4, None), (5, "No Body")], "request_id long, player_name string")
    lines = modeling.line_predictions(requests, box_scores.normalize_per_file(box, keep=list(names)), state, scaler).collect()
    assert sorted((r["id"], r["requests"], r["pts"], r["prediction"]) for r in lines) == [(3, 2, 0.5, 2.0), (3, 2, 0.5, 2.0), (4, 2, 1.0, 4.0)]
    first = modeling.prediction_by_name(requests, modeling.normalized_rows(box, keep=list(names)), state, scaler).collect()
    assert sorted((r["request_id"], r["matched_rows"], r["first_line_id"]) for r in first) == [(1, 3, 3), (2, 3, 3)]
    assert [r["prediction"] for r in first] == pytest.approx([2.0, 2.0])
    some = modeling.normalized_rows(box, keep=list(names), only=modeling.requested_lines(requests)).collect()
    assert sorted((r["id"], r["pts"]) for r in some) == [(3, 0.5), (3, 0.5), (4, 1.0)]  # scaled by the bounds of all lines
