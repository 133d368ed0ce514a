"""Forecast against a direct least-squares fit; classifier against a base-rate model."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from burrow.operators import gold, models
from burrow.sources.tables import read_table


def test_forecast_matches_polyfit(spark, data_root):
    silver = read_table(spark, os.path.join(data_root, "sf0.01"), "inspections")
    trends = gold.monthly_trends(silver, ordered=False)
    got = {r.borough: r for r in models.fail_rate_forecast(trends).collect()}
    series = {}
    for r in trends.where("year is not null").collect():
        series.setdefault(r.borough, []).append(
            (r.year * 12 + r.month - 1, r.failed * 100.0 / r.total_inspections, r.total_inspections))
    target = max(p[0] for pts in series.values() for p in pts) + 1
    for b, pts in series.items():
        t, y, w = np.array(pts, dtype=float).T
        slope, icpt = np.polyfit(t - target, y, 1, w=np.sqrt(w)) if len(pts) > 1 else (0.0, y[0])
        assert math.isclose(got[b].forecast_fail_rate, min(max(icpt, 0.0), 100.0), abs_tol=1e-4), b
        assert got[b].history_months == len(pts)
        assert got[b].forecast_year * 12 + got[b].forecast_month - 1 == target


def test_forecast_beats_repeating_the_last_month(spark, data_root):
    silver = read_table(spark, os.path.join(data_root, "sf0.01"), "inspections")
    trends = gold.monthly_trends(silver, ordered=False).where("year is not null").cache()
    error = {"line": 0.0, "repeat": 0.0}
    for month in range(2, 9):  # each is forecast from the months before it
        past = trends.where((F.col("year") < 2026) | ((F.col("year") == 2026) & (F.col("month") < month)))
        actual = {r.borough: r for r in trends.where((F.col("year") == 2026) & (F.col("month") == month)).collect()}
        for r in models.fail_rate_forecast(past).collect():
            if r.borough in actual:
                a = actual[r.borough]
                rate = a.failed * 100.0 / a.total_inspections
                error["line"] += a.total_inspections * abs(rate - r.forecast_fail_rate)
                error["repeat"] += a.total_inspections * abs(rate - r.last_fail_rate)
    assert error["line"] < error["repeat"]


def test_classifier_beats_base_rate_on_held_out_rows(spark, data_root):
    silver = read_table(spark, os.path.join(data_root, "sf0.01"), "inspections")
    mean = lambda c: F.sum(F.col("weight") * c) / F.sum("weight")
    ex = models.failure_examples(silver)
    scored = models.score(models.train_failure_classifier(ex), ex)
    held = scored.where("holdout")
    base = ex.where(~F.col("holdout")).agg(mean(F.col("label"))).first()[0]
    ll = held.agg(mean(-(F.col("label") * F.log("p_failed") + (1 - F.col("label")) * F.log(1 - F.col("p_failed"))))).first()[0]
    ll_base = held.agg(mean(-(F.col("label") * math.log(base) + (1 - F.col("label")) * math.log(1 - base)))).first()[0]
    assert ll < ll_base
    assert models.holdout_auc(scored) > 0.55
