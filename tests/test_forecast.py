"""Forecast model: recovery of a planted signal, bands, edge cases, many series."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import forecast as fc
from shelfcast.plans import forecasting
from shelfcast.sources import catalog

START = dt.date(2022, 1, 1)


def planted(n_days: int = 638, noise: float = 50.0, seed: int = 7, key: str | None = None, drop=()):
    """Made-up daily units: trend with one slope change, weekly and yearly waves, noise."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_days):
        day = START + dt.timedelta(days=i)
        trend = 1000 + 1.5 * i - (2.5 * (i - 400) if i > 400 else 0)
        weekly = 120 * math.sin(2 * math.pi * day.toordinal() / 7.0)
        yearly = 200 * math.sin(2 * math.pi * i / 365.25)
        y = trend + weekly + yearly + rng.normal(0, noise)
        if i not in drop:
            rows.append(((key,) if key is not None else ()) + (day, float(round(y))))
    return rows


def test_planted_signal_is_recovered_on_a_holdout(spark):
    rows = planted(728)
    train = spark.createDataFrame(rows[:638], "ds date, y double")
    test = spark.createDataFrame(rows[638:], "ds date, y double")
    pred = fc.forecast(train)
    future = pred.where("is_future").join(test, "ds")
    m = future.agg(F.sqrt(F.avg((F.col("y") - F.col("yhat")) ** 2)).alias("rmse"), F.count("*").alias("n")).first()
    assert m.n == 90
    assert m.rmse < 100  # noise sd is 50; the 90-day extrapolation stays close
    hist = pred.where(~F.col("is_future")).join(train, "ds")
    cov = hist.agg(F.avg(((F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper")))
                         .cast("double"))).first()[0]
    assert 0.7 <= cov <= 0.9
    assert pred.where("yhat_lower > yhat OR yhat > yhat_upper").count() == 0


def test_band_widens_into_the_future(spark):
    pred = fc.forecast(spark.createDataFrame(planted(400), "ds date, y double"))
    widths = [r.w for r in pred.where("is_future").orderBy("ds")
              .select((F.col("yhat_upper") - F.col("yhat_lower")).alias("w")).collect()]
    assert widths[-1] >= widths[0]


def test_output_has_history_plus_ninety_days_per_series(spark):
    a = planted(120, key="a")
    b = planted(100, key="b", seed=3)
    series = spark.createDataFrame(a + b, "k string, ds date, y double")
    pred = fc.forecast(series, ("k",))
    counts = {r.k: r.n for r in pred.groupBy("k").agg(F.count("*").alias("n")).collect()}
    assert counts == {"a": 210, "b": 190}
    last = {r.k: r.d for r in pred.groupBy("k").agg(F.max("ds").alias("d")).collect()}
    assert last["a"] - last["b"] == dt.timedelta(days=20)


def test_edge_cases(spark):
    rows = ([("empty_y", START, None)]
            + [("one", START, 5.0)]
            + [("const", START + dt.timedelta(days=i), 7.0) for i in range(30)]
            + [("zeros", START + dt.timedelta(days=i), 0.0) for i in range(30)]
            + [("short", START + dt.timedelta(days=i), float(i)) for i in range(10)]
            + [("gaps", START + dt.timedelta(days=i), float(i % 5)) for i in range(0, 60, 3)]
            + [("with_zero", START + dt.timedelta(days=i), float(i % 3)) for i in range(40)]
            + [("nulldate", None, 3.0)] + [("nulldate", START + dt.timedelta(days=i), 3.0 + i) for i in range(20)])
    series = spark.createDataFrame(rows, "k string, ds date, y double")
    params = {r.k: r for r in fc.fit_models(series, ("k",)).collect()}
    assert set(params) == {"const", "zeros", "short", "gaps", "with_zero", "nulldate"}
    pred = fc.forecast(series, ("k",), params=fc.fit_models(series, ("k",)))
    const = pred.where("k = 'const' AND NOT is_future").agg(F.max(F.abs(F.col("yhat") - 7))).first()[0]
    assert const < 1e-3
    assert pred.where("k = 'zeros'").agg(F.max(F.abs("yhat"))).first()[0] < 1e-6
    assert pred.where("yhat IS NULL OR yhat_lower > yhat OR yhat > yhat_upper").count() == 0
    errors = fc.forecast_errors(pred, series, ("k",))
    m = {r.k: r for r in fc.forecast_metrics(errors, ("k",)).collect()}
    assert m["zeros"].mape is None and m["zeros"].n_days == 30
    assert m["with_zero"].mape is not None


def test_empty_series_fits_nothing(spark):
    empty = spark.createDataFrame([], "ds date, y double")
    assert fc.fit_models(empty).count() == 0
    assert fc.forecast(empty).count() == 0


def test_fit_does_not_depend_on_partitioning(spark):
    series = spark.createDataFrame(planted(200, key="a") + planted(150, key="b", seed=2), "k string, ds date, y double")
    one = {r.k: r.yhat for r in fc.forecast(series.coalesce(1), ("k",)).where("ds = date'2022-04-01'").collect()}
    many = {r.k: r.yhat for r in fc.forecast(series.repartition(7), ("k",)).where("ds = date'2022-04-01'").collect()}
    assert one.keys() == many.keys()
    for k in one:
        assert one[k] == pytest.approx(many[k], rel=1e-9)


def test_stored_parameters_score_like_the_fused_pass(spark):
    series = spark.createDataFrame(planted(300, key="a") + planted(200, key="b", seed=5), "k string, ds date, y double")
    fused = {(r.k, r.ds): r for r in fc.forecast(series, ("k",)).collect()}
    stored = {(r.k, r.ds): r for r in fc.forecast(series, ("k",), params=fc.fit_models(series, ("k",))).collect()}
    assert fused.keys() == stored.keys()
    for key, a in fused.items():
        b = stored[key]
        assert a.is_future == b.is_future
        for col in ("yhat", "yhat_lower", "yhat_upper"):
            assert getattr(a, col) == pytest.approx(getattr(b, col), rel=1e-7, abs=1e-6)


def test_holdout_accuracy_beats_the_weekday_mean_on_a_trending_series(spark):
    series = spark.createDataFrame(planted(728, key="a") + planted(500, key="b", seed=11),
                                   "k string, ds date, y double")
    rows = {r.k: r for r in fc.holdout_accuracy(series, ("k",)).collect()}
    assert set(rows) == {"a", "b"}
    for r in rows.values():
        assert r.n_days == 90
        assert r.mae < r.baseline_mae
        assert r.rmse >= r.mae


def test_each_star_has_its_own_forecast(spark, sf001, data_dir):
    small, odd = (catalog.star_namespace(spark, root)[0] for root in (sf001, f"{data_dir}/odd"))
    forecasting.company_demand_forecast(spark, sf001)
    first = spark.table(f"{small}.gold_forecast").inputFiles()
    forecasting.company_demand_forecast(spark, f"{data_dir}/odd")
    assert spark.table(f"{odd}.gold_forecast").inputFiles() != spark.table(f"{small}.gold_forecast").inputFiles() == first
    forecasting.forecast_timeline(spark, sf001)  # the sales are the same, so nothing is fitted again
    assert spark.table(f"{small}.gold_forecast").inputFiles() == first


def _made_up_series(n):
    """Rows of ``n`` short series of different length, sorted by series as a task gets them."""
    rows = [(k, 19000 + 9 * i, float((i * k) % 5 + 1)) for k in range(n) for i in range(2 + k % 9)]
    return pa.RecordBatch.from_pylist([{"k": k, "day": d, "y": y} for k, d, y in rows],
                                      pa.schema([("k", pa.int64()), ("day", pa.int32()), ("y", pa.float64())]))


def test_short_series_are_fitted_many_at_a_time(monkeypatch):
    fit, blocks = fc._fit_block, []
    monkeypatch.setattr(fc, "_fit_block", lambda days, y, counts: blocks.append(len(counts)) or fit(days, y, counts))
    fitted = [r for part in fc._fit_task(["k"])([_made_up_series(300)]) for r in part.to_pylist()]
    assert sorted(r["k"] for r in fitted) == list(range(300))
    assert sum(blocks) == 300 and len(blocks) <= 5


def test_forecasts_do_not_depend_on_how_rows_reach_a_task(monkeypatch):
    rows = _made_up_series(40)

    def forecast(batches):
        parts = [r for part in fc._forecast_task(["k"], 5)(batches) for r in part.to_pylist()]
        return {(r["k"], r["ds"]): r["yhat"] for r in parts}
    together = forecast([rows])
    monkeypatch.setattr(fc, "BLOCK_DAYS", 1)
    split = forecast([rows.slice(at, 7) for at in range(0, len(rows), 7)])
    assert len(together) == len(rows) + 40 * 5
    assert split == pytest.approx(together, rel=1e-3, abs=1e-3)


def test_fitted_days_stay_with_their_own_series_in_a_block():
    # Every series is a constant of its own, so a mix-up within a block would show at once.
    rows = _made_up_series(60).to_pandas()
    rows["y"] = rows["k"] + 1.0
    parts = fc._forecast_task(["k"], 1)([pa.RecordBatch.from_pandas(rows, preserve_index=False)])
    found = [(r["k"] + 1.0, r["yhat"]) for part in parts for r in part.to_pylist() if not r["is_future"]]
    assert len(found) == len(rows)
    assert all(abs(y - yhat) < 0.05 * y for y, yhat in found)


def test_settled_series_are_not_solved_again(monkeypatch):
    solve, solved = np.linalg.solve, []
    monkeypatch.setattr(np.linalg, "solve", lambda a, b: solved.append(len(a)) or solve(a, b))
    days = np.tile(np.arange(19000.0, 19040.0), (20, 1))
    params = fc._fit_block(days, np.ones(days.shape), np.full(20, 40))
    assert sum(solved) <= 3 * 20  # a constant series has its noise at the lower limit after two rounds
    assert params["sigma"] == pytest.approx(np.full(20, 1e-4))


def test_actual_values_come_with_the_forecast(spark):
    rows = [(k, dt.date(2022, 1, 1) + dt.timedelta(3 * i), None if i == 4 else float(i % 5 + (k or 0)))
            for k in (1, 2, None) for i in range(30)]
    series = spark.createDataFrame(rows, "k long, ds date, y double")
    pred = fc.forecast(series, ("k",), actual=True).cache()
    found = {(r.k, r.ds): r.y for r in pred.where("not is_future").collect()}
    assert found == {(k, ds): y for k, ds, y in rows}
    assert pred.where("is_future and y is not null").isEmpty()
    joined = fc.forecast_metrics(fc.forecast_errors(pred.drop("y"), series, ("k",)), ("k",))
    direct = {r.k: r for r in fc.forecast_metrics(fc.fitted_errors(pred, ("k",)), ("k",)).collect()}
    assert len(direct) == 3
    for r in joined.collect():
        assert tuple(direct[r.k])[1:] == pytest.approx(tuple(r)[1:])
