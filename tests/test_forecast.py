"""The trend + seasonality model on series with known parts."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfstat.operators import forecast as fc

START = dt.date(2023, 1, 8)


def weekly(i: int) -> dt.date:
    return START + dt.timedelta(days=7 * i)


def build_series():
    rows = []
    for i in range(104):
        rows.append(("flat", weekly(i), 100.0))
        rows.append(("zero", weekly(i), 0.0))
        rows.append(("line", weekly(i), 50.0 + 2 * i))
        rows.append(("season", weekly(i), 200.0 + 30 * math.sin(2 * math.pi * 7 * i / 365.25)))
        rows.append(("bend", weekly(i), 100.0 + i + 3 * max(0, i - 50)))
        if i % 5 != 4:
            rows.append(("gaps", weekly(i), 50.0 + 2 * i))
    for k in range(730):
        day = dt.date(2023, 1, 2) + dt.timedelta(days=k)
        rows.append(("daily", day, 120.0 if day.weekday() >= 5 else 100.0))
    rows.append(("single", START, 5.0))
    return rows


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame(build_series(), "ID string, ds date, y double")


@pytest.fixture(scope="module")
def actuals(series):
    return {k: sorted(v, key=lambda r: r["ds"]) for k, v in _group(fc.actuals_with_fit(series).collect()).items()}


def _group(rows):
    out = {}
    for r in rows:
        out.setdefault(r["ID"], []).append(r)
    return out


def test_components_add_up_and_are_finite(actuals):
    for key, rows in actuals.items():
        for r in rows:
            if key == "single":
                assert r["trend"] is None and r["yhat"] is None
                continue
            assert all(math.isfinite(r[c]) for c in fc.COMPONENTS)
            assert r["yhat"] == pytest.approx(r["trend"] + r["weekly"] + r["yearly"], abs=1e-9)


def test_flat_zero_and_line(actuals):
    for r in actuals["flat"]:
        assert abs(r["yhat"] - 100.0) < 0.1
    for r in actuals["zero"]:
        assert abs(r["yhat"]) < 0.1
    for r in actuals["line"]:
        assert abs(r["yhat"] - r["y"]) <= 0.01 * abs(r["y"])


def test_season_is_in_the_yearly_part(actuals):
    rows = actuals["season"]
    sine = [math.sin(2 * math.pi * 7 * i / 365.25) for i in range(len(rows))]
    corr = np.corrcoef(sine, [r["yearly"] for r in rows])[0, 1]
    assert corr > 0.99


def test_bend_trend_steepens(actuals):
    trend = [r["trend"] for r in actuals["bend"]]
    before = trend[40] - trend[30]
    after = trend[90] - trend[80]
    assert after > 2 * before


def test_gaps_are_not_filled(actuals):
    assert len(actuals["gaps"]) == 84
    assert weekly(4) not in {r["ds"] for r in actuals["gaps"]}


def test_weekend_lift(actuals):
    rows = actuals["daily"]
    weekend = np.mean([r["weekly"] for r in rows if r["ds"].weekday() >= 5])
    weekday = np.mean([r["weekly"] for r in rows if r["ds"].weekday() < 5])
    assert weekend - weekday >= 10


def test_rmse_not_worse_than_the_mean(actuals):
    for key, rows in actuals.items():
        if len(rows) < 10:
            continue
        y = np.array([r["y"] for r in rows])
        yhat = np.array([r["yhat"] for r in rows])
        assert math.sqrt(np.mean((y - yhat) ** 2)) <= 1.01 * math.sqrt(np.mean((y - y.mean()) ** 2)) + 1e-9


def test_forecast_rows_and_index(series):
    out = fc.forecast_all(series, 365).collect()
    by_key = _group(out)
    assert len(by_key["line"]) == 104 + 365
    assert len(by_key["gaps"]) == 84 + 365
    assert len(by_key["single"]) == 1 + 365
    assert all(r["yhat"] is None for r in by_key["single"])
    idx = sorted(r["Index"] for r in by_key["line"])
    assert idx == list(range(104 + 365))
    dates = fc.forecast_dates(series, 365).collect()
    assert sorted((r["ID"], r["ds"], r["Index"]) for r in dates) == sorted((r["ID"], r["ds"], r["Index"]) for r in out)


def test_without_weekly(series):
    out = fc.forecast_all(series, 30, weekly=False).where(F.col("ID") == "line").collect()
    assert all(r["weekly"] is None for r in out)
    assert all(r["yhat"] == pytest.approx(r["trend"] + r["yearly"]) for r in out)


def test_weekly_horizon_continues_the_line(series):
    out = fc.fit_and_forecast(series, 365, reporting_weekdays_only=True).where(F.col("ID") == "line").orderBy("ds").collect()
    assert len(out) == 52
    for k, r in enumerate(out[:13], start=1):
        expected = 50.0 + 2 * (103 + k)
        assert abs(r["yhat"] - expected) <= 0.05 * expected
    daily = fc.fit_and_forecast(series, 365, reporting_weekdays_only=True).where(F.col("ID") == "daily").count()
    assert daily == 365


def test_parameter_table_scores_like_the_fit(series):
    fits = fc.fit_series(series)
    status = {r["ID"]: r["status"] for r in fits.collect()}
    assert status["single"] == "too_few_points" and status["line"] == "ok"
    scored = {(r["ID"], r["ds"]): r for r in fc.actuals_with_fit(series, fits=fits).collect()}
    direct = {(r["ID"], r["ds"]): r for r in fc.actuals_with_fit(series).collect()}
    assert scored.keys() == direct.keys()
    for key, r in direct.items():
        for c in fc.COMPONENTS:
            if r[c] is None:
                assert scored[key][c] is None
            else:
                assert scored[key][c] == pytest.approx(r[c], rel=1e-9, abs=1e-9)


def test_fit_has_converged(monkeypatch):
    import numpy as np

    from shelfstat.operators import forecast

    days = 19000 + 7 * np.arange(104)
    noise = np.random.default_rng(4).normal(0, 6, 104)
    y = 100 + np.arange(104) * 0.5 + np.maximum(np.arange(104) - 60, 0) * 2 + noise
    fitted = forecast.predict_one(forecast.fit_one(days, y, True, True), days)["yhat"]
    monkeypatch.setattr(forecast, "TOLERANCE", 0.0)
    longer = forecast.predict_one(forecast.fit_one(days, y, True, True), days)["yhat"]
    assert np.abs(fitted - longer).max() < 1e-6 * y.max()


def test_values_that_are_not_finite_stop_no_fit(spark, series):
    odd = [("flat", weekly(104), float("nan")), ("line", weekly(104), float("inf")), ("lost", weekly(0), float("nan")), ("lost", weekly(1), 3.0)]
    with_odd = series.where("ID in ('flat', 'line', 'season')").union(spark.createDataFrame(odd, "ID string, ds date, y double"))
    fits = {r["ID"]: r for r in fc.fit_series(with_odd).collect()}
    assert {name: (r["n"], r["status"]) for name, r in fits.items()} == {
        "flat": (105, "ok"), "line": (105, "ok"), "season": (104, "ok"), "lost": (2, "too_few_points")
    }
    plain = {r["ID"]: r["params"] for r in fc.fit_series(series.where("ID in ('flat', 'line', 'season')")).collect()}
    assert all(fits[name]["params"] == params for name, params in plain.items())
    assert fc.fit_and_forecast(with_odd, 3).where("yhat is null").select("ID").distinct().collect()[0][0] == "lost"


def test_trend_carries_the_level_of_weekly_series(actuals):
    for name, level in (("season", 200.0), ("bend", None), ("daily", None)):
        assert abs(sum(r["weekly"] for r in actuals[name])) < 1e-6 * len(actuals[name])
        if level:
            assert all(abs(r["trend"] - level) < 12 for r in actuals[name])


def test_backtest_never_sees_the_held_out_values(spark):
    rows = [(name, weekly(i), y(i)) for i in range(104) for name, y in {
        "flat": lambda i: 100.0, "line": lambda i: 50.0 + 2 * i, "jump": lambda i: 100.0 if i < 91 else 200.0
    }.items()] + [("short", weekly(0), 1.0), ("short", weekly(20), 4.0), ("single", START, 5.0)]
    found = {r["ID"]: r for r in fc.backtest(spark.createDataFrame(rows, "ID string, ds date, y double")).collect()}
    assert (found["flat"]["n_train"], found["flat"]["n_test"], found["flat"]["cutoff"]) == (91, 13, weekly(90))
    assert found["flat"]["mae"] < 0.1 and found["flat"]["naive_mae"] == 0
    assert abs(found["jump"]["mae"] - 100) < 0.1 and found["jump"]["naive_mae"] == 100
    assert found["line"]["mae"] < 0.05 * 256 and found["line"]["naive_mae"] == 14
    assert tuple(found["short"])[2:] == (1, 1, None, 3.0) and tuple(found["single"])[2:] == (0, 1, None, None)


def test_underlying_trend_without_seasons(series):
    found = {r["ID"]: r for r in fc.underlying_trend(series).collect()}
    assert abs(found["flat"]["Trend_First"] - 100) < 2 and abs(found["flat"]["Yearly_Growth"]) < 0.02
    for name, first, last in (("line", 50, 256), ("gaps", 50, 254)):
        assert abs(found[name]["Trend_First"] - first) < 13 and abs(found[name]["Trend_Last"] - last) < 13
    peak = (found["season"]["Season_High"] - START).days % 365.25
    assert abs(peak - 365.25 / 4) < 21
    assert tuple(found["single"])[1:] == (None, None, None, None)


def test_outlook_and_unusual_points(spark):
    rows = [(name, weekly(i), y(i)) for i in range(104) for name, y in {
        "flat": lambda i: 100.0, "line": lambda i: 50.0 + 2 * i, "peak": lambda i: 300.0 if i == 50 else 100.0, "zero": lambda i: 0.0
    }.items()] + [("single", START, 5.0)]
    series = spark.createDataFrame(rows, "ID string, ds date, y double")
    found = {r["ID"]: r for r in fc.outlook(series).collect()}
    assert abs(found["flat"]["Next_Units"] - 5200) < 5.2 and found["flat"]["Last_Units"] == 5200
    expected = sum(50 + 2 * i for i in range(104, 156))
    assert abs(found["line"]["Next_Units"] - expected) < 0.1 * expected
    assert found["zero"]["Outlook_Growth"] is None and tuple(found["single"])[1:] == (START, 5.0, None, None)
    odd = fc.unusual_points(series).collect()
    assert [(r["ID"], r["ds"]) for r in odd] == [("peak", weekly(50))] and odd[0]["deviation"] > 100


def test_only_observed_dates_are_sorted(spark, capsys):
    series = spark.createDataFrame([("a", dt.date(2024, 1, 7), 1.0)], "ID string, ds date, y double")
    fc.forecast_dates(series, 365).explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate explode") < plan.index("Window [")


def test_forecasts_pass_no_data_frames_of_python_dates(spark, capsys):
    series = spark.createDataFrame([("a", dt.date(2024, 1, 7), 1.0)], "ID string, ds date, y double")
    fc.fit_and_forecast(series, 365).explain()
    assert "InPandas" not in capsys.readouterr().out
