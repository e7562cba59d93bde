"""Additive trend + seasonality model fitted to many series in parallel.

Model (Taylor and Letham, "Forecasting at Scale", 2018):

    y(t) = trend(t) + yearly(t) + weekly(t)
    trend(t) = m + k*t + sum_j delta_j * max(0, t - s_j)

with a continuous piecewise-linear trend, up to 25 changepoints s_j spread
over the first 80% of each series' points, yearly Fourier terms (period
365.25 days, order 10) and weekly ones (period 7 days, order 3). Priors:
k, m ~ N(0, 5^2), delta ~ Laplace(0, 0.05), Fourier weights ~ N(0, 10^2),
noise sigma ~ half-N(0, 0.5^2). The weekly term averages 0 over the observed
dates, so the trend carries the level of a series that reports on one weekday.
Values that are not finite count as observations but don't take part in the
fit. The fit is the posterior mode: the best
weights for a given noise, found exactly, alternate with the closed-form noise
update until no fitted value moves.

Work split:
- ``fit_series`` is one ``applyInPandas`` over series grouped by ID. A group
  holds one series' (ds, y) points; (ID, ds) is unique, so a group is bounded
  by the calendar days it spans, not by the data volume. It returns one
  parameter row per ID.
- ``fit_and_forecast`` fits and evaluates each series in one such task.
  ``components`` evaluates stored parameters with built-in column expressions
  on any (ID, ds) rows joined to the parameter table.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

YEARLY_PERIOD = 365.25
WEEKLY_PERIOD = 7.0
YEARLY_ORDER = 10
WEEKLY_ORDER = 3
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
SEASONALITY_PRIOR = 10.0
LEVEL_PRIOR = 5.0
SIGMA_PRIOR = 0.5
SIGMA_FLOOR = 1e-3
# Stop when no fitted value (in units of the series' largest |y|) moves more.
TOLERANCE = 1e-9
#: 52 whole weeks.
YEAR_DAYS = 364

# Parameter array layout (0-based):
#   0 y_scale, 1 start (days since 1970-01-01), 2 span_days, 3 k, 4 m,
#   5 changepoint count, 6 yearly order, 7 weekly order,
#   then MAX_CHANGEPOINTS changepoints (scaled time), MAX_CHANGEPOINTS deltas,
#   2 * YEARLY_ORDER yearly weights (sin, cos per order), 2 * WEEKLY_ORDER weekly,
#   and the mean of the weekly waves over the observed dates, which the trend holds.
HEADER = 8
CP_AT = HEADER
DELTA_AT = CP_AT + MAX_CHANGEPOINTS
YEARLY_AT = DELTA_AT + MAX_CHANGEPOINTS
WEEKLY_AT = YEARLY_AT + 2 * YEARLY_ORDER
WEEKLY_MEAN_AT = WEEKLY_AT + 2 * WEEKLY_ORDER
PARAMS_LEN = WEEKLY_MEAN_AT + 1

FIT_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("first_ds", T.DateType()),
        T.StructField("last_ds", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("params", T.ArrayType(T.DoubleType())),
    ]
)
COMPONENTS = ("trend", "weekly", "yearly", "yhat")


def as_series(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Rename to the model's long form (ID, ds, y) with date-only ds."""
    return df.select(
        F.col(f"`{key}`").cast(T.StringType()).alias("ID"),
        F.to_date(F.col(f"`{time}`")).alias("ds"),
        F.col(f"`{value}`").cast(T.DoubleType()).alias("y"),
    )


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for i in range(1, order + 1):
        angle = 2.0 * math.pi * i * days / period
        cols.append(np.sin(angle))
        cols.append(np.cos(angle))
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def fit_one(days: np.ndarray, y: np.ndarray, yearly: bool = True, weekly: bool = True) -> list[float]:
    """Posterior-mode parameters of one series, in the fixed array layout.

    ``days`` are whole days since 1970-01-01, sorted ascending and distinct;
    ``y`` is finite.
    """
    n = len(days)
    start = float(days[0])
    span = float(days[-1] - days[0])
    t = (days - start) / span
    y_scale = float(np.max(np.abs(y)))
    if y_scale == 0.0:
        y_scale = 1.0
    ys = y / y_scale

    hist = int(math.floor(n * CHANGEPOINT_RANGE))
    n_cp = max(0, min(MAX_CHANGEPOINTS, hist - 1))
    yo = YEARLY_ORDER if yearly else 0
    wo = WEEKLY_ORDER if weekly else 0
    if np.all(ys == ys[0]):
        # A constant series is its own posterior mode up to the priors' pull
        # on the level, which is negligible; state it exactly.
        out = np.zeros(PARAMS_LEN)
        out[0:HEADER] = [y_scale, start, span, 0.0, ys[0], 0, yo, wo]
        return out.tolist()

    if n_cp > 0:
        idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
        cps = t[idx]
    else:
        cps = np.zeros(0)

    blocks = [np.ones((n, 1)), t[:, None], np.maximum(t[:, None] - cps[None, :], 0.0)]
    blocks.append(_fourier(days.astype(float), YEARLY_PERIOD, yo))
    blocks.append(_fourier(days.astype(float), WEEKLY_PERIOD, wo))
    X = np.hstack(blocks)
    p = X.shape[1]
    cp_slice = slice(2, 2 + n_cp)

    base_precision = np.full(p, 1.0 / SEASONALITY_PRIOR**2)
    base_precision[0] = base_precision[1] = 1.0 / LEVEL_PRIOR**2
    gram = X.T @ X
    xty = X.T @ ys

    # Trend changes have a Laplace prior, all other weights a Gaussian one. With
    # the noise held, the best weights are exact; the noise then follows from them.
    smooth = base_precision.copy()
    smooth[cp_slice] = 0.0
    sigma2 = max(float(np.var(ys)), SIGMA_FLOOR**2)
    b, last = np.zeros(p), np.inf
    while True:
        b_new = _sparse_weights(gram + sigma2 * np.diag(smooth), xty, sigma2 / CHANGEPOINT_PRIOR, cp_slice, b)
        moved = float(np.max(np.abs(X @ (b_new - b))))
        resid = ys - X @ b_new
        sigma2 = max((math.sqrt(n * n + 16.0 * float(resid @ resid)) - n) / 8.0, SIGMA_FLOOR**2)
        b = b_new
        # Below 1e-7, a step that is no shorter than the one before is rounding.
        if moved < TOLERANCE or last <= moved < 1e-7:
            break
        last = moved
    deltas = b[cp_slice]
    deltas = np.where(np.abs(deltas) < 1e-9, 0.0, deltas)
    yearly_w = b[2 + n_cp : 2 + n_cp + 2 * yo]
    weekly_w = b[2 + n_cp + 2 * yo :]

    out = np.zeros(PARAMS_LEN)
    out[0:HEADER] = [y_scale, start, span, b[1], b[0], n_cp, yo, wo]
    out[CP_AT : CP_AT + n_cp] = cps
    out[DELTA_AT : DELTA_AT + n_cp] = deltas
    out[YEARLY_AT : YEARLY_AT + 2 * yo] = yearly_w
    out[WEEKLY_AT : WEEKLY_AT + 2 * wo] = weekly_w
    out[WEEKLY_MEAN_AT] = np.mean(_fourier(days.astype(float), WEEKLY_PERIOD, wo) @ weekly_w)
    out[4] += out[WEEKLY_MEAN_AT]
    return out.tolist()


def fit_finite(days: np.ndarray, y: np.ndarray, yearly: bool = True, weekly: bool = True) -> list[float] | None:
    """``fit_one`` over the finite values; None when fewer than two are left."""
    finite = np.isfinite(y)
    return fit_one(days[finite], y[finite], yearly, weekly) if finite.sum() >= 2 else None


def _sparse_weights(a: np.ndarray, c: np.ndarray, penalty: float, sparse: slice, start: np.ndarray) -> np.ndarray:
    """The minimum of ``b'ab / 2 - c'b + penalty * sum(|b[sparse]|)``, beginning at ``start``.

    Weights that are not 0 keep their sign while a linear system is solved; one
    that would change it stops at 0 and leaves the set. Then the weight whose
    slope exceeds the penalty most joins. Each set is left for a lower value,
    so none comes twice and the search ends at the exact minimum.
    """
    b = start.copy()
    penalized = np.zeros(len(b), bool)
    penalized[sparse] = True
    sign = np.where(penalized, np.sign(b), 0.0)
    active = ~penalized | (sign != 0)

    def value(x: np.ndarray) -> float:
        return float(x @ a @ x / 2 - c @ x + penalty * np.abs(x[penalized]).sum())

    best = np.inf
    while True:
        while True:
            goal = np.zeros(len(b))
            goal[active] = _solve(a[np.ix_(active, active)], (c - penalty * sign)[active])
            crossing = active & penalized & (goal * sign < 0)
            if not crossing.any():
                b = goal
                break
            steps = np.full(len(b), np.inf)
            steps[crossing] = b[crossing] / (b[crossing] - goal[crossing])
            first = int(np.argmin(steps))
            b = np.where(active, b + steps[first] * (goal - b), 0.0)
            b[first], sign[first], active[first] = 0.0, 0.0, False
        reached = value(b)
        slope = c - a @ b
        excess = np.where(penalized & ~active, np.abs(slope) - penalty, -np.inf)
        joining = int(np.argmax(excess))
        if excess[joining] <= 1e-10 * (1 + penalty) or reached >= best:
            return b
        best = reached
        sign[joining], active[joining] = np.sign(slope[joining]), True


def predict_one(params: list[float] | np.ndarray, days: np.ndarray) -> dict[str, np.ndarray]:
    """trend, weekly, yearly, yhat of one fitted series at ``days``.

    The same arithmetic as ``components``; a switched-off seasonality is NaN
    (null) and left out of yhat.
    """
    p = np.asarray(params, dtype=float)
    days = days.astype(float)
    t = (days - p[1]) / p[2]
    trend = p[4] + p[3] * t
    trend = trend + np.maximum(t[:, None] - p[CP_AT:DELTA_AT][None, :], 0.0) @ p[DELTA_AT:YEARLY_AT]
    yearly = _fourier(days, YEARLY_PERIOD, YEARLY_ORDER) @ p[YEARLY_AT:WEEKLY_AT]
    weekly = _fourier(days, WEEKLY_PERIOD, WEEKLY_ORDER) @ p[WEEKLY_AT:WEEKLY_MEAN_AT] - p[WEEKLY_MEAN_AT]
    scale = p[0]
    out = {"trend": scale * trend}
    out["weekly"] = scale * weekly if p[7] > 0 else np.full(len(days), np.nan)
    out["yearly"] = scale * yearly if p[6] > 0 else np.full(len(days), np.nan)
    out["yhat"] = out["trend"] + np.nan_to_num(out["weekly"]) + np.nan_to_num(out["yearly"])
    return out


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    try:
        return np.linalg.solve(a, b)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, b, rcond=None)[0]


def _spread(series: DataFrame) -> int:
    """Partitions for series: each costs CPU, though their rows are few bytes."""
    spark = series.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _days(ds: pd.Series) -> np.ndarray:
    stamps = pd.to_datetime(ds)
    return ((stamps - pd.Timestamp("1970-01-01")) // pd.Timedelta(days=1)).to_numpy(dtype=np.int64)


def _fit_group(pdf: pd.DataFrame, yearly: bool, weekly: bool) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    days = _days(pdf["ds"])
    y = pdf["y"].to_numpy(dtype=float)
    n = len(pdf)
    params = fit_finite(days, y, yearly, weekly)
    status = "too_few_points" if params is None else "ok"
    return pd.DataFrame(
        {
            "ID": [pdf["ID"].iloc[0]],
            "n": [n],
            "first_ds": [pdf["ds"].iloc[0]],
            "last_ds": [pdf["ds"].iloc[-1]],
            "status": [status],
            "params": [params],
        }
    )


def fit_series(series: DataFrame, yearly: bool = True, weekly: bool = True, partitions: int | None = None) -> DataFrame:
    """One parameter row per ID: (ID, n, first_ds, last_ds, status, params).

    A series with fewer than two points gets status 'too_few_points' and no
    parameters; other series are unaffected. Series are spread over an
    explicit number of partitions, since the input is small in bytes but
    each fit costs CPU and adaptive coalescing would pack them into a few
    tasks.
    """
    if partitions is None:
        partitions = _spread(series)
    clean = series.where(F.col("ds").isNotNull() & F.col("y").isNotNull() & F.col("ID").isNotNull())
    spread = clean.repartition(partitions, "ID")
    return spread.groupBy("ID").applyInPandas(
        lambda pdf: _fit_group(pdf, yearly, weekly), schema=FIT_SCHEMA
    )


def _p(i: int) -> F.Column:
    return F.col("params")[i]


def components(rows: DataFrame, fits: DataFrame, keep: list[str]) -> DataFrame:
    """trend, weekly, yearly and yhat at each (ID, ds) row, from the fits.

    Built-in expressions only; a switched-off seasonality is null and left
    out of yhat. IDs without parameters get null components.
    """
    joined = rows.join(fits.select("ID", "params"), on="ID", how="left")
    day = F.unix_date(F.col("ds")).cast(T.DoubleType())
    t = (day - _p(1)) / _p(2)
    trend = _p(4) + _p(3) * t
    for j in range(MAX_CHANGEPOINTS):
        trend = trend + _p(DELTA_AT + j) * F.greatest(t - _p(CP_AT + j), F.lit(0.0))
    yearly = F.lit(0.0)
    for i in range(1, YEARLY_ORDER + 1):
        angle = F.lit(2.0 * math.pi * i / YEARLY_PERIOD) * day
        yearly = yearly + _p(YEARLY_AT + 2 * i - 2) * F.sin(angle) + _p(YEARLY_AT + 2 * i - 1) * F.cos(angle)
    weekly = -_p(WEEKLY_MEAN_AT)
    for i in range(1, WEEKLY_ORDER + 1):
        angle = F.lit(2.0 * math.pi * i / WEEKLY_PERIOD) * day
        weekly = weekly + _p(WEEKLY_AT + 2 * i - 2) * F.sin(angle) + _p(WEEKLY_AT + 2 * i - 1) * F.cos(angle)
    scale = _p(0)
    null = F.lit(None).cast(T.DoubleType())
    scaled = joined.select(
        *[F.col(c) for c in keep],
        (scale * trend).alias("trend"),
        F.when(_p(7) > 0, scale * weekly).otherwise(null).alias("weekly"),
        F.when(_p(6) > 0, scale * yearly).otherwise(null).alias("yearly"),
    )
    yhat = F.col("trend") + F.coalesce(F.col("weekly"), F.lit(0.0)) + F.coalesce(F.col("yearly"), F.lit(0.0))
    return scaled.withColumn("yhat", F.when(F.col("trend").isNotNull(), yhat).otherwise(null))


FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("ds", T.DateType()),
        T.StructField("Index", T.LongType()),
        T.StructField("observed", T.BooleanType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("trend", T.DoubleType()),
        T.StructField("weekly", T.DoubleType()),
        T.StructField("yearly", T.DoubleType()),
        T.StructField("yhat", T.DoubleType()),
    ]
)


def _forecast_group(
    points: pa.Table, horizon_days: int, yearly: bool, weekly: bool, reporting_weekdays_only: bool
) -> pa.Table:
    """Fit one series and evaluate it on its dates plus the daily horizon."""
    days = points["ds"].cast(pa.int32()).to_numpy().astype(np.int64)
    order = np.argsort(days, kind="stable")
    days, y = days[order], points["y"].to_numpy()[order]
    n = len(days)
    future = np.arange(days[-1] + 1, days[-1] + 1 + horizon_days, dtype=np.int64) if horizon_days > 0 else np.zeros(0, dtype=np.int64)
    all_days = np.concatenate([days, future])
    index = np.arange(len(all_days), dtype=np.int64)
    params = fit_finite(days, y, yearly, weekly)
    fitted = predict_one(params, all_days) if params is not None else dict.fromkeys(COMPONENTS, np.full(len(all_days), np.nan))
    # NaN stands for a missing value and becomes null.
    values = {"y": np.concatenate([y, np.full(len(future), np.nan)])} | {name: fitted[name] for name in COMPONENTS}
    out = pa.table(
        {
            "ID": pa.repeat(points["ID"][0], len(all_days)),
            "ds": pa.array(all_days.astype(np.int32)).cast(pa.date32()),
            "Index": index,
            "observed": index < n,
        }
        | {name: pa.array(value, from_pandas=True) for name, value in values.items()}
    )
    if reporting_weekdays_only:
        # Days since 1970-01-01 modulo 7 identify the weekday.
        reported = np.isin(all_days % 7, np.unique(days % 7))
        out = out.filter(pa.array((index >= n) & reported))
    return out


def fit_and_forecast(
    series: DataFrame,
    horizon_days: int = 365,
    yearly: bool = True,
    weekly: bool = True,
    partitions: int | None = None,
    reporting_weekdays_only: bool = False,
) -> DataFrame:
    """Fit every series and evaluate it on observed and future dates.

    One grouped pass: each task fits a series and evaluates the fit on its
    n observed dates and the ``horizon_days`` days after its last one, so the
    output needs no join back to a parameter table. Columns: ID, ds, Index,
    observed, y (null on future dates) and the four components. With
    ``reporting_weekdays_only`` only future dates are kept, and only those on
    a weekday the series reports on: a Sunday series keeps its 52 Sundays, a
    daily one every day (Index stays that of the daily grid).
    """
    if partitions is None:
        partitions = _spread(series)
    clean = series.where(F.col("ds").isNotNull() & F.col("y").isNotNull() & F.col("ID").isNotNull())
    return clean.repartition(partitions, "ID").groupBy("ID").applyInArrow(
        lambda points: _forecast_group(points, horizon_days, yearly, weekly, reporting_weekdays_only), schema=FORECAST_SCHEMA
    )


def per_series(series: DataFrame, function, schema: str) -> DataFrame:
    """One row per ID from ``function(days, y)``, which gets a series' whole days since 1970-01-01 and its values.

    A group is one series, bounded by the days that it spans.
    """

    def one(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        found = function(_days(pdf["ds"]), pdf["y"].to_numpy(dtype=float))
        return pd.DataFrame([[pdf["ID"].iloc[0], *found]], columns=["ID", *names])

    names = [part.split()[0] for part in schema.split(", ")]
    known = series.where(F.col("ds").isNotNull() & F.col("y").isNotNull() & F.col("ID").isNotNull())
    return known.repartition(_spread(series), "ID").groupBy("ID").applyInPandas(one, f"ID string, {schema}")


def _date(day: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(days=int(day))


def backtest(series: DataFrame, holdout_days: int = 91) -> DataFrame:
    """Errors of the forecast over each series' last days, from a fit that never saw them.

    ``naive_mae`` is the error of repeating the last value before the cutoff.
    """

    def one(days: np.ndarray, y: np.ndarray) -> list:
        cutoff = days[-1] - holdout_days
        known = days <= cutoff
        params = fit_finite(days[known], y[known])
        ahead, actual = days[~known], y[~known]
        mae = None if params is None else float(np.mean(np.abs(actual - predict_one(params, ahead)["yhat"])))
        naive = float(np.mean(np.abs(actual - y[known][-1]))) if known.any() else None
        return [_date(cutoff), int(known.sum()), len(ahead), mae, naive]

    return per_series(series, one, "cutoff date, n_train long, n_test long, mae double, naive_mae double")


def underlying_trend(series: DataFrame) -> DataFrame:
    """Each series' trend at both ends, its growth over the last 52 weeks, and when its season peaks."""

    def one(days: np.ndarray, y: np.ndarray) -> list:
        params = fit_finite(days, y)
        if params is None:
            return [None] * 4
        fitted, last = predict_one(params, days), days[-1]
        before = float(predict_one(params, np.array([last - YEAR_DAYS]))["trend"][0])
        growth = float(fitted["trend"][-1]) / before - 1 if days[0] <= last - YEAR_DAYS and before > 0 else None
        recent = days > last - YEAR_DAYS
        # Equal terms differ by rounding only, and the earliest of them counts.
        peak = int(np.argmax(np.round(fitted["yearly"][recent] / params[0], 9)))
        return [float(fitted["trend"][0]), float(fitted["trend"][-1]), growth, _date(days[recent][peak])]

    return per_series(series, one, "Trend_First double, Trend_Last double, Yearly_Growth double, Season_High date")


def outlook(series: DataFrame, weeks: int = 52) -> DataFrame:
    """The sum of each weekly series' last weeks beside the forecast sum of as many to come."""

    def one(days: np.ndarray, y: np.ndarray) -> list:
        last, params = days[-1], fit_finite(days, y)
        now = float(y[days > last - 7 * weeks].sum())
        ahead = None if params is None else float(predict_one(params, last + 7 * np.arange(1, weeks + 1))["yhat"].sum())
        growth = (ahead - now) / now if ahead is not None and now != 0 else None
        return [_date(last), now, ahead, growth]

    return per_series(series, one, "last_week date, Last_Units double, Next_Units double, Outlook_Growth double")


def unusual_points(series: DataFrame, spreads: float = 3.0, least: float = 1.0, least_points: int = 10) -> DataFrame:
    """Observed values further from their fit than ``spreads`` times what is usual for the series.

    The spread is the root of the mean squared deviation over all points of
    the series. Shorter series than ``least_points`` have no rows.
    """
    fitted = fit_and_forecast(series, 0).select("ID", "ds", "y", "yhat", (F.col("y") - F.col("yhat")).alias("deviation"))
    whole = Window.partitionBy("ID")
    spread = F.sqrt(F.avg(F.col("deviation") * F.col("deviation")).over(whole))
    judged = fitted.withColumns({"spread": spread, "_points": F.count("*").over(whole)})
    far = (F.abs("deviation") > spreads * F.col("spread")) & (F.abs("deviation") > least)
    return judged.where(far & (F.col("_points") >= least_points)).drop("_points")


def forecast_dates(series: DataFrame, horizon_days: int = 365) -> DataFrame:
    """Observed dates plus ``horizon_days`` daily dates after each ID's last.

    (ID, ds, Index, observed); Index runs 0.. by ds within each ID.
    """
    known = series.select("ID", "ds").where(F.col("ID").isNotNull() & F.col("ds").isNotNull())
    observed = known.repartition(_spread(series), "ID").distinct()
    by_date = Window.partitionBy("ID").orderBy("ds")
    placed = observed.select("ID", "ds", F.row_number().over(by_date).alias("_place"), F.lead("ds").over(by_date).alias("_next"))
    # The last date of a series brings the dates after it along, so only observed dates are sorted.
    ahead = F.when(F.col("_next").isNull(), F.sequence(F.lit(0), F.lit(max(horizon_days, 0)))).otherwise(F.array(F.lit(0)))
    dates = placed.select("ID", "ds", "_place", F.explode(ahead).alias("_ahead"))
    return dates.select(
        "ID",
        F.date_add("ds", F.col("_ahead")).alias("ds"),
        (F.col("_place") - 1 + F.col("_ahead")).cast(T.LongType()).alias("Index"),
        (F.col("_ahead") == 0).alias("observed"),
    )


def forecast_all(
    series: DataFrame,
    horizon_days: int = 365,
    yearly: bool = True,
    weekly: bool = True,
    fits: DataFrame | None = None,
    with_observed: bool = False,
) -> DataFrame:
    """Components and yhat on every observed and future date of every series.

    Without ``fits`` the series are fitted and evaluated in one grouped pass;
    with a parameter table the dates are scored by ``components``.
    """
    keep = ["ID", "ds", "Index"] + (["observed"] if with_observed else [])
    if fits is None:
        return fit_and_forecast(series, horizon_days, yearly, weekly).select(*keep, *COMPONENTS[:3], "yhat")
    dates = forecast_dates(series, horizon_days)
    return components(dates, fits, keep)


def actuals_with_fit(series: DataFrame, fits: DataFrame | None = None, yearly: bool = True, weekly: bool = True) -> DataFrame:
    """Each observed (ID, ds, y) with the fitted components; no future rows."""
    if fits is None:
        return fit_and_forecast(series, 0, yearly, weekly).select("ID", "ds", "y", *COMPONENTS)
    return components(series, fits, ["ID", "ds", "y"])


def series_index(series: DataFrame) -> DataFrame:
    """Zero-based position of every observed date within its series."""
    index = F.row_number().over(Window.partitionBy("ID").orderBy("ds")) - 1
    return series.select("ID", "ds", "y", index.cast(T.LongType()).alias("Index"))
