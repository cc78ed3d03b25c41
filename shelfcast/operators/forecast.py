"""Daily demand forecasting for one series or for many series in parallel.

The model is the additive decomposable form of Taylor & Letham, "Forecasting at
Scale" (The American Statistician 72(1), 2018):

    y(t) = offset + growth * t + sum_j delta_j * max(t - s_j, 0) + yearly(t) + weekly(t) + noise

with time scaled to [0, 1] over the history, 25 potential changepoints ``s_j``
spread over the first 80% of the observations, yearly Fourier terms of order 10
(period 365.25 days) and weekly terms of order 3 (when the history spans at
least two weeks). Coefficients get Gaussian priors (variance 25 for ``offset`` and
``growth``, ``2 * 0.05**2`` for changepoint deltas, 100 for seasonal terms) and the
MAP estimate is a ridge solve, iterated a few rounds with the noise variance
re-estimated from the residuals.

Distribution: Spark first reduces the sales to one row per (series, day) and then
brings the days of a series together. Their number is that of days of history,
never the sales volume, so a hot store or product cannot overload a task. Tasks fit
series of similar length together, in blocks of bounded size, so that millions of short
series cost little more than the arithmetic. The fit returns one parameter row per
series, from which any dates can also be scored with plain Spark expressions.

Prediction band: the in-sample residual quantiles give the 80% band around the
fit; past the history, the band widens with the variance of future trend
changes, ``2 S lambda^2 h^3 / 3`` (S changepoints per unit time, ``lambda`` the
mean absolute fitted delta, ``h`` the scaled time past the last date).
"""

from __future__ import annotations

import datetime as dt
import math
import sys
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import timestamp_ntz
from ..functions.joins import join_null_safe

EPOCH = dt.date(1970, 1, 1)
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
YEARLY_ORDER = 10
YEARLY_PERIOD = 365.25
WEEKLY_ORDER = 3
WEEKLY_PERIOD = 7.0
PRIOR_TREND = 25.0
PRIOR_DELTA = 2 * 0.05 ** 2
PRIOR_SEASONAL = 100.0
PRIOR_ABSENT = 1e-9  # keeps yearly terms at zero in series of under a year
FIT_ROUNDS = 5
BAND_WIDTH = 0.8
HORIZON_DAYS = 90
BLOCK_DAYS = 10_000  # days of all series that are fitted together, each a row of about 50 numbers

PARAM_FIELDS = [
    T.StructField("n_days", T.LongType()),
    T.StructField("first_ds", T.DateType()),
    T.StructField("last_ds", T.DateType()),
    T.StructField("t_span", T.DoubleType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("growth", T.DoubleType()),
    T.StructField("offset", T.DoubleType()),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("deltas", T.ArrayType(T.DoubleType())),
    T.StructField("yearly", T.ArrayType(T.DoubleType())),
    T.StructField("weekly", T.ArrayType(T.DoubleType())),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("band_low", T.DoubleType()),
    T.StructField("band_high", T.DoubleType()),
    T.StructField("trend_rate_var", T.DoubleType()),
    T.StructField("fit_var", T.DoubleType()),
]


# --- blocks of series, in a task -----------------------------------------------


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for n in range(1, order + 1):
        angle = 2.0 * math.pi * n * days / period
        cols.extend([np.sin(angle), np.cos(angle)])
    return np.column_stack(cols)


def _changepoints(t: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each series' number of changepoints and their times; unused places hold infinity."""
    hist = np.floor(counts * CHANGEPOINT_RANGE).astype(int)
    n = np.clip(hist - 1, 0, N_CHANGEPOINTS)[:, None]
    place = np.arange(1, N_CHANGEPOINTS + 1)
    at = np.round(place * ((hist - 1)[:, None] / np.maximum(n, 1))).astype(int)
    used = place <= n
    return n[:, 0], np.where(used, np.take_along_axis(t, np.where(used, at, 0), 1), np.inf)


def _seasons(days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The yearly and weekly terms of each different day, and where those of every one of ``days`` stand."""
    known, at = np.unique(days, return_inverse=True)
    terms = np.hstack([_fourier(known, YEARLY_PERIOD, YEARLY_ORDER), _fourier(known, WEEKLY_PERIOD, WEEKLY_ORDER)])
    return terms, at.reshape(days.shape)


def _design(days: np.ndarray, first_day: np.ndarray, span: np.ndarray, cps: np.ndarray) -> np.ndarray:
    """The model's terms for ``days`` (series x day): offset, growth, changepoints, yearly, weekly."""
    t = (days - first_day[:, None]) / span[:, None]
    seasons, at = _seasons(days)
    x = np.empty((*t.shape, 2 + N_CHANGEPOINTS + seasons.shape[1]))
    x[..., 0], x[..., 1] = 1.0, t
    changes = x[..., 2:2 + N_CHANGEPOINTS]
    np.subtract(t[..., None], cps[:, None, :], out=changes)
    np.maximum(changes, 0.0, out=changes)
    x[..., 2 + N_CHANGEPOINTS:] = seasons[at]
    return x


def _fit_block(days: np.ndarray, y: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Fit every row of ``days`` and ``y``, of which the first ``counts`` values (two or more) are the series."""
    real = np.arange(days.shape[1]) < counts[:, None]
    first, last = days[:, 0], days[:, -1]
    span = np.where(last > first, last - first, 1.0)
    scale = np.max(np.abs(y), axis=1, where=real, initial=0.0)
    scale[scale == 0] = 1.0
    ys = np.where(real, y / scale[:, None], 0.0)
    n_cp, cps = _changepoints((days - first[:, None]) / span[:, None], counts)
    terms = _design(np.hstack([days, last[:, None] + np.arange(1.0, HORIZON_DAYS + 1)]), first, span, cps)
    terms[span < 14, :, -2 * WEEKLY_ORDER:] = 0.0  # too short for weekly terms
    x, ahead = terms[:, :days.shape[1]], terms[:, days.shape[1]:]
    x[~real] = 0.0
    prior = np.tile(np.repeat([PRIOR_TREND, PRIOR_DELTA, PRIOR_SEASONAL],
                              [2, N_CHANGEPOINTS, 2 * (YEARLY_ORDER + WEEKLY_ORDER)]), (len(days), 1))
    yearly = slice(2 + N_CHANGEPOINTS, 2 + N_CHANGEPOINTS + 2 * YEARLY_ORDER)
    prior[span < 365, yearly] = PRIOR_ABSENT
    xt = x.transpose(0, 2, 1)
    xtx, xty = xt @ x, xt @ ys[..., None]
    diagonal = np.arange(x.shape[2])

    def penalised(series: np.ndarray) -> np.ndarray:
        out = xtx[series]
        out[:, diagonal, diagonal] += sigma2[series, None] / prior[series]
        return out

    mean = ys.sum(axis=1) / counts
    sigma2 = np.maximum((np.where(real, ys - mean[:, None], 0.0) ** 2).sum(axis=1) / counts, 1e-4)
    beta, every = np.empty_like(xty), np.arange(len(days))
    moving = every
    for _ in range(FIT_ROUNDS):
        beta[moving] = np.linalg.solve(penalised(moving), xty[moving])
        resid = ys - (x @ beta)[..., 0]
        before, sigma2 = sigma2, np.maximum((resid ** 2).sum(axis=1) / counts, 1e-8)
        moving = np.flatnonzero(sigma2 != before)  # the others would get the same solution again
    beta = beta[..., 0]
    # Estimating the parameters costs degrees of freedom and adds error to new days.
    inverse = np.linalg.inv(penalised(every))
    noise = sigma2 * counts / np.maximum(counts - (inverse * xtx).sum(axis=(1, 2)), 1.0)
    spread = (inverse * (ahead.transpose(0, 2, 1) @ ahead)).sum(axis=(1, 2)) / HORIZON_DAYS
    deltas = beta[:, 2:2 + N_CHANGEPOINTS]
    lam = np.abs(deltas).sum(axis=1) / np.maximum(n_cp, 1)
    ranked = np.sort(np.where(real, resid * scale[:, None], np.inf), axis=1)
    return {
        "n_days": counts, "first_ds": first, "last_ds": last, "t_span": span, "y_scale": scale,
        "growth": beta[:, 1], "offset": beta[:, 0], "n_changepoints": n_cp, "changepoints": cps, "deltas": deltas,
        "yearly": beta[:, yearly], "weekly": beta[:, yearly.stop:], "sigma": np.sqrt(sigma2) * scale,
        "band_low": np.minimum(_quantile(ranked, counts, (1 - BAND_WIDTH) / 2), 0.0),
        "band_high": np.maximum(_quantile(ranked, counts, 1 - (1 - BAND_WIDTH) / 2), 0.0),
        "trend_rate_var": 2.0 * n_cp * lam ** 2 / 3.0,
        "fit_var": scale ** 2 * (noise * (1.0 + spread) - sigma2),
    }


def _quantile(ranked: np.ndarray, counts: np.ndarray, q: float) -> np.ndarray:
    """The ``q`` quantile of the first ``counts`` values of each sorted row, between neighbours by proportion."""
    at = (counts - 1) * q
    below = np.floor(at).astype(int)
    low, high = (np.take_along_axis(ranked, i[:, None], 1)[:, 0] for i in (below, np.minimum(below + 1, counts - 1)))
    return low + (high - low) * (at - below)


def _score_block(params: dict[str, np.ndarray], days: np.ndarray, width: float = BAND_WIDTH) -> tuple[np.ndarray, ...]:
    """Point estimate and band for ``days`` (series x day) from fitted parameters."""
    first, span, scale = params["first_ds"], params["t_span"], params["y_scale"][:, None]
    t = (days - first[:, None]) / span[:, None]
    yhat = params["offset"][:, None] + params["growth"][:, None] * t
    for delta, start in zip(params["deltas"].T, params["changepoints"].T, strict=True):
        yhat += delta[:, None] * np.maximum(t - start[:, None], 0.0)
    seasons, at = _seasons(days)
    by_series = np.hstack([params["yearly"], params["weekly"]]) @ seasons.T
    yhat = (yhat + np.take_along_axis(by_series, at, 1)) * scale
    z = NormalDist().inv_cdf(0.5 + width / 2)
    h = np.maximum(t - 1.0, 0.0)
    new_var = (scale * z) ** 2 * params["trend_rate_var"][:, None] * h ** 3
    new_var += np.where(h > 0, params["fit_var"][:, None], 0.0) * z ** 2
    return (yhat, yhat - np.sqrt(params["band_low"][:, None] ** 2 + new_var),
            yhat + np.sqrt(params["band_high"][:, None] ** 2 + new_var))


class _Rows:
    """Values of several series one after another, taken out as a table with one row per series."""

    def __init__(self, owner: np.ndarray, n_series: int):
        self.counts = np.bincount(owner, minlength=n_series)
        self.starts = np.cumsum(self.counts) - self.counts

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Where the values of series ``ids`` stand; shorter rows repeat their last one."""
        counts = self.counts[ids, None]
        return self.starts[ids, None] + np.minimum(np.arange(counts.max()), counts - 1)


def _whole_series(batches, keys: list[str]):
    """Rows sorted by series, dealt out so that none is split: yields batches and where each of their series ends."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pa.concat_batches([rest, batch])
        ends = _series_ends(batch, keys)
        whole = int(ends[-2]) if len(ends) > 1 else 0
        if whole:
            yield batch.slice(0, whole), ends[:-1]
        rest = batch.slice(whole)
    if rest is not None and len(rest):
        yield rest, _series_ends(rest, keys)


def _series_ends(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    return np.unique(np.concatenate([pc.run_end_encode(batch.column(k)).run_ends.to_numpy() for k in keys]))


def _fitted_blocks(batch: pa.RecordBatch, ends: np.ndarray):
    """Fit all series of a batch: yields a row of each, their parameters, their dates and values, and the number of dates."""
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    day, y = batch.column("day").to_numpy().astype(float), batch.column("y").to_numpy(zero_copy_only=False)
    order = np.lexsort((day, owner))
    owner, day, y = owner[order], day[order], y[order]
    known = ~np.isnan(y)
    new = np.append(True, (owner[1:] != owner[:-1]) | (day[1:] != day[:-1]))
    rows, dates = _Rows(owner[known], len(ends)), _Rows(owner[new], len(ends))
    known_day, known_y, date, date_y = day[known], y[known], day[new], y[new]
    # The longest series come first, so each block holds series of similar length.
    ids = np.argsort(-rows.counts, kind="stable")[:np.count_nonzero(rows.counts > 1)]
    while len(ids):
        n = max(1, BLOCK_DAYS // (int(rows.counts[ids[0]]) + HORIZON_DAYS))
        block, ids = ids[:n], ids[n:]
        at = rows.places(block)
        params = _fit_block(known_day[at], known_y[at], rows.counts[block])
        at = dates.places(block)
        yield ends[block] - 1, params, date[at], date_y[at], dates.counts[block]


# The per-series fit runs in Python workers; ship this module's code with each
# task so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _dates(days: np.ndarray) -> pa.Array:
    return pa.array(days.astype(np.int32)).view(pa.date32())


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The first ``sizes`` values of each row, as lists."""
    used = np.arange(values.shape[1]) < sizes[:, None]
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), values[used])


def _fit_task(keys: list[str]):
    def run(batches):
        for batch, ends in _whole_series(batches, keys):
            for ids, params, *_ in _fitted_blocks(batch, ends):
                sizes = {"changepoints": params["n_changepoints"], "deltas": params["n_changepoints"]}
                columns = {k: batch.column(k).take(pa.array(ids)) for k in keys}
                for field in PARAM_FIELDS:
                    value = params[field.name]
                    if value.ndim == 2:
                        columns[field.name] = _lists(value, sizes.get(field.name, np.full(len(ids), value.shape[1])))
                    else:
                        columns[field.name] = _dates(value) if field.dataType == T.DateType() else pa.array(value)
                yield pa.RecordBatch.from_pydict(columns)
    return run


def _forecast_task(keys: list[str], periods: int, actual: bool = False):
    def run(batches):
        for batch, ends in _whole_series(batches, keys):
            for ids, params, history, y, counts in _fitted_blocks(batch, ends):
                days = np.hstack([history, history[:, -1:] + np.arange(1.0, periods + 1)])
                future = np.broadcast_to(np.arange(days.shape[1]) >= history.shape[1], days.shape)
                used = future | (np.arange(days.shape[1]) < counts[:, None])
                columns = {k: batch.column(k).take(pa.array(np.repeat(ids, used.sum(axis=1)))) for k in keys}
                values = [_dates(days[used]), future[used], *(v[used] for v in _score_block(params, days))]
                columns |= dict(zip(PREDICTION_COLUMNS, values, strict=True))
                if actual:
                    y = np.hstack([y, np.full((len(y), periods), np.nan)])
                    columns["y"] = pa.array(y[used], from_pandas=True)  # null where unknown
                yield pa.RecordBatch.from_pydict(columns)
    return run


PREDICTION_COLUMNS = ["ds", "is_future", "yhat", "yhat_lower", "yhat_upper"]


# --- Spark side ----------------------------------------------------------------


def fit_models(series: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One parameter row per series of ``(*keys, ds, y)``; series under two days are skipped."""
    group_keys, data = _grouped_input(series.where(F.col("y").isNotNull()), keys)
    schema = T.StructType([T.StructField(k, data.schema[k].dataType, True) for k in group_keys] + PARAM_FIELDS)
    params = data.mapInArrow(_fit_task(group_keys), schema)
    return params.drop("_series") if not keys else params


def _grouped_input(series: DataFrame, keys: tuple[str, ...]) -> tuple[list[str], DataFrame]:
    """Series rows with a non-NULL date, sorted by series and spread over a fixed number of tasks by series key.

    Fits are CPU-bound Python work on small inputs, so adaptive execution must not
    merge the shuffle into a few partitions: an explicit repartition keeps one
    task per core (or per shuffle partition on a cluster).
    """
    data = series.where(F.col("ds").isNotNull())
    group_keys = list(keys)
    if not group_keys:
        data = data.withColumn("_series", F.lit(0))
        group_keys = ["_series"]
    spark = series.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = data.select(*group_keys, F.unix_date("ds").alias("day"), F.col("y").cast("double").alias("y"))
    return group_keys, rows.repartition(tasks, *group_keys).sortWithinPartitions(*group_keys)


def future_frame(series: DataFrame, keys: tuple[str, ...] = (), periods: int = HORIZON_DAYS) -> DataFrame:
    """Observed dates of each series plus the ``periods`` days after its last one."""
    history = series.where(F.col("ds").isNotNull()).select(*keys, "ds", F.lit(False).alias("is_future"))
    last = series.where(F.col("ds").isNotNull()).groupBy(*keys).agg(F.max("ds").alias("_last"))
    future = last.select(*keys, F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", periods)))
                         .alias("ds"), F.lit(True).alias("is_future"))
    return history.unionByName(future)


def _seasonal(coef: Column, days: Column, period: float, order: int) -> Column:
    def term(acc, n):
        angle = F.lit(2.0 * math.pi) * n * days / F.lit(period)
        return (acc + F.element_at(coef, n * 2 - 1) * F.sin(angle)
                + F.element_at(coef, n * 2) * F.cos(angle))
    return F.aggregate(F.sequence(F.lit(1), F.lit(order)), F.lit(0.0), term)


def predict(params: DataFrame, frame: DataFrame, keys: tuple[str, ...] = (),
            width: float = BAND_WIDTH) -> DataFrame:
    """Score ``frame`` (``*keys, ds``) with the fitted parameters: ``yhat`` and the band."""
    z = NormalDist().inv_cdf(0.5 + width / 2)
    if keys:
        # One parameter row per series; adaptive execution broadcasts it when small.
        joined = join_null_safe(frame, params, list(keys))
    else:
        # A single series has exactly one parameter row: it becomes literals in the projection.
        row = params.first()
        if row is None:
            return frame.limit(0).select(*keys, "ds", *[c for c in frame.columns if c not in (*keys, "ds")],
                                         *[F.lit(None).cast("double").alias(c)
                                           for c in ("yhat", "yhat_lower", "yhat_upper")])
        joined = frame.select("*", *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in PARAM_FIELDS])
    t = F.datediff("ds", "first_ds") / F.col("t_span")
    days = F.datediff("ds", F.lit(EPOCH)).cast("double")
    bends = F.aggregate(F.zip_with("deltas", "changepoints", lambda d, s: d * F.greatest(t - s, F.lit(0.0))),
                        F.lit(0.0), lambda acc, x: acc + x)
    trend = F.col("offset") + F.col("growth") * t + bends
    season = (_seasonal(F.col("yearly"), days, YEARLY_PERIOD, YEARLY_ORDER)
              + _seasonal(F.col("weekly"), days, WEEKLY_PERIOD, WEEKLY_ORDER))
    yhat = (trend + season) * F.col("y_scale")
    h = F.greatest(t - F.lit(1.0), F.lit(0.0))
    trend_sd = F.col("y_scale") * F.sqrt(F.col("trend_rate_var") * h * h * h) * F.lit(z)
    new_var = F.when(h > 0, F.col("fit_var") * F.lit(z * z)).otherwise(0.0)
    lower = F.sqrt(F.col("band_low") * F.col("band_low") + trend_sd * trend_sd + new_var)
    upper = F.sqrt(F.col("band_high") * F.col("band_high") + trend_sd * trend_sd + new_var)
    extra = [c for c in frame.columns if c not in (*keys, "ds")]
    return (joined.withColumn("yhat", yhat)
            .select(*keys, "ds", *extra, "yhat",
                    (F.col("yhat") - lower).alias("yhat_lower"), (F.col("yhat") + upper).alias("yhat_upper")))


def forecast(series: DataFrame, keys: tuple[str, ...] = (), periods: int = HORIZON_DAYS,
             params: DataFrame | None = None, actual: bool = False) -> DataFrame:
    """History and ``periods`` future days per series: ``(*keys, ds, is_future, yhat, band)``.

    Without ``params`` each series is fitted and scored in the same task
    (one shuffle, vectorised scoring). With a stored parameter table the
    dates are scored by Spark expressions instead. Series without a model
    (under two days) produce no rows.

    With ``actual``, the fitted series' own values come along as ``y``, so that errors need
    no join. This asks for one row per series and day, and for no ``params``.
    """
    if params is not None:
        if actual:
            raise ValueError("actual values come with newly fitted models only")
        return predict(params, future_frame(series, keys, periods), keys)
    group_keys, data = _grouped_input(series, keys)
    schema = T.StructType([data.schema[k] for k in group_keys] + [
        T.StructField("ds", T.DateType()), T.StructField("is_future", T.BooleanType()),
        T.StructField("yhat", T.DoubleType()), T.StructField("yhat_lower", T.DoubleType()),
        T.StructField("yhat_upper", T.DoubleType())] + [T.StructField("y", T.DoubleType())] * actual)
    out = data.mapInArrow(_forecast_task(group_keys, periods, actual), schema)
    return out.drop("_series") if not keys else out


def as_gold(pred: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rename to the published forecast columns."""
    return pred.select(*keys, F.col("ds").alias("forecast_date"), F.col("yhat").alias("predicted_units"),
                       F.col("yhat_lower").alias("min_expected"), F.col("yhat_upper").alias("max_expected"))


# --- errors and metrics ------------------------------------------------------------


def forecast_errors(predictions: DataFrame, actuals: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per (keys, day) with an actual: ``abs_error = |y - yhat|`` and ``pct_error = abs_error / y``.

    ``pct_error`` is NULL when the actual is zero (a percentage of nothing).
    """
    a = actuals.where(F.col("y").isNotNull()).select(*keys, "ds", F.col("y").cast("double").alias("y"))
    p = predictions.where(F.col("yhat").isNotNull()).select(*keys, "ds", F.col("yhat").cast("double").alias("yhat"))
    return fitted_errors(join_null_safe(a, p, [*keys, "ds"]), keys)


def fitted_errors(days: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The same errors for ``days`` that hold both the actual ``y`` and ``yhat``; others are left out."""
    abs_error = F.abs(F.col("y") - F.col("yhat"))
    known = days.where(F.col("y").isNotNull() & F.col("yhat").isNotNull())
    return known.select(*keys, "ds", "y", "yhat", abs_error.alias("abs_error"),
                        F.when(F.col("y") != 0, abs_error / F.col("y")).alias("pct_error"))


def forecast_metrics(errors: DataFrame, keys: tuple[str, ...] = (), run_ts: dt.datetime | None = None) -> DataFrame:
    """MAE, MAPE (a fraction, zero actuals left out), RMSE and accuracy = 1 - MAPE."""
    agg = errors.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("abs_error").alias("mae"),
        F.avg("pct_error").alias("mape"),
        F.sqrt(F.avg(F.col("abs_error") * F.col("abs_error"))).alias("rmse"))
    out = agg.withColumn("accuracy", 1 - F.col("mape"))
    if run_ts is not None:
        out = out.withColumn("last_run", timestamp_ntz(run_ts))
    return out


def seasonal_naive(series: DataFrame, keys: tuple[str, ...] = (), lag_days: int = 7) -> DataFrame:
    """Stand-in predictions: each day's value ``lag_days`` earlier in the same series."""
    prior = series.select(*keys, F.date_add("ds", lag_days).alias("ds"), F.col("y").alias("yhat"))
    return join_null_safe(series.select(*keys, "ds"), prior, [*keys, "ds"])


def holdout_accuracy(series: DataFrame, keys: tuple[str, ...] = (), horizon: int = HORIZON_DAYS) -> DataFrame:
    """Out-of-sample accuracy: fit each series without its last ``horizon`` days, score those days.

    Returns per series the error metrics of the model on the held-out days and,
    for comparison, the mean absolute error of predicting each held-out day by
    the training weekday mean.
    """
    single = not keys
    if single:
        series, keys = series.withColumn("_series", F.lit(0)), ("_series",)
    known = series.where(F.col("ds").isNotNull())
    ends = known.groupBy(*keys).agg(F.date_sub(F.max("ds"), horizon).alias("_cutoff"))
    marked = join_null_safe(known, ends, list(keys))
    train = marked.where(F.col("ds") <= F.col("_cutoff")).select(*keys, "ds", "y")
    test = marked.where(F.col("ds") > F.col("_cutoff")).select(*keys, "ds", "y")
    pred = predict(fit_models(train, keys), test.select(*keys, "ds"), keys)
    metrics = forecast_metrics(forecast_errors(pred, test, keys), keys)
    weekday = F.dayofweek("ds").alias("_dow")
    means = train.where(F.col("y").isNotNull()).groupBy(*keys, weekday).agg(F.avg("y").alias("_mean"))
    scored = join_null_safe(test.where(F.col("y").isNotNull()).select(*keys, "y", weekday), means,
                            [*keys, "_dow"])
    baseline = scored.groupBy(*keys).agg(F.avg(F.abs(F.col("y") - F.col("_mean"))).alias("baseline_mae"))
    out = join_null_safe(metrics, baseline, list(keys), "left")
    return out.drop("_series") if single else out


def drifting_forecasts(series: DataFrame, key: str, weeks: int = 4, slack: float = 0.5, limit: float = 5.0) -> DataFrame:
    """Days on which a series has clearly missed its predictions in one direction: ``(key, alert_date, direction)``.

    A day's stand-in prediction is the mean of the same weekday in the ``weeks`` weeks before, as
    far as known. Errors, in units of the series' own root mean square error, add up in two
    sums, one per direction, that lose ``slack`` a day and never fall below zero. A sum over
    ``limit`` gives an alert and both start again. Each group is one series' days.
    """
    day = Window.partitionBy(key).orderBy(F.datediff("ds", F.lit(EPOCH)))
    before = F.array_compact(F.array(*[F.max("y").over(day.rangeBetween(-7 * w, -7 * w)) for w in range(1, weeks + 1)]))
    known = series.dropna(subset=[key, "y"]).withColumn("before", before).where(F.size("before") > 0)
    mean = F.aggregate("before", F.lit(0.0), lambda total, y: total + y) / F.size("before")
    days = F.array_sort(F.collect_list(F.struct("ds", "error")))
    stores = (known.select(key, "ds", (F.col("y") - mean).alias("error")).groupBy(key)
              .agg(days.alias("days"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("scale")).where("scale > 0"))
    alerts = "array<struct<alert_date:date,direction:string>>"

    def step(state: Column, day: Column) -> Column:
        error = day["error"] / F.col("scale")
        high = F.greatest(F.lit(0.0), state["high"] + error - slack)
        low = F.greatest(F.lit(0.0), state["low"] - error - slack)
        alert = (high > limit) | (low > limit)
        found = F.struct(day["ds"].alias("alert_date"), F.when(high > limit, "too_low").otherwise("too_high").alias("direction"))
        return F.struct(F.when(alert, 0.0).otherwise(high).alias("high"), F.when(alert, 0.0).otherwise(low).alias("low"),
                        F.when(alert, F.concat(state["alerts"], F.array(found))).otherwise(state["alerts"]).cast(alerts).alias("alerts"))

    start = F.struct(F.lit(0.0).alias("high"), F.lit(0.0).alias("low"), F.array().cast(alerts).alias("alerts"))
    return stores.select(key, F.explode(F.aggregate("days", start, step, lambda state: state["alerts"])).alias("alert")).select(key, "alert.*")
