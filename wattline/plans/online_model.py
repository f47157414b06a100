"""A quantile model of the system direction that learns hour by hour.

One zone's history passes once, in time order. When an hour's value is published, the model learns
from the five forecasts that were made for it; then it forecasts the next five hours from what is
known by then. Each horizon has its own weights for every quantile level, so no forecast rests on
anything that came after its origin, and training and scoring are the same pass.

The model can also be trained beforehand: the weights that the zones learned before their holdout are
averaged and stored, and a backtest loads them. Only the scaling then comes from a zone's own history."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import sinks
from wattline.plans.backtest import FORECAST_SCHEMA, HORIZONS, QUANTILES, fold_rows
from wattline.plans.features import CALENDAR_COLUMNS, SPLIT_FEEDS, calendar_columns, spine_target, split_rows, target_grid, target_of
from wattline.plans.forecast_history import FORECAST_COLUMNS, MEAN_WINDOWS, target_at_origin, with_known_forecasts
from wattline.plans.market_tables import single_measure_of
from wattline.session import run_folder, ship_package
from wattline.sources.market import winning_items
from wattline.sources.tables import read_table

INPUTS = ("last_value", "value_24h_before", *[f"mean{n}" for n in MEAN_WINDOWS], *FORECAST_COLUMNS, *CALENDAR_COLUMNS)
RATE = 0.1


class OnlineQuantiles:
    """Linear quantile regressions for every horizon and level, updated by one observation at a time.

    Inputs and targets are scaled by their running mean and deviation; missing inputs count as their mean."""

    def __init__(self, inputs: int, levels: tuple[float, ...] = QUANTILES, weights: np.ndarray | None = None):
        """``weights`` are those of a trained model, which stay as they are."""
        self.levels, self.trained = np.array(levels), weights is not None
        self.weights = weights if self.trained else np.zeros((HORIZONS, len(levels), inputs + 1))
        self.steps = np.full(self.weights.shape, 1e-6)
        self.seen = np.zeros(inputs)
        self.mean, self.spread = np.zeros(inputs), np.zeros(inputs)
        self.scale, self.learned = 0.0, np.zeros(HORIZONS, int)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        deviation = np.sqrt(self.spread / np.maximum(self.seen, 1))
        z = np.where(np.isnan(x) | (deviation == 0), 0.0, (x - self.mean) / np.where(deviation == 0, 1, deviation))
        return np.concatenate([np.ones((len(x), 1)), np.clip(z, -6, 6)], axis=1)

    def learn(self, horizon: np.ndarray, x: np.ndarray, base: np.ndarray, y: float) -> None:
        """An hour's value ``y`` beside the inputs of the forecasts made for it (``horizon`` from 0)."""
        self.scale += (np.abs(y - base).mean() - self.scale) / min(self.learned.max() + 1, 500)
        for row in x:
            there = ~np.isnan(row)
            self.seen += there
            step = np.where(there, row - self.mean, 0)
            self.mean += step / np.maximum(self.seen, 1)
            self.spread += np.where(there, step * (row - self.mean), 0)
        self.learned[horizon] += 1
        if self.trained:
            return
        z = self._scaled(x)
        told = np.einsum("hqk,hk->hq", self.weights[horizon], z)
        wrong = self.levels - ((y - base)[:, None] < told * self.scale)
        slope = wrong[:, :, None] * z[:, None]
        self.steps[horizon] += slope ** 2
        self.weights[horizon] += RATE * slope / np.sqrt(self.steps[horizon])

    def forecast(self, horizon: np.ndarray, x: np.ndarray, base: np.ndarray) -> np.ndarray:
        """(row, level), in ascending order; NaN for a horizon that has learned nothing."""
        told = base[:, None] + np.einsum("hqk,hk->hq", self.weights[horizon], self._scaled(x)) * self.scale
        return np.where(self.learned[horizon][:, None] > 0, np.sort(told, axis=1), np.nan)


def run_through(rows: pd.DataFrame, model: OnlineQuantiles) -> pd.DataFrame:
    """Forecasts of one zone's ``wanted`` folds, each after learning from every hour up to its origin."""
    rows = rows.sort_values(["origin", "horizon"])
    horizon = rows["horizon"].to_numpy() - 1
    x = rows[list(INPUTS)].to_numpy(dtype=float)
    base = rows["last_value"].fillna(rows["value_24h_before"]).to_numpy(dtype=float)
    y = rows["actual"].to_numpy(dtype=float)
    usable, wanted = ~np.isnan(base), rows["wanted"].to_numpy()
    told = np.full((len(rows), len(QUANTILES)), np.nan)
    none = np.empty(0, int)
    by_origin, by_date = (rows.reset_index(drop=True).groupby(c).indices for c in ("origin", "date"))
    for now in sorted(by_origin.keys() | by_date.keys()):
        past = by_date.get(now, none)
        past = past[usable[past] & ~np.isnan(y[past])]
        if len(past):
            model.learn(horizon[past], x[past], base[past], y[past[0]])
        ahead = by_origin.get(now, none)
        ahead = ahead[wanted[ahead]]
        if len(ahead):
            told[ahead] = model.forecast(horizon[ahead], x[ahead], base[ahead])
    rows, told = rows[wanted], told[wanted]
    middle = told[:, len(QUANTILES) // 2 - 1:len(QUANTILES) // 2 + 1].mean(axis=1)
    n = len(QUANTILES)
    return pd.DataFrame({**{c: np.repeat(rows[c].to_numpy(), n) for c in ("zone", "origin", "horizon", "date")},
                         "point": np.repeat(middle, n), "quantile": np.tile(QUANTILES, len(rows)), "yhat": told.ravel()})


def model_inputs(responses: DataFrame, forecasts: DataFrame, holidays: DataFrame, ramadan: DataFrame, staging: str) -> DataFrame:
    """One row per zone, origin and horizon over the whole history, with what was known at the origin.

    ``wanted`` marks the backtest folds."""
    ship_package(responses.sparkSession)
    items = sinks.stage(winning_items(responses, SPLIT_FEEDS), f"{staging}/items")
    grid = sinks.stage(target_grid(target_of(items)), f"{staging}/grid")
    hours = sinks.stage(split_rows(spine_target(single_measure_of(items, "ptf"), grid)), f"{staging}/hours")
    folds = fold_rows(hours).select("zone", "origin", "horizon", F.lit(True).alias("wanted"))
    every = fold_rows(hours.where("split <> 'test'").withColumn("split", F.lit("val")))
    known = with_known_forecasts(target_at_origin(every, grid), forecasts).join(folds, ["zone", "origin", "horizon"], "left")
    rows = calendar_columns(known, holidays, ramadan).select(
        "zone", "origin", "horizon", "date", "actual", F.coalesce("wanted", F.lit(False)).alias("wanted"), *[F.col(c).cast("double") for c in INPUTS])
    return sinks.stage(rows, f"{staging}/inputs")


def backtest_model(rows: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """Quantile forecasts of the wanted folds of ``model_inputs`` with the fold's actual.

    A zone that never published a target has no folds; a fold before anything was learned gets NULL."""
    def forecast(zone: pd.DataFrame) -> pd.DataFrame:
        return run_through(zone, OnlineQuantiles(len(INPUTS), weights=weights))
    told = rows.groupBy("zone").applyInPandas(forecast, FORECAST_SCHEMA)
    told = told.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("point", "yhat")})
    return told.join(rows.select("zone", "origin", "horizon", "actual"), ["zone", "origin", "horizon"], "left")


def train_weights(rows: DataFrame, path: str) -> None:
    """Train on the hours of all zones before their holdout and store the mean weights under ``path``."""
    def learn(zone: pd.DataFrame) -> pd.DataFrame:
        model = OnlineQuantiles(len(INPUTS))
        first = zone.loc[zone["wanted"], "origin"].min()
        run_through(zone[zone["date"] <= first].assign(wanted=False), model)
        learned = int(model.learned.min())
        return pd.DataFrame({"place": np.arange(model.weights.size), "weight": model.weights.ravel(), "hours": learned})
    learned = rows.groupBy("zone").applyInPandas(learn, "place int, weight double, hours long")
    mean = F.try_divide(F.sum(F.col("weight") * F.col("hours")), F.sum("hours"))
    learned.groupBy("place").agg(F.coalesce(mean, F.lit(0.0)).alias("weight")).coalesce(1).write.parquet(path)


def load_weights(spark: SparkSession, path: str) -> np.ndarray:
    """Weights that ``train_weights`` stored: a table of fixed size."""
    stored = spark.read.parquet(path).orderBy("place").toPandas()
    return stored["weight"].to_numpy().reshape(HORIZONS, len(QUANTILES), -1)


def _inputs(spark: SparkSession, folder: str, run: str) -> DataFrame:
    t = lambda n: read_table(spark, folder, n)
    return model_inputs(t("market_responses"), t("vendor_forecasts"), t("holidays"), t("ramadan_days"), run)


def learned_quantile_model(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest folds forecast by a model that each zone's hours have taught one after another."""
    return backtest_model(_inputs(spark, folder, run_folder(spark, "learned_quantile_model")))


def quantile_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest folds forecast by one model that was trained on all zones beforehand and is loaded from its file."""
    run = run_folder(spark, "quantile_backtest")
    rows = _inputs(spark, folder, run)
    train_weights(rows, f"{run}/model")
    return backtest_model(rows, load_weights(spark, f"{run}/model"))
