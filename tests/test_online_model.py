"""The hour-by-hour quantile model: nothing after an origin counts, quantiles are in order, a zone without history does no harm."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import data_dir
from wattline.plans.online_model import OnlineQuantiles, backtest_model, load_weights, model_inputs, train_weights
from wattline.sources.tables import read_table


@pytest.fixture(scope="module")
def rows(spark, tmp_path_factory):
    t = lambda n: read_table(spark, data_dir("sf0.001"), n)
    staging = str(tmp_path_factory.mktemp("model"))
    # One more zone with prices alone, made from the prices of the others.
    responses = t("market_responses")
    zone = responses.agg(F.min("zone")).first()[0]
    bare = responses.where((F.col("zone") == zone) & (F.col("feed") == "day_ahead_price")).withColumn("zone", F.lit("bare"))
    silent = responses.where((F.col("zone") == zone) & (F.col("feed") == "order_summary_up")).withColumns({
        "zone": F.lit("bare"), "body": F.regexp_replace("body", r'"net": ?[^,}]+', '"net": null')})
    return model_inputs(responses.unionByName(bare).unionByName(silent), t("vendor_forecasts"), t("holidays"), t("ramadan_days"), staging)


def test_forecasts_rest_on_the_past_alone(spark, rows):
    told = backtest_model(rows).toPandas().sort_values(["zone", "origin", "horizon", "quantile"])
    assert told["yhat"].notna().all() and len(told) and "bare" not in set(told["zone"])
    levels = told["yhat"].to_numpy().reshape(-1, 10)
    assert (np.diff(levels, axis=1) >= 0).all()
    one = told[told["origin"] == told["origin"].iloc[0]]
    assert one.groupby(["zone", "horizon"])["point"].first().nunique() > 3
    # Other values after the first origin change only later forecasts.
    first = told["origin"].min()
    later = rows.withColumn("actual", F.when(F.col("date") > F.lit(first), F.lit(1e6)).otherwise(F.col("actual")))
    again = backtest_model(later).where(F.col("origin") == F.lit(first)).toPandas().sort_values(["zone", "horizon", "quantile"])
    assert np.allclose(again["yhat"], told.loc[told["origin"] == first, "yhat"])


def test_stored_model_forecasts_without_learning(spark, rows, tmp_path):
    train_weights(rows, str(tmp_path / "model"))
    weights = load_weights(spark, str(tmp_path / "model"))
    assert np.abs(weights).max() > 0
    told = backtest_model(rows, weights).toPandas()
    assert told["yhat"].notna().all() and (weights == load_weights(spark, str(tmp_path / "model"))).all()


def test_quantiles_of_noise_and_no_history():
    rng = np.random.default_rng(5)
    model, all_horizons = OnlineQuantiles(2), np.arange(5)
    assert np.isnan(model.forecast(all_horizons, np.zeros((5, 2)), np.zeros(5))).all()
    below = np.zeros(10)
    for step in range(6000):
        x = np.repeat(rng.normal(size=(1, 2)), 5, axis=0)
        y = 3 * x[0, 0] + rng.uniform(-1, 1)
        if step >= 3000:
            below += y <= model.forecast(all_horizons, x, np.zeros(5))[0]
        model.learn(all_horizons, x, np.zeros(5), y)
    assert np.abs(below / 3000 - model.levels).max() < 0.06
