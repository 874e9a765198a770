"""Queries without one exact answer, checked against their laws on the whole tables.

Approximations are compared with exact brute-force answers computed here;
models are judged on held-out (later) lines.
"""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.operators.forecast import customer_spend_forecast, monthly_sales_forecast
from orderlake.orders import OrderData


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_orders_within_five_percent(spark, folder):
    fact = OrderData(spark, folder).fact.where(F.col("order_date").isNotNull())
    exact = {
        (r[0], r[1]): r[2]
        for r in fact.groupBy(F.year("order_date"), F.month("order_date")).agg(F.count_distinct("order_id")).collect()
    }
    est = {(r.order_year, r.order_month): r.estimated_orders for r in jobs.approx_distinct_orders_by_month(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_approx_quantiles_rank_bounds(spark, folder):
    fact = OrderData(spark, folder).fact.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    days = fact.select("shipping_mode", F.datediff("ship_date", "order_date").alias("d")).toPandas()
    for r in jobs.approx_delivery_days_quantiles(spark, folder).collect():
        group = days[days.shipping_mode.isna()] if r.shipping_mode is None else days[days.shipping_mode == r.shipping_mode]
        n = len(group)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            at_most = (group.d <= v).sum()
            below = (group.d < v).sum()
            assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n, (r.shipping_mode, q, v)


def test_approx_top_products_bounds(spark, folder):
    fact = OrderData(spark, folder).fact.where(F.col("product_key").isNotNull())
    counts = {r[0]: r[1] for r in fact.groupBy("product_key").count().collect()}
    n = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    listed = {r.product_key: r.estimated_lines for r in jobs.approx_top_products(spark, folder).collect()}
    assert len(listed) <= 20
    for p, c in counts.items():
        if c > c20 + 0.002 * n:
            assert p in listed
    for p, e in listed.items():
        assert counts[p] >= c20 - 0.002 * n
        assert abs(e - counts[p]) <= 0.001 * n


def test_stratified_sample_laws(spark, folder):
    fraction = 0.05
    sample = jobs.stratified_line_sample(spark, folder, fraction=fraction, seed=3)
    again = jobs.stratified_line_sample(spark, folder, fraction=fraction, seed=3)
    assert sorted(map(tuple, sample.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    population = OrderData(spark, folder).cleaned.groupBy("region").count().collect()
    kept = {r[0]: r[1] for r in sample.groupBy("region").count().collect()}
    for region, n in population:
        k = kept.get(region, 0)
        assert abs(k - fraction * n) <= 4 * math.sqrt(n * fraction * (1 - fraction)) + 1, region
    # The sample is a sub-multiset of the input rows.
    rows = OrderData(spark, folder).cleaned.select(*sample.columns)
    assert sample.exceptAll(rows).count() == 0


def test_loss_classifier_auc(spark, folder):
    scored = jobs.loss_line_classifier(spark, folder)
    auc = BinaryClassificationEvaluator(rawPredictionCol="loss_probability", labelCol="label").evaluate(
        scored.select(F.col("loss_probability"), F.col("is_loss").cast("double").alias("label"))
    )
    assert auc >= 0.85
    lines = OrderData(spark, folder).cleaned.where(
        F.col("profit_amount").isNotNull() & (F.col("order_date") >= F.lit("2024-01-01").cast("date"))
    )
    assert scored.count() == lines.count()


def test_delivery_model_beats_mean(spark, folder):
    pred = jobs.delivery_days_model(spark, folder)
    cleaned = OrderData(spark, folder).cleaned.where(F.col("order_date").isNotNull() & F.col("ship_date").isNotNull())
    train_mean = cleaned.where(F.col("order_date") < F.lit("2024-01-01").cast("date")).agg(
        F.avg(F.datediff("ship_date", "order_date"))
    ).first()[0]
    r = pred.agg(
        F.avg(F.abs(F.col("predicted_days") - F.col("actual_days"))).alias("mae"),
        F.avg(F.abs(F.lit(train_mean) - F.col("actual_days"))).alias("base"),
    ).first()
    assert r.mae <= 0.9 * r.base


def test_kmeans_segments_cover_customers(spark, folder):
    seg = jobs.customer_kmeans_segments(spark, folder)
    keys = OrderData(spark, folder).fact.select("customer_key").distinct().count()
    assert seg.count() == keys
    assert seg.select("segment").distinct().count() <= 4


def test_forecasts_are_complete(spark, folder):
    fc = jobs.monthly_sales_forecast(spark, folder)
    cats = OrderData(spark, folder).cleaned.where(F.col("order_date").isNotNull()).select("product_category").distinct().count()
    assert fc.count() == 3 * cats
    assert fc.where(F.col("forecast_sales") < 0).count() == 0
    spend = jobs.customer_spend_forecast(spark, folder)
    assert spend.where(F.col("predicted_next_year_spend") < 0).count() == 0
    assert spend.select("customer_key").distinct().count() == spend.count()


def test_spend_forecast_beats_simple_guesses(spark, folder):
    """Forecast the last year of orders from those before it."""
    fact = OrderData(spark, folder).fact.where(F.col("order_date").isNotNull())
    cutoff = F.lit(fact.agg(F.date_sub(F.max("order_date"), 365)).first()[0])
    spent = fact.where(F.col("order_date") > cutoff).groupBy("customer_key").agg(F.sum("sales_amount").cast("double").alias("y"))
    forecast = customer_spend_forecast(fact.where(F.col("order_date") <= cutoff))
    found = forecast.join(spent, "customer_key", "left").fillna({"y": 0.0}).toPandas()
    error = lambda guess: float(((guess - found.y) ** 2).mean() ** 0.5)
    predicted = error(found.predicted_next_year_spend)
    assert predicted < 0.9 * error(found.y.mean()) and predicted < 0.9 * error(found.last_year_spend)


def test_sales_forecast_beats_the_mean_month(spark, folder):
    """Forecast each category's last three months from those before them."""
    lines = OrderData(spark, folder).cleaned.where(F.col("order_date").isNotNull() & F.col("product_category").isNotNull())
    cutoff = F.lit(lines.agg(F.add_months(F.trunc(F.max("order_date"), "month"), -3)).first()[0])
    month = F.trunc("order_date", "month")
    totals = lines.groupBy("product_category", month.alias("forecast_month")).agg(F.sum("sales_amount").cast("double").alias("y"))
    mean = totals.where(F.col("forecast_month") < cutoff).groupBy("product_category").agg(F.avg("y").alias("mean"))
    forecast = monthly_sales_forecast(lines.where(F.col("order_date") < cutoff))
    found = forecast.join(totals, ["product_category", "forecast_month"]).join(mean, "product_category").toPandas()
    assert len(found) and (found.forecast_sales - found.y).abs().mean() < (found["mean"] - found.y).abs().mean()
