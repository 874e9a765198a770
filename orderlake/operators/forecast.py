"""Forecasts from order history: category sales by month and customer spend by year.

Both are fitted with Spark aggregates or Spark ML, so the history never has
to fit on one machine; only per-category fit coefficients are small.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import exact_sum, to_double

_EPOCH_MONTH = "2000-01-01"


def _month_index(month: F.Column) -> F.Column:
    return F.months_between(month, F.lit(_EPOCH_MONTH).cast("date")).cast("double")


def monthly_sales_forecast(sales: DataFrame, horizon: int = 3) -> DataFrame:
    """Sales per category for the ``horizon`` months after its last observed month.

    Model per category: least-squares linear trend over the monthly totals times a
    multiplicative month-of-year index (mean of actual / trend for that calendar
    month, 1 when unseen). Fit statistics are sums, so they aggregate partially.
    """
    cat = "product_category"
    monthly = (
        sales.where(F.col("order_date").isNotNull())
        .groupBy(cat, F.trunc("order_date", "month").alias("month"))
        .agg(to_double(exact_sum(F.col("sales_amount"))).alias("y"))
        .where(F.col("y").isNotNull())
        .withColumn("x", _month_index(F.col("month")))
    )
    fit = monthly.groupBy(cat).agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.max("month").alias("last_month"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    fit = fit.withColumn(
        "slope", F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    ).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    coef = fit.select(F.col(cat).alias("_c"), "slope", "intercept", "last_month")
    same_cat = F.col(cat).eqNullSafe(F.col("_c"))
    trend = F.col("intercept") + F.col("slope") * F.col("x")
    season = (
        monthly.join(coef, same_cat)
        .where(trend > 0)
        .groupBy(cat, F.month("month").alias("moy"))
        .agg(F.avg(F.col("y") / trend).alias("seasonal_index"))
        .select(F.col(cat).alias("_sc"), "moy", "seasonal_index")
    )
    future = coef.select(
        F.col("_c").alias(cat), "slope", "intercept",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "last_month",
    ).withColumn("forecast_month", F.add_months("last_month", F.col("step")))
    future = future.withColumn("x", _month_index(F.col("forecast_month"))).withColumn("moy", F.month("forecast_month"))
    season = season.withColumnRenamed("moy", "_smoy")
    out = future.join(season, F.col(cat).eqNullSafe(F.col("_sc")) & (F.col("moy") == F.col("_smoy")), "left")
    index = F.coalesce(F.col("seasonal_index"), F.lit(1.0))
    return out.select(
        cat, "forecast_month",
        F.round(F.greatest(trend * index, F.lit(0.0)), 2).alias("forecast_sales"),
        F.round(trend, 2).alias("trend_sales"),
        F.round(index, 4).alias("seasonal_index"),
    )


def _customer_features(lines: DataFrame, ref: DataFrame) -> DataFrame:
    """Per customer key, history features as of the reference day in ``ref`` (one row, ``_ref``)."""
    joined = lines.withColumn("_one", F.lit(1)).join(F.broadcast(ref), "_one").where(
        F.col("order_date") <= F.col("_ref")
    )
    last_year = F.col("order_date") > F.date_sub(F.col("_ref"), 365)
    return joined.groupBy("customer_key").agg(
        F.datediff(F.first("_ref"), F.max("order_date")).cast("double").alias("recency_days"),
        F.datediff(F.first("_ref"), F.min("order_date")).cast("double").alias("tenure_days"),
        F.count_distinct("order_id").cast("double").alias("orders"),
        F.coalesce(to_double(exact_sum(F.col("sales_amount"))), F.lit(0.0)).alias("spend"),
        F.coalesce(to_double(exact_sum(F.when(last_year, F.col("sales_amount")))), F.lit(0.0)).alias("recent_spend"),
        F.count_distinct(F.when(last_year, F.col("order_id"))).cast("double").alias("recent_orders"),
    )


FEATURES = ["recency_days", "tenure_days", "orders", "spend", "recent_spend", "recent_orders"]


def customer_spend_forecast(fact: DataFrame, horizon_days: int = 365, model_path: str | None = None) -> DataFrame:
    """Spend per customer key over the next ``horizon_days`` after the last order date.

    Training pairs features as of (last day - horizon) with the spend that
    followed in the next horizon; the fitted model then scores features as of
    the last day. A linear model of expected spend keeps totals and large accounts
    in proportion, and one pass over the customers fits it.
    """
    lines = fact.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    as_of = lines.agg(F.max("order_date").alias("_ref")).withColumn("_one", F.lit(1))
    cutoff = as_of.select(F.date_sub("_ref", horizon_days).alias("_ref"), "_one")
    train_x = _customer_features(lines, cutoff)
    after = (
        lines.withColumn("_one", F.lit(1)).join(F.broadcast(cutoff), "_one")
        .where(F.col("order_date") > F.col("_ref"))
        .groupBy("customer_key").agg(to_double(exact_sum(F.col("sales_amount"))).alias("label"))
    )
    train = train_x.join(after, "customer_key", "left").fillna({"label": 0.0})
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    linear = LinearRegression(labelCol="label", featuresCol="features", regParam=1.0)
    model = Pipeline(stages=[assembler, linear]).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(_customer_features(lines, as_of))
    return scored.select(
        "customer_key",
        F.round("recent_spend", 2).alias("last_year_spend"),
        F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 2).alias("predicted_next_year_spend"),
    )
