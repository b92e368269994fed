"""Predictive models on order-level features, trained with Spark ML.

The first two models are Spark ML pipelines (indexing and one-hot encoding of
categories, imputing missing numbers, a logistic regression), so fitting and
scoring run distributed on the executors. Orders are split by a fixed rule on
their id: orders whose id ends in ``e`` or ``f`` are held out for testing and
never seen in training.

* The review model predicts a low review (1 or 2) from the order summary:
  delivery outcome, amounts, payment, status, category and state.
* The late-delivery model predicts delivery after the estimated date from
  what is known at purchase time only, chiefly the promised delivery
  horizon.
* The delivery promise gives the days within which nine in ten orders arrive,
  by customer state.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_timestamp
from starmart.session import require_checkpoint_root
from starmart.sources.store import TableStore


def is_test_order(order_id: F.Column) -> F.Column:
    """Held-out orders: ids ending in ``e`` or ``f``."""
    return F.substring(order_id, -1, 1).isin("e", "f")


def _pipeline(categorical: list[str], numeric: list[str], label: str,
              reg_param: float) -> Pipeline:
    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    imputed = [f"{c}_imp" for c in numeric]
    stages = []
    if categorical:
        stages += [StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
                   OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep")]
    return Pipeline(stages=stages + [
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=encoded + imputed, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=50,
                           regParam=reg_param, elasticNetParam=0.0, standardization=True),
    ])


def _fit_and_score(frame: DataFrame, categorical: list[str], numeric: list[str], label: str,
                   output: str, model_path: str | None,
                   reg_param: float = 0.01) -> tuple[PipelineModel, DataFrame]:
    # Every pipeline stage makes its own pass over the data: pin the features
    # once (reliable checkpoint) so the warehouse lineage is not recomputed.
    require_checkpoint_root(frame.sparkSession)
    frame = frame.fillna("none", subset=categorical).select(
        "order_id", label, *categorical, *[F.col(c).cast("double").alias(c) for c in numeric])
    frame = frame.checkpoint()
    train = frame.filter(~is_test_order(F.col("order_id")))
    test = frame.filter(is_test_order(F.col("order_id")))
    model = _pipeline(categorical, numeric, label, reg_param).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test).select(
        "order_id", vector_to_array("probability")[1].alias(output))
    return model, scored


def _main_item(fact: DataFrame) -> DataFrame:
    """Per order, its status and the product of its most expensive item (ties by item number)."""
    rank = F.struct((-F.col("unit_price")).alias("p"), F.col("order_item_id").alias("i"))
    return fact.groupBy("order_id").agg(F.first("status_key").alias("status_key"),
                                        F.min_by("product_key", rank).alias("product_key"))


def review_features(wh: dict[str, DataFrame], summary: DataFrame) -> DataFrame:
    """Order summary rows with a review, plus status, main category and customer state."""
    return (summary.filter(F.col("review_score").isNotNull())
            .join(_main_item(wh["fact_sales"]), "order_id")
            .join(wh["dim_order_status"].select("status_key", "status"), "status_key", "left")
            .join(wh["dim_product"].select("product_key", "category_en"), "product_key", "left")
            .join(wh["dim_customer"].select("customer_key", "state"), "customer_key", "left")
            .select("order_id", "items", "revenue", "freight", "delivery_days", "days_late",
                    F.coalesce("payment_type", F.lit("none")).alias("payment_type"),
                    "status", "category_en", "state",
                    (F.col("days_late") > 0).cast("double").alias("was_late"),
                    F.col("delivery_days").isNull().cast("double").alias("not_delivered"),
                    (F.col("review_score") <= 2).cast("double").alias("low")))


def review_score_model(wh: dict[str, DataFrame], summary: DataFrame,
                       model_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit the low-review model on training orders; score held-out orders (``p_low``)."""
    frame = review_features(wh, summary)
    return _fit_and_score(frame, ["payment_type", "status", "category_en", "state"],
                          ["items", "revenue", "freight", "delivery_days", "days_late",
                           "was_late", "not_delivered"], "low", "p_low", model_path)


def late_features(wh: dict[str, DataFrame], purchases: DataFrame) -> DataFrame:
    """The promised horizon of delivered orders, known at purchase, with their late label."""
    orders = (wh["fact_sales"].groupBy("order_id").agg(F.first("days_late").alias("days_late"))
              .filter(F.col("days_late").isNotNull()))
    promised = purchases.select(
        "order_id",
        F.datediff(F.to_date(parse_timestamp("order_estimated_delivery_date")),
                   F.to_date(parse_timestamp("order_purchase_timestamp"))).alias("promised_days"))
    return (orders.join(promised, "order_id", "left")
            .select("order_id", "promised_days",
                    (F.col("promised_days") * F.col("promised_days")).alias("promised_sq"),
                    (F.col("days_late") > 0).cast("double").alias("late")))


def late_delivery_model(wh: dict[str, DataFrame], purchases: DataFrame,
                        model_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit the late-delivery model on training orders; score held-out orders (``p_late``).

    The promised horizon (days from purchase to the estimated date) carries
    the signal: short promises are missed far more often. Its square lets
    the logistic model bend. States, category, basket and calendar, also known
    at purchase, added noise rather than lift on held-out orders.
    """
    frame = late_features(wh, purchases)
    return _fit_and_score(frame, [], ["promised_days", "promised_sq"], "late", "p_late",
                          model_path, reg_param=0.0)


def delivered_orders(wh: dict[str, DataFrame]) -> DataFrame:
    """Delivered orders with their delivery days and the customer's state, known at purchase."""
    orders = (wh["fact_sales"].filter(F.col("delivery_days").isNotNull())
              .groupBy("order_id", "customer_key").agg(F.max("delivery_days").alias("delivery_days")))
    states = wh["dim_customer"].select("customer_key", F.upper(F.trim("state")).alias("state"))
    return orders.join(states, "customer_key", "left").select("order_id", "state", "delivery_days")


def fit_promises(orders: DataFrame, in_time: float = 0.9, prior: int = 20) -> DataFrame:
    """Days to promise per customer state, so that a share ``in_time`` of orders arrives within them.

    A state's value is the ``in_time`` quantile of its delivery days, which has
    the least expected cost when a late day costs ``in_time / (1 - in_time)``
    early ones. It is drawn towards the value of all orders as if ``prior``
    further orders had that value, so a state with few orders stays near it.
    The row without a state holds the value of all orders, for unknown states.
    Quantiles come from counts per number of days, added up within each task.
    """
    quantile = F.expr(f"percentile_disc({in_time}) WITHIN GROUP (ORDER BY delivery_days)")
    overall = orders.agg(quantile).first()[0]
    if overall is None:
        raise ValueError("no delivered orders to learn from")
    drawn = (F.col("days") * F.col("n") + F.lit(overall * prior)) / (F.col("n") + prior)
    states = (orders.filter(F.col("state").isNotNull()).groupBy("state")
              .agg(quantile.alias("days"), F.count(F.lit(1)).alias("n")).select("state", drawn.alias("days")))
    default = orders.sparkSession.createDataFrame([(None, float(overall))], "state string, days double")
    return states.unionByName(default).select("state", F.greatest(F.round("days"), F.lit(0)).cast("int").alias("promise_days"))


def promise_delivery(orders: DataFrame, promises: DataFrame) -> DataFrame:
    """``order_id`` and ``promise_days`` of orders given with their customer's ``state``."""
    default = promises.filter(F.col("state").isNull()).first()["promise_days"]
    return (orders.join(promises.filter(F.col("state").isNotNull()), "state", "left")
            .select("order_id", F.coalesce("promise_days", F.lit(default)).alias("promise_days")))


def delivery_promise(wh: dict[str, DataFrame], model_root: str) -> DataFrame:
    """Learn and publish the days to promise from training orders; those of the held-out orders.

    Where the customer lives tells most at purchase time. Splitting states
    further, by the seller's state or the month, raised the cost on held-out orders.
    """
    spark = wh["fact_sales"].sparkSession
    require_checkpoint_root(spark)
    orders = delivered_orders(wh).checkpoint()
    store = TableStore(spark, model_root)
    store.publish({"delivery_promises": fit_promises(orders.filter(~is_test_order(F.col("order_id"))))})
    return promise_delivery(orders.filter(is_test_order(F.col("order_id"))), store.read("delivery_promises"))
