"""Held-out quality of the models and their training split."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.pipeline import PipelineModel
from pyspark.sql import functions as F

from starmart.plans import models, reports, runs
from starmart.plans.jobs import reporting_warehouse, sales_warehouse, staging


def _auc(scores, labels, score, label):
    joined = scores.join(labels, "order_id")
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label).evaluate(joined)


def test_review_model_auc(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scores = runs.review_score_model_run(spark, root)
    wh = reporting_warehouse(spark, root)
    labels = models.review_features(wh, reports.order_summary(wh)).select("order_id", "low")
    assert scores.filter(~models.is_test_order(F.col("order_id"))).count() == 0
    assert scores.filter((F.col("p_low") < 0) | (F.col("p_low") > 1)).count() == 0
    assert _auc(scores, labels, "p_low", "low") >= 0.65


def test_review_model_builds_the_fact_once(spark, sf_small, monkeypatch):
    seen = []
    monkeypatch.setattr(models, "review_score_model", lambda wh, *_: (None, seen.append(wh["fact_sales"])))
    runs.review_score_model_run(spark, sf_small)
    assert seen[0].inputFiles() and not any(sf_small in f for f in seen[0].inputFiles())


def test_late_model_auc_and_saved_pipeline(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    wh = reporting_warehouse(spark, root)
    purchases = staging(spark, root)["purchases"]
    path = str(tmp_path / "late")
    _, scores = models.late_delivery_model(wh, purchases, path)
    labels = models.late_features(wh, purchases).select("order_id", "late")
    assert _auc(scores, labels, "p_late", "late") >= 0.60
    reloaded = PipelineModel.load(path)
    assert reloaded.transform(models.late_features(wh, purchases).limit(5)).count() == 5


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_promises_are_kept_and_cheaper_than_one_for_all(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    promised = {r["order_id"]: r["promise_days"] for r in runs.delivery_promise_run(spark, root).collect()}
    took = {r["order_id"]: r["delivery_days"] for r in models.delivered_orders(sales_warehouse(spark, root)).collect()}
    test = {o: d for o, d in took.items() if o[-1] in "ef"}
    train = sorted(d for o, d in took.items() if o not in test)
    same = train[-(-9 * len(train) // 10) - 1]

    def cost(promise):
        return sum(9 * max(d - promise(o), 0) + max(promise(o) - d, 0) for o, d in test.items())

    assert promised.keys() == test.keys() and len(test) >= 400
    assert 0.85 <= sum(d <= promised[o] for o, d in test.items()) / len(test) <= 0.95
    assert cost(promised.get) <= 0.98 * cost(lambda o: same)


def test_promises_of_made_up_orders(spark):
    rows = [(f"a{n}", "SP", n) for n in range(1, 101)] + [("b", "RR", 10), ("c", None, 95)]
    orders = spark.createDataFrame(rows, "order_id string, state string, delivery_days int")
    promises = models.fit_promises(orders)
    assert {r["state"]: r["promise_days"] for r in promises.collect()} == {"SP": 90, "RR": 87, None: 91}
    new = spark.createDataFrame([("x", "RR"), ("y", "AC"), ("z", None)], "order_id string, state string")
    assert {tuple(r) for r in models.promise_delivery(new, promises).collect()} == {("x", 87), ("y", 91), ("z", 91)}
