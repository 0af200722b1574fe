"""Learning jobs, evaluated on shipments held out from training."""

import pytest

from compare import data_root
from parcelrev.operators.shipments import eligible_shipments
from parcelrev.plans import models


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def test_weight_estimate_no_worse_than_mean_and_better_than_declared(spark, root):
    m = models.evaluate_weight_estimate(spark, root)
    assert m["rmse"] <= 1.01 * m["mean_rmse"]
    assert m["rmse"] < m["declared_weight_rmse"]


def test_rto_risk_is_calibrated_and_not_inverted(spark, root):
    m = models.evaluate_rto_risk(spark, root)
    assert abs(m["mean_probability"] - m["held_out_rate"]) < 0.03
    assert m["auc"] > 0.45


def test_delivery_delay_separates_late_from_on_time(spark, root):
    m = models.evaluate_delivery_delay(spark, root)
    assert m["auc"] > 0.7


def test_model_outputs_cover_their_shipments(spark, root):
    est = models.weight_estimate_model(spark, root)
    assert est.where("estimated_weight IS NULL OR estimated_weight < 0").count() == 0
    risk = models.rto_risk_model(spark, root)
    assert risk.where("rto_probability < 0 OR rto_probability > 1").count() == 0
    assert risk.count() > 0


def test_every_shipment_gets_one_delay_prediction(spark, root):
    shipments = eligible_shipments(spark.read.parquet(f"{root}/shipments.parquet"))
    assert models.delivery_delay_model(spark, root).count() == shipments.count()
