"""Learning jobs on shipment history.

* weight estimate: predicts the profiled weight of parcels that were never
  measured, from declared weights and shipment attributes;
* return-to-origin risk: the chance that a forward shipment comes back, from
  seller, payment, value and lane;
* delivery delay: whether a shipment will miss its promised date, from lane,
  zone, weight and seller.

Each job trains on a reproducible 80% of the labelled shipments (split by a
hash of the tracking id), reports its held-out quality through ``evaluate_*``
and scores the shipments it is meant for. Training is distributed Spark ML;
seller and lane enter as smoothed target encodings computed with aggregations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelrev.functions import attributes as A
from parcelrev.operators import enrich as E
from parcelrev.operators import learning as L
from parcelrev.operators.shipments import eligible_shipments, latest_weight_profile
from parcelrev.sources.tables import read_input


# --- weight estimate -----------------------------------------------------------

WEIGHT_NUMERIC = ("shipment_weight", "sender_weight", "system_weight", "volumetric_weight",
                  "billable_weight", "value")
WEIGHT_CATEGORICAL = ("seller_type", "service_tier", "shipment_type", "billable_weight_type",
                      "volumetric_weight_source")


def _weight_frame(spark: SparkSession, root: str) -> DataFrame:
    shipments = eligible_shipments(read_input(spark, root, "shipments"))
    profiles = latest_weight_profile(read_input(spark, root, "weight_profiles")).select(
        "vendor_tracking_id",
        A.profiled_weight("shipment_dead_weight", "volumetric_weight").alias("profiled_weight"))
    return (shipments.join(profiles, "vendor_tracking_id", "left")
            .withColumn("value", F.col("shipment_value").cast("double"))
            .withColumn("label", F.col("profiled_weight")))


def _weight_model(train: DataFrame):
    """Regularised linear regression: where declared weights carry no signal it
    falls back to about the mean profiled weight instead of fitting noise."""
    stages = L.feature_pipeline(WEIGHT_CATEGORICAL, WEIGHT_NUMERIC)
    lr = LinearRegression(featuresCol="features", labelCol="label", predictionCol="estimated_weight",
                          maxIter=50, regParam=1.0, elasticNetParam=0.5, standardization=True)
    return L.fit(stages, lr, train)


def _weight_labelled(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("label").isNotNull() & (F.col("label") > 0))


def evaluate_weight_estimate(spark: SparkSession, root: str) -> dict:
    """Held-out RMSE of the model and of using the declared shipment weight as is."""
    labelled = _weight_labelled(_weight_frame(spark, root))
    held = L.holdout_flag("vendor_tracking_id")
    model = _weight_model(labelled.where(~held))
    scored = model.transform(labelled.where(held))
    rmse = RegressionEvaluator(labelCol="label", predictionCol="estimated_weight").evaluate(scored)
    declared = scored.where(F.col("shipment_weight").isNotNull())
    baseline = RegressionEvaluator(labelCol="label", predictionCol="shipment_weight").evaluate(declared)
    mean = labelled.where(~held).agg(F.avg("label")).first()[0]
    constant = RegressionEvaluator(labelCol="label", predictionCol="_mean").evaluate(
        scored.withColumn("_mean", F.lit(float(mean))))
    return {"rmse": rmse, "declared_weight_rmse": baseline, "mean_rmse": constant}


def weight_estimate_model(spark: SparkSession, root: str) -> DataFrame:
    """Estimated weight (grams) of every eligible shipment that has no profile."""
    frame = _weight_frame(spark, root)
    model = _weight_model(_weight_labelled(frame))
    unprofiled = frame.where(F.col("profiled_weight").isNull())
    return model.transform(unprofiled).select(
        "vendor_tracking_id", "shipment_weight", "volumetric_weight",
        F.greatest(F.col("estimated_weight"), F.lit(0.0)).alias("estimated_weight"))


# --- shared: lanes and seller history -------------------------------------------

def _with_lane(spark: SparkSession, root: str, shipments: DataFrame) -> DataFrame:
    # One row for each pincode, so that a shipment keeps one row.
    places = read_input(spark, root, "geo").groupBy("pincode").agg(
        *(F.min(c).alias(c) for c in ("city", "state", "zone")))
    geo = E.geo_dimension(places)
    df = E.attach_source_geo(E.attach_destination_geo(shipments, geo, None), geo, None)
    return df.withColumn("lane", F.concat_ws(">", F.coalesce("source_state", F.lit("?")),
                                             F.coalesce("destination_state", F.lit("?"))))


def _encode_history(train: DataFrame, frame: DataFrame, label: str) -> DataFrame:
    prior = train.agg(F.avg(label)).first()[0] or 0.0
    for key, name in (("seller_id", "seller_rate"), ("lane", "lane_rate")):
        frame = L.with_encoding(frame, L.target_encode(train, label, key, name, prior), key, name, prior)
    return frame


def _classifier(stages, train: DataFrame):
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return L.fit(stages, lr, train)


def _probability(scored: DataFrame, name: str) -> DataFrame:
    return scored.withColumn(name, vector_to_array("probability")[1])


def _auc(scored: DataFrame) -> float:
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(scored)


# --- return-to-origin risk ------------------------------------------------------

RTO_NUMERIC = ("log_value", "seller_rate", "lane_rate")
RTO_CATEGORICAL = ("payment", "payment_mode", "fin_zone", "seller_type")


def _rto_frame(spark: SparkSession, root: str) -> DataFrame:
    shipments = read_input(spark, root, "shipments")
    stype = F.lower(F.col("shipment_type"))
    outbound = shipments.where(stype.isin("forward", "approved_rto", "unapproved_rto"))
    returned = (stype.contains("rto") | (F.col("shipment_current_status") == "rto_complete")
                | F.col("rto_create_datetime").isNotNull())
    delivered = (F.lower("shipment_current_status") == "delivered") | F.col("shipment_delivered_at_datetime").isNotNull()
    df = outbound.withColumns({
        # A parcel still on its way has no outcome to learn from.
        "label": F.when(returned, 1.0).when(delivered, 0.0),
        "payment": F.upper(F.col("payment_type")),
        "log_value": F.log1p(F.greatest(F.col("shipment_value").cast("double"), F.lit(0.0))),
    })
    return _with_lane(spark, root, df)


def _rto_fit(train: DataFrame, frame: DataFrame):
    encoded = _encode_history(train, frame, "label")
    return encoded, L.feature_pipeline(RTO_CATEGORICAL, RTO_NUMERIC)


def evaluate_rto_risk(spark: SparkSession, root: str) -> dict:
    """Held-out area under the ROC curve (0.5 is a coin flip)."""
    frame = _rto_frame(spark, root).where(F.col("label").isNotNull())
    held = L.holdout_flag("vendor_tracking_id")
    encoded, stages = _rto_fit(frame.where(~held), frame)
    model = _classifier(stages, encoded.where(~held))
    scored = _probability(model.transform(encoded.where(held)), "p")
    held_rate, mean_p = scored.agg(F.avg("label"), F.avg("p")).first()
    return {"auc": _auc(scored), "held_out_rate": held_rate, "mean_probability": mean_p}


def rto_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Return-to-origin probability of every forward shipment."""
    frame = _rto_frame(spark, root)
    encoded, stages = _rto_fit(frame.where(F.col("label").isNotNull()), frame)
    model = _classifier(stages, encoded.where(F.col("label").isNotNull()))
    forward = encoded.where(F.col("shipment_type") == "forward")
    return _probability(model.transform(forward), "rto_probability").select(
        "vendor_tracking_id", "seller_id", "lane", "rto_probability")


# --- delivery delay --------------------------------------------------------------

DELAY_NUMERIC = ("billable_weight_grams", "promised_days", "seller_rate", "lane_rate")
DELAY_CATEGORICAL = ("fin_zone", "lzn_flag", "shipment_priority_flag", "shipment_carrier")


def _delay_frame(spark: SparkSession, root: str) -> DataFrame:
    shipments = eligible_shipments(read_input(spark, root, "shipments"))
    profiles = latest_weight_profile(read_input(spark, root, "weight_profiles"))
    df = E.attach_weight(shipments, profiles)
    df = df.withColumns({
        "billable_weight_grams": A.billable_grams(),
        "promised_days": F.datediff(F.to_date("logistics_promise_datetime"),
                                    F.to_date(A.billing_start())).cast("double"),
        "label": F.when(F.col("shipment_delivered_at_datetime") > F.col("logistics_promise_datetime"), 1.0)
                 .when(F.col("shipment_delivered_at_datetime").isNotNull()
                       & F.col("logistics_promise_datetime").isNotNull(), 0.0),
    })
    return _with_lane(spark, root, df)


def _delay_fit(train: DataFrame, frame: DataFrame):
    encoded = _encode_history(train, frame, "label")
    return encoded, L.feature_pipeline(DELAY_CATEGORICAL, DELAY_NUMERIC)


def evaluate_delivery_delay(spark: SparkSession, root: str) -> dict:
    """Held-out area under the ROC curve (0.5 is a coin flip)."""
    frame = _delay_frame(spark, root)
    labelled = frame.where(F.col("label").isNotNull())
    held = L.holdout_flag("vendor_tracking_id")
    encoded, stages = _delay_fit(labelled.where(~held), labelled)
    model = _classifier(stages, encoded.where(~held))
    return {"auc": _auc(model.transform(encoded.where(held))),
            "base_rate": labelled.agg(F.avg("label")).first()[0]}


def delivery_delay_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability of missing the promised date for every eligible shipment."""
    frame = _delay_frame(spark, root)
    labelled = frame.where(F.col("label").isNotNull())
    encoded, stages = _delay_fit(labelled, frame)
    model = _classifier(stages, encoded.where(F.col("label").isNotNull()))
    return _probability(model.transform(encoded), "delay_probability").select(
        "vendor_tracking_id", "lane", "fin_zone", "billable_weight_grams", "delay_probability")
