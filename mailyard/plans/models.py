"""Message-level models trained on envelope features with Spark ML.

Examples are delivered messages (journeys with a delivery). Features are known at
send time: sending account, campaign tag, UTC send hour, recipient domain and the
number of recipients. Messages whose md5(message_id) starts with 'e' or 'f' are
held out (about 1/8, stable across reruns); the model trains on the others only
and scores the held-out messages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailyard.functions import addresses, times
from mailyard.operators.conform import conform
from mailyard.plans.engagement import campaign_tag
from mailyard.session import shared_dir

CATEGORICAL = ("account", "campaign", "send_hour", "domain")
BUCKETS = 1024


def message_examples(raw: DataFrame) -> DataFrame:
    """One row per delivered message: features and the journey counts."""
    c = conform(raw.withColumn("campaign", campaign_tag(F.col("mail.tags"))), carry=("campaign",))
    send = times.instant(F.col("timestamp"))
    per = (c.where(F.col("message_id").isNotNull()).groupBy("message_id")
           .agg(F.max("account").alias("account"), F.max("campaign").alias("campaign"),
                F.min(send).alias("send_time"), F.max("to").alias("to"),
                F.count_if(F.col("event_class") == "delivery").alias("delivered"),
                F.count_if(F.col("event_class") == "open").alias("opened"),
                F.count_if(F.col("event_class") == "complaint").alias("complained")))
    return (per.where(F.col("delivered") > 0).select(
        "message_id", "account", "campaign", "opened", "complained",
        times.utc_hour(F.col("send_time")).cast("string").alias("send_hour"),
        addresses.domain(F.get(F.col("to"), F.lit(0))).alias("domain"),
        F.coalesce(F.size("to"), F.lit(0)).cast("double").alias("n_recipients")))


def is_held_out() -> F.Column:
    return F.substring(F.md5(F.col("message_id")), 1, 1).isin("e", "f")


def train_and_score(examples: DataFrame, label: F.Column, reg: float = 0.01) -> DataFrame:
    """Fit a logistic regression on the non-held-out examples; score the held-out ones.

    Each categorical value falls into one of BUCKETS by a hash, so no list of values is
    gathered. Scores come from the fitted weights with built-in functions.
    """
    shared_dir(examples.sparkSession)
    buckets = [F.pmod(F.xxhash64(F.lit(c), F.coalesce(F.col(c), F.lit("(none)"))), F.lit(BUCKETS)).cast("double").alias(f"{c}_ix")
               for c in CATEGORICAL]
    data = examples.select("message_id", label.cast("int").alias("label"), "n_recipients", *buckets).checkpoint()
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep", dropLast=False)
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["n_recipients"], outputCol="features")
    regression = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    encoded, _, fitted = Pipeline(stages=[encoder, assembler, regression]).fit(data.where(~is_held_out())).stages
    weights, at = fitted.coefficients.toArray().tolist(), 0
    total = F.lit(fitted.intercept) + F.lit(weights[-1]) * F.col("n_recipients")
    for c, size in zip(CATEGORICAL, encoded.categorySizes, strict=True):
        # A bucket that no training example fell into has no weight.
        known = F.array(*[F.lit(w) for w in weights[at : at + size]])
        total += F.coalesce(F.get(known, F.col(f"{c}_ix").cast("int")), F.lit(0.0))
        at += size + 1
    return data.where(is_held_out()).select("message_id", "label", (1 / (1 + F.exp(-total))).alias("score"))


def area_under_roc(scored: DataFrame) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                         metricName="areaUnderROC").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))


def open_propensity_model(raw: DataFrame) -> DataFrame:
    """Held-out delivered messages scored by the probability that they are opened."""
    return train_and_score(message_examples(raw), F.col("opened") > 0)


def complaint_risk_model(raw: DataFrame) -> DataFrame:
    """Held-out delivered messages scored by the probability that they draw a complaint."""
    return train_and_score(message_examples(raw), F.col("complained") > 0)
