"""Order propensity of a session from what is known when it lands.

Features come only from the session's own row and its landing page (the URL of its first
view): source, campaign, referrer kind, device, repeat flag, hour and weekday. A
logistic regression is fit with Spark ML on sessions before a split time and scores the
sessions after it. Older sessions get exponentially smaller weights, so the model follows
the shop's changing conversion level without dropping any history.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions.segments import at
from storefront.operators.facts import order_totals
from storefront.operators.journeys import first_views
from storefront.runtime import ensure_checkpoint_dir, run_dir

CATEGORICAL = ["source", "campaign", "referrer", "device", "landing", "hour", "weekday"]
#: Length of the hashed feature vectors, however many pages and referrers there are.
WIDTH = 1 << 12


def _text(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit("(none)"))


def page_path(col: str) -> F.Column:
    """URL reduced to its lower-case path: no query, fragment, blanks or trailing slash.

    Tracking queries make nearly every URL unique; the path keeps one category per page.
    """
    path = F.lower(F.trim(F.regexp_replace(F.col(col), r"[?#].*$", "")))
    return F.when(path == "/", path).otherwise(F.regexp_replace(path, r"/+$", ""))


def referrer_host(col: str) -> F.Column:
    return F.regexp_extract(F.lower(F.col(col)), r"^(?:[a-z][a-z0-9+.-]*://)?([^/?#:]+)", 1)


def session_features(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per session: id, time, categorical features, repeat flag and 0/1 label."""
    landing = first_views(pageviews).select("website_session_id", "landing_page")
    buyers = order_totals(orders).select("website_session_id", F.lit(1).alias("_bought"))
    referrer = (
        F.when(F.col("http_referer").isNull(), "(none)")
        .when(F.col("http_referer") == "", "(empty)")
        .otherwise(referrer_host("http_referer"))
    )
    return (
        sessions.join(landing, "website_session_id", "left")
        .join(buyers, "website_session_id", "left")
        .select(
            "website_session_id",
            "created_at",
            _text("utm_source").alias("source"),
            _text("utm_campaign").alias("campaign"),
            referrer.alias("referrer"),
            _text("device_type").alias("device"),
            F.coalesce(page_path("landing_page"), F.lit("(none)")).alias("landing"),
            F.hour("created_at").cast("string").alias("hour"),
            F.dayofweek("created_at").cast("string").alias("weekday"),
            F.coalesce(F.col("is_repeat_session"), F.lit(0)).cast("double").alias("repeat"),
            F.coalesce(F.col("_bought"), F.lit(0)).cast("double").alias("label"),
        )
    )


def _pipeline(reg: float, max_iter: int) -> Pipeline:
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=[*CATEGORICAL, "repeat"], outputCol="features", numFeatures=WIDTH),
            LogisticRegression(
                featuresCol="features", labelCol="label", weightCol="weight", regParam=reg, maxIter=max_iter, tol=1e-5
            ),
        ]
    )


def fit(
    features: DataFrame, split: str, half_life_days: float = 180.0, reg: float = 0.001, max_iter: int = 500
) -> PipelineModel:
    """Fit on sessions before ``split``; a session ``d`` days older weighs 2^(-d/half_life).

    The fit goes on until it converges; ``max_iter`` only ends one that never would.
    """
    train = features.where(F.col("created_at") < at(split))
    age_days = F.datediff(F.to_date(at(split)), F.to_date("created_at"))
    weighted = train.withColumn("weight", F.pow(F.lit(2.0), -age_days / F.lit(half_life_days)))
    # Fitting passes over the data several times; cut the lineage once so the joins that
    # build the features run once, and the passes read the materialised rows.
    ensure_checkpoint_dir(weighted.sparkSession)
    return _pipeline(reg, max_iter).fit(weighted.checkpoint(eager=True))


def score(model: PipelineModel, features: DataFrame, split: str) -> DataFrame:
    """``website_session_id, score`` for sessions at or after ``split``.

    The model is stored and read back first: a fitted classifier refers to its training session
    and cannot always be sent to tasks, a stored one can.
    """
    folder = run_dir(features.sparkSession, "propensity_model")
    model.save(folder)
    scored = PipelineModel.load(folder).transform(features.where(F.col("created_at") >= at(split)))
    return scored.select("website_session_id", vector_to_array("probability")[1].alias("score"))
