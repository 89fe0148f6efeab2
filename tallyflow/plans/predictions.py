"""How likely an ad is to be clicked, learned from the ads shown and clicked so far."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.plans.impressions import COUNTED_CLICKS_SQL, attributed_clicks
from tallyflow.session import durable, work_dir
from tallyflow.sources.tables import read_table

TEST_FROM = "2026-03-25T00:00:00Z"
PRIOR = 4.0


def _features(shown: DataFrame) -> DataFrame:
    return shown.withColumn("signed_in", F.col("user_name").isNotNull())


def click_model(shown: DataFrame, prior: float = PRIOR) -> PipelineModel:
    """Logistic regression of ``clicked`` on the ad, the user and whether there is one.

    Rows with the same ad and user are counted first, so training passes over pairs instead of
    impressions. ``prior`` is how strongly the weights of rare ads and users are held near 0, in
    impressions; it means the same for any number of rows. Half a click and half an impression without
    one are added, so that the model exists even if nothing, or only one outcome, was seen.
    """
    counts = shown.groupBy("ad_id", "user_name", F.col("clicked").cast("double").alias("label")).agg(
        F.count("*").cast("double").alias("weight")
    )
    unseen = shown.sparkSession.createDataFrame(
        [(None, None, 0.0, 0.5), (None, None, 1.0, 0.5)], "ad_id string, user_name string, label double, weight double"
    )
    counts = durable(_features(counts.unionByName(unseen)))
    total = counts.agg(F.sum("weight")).first()[0]
    hasher = FeatureHasher(inputCols=["ad_id", "user_name", "signed_in"], outputCol="features")
    regression = LogisticRegression(weightCol="weight", regParam=prior / total, standardization=False, maxIter=50)
    return Pipeline(stages=[hasher, regression]).fit(counts)


def click_probabilities(shown: DataFrame, model: PipelineModel) -> DataFrame:
    """``shown`` with ``click_probability``; ads and users the model has not seen count as average ones."""
    scored = model.transform(_features(shown))
    return scored.select(*shown.columns, vector_to_array("probability")[1].alias("click_probability"))


def predicted_clicks(
    clicks: DataFrame, impressions: DataFrame, model_path: str, test_from: str = TEST_FROM, prior: float = PRIOR
) -> DataFrame:
    """Impressions served from ``test_from`` on, whether they were clicked, and how likely that was.

    The model learns only from impressions served and clicks arrived before ``test_from``. It is
    saved at ``model_path``, from where ``PipelineModel.load`` brings it back to score new
    impressions with ``click_probabilities``. An impression is clicked if a click belongs to it
    (see ``attributed_clicks``). Impressions without an ad or a time are left out.
    """
    start = F.lit(test_from).cast("timestamp")
    clicked = attributed_clicks(clicks, impressions).where("impression_id IS NOT NULL")
    clicked = clicked.groupBy("impression_id").agg(F.min("arrived_at").alias("clicked_at"))
    shown = impressions.where("ad_id IS NOT NULL AND served_at IS NOT NULL").dropDuplicates(["impression_id"])
    shown = durable(
        shown.join(clicked, "impression_id", "left").select("impression_id", "ad_id", "user_name", "served_at", "clicked_at")
    )
    earlier = shown.where(F.col("served_at") < start)
    earlier = earlier.withColumn("clicked", F.coalesce(F.col("clicked_at") < start, F.lit(False)))
    click_model(earlier, prior).save(model_path)
    later = shown.where(F.col("served_at") >= start).withColumn("clicked", F.col("clicked_at").isNotNull()).drop("clicked_at")
    return click_probabilities(later, PipelineModel.load(model_path))


def ad_click_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks, impressions = read_table(spark, tables_dir, "ad_click_lines"), read_table(spark, tables_dir, "ad_impressions")
    return predicted_clicks(clicks, impressions, work_dir(spark, "click-model"))


# The impressions to predict, and their outcomes; the share of earlier ones clicked is what a constant would predict.
PREDICTED_IMPRESSIONS_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM ad_impressions WHERE ad_id IS NOT NULL AND served_at IS NOT NULL),
last AS (SELECT user_name, ad_id, served_at, max(impression_id) AS impression_id FROM i GROUP BY 1, 2, 3),
c AS (
  SELECT last.impression_id, min(c.arrived_at) AS clicked_at
  FROM ({COUNTED_CLICKS_SQL}) c ASOF JOIN last
    ON c.user_name = last.user_name AND c.ad_id = last.ad_id AND c.arrived_at >= last.served_at
  GROUP BY 1)
SELECT i.impression_id, i.ad_id, i.user_name, i.served_at, clicked_at IS NOT NULL AS clicked,
       (SELECT avg((coalesce(clicked_at < TIMESTAMPTZ '{TEST_FROM}', false))::int)
        FROM i LEFT JOIN c USING (impression_id) WHERE served_at < TIMESTAMPTZ '{TEST_FROM}') AS share
FROM i LEFT JOIN c USING (impression_id) WHERE served_at >= TIMESTAMPTZ '{TEST_FROM}'
"""
