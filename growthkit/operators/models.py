"""Predictive models and behaviour clusters on Spark ML.

Per-user features come from early activity (active sessions in the first two
weeks) reduced per user and day before they meet the accounts, plus one-hot
encoded account dimensions. Training and scoring run as distributed Spark ML
jobs; the holdout split is a stable hash of the user id.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthkit.functions.exprs import has_feature, hash_int
from growthkit.session import work_dir

CATEGORICAL = ("product", "platform", "signup_source", "plan_type")
USER_COLUMNS = (*CATEGORICAL, "segment", "d30_retained")
ACTIVITY = ("sessions", "messages", "minutes", "active_days", "feature_sessions", "distinct_features", "max_messages",
            "last_day")


def early_activity(sessions: DataFrame, first_day: int = 0, last_day: int = 13) -> DataFrame:
    """Per user over active sessions with days_since_signup in [first_day, last_day]."""
    s = sessions.filter((F.col("session_type") == "active")
                        & F.col("days_since_signup").between(first_day, last_day))
    s = s.select("session_id", "user_id", "days_since_signup", "message_count", "duration_seconds", "features_used").distinct()
    daily = s.groupBy("user_id", "days_since_signup").agg(
        F.count(F.lit(1)).alias("n"), F.sum("message_count").alias("m"), F.sum("duration_seconds").alias("d"),
        F.sum(has_feature("features_used").cast("int")).alias("f"), F.max("message_count").alias("mx"),
        F.collect_set("features_used").alias("fs"))
    return daily.groupBy("user_id").agg(
        F.sum("n").cast("double").alias("sessions"), F.sum("m").cast("double").alias("messages"),
        (F.sum("d") / 60.0).alias("minutes"), F.count(F.lit(1)).cast("double").alias("active_days"),
        F.sum("f").cast("double").alias("feature_sessions"),
        F.size(F.array_distinct(F.flatten(F.collect_list("fs")))).cast("double").alias("distinct_features"),
        F.max("mx").cast("double").alias("max_messages"),
        F.max("days_since_signup").cast("double").alias("last_day"))


def user_features(users: DataFrame, sessions: DataFrame, last_day: int = 13) -> DataFrame:
    """Accounts joined to their early activity (zeros for inactive users)."""
    act = early_activity(sessions, 0, last_day)
    u = users.select("user_id", *USER_COLUMNS)
    u = u.fillna("unknown", list(CATEGORICAL))
    return u.join(act, "user_id", "left").fillna(0.0, list(ACTIVITY))


def in_holdout(user_id: str = "user_id", salt: str = "holdout", folds: int = 5) -> F.Column:
    """True for the stable fifth of users whose md5-derived integer is divisible by ``folds``."""
    return F.pmod(hash_int(salt, user_id), F.lit(folds)) == 0


def _classifier(label_col: str) -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                        handleInvalid="keep")
    logs = VectorAssembler(inputCols=[f"log_{c}" for c in ACTIVITY] + [f"{c}_oh" for c in CATEGORICAL],
                           outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol=label_col, maxIter=100, regParam=0.01,
                            elasticNetParam=0.0)
    return Pipeline(stages=[*idx, enc, logs, scale, lr])


def _materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder.

    Every pipeline stage's fit reads its input again; a checkpoint computes the
    per-user features once and cuts their lineage.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _score(features: DataFrame, label: F.Column) -> DataFrame:
    data = features.withColumn("label", label.cast("double")).withColumn("in_holdout", in_holdout())
    for c in ACTIVITY:
        data = data.withColumn(f"log_{c}", F.log1p(F.col(c)))
    data = _materialise(data)
    model = _classifier("label").fit(data.filter(~F.col("in_holdout")))
    scored = model.transform(data)
    return scored.select("user_id", "in_holdout", vector_to_array("probability")[1].alias("score"))


def power_user_model(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each user's probability of being a power user, from the first two weeks of activity.

    Trained on users outside the holdout (label: segment = 'power_user').
    """
    return _score(user_features(users, sessions), F.col("segment") == "power_user")


def d30_retention_model(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each user's probability of being retained at day 30, from the first two weeks of activity."""
    return _score(user_features(users, sessions), F.col("d30_retained"))


def behavior_segment_clusters(users: DataFrame, sessions: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """K-means clusters of users by (log-scaled, standardised) activity, beside the stored segment.

    Uses all active sessions; users without any have zero activity. Clusters are
    numbered by mean activity (0 = least active), so numbering is stable.
    """
    feats = user_features(users, sessions, last_day=10 ** 6)
    for c in ACTIVITY:
        feats = feats.withColumn(f"log_{c}", F.log1p(F.col(c)))
    feats = _materialise(feats)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=[f"log_{c}" for c in ACTIVITY], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="raw_cluster", k=k, seed=seed, maxIter=50)])
    out = pipe.fit(feats).transform(feats)
    rank = (out.groupBy("raw_cluster").agg(F.avg("log_messages").alias("_m"))
            .withColumn("cluster", F.row_number().over(
                Window.orderBy("_m", "raw_cluster")) - 1))
    return (out.join(F.broadcast(rank.select("raw_cluster", "cluster")), "raw_cluster")
            .select("user_id", "segment", F.col("cluster").cast("int").alias("cluster"),
                    "sessions", "messages", "active_days"))
