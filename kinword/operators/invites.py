"""Outcome analysis and learned ranking of shown friend suggestions.

``invite_outcomes`` rows are suggestions shown to a user at a rank, with
``accepted`` true, false or NULL (pending). Models are Spark ML pipelines
trained on graph features of the (user, candidate) pair; nothing is
collected to the driver but the fitted coefficients.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kinword.operators.graph import empty_ids

PAIR_FEATURES = [
    "mutual_count",
    "log_mutual",
    "reverse_edge",
    "log_user_out",
    "log_candidate_out",
    "log_candidate_in",
    "overlap",
]


def acceptance_by_rank(outcomes: DataFrame) -> DataFrame:
    """``shown_rank, shown, answered, accepted, acceptance_rate``."""
    return outcomes.groupBy("shown_rank").agg(
        F.count(F.lit(1)).alias("shown"),
        F.count("accepted").alias("answered"),
        F.sum(F.coalesce(F.col("accepted").cast("bigint"), F.lit(0))).cast("bigint").alias("accepted"),
    ).withColumn(
        "acceptance_rate", F.when(F.col("answered") > 0, F.col("accepted") / F.col("answered"))
    )


def acceptance_by_shown_before(outcomes: DataFrame) -> DataFrame:
    """Shown, answered and accepted suggestions by ``already_shown``: how many the same
    user had been shown before. Those shown at one moment do not count for each other."""
    moments = outcomes.groupBy("user_id", "shown_at").agg(
        F.count(F.lit(1)).alias("shown"), F.count("accepted").alias("answered"), F.count_if("accepted").alias("accepted")
    )
    before = Window.partitionBy("user_id").orderBy("shown_at").rowsBetween(Window.unboundedPreceding, -1)
    placed = moments.withColumn("already_shown", F.coalesce(F.sum("shown").over(before), F.lit(0)))
    totals = placed.groupBy("already_shown").agg(*(F.sum(c).alias(c) for c in ("shown", "answered", "accepted")))
    return totals.withColumn("acceptance_rate", F.when(F.col("answered") > 0, F.col("accepted") / F.col("answered")))


def precision_at_k(outcomes: DataFrame, recs: DataFrame) -> DataFrame:
    """Per user with accepted suggestions: accepted, recommended, hits, precision, recall."""
    accepted = outcomes.where(F.col("accepted")).select("user_id", "candidate_id").distinct()
    shown = recs.select("user_id", F.explode("recommendations").alias("candidate_id"), F.lit(1).alias("_hit"))
    hits = accepted.join(shown, ["user_id", "candidate_id"], "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("accepted"), F.count("_hit").alias("hits")
    )
    sizes = recs.select("user_id", F.size("recommendations").alias("recommended"))
    rec = F.coalesce("recommended", F.lit(0)).cast("bigint")
    return hits.join(sizes, "user_id", "left").select(
        "user_id",
        F.col("accepted").cast("bigint"),
        rec.alias("recommended"),
        F.col("hits").cast("bigint"),
        F.when(rec > 0, F.col("hits") / rec).alias("precision"),
        (F.col("hits") / F.col("accepted")).alias("recall"),
    )


def pair_features(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add graph features of ``user_id, candidate_id, mutual_count`` rows.

    ``mutual_count`` is the number of lists that hold both (NULL: none); ``edges``
    holds the distinct directed edges. Degrees are aggregates
    joined on one key each; the reverse edge is a keyed left join.
    """
    out_deg = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("_out"))
    in_deg = edges.groupBy(F.col("friend_id").alias("user_id")).agg(F.count(F.lit(1)).alias("_in"))
    reverse = edges.select(
        F.col("friend_id").alias("user_id"), F.col("user_id").alias("candidate_id"), F.lit(1.0).alias("reverse_edge")
    )
    m = F.coalesce(F.col("mutual_count"), F.lit(0)).cast("double")
    uo = F.coalesce(F.col("_uo"), F.lit(0)).cast("double")
    co = F.coalesce(F.col("_co"), F.lit(0)).cast("double")
    ci = F.coalesce(F.col("_ci"), F.lit(0)).cast("double")
    joined = (
        pairs.join(reverse, ["user_id", "candidate_id"], "left")
        .join(out_deg.select("user_id", F.col("_out").alias("_uo")), "user_id", "left")
        .join(out_deg.select(F.col("user_id").alias("candidate_id"), F.col("_out").alias("_co")), "candidate_id", "left")
        .join(in_deg.select(F.col("user_id").alias("candidate_id"), F.col("_in").alias("_ci")), "candidate_id", "left")
    )
    return joined.withColumns(
        {
            "mutual_count": m,
            "log_mutual": F.log1p(m),
            "reverse_edge": F.coalesce(F.col("reverse_edge"), F.lit(0.0)),
            "log_user_out": F.log1p(uo),
            "log_candidate_out": F.log1p(co),
            "log_candidate_in": F.log1p(ci),
            "overlap": F.when(uo + co > 0, m / (uo + co)).otherwise(F.lit(0.0)),
        }
    ).drop("_uo", "_co", "_ci")


def _pipeline(features: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, tol=1e-6, regParam=1e-4),
        ]
    )


def is_held_out(invite_id: str = "invite_id", every: int = 5) -> F.Column:
    """Held-out rows: invite_id divisible by ``every``."""
    return F.pmod(F.col(invite_id), F.lit(every)) == 0


def fit_acceptance_model(rows: DataFrame, features: list[str]) -> PipelineModel:
    """Fit on rows with a non-NULL ``accepted`` that are not held out."""
    train = rows.where(F.col("accepted").isNotNull() & ~is_held_out()).withColumn(
        "label", F.col("accepted").cast("double")
    )
    return _pipeline(features).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``score``: the predicted chance of acceptance."""
    return model.transform(rows).withColumn("score", vector_to_array("probability")[1])


def held_out_auc(scored: DataFrame, score_col: str = "score") -> float:
    """Area under the ROC curve on held-out answered rows."""
    test = scored.where(F.col("accepted").isNotNull() & is_held_out()).select(
        F.col(score_col).cast("double").alias("s"), F.col("accepted").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="label", metricName="areaUnderROC").evaluate(test)


def degree_notes(edges: DataFrame) -> DataFrame:
    """``user_id, note``: how many a user lists and is listed by, in one number."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    ends = edges.select("user_id", one.alias("o"), none.alias("i")).unionByName(
        edges.select(F.col("friend_id").alias("user_id"), none.alias("o"), one.alias("i"))
    )
    return ends.groupBy("user_id").agg((F.shiftleft(F.sum("o"), 32) + F.sum("i")).alias("note"))


def pair_rating(model: PipelineModel) -> Callable[..., np.ndarray]:
    """The score that ``model`` gives to the features of :func:`pair_features`, but for
    rounding, from counts and :func:`degree_notes`, for use where candidates are counted."""
    scaler, regression = model.stages[-2:]
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    weights = np.divide(regression.coefficients.toArray(), std, out=np.zeros(len(std)), where=std > 0)
    start = regression.intercept - weights @ mean

    def rate(mutual: np.ndarray, reverse: np.ndarray, user_out: np.ndarray, notes: np.ndarray) -> np.ndarray:
        out, into = notes >> 32, notes & (2**32 - 1)
        overlap = mutual / np.maximum(user_out + out, 1) * (user_out + out > 0)
        features = [mutual, np.log1p(mutual), reverse, np.log1p(user_out), np.log1p(out), np.log1p(into), overlap]
        margin = start + sum(w * f for w, f in zip(weights, features, strict=True))
        return 1 / (1 + np.exp(np.minimum(-margin, 700)))

    return rate


def rank_candidates(candidates: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` candidates per user by ``score`` (ties: mutual count, then ID)."""
    from pyspark.sql.window import Window

    w = Window.partitionBy("user_id").orderBy(
        F.col("score").desc(), F.col("mutual_count").desc(), F.col("candidate_id").asc()
    )
    return candidates.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)


def fold_scored(users: DataFrame, top: DataFrame) -> DataFrame:
    folded = top.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "candidate_id", "score"))).alias("_s")
    )
    return users.join(folded, "user_id", "left").select(
        "user_id",
        F.coalesce(F.transform("_s", lambda s: s["candidate_id"]), empty_ids()).alias("recommendations"),
        F.coalesce(F.transform("_s", lambda s: s["score"]), F.array().cast("array<double>")).alias("scores"),
    )
