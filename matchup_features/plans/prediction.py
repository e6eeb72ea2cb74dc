"""Win probability: a model of the home side's chance to win, trained on what was known before each game.

A game's features are both teams' ranks and venue form from earlier days only (see `history`), so neither its own
result nor any later one can reach them. Games are split in time: the model is fit on finished games before the
`holdout` quantile of start times and judged on the later ones. Games without a result are scored by the same model.
Tied games have no winner and are left out.

The model is Spark ML logistic regression, fit with distributed aggregation over the training rows. A missing
feature (a team's first games) takes the training mean.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup_features.sources.workspace import scratch_folder, stored

HOLDOUT = 0.8


def win_probabilities(games: DataFrame, holdout: float = HOLDOUT) -> DataFrame:
    """Held-out finished games and games to come, with the modelled chance that the home side wins.

    `games` is one league's labelled games, upcoming ones included. `split` is 'holdout' for finished games after
    the time cutoff (with their outcome in `home_win`) and 'upcoming' for games without a result.
    """
    games = stored(games, scratch_folder(games.sparkSession, "win-examples"))
    features = [c for c in games.columns if c.endswith(("_rank", "_form"))]
    seconds = F.unix_seconds("commence_time").cast("double")
    won = games.filter(F.col("home_won").isNotNull())
    cutoff = won.select(seconds.alias("t")).approxQuantile("t", [holdout], 0.001)
    if not cutoff:
        raise ValueError("no completed, dated games to learn from")
    early = won.filter(seconds < cutoff[0])
    means = early.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in features]).first().asDict()
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    learner = LogisticRegression(featuresCol="features", labelCol="home_win", maxIter=100, regParam=0.01)
    model = learner.fit(assembler.transform(
        early.na.fill(means).withColumn("home_win", F.col("home_won").cast("double"))))

    scored = games.filter(~F.col("finished") | (F.col("home_won").isNotNull() & (seconds >= cutoff[0])))
    chance = vector_to_array("probability")[1]
    return model.transform(assembler.transform(scored.na.fill(means))).select(
        "game_id", "commence_time", "home_team", "away_team",
        F.when(F.col("finished"), "holdout").otherwise("upcoming").alias("split"),
        F.col("home_won").cast("double").alias("home_win"), chance.alias("home_win_probability"),
        (chance > 0.5).alias("predicted_home_win"))


def holdout_accuracy(predictions: DataFrame) -> float | None:
    """Share of held-out games whose winner was predicted."""
    row = (predictions.filter(F.col("split") == "holdout")
           .agg(F.avg((F.col("predicted_home_win") == (F.col("home_win") == 1.0)).cast("double"))).first())
    return row[0]
