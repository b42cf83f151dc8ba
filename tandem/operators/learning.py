"""A battle-outcome classifier with Spark ML.

Features are the troop sizes (missing sizes imputed with the median and
flagged), the battle type, region, both kings, every house on each side, and
the major-death, major-capture and summer flags.  Categorical values are
hashed into a fixed-width vector (the hashing trick), so no vocabulary of
kings or houses is gathered on the Spark driver however many there are; null
and empty values are values of their own.  Logistic regression is trained on
battles with a known outcome; every battle is then scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUSES = ["attacker_1", "attacker_2", "attacker_3", "attacker_4", "defender_1", "defender_2", "defender_3", "defender_4"]
CATEGORICAL = ["battle_type", "region", "attacker_king", "defender_king", *HOUSES]
FLAGS = ["major_death", "major_capture", "summer"]


def battle_features(battles: DataFrame) -> DataFrame:
    """Label and raw feature columns; label is null when the outcome is unknown."""
    label = F.when(F.col("attacker_outcome") == "win", 1.0).when(F.col("attacker_outcome") == "loss", 0.0)
    # Null and empty values are categories of their own.
    cols = [
        F.when(F.col(c).isNull(), F.lit("(null)")).when(F.col(c) == "", F.lit("(empty)")).otherwise(F.col(c)).alias(c)
        for c in CATEGORICAL
    ]
    sizes = [F.col(c).cast("double").alias(c) for c in ("attacker_size", "defender_size")]
    missing = [F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in ("attacker_size", "defender_size")]
    flags = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FLAGS]
    n_houses = [
        F.size(F.filter(F.array(*[F.col(h) for h in HOUSES if h.startswith(side)]), lambda x: x.isNotNull()))
        .cast("double")
        .alias(f"{side}_houses")
        for side in ("attacker", "defender")
    ]
    return battles.select("battle_id", label.alias("label"), *cols, *sizes, *missing, *flags, *n_houses)


def outcome_estimator(reg_param: float = 0.05, hashed_features: int = 1 << 12) -> Pipeline:
    numeric = [
        "attacker_size_f",
        "defender_size_f",
        "attacker_size_missing",
        "defender_size_missing",
        *FLAGS,
        "attacker_houses",
        "defender_houses",
    ]
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=CATEGORICAL, outputCol="categories", numFeatures=hashed_features),
            Imputer(
                inputCols=["attacker_size", "defender_size"],
                outputCols=["attacker_size_f", "defender_size_f"],
                strategy="median",
            ),
            VectorAssembler(inputCols=["categories", *numeric], outputCol="features", handleInvalid="keep"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100),
        ]
    )


def train_outcome_model(features: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit the estimator on rows with a known outcome.

    The regularisation strength and the hashed width are chosen on a held-out
    fifth of the training rows by area under the ROC curve, then the best
    settings are refitted on all of them.
    """
    estimator = outcome_estimator()
    hasher, lr = estimator.getStages()[0], estimator.getStages()[-1]
    grid = (
        ParamGridBuilder()
        .addGrid(lr.regParam, [0.01, 0.1, 0.3, 1.0])
        .addGrid(hasher.numFeatures, [1 << 8, 1 << 12])
        .build()
    )
    search = TrainValidationSplit(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(labelCol="label"),
        trainRatio=0.8,
        seed=seed,
    )
    best = search.fit(features.where(F.col("label").isNotNull())).bestModel
    return best


def score_battles(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``battle_id, label, win_probability, predicted_win`` for every battle."""
    scored = model.transform(features)
    return scored.select(
        "battle_id",
        "label",
        vector_to_array("probability")[1].alias("win_probability"),
        (F.col("prediction") == 1.0).alias("predicted_win"),
    )
