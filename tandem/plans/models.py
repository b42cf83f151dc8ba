"""Learned models over the battle table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tandem.operators.learning import battle_features, score_battles, train_outcome_model
from tandem.plans.battles import battles


def battle_outcome_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on battles with a known outcome and score every battle."""
    features = battle_features(battles(spark, tables_dir))
    model = train_outcome_model(features)
    return score_battles(model, features)
