"""Scoring with the saved forest: validate, score, decide, band and round.

Scoring is a narrow stage: a filter, the model's JVM-side prediction and a
projection, with no exchange, so it scales with the number of tasks.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.functions.decisions import confidence_band, decision_label, round_exact
from admitflow.operators.requests import split_valid
from admitflow.operators.training import class1_probability
from admitflow.presets import DEFAULT_CONTRACT, DEFAULT_POLICY, DecisionPolicy, ScoringContract


def decide(df: DataFrame, p: str, policy: DecisionPolicy = DEFAULT_POLICY) -> DataFrame:
    """Append prediction, rounded probability, confidence and model version.

    Label and band use the unrounded p; only the shown probability is rounded.
    """
    return df.withColumns(
        {
            "prediction": decision_label(F.col(p), policy),
            "probability": round_exact(F.col(p), policy.digits),
            "confidence": confidence_band(F.col(p), policy),
            "model_version": F.lit(policy.model_version),
        }
    )


def score_table(
    model: PipelineModel,
    df: DataFrame,
    keep: list[str],
    contract: ScoringContract = DEFAULT_CONTRACT,
    policy: DecisionPolicy = DEFAULT_POLICY,
) -> tuple[DataFrame, DataFrame]:
    """(scored valid rows, rejected rows with violations).

    Scored rows carry `keep` then prediction, probability, confidence and
    model_version. Valid plus rejected rows are exactly the input.
    """
    valid, rejected = split_valid(df, contract)
    scored = class1_probability(model, valid, out="_p")
    decided = decide(scored, "_p", policy)
    return (
        decided.select(*keep, "prediction", "probability", "confidence", "model_version"),
        rejected,
    )
