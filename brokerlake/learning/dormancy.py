"""Predict the probability that an active agent closes no deals in the following year.

Uses logistic regression on two features per agent and year: the deal count, and the number of deals
expected since the last one at the agent's previous rate. A long period of inactivity therefore
counts for more with a high-volume agent than with a low-volume one.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dayofyear,
    exp,
    lead,
    lit,
    log,
    log1p,
)

from brokerlake.models.fact import AGENT_COL, read_fact, transaction_year
from brokerlake.operators.lineage import materialize

_FEATURES = ("log_deals", "log_missed_deals")

# Added to the denominator of the daily deal rate so that a single January deal does not inflate it.
_PACE_PADDING_DAYS = 30

# Round coefficients for reproducibility: digits beyond this precision depend on summation order.
_COEFFICIENT_DECIMALS = 4


def build_agent_year_examples(fact_df: DataFrame, last_year: int) -> DataFrame:
    """Build one labelled example per agent and active year. Only the label uses data from later years."""
    yearly_activity = (
        fact_df.filter(F.year("transaction_date") <= last_year + 1)
        .groupBy(AGENT_COL, transaction_year())
        .agg(
            count("*").alias("recent_count"),
            F.max(dayofyear("transaction_date")).alias("last_day"),
        )
    )
    next_active_year = lead("transaction_year").over(
        Window.partitionBy(AGENT_COL).orderBy("transaction_year")
    )
    daily_rate = col("recent_count") / (col("last_day") + _PACE_PADDING_DAYS)
    examples = yearly_activity.withColumns(
        {
            "went_dormant": ~next_active_year.eqNullSafe(col("transaction_year") + 1),
            "log_deals": log("recent_count"),
            "log_missed_deals": log1p(daily_rate * (366 - col("last_day"))),
        }
    )
    return examples.filter(col("transaction_year") <= last_year)


def fit_risk_model(examples: DataFrame) -> Column:
    """Fit the model on :func:`build_agent_year_examples` output and return a risk score expression.

    If the examples do not include both classes, fall back to a heuristic where fewer deals mean higher risk.
    """
    if examples.select("went_dormant").distinct().count() < 2:
        return 1 / (col("recent_count") + 1)
    train_df = examples.select(
        array_to_vector(array(*_FEATURES)).alias("features"),
        col("went_dormant").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3).fit(train_df)
    intercept, *weights = (
        round(float(value), _COEFFICIENT_DECIMALS)
        for value in (model.intercept, *model.coefficients)
    )
    log_odds = sum(
        (col(name) * weight for name, weight in zip(_FEATURES, weights)), lit(intercept)
    )
    return 1 / (1 + exp(-log_odds))


def predict_dormancy(fact_df: DataFrame, year: int) -> DataFrame:
    """Train on all earlier years and return the risk and actual outcome for agents active in ``year``."""
    examples = materialize(build_agent_year_examples(fact_df, year))
    risk = fit_risk_model(examples.filter(col("transaction_year") < year))
    scoring_df = examples.filter(col("transaction_year") == year)
    return scoring_df.select(
        AGENT_COL, "recent_count", "went_dormant", risk.alias("risk")
    )


def agent_dormancy_risk(
    spark: SparkSession, source: str, year: int = 2023
) -> DataFrame:
    """Estimate the probability that each agent active in ``year`` closes no deals the following year.

    ``went_dormant`` is the actual outcome. It is included for evaluation and does not affect the scores.
    """
    return predict_dormancy(read_fact(spark, source), year)
