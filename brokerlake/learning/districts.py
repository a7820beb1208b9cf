"""Impute the district of a private transaction from its general location and agent.

Some locations span several districts, and some transactions have no location. Most agents work in
only a few districts, so a naive Bayes model on both columns resolves cases that location alone cannot:

    score(district) = P(district | location) x (agent's deals in district / P(district) + smoothing)

The model consists of two count tables, which are joined to the input for scoring.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, desc, lit, struct, when

from brokerlake.feeds import PRIVATE_FEEDS
from brokerlake.models.fact import AGENT_COL, feed_name, read_fact
from brokerlake.operators.dedup import first_per_key
from brokerlake.operators.joins import join_dimension
from brokerlake.operators.lineage import materialize

# Pseudo-count added to each agent's history, spread according to the overall district distribution.
_SMOOTHING_DEALS = 10


def _select_top_district(scored_df: DataFrame, *keys: str) -> DataFrame:
    return first_per_key(scored_df, keys, [desc("score"), "district"]).select(
        *keys, "district", "score"
    )


def predict_districts(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``predicted_district`` to ``df`` based on its agent and non-null ``location`` columns.

    ``train_df`` must have both columns and the true ``district``. Among districts where an agent has
    no deals, the location's most frequent one scores highest, so the only candidates are that district
    and the agent's own. Unseen locations fall back to the agent's most frequent district, then to the
    most frequent district overall.
    """
    counts = materialize(train_df.groupBy(AGENT_COL, "location", "district").count())
    district_counts = counts.groupBy("district").agg(F.sum("count").alias("overall"))
    global_mode, total_count = district_counts.agg(
        F.min(struct(-col("overall"), "district"))["district"], F.sum("overall")
    ).first()
    location_counts = counts.groupBy("location", "district").agg(
        F.sum("count").alias("score")
    )
    agent_counts = counts.groupBy(AGENT_COL, "district").agg(
        F.sum("count").alias("deals")
    )

    lift = col("deals") / col("overall") * lit(total_count) / _SMOOTHING_DEALS + 1
    agent_lifts = join_dimension(agent_counts, district_counts, "district").select(
        AGENT_COL, "district", lift.alias("lift")
    )
    candidates = join_dimension(
        df.select(AGENT_COL, "location").distinct(), agent_lifts, AGENT_COL, "inner"
    )
    scored_df = join_dimension(
        candidates, location_counts, ["location", "district"], "inner"
    )
    top_candidates = _select_top_district(
        scored_df.withColumn("score", col("score") * col("lift")), AGENT_COL, "location"
    )

    location_modes = _select_top_district(location_counts, "location").toDF(
        "location", "usual_district", "usual_score"
    )
    agent_modes = _select_top_district(
        agent_counts.withColumnRenamed("deals", "score"), AGENT_COL
    ).toDF(AGENT_COL, "home_district", "deals")
    joined_df = join_dimension(df, top_candidates, [AGENT_COL, "location"])
    joined_df = join_dimension(
        join_dimension(joined_df, location_modes, "location"), agent_modes, AGENT_COL
    )
    prediction = coalesce(
        when(col("score") > col("usual_score"), col("district")),
        "usual_district",
        "home_district",
        lit(global_mode).cast("long"),
    )
    return joined_df.select(*df.columns, prediction.alias("predicted_district"))


def impute_districts(private_fact_df: DataFrame, train_before: date) -> DataFrame:
    """Train on rows with a known district dated before ``train_before`` and predict all other rows."""
    district = col("property_district_number")
    is_training = (
        district.isNotNull() & (col("transaction_date") < train_before)
    ).eqNullSafe(True)
    # Treat a null location as its own category, with a join key that cannot collide with a real value.
    location = coalesce(concat(lit("="), "property_general_location"), lit(""))
    transactions = materialize(
        private_fact_df.select(
            feed_name(),
            "transaction_id",
            district.alias("known_district"),
            AGENT_COL,
            location.alias("location"),
            is_training.alias("is_training"),
        )
    )
    train_df = transactions.filter("is_training").withColumnRenamed(
        "known_district", "district"
    )
    predictions = predict_districts(train_df, transactions.filter("NOT is_training"))
    return predictions.select(
        "feed", "transaction_id", "known_district", "predicted_district"
    )


def district_imputation(
    spark: SparkSession, source: str, train_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict districts for private transactions so that rows missing one can be mapped to a region.

    Returns one row per private transaction outside the training set. Rows with a non-null
    ``known_district`` can be used to evaluate accuracy.
    """
    return impute_districts(read_fact(spark, source, PRIVATE_FEEDS), train_before)
