"""Data tests for the models, and audits of unmapped locations and join fan-out in the marts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    levenshtein,
    lit,
    sequence,
    trim,
    when,
)

from brokerlake.functions.text import ascii_upper
from brokerlake.models.dimensions import (
    LICENSE_COL,
    build_dim_agencies,
    build_dim_agents,
)
from brokerlake.models.fact import AGENT_COL, feed_name, read_fact
from brokerlake.models.mart import NO_DISTRICT, build_mart_dimensions
from brokerlake.models.staging import stg_agents, stg_mobile_numbers
from brokerlake.operators.dedup import first_per_key
from brokerlake.operators.lineage import materialize
from brokerlake.operators.unions import union_by_name
from brokerlake.sources.tables import read_lookups

_DISTRICT = "property_district_number"
_LOCATION = "property_general_location"


def find_null_rows(model: DataFrame, column: str) -> DataFrame:
    """Not-null test: count the rows where ``column`` is null."""
    return model.agg(count_if(col(column).isNull()).alias("failures"))


def find_duplicate_values(model: DataFrame, column: str) -> DataFrame:
    """Uniqueness test: count the non-null values of ``column`` that occur more than once."""
    counts = model.groupBy(column).agg(count(column).alias("rows"))
    return counts.agg(count_if(col("rows") > 1).alias("failures"))


def find_orphan_rows(model: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Referential integrity test: count the rows whose non-null key is missing from ``parent``."""
    counts = model.groupBy(column).agg(count(column).alias("rows"))
    orphans = counts.join(parent.select(column).distinct(), column, "left_anti")
    return orphans.agg(coalesce(F.sum("rows"), lit(0)).alias("failures"))


def run_tests(tests: Mapping[str, DataFrame]) -> DataFrame:
    """Return one result row per test. Failures are reported rather than raised, so every test runs."""
    results = union_by_name(
        test.select(lit(name).alias("test_name"), "failures")
        for name, test in tests.items()
    )
    return results.withColumn("passed", col("failures") == 0)


def audit_fanout(fact: DataFrame, dim_agents: DataFrame) -> DataFrame:
    """Count fact rows by the fan-out factors of the agent and district joins."""
    fact_counts = materialize(
        fact.groupBy(feed_name(), AGENT_COL, _DISTRICT, _LOCATION).count()
    )
    agent_factors = dim_agents.groupBy(AGENT_COL).agg(count("*").alias("agent_factor"))
    locations = fact_counts.select(_DISTRICT, _LOCATION).distinct()
    district_factors = locations.groupBy(_DISTRICT).agg(
        count("*").alias("district_factor")
    )

    by_district = (
        fact_counts.join(agent_factors, AGENT_COL, "left")
        .fillna({_DISTRICT: NO_DISTRICT, "agent_factor": 1})
        .groupBy("feed", "agent_factor", _DISTRICT)
        .agg(F.sum("count").alias("count"))
    )
    totals = (
        by_district.join(district_factors, _DISTRICT, "left")
        .fillna({"district_factor": 1})
        .groupBy("feed", "agent_factor", "district_factor")
        .agg(F.sum("count").alias("fact_rows"))
    )
    return totals.withColumn(
        "mart_rows", expr("fact_rows * agent_factor * district_factor")
    )


def find_unmapped(
    fact: DataFrame, districts: DataFrame, towns: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return locations missing from the lookups, suggesting the closest town name within ``max_edits``."""
    locations = fact.groupBy("property_town", _DISTRICT).agg(
        count("*").alias("transaction_count")
    )
    unmapped = locations.join(towns, "property_town", "left_anti").join(
        districts, _DISTRICT, "left_anti"
    )
    normalized = unmapped.select(
        when(col("property_town").isNotNull(), "town")
        .otherwise("district")
        .alias("kind"),
        coalesce("property_town", col(_DISTRICT).cast("string")).alias(
            "location_value"
        ),
        "transaction_count",
        ascii_upper(trim("property_town")).alias("spelling"),
    ).dropna(subset="location_value")

    # Each edit changes the length by at most one, so only town names of a similar length can match.
    length = F.length("property_town")
    candidates = towns.select(
        col("property_town").alias("suggestion"),
        explode(sequence(length - max_edits, length + max_edits)).alias("length"),
    )
    distance = levenshtein("spelling", "suggestion")
    is_fuzzy_match = (F.length("spelling") == col("length")) & (distance <= max_edits)
    scored = normalized.join(candidates, is_fuzzy_match, "left").withColumn(
        "edit_distance", distance
    )
    best_matches = first_per_key(
        scored, ["location_value", "kind"], ["edit_distance", "suggestion"]
    )
    return best_matches.drop("spelling", "length")


def model_tests(spark: SparkSession, source: str) -> DataFrame:
    """Run not-null, uniqueness and referential integrity tests on the models.

    Returns one row per test with its failure count. Failing tests do not fail the job.
    """
    required_cols = (
        "transaction_id",
        "transaction_date",
        "property_town",
        _DISTRICT,
        _LOCATION,
        AGENT_COL,
    )
    fact = materialize(read_fact(spark, source).select(*required_cols))
    agents = stg_agents(spark, source)
    dimensions = build_mart_dimensions(spark, source, fact)
    return run_tests(
        {
            "fact_id_filled": find_null_rows(fact, "transaction_id"),
            "fact_date_filled": find_null_rows(fact, "transaction_date"),
            "towns_region_filled": find_null_rows(dimensions["dim_towns"], "region"),
            "districts_region_filled": find_null_rows(
                dimensions["dim_districts"], "region"
            ),
            "fact_id_unique": find_duplicate_values(fact, "transaction_id"),
            "agents_id_unique": find_duplicate_values(
                dimensions["dim_agents"], "agent_id"
            ),
            "agencies_license_unique": find_duplicate_values(
                build_dim_agencies(agents), LICENSE_COL
            ),
            "districts_number_unique": find_duplicate_values(
                dimensions["dim_districts"], _DISTRICT
            ),
            "fact_agent_known": find_orphan_rows(
                fact, dimensions["dim_agents"], AGENT_COL
            ),
            "contacts_agent_known": find_orphan_rows(
                stg_mobile_numbers(spark, source), agents, "agent_id"
            ),
        }
    )


def mart_fanout_audit(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the row counts of the fact table and the full mart.

    Returns one row per feed and pair of fan-out factors, i.e. the number of rows that the agent join
    and the district join each produce per transaction.
    """
    dim_agents = build_dim_agents(
        stg_agents(spark, source), stg_mobile_numbers(spark, source)
    )
    return audit_fanout(read_fact(spark, source), dim_agents)


def unmapped_locations(spark: SparkSession, source: str) -> DataFrame:
    """Report locations missing from the lookup tables so maintainers can add them.

    Returns one row per unmapped town or district with its transaction count. For towns, the closest
    known name within an edit distance of two is included as a suggestion.
    """
    return find_unmapped(read_fact(spark, source), *read_lookups(spark, source))
