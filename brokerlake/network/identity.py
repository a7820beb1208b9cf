"""Identity resolution: find registrations that may belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from brokerlake.functions.text import ascii_lower, digits_only, normalize_spaces
from brokerlake.ingest.defaults import AGENT_PROFILE_TYPE
from brokerlake.operators.components import connected_components
from brokerlake.operators.joins import join_dimension
from brokerlake.operators.typos import fuzzy_match_owners
from brokerlake.operators.unions import union_by_name
from brokerlake.sources.tables import read_table


def find_shared_numbers(directory: DataFrame, contacts: DataFrame) -> DataFrame:
    """Find phone numbers used by multiple agents, with the peak agent count in any one snapshot."""
    directory_phones = directory.filter(
        col("profiletype") == AGENT_PROFILE_TYPE
    ).select(
        col("contactnumber").alias("phone"),
        col("registrationnumber").alias("agent"),
        "snapshot_date",
    )
    contact_phones = contacts.select("mobile_number", "registration_number").toDF(
        "phone", "agent"
    )
    agent_phones = (
        union_by_name([directory_phones, contact_phones])
        .filter(col("phone").rlike("[0-9]") & col("agent").isNotNull())
        .withColumn("phone_digits", digits_only("phone"))
    )
    agent_counts = agent_phones.groupBy("phone_digits").agg(
        count_distinct("agent").alias("agent_count"),
        F.min("agent").alias("first_agent"),
    )
    peak_counts = (
        agent_phones.filter(col("snapshot_date").isNotNull())
        .groupBy("phone_digits", "snapshot_date")
        .agg(count_distinct("agent").alias("agents"))
        .groupBy("phone_digits")
        .agg(F.max("agents").alias("max_at_once"))
    )
    return (
        agent_counts.filter("agent_count > 1")
        .join(peak_counts, "phone_digits", "left")
        .fillna({"max_at_once": 0})
    )


def find_similar_names(agents: DataFrame) -> DataFrame:
    """Find pairs of registration numbers whose normalised names are within edit distance 1."""
    names = agents.select(
        normalize_spaces(ascii_lower("name")).alias("text"),
        col("registrationnumber").alias("owner"),
    )
    pairs = fuzzy_match_owners(names.filter("text != '' AND owner IS NOT NULL"))
    return pairs.toDF("agent_a", "agent_b", "distance")


def cluster_identities(agents: DataFrame, contacts: DataFrame) -> DataFrame:
    """Cluster registration numbers linked transitively by a shared profile id or mobile number.

    Registrations that share an identifier are linked to the smallest of them rather than pairwise,
    so the edge count stays linear in the row count even if thousands share a placeholder value.
    """
    identifiers = union_by_name(
        table.select(registration_col, lit(identifier_col), identifier_col).toDF(
            "node", "kind", "value"
        )
        for table, registration_col, identifier_col in (
            (agents, "registrationnumber", "id"),
            (contacts, "registration_number", "id"),
            (contacts, "registration_number", "mobile_number"),
        )
    ).filter(col("node").isNotNull())

    match_keys = identifiers.filter(col("value") != "")
    node_bounds = match_keys.groupBy("value", "kind").agg(
        F.min("node").alias("a"), F.max("node").alias("last")
    )
    edges = join_dimension(
        match_keys, node_bounds.filter("a != last"), ["value", "kind"], "inner"
    )
    components = connected_components(edges.select("a", col("node").alias("b")))

    with_sizes = join_dimension(
        components, components.groupBy("component").count(), "component"
    )
    return (
        identifiers.select("node")
        .distinct()
        .join(with_sizes, "node", "left")
        .select(
            col("node").alias("registration_number"),
            coalesce("component", "node").alias("cluster_id"),
            coalesce("count", lit(1)).alias("cluster_size"),
        )
    )


def shared_contact_numbers(spark: SparkSession, source: str) -> DataFrame:
    """List the phone numbers that belong to more than one registration.

    Numbers are compared by digits only. A ``max_at_once`` above 1 indicates concurrent use rather
    than reassignment.
    """
    directory = read_table(spark, source, "directory_entries")
    return find_shared_numbers(directory, read_table(spark, source, "mobile_numbers"))


def lookalike_agent_names(spark: SparkSession, source: str) -> DataFrame:
    """Find potential duplicate registrations by fuzzy name matching.

    Returns one row per pair whose names are within edit distance 1 after normalising case and
    whitespace.
    """
    return find_similar_names(read_table(spark, source, "agents"))


def agent_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Resolve registration numbers into identity clusters.

    Returns one row per registration number. Registrations linked transitively by shared profile ids
    or mobile numbers get the same ``cluster_id``, the smallest registration number in the cluster.
    """
    agents = read_table(spark, source, "agents")
    return cluster_identities(agents, read_table(spark, source, "mobile_numbers"))
