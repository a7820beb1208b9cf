"""Regression tests for the physical plan properties that the jobs rely on at scale."""

from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    spark_partition_id,
    timestamp_seconds,
    when,
    xxhash64,
)
from brokerlake.jobs import JOBS
from brokerlake.models.fact import AGENT_COL, fact_property_transactions, read_fact
from brokerlake.models.mart import build_mart, build_mart_dimensions
from brokerlake.operators.dedup import first_per_key
from brokerlake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    join_dimension,
    left_join_many_to_many,
)
from brokerlake.quality.loads import load_batch_audit
from brokerlake.session import session_settings
from brokerlake.sources.pages import explode_page_records, parse_pages
from brokerlake.sources.store import TableStore
from brokerlake.sources.tables import read_table
from brokerlake.streaming.crawl import count_items_per_minute, sessionize
from brokerlake.streaming.replay import replay
from tests.support import delivery

# Lower Spark's thresholds so that the test tables are treated as large.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}

REPORT_JOBS = [job for job in JOBS if job.__module__.startswith("brokerlake.reports")]


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.toArrow()
    return plan(df).split("== Initial Plan ==")[0]


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.select(spark_partition_id(), "*").toArrow()[0]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def get_shuffle_partition_sizes(node):
    """Yield the partition sizes, in bytes, of each shuffle under an executed plan node."""
    if node.nodeName() == "ShuffleQueryStage":
        yield list(node.mapStats().get().bytesByPartitionId())
    if node.nodeName().endswith("QueryStage"):
        yield from get_shuffle_partition_sizes(node.plan())
    for index in range(node.children().size()):
        yield from get_shuffle_partition_sizes(node.children().apply(index))


def make_skewed_df(spark, num_rows: int = 30_000) -> DataFrame:
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(0, num_rows, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("payload")
    )


@pytest.fixture
def skewed(spark):
    return make_skewed_df(spark)


@pytest.fixture
def plain_session(spark):
    """Return a session without the library's settings, with 200 shuffle partitions and broadcast joins disabled."""
    session = spark.newSession()
    settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "200",
        BROADCAST_LIMIT_SETTING: "0",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def test_fact_uses_single_shuffle_with_map_side_dedup(spark, sample):
    plan_text = plan(read_fact(spark, sample))
    assert plan_text.count("Exchange") == 1
    assert "row_number(), 1, Partial" in plan_text.split("Exchange")[1]


def test_mart_does_not_shuffle_fact_when_dimensions_are_small(spark, sample, store):
    with store.transaction() as transaction:
        fact_df = transaction.replace("fact", read_fact(spark, sample))
        plan_text = plan(
            build_mart(
                fact_df,
                transaction.replace_all(build_mart_dimensions(spark, sample, fact_df)),
            )
        )
    assert (
        plan_text.count("BroadcastHashJoin") == 3
        and "hashpartitioning" not in plan_text
    )


def test_broadcast_if_small_respects_size_limit(spark, skewed):
    with session_settings(
        spark, {**LARGE_TABLE_CONF, BROADCAST_LIMIT_SETTING: "10000"}
    ):
        assert "Broadcast" in plan(
            skewed.join(broadcast_if_small(spark.range(100).toDF("key")), "key")
        )
        assert "Broadcast" not in plan(
            skewed.join(broadcast_if_small(spark.range(999).toDF("key")), "key")
        )


def test_hot_key_is_split_when_joined_to_deduplicated_dimension(spark, skewed):
    dimension_df = first_per_key(skewed.toDF("key", "detail"), ["key"], ["detail"])
    with session_settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" not in get_final_plan(
            skewed.join(dimension_df, "key", "left")
        )
        assert "skew=true" in get_final_plan(
            join_dimension(skewed, dimension_df, "key")
        )


def test_hot_key_is_split_despite_downstream_group_by_on_join_key(plain_session):
    skewed_df = make_skewed_df(plain_session)
    with session_settings(plain_session, LARGE_TABLE_CONF):
        joined_df = join_dimension(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.max(col("payload") % col("count")))
        )


def test_hot_key_on_right_side_of_left_join_is_split(plain_session):
    joined_df = left_join_many_to_many(
        plain_session.range(30_000).toDF("key"), make_skewed_df(plain_session), "key"
    )
    assert get_max_partition_share(joined_df) < 0.15


def test_mart_spreads_many_to_many_hot_key_across_partitions(plain_session, odd):
    def conform_to_schema(model_df: DataFrame, df: DataFrame, id_col: str) -> DataFrame:
        keyed_df = df.select(
            col("key").cast("string").alias(AGENT_COL),
            col("payload").cast("string").alias(id_col),
        )
        return model_df.limit(0).unionByName(keyed_df, allowMissingColumns=True)

    fact_df = read_fact(plain_session, odd)
    dimensions = {
        name: df.limit(0)
        for name, df in build_mart_dimensions(plain_session, odd, fact_df).items()
    }
    dimensions["dim_agents"] = conform_to_schema(
        dimensions["dim_agents"], make_skewed_df(plain_session, 300), "agent_id"
    )
    mart_df = build_mart(
        conform_to_schema(
            fact_df, make_skewed_df(plain_session, 3000), "transaction_id"
        ),
        dimensions,
    )
    assert get_max_partition_share(mart_df) < 0.15
    assert mart_df.count() == 1000 * 100 + 2000


def test_sessionize_avoids_shuffle_skew_for_large_run(plain_session):
    finished_at = timestamp_seconds(col("id") * 10 + floor(col("id") / 9000) * 100)
    run_id = when(col("id") % 3 == 0, -1).otherwise(floor(col("id") / 100))
    items_df = plain_session.range(0, 30_000, numPartitions=8).select(
        run_id.alias("run_id"),
        col("id").alias("item_number"),
        finished_at.alias("finished_at"),
    )
    sessions_df = sessionize(
        count_items_per_minute(items_df.repartition("item_number"))
    )
    assert sorted(
        row.item_count for row in sessions_df.collect() if row.run_id < 0
    ) == [1000, 3000, 3000, 3000]
    shuffles = list(
        get_shuffle_partition_sizes(
            sessions_df._jdf.queryExecution().executedPlan().executedPlan()
        )
    )
    assert len(shuffles) >= 4 and all(
        max(sizes) < 0.15 * sum(sizes) for sizes in shuffles
    )


def test_load_audit_scans_each_feed_once(spark, sample):
    plan_text = plan(load_batch_audit(spark, sample))
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (4, 3)


def test_reports_read_stored_fact_until_feed_changes(spark, source):
    source_dir = source(hdb_resale=[delivery("held")])
    fact_property_transactions(spark, source_dir, source_dir)
    plan_text = plan(read_fact(spark, source_dir))
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, 0)
    assert (
        read_fact(spark, source_dir).count(),
        read_fact(spark, source_dir, ["hdb_rental"]).count(),
    ) == (1, 0)
    with TableStore(spark, source_dir).transaction() as transaction:
        transaction.append(
            "hdb_resale",
            read_table(spark, source(hdb_resale=[delivery("new")]), "hdb_resale"),
        )
    assert read_fact(spark, source_dir).count() == 2


def test_replay_reads_input_once(spark, odd, store):
    spark.sparkContext.setJobGroup("replay", "copy the log in waves")
    replay(odd, store, ["fetch_log"], lambda input_dir, store: Mock())
    spark.sparkContext.setJobGroup("other", "everything else")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("replay")) == 1


def test_filters_do_not_reparse_page_json(spark, sample):
    valid_df = parse_pages(read_table(spark, sample, "feed_pages")).filter(
        "verdict = 'ok' AND record_count > 0"
    )
    assert plan(explode_page_records(valid_df)).count("from_json") == 2


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda job: job.__name__)
def test_reports_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, odd, job
):
    plan_text = plan(job(spark, odd))
    assert not any(
        node in plan_text
        for node in ("Python", "CartesianProduct", "NestedLoop", "SinglePartition")
    )
