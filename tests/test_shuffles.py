"""Tests for shuffle behavior and task sizing in merges and refreshes."""

import re
from itertools import groupby

import pytest
from pyspark.sql import DataFrameWriter
from brokerlake.operators.communities import find_communities
from brokerlake.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    cluster_within_partitions,
)
from brokerlake.operators.sizing import (
    ROWS_PER_TASK_SETTING,
    TASK_MEMORY_SETTING,
    bounded_tasks,
)
from brokerlake.plans import incremental
from brokerlake.plans.comparison import MODELS, compare_builds
from brokerlake.plans.erasure import MART, departed_agent_erasure
from brokerlake.plans.warehouse import rebuild_models
from brokerlake.reports.market import market_totals
from brokerlake.session import session_settings, shuffle_partitions
from brokerlake.sources.tables import read_table
from brokerlake.streaming.transactions import stream_mart
from tests.support import (
    make_agent,
    assert_matches_definition,
    delivery,
    make_directory_entry,
    rows,
)

TRANSACTIONS = [
    delivery(
        f"t{n}", f"R{n % 3}", transactiondate=f"2023-0{n % 2 + 1}-01", district="29"
    )
    for n in range(24)
]


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the output path and physical plan of every Parquet write."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def capture_write(writer, path, *args, **options):
        writes.append((path, writer._df._jdf.queryExecution().executedPlan()))
        original_parquet(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return writes


@pytest.fixture
def two_rows_per_task(spark, monkeypatch):
    """Lower the rows-per-task limit so the test data counts as large, without creating tiny input splits."""
    monkeypatch.setattr(
        "brokerlake.operators.sizing._BYTES_PER_ROW",
        {"spark.sql.files.maxPartitionBytes": 2**20},
    )
    with session_settings(spark, {ROWS_PER_TASK_SETTING: "2"}):
        yield


@pytest.fixture
def memory_for_two_rows(spark, monkeypatch):
    """Set task limits so the test data needs two tasks by row count, but many more by size in bytes."""
    monkeypatch.setattr(
        "brokerlake.operators.sizing._BYTES_PER_ROW",
        {"spark.sql.files.maxPartitionBytes": 2**20},
    )
    with session_settings(
        spark, {ROWS_PER_TASK_SETTING: "20", TASK_MEMORY_SETTING: "1500"}
    ):
        yield


def get_write_shuffles(writes: list, table: str = "") -> list[tuple[int, set[str]]]:
    """Return the partition count and column names of each shuffle in a table's write plans."""
    shuffles = []
    nodes = [plan for path, plan in writes if f"/{table}" in path]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            columns = set(re.findall(r"(\w+)#", node.output().toString()))
            shuffles.append((node.outputPartitioning().numPartitions(), columns))
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return shuffles


def test_overlapping_bounded_tasks_contexts_restore_session_settings(spark):
    original_split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    first = bounded_tasks(spark, 30_000_000)
    second = bounded_tasks(spark, 50_000_000)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert (
            shuffle_partitions(spark),
            spark.conf.get("spark.sql.files.maxPartitionBytes"),
        ) == (50, "16000000")
    assert (
        shuffle_partitions(spark),
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    ) == (8, original_split_size)


@pytest.mark.parametrize("limit", ["0", "1000000"])
def test_details_are_refreshed_without_shuffling_wide_rows(
    spark, source, store, written, limit
):
    initial_dir = source(
        private_sale=TRANSACTIONS,
        agents=[make_agent("R0"), make_agent("R1", name="Old"), make_agent("R2")],
    )
    incremental.update_monthly_mart(spark, initial_dir, store.root)
    written.clear()
    district = {
        "property_district_number": 29,
        "region": "Uplands",
        "central_region_category": "Outer Ring",
    }
    for districts, changed_count in (([], 8), ([district], 12)):
        updated_dir = source(
            private_sale=TRANSACTIONS,
            agents=[make_agent("R0"), make_agent("R1", businessname="Old")],
            districts=districts,
        )
        with session_settings(
            spark,
            {
                BROADCAST_LIMIT_SETTING: limit,
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ):
            report_df = incremental.refresh_mart_details(spark, updated_dir, store.root)
        assert rows(report_df) == [
            ("2023-01", 12, changed_count, True),
            ("2023-02", 12, changed_count, True),
        ]
        assert_matches_definition(
            incremental.read_monthly_mart(store.snapshot()),
            updated_dir,
            "mart_deduplicated",
        )
    assert not any(
        "stored" in columns or {"transaction_id", "agent_name"} <= columns
        for _, columns in get_write_shuffles(written)
    )


def test_community_detection_iterations_do_not_broadcast(spark, written):
    edges_df = spark.sql(
        "SELECT * FROM VALUES ('a', 'b', 9L), ('b', 'c', 1L), ('c', 'd', 9L) AS edges(a, b, weight)"
    )
    assert rows(find_communities(edges_df), "node", "community") == [
        ("a", "a"),
        ("b", "a"),
        ("c", "c"),
        ("d", "c"),
    ]
    assert not any("Broadcast" in plan.toString() for _, plan in written)


def test_stream_mart_starts_with_tasks_sized_for_input(
    spark, source, store, two_rows_per_task, monkeypatch
):
    def fake_start_mart(*_, **__):
        raise InterruptedError(
            f"{shuffle_partitions(spark)}, {spark.conf.get('spark.sql.files.maxPartitionBytes')}"
        )

    monkeypatch.setattr("brokerlake.streaming.transactions.start_mart", fake_start_mart)
    with pytest.raises(InterruptedError, match=f"^12, {2**21}$"):
        stream_mart(spark, source(private_sale=TRANSACTIONS), store.root)


def test_large_load_is_enriched_after_last_shuffle(
    spark, source, store, written, two_rows_per_task
):
    source_dir = source(
        private_sale=TRANSACTIONS, agents=[make_agent("R1", name="Listed")]
    )
    incremental.update_monthly_mart(spark, source_dir, store.root)
    assert_matches_definition(
        incremental.read_monthly_mart(store.snapshot()), source_dir, "mart_deduplicated"
    )
    shuffles = get_write_shuffles(written, incremental.MONTHLY_MART.versions)
    assert [
        (num_partitions, "agent_name" in columns)
        for num_partitions, columns in shuffles
        if "transaction_id" in columns
    ] == [
        (12, False),
        (12, False),
    ]


def test_load_partition_count_scales_with_size_in_bytes(
    spark, source, store, written, memory_for_two_rows
):
    source_dir = source(
        private_sale=TRANSACTIONS, agents=[make_agent("R1", name="Listed")]
    )
    incremental.update_monthly_mart(spark, source_dir, store.root)
    assert_matches_definition(
        incremental.read_monthly_mart(store.snapshot()), source_dir, "mart_deduplicated"
    )
    shuffles = get_write_shuffles(written, incremental.MONTHLY_MART.versions)
    assert [
        (num_partitions, "client" in columns)
        for num_partitions, columns in shuffles
        if "transaction_id" in columns
    ] == [(12, True)] * 2


def test_cluster_within_partitions_groups_rows_in_column_order(spark):
    input_df = spark.range(60, numPartitions=1).selectExpr(
        "id", "nullif(id % 3, 0) AS town", "id % 4 AS client"
    )
    clustered_rows = cluster_within_partitions(input_df, ["town", "client"]).collect()
    assert sorted(clustered_rows) == input_df.collect()
    assert [
        len(list(groupby(row[1:end] for row in clustered_rows))) for end in (2, 3)
    ] == [3, 12]


def test_compare_builds_scales_partitions_with_input_size(
    spark, store, written, two_rows_per_task
):
    with store.transaction() as transaction:
        schema = transaction.replace("rows", spark.range(12, numPartitions=1)).schema
        for model in MODELS:
            transaction.adopt(model, transaction.folders("rows"), schema)
    assert set(
        rows(
            compare_builds(spark, store.root, store.root),
            "unchanged_rows",
            "added_rows",
        )
    ) == {(12, 0)}
    assert {num_partitions for num_partitions, _ in get_write_shuffles(written)} == {12}


def test_update_fact_shuffles_large_batch_once(
    spark, source, store, written, two_rows_per_task
):
    newer_records = [
        delivery("t0", stamp="2025-01-01 00:00:00"),
        delivery("other", stamp="2025-01-01 00:00:00"),
    ]
    incremental.update_fact(spark, source(private_sale=newer_records), store.root)
    written.clear()
    fact_df = incremental.update_fact(
        spark, source(private_sale=TRANSACTIONS), store.root
    )
    assert_matches_definition(
        fact_df, source(private_sale=TRANSACTIONS + newer_records), "merged_fact"
    )
    assert [
        num_partitions
        for num_partitions, _ in get_write_shuffles(
            written, incremental.MERGED_FACT.versions
        )
    ] == [13]


def test_update_fact_preaggregates_only_hot_keys_before_shuffle(
    spark, source, store, written, memory_for_two_rows
):
    newer_records = [
        delivery(id, stamp="2025-01-01 00:00:00") for id in ("t0", "other", None)
    ]
    incremental.update_fact(spark, source(private_sale=newer_records), store.root)
    written.clear()
    batch = TRANSACTIONS + [delivery(None, f"R{n}") for n in range(9)]
    fact_df = incremental.update_fact(spark, source(private_sale=batch), store.root)
    assert_matches_definition(
        fact_df, source(private_sale=batch + newer_records), "merged_fact"
    )
    shuffles = get_write_shuffles(written, incremental.MERGED_FACT.versions)
    assert sorted(
        (num_partitions, "min" in columns) for num_partitions, columns in shuffles
    ) == [(18, False), (18, True)]
    incremental.update_fact(spark, source(private_sale=batch), store.root)
    assert store.snapshot().version == 2


def test_update_records_shuffles_large_batch_once(
    spark, source, store, written, two_rows_per_task
):
    source_dir = source(private_sale=TRANSACTIONS)
    assert_matches_definition(
        incremental.update_records(spark, source_dir, store.root),
        source_dir,
        "current_records",
    )
    assert [
        num_partitions
        for num_partitions, _ in get_write_shuffles(
            written, incremental.CURRENT_RECORDS.versions
        )
    ] == [12]


def test_large_correction_batch_is_shuffled_without_preaggregation(
    spark, source, store, written, memory_for_two_rows
):
    incremental.update_records(spark, source(private_sale=TRANSACTIONS), store.root)
    written.clear()
    batch = [
        delivery(
            f"t{n}", f"R{n % 3}", f"{2023 + n % 2 * 2}-01-01 00:00:00", client="Buyer"
        )
        for n in range(24)
    ]
    records_df = incremental.update_records(
        spark, source(private_sale=batch), store.root
    )
    assert_matches_definition(
        records_df, source(private_sale=TRANSACTIONS + batch), "current_records"
    )
    shuffles = get_write_shuffles(written, incremental.CURRENT_RECORDS.versions)
    assert [
        (num_partitions, "min" in columns)
        for num_partitions, columns in shuffles
        if "id" in columns
    ] == [(24, False)]


def test_market_totals_scales_partitions_with_input_size(
    spark, source, written, two_rows_per_task
):
    source_dir = source(
        private_sale=TRANSACTIONS, agents=[make_agent("R1", licensenumber="L1")]
    )
    assert_matches_definition(
        market_totals(spark, source_dir), source_dir, "market_totals"
    )
    assert {num_partitions for num_partitions, _ in get_write_shuffles(written)} == {12}
    [plan_text] = (plan.toString() for _, plan in written)
    assert "REPARTITION_BY_NUM" in plan_text
    assert not any(
        node in plan_text
        for node in ("Python", "CartesianProduct", "NestedLoop", "SinglePartition")
    )


def test_erasure_does_not_shuffle_wide_rows(spark, source, store, written):
    source_dir = source(
        private_sale=TRANSACTIONS,
        agents=[make_agent("R0"), make_agent("R1")],
        directory_entries=[make_directory_entry("R0", "Stays")],
    )
    with session_settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        report_df = departed_agent_erasure(spark, source_dir, store.root)
    assert rows(report_df) == [("agents", "R1", 1, 0), (MART, "R1", 8, 8)]
    assert_matches_definition(
        store.read(MART),
        source(private_sale=TRANSACTIONS, agents=[make_agent("R0")]),
        MART,
    )
    assert not any(
        columns & {"before", "agent_name"}
        for _, columns in get_write_shuffles(written)
        if "client" in columns
    )


def test_rebuild_models_scales_partitions_with_input_size(
    spark, source, store, written, two_rows_per_task
):
    rebuild_models(source(private_sale=TRANSACTIONS), store)
    assert [
        num_partitions
        for num_partitions, _ in get_write_shuffles(
            written, "fact_property_transactions"
        )
    ] == [12]
