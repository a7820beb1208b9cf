"""Tests for warehouse builds, end-to-end refresh, incremental merges and maintenance. Phone numbers are fictitious."""

import json
from pathlib import Path
from shutil import copytree

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from brokerlake.feeds import ACCESSED_AT_COL
from brokerlake.history.versions import agent_history, merge_snapshot, write_history
from brokerlake.models.fact import read_fact
from brokerlake.models.mart import Enrichment
from brokerlake.operators.joins import BROADCAST_LIMIT_SETTING
from brokerlake.plans import incremental
from brokerlake.plans.compaction import (
    compact_deliveries,
    raw_compaction,
    verify_deliveries,
)
from brokerlake.plans.comparison import MODELS, compare_builds
from brokerlake.plans.refresh import refresh_end_to_end
from brokerlake.plans.rollback import roll_back_load
from brokerlake.plans.warehouse import UnparseableValuesError, build_warehouse
from brokerlake.quality.values import raw_value_rejects
from brokerlake.session import session_settings
from brokerlake.sources.store import MissingTableError, TableStore
from brokerlake.sources.tables import MissingColumnError, read_deliveries, read_table
from tests.odd_register import SNAPSHOTS
from tests.support import (
    make_agent,
    assert_matches_definition,
    assert_same_rows,
    delivery,
    rows,
)


def test_build_fails_on_missing_input_and_on_invalid_values_in_strict_mode(
    spark, odd, store, tmp_path
):
    with pytest.raises(MissingTableError):
        build_warehouse(spark, str(tmp_path), store.root)

    missing_column_dir = copytree(odd, tmp_path / "narrowed")
    pq.write_table(
        pq.read_table(f"{odd}/agents.parquet").drop_columns("name"),
        missing_column_dir / "agents.parquet",
    )
    with pytest.raises(MissingColumnError, match="agents.name"):
        build_warehouse(spark, str(missing_column_dir), store.root)

    with pytest.raises(UnparseableValuesError, match="private_sale.district"):
        build_warehouse(spark, odd, store.root, strict=True)
    assert store.snapshot().version == 0


def test_rejected_rows_are_quarantined_intact_with_all_reasons(spark, source, store):
    sales = [
        delivery("good", district="01"),
        delivery("bad", transactiondate="N/A", district="D01"),
    ]
    raw_value_rejects(spark, source(private_sale=sales), store.root)
    [row] = store.read("quarantined_rows").collect()
    assert (row.id, row.reasons) == (
        "bad",
        [("transactiondate", "N/A"), ("district", "D01")],
    )


@pytest.mark.parametrize(
    "merge, read, definition",
    [
        (incremental.merge_into_fact, incremental.read_merged_fact, "merged_fact"),
        (
            incremental.upsert_records,
            incremental.CURRENT_RECORDS.read,
            "current_records",
        ),
    ],
    ids=["fact", "records"],
)
def test_late_and_replayed_batches_match_full_rebuild(
    spark, odd, store, merge, read, definition
):
    deliveries_df = read_deliveries(spark, odd)
    for batch_id in (1, 2, 0, 2):
        with store.transaction() as transaction:
            changed = merge(
                transaction, deliveries_df.filter(pmod(F.hash("*"), lit(3)) == batch_id)
            )
    assert changed == set()
    assert_matches_definition(read(store.snapshot()), odd, definition)


def test_fact_matches_definition_with_large_batches_and_compacted_partitions(
    spark, odd, store, monkeypatch
):
    monkeypatch.setattr(
        "brokerlake.operators.bloom.MAX_BROADCAST_VALUES",
        read_deliveries(spark, odd).count() // 8,
    )
    monkeypatch.setattr("brokerlake.sources.store.MAX_FOLDERS", 1)
    for is_old in (False, True):
        with store.transaction() as transaction:
            batch_df = read_deliveries(spark, odd).filter(
                (col(ACCESSED_AT_COL) < "2024-01-05 01:00:00 ") == is_old
            )
            incremental.merge_into_fact(transaction, batch_df)
    assert_matches_definition(
        incremental.read_merged_fact(store.snapshot()), odd, "merged_fact"
    )
    assert {
        len(folders)
        for folders in store.snapshot()
        .partitions(incremental.MERGED_FACT.versions)
        .values()
    } == {1}


@pytest.mark.parametrize(
    "merge, table, stamp",
    [
        (incremental.merge_into_fact, incremental.MERGED_FACT, "2023"),
        (incremental.upsert_records, incremental.CURRENT_RECORDS, "2025"),
    ],
    ids=["fact", "records"],
)
def test_small_batch_has_low_write_amplification(
    spark, source, store, tmp_path, merge, table, stamp
):
    def merge_and_count_rows_on_disk(deliveries):
        with store.transaction() as transaction:
            merge(transaction, read_deliveries(spark, source(hdb_resale=deliveries)))
        return sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / "store").rglob("*.parquet")
        )

    initial_count = merge_and_count_rows_on_disk(
        [delivery(f"t{n}", client="held") for n in range(1000)]
    )
    corrections = [
        delivery(f"t{n}", stamp=f"{stamp}-01-01 00:00:00", client="corrected")
        for n in range(20)
    ]
    assert merge_and_count_rows_on_disk(corrections) - initial_count < 100
    for limit in ("0", "1000000"):
        with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
            assert rows(table.read(store.snapshot()).groupBy("client").count()) == [
                ("corrected", 20),
                ("held", 980),
            ]
    assert sum(table.row_counts(store.snapshot()).values()) == 1000


def test_null_id_records_are_quarantined_only_once(spark, source, store):
    deliveries_df = read_deliveries(
        spark, source(hdb_resale=[delivery(None), delivery("t")])
    )
    for _ in range(2):
        with store.transaction() as transaction:
            incremental.upsert_records(transaction, deliveries_df)
    assert_same_rows(
        store.read("records_without_id"), deliveries_df.filter("id IS NULL")
    )


def test_refresh_rewrites_only_changed_month_partitions(spark, source, store):
    initial_dir = source(
        hdb_resale=[
            delivery(f"t{n}", transactiondate=f"2023-0{n}-01") for n in (1, 2, 3)
        ]
    )
    incoming = [
        delivery("t1", stamp="2025-01-01 00:00:00", transactiondate="2023-09-09"),
        delivery("t2", stamp="2020-01-01 00:00:00", transactiondate=None),
        delivery("new", transactiondate="2023-03-31"),
    ]
    batch_df = read_deliveries(spark, source(hdb_resale=incoming))
    enrichment = Enrichment.read(spark, initial_dir)

    def refresh():
        with store.transaction() as transaction:
            return rows(
                incremental.refresh_mart_months(transaction, batch_df, enrichment)
            )

    with store.transaction() as transaction:
        incremental.merge_into_mart(
            transaction, read_deliveries(spark, initial_dir), enrichment
        )
    january_partition = store.snapshot().partitions(incremental.MONTHLY_MART.versions)[
        "2023-01"
    ]

    assert refresh() == [
        ("2023-01", 1, 1, False),
        ("2023-02", 1, 0, True),
        ("2023-03", 1, 2, True),
        ("unknown", 0, 1, True),
    ]
    assert (
        store.snapshot().partitions(incremental.MONTHLY_MART.versions)["2023-01"]
        == january_partition
    )
    assert not any(rewritten for *_, rewritten in refresh())
    assert store.snapshot().version == 2


def test_agent_update_rewrites_only_affected_month_partitions(spark, source, store):
    deliveries = [
        delivery(f"t{month}", f"R{month}", transactiondate=f"2023-0{month}-01")
        for month in (1, 2)
    ]
    incremental.update_monthly_mart(
        spark, source(hdb_resale=deliveries, agents=[make_agent("R1")]), store.root
    )

    updated_dir = source(
        hdb_resale=deliveries, agents=[make_agent("R1", currentea="Oak Homes")]
    )
    report_df = incremental.update_monthly_mart(spark, updated_dir, store.root)
    assert rows(report_df) == [("2023-01", 1, 1, True), ("2023-02", 1, 1, False)]
    assert_matches_definition(
        incremental.read_monthly_mart(store.snapshot()),
        updated_dir,
        "mart_deduplicated",
    )
    assert [folder.split("/")[-2] for folder in store.snapshot().unused_folders()] == [
        "part=2023-01"
    ]


def test_mart_details_refresh_without_feeds_and_only_when_changed(
    spark, source, store, monkeypatch
):
    deliveries = [
        delivery(f"t{n}", f"R{n % 2}", transactiondate=f"2023-0{n // 4 + 1}-01")
        for n in range(5)
    ]
    incremental.update_monthly_mart(spark, source(hdb_resale=deliveries), store.root)
    agents_only_dir = source(agents=[make_agent("R1")])
    report_df = incremental.refresh_mart_details(spark, agents_only_dir, store.root)
    assert rows(report_df) == [("2023-01", 4, 2, True), ("2023-02", 1, 0, False)]

    monkeypatch.setattr(
        Enrichment, "apply", lambda *_: pytest.fail("The mart was joined again.")
    )
    assert rows(
        incremental.refresh_mart_details(spark, agents_only_dir, store.root),
        "changed_rows",
    ) == [(0,), (0,)]
    assert store.snapshot().version == 2


def test_rollback_replaces_withdrawn_rows_with_later_deliveries(spark, source):
    may, june, july = (f"2024-0{month}-05 00:00:00" for month in (5, 6, 7))
    bad_rows = [
        delivery(id, stamp=june, client="wrong")
        for id in ("again", "only", "only", "later", None)
    ]
    valid_rows = [delivery(id, stamp=july) for id in ("later", None)] + [
        delivery("again", stamp=may)
    ]
    other_feed_rows = [delivery("only", stamp=july)]
    source_dir = source(hdb_resale=bad_rows + valid_rows, private_sale=other_feed_rows)
    expected_dir = source(hdb_resale=valid_rows, private_sale=other_feed_rows)
    store = TableStore(spark, source_dir)
    incremental.update_fact(spark, source_dir, source_dir)

    changes_df = roll_back_load(spark, source_dir, "2024-06", "2024-07")
    assert rows(
        changes_df, "action", "transaction_id", "client", "last_updated_at_utc"
    ) == [
        ("deleted", "only", "wrong", june),
        ("replaced", "later", None, july),
        ("replaced", None, None, july),
    ]
    assert_matches_definition(
        incremental.read_merged_fact(store.snapshot()), expected_dir, "merged_fact"
    )
    assert_matches_definition(
        read_deliveries(spark, source_dir), expected_dir, "deliveries"
    )
    assert store.read("withdrawn_rows").count() == len(bad_rows)
    assert (
        roll_back_load(spark, source_dir, "2024-06", "2024-07").isEmpty()
        and store.snapshot().version == 2
    )


def test_builds_are_compared_as_multisets_of_full_rows(spark, store):
    def make_build(agents, ddl="a string, b string"):
        build_store = TableStore(spark)
        with build_store.transaction() as transaction:
            schema = transaction.replace(
                "dim_agents", spark.createDataFrame(agents, ddl)
            ).schema
            for model in set(MODELS) - {"dim_agents"}:
                transaction.adopt(model, [], schema)
        return build_store.root

    old_root = make_build(
        [("x", None)] * 3 + [("same", None), ("y", None), ("case", "a")]
    )
    new_root = make_build(
        [("x", None), ("same", None), (None, "y"), ("case", "A"), ("case", "A")]
    )
    summary_df = compare_builds(spark, old_root, new_root, store.root)
    expected = dict.fromkeys(MODELS, (0, 0, 0, 0, 0)) | {"dim_agents": (6, 5, 2, 4, 3)}
    assert {row[0]: row[1:] for row in rows(summary_df)} == expected
    differences = rows(store.read("dim_agents_differences"))
    assert differences[:3] == [
        ("case", "A", 0, 2),
        ("case", "a", 1, 0),
        ("x", None, 3, 1),
    ]
    with pytest.raises(ValueError, match="columns of dim_agents"):
        compare_builds(spark, old_root, make_build([], "a string, b int"))
    with pytest.raises(MissingTableError):
        compare_builds(spark, old_root, store.root)


def test_compaction_leaves_fact_unchanged(spark, odd, store):
    raw_compaction(spark, odd, store.root)
    assert_matches_definition(
        read_fact(spark, store.root), odd, "fact_property_transactions"
    )


def test_compaction_raises_on_data_loss_or_input_overwrite(spark, odd):
    raw_df = read_table(spark, odd, "hdb_resale")
    with pytest.raises(RuntimeError, match="hdb_resale"):
        verify_deliveries(
            {"hdb_resale": raw_df},
            {"hdb_resale": compact_deliveries(raw_df.distinct())},
        )
    with pytest.raises(ValueError, match="another folder"):
        raw_compaction(spark, odd, odd)


def test_incremental_history_merge_matches_full_rebuild(spark, odd, store):
    directory_df = read_table(spark, odd, "directory_entries")
    write_history(directory_df.filter(col("snapshot_date") <= SNAPSHOTS[0]), store)
    assert_matches_definition(
        agent_history(spark, odd, store.root), odd, "agent_history"
    )

    version = store.snapshot().version
    assert not merge_snapshot(directory_df, SNAPSHOTS[-1], store)
    assert store.snapshot().version == version
