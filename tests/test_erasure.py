"""Erasure removes departed agents' personal data from stored tables and files but retains their transactions."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from brokerlake.operators import lineage
from brokerlake.plans.erasure import (
    MART,
    RAW_REGISTRATION_COLUMNS,
    departed_agent_erasure,
    files_to_purge,
)
from brokerlake.sources.schemas import SCHEMAS
from brokerlake.sources.store import Transaction
from tests.support import (
    make_agent,
    assert_matches_definition,
    make_contact,
    delivery,
    make_directory_entry,
    rows,
)

MARCH = date(2025, 3, 1)

EXPECTED_RECEIPT = [
    ("agents", "R2", 2, 0),
    ("agents", None, 1, 1),
    ("directory_entries", "R2", 1, 0),
    (MART, "R2", 2, 2),
    ("mobile_numbers", "R2", 1, 0),
]


@pytest.fixture
def people(source) -> str:
    """Write synthetic source data where R1 is still listed, R2 has left, and R3 has a new registration number."""
    return source(
        directory_entries=[
            make_directory_entry("R1", "Stayer", profiletype=1),
            make_directory_entry("R2", "Leaver", MARCH),
            make_directory_entry("R9", "Renumbered", id="profile-R3"),
        ],
        agents=[
            make_agent("R1", name="Stayer"),
            *[make_agent("R2", name="Leaver")] * 2,
            make_agent("R3", name="Renumbered"),
            make_agent(None, id=None),
            make_agent(None, id="profile-R1"),
        ],
        mobile_numbers=[make_contact("R1", "80000001"), make_contact("R2", "80000002")],
        hdb_resale=[
            delivery("a", "R1"),
            delivery("b", "R2"),
            delivery("c", "R2"),
            delivery("d", "R7"),
        ],
    )


def read_parquet_as_text(directory: Path | str) -> str:
    files = (
        path for path in sorted(Path(directory).rglob("*.parquet")) if path.is_file()
    )
    return str([pq.ParquetFile(path).read().to_pylist() for path in files])


def test_erasure_purges_pii_from_files_and_is_idempotent(
    spark, people, store, tmp_path, monkeypatch
):
    original_source = read_parquet_as_text(people)
    monkeypatch.setattr(
        lineage, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    assert rows(departed_agent_erasure(spark, people, store.root)) == EXPECTED_RECEIPT
    assert rows(
        store.read(MART),
        "transaction_id",
        "agent_registration_number",
        "agent_mobile_number",
    ) == [
        ("a", "R1", "80000001"),
        ("b", "R2", None),
        ("c", "R2", None),
        ("d", "R7", None),
    ]
    remaining_data = read_parquet_as_text(tmp_path)
    assert (
        "Renumbered" in remaining_data
        and "Leaver" not in remaining_data
        and "80000002" not in remaining_data
    )
    assert (
        read_parquet_as_text(people) == original_source
        and files_to_purge(store.snapshot()) == []
    )

    version = store.snapshot().version
    assert rows(departed_agent_erasure(spark, people, store.root)) == EXPECTED_RECEIPT
    assert store.snapshot().version == version


def test_interrupted_erasure_resumes_and_lists_old_files_without_deleting(
    spark, people, store, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "append", interrupt)
        departed_agent_erasure(spark, people, store.root)
    previous_files = set(tmp_path.rglob("*.parquet"))
    previous_agent_dirs = store.snapshot().folders("agents")

    assert rows(departed_agent_erasure(spark, people, store.root)) == EXPECTED_RECEIPT
    assert previous_files <= set(tmp_path.rglob("*.parquet"))
    assert set(previous_agent_dirs) <= set(files_to_purge(store.snapshot()))


def test_increasing_current_snapshots_adds_grace_period(spark, people):
    assert rows(departed_agent_erasure(spark, people, current_snapshots=2)) == [
        ("agents", None, 1, 1)
    ]


def test_mart_matches_rebuild_from_remaining_rows(spark, register, store, source):
    departed_agent_erasure(spark, register, store.root)
    tables = {
        table: pq.read_table(f"{register}/{table}.parquet").to_pylist()
        for table in SCHEMAS
    }
    latest_date = max(row["snapshot_date"] for row in tables["directory_entries"])
    current_entries = [
        row
        for row in tables["directory_entries"]
        if row["snapshot_date"] == latest_date
    ]
    registration_numbers, ids = (
        {row[column] for row in current_entries} - {None}
        for column in ("registrationnumber", "id")
    )
    for table, column in RAW_REGISTRATION_COLUMNS.items():
        tables[table] = [
            row
            for row in tables[table]
            if row[column] in registration_numbers or row["id"] in ids
        ]

    filtered_source = source(**tables)
    for table in RAW_REGISTRATION_COLUMNS:
        assert rows(store.read(table)) == rows(
            pq.read_table(f"{filtered_source}/{table}.parquet")
        )
    assert_matches_definition(store.read(MART), filtered_source, MART)
