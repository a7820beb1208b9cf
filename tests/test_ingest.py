"""Tests for ingestion jobs: pagination, restarts and reruns. Names and phone numbers are synthetic."""

import json
from datetime import date, datetime

import pytest

from brokerlake.feeds import ACCESSED_AT_COL
from brokerlake.ingest.contacts import load_contact_numbers
from brokerlake.ingest.directory import load_agent_directory
from brokerlake.ingest.progress import running_eta
from brokerlake.sources.tables import read_table
from tests.support import make_directory_entry, rows

MONDAY = datetime(2025, 5, 5)
TUESDAY = datetime(2025, 5, 6)


def test_directory_load_overwrites_agents(spark, source, store):
    source_dir = source(
        directory_entries=[
            make_directory_entry("left", "Ada", date(2025, 1, 1)),
            make_directory_entry("taken", "MARK"),
            make_directory_entry("accented", "Mário"),
            make_directory_entry("agency", "Oak Homes", profiletype=1),
        ]
    )
    january_df = load_agent_directory(
        spark, source_dir, store.root, MONDAY, date(2025, 1, 1)
    )
    assert rows(january_df, "registrationnumber") == [("left",)]
    latest_df = load_agent_directory(
        spark, source_dir, store.root, TUESDAY, name_filter="a"
    )
    assert rows(latest_df, "registrationnumber", ACCESSED_AT_COL) == [
        ("taken", str(TUESDAY))
    ]


def test_contacts_at_range_boundaries_are_appended_once_per_load(spark, source, store):
    numbers = {"Zed": "80000010", "Abe": "80000010", "End": "80000020"}
    numbers |= {"Outside": "80000021", "Too long": "800000150"}
    source_dir = source(
        directory_entries=[
            make_directory_entry(name, name, contactnumber=n)
            for name, n in numbers.items()
        ]
    )
    for load_time in (MONDAY, MONDAY, TUESDAY):
        contacts_df = load_contact_numbers(
            spark, source_dir, store.root, load_time, (80000010, 80000020)
        )
    assert rows(contacts_df, "name") == [("Abe",), ("Abe",), ("End",), ("End",)]


def test_eta_uses_mean_duration_instead_of_latest(spark, source):
    def make_log_entry(item_number, start, end):
        timestamps = {
            "started_at": MONDAY.replace(second=start),
            "finished_at": MONDAY.replace(second=end),
        }
        return {
            "run_id": 1,
            "item_number": item_number,
            "total_items": 4,
            "registration_number": "R1",
            **timestamps,
        }

    progress_df = running_eta(
        spark,
        source(
            fetch_log=[
                make_log_entry(1, 0, 1),
                make_log_entry(2, 1, 4),
                make_log_entry(2, 1, 4),
            ]
        ),
    )
    assert rows(progress_df)[-1] == (1, 2, 3.0, 2.0, 2, "2025-05-05 00:00:08")
