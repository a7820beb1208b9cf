"""Tests for the command-line interface."""

from datetime import date, datetime
from pathlib import Path

from brokerlake.cli import build_parser, main
from brokerlake.feeds import FEEDS
from brokerlake.jobs import JOBS
from brokerlake.sources.tables import read_table
from tests.support import assert_matches_definition


def test_options_match_job_parameters():
    parse = build_parser().parse_args
    args = parse(
        [
            "load_contact_numbers",
            "in",
            "--numbers",
            "1",
            "2",
            "--clock",
            "2025-06-01 08:00",
        ]
    )
    assert (args.numbers, args.clock, args.profile_type) == (
        [1, 2],
        datetime(2025, 6, 1, 8),
        2,
    )
    assert parse(
        ["load_agent_directory", "in", "--snapshot", "2025-01-01"]
    ).snapshot == date(2025, 1, 1)
    assert parse(["build_warehouse", "in", "--strict"]).strict
    assert parse(["compare_builds", "old", "--new-build", "new"]).new_build == "new"


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(job.__name__ in help_text for job in JOBS)


def test_docs_describe_every_job():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    for job in JOBS:
        assert (
            f"`{job.__name__}`" in docs
            and job.__doc__.splitlines()[0].replace("``", "`") in docs
        )


def test_job_writes_result_to_output_path(spark, odd, tmp_path):
    main(["latest_contacts", odd, "--output", str(tmp_path / "result")])
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "result")), odd, "latest_contacts"
    )


def test_follow_command_streams_inbox_files(spark, odd, store):
    for feed in FEEDS:
        read_table(spark, odd, feed).write.parquet(
            f"{store.root}/_inbox/{feed}.parquet"
        )
    main(["follow", "region_volume", store.root, "--source", odd])
    assert_matches_definition(store.read("region_volume"), odd, "stream_region_volume")
