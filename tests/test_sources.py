"""Tests for table storage, transactional writes, lookups and page parsing."""

import json
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType
from brokerlake.operators.lineage import shared_folder
from brokerlake.session import build_session, session_settings
from brokerlake.sources.lookups import import_lookups
from brokerlake.sources.pages import (
    land_pages,
    explode_page_records,
    parse_pages,
    read_landed_pages,
)
from brokerlake.sources.store import MissingTableError
from brokerlake.sources.tables import MissingColumnError, read_table, require_tables
from tests.odd_register import EDGE_CASE_BODIES
from tests.support import assert_same_rows, make_page, rows

DISTRICTS_HEADER = "property_district_number,region,central_region_category\n"
TOWNS_CSV = 'property_town,region,central_region_category\n" A/B, ""C"" ",North ,\n'


def test_writes_become_visible_atomically_on_commit(spark, store):
    with store.transaction() as transaction:
        transaction.append_all({"one": spark.range(1), "two": spark.range(2)})
        assert transaction.read("two").count() == 2
        with pytest.raises(MissingTableError):
            store.read("one")
    assert (store.read("one").count(), store.read("two").count()) == (1, 2)


def test_interrupted_transaction_rolls_back(spark, store):
    store.replace("table", spark.range(2))
    with pytest.raises(KeyboardInterrupt), store.transaction() as transaction:
        transaction.replace("table", spark.range(5))
        transaction.progress["job"] = 1
        raise KeyboardInterrupt
    assert (store.read("table").count(), store.snapshot().progress) == (2, {})


def test_replacing_table_from_itself_preserves_snapshot_isolation(spark, store):
    original_df = store.replace("table", spark.range(4))
    assert store.replace("table", original_df.filter("id > 2")).count() == 1
    assert original_df.count() == 4


def test_store_is_readable_without_older_commit_files(spark, store, tmp_path):
    for row_count in (1, 2, 3):
        store.replace("table", spark.range(row_count))
    min((tmp_path / "store" / "_commits").glob("*.json")).unlink()
    assert (store.read("table").count(), store.snapshot().version) == (3, 3)


def test_build_session_applies_overrides_and_missing_defaults_to_active_session(spark):
    skew_join_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    timezone_key = "spark.sql.session.timeZone"
    with session_settings(
        spark,
        {
            skew_join_key: "true",
            timezone_key: "Asia/Tokyo",
            "spark.sql.shuffle.partitions": "8",
        },
    ):
        spark.conf.unset(skew_join_key)
        conf = build_session(
            {"spark.sql.shuffle.partitions": "5", "spark.master": "too late"}
        ).conf
        assert (
            conf.get("spark.sql.shuffle.partitions"),
            conf.get(skew_join_key),
            conf.get(timezone_key),
        ) == ("5", "true", "Asia/Tokyo")


def test_concurrent_write_conflict_fails_second_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as stale_transaction:
        stale_transaction.replace("table", spark.range(5))
        store.replace("table", spark.range(1))
    assert store.read("table").count() == 1


def test_compaction_of_small_appends_preserves_hidden_columns(
    spark, store, monkeypatch
):
    monkeypatch.setattr("brokerlake.sources.store.MAX_FOLDERS", 2)
    store.replace("table", spark.range(10, 5000))
    [large_folder] = store.snapshot().folders("table")
    for id in range(2):
        with store.transaction() as transaction:
            transaction.append(
                "table",
                spark.sql(f"SELECT {id}L AS id, 'late' AS note"),
                hidden=["note"],
            )

    snapshot = store.snapshot()
    assert (
        large_folder in snapshot.folders("table")
        and len(snapshot.folders("table")) == 2
    )
    with_notes_df = snapshot.read("table", StructType().add("note", "string"))
    assert rows(with_notes_df.dropna()) == [(0, "late"), (1, "late")]
    assert snapshot.read("table").count() == 4992 and snapshot.read(
        "table"
    ).columns == ["id"]
    assert len(snapshot.unused_folders()) == 2


def test_require_tables_detects_column_missing_from_any_folder(
    spark, odd, store, tmp_path
):
    towns_df = read_table(spark, odd, "towns")
    towns_df.drop("region").write.parquet(str(tmp_path / "narrow"))
    with store.transaction() as transaction:
        transaction.adopt(
            "towns", [f"{odd}/towns.parquet", str(tmp_path / "narrow")], towns_df.schema
        )
    with pytest.raises(MissingColumnError, match="towns.region"):
        require_tables(spark, store.root, ["towns"])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


@pytest.mark.parametrize(
    "broken",
    [
        DISTRICTS_HEADER + "D1,North,Inner\n",
        DISTRICTS_HEADER + "02,North\n",
        DISTRICTS_HEADER + "02,North,Inner,extra\n",
        DISTRICTS_HEADER + "02,North,Inner\n2,South,Inner\n",
        "region,property_district_number,central_region_category\n02,North,Inner\n",
    ],
)
def test_import_lookups_preserves_values_and_rejects_invalid_csv_without_overwriting(
    spark, tmp_path, store, broken
):
    (tmp_path / "towns.csv").write_text(TOWNS_CSV)
    (tmp_path / "districts.csv").write_text(DISTRICTS_HEADER + "01,North,Inner\n")
    assert rows(import_lookups(spark, str(tmp_path), store.root)) == [
        ("districts", 1, None, "North", "Inner"),
        ("towns", None, ' A/B, "C" ', "North ", ""),
    ]
    (tmp_path / "districts.csv").write_text(broken)
    with pytest.raises((Py4JJavaError, ValueError)):
        import_lookups(spark, str(tmp_path), store.root)
    assert rows(read_table(spark, store.root, "districts")) == [(1, "North", "Inner")]


def classify_body_in_python(body: str | None) -> str:
    if body is None or not body.strip(" \t\r\n"):
        return "no_body"
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return "bad_json"
    match document:
        case {"data": None}:
            return "null_data"
        case {"data": list(records)} if all(
            isinstance(record, dict) for record in records
        ):
            return "ok"
        case {"data": _}:
            return "bad_data"
        case dict():
            return "no_data"
    return "bad_json"


def test_malformed_body_classification_matches_python_json_parser(spark, source):
    # Truncate and corrupt a synthetic response body at every position.
    valid_body = '{"note":[1,{"a":null}], "data":[{"id":"a\\"b","x":{"y":[1.5]}},{"district":9}],"z":true}'
    bodies = list(EDGE_CASE_BODIES)
    for offset in range(len(valid_body) + 1):
        bodies += [valid_body[:offset], valid_body[:offset] + valid_body[offset + 1 :]]
        bodies += [
            valid_body[:offset] + char + valid_body[offset + skip :]
            for char in '{}[],:"0\\\n'
            for skip in (0, 1)
        ]
    source_dir = source(
        feed_pages=[
            make_page(page_id, "R1", 1, body) for page_id, body in enumerate(bodies)
        ]
    )
    verdicts = dict(
        rows(
            parse_pages(read_table(spark, source_dir, "feed_pages")), "body", "verdict"
        )
    )
    assert verdicts == {body: classify_body_in_python(body) for body in bodies}


def test_json_numbers_are_preserved_verbatim(spark, source):
    values = [
        "12345678901234567890.25",
        "1e999",
        "-0.10",
        "9",
        '[1.50,{"k":2E-3,"s":"a\\":1.5,"}]',
    ]
    bodies = [
        f'{{"data":[{{"note":"x, 1.5]", "id": {value} }}]}}'
        for value in [*values, '"7.0"']
    ]
    source_dir = source(
        feed_pages=[
            make_page(page_id, "R1", 1, body) for page_id, body in enumerate(bodies)
        ]
    )
    records_df = explode_page_records(
        parse_pages(read_table(spark, source_dir, "feed_pages"))
    )
    assert rows(records_df, "page_id", "id") == list(enumerate([*values, "7.0"]))


def test_landed_pages_read_back_unchanged(spark, odd, tmp_path):
    pages_df = read_table(spark, odd, "feed_pages")
    land_pages(pages_df, str(tmp_path))
    assert (tmp_path / "landed=private_sale").is_dir()
    assert_same_rows(read_landed_pages(spark, str(tmp_path)), pages_df)
