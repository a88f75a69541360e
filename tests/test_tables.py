"""Test training tables and the request log against a sequential Python reference implementation."""

import json
import random
from collections import Counter

import pytest

from tallyloom.jobs import tables as jobs
from tallyloom.jobs.retraining import TABLE_REQUEST_SCHEMA
from tallyloom.session import create_local_df
from tallyloom.tables.store import TrainingTables, UnknownTableError
from tests.support import timestamp_at, rows, read_output_lines


@pytest.fixture
def database(request):
    return request.node.originalname


def make_random_request_log(count):
    rng = random.Random(9)
    for request_id in range(count):
        method = rng.choices(["POST", "PUT", "GET", "DELETE"], [3, 12, 2, 1])[0]
        body = [{"a": request_id, "b": index} for index in range(rng.randrange(4))]
        if method == "POST":
            body = {"columns": rng.sample("abc", 2)}
        yield request_id, timestamp_at(request_id // 3), method, rng.choice(
            "xxy"
        ), json.dumps(body)


def replay(request_log):
    tables, outcomes = {}, Counter()
    for request_id, _, method, name, body in request_log:
        if method == "POST":
            outcome = "exists" if name in tables else "created"
            tables.setdefault(name, (json.loads(body)["columns"], []))
        elif name not in tables:
            outcome = "unknown_table"
        elif method == "DELETE":
            outcome = "dropped"
            del tables[name]
        else:
            outcome = "appended" if method == "PUT" else "read"
            columns, records = tables[name]
            for record in json.loads(body) if method == "PUT" else []:
                records.append((len(records) + 1, *map(record.get, columns)))
        outcomes[
            request_id, outcome, len(tables[name][1]) if name in tables else None
        ] += 1
    return tables, outcomes


def assert_replayed(spark, database, report, request_log):
    expected_tables, expected_outcomes = replay(request_log)
    assert (
        rows(report["outcomes"], "request_id", "outcome", "row_count")
        == expected_outcomes
    )
    tables = TrainingTables(spark, database)
    assert tables.names() == sorted(expected_tables)
    for name, (columns, records) in expected_tables.items():
        assert tables.columns(name) == columns
        assert rows(tables.read_with_ids(name), "id", *columns) == Counter(records)


def test_growing_request_log_is_applied_exactly_once_despite_crash(
    spark, database, monkeypatch
):
    request_log = list(make_random_request_log(150))

    def apply_requests(count):
        requests_df = create_local_df(spark, request_log[:count], TABLE_REQUEST_SCHEMA)
        return jobs.apply_table_requests(spark, requests_df, database)

    assert_replayed(spark, database, apply_requests(70), request_log[:70])
    original_insert = TrainingTables.insert

    def insert_and_crash(*args):
        original_insert(*args)
        raise RuntimeError("lost after the insert")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="lost"):
        patch.setattr(TrainingTables, "insert", insert_and_crash)
        apply_requests(78)
    assert_replayed(spark, database, apply_requests(84), request_log[:84])
    apply_requests(150)
    assert_replayed(spark, database, apply_requests(150), request_log)


def test_create_append_export_and_drop(spark, database, path, tmp_path):
    tables = TrainingTables(spark, database, path("database"))
    assert jobs.create_table(spark, database, "ward", ["b", "a"]).figures == {
        "created": True
    }
    (tmp_path / "in.json").write_text(
        '[{"a": 1, "other": 5},\n {"b": 2.5, "a": null, "id": 9}]'
    )
    for _ in range(2):
        report = jobs.append_to_table(spark, database, "ward", [path("in.json")])
    assert jobs.create_table(spark, database, "ward", ["c"]).figures == {
        "created": False
    }
    assert report.figures == {"row_count": 4}
    assert tables.read("ward").columns == ["b", "a"]
    assert sorted(rows(tables.read_with_ids("ward"), "id")) == [(1,), (2,), (3,), (4,)]

    jobs.export_table(spark, database, "ward", path("export"))
    assert (
        read_output_lines(path("export"))
        == ['{"b":null,"a":1.0}', '{"b":2.5,"a":null}'] * 2
    )

    jobs.drop_table(spark, database, "ward")
    assert not (tmp_path / "database" / "ward").exists()
    for operation in (tables.read, tables.drop):
        with pytest.raises(UnknownTableError):
            operation("ward")


@pytest.mark.parametrize(
    "name, columns",
    [
        ("x;y", ["a"]),
        ("T", ["a"]),
        ("t", []),
        ("t", ["id"]),
        ("t", ["a", "a"]),
        ("t", ["a`"]),
    ],
)
def test_rejects_invalid_table_names_and_columns(spark, database, name, columns):
    with pytest.raises(ValueError):
        TrainingTables(spark, database).create(name, columns)
