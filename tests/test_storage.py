"""Test sources, sinks and scratch storage."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    length,
    substring_index,
    timestamp_seconds,
    unix_seconds,
)

from tallyloom import storage
from tallyloom.session import create_local_df, settings
from tallyloom.sinks import keyed_table
from tallyloom.sinks.files import write_records
from tallyloom.sinks.keyed_table import KeyedTable
from tallyloom.sinks.parts import Part, PartFolder, PartTable
from tallyloom.sources import files, replay, topics
from tallyloom.streaming.runner import StreamingJob
from tests.support import timestamp_at, add_text_file, rows

KEY_TOTAL_SCHEMA = "key string, total bigint"


def test_line_numbers_continue_across_file_splits(spark, path):
    contents = [[f"line {n}" * (n % 3) for n in range(size)] for size in (700, 1, 40)]
    file_names = [add_text_file(path("in"), lines).name for lines in contents]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert files.read_lines(spark, path("in")).rdd.getNumPartitions() > 5
        numbered_df = files.read_numbered_lines(spark, path("in"))
    actual = rows(numbered_df, substring_index("file", "/", -1), "line_no", "line")
    assert actual == Counter(
        (name, *line)
        for name, lines in zip(file_names, contents)
        for line in enumerate(lines, 1)
    )


def test_long_csv_file_is_restored_in_chunks_with_header(spark):
    lines = [
        (-7, 1, "b,a"),
        *((-7, n, f"{n},x") for n in (2, 3, 5, 6, 7, 20)),
        (8, 4, "no header"),
    ]
    archive_df = create_local_df(
        spark, lines, "file_id bigint, line_no int, line string"
    )
    folder = replay.restore_csv_files(archive_df, lines_per_piece=3)
    restored_df = replay.with_archive_positions(
        files.read_csv_by_header(spark, folder, ["b"])
    )
    expected = [(-7, n, str(n)) for n in (2, 3, 5, 6, 7, 20)] + [(8, 4, None)]
    assert rows(restored_df) == Counter(expected)


def test_replay_emits_micro_batches_in_order(spark, path):
    shuffled_df = spark.range(500).select(
        timestamp_seconds(col("id") * 7 % 500).alias("step")
    )
    batches = []

    def collect_batch(batch_df, _):
        batches.append(sorted(rows(batch_df, unix_seconds("step"))))

    def job(spark, folder, options):
        max_files = options.files_per_batch
        stream_df = files.stream_files(
            spark, folder, "parquet", shuffled_df.schema, max_files
        )
        StreamingJob(spark, path("checkpoint"), options.until).add(
            "steps", stream_df, collect_batch
        ).run()

    with settings(spark, {replay.MIN_RANGES_SETTING: "11"}):
        replay_source = replay.restore_in_order(shuffled_df, "step")
    replay_source.through(job, replay_source.folder)
    assert len(batches) == 11
    assert sum(batches, []) == [(step,) for step in range(500)]


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, path):
    values = ["a\nb", "\r", "c\r\n", r"\N", r"\\N", None, "", " ", '"', 'x,"y"\\', "#"]
    df = create_local_df(
        spark, [(value, value) for value in values], "first string, last string"
    )
    write_records(df.coalesce(1), path("out"), "csv")
    assert rows(files.read_records(spark, path("out"), df.schema, "csv")) == rows(df)


def test_externally_written_table_is_not_overwritten(spark, path):
    spark.range(4).selectExpr("id", "id % 2 AS day").write.partitionBy("day").parquet(
        path("table")
    )
    for folder in ("table", "table/day=0"):
        with pytest.raises(FileExistsError):
            write_records(spark.range(1), path(folder))
    assert spark.read.parquet(path("table")).count() == 4


def test_csv_columns_are_resolved_per_header_without_copying_input(
    spark, path, monkeypatch
):
    monkeypatch.setattr(files, "read_numbered_lines", None)
    add_text_file(path("in"), ["a,b", *(f"{n},x" for n in range(400)), "a,b", ""])
    add_text_file(path("in"), [" b,c", "y,1"])
    add_text_file(path("in"), ["", "a,b"])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        actual = rows(files.read_csv_columns(spark, path("in"), ["a", "b"]))
    expected = [
        *((str(n), "x") for n in range(400)),
        ("a", "b"),
        (None, "y"),
        (None, None),
    ]
    assert actual == Counter(expected)


def test_reads_multiline_quoted_csv_fields(spark, path):
    lf_file = add_text_file(path("in"), ["a,b", '1,"x', "", "a,b", '""y"" \\"', "2,"])
    crlf_file = add_text_file(path("in"), ["c,b,a\r", '0,"p\r', 'q\rr", 3\r'])
    actual_df = files.read_csv_columns(
        spark, [str(lf_file), str(crlf_file)], ["a", "b"], multi_line=True
    )
    assert set(rows(actual_df)) == {
        ("1", 'x\n\na,b\n"y" \\'),
        ("2", ""),
        (" 3", "p\nq\nr"),
    }


def test_part_folder_writes_are_atomic_and_idempotent(spark, path):
    sink = PartFolder(spark, path("out"), KEY_TOTAL_SCHEMA, "json")
    failing_df = spark.range(1).selectExpr(
        "raise_error('disk full') AS key", "id AS total"
    )
    with pytest.raises(Exception, match="disk full"):
        sink.write(failing_df, Part("job", 0))
    assert sink.names() == []
    for total in (1, 2):
        sink.write(
            create_local_df(spark, [("a", total)], KEY_TOTAL_SCHEMA), Part("job", 0)
        )
    assert list(rows(sink.read())) == [("a", 1)]


def test_part_table_writes_are_idempotent_and_enforce_schema(spark):
    table = PartTable(spark, "declared_pairs", KEY_TOTAL_SCHEMA)
    extra_column_df = create_local_df(
        spark, [(1, "a", "extra")], "total int, key string, other string"
    )
    for batch_id in (0, 0, 1):
        table.write(extra_column_df, Part("job", batch_id))
    assert rows(PartTable(spark, "declared_pairs", KEY_TOTAL_SCHEMA).read()) == Counter(
        {("a", 1): 2}
    )
    with pytest.raises(ValueError, match="lack the declared columns"):
        table.write(extra_column_df.drop("total"), Part("job", 2))


def test_keyed_table_applies_changes_exactly_once_across_snapshots(
    spark, path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "VERSIONS_PER_SNAPSHOT", 3)
    table = KeyedTable(spark, path("table"), ["key"], KEY_TOTAL_SCHEMA)
    expected = Counter()
    changes = [{"a": 1, "b": 2}, {"a": 10}, {"a": 5, "c": 3}, {"c": -3}, {"b": 1}]
    for batch_id, change in enumerate(changes):
        table.add(
            create_local_df(spark, list(change.items()), KEY_TOTAL_SCHEMA),
            Part("job", batch_id),
        )
        table.write(
            create_local_df(spark, [("a", -99)], KEY_TOTAL_SCHEMA), Part("job", 0)
        )
        expected.update(change)
        assert rows(table.read()) == Counter(expected.items())


def test_keyed_table_interleaves_increments_and_upserts_without_reading(
    spark, path, monkeypatch
):
    table = KeyedTable(spark, path("table"), ["key"], KEY_TOTAL_SCHEMA)
    operations = [table.increase, table.increase, table.upsert, table.increase]
    with monkeypatch.context() as patch:
        patch.setattr(PartFolder, "read", None)
        for index, (operation, keys) in enumerate(
            zip(operations, ["ab", "ab", "a", "abc"])
        ):
            operation(
                create_local_df(
                    spark, [(key, 10**index) for key in keys], KEY_TOTAL_SCHEMA
                ),
                str(index),
            )
    assert set(rows(table.read())) == {("a", 1_100), ("b", 1_011), ("c", 1_000)}


def test_folder_topic_publishes_idempotently_with_unique_ids(spark, path):
    topic = topics.open_topic(spark, path("log") + "#scores")
    messages_df = create_local_df(
        spark, [("é",), ("",), ("é",)], "message string"
    ).repartition(2)
    for part in (
        Part("job", 0),
        Part("job", 0),
        Part("job", 0, True),
        Part("job", 0, True),
    ):
        topic.publish(messages_df, part)
    expected = Counter({("scores", "é".encode()): 4, ("scores", b""): 2})
    assert rows(topic.read(), "topic", "payload") == expected
    assert len(rows(topic.read(), "message_id")) == 6
    assert topics.open_topic(spark, path("log") + "#other").read().count() == 0


def test_kafka_records_are_converted_to_message_schema(spark):
    topic = topics.open_topic(spark, "kafka://broker.example:9092/game")
    assert topic.name == "game"
    assert topic.options == {"kafka.bootstrap.servers": "broker.example:9092"}
    kafka_df = create_local_df(
        spark,
        [
            ("game", partition, offset, timestamp_at(0), b"x")
            for partition in (0, 1)
            for offset in (0, 1)
        ],
        "topic string, partition int, offset bigint, timestamp timestamp, value binary",
    )
    messages_df = topic.as_messages(kafka_df)
    assert (
        messages_df.dtypes == create_local_df(spark, [], topics.MESSAGE_SCHEMA).dtypes
    )
    assert len(rows(messages_df, "message_id")) == 4


def test_open_input_prefers_subscription_over_topic_and_requires_one(spark, path):
    topics.subscribe(spark, path("subscription"), path("first"))
    topics.subscribe(spark, path("subscription"), path("first"))
    topic, checkpoint = topics.open_input(spark, path("second"), path("subscription"))
    assert topic.folder == path("first") and checkpoint.startswith(path("subscription"))
    with pytest.raises(ValueError, match="another topic"):
        topics.subscribe(spark, path("subscription"), path("second"))
    with pytest.raises(ValueError, match="required"):
        topics.open_input(spark, None, None)


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    folder = Path(storage.create_scratch_folder(spark, "test").removeprefix("file:"))
    assert folder.is_dir() and folder.parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_short_lived_scratch_removes_only_folders_created_in_its_scope(spark):
    before = storage.create_scratch_folder(spark, "test")
    with storage.short_lived_scratch(spark):
        inside = storage.create_scratch_folder(spark, "test")
    after = storage.create_scratch_folder(spark, "test")
    assert [storage.exists(spark, f) for f in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_large_lookup_table_uses_shuffle_join_with_skew_handling(spark, monkeypatch):
    monkeypatch.setattr(storage, "MAX_BROADCAST_BYTES", 1_000)
    facts_df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 9 < 8, -1, id) AS key"
    )
    key_counts_df = storage.materialize_lookup_table(
        facts_df.groupBy("key").count(), "sizes"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = facts_df.join(key_counts_df, "key")
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_json_round_trip_preserves_very_long_string(spark, path):
    write_records(spark.sql("SELECT repeat('ab', 11000000) AS names"), path("out"))
    restored_df = files.read_records(spark, path("out"), "names string")
    assert list(rows(restored_df, length("names"))) == [(22_000_000,)]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "test"
        )
