"""Test batch operators against brute force on small inputs with hot keys, ties and duplicates."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tallyloom.operators import ingest, standings
from tallyloom.operators.components import find_team_components
from tallyloom.operators.custom import reduce_by_key, flat_map
from tallyloom.operators.fans import paginate_rosters, merge_roster_pages
from tallyloom.operators.ordered import prepare_ordered_rows
from tallyloom.operators.scores import sum_scores
from tallyloom.operators.split import assign_splits
from tallyloom.session import create_local_df, settings
from tallyloom.sources.files import read_lines
from tests.odd_rows import ACTIVITY_LINES, reading
from tests.support import (
    timestamp_at,
    add_text_file,
    events,
    fuzz_strings,
    rows,
    strict_loads,
)


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(3)
    keys = rng.choices(
        ["hot", None, "", "😀", *"abcdefgh"], [40, 15, 15, *[1] * 9], k=1_500
    )
    return [
        (key, step, rng.choice([None, None, -2, 5, 9])) for step, key in enumerate(keys)
    ]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_running_aggregates_match_reference_loop(spark, skewed, descending, inclusive):
    value_col = col("value")
    df = create_local_df(spark, skewed, "key string, step int, value int")
    result_df = (
        prepare_ordered_rows(df, ["key"], ["step"], descending)
        .running_sum({"total": value_col}, inclusive)
        .last_value({"last": value_col}, inclusive)
        .frame()
    )
    expected, seen = Counter(), defaultdict(list)
    for key, step, value in reversed(skewed) if descending else skewed:
        non_null = [v for v in seen[key] + [value] * inclusive if v is not None]
        last = non_null[-1] if non_null else None
        expected[key, step, value, sum(non_null), last] += 1
        seen[key].append(value)
    assert rows(result_df) == expected


def test_hot_key_is_split_into_small_window_partitions(spark, skewed):
    df = create_local_df(spark, skewed, "key string, step int, value int")
    chunk_sizes = rows(
        prepare_ordered_rows(df, ["key"], ["step"]).rows, "key", "_chunk"
    )
    assert max(chunk_sizes.values()) < len(skewed) / 10


def test_chunking_does_not_inline_long_keys_or_full_sort_values_in_plan(spark):
    records = [
        ("k" * 20_000, f"{step:04}".ljust(20_000, "x"), step) for step in range(300)
    ]
    df = create_local_df(spark, records, "key string, text string, step int")
    ordered = prepare_ordered_rows(df, ["key"], ["text"])
    assert max(rows(ordered.rows, "_chunk").values()) < len(records) / 10
    plan = ordered.rows._jdf.queryExecution().analyzed().toString()
    assert "x" * 200 in plan and "x" * 300 not in plan and "k" * 20 not in plan
    numbered_df = ordered.running_sum({"before": lit(1)}, inclusive=False).frame()
    assert rows(numbered_df, "step", "before") == {
        (step, step): 1 for step in range(300)
    }


def test_ordering_handles_empty_input(spark):
    empty_df = create_local_df(spark, [], "step int")
    assert (
        prepare_ordered_rows(empty_df, [], ["step"])
        .running_sum({"n": lit(1)})
        .frame()
        .count()
        == 0
    )


def test_game_lines_get_first_matching_status(spark):
    cases = {
        '"lee, jo",,-3,1000,x': ("ok", "lee, jo", "", -3),
        "ann,red,x": ("short", None, None, None),
        "ann,red,7.0,soon": ("bad_score", None, None, None),
        "ann,red,7,": ("bad_time", None, None, None),
        None: ("undecodable", None, None, None),
    }
    parsed_df = ingest.parse_game_lines(
        create_local_df(spark, [(line,) for line in cases], "line string")
    )
    assert rows(parsed_df, "status", "user_name", "team", "score") == Counter(
        cases.values()
    )


def test_sensor_lines_get_first_matching_status(spark):
    cases = {
        reading(Device=None): "ok",
        reading(gt="null"): "unlabelled",
        reading(gt=None): "bad_value",
        reading(gt="null", Creation_Time=1.0): "bad_value",
        '{"User": 1}': "missing_key",
        reading() + "}": "bad_json",
    }
    lines_df = create_local_df(spark, [(line,) for line in cases], "line string")
    assert rows(ingest.parse_activity_lines(lines_df), "line", "status") == Counter(
        cases.items()
    )


def test_fuzzed_sensor_line_statuses_match_python_reference(spark):
    def get_expected_status(line):
        document = strict_loads(line)
        if not isinstance(document, dict):
            return "bad_json"
        if not {"Device", "User", "Model", "gt", "Creation_Time"} <= set(document):
            return "missing_key"
        nanos = str(document["Creation_Time"])
        if not (
            all(isinstance(document[key], str) for key in ("User", "gt"))
            and all(
                isinstance(document[key], str | None) for key in ("Device", "Model")
            )
            and re.fullmatch(" *[+-]?[0-9]+ *", nanos)
            and 0 <= int(nanos) < 2**63
        ):
            return "bad_value"
        return "unlabelled" if document["gt"] == "null" else "ok"

    # Synthetic readings, each intentionally corrupted at one position.
    texts = list(fuzz_strings(ACTIVITY_LINES, 12_000))
    parsed_df = ingest.parse_activity_lines(
        create_local_df(spark, [(t,) for t in texts], "line string")
    )
    assert rows(parsed_df, "line", "status") == Counter(
        (text, get_expected_status(text)) for text in texts
    )


def test_filters_on_parsed_columns_do_not_reparse_input(spark, path):
    lines_df = read_lines(spark, str(add_text_file(path("in"), ["x"])))
    game_df = sum_scores(
        ingest.accepted(ingest.parse_game_lines(lines_df)), "team", "event_time"
    )
    sensor_df = ingest.accepted(ingest.parse_activity_lines(lines_df)).filter(
        "x > 0 AND activity > ''"
    )
    for df, parser, num_calls in (
        (game_df, "regexp_extract_all", 1),
        (sensor_df, "from_json", 2),
    ):
        assert (
            df._jdf.queryExecution().optimizedPlan().toString().count(parser)
            == num_calls
        )


def test_top_players_include_all_ties(spark):
    scores = [9, 5, 5, 5, 5, 4]
    records = [
        (i, f"p{i}", "red", score, timestamp_at(0), timestamp_at(0))
        for i, score in enumerate(scores)
    ]
    top_players_df = standings.get_top_players(events(spark, records), places=3)
    assert rows(top_players_df, "place", "total_score") == Counter(
        {(1, 9): 1, (2, 5): 4}
    )


def test_team_connected_components_match_brute_force(spark):
    rng = random.Random(4)
    chain = rng.sample(range(150), 150)
    edges = [
        (f"c{i}", f"t{chain[i + offset]}") for i in range(149) for offset in (0, 1)
    ]
    edges += [(f"u{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(170)]
    edges += [("hub", f"h{i}") for i in range(100)] + [("t1", "lonely")]
    components = []
    for user, team in edges:
        connected = [
            nodes for nodes in components if {("user", user), ("team", team)} & nodes
        ]
        components = [nodes for nodes in components if nodes not in connected]
        components.append({("user", user), ("team", team)}.union(*connected))
    expected = Counter()
    for nodes in components:
        teams = [name for node_type, name in nodes if node_type == "team"]
        expected.update(
            (team, min(teams), len(teams), len(nodes) - len(teams)) for team in teams
        )
    invalid_edges = [("", "t1"), ("", "h1"), (None, "x"), ("hub", "")]
    edges_df = create_local_df(
        spark, edges * 2 + invalid_edges, "user_name string, team string"
    )
    for batch_size in ("4", "10000"):
        with settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            assert rows(find_team_components(edges_df)) == expected


def test_roster_pages_respect_page_size_and_merge_in_order(spark):
    names = ["", "zed", "Émile", "😀", "\uffff", "a, b"] + ["ann"] * 40
    fans_df = create_local_df(
        spark, [("club", name) for name in names], "club string, name string"
    )
    pages_df = paginate_rosters(fans_df, names_per_page=7)
    assert rows(pages_df, "fan_count") == Counter({(7,): 6, (4,): 1})
    assert list(rows(merge_roster_pages(pages_df))) == [
        ("club", 46, ", ".join(sorted(names)))
    ]


@pytest.mark.parametrize("ratio", [(), (0, 0), (3, -1)])
def test_assign_splits_rejects_invalid_ratio(spark, ratio):
    with pytest.raises(ValueError, match="ratio"):
        assign_splits(create_local_df(spark, [], "line string"), ratio)


def test_reduce_by_key_bounds_reducer_input_for_hot_keys(spark):
    def bounded_sum(values):
        if len(values) > 51:
            raise ValueError("too many values at once")
        return sum(values.to_pylist())

    pairs = [("hot", 2**40 + i) for i in range(1_000)] + [
        (None, 1),
        (None, 2),
        ("cold", 5),
    ]
    df = create_local_df(spark, pairs, "key string, value bigint").repartition(3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        reduced = rows(reduce_by_key(df, "key", "value", bounded_sum))
    assert set(reduced) == {("hot", 1_000 * 2**40 + 499_500), (None, 3), ("cold", 5)}


def test_flat_map_runs_setup_once_per_task(spark):
    def count_batches(batch, batch_sizes, repeats):
        batch_sizes.append(len(batch))
        return batch.loc[batch.index.repeat(repeats)].assign(batch_no=len(batch_sizes))

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        single_partition_df = spark.range(30, numPartitions=1)
        mapped_df = flat_map(
            single_partition_df, count_batches, "id long, batch_no int", list, [2]
        )
        assert rows(mapped_df, "batch_no") == Counter({(1,): 20, (2,): 20, (3,): 20})
