"""Jobs that load team and user leaderboards and replay quarantined game log lines.

A store is a directory containing the `teams`, `users` and `quarantine` tables. All three are updated
only through labelled, idempotent increments, so a repeated or interrupted step never double-counts.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    regexp_replace,
    unix_millis,
    when,
)

from tallyloom.functions.numbers import parse_integer
from tallyloom.functions.times import MINUTE, window_start
from tallyloom.jobs.common import Lines, Report
from tallyloom.operators import ingest
from tallyloom.session import run_concurrently
from tallyloom.sinks.keyed_table import KeyedTable
from tallyloom.sinks.parts import PartFolder
from tallyloom.storage import materialize

TOTAL_COLUMNS = ("event_count", "total_score", "recovered_events", "recovered_score")
DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z"

_TOTALS_SCHEMA = ", ".join(f"{name} bigint" for name in TOTAL_COLUMNS)
_QUARANTINE_SCHEMA = "line string, reason string, copies bigint"
_RECOVERED_SCHEMA = f"{_QUARANTINE_SCHEMA}, user_name string, team string, score bigint, event_time timestamp"


def whole_decimal_score(fields: Column) -> Column:
    """Parse the score as an integer, allowing an all-zero fractional part such as `7.0`."""
    return parse_integer(regexp_replace(get(fields, 2), r"(?<=\d)\.0+ *\z", ""))


def millis_or_readable_time(fields: Column) -> Column:
    """Return the epoch milliseconds if valid, falling back to the UTC datetime in the fifth field."""
    millis = ingest.millis_field(fields)
    datetime_str = get(fields, 4)
    utc_datetime_str = when(
        datetime_str.rlike(DATETIME_PATTERN), concat(datetime_str, lit("Z"))
    )
    is_valid = millis.between(0, ingest.MAX_EPOCH_MILLIS)
    return when(is_valid, millis).otherwise(
        unix_millis(utc_datetime_str.try_cast("timestamp"))
    )


class _LeaderboardStore:
    def __init__(self, spark: SparkSession, folder: str, window_seconds: int):
        team_schema = f"team string, window_start timestamp, {_TOTALS_SCHEMA}"
        user_schema = f"user_name string, {_TOTALS_SCHEMA}"
        self.window_seconds = window_seconds
        self.teams = KeyedTable(
            spark, f"{folder}/teams", ["team", "window_start"], team_schema
        )
        self.users = KeyedTable(spark, f"{folder}/users", ["user_name"], user_schema)
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", ["line"], _QUARANTINE_SCHEMA
        )

    def add_events(self, events: DataFrame, label: str, recovered: bool) -> None:
        """Add events to both leaderboards, weighting each by its `copies` count."""
        sums = [F.sum("copies"), F.sum(col("copies") * col("score"))]
        sums += [total * int(recovered) for total in sums]
        aggregations = [total.alias(name) for total, name in zip(sums, TOTAL_COLUMNS)]
        windowed = events.withColumn(
            "window_start", window_start("event_time", self.window_seconds)
        )
        update_tasks = (
            partial(
                table.increase, windowed.groupBy(*table.keys).agg(*aggregations), label
            )
            for table in (self.teams, self.users)
        )
        run_concurrently(events.sparkSession, *update_tasks)

    def report(self, **figures: int) -> Report:
        quarantined_df = self.quarantine.read().filter("copies > 0")
        outputs = {
            "teams": self.teams.read(),
            "users": self.users.read(),
            "quarantine": quarantined_df,
        }
        return Report(
            outputs, figures | {"still_rejected": _count_lines(quarantined_df)}
        )


def _count_lines(lines: DataFrame) -> int:
    return lines.agg(F.sum("copies")).first()[0] or 0


def load_boards(
    spark: SparkSession,
    lines: Lines,
    store: str,
    label: str,
    window_seconds: int = 5 * MINUTE,
) -> Report:
    """Add valid game lines to both leaderboards and quarantine invalid ones, once per `label`."""
    tables = _LeaderboardStore(spark, store, window_seconds)
    rejected_line = when(ingest.is_rejected(), col("line"))
    parsed_df = ingest.parse_game_lines(lines.select("line"))
    parsed_df = materialize(
        parsed_df.withColumns({"line": rejected_line, "copies": lit(1)}), "parsed"
    )
    tables.add_events(ingest.accepted(parsed_df), f"load-{label}", recovered=False)
    reject_counts = (
        ingest.rejected(parsed_df, ["line"]).groupBy("line", "reason").count()
    )
    tables.quarantine.increase(
        reject_counts.withColumnRenamed("count", "copies"), f"load-{label}"
    )
    return tables.report()


def replay_rejected(
    spark: SparkSession, store: str, window_seconds: int = 5 * MINUTE
) -> Report:
    """Reparse quarantined lines with lenient rules, and move recovered ones to the leaderboards.

    Scores such as `7.0` are accepted, and an invalid epoch timestamp falls back to the datetime field.
    Recovered rows are persisted first, so the next run can resume an interrupted replay.
    """
    tables = _LeaderboardStore(spark, store, window_seconds)
    replay_log = PartFolder(spark, f"{store}/replays", _RECOVERED_SCHEMA)
    label = f"replay-{sum(map(tables.quarantine.has_applied, replay_log.names()))}"
    quarantined_df = tables.quarantine.read().filter("copies > 0")
    parsed_df = ingest.parse_game_lines(
        quarantined_df, whole_decimal_score, millis_or_readable_time
    )
    replay_log.write_once(ingest.accepted(parsed_df), label)
    recovered_df = replay_log.read([label])
    tables.add_events(recovered_df, label, recovered=True)
    tables.quarantine.increase(recovered_df.withColumn("copies", -col("copies")), label)
    return tables.report(recovered_lines=_count_lines(recovered_df))
