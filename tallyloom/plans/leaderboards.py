"""Plans that run the leaderboard jobs on `game_lines` and the `game` topic."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from tallyloom.functions.times import MINUTE, time_text
from tallyloom.jobs import leaderboards as jobs
from tallyloom.jobs import live_windows, quarantine
from tallyloom.jobs.common import Report
from tallyloom.operators.panes import get_latest_panes
from tallyloom.operators.scores import user_records
from tallyloom.plans import sql
from tallyloom.plans.common import (
    archived_topic_address,
    decode_payloads,
    create_topic_replay,
    create_scratch_database,
    scratch_path,
    scratch_paths,
)
from tallyloom.session import run_concurrently, repartition_if_needed
from tallyloom.sources.replay import (
    restore_deliveries,
    restore_stamped_logs,
    restore_text_files,
)
from tallyloom.sources.tables import read_table

_LOG_EVENTS_SQL = (
    f"(SELECT * FROM {sql.parsed_games('game_lines')} WHERE status = 'ok')"
)
_TOPIC_EVENTS_SQL = (
    f"(SELECT * FROM {sql.parsed_games(sql.messages('game'))} WHERE status = 'ok')"
)
_ORDER = "arrived_at, line_id"
_WINDOW_START_TEXT_SQL = sql.format_timestamp("window_start")


def _stream_logs(
    spark: SparkSession, data_dir: str, job: Callable[..., Report]
) -> Report:
    replay = restore_stamped_logs(read_table(spark, data_dir, "game_lines"))
    paths = scratch_paths(spark, "teams", "users", "rejects", "checkpoint")
    return replay.through(job, replay.folder, *paths, stamped=True)


def _union_leaderboards(
    teams: DataFrame, users: DataFrame, user_window: Column, *extra_cols: str
) -> DataFrame:
    team_leaderboard = teams.select(
        lit("team").alias("board"),
        col("team").alias("name"),
        "window_start",
        *extra_cols,
    )
    return team_leaderboard.union(
        users.select(lit("user"), "user", user_window, *extra_cols)
    )


def job_leaderboard_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pane count and latest total for each team window and each user."""
    report = _stream_logs(spark, data_dir, jobs.leaderboard_panes)
    teams = get_latest_panes(report["teams"], "team", "window_start")
    users = get_latest_panes(report["users"], "user")
    return _union_leaderboards(teams, users, lit("global"), "panes", "total_score")


JOB_LEADERBOARD_PANES_SQL = f"""
SELECT 'team' AS board, team AS name, {_WINDOW_START_TEXT_SQL} AS window_start, count(*) AS panes,
    arg_max(total_score, pane_index) AS total_score
FROM {sql.team_panes(_LOG_EVENTS_SQL, _ORDER, 300, 600)} GROUP BY ALL
UNION ALL
SELECT 'user', user_name, 'global', count(*), arg_max(total_score, pane_index)
FROM {sql.user_panes(_LOG_EVENTS_SQL, _ORDER, 10, flush=True)} GROUP BY ALL"""


def job_leaderboard_finished_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all team panes from plain log files, where windows stay open until the input ends."""
    source = restore_text_files(read_table(spark, data_dir, "game_lines"))
    paths = scratch_paths(spark, "teams", "users", "rejects", "checkpoint")
    return jobs.leaderboard_panes(spark, source, *paths)["teams"].select(
        "team",
        concat("window_start", lit("Z")).cast("timestamp").alias("window_start"),
        "pane_index",
        "timing",
        "event_count",
        "total_score",
        when(col("timing") == "ON_TIME", col("total_score")).alias("final_score"),
    )


# Event order depends on file order, so `total_score` is excluded.
FINISHED_LOG_PANES_SQL = f"""
SELECT team, window_start, pane_index, if(pane_index = events // 10, 'ON_TIME', 'EARLY') AS timing,
    least(10 * pane_index + 10, events) AS event_count,
    if(timing = 'ON_TIME', total, NULL) AS final_score
FROM (
    SELECT team, {sql.window_start("event_time", 300)} AS window_start, count(*) AS events,
        sum(score)::BIGINT AS total, unnest(range(count(*) // 10 + 1)) AS pane_index
    FROM {_LOG_EVENTS_SQL} GROUP BY 1, 2)"""


def job_live_file_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity counts and team totals written as files arrive every ten minutes."""

    def run_window_job(board: str, table: str, job: Callable[..., Report]) -> DataFrame:
        source = restore_deliveries(read_table(spark, data_dir, table), 10 * MINUTE)
        report = job(
            spark, source, *scratch_paths(spark, "windows", "rejects", "checkpoint")
        )
        return report["windows"].select(lit(board).alias("board"), "*")

    activities, teams = run_concurrently(
        spark,
        lambda: run_window_job(
            "activity", "activity_lines", live_windows.live_activity_windows
        ),
        lambda: run_window_job("team", "game_lines", live_windows.live_team_windows),
    )
    return activities.union(teams)


JOB_LIVE_FILE_WINDOWS_SQL = f"""
WITH counted AS (
    SELECT *, {sql.window_start("arrived_at", 600)} + INTERVAL 10 MINUTE AS delivery,
        window_start + to_seconds(length) AS window_end
    FROM (
        SELECT 'activity' AS board, user_name || '_' || activity AS name, 1 AS amount, event_time,
            arrived_at, {sql.window_start("event_time", 120)} AS window_start, 120 AS length
        FROM {sql.parsed_readings("activity_lines")} WHERE status = 'ok'
        UNION ALL
        SELECT 'team', team, score, event_time, arrived_at, {sql.window_start("event_time", 30)}, 30
        FROM {_LOG_EVENTS_SQL})),
progress AS (
    SELECT board, delivery, max(event_time) FILTER (event_time <= delivery) AS reached
    FROM counted GROUP BY ALL),
closings AS (
    SELECT board, window_end, min(progress.delivery) AS written_after
    FROM counted JOIN progress USING (board) WHERE reached >= window_end GROUP BY ALL)
SELECT board, name, window_start, sum(amount)::BIGINT AS total, written_after
FROM counted JOIN closings USING (board, window_end) WHERE delivery <= written_after GROUP BY ALL"""


def rejected_lines_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both stored leaderboards after reparsing and merging the quarantined lines."""
    lines = repartition_if_needed(read_table(spark, data_dir, "game_lines"))
    store_path = scratch_path(spark, "store")
    quarantine.load_boards(spark, lines, store_path, "all")
    report = quarantine.replay_rejected(spark, store_path)
    teams = report["teams"].withColumn("window_start", time_text("window_start"))
    return _union_leaderboards(
        teams, user_records(report["users"]), lit("global"), *quarantine.TOTAL_COLUMNS
    )


_STRIP_ZERO_FRACTION_SQL = r"regexp_replace(f[3], '([0-9])\.0+ *$', '\1')"
REJECTED_LINES_REPLAY_SQL = f"""
WITH fixed AS (
    SELECT user_name, team, status != 'ok' AS recovered,
        {sql.try_cast_bigint(_STRIP_ZERO_FRACTION_SQL)} AS points,
        try_strptime(f[5], '%Y-%m-%d %H:%M:%S.%g') AS readable,
        CASE WHEN millis BETWEEN 0 AND 253402300799999 THEN make_timestamp(millis * 1000)
            WHEN year(readable) >= 1970 AND strftime(readable, '%Y-%m-%d %H:%M:%S.%g') = f[5]
            THEN readable END AS instant
    FROM {sql.parsed_games("game_lines")}
    JOIN (SELECT line_id, {sql.csv_fields("line")} AS f FROM game_lines) USING (line_id))
SELECT board, if(board = 'team', team, user_name) AS name,
    if(board = 'team', {sql.format_timestamp(sql.window_start("instant", 300))}, 'global') AS window_start,
    count(*) AS event_count, sum(points)::BIGINT AS total_score,
    count(*) FILTER (recovered) AS recovered_events,
    sum(if(recovered, points, 0))::BIGINT AS recovered_score
FROM fixed, (VALUES ('team'), ('user')) boards(board)
WHERE points IS NOT NULL AND instant IS NOT NULL GROUP BY ALL"""


def job_leaderboard_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-second team totals, and user totals emitted every 10,000 events or at end of input."""
    report = _stream_logs(spark, data_dir, jobs.leaderboard_plain)
    teams = report["teams"].withColumn("pane_index", lit(0).cast("bigint"))
    return _union_leaderboards(
        teams, report["users"], lit("global"), "pane_index", "total_score"
    )


JOB_LEADERBOARD_PLAIN_SQL = f"""
SELECT 'team' AS board, team AS name,
    {sql.format_timestamp(sql.window_start("event_time", 30))} AS window_start,
    0::BIGINT AS pane_index, sum(score)::BIGINT AS total_score
FROM {_LOG_EVENTS_SQL} GROUP BY ALL
UNION ALL
SELECT 'user', user_name, 'global', pane_index, total_score
FROM {sql.user_panes(_LOG_EVENTS_SQL, _ORDER, 10_000, flush=True)}"""


def job_leaderboard_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-second window totals: tumbling for teams, sliding every five seconds for users."""
    source = restore_text_files(read_table(spark, data_dir, "game_lines"))
    paths = scratch_paths(spark, "teams", "users", "rejects")
    report = jobs.leaderboard_sliding(spark, source, *paths)
    return _union_leaderboards(
        report["teams"], report["users"], col("window_start"), "total_score"
    )


JOB_LEADERBOARD_SLIDING_SQL = f"""
SELECT 'team' AS board, team AS name,
    {sql.format_timestamp(sql.window_start("event_time", 30))} AS window_start,
    sum(score)::BIGINT AS total_score
FROM {_LOG_EVENTS_SQL} GROUP BY ALL
UNION ALL
SELECT 'user', user_name,
    {sql.format_timestamp(sql.window_start("event_time", 5) + " - to_seconds(5 * step)")},
    sum(score)::BIGINT
FROM {_LOG_EVENTS_SQL}, range(6) steps(step) GROUP BY ALL"""


def job_leaderboard_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages published to the team and user topics."""
    replay = create_topic_replay(spark, data_dir, "game")
    paths = scratch_paths(spark, "team", "user", "rejects")
    report = replay.through(jobs.leaderboard_topics, *paths, replay.folder)
    teams, users = (
        decode_payloads(report[f"{topic}s"]).select(
            lit(topic).alias("output_topic"), "message"
        )
        for topic in ("team", "user")
    )
    return teams.union(users)


JOB_LEADERBOARD_TOPICS_SQL = f"""
SELECT 'team' AS output_topic, team || ': ' || sum(score) AS message
FROM (SELECT *, {sql.window_start("event_time", 5)} AS start FROM {_TOPIC_EVENTS_SQL})
WHERE arrived_at < start + INTERVAL 5 SECOND GROUP BY team, start
UNION ALL
SELECT 'user', user_name || ': ' || total_score
FROM {sql.user_panes(_TOPIC_EVENTS_SQL, _ORDER, 10, flush=False)}"""


def job_leaderboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all panes appended to the team and user tables."""
    replay = create_topic_replay(spark, data_dir, "game")
    table = f"{create_scratch_database(spark)}.board"
    rejects_path = scratch_path(spark, "rejects")
    report = replay.through(jobs.leaderboard_tables, table, rejects_path, replay.folder)
    return _union_leaderboards(
        report["teams"], report["users"], lit(None), "total_score"
    )


JOB_LEADERBOARD_TABLES_SQL = f"""
SELECT 'team' AS board, team AS name, {_WINDOW_START_TEXT_SQL} AS window_start, total_score
FROM {sql.team_panes(_TOPIC_EVENTS_SQL, _ORDER, 180, 360)}
UNION ALL
SELECT 'user', user_name, NULL, total_score
FROM {sql.user_panes(_TOPIC_EVENTS_SQL, _ORDER, 10, flush=False)}"""


def team_totals_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time team totals, deduplicating redelivered messages."""
    paths = scratch_paths(spark, "totals", "rejects")
    return jobs.team_totals(spark, *paths, archived_topic_address(data_dir, "game"))[
        "totals"
    ]


TEAM_TOTALS_EXACTLY_ONCE_SQL = f"""
SELECT team, {sql.TOTALS}, sum(copies - 1)::BIGINT AS repeats_ignored
FROM (SELECT line_id, team, score, count(*) AS copies FROM {_TOPIC_EVENTS_SQL} GROUP BY ALL)
GROUP BY team"""
