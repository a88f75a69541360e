"""Batch reports over `game_events`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyloom.functions.times import HOUR, MINUTE
from tallyloom.jobs.backfill import backfill_team_board, store_team_board
from tallyloom.jobs.reports import sketch_players
from tallyloom.operators import lateness, rollups, standings
from tallyloom.operators.cohorts import retention
from tallyloom.operators.components import find_team_components
from tallyloom.operators.scores import sum_scores
from tallyloom.plans import sql
from tallyloom.plans.common import scratch_path
from tallyloom.sources.tables import read_table

_WINDOWED_EVENTS = sql.game_events("team", "score", "event_time")
_HOURLY_EVENTS = sql.game_events("team", "score", "event_time", window_seconds=HOUR)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "game_events")


def score_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all-time scores by team and by user using the same transform."""
    events = _read_events(spark, data_dir)
    team_totals, user_totals = (
        events.transform(sum_scores, column).select(lit(label), "*")
        for label, column in (("team", "team"), ("user", "user_name"))
    )
    return team_totals.union(user_totals).toDF(
        "key_field", "name", "event_count", "total_score"
    )


SCORE_SUM_BY_KEY_SQL = f"""
SELECT 'team' AS key_field, team AS name, {sql.TOTALS}
FROM {sql.game_events("team", "score")} GROUP BY team
UNION ALL
SELECT 'user', user_name, {sql.TOTALS}
FROM {sql.game_events("user_name", "score")} GROUP BY user_name"""


def side_input_gap_to_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top-ten teams ahead of each team and compute the score gap to the nearest one."""
    return standings.compute_gaps_to_leaders(_read_events(spark, data_dir), leaders=10)


SIDE_INPUT_GAP_TO_LEADERS_SQL = f"""
WITH totals AS (SELECT team, {sql.TOTALS} FROM {sql.game_events("team", "score")} GROUP BY team),
leaders AS (SELECT * FROM totals ORDER BY total_score DESC, team LIMIT 10)
SELECT t.team, t.total_score, count(l.team)::INT AS leaders_ahead,
    last(l.team ORDER BY l.total_score DESC, l.team) AS next_leader,
    min(l.total_score) - t.total_score AS points_behind
FROM totals t LEFT JOIN leaders l ON l.total_score > t.total_score
GROUP BY t.team, t.total_score"""


def top_teams_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teams by score in each five-minute window."""
    return standings.get_top_teams(_read_events(spark, data_dir), 5 * MINUTE, places=10)


TOP_TEAMS_PER_WINDOW_SQL = f"""
SELECT window_start, (row_number() OVER best)::INT AS place, team, total_score,
    first(total_score) OVER best - total_score AS points_behind
FROM (SELECT team, window_start, {sql.TOTALS} FROM {_WINDOWED_EVENTS} GROUP BY ALL)
WINDOW best AS (PARTITION BY window_start ORDER BY total_score DESC, team)
QUALIFY place <= 10"""


def user_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by all-time score."""
    return standings.rank_users(_read_events(spark, data_dir))


USER_RANKING_SQL = f"""
SELECT user_name, total_score, rank() OVER (ORDER BY total_score DESC) AS place,
    (rank() OVER (ORDER BY total_score) - 1) / count(*) OVER () AS share_below
FROM (SELECT user_name, {sql.TOTALS} FROM {sql.game_events("user_name", "score")} GROUP BY ALL)"""


def top_users_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top three players, including ties, with their share of its score."""
    return standings.get_top_players(_read_events(spark, data_dir), places=3)


TOP_USERS_PER_TEAM_SQL = f"""
SELECT team, user_name, (rank() OVER (PARTITION BY team ORDER BY total_score DESC))::INT AS place,
    total_score, (sum(total_score) OVER (PARTITION BY team))::BIGINT AS team_score,
    total_score / nullif(team_score, 0) AS team_share
FROM (
    SELECT team, user_name, {sql.TOTALS}
    FROM {sql.game_events("team", "user_name", "score")} GROUP BY ALL)
QUALIFY place <= 3"""


def team_prizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's top three teams and their on-time ranks, allowing ten minutes of lateness."""
    return standings.get_window_winners(
        _read_events(spark, data_dir), 5 * MINUTE, 10 * MINUTE, places=3
    )


TEAM_PRIZES_SQL = f"""
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY total_score DESC, team))::INT AS place,
    team, total_score, on_time_score,
    CASE WHEN on_time_score IS NOT NULL THEN row_number()
        OVER (PARTITION BY window_start ORDER BY on_time_score DESC NULLS LAST, team)
    END AS on_time_place,
    on_time_place IS DISTINCT FROM place AS overturned
FROM (
    SELECT team, window_start, {sql.TOTALS},
        (sum(score) FILTER (arrived_at < window_end))::BIGINT AS on_time_score
    FROM {_WINDOWED_EVENTS} WHERE arrived_at < window_end + INTERVAL 10 MINUTE GROUP BY ALL)
QUALIFY place <= 3"""


def team_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's hour-over-hour rank change and cumulative score."""
    return standings.rank_teams_hourly(_read_events(spark, data_dir))


TEAM_RANK_CHANGES_SQL = f"""
WITH placed AS (
    SELECT team, window_start AS hour_start, total_score,
        (sum(total_score) OVER (PARTITION BY team ORDER BY window_start))::BIGINT AS running_score,
        rank() OVER (PARTITION BY window_start ORDER BY total_score DESC) AS place
    FROM (SELECT team, window_start, {sql.TOTALS} FROM {_HOURLY_EVENTS} GROUP BY ALL))
SELECT now.*, earlier.place - now.place AS places_gained
FROM placed now LEFT JOIN placed earlier
    ON earlier.team = now.team AND earlier.hour_start = now.hour_start - INTERVAL 1 HOUR"""


def team_scores_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly team totals with and without bots.

    A bot is a user with more than five times that hour's mean event count per user.
    """
    return standings.compute_bot_adjusted_scores(
        _read_events(spark, data_dir), robot_factor=5
    )


TEAM_SCORES_WITHOUT_ROBOTS_SQL = f"""
SELECT team, window_start AS hour_start, sum(score)::BIGINT AS total_score,
    coalesce(sum(score) FILTER (NOT robot), 0)::BIGINT AS fair_score,
    count(DISTINCT user_name) FILTER (robot) AS robot_users
FROM (
    SELECT *, count(*) OVER (PARTITION BY window_start, user_name)
        * count(DISTINCT user_name) OVER (PARTITION BY window_start)
        > 5 * count(*) OVER (PARTITION BY window_start) AS robot
    FROM {sql.game_events("user_name", "team", "score", "event_time", window_seconds=HOUR)})
GROUP BY ALL"""


def score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts, distinct players and scores by team and hour, with all subtotals."""
    return rollups.score_rollup(_read_events(spark, data_dir))


SCORE_ROLLUP_SQL = f"""
SELECT ['team_hour', 'team', 'hour', 'all'][grouping(team, window_start) + 1] AS grain,
    coalesce(team, '*') AS team, coalesce({sql.format_timestamp("window_start")}, '*') AS hour_start,
    count(*) AS event_count, count(DISTINCT user_name) AS user_count,
    sum(score)::BIGINT AS total_score
FROM {_HOURLY_EVENTS} GROUP BY CUBE (team, window_start) HAVING count(*) > 0"""


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players by team and hour from stored sketches, with all subtotals."""
    report = sketch_players(
        spark, _read_events(spark, data_dir), scratch_path(spark, "sketches")
    )
    return report["players"]


def team_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's team membership intervals and the total score for each interval."""
    return standings.build_membership_intervals(_read_events(spark, data_dir))


TEAM_MEMBERSHIP_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, team IS DISTINCT FROM
        lag(team) OVER (PARTITION BY user_name ORDER BY event_time, event_id) AS starts
    FROM {sql.game_events("user_name", "team", "event_time")}),
numbered AS (
    SELECT *, count(*) FILTER (starts)
        OVER (PARTITION BY user_name ORDER BY event_time, event_id) AS spell_no
    FROM marked)
SELECT user_name, spell_no, team, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY user_name ORDER BY spell_no) AS valid_to,
    count(*) AS event_count, coalesce(sum(score), 0)::BIGINT AS total_score
FROM numbered GROUP BY user_name, spell_no, team"""


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dropped events and affected team results across five allowed-lateness thresholds."""
    return lateness.compute_lateness_impact(
        _read_events(spark, data_dir), 5 * MINUTE, (0, 30, 360, 600, 3600)
    )


LATENESS_TRADEOFF_SQL = f"""
WITH choices AS (SELECT unnest([0, 30, 360, 600, 3600]) AS lateness_seconds),
results AS (
    SELECT lateness_seconds, count(*) AS events, count(*) FILTER (dropped) AS lost,
        sum(score) FILTER (dropped) AS lost_score
    FROM (
        SELECT *, arrived_at >= window_end + to_seconds(lateness_seconds) AS dropped
        FROM {_WINDOWED_EVENTS}, choices)
    GROUP BY lateness_seconds, team, window_start)
SELECT lateness_seconds, coalesce(sum(events - lost), 0)::BIGINT AS accepted_events,
    coalesce(sum(lost), 0)::BIGINT AS dropped_events,
    coalesce(sum(lost_score), 0)::BIGINT AS dropped_score,
    count(*) FILTER (lost > 0) AS incomplete_results,
    count(*) FILTER (lost = events) AS lost_results
FROM choices LEFT JOIN results USING (lateness_seconds) GROUP BY lateness_seconds"""


def arrival_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival delay for each ten-minute window."""
    return lateness.delay_percentiles(
        _read_events(spark, data_dir), 10 * MINUTE, (50, 90, 99)
    )


def leaderboard_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored team leaderboard after backfilling the events dropped as too late."""
    events = _read_events(spark, data_dir)
    table_path = scratch_path(spark, "board")
    store_team_board(spark, events, table_path)
    return backfill_team_board(spark, events, table_path, label="all")["board"]


LEADERBOARD_BACKFILL_MERGE_SQL = f"""
SELECT team, window_start, (sum(score) FILTER (live))::BIGINT AS live_score, {sql.TOTALS},
    CASE WHEN bool_and(live) THEN 'unchanged' WHEN bool_or(live) THEN 'updated' ELSE 'inserted' END
        AS merge_action
FROM (SELECT *, arrived_at < window_end + INTERVAL 10 MINUTE AS live FROM {_WINDOWED_EVENTS})
GROUP BY team, window_start"""


def linked_team_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of teams linked by shared players."""
    return find_team_components(_read_events(spark, data_dir))


LINKED_TEAM_GROUPS_SQL = """
WITH RECURSIVE members AS (
    SELECT DISTINCT user_name, team FROM game_events WHERE user_name != '' AND team != ''),
links AS (SELECT DISTINCT a.team, b.team AS other FROM members a JOIN members b USING (user_name)),
reach AS (
    SELECT team, other FROM links
    UNION SELECT reach.team, links.other FROM reach JOIN links ON links.team = reach.other),
named AS (SELECT team, min(other) AS group_name FROM reach GROUP BY team)
SELECT team, group_name, group_teams, group_users
FROM named JOIN (
    SELECT group_name, count(DISTINCT team) AS group_teams, count(DISTINCT user_name) AS group_users
    FROM named JOIN members USING (team) GROUP BY group_name) USING (group_name)"""


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly retention for player cohorts grouped by their first active hour."""
    hourly_retention = retention(read_table(spark, data_dir, "game_events"), HOUR)
    return hourly_retention.withColumnRenamed("periods_later", "hours_later")


PLAYER_RETENTION_SQL = f"""
WITH visits AS (
    SELECT DISTINCT user_name, date_trunc('hour', event_time) AS played,
        min(played) OVER (PARTITION BY user_name) AS cohort_start
    FROM {sql.game_events("user_name", "event_time")})
SELECT cohort_start, date_diff('hour', cohort_start, played) AS hours_later,
    max(count(*)) OVER (PARTITION BY cohort_start) AS cohort_users, count(*) AS active_users,
    active_users / cohort_users AS retention
FROM visits GROUP BY cohort_start, played"""
