"""Leaderboard reports over a table of game events. Each report aggregates before ranking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    nullifzero,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from tallyloom.functions.times import HOUR, add_seconds
from tallyloom.operators.ranking import top_per_group, with_rank
from tallyloom.operators.runs import number_runs
from tallyloom.operators.scores import (
    arrived_before_close,
    leaderboard_order,
    filter_not_null,
    assign_fixed_windows,
    sum_scores,
)
from tallyloom.storage import materialize_lookup_table, materialize


def get_top_teams(events: DataFrame, window_seconds: int, places: int) -> DataFrame:
    """Return the top teams per window, with each team's score gap to the leader."""
    totals = sum_scores(
        assign_fixed_windows(events, window_seconds), "team", "window_start"
    )
    max_score = F.max("total_score").over(Window.partitionBy("window_start"))
    return top_per_group(
        totals, ["window_start"], leaderboard_order("team"), places
    ).select(
        "window_start",
        "place",
        "team",
        "total_score",
        (max_score - col("total_score")).alias("points_behind"),
    )


def rank_users(events: DataFrame) -> DataFrame:
    """Return each user's all-time rank and the fraction of users with a lower total score.

    Tied users share a rank.
    """
    totals = materialize(sum_scores(events, "user_name").drop("event_count"), "totals")
    user_count = totals.agg(count("*")).scalar()
    users_below = user_count - (col("place") - 1) - col("tied")
    return with_rank(totals, [], "total_score").select(
        "user_name",
        "total_score",
        "place",
        (users_below / user_count).alias("share_below"),
    )


def get_top_players(events: DataFrame, places: int) -> DataFrame:
    """Return each team's players ranked `places` or better, with their share of the team score.

    Ties share a rank. Only distinct totals are ranked, so this scales to any number of ties.
    """
    totals = sum_scores(events, "team", "user_name")
    score_counts = totals.groupBy("team", "total_score").agg(count("*").alias("tied"))
    team_scores = totals.groupBy("team").agg(F.sum("total_score").alias("team_score"))
    cumulative_count = F.sum("tied").over(Window.partitionBy("team").orderBy("place"))
    top_scores = (
        top_per_group(score_counts, ["team"], [desc("total_score")], places)
        .withColumn("place", cumulative_count - col("tied") + 1)
        .filter(col("place") <= places)
        .join(team_scores, "team")
    )
    return totals.join(top_scores, ["team", "total_score"]).select(
        "team",
        "user_name",
        col("place").cast("int"),
        "total_score",
        "team_score",
        try_divide("total_score", "team_score").alias("team_share"),
    )


def get_window_winners(
    events: DataFrame, window_seconds: int, lateness_seconds: int, places: int
) -> DataFrame:
    """Return the top teams per window after allowed late events, with their rank at window end.

    The on-time rank is computed by counting the teams ahead, which avoids sorting each window.
    """
    is_on_time = col("arrived_at") < add_seconds("window_start", window_seconds)
    totals = materialize(
        assign_fixed_windows(
            filter_not_null(events, "team", "score"), window_seconds, lateness_seconds
        )
        .filter(arrived_before_close())
        .groupBy("window_start", "team")
        .agg(
            F.sum("score").alias("total_score"),
            F.sum(when(is_on_time, col("score"))).alias("on_time_score"),
        ),
        "totals",
    )
    winners = top_per_group(totals, ["window_start"], leaderboard_order("team"), places)
    rivals = totals.select(
        "window_start",
        col("team").alias("rival"),
        col("on_time_score").alias("rival_score"),
    )
    ranks_at_or_above = expr(
        "rival_score > on_time_score OR (rival_score = on_time_score AND rival <= team)"
    )
    return (
        rivals.join(materialize_lookup_table(winners, "winners"), "window_start")
        .groupBy("window_start", "place", "team", "total_score", "on_time_score")
        .agg(nullifzero(count_if(ranks_at_or_above)).alias("on_time_place"))
        .withColumn("overturned", ~col("on_time_place").eqNullSafe(col("place")))
    )


def rank_teams_hourly(events: DataFrame) -> DataFrame:
    """Return each team's hourly rank, rank change since the previous hour, and running total.

    Tied teams share a rank.
    """
    hourly_events = assign_fixed_windows(events, HOUR).withColumnRenamed(
        "window_start", "hour_start"
    )
    totals = materialize(
        sum_scores(hourly_events, "team", "hour_start").drop("event_count"), "totals"
    )
    team_window = Window.partitionBy("team").orderBy("hour_start")
    played_last_hour = lag("hour_start").over(team_window) == add_seconds(
        "hour_start", -HOUR
    )
    rank_gain = when(played_last_hour, lag("place").over(team_window) - col("place"))
    return with_rank(totals, ["hour_start"], "total_score").select(
        "team",
        "hour_start",
        "total_score",
        F.sum("total_score").over(team_window).alias("running_score"),
        "place",
        rank_gain.alias("places_gained"),
    )


def compute_bot_adjusted_scores(events: DataFrame, robot_factor: int) -> DataFrame:
    """Compute hourly team totals with and without bots.

    A bot is a user whose event count exceeds `robot_factor` times that hour's per-user mean.
    """
    hourly_events = assign_fixed_windows(events, HOUR).withColumnRenamed(
        "window_start", "hour_start"
    )
    totals = materialize(
        sum_scores(hourly_events, "hour_start", "user_name", "team"), "played"
    )
    event_counts = totals.groupBy("hour_start", "user_name").agg(
        F.sum("event_count").alias("events")
    )
    thresholds = event_counts.groupBy("hour_start").agg(
        call_function("div", F.sum("events") * robot_factor, count("*")).alias(
            "most_events"
        )
    )
    bots = (
        event_counts.join(materialize_lookup_table(thresholds, "limits"), "hour_start")
        .filter(col("events") > col("most_events"))
        .select("hour_start", "user_name", lit(True).alias("is_robot"))
    )
    return (
        totals.join(bots, ["hour_start", "user_name"], "left")
        .groupBy("team", "hour_start")
        .agg(
            F.sum("total_score").alias("total_score"),
            F.sum(when(col("is_robot"), 0).otherwise(col("total_score"))).alias(
                "fair_score"
            ),
            count("is_robot").alias("robot_users"),
        )
    )


def compute_gaps_to_leaders(events: DataFrame, leaders: int) -> DataFrame:
    """Compute each team's gap to the nearest higher-scoring team among the top `leaders`.

    The leader array is bounded in size and is attached to every row with a scalar subquery.
    """
    totals = sum_scores(events, "team").drop("event_count")
    entry = struct(bitwise_not("total_score").alias("sort_key"), "team", "total_score")
    leader_list = (
        totals.orderBy(*leaderboard_order("team"))
        .limit(leaders)
        .agg(sort_array(collect_list(entry)))
    )
    leaders_ahead = F.filter(
        "leaders", lambda leader: leader.total_score > col("total_score")
    )
    next_leader = try_element_at("ahead", lit(-1))
    return (
        totals.withColumn("leaders", leader_list.scalar())
        .withColumn("ahead", leaders_ahead)
        .select(
            "team",
            "total_score",
            size("ahead").alias("leaders_ahead"),
            next_leader.team.alias("next_leader"),
            (next_leader.total_score - col("total_score")).alias("points_behind"),
        )
    )


def build_membership_intervals(events: DataFrame) -> DataFrame:
    """Group each user's consecutive events for the same team into membership intervals.

    Each interval ends when the next begins. Single-team users have one interval and need only an
    aggregation, so only the events of multi-team users are sorted.
    """
    events = filter_not_null(events, "user_name", "team", "event_time")
    memberships = materialize(_aggregate_intervals(events), "memberships")
    multi_team_users = (
        memberships.groupBy("user_name").count().filter("count > 1").select("user_name")
    )
    multi_team_users = materialize_lookup_table(multi_team_users, "movers")
    intervals = materialize(
        _build_numbered_intervals(
            events.join(multi_team_users, "user_name", "left_semi")
        ),
        "spells",
    )
    end_times = intervals.selectExpr(
        "user_name", "spell_no - 1 AS spell_no", "valid_from AS valid_to"
    )
    single_team_intervals = memberships.join(
        multi_team_users, "user_name", "left_anti"
    ).withColumn("spell_no", lit(1))
    multi_team_intervals = intervals.join(end_times, ["user_name", "spell_no"], "left")
    return multi_team_intervals.unionByName(
        single_team_intervals, allowMissingColumns=True
    ).select(
        "user_name",
        "spell_no",
        "team",
        "valid_from",
        "valid_to",
        "event_count",
        "total_score",
    )


def _build_numbered_intervals(events: DataFrame) -> DataFrame:
    # The row ID breaks ties between duplicate events, so they can also be split across tasks.
    order_by = ["event_time", "event_id", "row_id"]
    timeline = events.withColumn("row_id", monotonically_increasing_id())
    timeline = timeline.select("user_name", "team", "score", *order_by)
    changed_team = col("team") != col("previous.team")
    numbered_events = number_runs(
        timeline, "user_name", order_by, ["team"], changed_team
    )
    return _aggregate_intervals(numbered_events, col("run_no").alias("spell_no"))


def _aggregate_intervals(events: DataFrame, *extra_keys: Column) -> DataFrame:
    return events.groupBy("user_name", "team", *extra_keys).agg(
        F.min("event_time").alias("valid_from"),
        count("*").alias("event_count"),
        F.sum(zeroifnull("score")).alias("total_score"),
    )
