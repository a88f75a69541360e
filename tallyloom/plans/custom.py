"""Examples of user-defined Python functions for filter, map, flat-map and combine operations."""

import re
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    lit,
    struct,
    unix_millis,
)

from tallyloom.functions.text import PrefixRules
from tallyloom.operators.custom import reduce_by_key, flat_map
from tallyloom.operators.scores import filter_not_null
from tallyloom.operators.words import LETTER_RULES
from tallyloom.plans import sql
from tallyloom.session import register_module_by_value, repartition_if_needed
from tallyloom.sources.tables import read_table

register_module_by_value(__name__)

TOP_SCORE_COUNT = 5


def is_complete(*fields: pa.Array) -> pa.Array:
    """Return a boolean mask of the rows in which every field is non-null."""
    return reduce(pc.and_, map(pc.is_valid, fields))


def as_game_line(
    user: pa.Array, team: pa.Array, score: pa.Array, millis: pa.Array
) -> pa.Array:
    """Format each event as a CSV game log line."""

    def escape_csv_field(values: pa.Array) -> pa.Array:
        quoted = pc.binary_join_element_wise(
            '"', pc.replace_substring(values, '"', '""'), '"', ""
        )
        return pc.if_else(pc.match_substring_regex(values, '[,"]'), quoted, values)

    truncated_time = pc.floor_temporal(millis.cast(pa.timestamp("ms")), unit="second")
    unquoted_fields = (
        column.cast(pa.string()) for column in (score, millis, truncated_time)
    )
    return pc.binary_join_element_wise(
        escape_csv_field(user), escape_csv_field(team), *unquoted_fields, ","
    )


def custom_map_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use Arrow UDFs to drop incomplete game events and format the rest as log lines."""
    fields = ("user_name", "team", "score", unix_millis("event_time"))
    return (
        read_table(spark, data_dir, "game_events")
        .where(arrow_udf(is_complete, "boolean")(*fields))
        .select("event_id", arrow_udf(as_game_line, "string")(*fields).alias("line"))
    )


def _csv_field_sql(column: str) -> str:
    quoted = f"""'"' || replace({column}, '"', '""') || '"' """
    return f"""if(regexp_matches({column}, '[,"]'), {quoted}, {column})"""


CUSTOM_MAP_FILTER_SQL = f"""
SELECT event_id, concat_ws(',', {_csv_field_sql("user_name")}, {_csv_field_sql("team")}, score,
    epoch_ms(date_trunc('millisecond', event_time)), {sql.format_timestamp("event_time")}) AS line
FROM {sql.game_events("user_name", "team", "score", "event_time")}"""


def compile_word_pattern() -> re.Pattern:
    """Compile the word regex. Runs once per task as the flat-map setup function."""
    return re.compile(r"[\w']+")


def prefixed_words(
    lines: pd.DataFrame, pattern: re.Pattern, rules: PrefixRules
) -> pd.DataFrame:
    """Return one row per word that matches a prefix rule, with its position and label."""
    tokens = (
        lines.assign(word=lines.line.str.findall(pattern))
        .drop(columns="line")
        .explode("word")
    )
    tokens = tokens.assign(word_no=tokens.groupby(level=0).cumcount() + 1, label=None)
    lowercase_words = tokens.word.astype("string").str.lower()
    for prefix, label in reversed(rules):
        tokens.loc[
            lowercase_words.str.startswith(prefix, na=False).to_numpy(bool), "label"
        ] = label
    return tokens.dropna(subset="label")


def custom_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract words starting with "a" or "b" and their positions, using a flat-map with setup."""
    lines = read_table(spark, data_dir, "text_lines").select(
        "file_id", "line_no", "line"
    )
    schema = "file_id bigint, line_no int, word_no int, word string, label string"
    return flat_map(
        repartition_if_needed(lines),
        prefixed_words,
        schema,
        compile_word_pattern,
        [LETTER_RULES],
    )


CUSTOM_FLAT_MAP_SQL = f"""
SELECT *, 'Startwith' || upper(word[1]) || '_key' AS label
FROM (
    SELECT file_id, line_no, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
    FROM (SELECT *, regexp_extract_all(line, {sql.UNICODE_WORD}) AS words FROM text_lines))
WHERE word[1] IN ('a', 'A', 'b', 'B')"""


def merge_best_scores(partials: pa.StructArray) -> dict:
    """Merge partial aggregates by summing counts and keeping top scores, including duplicates."""
    scores = partials.field("scores").flatten().to_numpy()
    return {
        "events": partials.field("events").to_numpy().sum(),
        "scores": np.sort(scores)[::-1][:TOP_SCORE_COUNT].tolist(),
    }


def custom_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's top five event scores with a Python combiner."""
    initial_aggregate = struct(
        lit(1).cast("bigint").alias("events"), array("score").alias("scores")
    )
    events = filter_not_null(
        read_table(spark, data_dir, "game_events"), "team", "score"
    )
    top_scores = reduce_by_key(
        events.withColumn("best", initial_aggregate), "team", "best", merge_best_scores
    )
    return top_scores.select(
        "team",
        col("best.events").alias("event_count"),
        array_join(col("best.scores").cast("array<string>"), ", ").alias("top_scores"),
    )


CUSTOM_COMBINE_SQL = f"""
SELECT team, count(*) AS event_count, array_to_string(max(score, 5), ', ') AS top_scores
FROM {sql.game_events("team", "score")} GROUP BY team"""
