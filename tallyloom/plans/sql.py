"""DuckDB SQL fragments shared by the plan queries, so each input format is defined once."""

from tallyloom.ml.features import FEATURES

FEATURE_LIST = ", ".join(FEATURES)
UNICODE_WORD = r"'[\p{L}\p{N}_'']+'"
ASCII_WORD = "'[A-Za-z'']+'"


def format_per_feature(template: str, separator: str = ", ") -> str:
    """Render and join a template per feature: `@` is its name and `#` its 1-based index."""
    fragments = (
        template.replace("@", f).replace("#", str(i)) for i, f in enumerate(FEATURES, 1)
    )
    return separator.join(fragments)


def utc(timestamp: str) -> str:
    """Build SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def window_start(timestamp: str, window_seconds: int) -> str:
    """Build SQL for the start of the epoch-aligned window containing a UTC timestamp."""
    return f"time_bucket(INTERVAL {window_seconds} SECOND, {timestamp}, TIMESTAMP '1970-01-01')"


def format_timestamp(timestamp: str) -> str:
    """Build SQL that formats a UTC timestamp to whole seconds with a literal `.000` suffix."""
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S.000')"


def csv_fields(line: str) -> str:
    """Build SQL that parses a CSV line into a list of fields."""
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda f: CASE WHEN starts_with(f, '"')
            THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(f, '^"(?:[^"]|"")*"?', '')
            ELSE f END)"""


def try_cast_bigint(text: str) -> str:
    """Build SQL that parses a string as a 64-bit integer, or returns null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') "
        f"THEN try_cast({text} AS BIGINT) END"
    )


def number(text: str) -> str:
    """Build SQL that parses a decimal string as a finite double, or returns null if invalid."""
    return (
        rf"CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
        f"([eE][+-]?[0-9]+)? *') AND isfinite(try_cast({text} AS DOUBLE)) "
        f"THEN try_cast({text} AS DOUBLE) END"
    )


def strict_json(text: str) -> str:
    """Build SQL that nulls out invalid JSON. DuckDB's own check accepts NaN and trailing commas."""
    masked_json = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text})
        AND NOT regexp_matches({masked_json}, ',\s*[\]}}]|(?i:nan|inf)') THEN {text} END"""


def records(body: str) -> str:
    """Build SQL that parses a JSON array of records with only numeric or null values, else null."""
    return f"""list_transform([{strict_json(body)}], lambda doc: CASE
        WHEN json_type(doc) = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
            AND list_has_all(['UBIGINT', 'BIGINT', 'DOUBLE', 'NULL'], json_type(doc, '$[*].*'))
        THEN json_extract(doc, '$[*]') END)[1]"""


def checksum(line: str) -> str:
    """Build SQL that sums the character codes of a line encoded as an ASCII JSON string."""
    escaped_line = rf"""array_to_string(list_transform(
        regexp_extract_all({line}, '(?s).'),
        lambda c: CASE
            WHEN c IN ('"', '\') THEN '\' || c
            WHEN unicode(c) BETWEEN 32 AND 126 THEN c
            WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[unicode(c) - 7]
            WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
            ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)
        END), '')"""
    codes = f"""list_transform(string_split('"' || {escaped_line} || '"', ''), lambda c: ascii(c))"""
    return f"list_sum({codes})::BIGINT"


def scored(rows: str) -> str:
    """Build SQL adding `probability` and `predicted_class` to rows of features and model weights."""
    return f"""(
        SELECT *, (probability > 0.5)::INT AS predicted_class FROM (
            SELECT *,
                [{format_per_feature("coalesce(@, 0)")}] AS x,
                [greatest(0, b1[j + 1] + list_dot_product(w1[8 * j + 1:8 * j + 8], x))
                    FOR j IN range(12)] AS h,
                [greatest(0, b2[k + 1] + list_dot_product(w2[12 * k + 1:12 * k + 12], h))
                    FOR k IN range(8)] AS g,
                1 / (1 + exp(-(b3[1] + list_dot_product(w3, g)))) AS probability
            FROM {rows}))"""


def messages(topic: str) -> str:
    """Build SQL that decodes a topic's messages into lines with `line_id` and `arrived_at`."""
    return f"""(
        SELECT *, message_id AS line_id, published_at AS arrived_at, {MESSAGE_TEXT} AS line
        FROM topic_messages WHERE topic = '{topic}')"""


def parsed_games(lines: str) -> str:
    """Build SQL that parses each game line into its fields and a parse `status`."""
    return f"""(
        SELECT line_id, {utc("arrived_at")} AS arrived_at, f[1] AS user_name, f[2] AS team,
            {try_cast_bigint("f[3]")} AS score,
            {try_cast_bigint("f[4]")} AS millis,
            CASE WHEN line IS NULL THEN 'undecodable'
                WHEN len(f) < 4 THEN 'short'
                WHEN score IS NULL THEN 'bad_score'
                WHEN millis BETWEEN 0 AND 253402300799999 THEN 'ok'
                ELSE 'bad_time' END AS status,
            CASE WHEN status = 'ok' THEN make_timestamp(millis * 1000) END AS event_time
        FROM (SELECT *, {csv_fields("line")} AS f FROM {lines}))"""


def parsed_readings(lines: str) -> str:
    """Build SQL that parses each sensor line into its fields and a parse `status`."""
    axis_exprs = ", ".join(
        f"CASE WHEN json_type(doc, '$.{axis}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
        f"THEN (doc ->> '{axis}')::DOUBLE END AS {axis}"
        for axis in "xyz"
    )
    return f"""(
        SELECT line_id, {utc("arrived_at")} AS arrived_at, {axis_exprs},
            doc ->> 'Device' AS device, doc ->> 'User' AS user_name,
            doc ->> 'Model' AS device_model, doc ->> 'gt' AS activity,
            {try_cast_bigint("(doc ->> 'Creation_Time')")} AS nanos,
            CASE WHEN line IS NULL THEN 'undecodable'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                WHEN NOT list_has_all(json_keys(doc),
                    ['Device', 'User', 'Model', 'gt', 'Creation_Time']) THEN 'missing_key'
                WHEN nanos >= 0
                    AND json_type(doc, '$.User') = 'VARCHAR'
                    AND json_type(doc, '$.gt') = 'VARCHAR'
                    AND json_type(doc, '$.Device') IN ('VARCHAR', 'NULL')
                    AND json_type(doc, '$.Model') IN ('VARCHAR', 'NULL')
                    THEN if(activity = 'null', 'unlabelled', 'ok')
                ELSE 'bad_value' END AS status,
            make_timestamp(nanos // 1000) AS event_time
        FROM (SELECT *, {strict_json("line")} AS doc FROM {lines}))"""


def numeric_lines(lines: str, columns: tuple[str, ...]) -> str:
    """Build SQL that parses leading CSV fields as numbers and counts missing and invalid ones."""
    column_exprs = ", ".join(
        f"{number(f'f[{i}]')} AS {name}" for i, name in enumerate(columns, 1)
    )
    return f"""(
        SELECT *, {column_exprs},
            ({len(columns)} - len([v FOR v IN f[:{len(columns)}] IF trim(v, ' ') != '']))::INT
                AS missing_fields,
            ({len(columns)} - list_count([{", ".join(columns)}]) - missing_fields)::INT AS bad_fields
        FROM (SELECT *, {csv_fields("line")} AS f FROM {lines}))"""


def game_events(*required_cols: str, window_seconds: int = 300) -> str:
    """Build SQL for game events with non-null `required_cols`, adding tumbling window bounds."""
    return f"""(
        SELECT *, {window_start("event_time", window_seconds)} AS window_start,
            window_start + INTERVAL {window_seconds} SECOND AS window_end
        FROM (
            SELECT * REPLACE ({utc("event_time")} AS event_time, {utc("arrived_at")} AS arrived_at)
            FROM game_events)
        WHERE {" AND ".join(f"{name} IS NOT NULL" for name in required_cols)})"""


def team_panes(
    events: str, order_by: str, window_seconds: int, lateness_seconds: int
) -> str:
    """Build SQL for team window panes: early every 10 events, on time, late every 20, and on close."""
    return f"""(
        WITH windowed AS (
            SELECT team, score, {order_by}, {window_start("event_time", window_seconds)} AS start,
                arrived_at < start + INTERVAL {window_seconds} SECOND AS early
            FROM {events}
            WHERE arrived_at < start + INTERVAL {window_seconds + lateness_seconds} SECOND),
        numbered AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY team, start ORDER BY {order_by}) AS n
            FROM windowed),
        running AS (
            SELECT *, (sum(score) OVER (PARTITION BY team, start ORDER BY n))::BIGINT AS total,
                row_number() OVER (PARTITION BY team, start, early ORDER BY n) AS nth,
                count(*) OVER (PARTITION BY team, start, early) AS of_kind
            FROM numbered),
        panes AS (
            SELECT *, 'EARLY' AS timing FROM running WHERE early AND nth % 10 = 0
            UNION ALL SELECT *, 'ON_TIME' FROM running WHERE early AND nth = of_kind
            UNION ALL
            SELECT *, 'LATE' FROM running WHERE NOT early AND (nth % 20 = 0 OR nth = of_kind))
        SELECT team, start AS window_start,
            row_number() OVER (PARTITION BY team, start ORDER BY n, timing) - 1 AS pane_index,
            timing, n AS event_count, total AS total_score
        FROM panes)"""


def user_panes(events: str, order_by: str, trigger_count: int, flush: bool) -> str:
    """Build SQL for each user's totals every `trigger_count` events and, if `flush`, at the last."""
    return f"""(
        SELECT user_name, (event_count - 1) // {trigger_count} AS pane_index, event_count, total_score,
            arrived_at AS emitted_at
        FROM (
            SELECT *, count(*) OVER so_far AS event_count,
                (sum(score) OVER so_far)::BIGINT AS total_score,
                count(*) OVER (PARTITION BY user_name) AS in_all
            FROM {events}
            WINDOW so_far AS (PARTITION BY user_name ORDER BY {order_by} ROWS UNBOUNDED PRECEDING))
        WHERE event_count % {trigger_count} = 0 OR ({flush} AND event_count = in_all))"""


MESSAGE_TEXT = r"regexp_replace(try(decode(payload)), '\r?\n\z', '')"
TOTALS = "count(*) AS event_count, sum(score)::BIGINT AS total_score"
CURRENT_MODEL = (
    "(SELECT * FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1)"
)

VALID_RECORDS = f"""(
    SELECT * REPLACE (class_label::INT AS class_label) FROM patient_records
    WHERE class_label IN (0, 1) AND {format_per_feature("isfinite(@)", " AND ")})"""

REQUESTS = f"""(
    SELECT request_id, {utc("received_at")} AS received_at, model_name, {records("body")} AS records
    FROM (SELECT DISTINCT * FROM scoring_requests))"""

REQUEST_RECORDS = f"""(
    SELECT * EXCLUDE (record), {format_per_feature("(record ->> '@')::DOUBLE AS @")}
    FROM (
        SELECT request_id, received_at, model_name, unnest(records) AS record,
            generate_subscripts(records, 1)::INT AS record_no
        FROM {REQUESTS}))"""
