"""Word counts over `text_lines`, `documents` and the `words` topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyloom.functions.text import ASCII_WORD, UNICODE_WORD
from tallyloom.jobs import words as jobs
from tallyloom.operators import words
from tallyloom.operators.scores import filter_not_null
from tallyloom.plans import sql
from tallyloom.plans.common import (
    archived_topic_address,
    parse_key_and_count,
    scratch_path,
    scratch_paths,
)
from tallyloom.session import create_empty_df, repartition_if_needed
from tallyloom.sources.replay import restore_days, restore_text_files
from tallyloom.sources.tables import read_table
from tallyloom.streaming.runner import StreamOptions


def _build_word_count_sql(pattern: str) -> str:
    return f"""
    SELECT word, count(*) AS word_count
    FROM (SELECT unnest(regexp_extract_all(line, {pattern})) AS word FROM text_lines)
    GROUP BY word"""


def _count_words(
    spark: SparkSession, data_dir: str, pattern: str = UNICODE_WORD
) -> DataFrame:
    return words.count_words(read_table(spark, data_dir, "text_lines"), pattern=pattern)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each Unicode word directly from `text_lines`."""
    return _count_words(spark, data_dir)


WORD_COUNT_SQL = _build_word_count_sql(sql.UNICODE_WORD)


def word_count_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each ASCII word directly from `text_lines`."""
    return _count_words(spark, data_dir, ASCII_WORD)


WORD_COUNT_ASCII_SQL = _build_word_count_sql(sql.ASCII_WORD)


def classify_word_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and report labels for words starting with `a` or `b`."""
    return words.label_words(_count_words(spark, data_dir))


CLASSIFY_WORD_PREFIX_SQL = f"""
SELECT *, 'Startwith' || upper(word[1]) || '_key' AS label
FROM ({WORD_COUNT_SQL}) WHERE word[1] IN ('a', 'A', 'b', 'B')"""


def prefix_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum word counts by prefix for words starting with `a` or `b`."""
    return words.prefix_totals(_count_words(spark, data_dir))


PREFIX_TOTALS_SQL = f"""
SELECT label, sum(word_count)::BIGINT AS total FROM ({CLASSIFY_WORD_PREFIX_SQL}) GROUP BY label"""


def _run_word_count_job(
    spark: SparkSession, data_dir: str, ascii_only: bool
) -> DataFrame:
    source = restore_text_files(read_table(spark, data_dir, "text_lines"))
    report = jobs.word_count(spark, source, scratch_path(spark, "counts"), ascii_only)
    return report["counts"].select(*parse_key_and_count("line", "word", "word_count"))


def job_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word-count job for Unicode words and return its `word: count` output lines."""
    return _run_word_count_job(spark, data_dir, ascii_only=False)


JOB_WORD_COUNT_SQL = (
    f"SELECT *, word || ': ' || word_count AS line FROM ({WORD_COUNT_SQL})"
)


def job_word_count_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word-count job for ASCII words and return its `word: count` output lines."""
    return _run_word_count_job(spark, data_dir, ascii_only=True)


JOB_WORD_COUNT_ASCII_SQL = f"""
SELECT *, word || ': ' || word_count AS line FROM ({WORD_COUNT_ASCII_SQL})"""


def job_prefix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of both prefix reports: all word counts and the totals for `a` and `b`."""
    source = restore_text_files(read_table(spark, data_dir, "text_lines"))
    report = jobs.prefix_report(
        spark, source, *scratch_paths(spark, "words", "prefixes")
    )
    counts, totals = (
        lines.select(
            lit(name).alias("report"), *parse_key_and_count("line", "label", "total")
        )
        for name, lines in report.outputs.items()
    )
    return counts.union(totals)


JOB_PREFIX_REPORT_SQL = f"""
SELECT *, label || ': ' || total AS line FROM (
    SELECT 'words' AS report, word AS label, word_count AS total FROM ({WORD_COUNT_SQL})
    UNION ALL SELECT 'prefixes', * FROM ({PREFIX_TOTALS_SQL}))"""


def job_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return an inverted index of the text files, with one row per word and file."""
    lines = repartition_if_needed(
        read_table(spark, data_dir, "text_lines").select("file_id", "line_no", "line")
    )
    return jobs.index_words(spark, lines, scratch_path(spark, "index"))["index"]


JOB_WORD_INDEX_SQL = f"""
SELECT word, file_id, count(*) AS occurrences, min(line_no) AS first_line,
    count(*) OVER (PARTITION BY word) AS file_count,
    count(*) / sum(count(*)) OVER (PARTITION BY file_id)
        * ln((SELECT count(DISTINCT file_id) FROM text_lines) / file_count) AS weight
FROM (SELECT *, unnest(regexp_extract_all(line, {sql.UNICODE_WORD})) AS word FROM text_lines)
GROUP BY word, file_id"""


def top_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 100 most frequent words and their cumulative share of its text."""
    documents = filter_not_null(
        read_table(spark, data_dir, "documents").select("lang", "text"), "lang"
    )
    return words.top_words(
        words.count_words(repartition_if_needed(documents), "lang", text="text"),
        "lang",
        100,
    )


TOP_WORDS_BY_LANGUAGE_SQL = f"""
SELECT lang, (row_number() OVER best)::INT AS place, word, word_count,
    sum(word_count) OVER best / sum(word_count) OVER (PARTITION BY lang) AS coverage
FROM (
    SELECT lang, word, count(*) AS word_count
    FROM (SELECT lang, unnest(regexp_extract_all(text, {sql.UNICODE_WORD})) AS word FROM documents)
    WHERE lang IS NOT NULL GROUP BY ALL)
WINDOW best AS (PARTITION BY lang ORDER BY word_count DESC, word)
QUALIFY place <= 100"""


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for words that make up at least 0.1% of all word occurrences."""
    return words.frequent_words(read_table(spark, data_dir, "text_lines"), one_in=1_000)


def word_count_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily word counts into a stored table in chronological order and return the result."""
    table_path = scratch_path(spark, "counts")
    counts = create_empty_df(spark, jobs.STORED_COUNT_SCHEMA)
    for day, lines in restore_days(read_table(spark, data_dir, "text_lines")):
        counts = jobs.load_word_counts(spark, lines, day, table_path)["counts"]
    return counts


WORD_COUNT_INCREMENTAL_SQL = f"""
SELECT word, sum(n)::BIGINT AS word_count, min(day) AS first_day, max(day) AS last_day,
    arg_max(n, day) AS last_day_count
FROM (
    SELECT word, day, count(*) AS n
    FROM (
        SELECT {sql.utc("arrived_at")}::DATE AS day,
            unnest(regexp_extract_all(line, {sql.UNICODE_WORD})) AS word
        FROM text_lines)
    GROUP BY ALL)
GROUP BY word"""


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word counts published for each five-minute window of the `words` topic."""
    paths = scratch_paths(spark, "topic", "counts")
    topic = archived_topic_address(data_dir, "words")
    return jobs.word_count_topics(spark, *paths, topic, options=StreamOptions("end"))[
        "counts"
    ]


WORD_COUNT_STREAM_SQL = f"""
SELECT window_start, word, count(*) AS word_count, word || ': ' || count(*) AS message
FROM (
    SELECT {sql.window_start(sql.utc("published_at"), 300)} AS window_start,
        unnest(regexp_extract_all(line, {sql.UNICODE_WORD})) AS word
    FROM {sql.messages("words")})
GROUP BY window_start, word"""
