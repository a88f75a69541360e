"""Queries over the CSV files of club fans in `fan_lines`."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs.fans import club_roster
from tallyloom.operators import fans
from tallyloom.operators.ingest import parse_fields_by_header
from tallyloom.plans import sql
from tallyloom.plans.common import scratch_path
from tallyloom.sources.files import read_csv_by_header
from tallyloom.sources.replay import restore_csv_files, with_archive_positions
from tallyloom.sources.tables import read_table


def _read_fans(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return parse_fields_by_header(
        read_table(spark, data_dir, "fan_lines"), columns, "file_id"
    )


def csv_header_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all fan CSV files into one DataFrame of string columns, using each file's own header."""
    input_dir = restore_csv_files(read_table(spark, data_dir, "fan_lines"))
    return with_archive_positions(
        read_csv_by_header(spark, [input_dir], fans.FAN_COLUMNS)
    )


_FAN_FIELDS = ", ".join(
    f"f[list_max([i FOR i IN range(1, len(h) + 1) IF trim(h[i], ' ') = '{name}'])] AS {name}"
    for name in fans.FAN_COLUMNS
)
CSV_HEADER_SCAN_SQL = f"""
WITH lines AS (SELECT *, {sql.csv_fields("line")} AS f FROM fan_lines)
SELECT file_id, line_no, {_FAN_FIELDS}
FROM lines LEFT JOIN (SELECT file_id, f AS h FROM lines WHERE line_no = 1) USING (file_id)
WHERE line_no != 1 AND line != ''"""


def classify_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fan's name and club label, dropping null names and unmatched clubs."""
    return fans.label_clubs(_read_fans(spark, data_dir, "name", "club"))


CLASSIFY_CLUB_SQL = f"""
SELECT * FROM (
    SELECT CASE WHEN lower(club) LIKE 'realmadrid%' THEN 'realmadrid'
        WHEN lower(club) LIKE 'b%' THEN 'barcelona' END AS club, name
    FROM ({CSV_HEADER_SCAN_SQL}))
WHERE club IS NOT NULL AND name IS NOT NULL"""


def names_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each club's sorted fan names, 1,000 per page, to support clubs of any size."""
    return fans.paginate_rosters(classify_club(spark, data_dir), names_per_page=1_000)


NAMES_BY_CLUB_SQL = f"""
SELECT club, (place - 1) // 1000 + 1 AS page, count(*) AS fan_count,
    string_agg(name, ', ' ORDER BY name) AS names
FROM (SELECT *, row_number() OVER (PARTITION BY club ORDER BY name) AS place
    FROM ({CLASSIFY_CLUB_SQL}))
GROUP BY ALL"""


def job_club_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the roster job and return the sorted list of fan names for each club."""
    input_dir = restore_csv_files(read_table(spark, data_dir, "fan_lines"))
    return club_roster(spark, [input_dir], scratch_path(spark, "rosters"))["rosters"]


JOB_CLUB_ROSTER_SQL = f"""
SELECT club, count(*) AS fan_count, string_agg(name, ', ' ORDER BY name) AS names
FROM ({CLASSIFY_CLUB_SQL}) GROUP BY club"""


def club_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fan count, mean salary and exact median salary per club."""
    return fans.compute_salary_stats(_read_fans(spark, data_dir, "club", "salary"))


CLUB_SALARY_STATS_SQL = f"""
SELECT club, count(*) AS fan_count, count(salary) AS salary_count, avg(salary) AS mean_salary,
    median(salary) AS median_salary
FROM (
    SELECT lower(trim(club, ' ')) AS club, {sql.number("salary")} AS salary
    FROM ({CSV_HEADER_SCAN_SQL}))
WHERE club != '' GROUP BY club"""
