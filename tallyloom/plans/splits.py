"""Deterministic splits of `patient_lines` and `text_lines`."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.jobs import split as jobs
from tallyloom.plans import sql
from tallyloom.plans.common import scratch_path
from tallyloom.session import repartition_if_needed
from tallyloom.sources.tables import read_table


def job_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient line's bucket and train/test assignment."""
    lines = repartition_if_needed(read_table(spark, data_dir, "patient_lines"))
    report = jobs.split_train_test(spark, lines, scratch_path(spark, "split"))
    return report[jobs.ASSIGNED_OUTPUT].select("line_id", "bucket", "split_name")


JOB_SPLIT_SQL = f"""
SELECT line_id, ({sql.checksum("line")} % 10)::INT AS bucket,
    if(bucket < 8, 'train', 'test') AS split_name
FROM patient_lines"""


def ratio_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text line's checksum and assignment in a 70/15/15 train/validation/test split."""
    lines = repartition_if_needed(
        read_table(spark, data_dir, "text_lines").drop("arrived_at")
    )
    split_names = ("train", "validation", "test")
    ratio = (14, 3, 3)
    report = jobs.split_lines(
        spark, lines, scratch_path(spark, "split"), split_names, ratio
    )
    return report[jobs.ASSIGNED_OUTPUT].select(
        "file_id", "line_no", "checksum", "split_no"
    )


RATIO_SPLIT_SQL = f"""
SELECT file_id, line_no, {sql.checksum("line")} AS checksum,
    CASE WHEN checksum % 20 < 14 THEN 0 WHEN checksum % 20 < 17 THEN 1 ELSE 2 END AS split_no
FROM text_lines"""
