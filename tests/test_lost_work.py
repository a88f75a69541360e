"""Test that results are unchanged after losing an executor's cached blocks and shuffle output."""

from pyspark.sql import DataFrameWriter

from tallyloom.ml.blocks import Blocks
from tallyloom.plans import activity, live_boards, training
from tests.support import assert_same_rows, run_sql


def lose_executor_data(spark):
    """Simulate executor loss by dropping all cached blocks and shuffle output, keeping lineage."""
    spark_env = spark._jsc.sc().env()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def lose_data_before(spark, monkeypatch, target, method_name):
    original = getattr(target, method_name)

    def call_after_executor_loss(*args, **kwargs):
        lose_executor_data(spark)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, method_name, call_after_executor_loss)


def test_recomputed_stateful_batch_is_not_double_counted(spark, data_root, monkeypatch):
    data_dir = str(data_root / "sf0.001")
    lose_data_before(spark, monkeypatch, DataFrameWriter, "save")
    panes = live_boards.user_scores_running(spark, data_dir).toArrow()
    assert_same_rows(panes, run_sql(data_dir, live_boards.USER_SCORES_RUNNING_SQL))


def test_chunked_windows_recompute_deterministically(spark, data_root):
    bouts_df = activity.activity_bouts(spark, str(data_root / "sf0.001"))
    expected = bouts_df.toArrow()
    lose_executor_data(spark)
    assert_same_rows(bouts_df.toArrow(), expected)


def test_training_produces_same_model_after_shard_loss(spark, data_root, monkeypatch):
    data_dir = str(data_root / "sf0.01")
    expected = training.job_train_csv(spark, data_dir).toArrow()
    lose_data_before(spark, monkeypatch, Blocks, "sum")
    assert_same_rows(training.job_train_csv(spark, data_dir).toArrow(), expected)
