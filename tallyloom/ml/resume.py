"""Reproducible continued training of a saved network with full-batch Adam."""

import json
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyloom import storage
from tallyloom.ml.blocks import Blocks
from tallyloom.ml.features import LABELLED_COLUMNS
from tallyloom.ml.network import Adam, Network
from tallyloom.session import register_module_by_value, count_input_partitions

register_module_by_value(__name__)

LEARNING_RATE = 0.001


class StepReport(NamedTuple):
    """The mean loss and L2 norm of the weights after a step; step 0 is the initial state."""

    step_no: int
    loss: float
    weight_norm: float


def _compute_loss_and_gradient(
    network: Network, blocks: Iterator[np.ndarray]
) -> np.ndarray:
    """Return the row count, summed loss and summed gradient as one flat array."""
    totals = np.zeros(2 + network.values.size)
    for block in blocks:
        loss, gradient = network.loss_and_gradient(block)
        totals += np.concatenate([[len(block), loss], gradient])
    return totals


def _save_checkpoint(
    spark: SparkSession,
    checkpoint_dir: str,
    network: Network,
    adam: Adam,
    history: list[StepReport],
) -> None:
    arrays = [array.tolist() for array in (network.values, adam.mean, adam.square)]
    state = json.dumps({"arrays": arrays, "history": history})
    storage.write_text_atomic(
        spark, checkpoint_dir, f"step-{adam.step_no:06d}.json", state
    )


def _load_checkpoint(
    spark: SparkSession, checkpoint_dir: str, initial_network: Network
) -> tuple[Network, Adam, list[StepReport]]:
    file_names = storage.list_child_names(spark, checkpoint_dir)
    if not file_names:
        return initial_network, Adam(), []
    state = json.loads(storage.read_text_file(spark, checkpoint_dir, file_names[-1]))
    params, first_moment, second_moment = map(np.array, state["arrays"])
    history = [StepReport(*report) for report in state["history"]]
    return (
        initial_network.with_values(params),
        Adam(len(history), first_moment, second_moment),
        history,
    )


def continue_training(
    df: DataFrame,
    initial_network: Network,
    steps: int,
    checkpoint_dir: str,
    learning_rate: float = LEARNING_RATE,
) -> tuple[Network, list[StepReport]]:
    """Run Adam steps on the exact mean gradient over all valid, unscaled rows.

    A checkpoint is written to `checkpoint_dir` after each step, and later calls resume from it.
    For empty input, the network is returned unchanged with an empty history.
    """
    spark = df.sparkSession
    if df.isEmpty():
        return initial_network, []
    network, adam, history = _load_checkpoint(spark, checkpoint_dir, initial_network)
    weighted_df = df.withColumn("weight", lit(1))
    with Blocks(
        weighted_df, [*LABELLED_COLUMNS, "weight"], count_input_partitions(df)
    ) as blocks:
        while True:
            totals = blocks.sum(partial(_compute_loss_and_gradient, network))
            loss, gradient = float(totals[1] / totals[0]), totals[2:] / totals[0]
            history.append(
                StepReport(adam.step_no, loss, float(np.linalg.norm(network.values)))
            )
            if adam.step_no >= steps:
                return network, history
            network = adam.step(network, gradient, learning_rate)
            _save_checkpoint(spark, checkpoint_dir, network, adam, history)
