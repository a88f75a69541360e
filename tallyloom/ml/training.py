"""Distributed training of the classifier by iterative parameter mixing.

In each epoch, every task runs mini-batch Adam over its own shard, starting from the shared weights,
and the results are averaged (McDonald, Hall and Mann, 2010). This gives many updates per scan of
the data, whereas a full-batch method gives one. MLlib's perceptron is not used because it has no
ReLU activation, so its models would be incompatible with the saved ones.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence, xxhash64

from tallyloom.ml.blocks import Blocks
from tallyloom.ml.features import (
    FEATURES,
    LABELLED_COLUMNS,
    EmptyTrainingDataError,
    ScalingStats,
    compute_magnitude_bin_stats,
)
from tallyloom.ml.network import Adam, Network
from tallyloom.session import register_module_by_value

register_module_by_value(__name__)

# Hidden layer widths of the default network.
HIDDEN_WIDTHS = (12, 8)
FOLD_COLUMN = "fold_no"

# Duplicates of a row are split into at most this many weighted rows per shard.
PIECES_PER_SHARD = 2_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The same config and data give the same model on any cluster.

    Rows are split into `shards` partitions with one task each; increase `shards` and `batch_rows`
    for large tables. `learning_rate` is multiplied by `rate_decay` after each epoch. Training ends
    after `max_passes` epochs, or stops early when `patience` consecutive epochs each fail to
    reduce the loss by the fraction `min_improvement`.

    Features are not clipped, so a network sees the same inputs in training and scoring. The
    `outlier_share` in each tail of a feature is excluded from its scaling statistics. Rows more
    than `max_deviations` from the mean are down-weighted proportionally so that they cannot
    dominate an update.
    """

    shards: int = 8
    batch_rows: int = 32
    learning_rate: float = 0.02
    rate_decay: float = 1.0
    max_passes: int = 150
    min_improvement: float = 0.005
    patience: int = 2
    outlier_share: float = 0.02
    max_deviations: float = 20.0

    def __post_init__(self):
        if min(self.shards, self.batch_rows, self.max_passes, self.patience) < 1:
            raise ValueError("shards, batch rows, passes and patience must be positive")


@dataclass(frozen=True)
class NetworkSpec:
    """The hidden layer widths, held-out `fold_no` and random seed of a network to train."""

    hidden_widths: tuple[int, int] = HIDDEN_WIDTHS
    held_out_fold: int | None = None
    seed: int = 0


@dataclass(frozen=True)
class _TrainingState:
    network: Network
    means: np.ndarray
    factors: np.ndarray
    held_out_fold: int | None
    best_loss: float = math.inf
    stalled_passes: int = 0


class _ShardTrainer:
    """Mini-batch Adam for one network over the rows of one shard."""

    def __init__(self, state: _TrainingState, schedule: TrainingConfig, pass_no: int):
        self.trainee = state
        self.schedule = schedule
        self.rate = schedule.learning_rate * schedule.rate_decay**pass_no
        self.network = state.network
        self.adam = Adam()
        self.weight = self.loss = 0.0
        self.waiting = np.empty((0, len(state.means) + 2))

    def feed(self, block: np.ndarray) -> None:
        """Buffer rows of `features..., label, weight, fold` and train on each full mini-batch."""
        rows = block[block[:, -1] != self.trainee.held_out_fold, :-1]
        rows[:, :-2] = (rows[:, :-2] - self.trainee.means) * self.trainee.factors
        max_z_scores = np.abs(rows[:, :-2]).max(axis=1)
        rows[:, -1] /= np.maximum(max_z_scores / self.schedule.max_deviations, 1)
        # Drop extreme outliers: their weight is effectively zero and their sums could overflow.
        self.waiting = np.concatenate([self.waiting, rows[max_z_scores < 1e150]])
        while len(self.waiting) >= self.schedule.batch_rows:
            self._step()

    def finish(self) -> np.ndarray:
        """Flush the buffer and return the shard's weight, summed loss and weighted parameters."""
        if len(self.waiting):
            self._step()
        return np.concatenate(
            [[self.weight, self.loss], self.weight * self.network.values]
        )

    def _step(self) -> None:
        batch, self.waiting = np.split(self.waiting, [self.schedule.batch_rows])
        loss, gradient = self.network.loss_and_gradient(batch)
        self.network = self.adam.step(
            self.network, gradient / self.schedule.batch_rows, self.rate
        )
        self.weight += batch[:, -1].sum()
        self.loss += loss


def _train_shard(
    trainees: list[_TrainingState],
    schedule: TrainingConfig,
    pass_no: int,
    blocks: Iterator[np.ndarray],
) -> np.ndarray:
    trainers = [_ShardTrainer(state, schedule, pass_no) for state in trainees]
    for block in blocks:
        for trainer in trainers:
            trainer.feed(block)
    return np.concatenate([trainer.finish() for trainer in trainers])


def _train_epoch(
    blocks: Blocks,
    trainees: list[_TrainingState],
    schedule: TrainingConfig,
    pass_no: int,
) -> Iterator[_TrainingState]:
    """Yield each network's state after one shared scan. Early-stopped networks are unchanged."""
    active_states = [
        state for state in trainees if state.stalled_passes < schedule.patience
    ]
    totals = blocks.sum(partial(_train_shard, active_states, schedule, pass_no))
    for state in trainees:
        if state.stalled_passes < schedule.patience:
            model_totals, totals = np.split(totals, [2 + state.network.values.size])
            loss = model_totals[1] / model_totals[0]
            params = model_totals[2:] / model_totals[0]
            has_improved = loss < (1 - schedule.min_improvement) * state.best_loss
            state = replace(
                state,
                network=state.network.with_values(params),
                best_loss=min(loss, state.best_loss),
                stalled_passes=0 if has_improved else state.stalled_passes + 1,
            )
        yield state


def _shard_rows(df: DataFrame, num_shards: int) -> DataFrame:
    """Hash-partition rows by content so that the shards are independent of input order.

    Duplicates are counted first, then salted to spread their weight across shards and avoid skew.
    """
    group_cols = [*LABELLED_COLUMNS, FOLD_COLUMN]
    num_salts = least("copies", lit(num_shards * PIECES_PER_SHARD))
    return (
        df.groupBy(*group_cols)
        .agg(count("*").alias("copies"))
        .withColumn("piece", explode(sequence(lit(1), num_salts)))
        .select(
            *group_cols,
            (col("copies") / num_salts).alias("weight"),
            xxhash64(*LABELLED_COLUMNS, "piece").alias("lot"),
        )
        .repartition(num_shards, "lot")
        .sortWithinPartitions("lot", FOLD_COLUMN)
    )


def fit_networks(
    df: DataFrame,
    specs: Sequence[NetworkSpec],
    schedule: TrainingConfig = TrainingConfig(),
) -> list[Network]:
    """Train several networks on valid rows, sharing every scan among them.

    Features are standardised for training. The scaling is folded into the first layer, so the
    networks take raw features. Each network is independent of the other specs and of its own
    held-out rows.
    """
    if FOLD_COLUMN not in df.columns:
        df = df.withColumn(FOLD_COLUMN, lit(0))
    bin_stats = compute_magnitude_bin_stats(df, FOLD_COLUMN)
    train_stats = [
        bin_stats[bin_stats[FOLD_COLUMN] != spec.held_out_fold] for spec in specs
    ]
    if any(stats.empty for stats in train_stats):
        raise EmptyTrainingDataError("there are no usable rows to train on")

    scalings = [
        ScalingStats.without_outliers(stats, schedule.outlier_share)
        for stats in train_stats
    ]
    states = [
        _TrainingState(
            Network.initial((len(FEATURES), *spec.hidden_widths, 1), spec.seed),
            np.array(scaling.means),
            scaling.factors,
            spec.held_out_fold,
        )
        for spec, scaling in zip(specs, scalings)
    ]
    sharded_df = _shard_rows(df, schedule.shards)
    with Blocks(
        sharded_df, [*LABELLED_COLUMNS, "weight", FOLD_COLUMN], schedule.shards
    ) as blocks:
        for epoch in range(schedule.max_passes):
            if all(state.stalled_passes >= schedule.patience for state in states):
                break
            states = list(_train_epoch(blocks, states, schedule, epoch))
    return [state.network.with_scaling(state.means, state.factors) for state in states]


def fit_network(df: DataFrame, schedule: TrainingConfig = TrainingConfig()) -> Network:
    """Train the default network on valid rows."""
    return fit_networks(df, [NetworkSpec()], schedule)[0]
