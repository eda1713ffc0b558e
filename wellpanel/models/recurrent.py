"""Distributed training of the LSTM sequence model by model averaging.

Each epoch has several phases. In each phase, every replica starts from the same weights and optimizer state and runs
Adam over its own blocks in batches of 64. The results are averaged, weighted by example count (McDonald, Hall and Mann,
2010). The replica count depends only on the row count, so the model is the same on any cluster. Tasks are independent
within a phase, so failed tasks can be retried, and each epoch is checkpointed, so an interrupted job can resume.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpanel.models import lstm
from wellpanel.models.training import Adam, Epoch, mean_errors
from wellpanel.models.windows import (
    NUMERIC_INPUTS,
    WindowInputs,
    Windows,
    WindowShape,
    dealt_out,
    read_examples,
)
from wellpanel.operators.reduction import reduce_partitions
from wellpanel.schema import RATES
from wellpanel.sources import folders
from wellpanel.sources.tables import create_small_table, write_table
from wellpanel.sources.workspace import materialize

DROPOUT = 0.2
BATCH_SIZE = 64
SEED = 42
PHASES_PER_EPOCH = 3
TASK_ROWS = 250_000
NETWORK_BYTES_SETTING = "spark.wellpanel.networkBytes"

# The replica count is about sqrt(row count / this value), so it grows at the same rate as the steps per replica.
_ROWS_PER_SQUARED_REPLICA = 800
# Small blocks balance the load across replicas and mix more wells into each batch.
_BLOCK_ROWS = 128
# Every replica holds the full network and its optimizer state, which takes 6 KB per label.
_MAX_STATE_BYTES = 256 * 2**20
_EPOCH_SCHEMA = (
    "state binary, train_errors array<double>, validation_errors array<double>"
)


def train_epochs(prepared_df: DataFrame, inputs: WindowInputs) -> Iterator[Epoch]:
    """Yield training epochs over a prepared panel indefinitely, checkpointing each under ``inputs.folder``.

    Epochs checkpointed by an incomplete model version for the same data and window shape are loaded, not retrained.
    """
    spark = prepared_df.sparkSession
    state_bytes = Adam.state_bytes(
        lstm.weight_count(len(NUMERIC_INPUTS), inputs.indicators)
    )
    if state_bytes > int(spark.conf.get(NETWORK_BYTES_SETTING, str(_MAX_STATE_BYTES))):
        raise ValueError(
            f"A network for {inputs.indicators} labels takes {state_bytes} bytes in every task; "
            f"raise {NETWORK_BYTES_SETTING} or use the pooled learner"
        )
    row_count, content_hash = prepared_df.selectExpr(
        "count(*)", "hex(coalesce(bit_xor(xxhash64(*)), 0))"
    ).first()
    checkpoint_subdir = (
        f"epochs-{inputs.shape.lookback}-{inputs.shape.horizon}-{content_hash}"
    )
    incomplete_versions = folders.list_incomplete_versions(
        spark, inputs.folder.rsplit("/", 1)[0]
    )
    num_replicas = math.isqrt(row_count // _ROWS_PER_SQUARED_REPLICA) + 1
    blocks_df = materialize(inputs.training_blocks(prepared_df, _BLOCK_ROWS))
    phase_id = F.pmod(F.xxhash64("block", "well_id"), PHASES_PER_EPOCH)
    # Unlike a Parquet table, a Spark checkpoint preserves partitioning and row order, which the windows rely on.
    phase_dfs = [
        dealt_out(blocks_df.filter(phase_id == index), num_replicas).checkpoint()
        for index in range(PHASES_PER_EPOCH)
    ]
    all_blocks_df = dealt_out(blocks_df, num_replicas).checkpoint()

    optimizer = Adam.starting_from(
        lstm.initial_weights(len(NUMERIC_INPUTS), inputs.indicators, SEED)
    )
    for epoch in count():
        epoch_path, *previous_paths = (
            f"{version}/{checkpoint_subdir}/{epoch + 1}"
            for version in (inputs.folder, *incomplete_versions)
        )
        if resume_path := next(
            (path for path in previous_paths if folders.is_complete(spark, path)), None
        ):
            state, *errors = (
                spark.read.schema(_EPOCH_SCHEMA).parquet(resume_path).first()
            )
            optimizer = Adam(np.frombuffer(state, np.float32))
        else:
            optimizer, train_errors = _train_epoch(
                phase_dfs, inputs.shape, optimizer, epoch
            )
            errors = train_errors, _compute_validation_errors(
                all_blocks_df, inputs.shape, optimizer.weights
            )
            write_table(
                create_small_table(
                    spark, [(optimizer.state.tobytes(), *errors)], _EPOCH_SCHEMA
                ),
                epoch_path,
            )
            folders.mark_complete(spark, epoch_path)
        yield Epoch(optimizer.weights, *map(np.array, errors))


def predict(weights: np.ndarray, windows: Windows) -> np.ndarray:
    """Predict the scaled rates for each window."""
    weights = weights.astype(np.float32, copy=False)
    predictions = np.zeros((len(windows.starts), len(RATES)))
    buffers = lstm.Buffers(weights.dtype)
    for batch in _iter_batches(np.arange(len(predictions))):
        predictions[batch] = lstm.outputs(
            weights, *_build_sequences(windows.take(batch)), buffers
        )
    return predictions


def _train_epoch(
    phase_dfs: Sequence[DataFrame], shape: WindowShape, optimizer: Adam, epoch: int
) -> tuple[Adam, np.ndarray]:
    """Run all phases of one epoch, and return the updated optimizer and the mean squared training errors."""
    total_examples = 0
    squared_errors = np.zeros(len(RATES))
    for index, blocks_df in enumerate(phase_dfs):
        totals = _train_phase(blocks_df, shape, optimizer, seed=(SEED, epoch, index))
        (num_examples,), phase_errors, weighted_state = np.split(
            totals, [1, 1 + len(RATES)]
        )
        total_examples = total_examples + num_examples
        squared_errors = squared_errors + phase_errors
        if num_examples:
            optimizer = Adam((weighted_state / num_examples).astype(np.float32))
    return optimizer, mean_errors(squared_errors, total_examples)


def _train_phase(
    blocks_df: DataFrame,
    shape: WindowShape,
    initial_optimizer: Adam,
    seed: tuple[int, ...],
) -> np.ndarray:
    """Train one phase and return the example count, squared errors and count-weighted final state, summed over replicas."""
    broadcast_state = blocks_df.sparkSession.sparkContext.broadcast(
        initial_optimizer.state
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        optimizer = Adam(broadcast_state.value.copy())
        num_examples = 0
        squared_errors = np.zeros(len(RATES))
        weights = optimizer.weights
        buffers = lstm.Buffers(optimizer.weights.dtype)
        for windows, targets, is_validation in read_examples(batches, shape):
            for batch in _iter_batches(rng.permutation(np.flatnonzero(~is_validation))):
                dropout_mask = (
                    rng.random((len(batch), lstm.UNITS)) >= DROPOUT
                ) / np.float32(1 - DROPOUT)
                sequences = _build_sequences(windows.take(batch))
                errors, gradient = lstm.errors_and_gradient(
                    weights, *sequences, targets[batch], dropout_mask, buffers
                )
                optimizer.step(gradient)
                num_examples += len(batch)
                squared_errors += (errors**2).sum(axis=0)
        return np.concatenate(
            [
                [num_examples],
                squared_errors,
                num_examples * optimizer.state.astype(np.float64),
            ]
        )

    totals = reduce_partitions(
        blocks_df, train_partition, (1 + len(RATES) + len(initial_optimizer.state),)
    )
    broadcast_state.destroy()
    return totals


def _compute_validation_errors(
    blocks_df: DataFrame, shape: WindowShape, weights: np.ndarray
) -> np.ndarray:
    broadcast_weights = blocks_df.sparkSession.sparkContext.broadcast(weights)

    def evaluate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(1 + len(RATES))
        for windows, targets, is_validation in read_examples(batches, shape):
            errors = (
                predict(broadcast_weights.value, windows.take(is_validation))
                - targets[is_validation]
            )
            totals += [len(errors), *(errors**2).sum(axis=0)]
        return totals

    totals = reduce_partitions(blocks_df, evaluate_partition, (1 + len(RATES),))
    broadcast_weights.destroy()
    return mean_errors(totals[1:], totals[0])


def _iter_batches(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + BATCH_SIZE]
        for start in range(0, len(indices), BATCH_SIZE)
    )


def _build_sequences(windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    return (
        windows.numbers[windows.rows()].astype(np.float32),
        windows.hot_positions[windows.rows()],
    )
