"""Sparse linear text models trained with follow-the-regularised-leader (FTRL) and elastic-net regularisation.

The update rule is FTRL-Proximal (McMahan et al., 2013), distributed by iterative parameter mixing (McDonald et al.,
2010): in each epoch, every shard of the sample trains from the shared state and Spark averages the updated coordinates.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.words import run_starts
from forecourt.llm.workers import SLICE_ROWS, ColumnBatch, map_groups

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with `count` rows and `NUM_FEATURES` columns."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, count: int, rows: np.ndarray, columns: np.ndarray) -> Self:
        """Build a count matrix from (row, column) pairs. A slice has few enough rows to pack each pair into 32 bits."""
        if count > SLICE_ROWS:
            raise ValueError(f"At most {SLICE_ROWS} rows are counted at once")
        pairs = np.sort(
            rows.astype(np.uint32, copy=False) << FEATURE_BITS
            | columns.astype(np.uint32, copy=False)
        )
        starts = run_starts(pairs)
        unique_pairs = pairs[starts].astype(np.intp)
        return cls(
            count,
            unique_pairs >> FEATURE_BITS,
            unique_pairs & (NUM_FEATURES - 1),
            np.diff(starts, append=len(pairs)),
        )

    def normalised(self, values: np.ndarray) -> Self:
        """Return a matrix with the same sparsity pattern and the given values, L2-normalised per row."""
        norms = np.sqrt(np.bincount(self.rows, values * values, self.count))
        return self._replace(values=values / np.maximum(norms, 1e-12)[self.rows])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each row of `weights`."""
        scores = [
            np.bincount(
                self.rows, self.values * output_weights[self.columns], self.count
            )
            for output_weights in weights
        ]
        return np.array(scores, float).reshape(len(weights), self.count).T


class Objective(NamedTuple):
    """A training objective: the feature extractor, model shape and loss gradient.

    Attributes:
        features: Converts texts to a sparse feature matrix.
        outputs: Number of scores per text.
        free_terms: Number of unregularised parameters besides the weights, such as intercepts.
        gradient: Maps scores, free terms and targets to per-row loss gradients with respect to scores and free terms.
    """

    features: Callable[[pa.Array], SparseRows]
    outputs: int
    free_terms: int
    gradient: Callable[
        [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
    ]


@dataclass(frozen=True)
class FtrlTrainer:
    """A distributed FTRL-Proximal trainer.

    Attributes:
        rate, smoothing: The per-coordinate learning rate is ``rate / (smoothing + sqrt(sum of squared gradients))``.
        l1, l2: Elastic-net penalties. A weight is exactly zero while its accumulated gradient ``|z|`` is below `l1`.
        epochs: Number of rounds of per-shard training and averaging.
        shard_rows: Number of examples per task. Smaller shards are oversampled to this size.
        batch_rows: Number of examples per mini-batch.
    """

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2
    shard_rows: int = 2500
    batch_rows: int = 16

    def fit(
        self, examples: DataFrame, sample_size: int, objective: Objective
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on about `sample_size` rows of a `LabelledSample`. Return the weights (one row per output) and free terms."""
        num_weights = objective.outputs * NUM_FEATURES
        state = np.zeros((2, num_weights + objective.free_terms), np.float32)
        shard_id = F.pmod(
            F.xxhash64("draw"), F.lit(max(1, ceil(sample_size / self.shard_rows)))
        )
        for epoch in range(self.epochs):
            train_shard = partial(self._learn, objective, state, epoch)
            updates_df = map_groups(
                examples.withColumn("shard", shard_id),
                ["shard"],
                train_shard,
                "at long, z float, n float",
            )
            averaged = (
                updates_df.groupBy("at")
                .agg(F.avg("z").alias("z"), F.avg("n").alias("n"))
                .toArrow()
            )
            state[:, averaged["at"].to_numpy()] = (
                averaged["z"].to_numpy(),
                averaged["n"].to_numpy(),
            )
        params = self._leader(*state, np.arange(state.shape[1]) < num_weights)
        return (
            params[:num_weights]
            .reshape(objective.outputs, NUM_FEATURES)
            .astype(np.float32),
            params[num_weights:],
        )

    def _leader(
        self, z: np.ndarray, n: np.ndarray, is_penalised: np.ndarray
    ) -> np.ndarray:
        """Solve for the parameters that minimise the cumulative loss plus the penalties.

        `z` is the per-coordinate sum of adjusted gradients and `n` is the sum of squared gradients.
        """
        soft_thresholded = np.sign(z) * np.maximum(
            np.abs(z) - self.l1 * is_penalised, 0
        )
        return -soft_thresholded / (
            (self.smoothing + np.sqrt(n)) / self.rate + self.l2 * is_penalised
        )

    def _learn(
        self,
        objective: Objective,
        shared_state: np.ndarray,
        epoch: int,
        shard: pa.Table,
    ) -> ColumnBatch:
        state = shared_state.copy()
        shard = shard.sort_by([("draw", "ascending"), ("target", "ascending")])
        texts = shard["text"].combine_chunks()
        targets = shard["target"].to_numpy()
        sample_weights = shard["weight"].to_numpy() / np.mean(shard["weight"])
        shuffled_indices = np.resize(
            np.random.default_rng(epoch).permutation(len(shard)),
            max(len(shard), self.shard_rows),
        )
        for batch in np.array_split(
            shuffled_indices, ceil(len(shuffled_indices) / self.batch_rows)
        ):
            self._step(
                objective,
                state,
                objective.features(texts.take(batch)),
                targets[batch],
                sample_weights[batch],
            )
        updated_indices = np.flatnonzero((state != shared_state).any(axis=0))
        return {
            "at": updated_indices,
            "z": state[0, updated_indices],
            "n": state[1, updated_indices],
        }

    def _step(
        self,
        objective: Objective,
        state: np.ndarray,
        batch: SparseRows,
        targets: np.ndarray,
        sample_weights: np.ndarray,
    ) -> None:
        """Update `state` in place for the features present in the batch and for the free terms."""
        active_features, local_columns = np.unique(batch.columns, return_inverse=True)
        weight_indices = (
            np.arange(objective.outputs)[:, None] * NUM_FEATURES + active_features
        )
        param_indices = np.concatenate(
            [
                weight_indices.ravel(),
                np.arange(objective.outputs * NUM_FEATURES, state.shape[1]),
            ]
        )
        z, n = state[:, param_indices]
        params = self._leader(z, n, param_indices < objective.outputs * NUM_FEATURES)

        scores = batch._replace(columns=local_columns).dot(
            params[: weight_indices.size].reshape(weight_indices.shape)
        )
        score_grads, free_term_grads = objective.gradient(
            scores, params[weight_indices.size :], targets
        )
        weight_grads = [
            np.bincount(
                local_columns, batch.values * (grad * sample_weights)[batch.rows]
            )
            for grad in score_grads.T
        ]
        gradient = np.concatenate([*weight_grads, sample_weights @ free_term_grads])

        sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.rate
        state[:, param_indices] = z + gradient - sigma * params, n + gradient**2


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
