"""Training and inference for small dense regression networks, which MLlib does not provide.

Training is data-parallel. Spark first aggregates the data to one row per feature combination, with its count and mean
label, which leaves the squared-error gradient unchanged. Each task then trains a local copy of the weights on its
shard of those rows, and the copies are averaged after every pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.ml.features import to_feature_matrix, score_rows
from tidewater.storage.scratch import materialize

# MAX_SHARDS limits the number of weight copies collected to the driver after each pass.
MIN_SHARDS = 4
MAX_SHARDS = 1_024
ROWS_PER_SHARD = 50_000
_MINIBATCH_ROWS = 256


@dataclass(frozen=True)
class BatchNorm:
    """Inference-time batch normalisation. Each parameter is a scalar or has one value per unit."""

    gamma: ArrayLike
    beta: ArrayLike
    mean: ArrayLike
    variance: ArrayLike
    epsilon: float = 0.001

    def __call__(self, values: np.ndarray) -> np.ndarray:
        return (values - self.mean) * self.gamma / np.sqrt(
            np.add(self.variance, self.epsilon)
        ) + self.beta


@dataclass(frozen=True)
class Dense:
    """A fully connected layer with `weights` of shape (inputs, units), followed by optional ReLU and `norm`."""

    weights: np.ndarray
    bias: np.ndarray
    rectify: bool = True
    norm: BatchNorm | None = None

    def __post_init__(self):
        output_shape = np.shape(self.weights)[1:]
        if len(output_shape) != 1 or np.shape(self.bias) != output_shape:
            raise ValueError(
                f"weights {np.shape(self.weights)} and bias {np.shape(self.bias)} do not fit"
            )
        norm_params = (
            (self.norm.gamma, self.norm.beta, self.norm.mean, self.norm.variance)
            if self.norm
            else ()
        )
        if any(np.shape(values) not in ((), output_shape) for values in norm_params):
            raise ValueError(
                f"the normalisation values do not fit {output_shape[0]} units"
            )

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        outputs = inputs @ self.weights + self.bias
        outputs = np.maximum(outputs, 0) if self.rectify else outputs
        return self.norm(outputs) if self.norm else outputs


@dataclass(frozen=True)
class Network:
    """A feedforward network that maps the named feature columns to a single output."""

    features: Sequence[str]
    layers: Sequence[Dense]

    def __post_init__(self):
        actual_dims = [len(self.features), *(len(layer.bias) for layer in self.layers)]
        expected_dims = [*(len(layer.weights) for layer in self.layers), 1]
        if actual_dims != expected_dims:
            raise ValueError(
                f"features and layers give {actual_dims} values, but layers and output take {expected_dims}"
            )

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the prediction for each row of a feature matrix."""
        for layer in self.layers:
            x = layer(x)
        return x[:, 0]

    def transform(self, df: DataFrame, output_col: str = "estimate") -> DataFrame:
        """Add a column with the network's prediction for each row."""
        return score_rows(df, self.features, self.predict, output_col)


def _unpack_layers(parameters: np.ndarray, widths: Sequence[int]) -> list[Dense]:
    """Build ReLU hidden layers and a linear output layer as views into a flat parameter vector."""
    layers = []
    for layer_number, (inputs, units) in enumerate(pairwise(widths), start=2):
        block, parameters = np.split(parameters, [(inputs + 1) * units])
        layers.append(
            Dense(
                block[:-units].reshape(inputs, units),
                block[-units:],
                rectify=layer_number < len(widths),
            )
        )
    return layers


def _init_parameters(widths: Sequence[int], seed: int) -> np.ndarray:
    """Initialise random weights, scaled and shifted so that every unit is active for most inputs in [0, 1]."""
    rng = np.random.default_rng(seed)
    parameters = rng.normal(
        size=sum((inputs + 1) * units for inputs, units in pairwise(widths))
    )
    activations = rng.uniform(size=(_MINIBATCH_ROWS, widths[0]))
    for layer in _unpack_layers(parameters, widths):
        layer.weights[:] *= (1 if layer.rectify else 0.1) / (
            activations @ layer.weights
        ).std(axis=0)
        layer.bias[:] = layer.bias / 2 * layer.rectify - (
            activations @ layer.weights
        ).mean(axis=0)
        activations = layer(activations)
    return parameters


def _compute_gradient(
    layers: Sequence[Dense], x: np.ndarray, y: np.ndarray, sample_weight: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the weighted squared error, in the same layout as the parameter vector."""
    activations = [x]
    for layer in layers:
        activations.append(layer(activations[-1]))
    error = (activations.pop() - y[:, None]) * (sample_weight / sample_weight.sum())[
        :, None
    ]
    gradients = []
    for layer, layer_input in zip(reversed(layers), reversed(activations)):
        gradients += [error.sum(axis=0), (layer_input.T @ error).ravel()]
        error = (error @ layer.weights.T) * (layer_input > 0)
    return np.concatenate(gradients[::-1])


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    start: np.ndarray,
    widths: Sequence[int],
    rate: float,
    steps: int,
) -> Iterator[pa.RecordBatch]:
    """Run Adam on each Arrow batch of a task's partition, then yield the updated parameters and the sample count."""
    parameters = start.copy()
    first_moment = np.zeros_like(start)
    second_moment = np.zeros_like(start)
    layers = _unpack_layers(parameters, widths)
    step = 0
    sample_count = 0.0
    for batch in batches:
        matrix = to_feature_matrix(batch, batch.schema.names)
        num_minibatches = math.ceil(len(matrix) / _MINIBATCH_ROWS)
        sample_count += matrix[:, -1].sum()
        for step in range(step + 1, step + 1 + max(steps, num_minibatches)):
            minibatch = matrix[step % num_minibatches :: num_minibatches]
            gradient = _compute_gradient(
                layers, minibatch[:, :-2], minibatch[:, -2], minibatch[:, -1]
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameters -= (
                rate * first_moment / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    yield pa.record_batch({"parameters": [parameters], "rows": [sample_count]})


def train_network(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    hidden_units: Sequence[int],
    passes: int = 10,
    steps_per_pass: int = 80,
    learning_rate: float = 0.02,
    seed: int = 42,
) -> Network:
    """Train a network with squared-error loss. Features must be scaled to [0, 1] and have no missing values."""
    agg_exprs = F.expr(f"avg({label}) AS mean"), F.expr("double(count(*)) AS n")
    aggregated = materialize(train_df.groupBy(*features).agg(*agg_exprs))
    row_count, mean, stddev = aggregated.selectExpr(
        "count(*)", "sum(mean * n) / sum(n)", "stddev_pop(mean)"
    ).first()
    mean, stddev = mean or 0.0, stddev or 0.0
    num_shards = min(max(MIN_SHARDS, row_count // ROWS_PER_SHARD), MAX_SHARDS)
    standardised = aggregated.selectExpr(
        *features, f"(mean - ({mean!r}D)) / {stddev or 1.0!r}D AS mean", "n"
    )
    sharded = materialize(
        standardised.repartition(num_shards, *features).sortWithinPartitions(
            F.xxhash64(*features)
        )
    )

    widths = [len(features), *hidden_units, 1]
    parameters = _init_parameters(widths, seed)
    for pass_index in range(passes if stddev else 0):
        rate = learning_rate * (1 - pass_index / passes)
        train_fn = partial(
            _train_partition,
            start=parameters,
            widths=widths,
            rate=rate,
            steps=steps_per_pass,
        )
        shard_params, sample_counts = zip(
            *sharded.mapInArrow(
                train_fn, "parameters array<double>, rows double"
            ).collect()
        )
        parameters = np.average(shard_params, axis=0, weights=sample_counts)

    *hidden, output = _unpack_layers(parameters, widths)
    return Network(
        list(features),
        [*hidden, Dense(output.weights * stddev, output.bias * stddev + mean, False)],
    )
