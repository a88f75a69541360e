"""NumPy implementation of the classifier network and its Adam optimizer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tallyloom.session import register_module_by_value

register_module_by_value(__name__)

# Probabilities are clipped to [epsilon, 1 - epsilon] before taking the logarithm.
PROBABILITY_EPSILON = 1e-7

# Adam's decay rates and guard against division by zero (Kingma and Ba, 2015).
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPSILON = 1e-7


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


@dataclass(frozen=True, eq=False)
class Network:
    """A multilayer perceptron with ReLU hidden layers and a single sigmoid output.

    `values` is the flat parameter vector: each layer's weights, unit by unit, then its biases.
    """

    widths: tuple[int, ...]
    values: np.ndarray

    @classmethod
    def initial(cls, widths: Sequence[int], seed: int) -> Network:
        """Create a network with Glorot uniform weights and zero biases."""
        rng = np.random.default_rng(seed)
        params = []
        for fan_in, fan_out in pairwise(widths):
            limit = np.sqrt(6 / (fan_in + fan_out))
            params += [rng.uniform(-limit, limit, fan_in * fan_out), np.zeros(fan_out)]
        return cls(tuple(widths), np.concatenate(params))

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weights (one row per unit) and biases as views of `values`."""
        layer_params, offset = [], 0
        for fan_in, fan_out in pairwise(self.widths):
            bias_offset = offset + fan_in * fan_out
            weights = self.values[offset:bias_offset].reshape(fan_out, fan_in)
            layer_params.append(
                (weights, self.values[bias_offset : bias_offset + fan_out])
            )
            offset = bias_offset + fan_out
        return layer_params

    def with_values(self, values: np.ndarray) -> Network:
        """Return a network with the same architecture and the given parameters."""
        return Network(self.widths, values)

    def with_scaling(self, means: np.ndarray, factors: np.ndarray) -> Network:
        """Return a copy for raw features, folding `(x - means) * factors` into the first layer."""
        folded = self.with_values(self.values.copy())
        weights, biases = folded.layers()[0]
        weights *= factors
        biases -= weights @ means
        return folded

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row.

        Terms are summed sequentially because a matrix product may round identical rows differently.
        """
        activations = np.ascontiguousarray(features.T)
        for weights, biases in self.layers():
            pre_activations = sum(
                map(np.outer, weights.T, activations), biases[:, None]
            )
            activations = np.maximum(pre_activations, 0)
        return _sigmoid(pre_activations[0])

    def loss_and_gradient(self, rows: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the cross-entropy loss and its gradient as weighted sums over the rows.

        Each row is `features..., label, weight`. Probabilities are clipped for the loss only.
        """
        layers = self.layers()
        inputs = [rows[:, :-2]]
        labels = rows[:, -2]
        sample_weights = rows[:, -1]
        for weights, biases in layers:
            pre_activations = inputs[-1] @ weights.T + biases
            inputs.append(np.maximum(pre_activations, 0))
        probs = _sigmoid(pre_activations[:, 0])
        label_probs = np.where(labels == 1, probs, 1 - probs)
        loss = -sample_weights @ np.log(
            np.clip(label_probs, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
        )

        error = (sample_weights * (probs - labels))[:, None]
        gradients = []
        for (weights, _), activations in reversed(list(zip(layers, inputs))):
            gradients += [error.sum(axis=0), (error.T @ activations).ravel()]
            error = (error @ weights) * (activations > 0)
        return loss, np.concatenate(gradients[::-1])


@dataclass
class Adam:
    """Adam optimizer state: the step count and the first and second moment estimates."""

    step_no: int = 0
    mean: np.ndarray | float = 0.0
    square: np.ndarray | float = 0.0

    def step(
        self, network: Network, gradient: np.ndarray, learning_rate: float
    ) -> Network:
        """Apply one Adam step and return the updated network."""
        self.step_no += 1
        self.mean = ADAM_BETA1 * self.mean + (1 - ADAM_BETA1) * gradient
        self.square = ADAM_BETA2 * self.square + (1 - ADAM_BETA2) * gradient**2
        m_hat = self.mean / (1 - ADAM_BETA1**self.step_no)
        v_hat = self.square / (1 - ADAM_BETA2**self.step_no)
        return network.with_values(
            network.values - learning_rate * m_hat / (np.sqrt(v_hat) + ADAM_EPSILON)
        )
