"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 2000
_BATCH_ROWS = 256
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-3
#: Every nth example is held out from training to fit the temperature.
_CALIBRATION_EVERY = 5


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    #: Weights and bias of the hidden layer, then of the output layer.
    weights: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the standardised inputs, hidden activations and logits."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.layers(features)[-1] / self.temperature)


def fit_network(
    features: np.ndarray,
    targets: np.ndarray,
    feature_weights: np.ndarray | float = 1.0,
    seed: int = 0,
) -> Network:
    """Train and calibrate a network on targets in [0, 1]. With no examples, it always predicts 0.5.

    Each feature is scaled to the standard deviation given by `feature_weights`.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    hidden_weights = rng.normal(0, 0.1 * n_features**-0.5, (n_features, _HIDDEN_UNITS))
    weights = (
        hidden_weights,
        np.zeros(_HIDDEN_UNITS),
        np.zeros(_HIDDEN_UNITS),
        np.zeros(1),
    )
    if len(targets) == 0:
        return Network(np.zeros(n_features), np.ones(n_features), weights)

    network = Network(
        features.mean(axis=0), (features.std(axis=0) + 1e-3) / feature_weights, weights
    )
    sorted_indices = np.argsort(targets, kind="stable")
    holdout = sorted_indices[_CALIBRATION_EVERY - 1 :: _CALIBRATION_EVERY]
    batches = rng.choice(np.setdiff1d(sorted_indices, holdout), (_STEPS, _BATCH_ROWS))
    _train_with_adam(network, features, targets, batches)
    temperature = fit_temperature(
        network.layers(features[holdout])[-1], targets[holdout]
    )
    return replace(network, temperature=temperature)


def _train_with_adam(
    network: Network, features: np.ndarray, targets: np.ndarray, batches: np.ndarray
):
    """Minimise cross-entropy with Adam, updating weights in place. The learning rate decays to 0."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network.weights] for _ in range(2)
    )
    for step, batch in enumerate(batches, start=1):
        inputs, hidden, logits = network.layers(features[batch])
        logit_grad = (sigmoid(logits) - targets[batch]) / len(batch)
        hidden_grad = np.outer(logit_grad, network.weights[2]) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            hidden.T @ logit_grad,
            logit_grad.sum(),
        )
        step_size = (
            _LEARNING_RATE * (1 - step / len(batches)) * (1 - 0.999**step) ** 0.5
        )
        for weight, gradient, first_moment, second_moment in zip(
            network.weights, gradients, first_moments, second_moments
        ):
            gradient = gradient + _WEIGHT_DECAY * weight
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= (
                step_size
                / (1 - 0.9**step)
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out logits (Guo et al., 2017).

    Targets are smoothed as in Platt (1999), so a model with no errors does not become overconfident.
    """
    if len(targets) == 0:
        return 1.0
    n_positive = targets.sum()
    n_negative = (1 - targets).sum()
    smoothed_targets = targets * (n_positive + 1) / (n_positive + 2) + (1 - targets) / (
        n_negative + 2
    )

    def loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature)
            - smoothed_targets * logits / temperature
        )

    return float(min(np.geomspace(0.05, 20, 241), key=loss))
