"""A multiple instance learning classifier that learns instance attention weights from bag-level labels.

Implements gated attention from Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning", 2018.
"""

from dataclasses import dataclass

import numpy as np

Parameters = dict[str, np.ndarray]

_HIDDEN_DIM = 32
_ATTENTION_DIM = 16


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_parameters(num_features: int, rng: np.random.Generator) -> Parameters:
    """Initialize small random weights. The output layer is zero-initialized, so an untrained network predicts 0.5."""
    parameters = {
        "encoder": 0.05 * rng.standard_normal((num_features, _HIDDEN_DIM)),
        "encoder_bias": np.zeros(_HIDDEN_DIM),
        "content": rng.standard_normal((_HIDDEN_DIM, _ATTENTION_DIM))
        / _HIDDEN_DIM**0.5,
        "gate": rng.standard_normal((_HIDDEN_DIM, _ATTENTION_DIM)) / _HIDDEN_DIM**0.5,
        "attention": 0.1 * rng.standard_normal(_ATTENTION_DIM),
        "output": np.zeros(_HIDDEN_DIM),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in parameters.items()}


def encode(parameters: Parameters, instances: np.ndarray) -> np.ndarray:
    """Compute the hidden representation of each instance."""
    return np.tanh(instances @ parameters["encoder"] + parameters["encoder_bias"])


class AttentionPooling:
    """Forward pass over concatenated instance encodings, split into bags by ``bag_sizes``."""

    def __init__(
        self, parameters: Parameters, encoded: np.ndarray, bag_sizes: np.ndarray
    ):
        offsets = np.cumsum(bag_sizes) - bag_sizes
        self.content = np.tanh(encoded @ parameters["content"])
        self.gate = _sigmoid(encoded @ parameters["gate"])
        scores = (self.content * self.gate) @ parameters["attention"]
        exp_scores = np.exp(
            scores - np.repeat(np.maximum.reduceat(scores, offsets), bag_sizes)
        )
        self.weights = exp_scores / np.repeat(
            np.add.reduceat(exp_scores, offsets), bag_sizes
        )
        self.pooled = np.add.reduceat(self.weights[:, None] * encoded, offsets)
        self.probabilities = _sigmoid(
            self.pooled @ parameters["output"] + parameters["output_bias"]
        )


def compute_gradients(
    parameters: Parameters,
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
) -> Parameters:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    encoded = encode(parameters, instances)
    forward = AttentionPooling(parameters, encoded, bag_sizes)
    grad_logits = (forward.probabilities - labels) / len(labels)
    weighted_grads = np.repeat(grad_logits, bag_sizes) * forward.weights
    grad_scores = weighted_grads * (
        (encoded - np.repeat(forward.pooled, bag_sizes, axis=0)) @ parameters["output"]
    )
    grad_product = np.outer(grad_scores, parameters["attention"])
    grad_content = grad_product * forward.gate * (1 - forward.content**2)
    grad_gate = grad_product * forward.content * forward.gate * (1 - forward.gate)
    grad_encoded = np.outer(weighted_grads, parameters["output"])
    grad_encoded += (
        grad_content @ parameters["content"].T + grad_gate @ parameters["gate"].T
    )
    grad_preactivation = grad_encoded * (1 - encoded**2)
    return {
        "encoder": instances.T @ grad_preactivation,
        "encoder_bias": grad_preactivation.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": grad_scores @ (forward.content * forward.gate),
        "output": grad_logits @ forward.pooled,
        "output_bias": grad_logits.sum(keepdims=True),
    }


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for Adam on mini-batches of bags, with linear learning rate decay to zero."""

    steps: int = 600
    batch_bags: int = 64
    learning_rate: float = 0.02
    # L2 regularization strength (Gaussian prior). Divided by the number of bags, so it weakens on larger datasets.
    prior: float = 0.03
    seed: int = 0


def train(
    instances: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    penalty_factors: np.ndarray,
    settings: TrainingSettings,
) -> Parameters:
    """Fit the network to bags with ``labels`` in [0, 1]. ``penalty_factors`` scales the L2 penalty per feature."""
    rng = np.random.default_rng(settings.seed)
    parameters = init_parameters(len(penalty_factors), rng)
    if not len(labels):
        return parameters
    feature_means = instances.mean(axis=0, dtype=np.float32)
    bags = np.split(instances, np.cumsum(bag_sizes)[:-1])
    weight_decays = {
        name: 0.0 if name.endswith("bias") else settings.prior / len(labels)
        for name in parameters
    }
    weight_decays["encoder"] *= penalty_factors[:, None]
    first_moments = dict.fromkeys(parameters, 0.0)
    second_moments = dict.fromkeys(parameters, 0.0)

    for step in range(1, settings.steps + 1):
        indices = rng.choice(
            len(bags), min(settings.batch_bags, len(bags)), replace=False
        )
        batch = (
            np.concatenate([bags[index] for index in indices], dtype=np.float32)
            - feature_means
        )
        lr = (
            settings.learning_rate
            * (1 - (step - 1) / settings.steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            parameters, batch, bag_sizes[indices], labels[indices]
        ).items():
            gradient += weight_decays[name] * parameters[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            parameters[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )

    parameters["encoder_bias"] -= feature_means @ parameters["encoder"]
    return parameters
