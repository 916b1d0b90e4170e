"""A bidirectional GRU with attention pooling and backpropagation, implemented in NumPy.

The batch dimension (windows) is the last axis, so each time step is a few vectorised operations on
long rows. Both directions are computed together, stacked along an axis of length 2.

See Cho et al. (2014) for the GRU and Yang et al. (2016) for attention pooling.
"""

from dataclasses import dataclass, field

import numpy as np

from tillhouse.llm.arrays import sigmoid

Weights = dict[str, np.ndarray]


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Return randomly initialised weights.

    In each direction, the rows of ``input``, ``state`` and ``bias`` are ordered as update gate,
    reset gate and candidate state.
    """
    output_weights = rng.normal(0, 0.5, (2, 1, hidden_size))
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(0, 0.1, (2, 3 * hidden_size, hidden_size)),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        # Initialise attention to favour the positions that increase the output most.
        "attention": 2 * output_weights,
        "output": output_weights,
        "offset": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over ``inputs`` (time, feature, window). ``mask`` is false for padding."""

    def __init__(self, weights: Weights, inputs: np.ndarray, mask: np.ndarray):
        self.weights = weights
        self.inputs = np.stack([inputs, inputs[::-1]], axis=1)
        hidden_size = weights["state"].shape[-1]
        self.states = np.zeros(
            (len(inputs) + 1, 2, hidden_size, inputs.shape[-1]), inputs.dtype
        )
        self.steps = []
        for t, state in enumerate(self.states[:-1]):
            input_proj = weights["input"] @ self.inputs[t] + weights["bias"]
            hidden_proj = weights["state"] @ state
            gates = sigmoid(
                input_proj[:, :-hidden_size] + hidden_proj[:, :-hidden_size]
            )
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, -hidden_size:] + reset * hidden_proj[:, -hidden_size:]
            )
            self.states[t + 1] = candidate + update * (state - candidate)
            self.steps.append((update, reset, candidate, hidden_proj[:, -hidden_size:]))

        scores = np.where(mask, self._read("attention"), -np.inf)
        self.attention = np.exp(scores - scores.max(axis=0))
        self.attention /= self.attention.sum(axis=0)
        self.outputs = self._read("output")
        self.logits = (self.attention * self.outputs).sum(axis=0) + weights["offset"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the loss gradients for the weights and inputs."""
        weights = self.weights
        grad_outputs = self.attention * grad_logits
        grad_scores = grad_outputs * (self.outputs - self.logits + weights["offset"])
        grads = {"offset": grad_logits.sum(keepdims=True)}
        grad_states = 0
        for name, grad in (("output", grad_outputs), ("attention", grad_scores)):
            grad_bidirectional = np.stack([grad, grad[::-1]], axis=1)[:, :, None]
            grads[name] = _sum_outer_products(grad_bidirectional, self.states[1:])
            grad_states = grad_states + weights[name].mT * grad_bidirectional

        grad_input_proj = np.empty(
            (len(self.steps), *weights["bias"].shape[:2], len(grad_logits))
        )
        grad_hidden_proj = np.empty_like(grad_input_proj)
        grad_state = 0
        for t, (update, reset, candidate, hidden_proj) in reversed(
            list(enumerate(self.steps))
        ):
            grad_state = grad_state + grad_states[t]
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = (
                grad_state * (self.states[t] - candidate) * update * (1 - update)
            )
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_input_proj[t] = np.concatenate(
                [grad_update, grad_reset, grad_candidate], axis=1
            )
            grad_hidden_proj[t] = np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset], axis=1
            )
            grad_state = grad_state * update + weights["state"].mT @ grad_hidden_proj[t]

        grads["input"] = _sum_outer_products(grad_input_proj, self.inputs)
        grads["state"] = _sum_outer_products(grad_hidden_proj, self.states[:-1])
        grads["bias"] = grad_input_proj.sum(axis=0).sum(axis=-1, keepdims=True)
        return grads, _sum_directions(weights["input"].mT @ grad_input_proj)

    def _read(self, name: str) -> np.ndarray:
        return _sum_directions(self.weights[name] @ self.states[1:])[:, 0]


@dataclass
class Adam:
    """The Adam optimiser, which scales updates by a running gradient RMS (Kingma and Ba, 2015)."""

    weights: Weights
    taken: int = 0
    means: Weights = field(default_factory=dict)
    squares: Weights = field(default_factory=dict)

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.taken += 1
        learning_rate *= (1 - 0.99**self.taken) ** 0.5 / (1 - 0.9**self.taken)
        for name, gradient in gradients.items():
            self.means[name] = 0.9 * self.means.get(name, 0) + 0.1 * gradient
            self.squares[name] = 0.99 * self.squares.get(name, 0) + 0.01 * gradient**2
            self.weights[name] -= (
                learning_rate * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )


def _sum_directions(values: np.ndarray) -> np.ndarray:
    """Sum both directions, reversing the backward one to align the time steps."""
    return values[:, 0] + values[::-1, 1]


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.mT).sum(axis=0)
