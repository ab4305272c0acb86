"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays are laid out as (step, direction, feature, window), so that each gate is a contiguous slice
and one matrix multiplication advances both directions of all windows.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
#: Maps the loss gradient w.r.t. the logits to the gradients w.r.t. the weights and the inputs.
BackwardFn = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the network weights, with ``hidden_size`` units per direction."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": np.zeros(2 * hidden_size),
        "bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    return np.stack([forward, backward[::-1]], axis=1)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, BackwardFn]:
    """Run the forward pass and return one logit per window and the backward function.

    Args:
        weights: The network weights.
        inputs: Features of shape (step, feature, window).
        mask: Shape (step, window), false for padding. Each window needs a non-padding step.
    """
    n_steps, _, n_windows = inputs.shape
    n_hidden = weights["state"].shape[2]
    stacked_inputs = _stack_directions(inputs, inputs)
    states = np.zeros((n_steps + 1, 2, n_hidden, n_windows), inputs.dtype)
    cache = []
    for step in range(n_steps):
        input_proj = weights["input"] @ stacked_inputs[step]
        input_proj += weights["gate_bias"]
        state_proj = weights["state"] @ states[step]
        gates = sigmoid(input_proj[:, n_hidden:] + state_proj[:, n_hidden:])
        reset, update = gates[:, :n_hidden], gates[:, n_hidden:]
        candidate = np.tanh(input_proj[:, :n_hidden] + reset * state_proj[:, :n_hidden])
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
        cache.append((reset, update, candidate, state_proj[:, :n_hidden]))

    outputs = _stack_directions(states[1:, 0], states[1:, 1]).reshape(
        n_steps, 2 * n_hidden, n_windows
    )
    scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ outputs
    pooled = (attention * step_logits).sum(axis=0)

    def backward(grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        grad_step_logits = attention * grad_logits
        grad_scores = grad_step_logits * (step_logits - pooled)
        grad_outputs = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["attention"][:, None] * grad_scores[:, None]
        )
        grad_states = _stack_directions(
            grad_outputs[:, :n_hidden], grad_outputs[:, n_hidden:]
        )
        grad_input_proj, grad_state_proj = np.empty(
            (2, n_steps, 2, 3 * n_hidden, n_windows), inputs.dtype
        )
        grad_state = np.zeros_like(states[0])
        for step in reversed(range(n_steps)):
            reset, update, candidate, state_proj = cache[step]
            grad_state += grad_states[step]
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_reset = grad_candidate * state_proj * reset * (1 - reset)
            grad_update = (
                grad_state * (states[step] - candidate) * update * (1 - update)
            )
            np.concatenate(
                [grad_candidate, grad_reset, grad_update],
                axis=1,
                out=grad_input_proj[step],
            )
            np.concatenate(
                [grad_candidate * reset, grad_reset, grad_update],
                axis=1,
                out=grad_state_proj[step],
            )
            grad_state = (
                grad_state * update + weights["state"].mT @ grad_state_proj[step]
            )
        grad_stacked_inputs = weights["input"].mT @ grad_input_proj
        gradients = {
            "input": (grad_input_proj @ stacked_inputs.mT).sum(axis=0),
            "state": (grad_state_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": grad_input_proj.sum(axis=0).sum(axis=-1, keepdims=True),
            "attention": np.einsum("sfw,sw->f", outputs, grad_scores),
            "output": np.einsum("sfw,sw->f", outputs, grad_step_logits),
            "bias": grad_logits.sum(keepdims=True),
        }
        return gradients, grad_stacked_inputs[:, 0] + grad_stacked_inputs[::-1, 1]

    return pooled + weights["bias"], backward


class Adam:
    """Adam optimizer (Kingma and Ba) with the standard hyperparameters."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Perform one optimization step, updating the weights in place."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-8)
            )
