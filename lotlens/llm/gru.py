"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays use the last axis for the batch and stack the two directions, so a single operation advances all windows in
both directions.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations saved by the forward pass for use in the backward pass."""

    inputs: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    outputs: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Randomly initialize the weights. Gate rows are ordered reset, update, candidate."""
    weights = {
        "input": rng.normal(0, n_inputs**-0.5, (2, 3 * n_hidden, n_inputs)),
        "recurrent": rng.normal(0, 0.5 * n_hidden**-0.5, (2, 3 * n_hidden, n_hidden)),
        "gate_bias": np.zeros((2, 3 * n_hidden, 1)),
        "attention": np.zeros(2 * n_hidden),
        "output": rng.normal(0, 0.1, 2 * n_hidden),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, traced: bool = False
) -> tuple[np.ndarray, ForwardCache]:
    """Compute one logit per window from (time, window, feature) ``inputs``, attending only where ``mask`` is true."""
    n_steps, n_windows, _ = inputs.shape
    n_hidden = weights["recurrent"].shape[2]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((n_steps + 1, 2, n_hidden, n_windows), inputs.dtype)
    steps = []
    for t in range(n_steps):
        input_proj = (
            weights["input"] @ bidir_inputs[t].swapaxes(1, 2) + weights["gate_bias"]
        )
        hidden_proj = weights["recurrent"] @ states[t]
        gates = sigmoid(input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden])
        candidate = np.tanh(
            input_proj[:, 2 * n_hidden :]
            + gates[:, :n_hidden] * hidden_proj[:, 2 * n_hidden :]
        )
        np.add(
            candidate, gates[:, n_hidden:] * (states[t] - candidate), out=states[t + 1]
        )
        if traced:
            steps.append((gates, candidate, hidden_proj[:, 2 * n_hidden :]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attn_scores = np.where(mask, weights["attention"] @ outputs, np.float32(-1e9))
    attention = np.exp(attn_scores - attn_scores.max(0))
    attention /= attention.sum(0)
    pooled = np.einsum("thw,tw->hw", outputs, attention)
    logits = weights["output"] @ pooled + weights["output_bias"]
    return logits, ForwardCache(bidir_inputs, states, steps, outputs, attention, pooled)


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the weight and input gradients using backpropagation through time."""
    n_hidden = weights["recurrent"].shape[2]
    d_pooled = np.outer(weights["output"], d_logits)
    d_attn_scores = cache.attention * np.einsum(
        "thw,hw->tw", cache.outputs - cache.pooled, d_pooled
    )
    d_outputs = (
        cache.attention[:, None] * d_pooled
        + d_attn_scores[:, None] * weights["attention"][:, None]
    )
    d_states = np.stack([d_outputs[:, :n_hidden], d_outputs[::-1, n_hidden:]], axis=1)

    d_input_proj = np.empty(
        (len(cache.steps), 2, 3 * n_hidden, len(d_logits)), d_states.dtype
    )
    d_hidden_proj = np.empty_like(d_input_proj)
    d_state = 0
    for t, (gates, candidate, hidden_proj) in reversed(list(enumerate(cache.steps))):
        reset = gates[:, :n_hidden]
        update = gates[:, n_hidden:]
        d_state = d_state + d_states[t]
        d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
        d_gates = np.concatenate(
            [d_candidate * hidden_proj, d_state * (cache.states[t] - candidate)], axis=1
        )
        d_gates *= gates * (1 - gates)
        np.concatenate([d_gates, d_candidate], axis=1, out=d_input_proj[t])
        np.concatenate([d_gates, d_candidate * reset], axis=1, out=d_hidden_proj[t])
        d_state = (
            d_state * update + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj[t]
        )

    d_inputs = d_input_proj.swapaxes(2, 3) @ weights["input"]
    gradients = {
        "input": (d_input_proj @ cache.inputs).sum(0),
        "recurrent": (d_hidden_proj @ cache.states[:-1].swapaxes(2, 3)).sum(0),
        "gate_bias": d_input_proj.sum(0).sum(2, keepdims=True),
        "attention": np.einsum("thw,tw->h", cache.outputs, d_attn_scores),
        "output": cache.pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam with one second moment per array, which keeps updates to rare embeddings small and limits overfitting."""

    def __init__(self, weights: Weights):
        self._weights, self._n_steps = weights, 0
        self._first = {name: np.zeros_like(values) for name, values in weights.items()}
        self._second = dict.fromkeys(weights, 0.0)

    def step(self, gradients: Weights, learning_rates: dict[str, float]) -> None:
        """Update the weights in place."""
        self._n_steps += 1
        for name, gradient in gradients.items():
            self._first[name] += 0.1 * (gradient - self._first[name])
            self._second[name] += 0.01 * (
                float(np.mean(gradient * gradient)) - self._second[name]
            )
            rms = (self._second[name] / (1 - 0.99**self._n_steps)) ** 0.5 + 1e-8
            self._weights[name] -= (
                learning_rates[name]
                / (1 - 0.9**self._n_steps)
                / rms
                * self._first[name]
            )
