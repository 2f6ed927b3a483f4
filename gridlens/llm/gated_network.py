"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

HIDDEN = 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class GatedNetwork:
    """Maps sequences of input vectors to one logit each.

    Two recurrent passes, one from each end, give a state per position.  Attention weighs the
    states, and a linear layer reads their weighted mean.  Positions past a sequence's length
    change no state and get no attention.
    """

    def __init__(self, inputs: int, seed: int = 1):
        rng = np.random.default_rng(seed)

        def random(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {"attend": random(2 * HIDDEN), "read": random(2 * HIDDEN),
                        "bias": np.full(1, -1, np.float32)}
        for side in ("ahead", "back"):
            self.weights |= {f"{side}_in": random(inputs, 3 * HIDDEN), f"{side}_state": random(HIDDEN, 3 * HIDDEN),
                             f"{side}_bias": np.zeros(3 * HIDDEN, np.float32)}

    def _states(self, side: str, x: np.ndarray, inside: np.ndarray, trace: list | None) -> np.ndarray:
        """States by position; x is (time, batch, inputs), inside (time, batch, 1)."""
        w_state = self.weights[f"{side}_state"]
        given = x @ self.weights[f"{side}_in"] + self.weights[f"{side}_bias"]
        states = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        state = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t in range(len(x)) if side == "ahead" else range(len(x) - 1, -1, -1):
            held = state @ w_state
            gates = _sigmoid(given[t, :, :2 * HIDDEN] + held[:, :2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[t, :, 2 * HIDDEN:] + reset * held[:, 2 * HIDDEN:])
            if trace is not None:
                trace.append((t, state, keep, reset, new, held[:, 2 * HIDDEN:]))
            state = state + inside[t] * (1 - keep) * (new - state)
            states[t] = state
        return states

    def logits(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """One logit for each sequence x[:lengths[i], i]."""
        return self._forward(x, lengths, None)[0]

    def _forward(self, x: np.ndarray, lengths: np.ndarray, traces: dict[str, list] | None):
        inside = (np.arange(len(x))[:, None] < lengths)[:, :, None].astype(np.float32)
        states = np.concatenate([self._states(side, x, inside, traces[side] if traces else None)
                                 for side in ("ahead", "back")], axis=2)
        energy = np.where(inside[:, :, 0] > 0, states @ self.weights["attend"], -1e9)
        weight = np.exp(energy - energy.max(0)) * inside[:, :, 0]
        weight /= np.maximum(weight.sum(0), 1e-9)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return pooled @ self.weights["read"] + self.weights["bias"][0], inside, states, weight, pooled

    def gradients(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        traces: dict[str, list] = {"ahead": [], "back": []}
        logits, inside, states, weight, pooled = self._forward(x, lengths, traces)
        error = (_sigmoid(logits) - labels).astype(np.float32) / len(labels)
        out = {"read": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.weights["read"]
        d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
        d_energy = weight * (d_weight - (weight * d_weight).sum(0))
        out["attend"] = np.einsum("tb,tbh->h", d_energy, states)
        d_states = weight[:, :, None] * d_pooled + d_energy[:, :, None] * self.weights["attend"]
        for i, side in enumerate(("ahead", "back")):
            own = d_states[:, :, i * HIDDEN:(i + 1) * HIDDEN]
            w_state = self.weights[f"{side}_state"]
            d_in = np.zeros((*x.shape[:2], 3 * HIDDEN), np.float32)
            d_w_state = np.zeros_like(w_state)
            carried = np.zeros_like(own[0])
            for t, state, keep, reset, new, held in reversed(traces[side]):
                total = carried + own[t]
                moved = inside[t] * total
                d_new = moved * (1 - keep) * (1 - new * new)
                d_keep = moved * (state - new) * keep * (1 - keep)
                d_reset = d_new * held * reset * (1 - reset)
                d_in[t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
                d_held = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
                d_w_state += state.T @ d_held
                carried = total - moved * (1 - keep) + d_held @ w_state.T
            out[f"{side}_in"] = np.einsum("tbi,tbh->ih", x, d_in, optimize=True)
            out[f"{side}_state"], out[f"{side}_bias"] = d_w_state, d_in.sum((0, 1))
        return out

    def fit(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int, batch: int = 256,
            rate: float = 0.01, seed: int = 1) -> None:
        """Take ``steps`` Adam steps over random batches; x is (time, sequences, inputs)."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            own = rng.choice(len(labels), min(batch, len(labels)), replace=False)
            for k, g in self.gradients(x[:, own], lengths[own], labels[own]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.weights[k] -= (rate * mean[k] / (1 - 0.9 ** step) /
                                    (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
