"""A gated recurrent network over word classes, in numpy.

The state before a token predicts it in two steps: first its class, then, for frequent words, the
word within the class. So a token costs two short softmaxes instead of one over all words.
"""

from __future__ import annotations

import numpy as np

STATE = 24
GROUPS, GROUP_WORDS, TAILS = 32, 32, 8  # classes of frequent words, and classes of the other words
FREQUENT = GROUPS * GROUP_WORDS
WINDOW, LANES = 24, 64


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


class ClassGRU:
    """Tokens are numbers: a frequent word's own, or FREQUENT plus the tail class of any other."""

    def __init__(self, counts: np.ndarray) -> None:
        """``counts``: training tokens of each token number."""
        self.moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self.updates = 0
        rng = np.random.default_rng(7)
        draw = lambda *shape: (rng.normal(size=shape) * 0.1).astype(np.float32)
        mass = np.append(counts[:FREQUENT].reshape(GROUPS, GROUP_WORDS).sum(axis=1), counts[FREQUENT:]) + 0.5
        self.p = {
            "inputs": draw(FREQUENT + TAILS, 3 * STATE),
            "state": draw(STATE, 3 * STATE),
            "classes": draw(STATE, GROUPS + TAILS),
            "class_bias": np.log(mass / mass.sum()).astype(np.float32),
            "words": draw(GROUPS, STATE, GROUP_WORDS),
            "word_bias": np.log(counts[:FREQUENT].reshape(GROUPS, GROUP_WORDS) + 0.5).astype(np.float32),
        }

    def step(self, h: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what its gradient needs."""
        x, u = self.p["inputs"][tokens], h @ self.p["state"]
        gates = _sigmoid(x[:, : 2 * STATE] + u[:, : 2 * STATE])
        r, z = gates[:, :STATE], gates[:, STATE:]
        n = np.tanh(x[:, 2 * STATE :] + r * u[:, 2 * STATE :])
        return n + z * (h - n), r, z, n, u[:, 2 * STATE :]

    def outputs(self, h: np.ndarray, tokens: np.ndarray, gradient: dict | None = None):
        """Natural log probability of each token after its state; with ``gradient``, also dL/dh."""
        group = np.where(tokens < FREQUENT, tokens // GROUP_WORDS, tokens - FREQUENT + GROUPS)
        logs = _log_softmax(h @ self.p["classes"] + self.p["class_bias"])
        rows = np.arange(len(tokens))
        total = logs[rows, group].copy()
        if gradient is not None:
            d = np.exp(logs)
            d[rows, group] -= 1
            gradient["classes"] += h.T @ d
            gradient["class_bias"] += d.sum(axis=0)
            dh = d @ self.p["classes"].T
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(GROUPS + 1))
        for g in np.flatnonzero(np.diff(edges)):
            at = order[edges[g] : edges[g + 1]]
            logs = _log_softmax(h[at] @ self.p["words"][g] + self.p["word_bias"][g])
            word, own = tokens[at] % GROUP_WORDS, np.arange(len(at))
            total[at] += logs[own, word]
            if gradient is not None:
                d = np.exp(logs)
                d[own, word] -= 1
                gradient["words"][g] += h[at].T @ d
                gradient["word_bias"][g] += d.sum(axis=0)
                dh[at] += d @ self.p["words"][g].T
        return total if gradient is None else (total, dh)

    def window_gradient(self, h: np.ndarray, tokens: np.ndarray, last: np.ndarray) -> tuple[dict, np.ndarray, float]:
        """Gradients by backpropagation through one window, the state after it and the mean log probability.

        ``last`` marks tokens that end a document; the next one starts from an empty state.
        """
        grad = {k: np.zeros_like(v) for k, v in self.p.items()}
        states, kept = [h], []
        for t in range(len(tokens)):
            new, *parts = self.step(states[-1], tokens[t])
            kept.append(parts)
            states.append(new * ~last[t][:, None])
        before = np.concatenate(states[:-1])
        total, out = self.outputs(before, tokens.ravel(), grad)
        out = out.reshape(len(tokens), *h.shape)
        dh, inputs = np.zeros_like(h), np.empty((*tokens.shape, 3 * STATE), dtype=out.dtype)
        for t in reversed(range(len(tokens))):
            r, z, n, u = kept[t]
            dh = dh * ~last[t][:, None]
            dn = dh * (1 - z) * (1 - n * n)
            dz = dh * (states[t] - n) * z * (1 - z)
            dr = dn * u * r * (1 - r)
            inputs[t] = np.concatenate([dr, dz, dn], axis=1)
            du = np.concatenate([dr, dz, dn * r], axis=1)
            grad["state"] += states[t].T @ du
            dh = dh * z + du @ self.p["state"].T + out[t]
        order = np.argsort(tokens, axis=None, kind="stable")
        used, first = np.unique(tokens.ravel()[order], return_index=True)
        grad["inputs"][used] = np.add.reduceat(inputs.reshape(-1, 3 * STATE)[order], first, axis=0)
        return {k: v / tokens.size for k, v in grad.items()}, states[-1], float(total.mean())

    def fit(
        self, tokens: np.ndarray, last: np.ndarray, rate: float = 0.01, lanes: int = LANES, fade: bool = True
    ) -> ClassGRU:
        """One pass over documents laid end to end, in parallel stretches, by Adam; later calls go on from there."""
        steps = len(tokens) // lanes
        laid, ends = (x[: steps * lanes].reshape(lanes, steps).T for x in (tokens, last))
        h = np.zeros((lanes, STATE), dtype=np.float32)
        for at in range(0, steps, WINDOW):
            grad, h, _ = self.window_gradient(h, laid[at : at + WINDOW], ends[at : at + WINDOW])
            slower = rate * min(1, 2 - 2 * at / steps) if fade else rate
            self.updates += 1
            for k, g in grad.items():
                mean, square = self.moments.setdefault(k, (np.zeros_like(g), np.zeros_like(g)))
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                self.p[k] -= slower * (mean / (1 - 0.9**self.updates)) / (np.sqrt(square / (1 - 0.99**self.updates)) + 1e-6)
        return self

    def score(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural log probability of each whole document, its state carried from start to end."""
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        starts, lengths = offsets[:-1][order], sizes[order]
        total, h = np.zeros(len(order)), np.zeros((len(order), STATE), dtype=np.float32)
        states, seen, held = [], [], 0

        def settle() -> None:
            nonlocal held
            rows = np.concatenate([np.arange(len(x)) for x in seen])
            logs = self.outputs(np.concatenate(states), np.concatenate(seen))
            np.add(total, np.bincount(rows, logs, len(total)), out=total)
            states.clear(), seen.clear()
            held = 0

        active = len(order)
        for t in range(int(lengths[0]) if len(order) else 0):
            while lengths[active - 1] <= t:
                active -= 1
            now = tokens[starts[:active] + t]
            states.append(h[:active])
            seen.append(now)
            held += active
            h = self.step(h[:active], now)[0]
            if held >= 20_000:
                settle()
        if held:
            settle()
        out = np.zeros(len(order))
        out[order] = total
        return out
