"""A bidirectional gated recurrent network over the bytes of a text, in numpy.

Arrays are laid out as (step, unit, sequence), so that every operation of a step runs over
sequences that lie side by side. A text is read in sequences of STEPS bytes; the last is padded
with zero bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

STEPS = 64
#: Sequences that go through the network together; bounds the memory of a task.
TOGETHER = 4096


@dataclass(frozen=True)
class Direction:
    """Weights of the update gate, reset gate and candidate state, stacked in this order."""

    bytes_in: np.ndarray  # (3 * units, 256)
    state_in: np.ndarray  # (3 * units, units)
    offset: np.ndarray  # (3 * units, 1)


@dataclass(frozen=True)
class Network:
    forward: Direction
    backward: Direction
    out: np.ndarray  # (labels, 2 * units)
    out_offset: np.ndarray  # (labels, 1)


def to_sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into sequences of STEPS bytes, as (step, sequence), and the text of each."""
    data = np.frombuffer(b"".join(t + bytes(-len(t) % STEPS) for t in texts), np.uint8)
    owner = np.repeat(np.arange(len(texts)), [-(-len(t) // STEPS) for t in texts])
    return np.ascontiguousarray(data.reshape(-1, STEPS).T), owner


def letters(x: np.ndarray) -> np.ndarray:
    """Which bytes belong to letters: ASCII letters and all parts of longer characters."""
    return ((x | 32) - 97 < 26) | (x >= 128)


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(0))
    return e / e.sum(0)


def _states(x: np.ndarray, d: Direction) -> np.ndarray:
    """The state after each step. Sigmoids are computed as tanh of half their input."""
    units, width = d.state_in.shape[1], x.shape[1]
    half = np.repeat(np.float32([0.5, 0.5, 1]), units)[:, None]
    table, weights, offset = d.bytes_in * half, d.state_in * half, d.offset * half
    states, h = np.empty((len(x), units, width), np.float32), np.zeros((units, width), np.float32)
    inner, outer = np.empty((2, 3 * units, width), np.float32)
    for t, row in enumerate(x):
        np.matmul(weights, h, out=inner)
        inner += offset
        np.take(table, row, axis=1, out=outer, mode="clip")
        gates, new = inner[:2 * units], outer[2 * units:]
        gates += outer[:2 * units]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        inner[2 * units:] *= gates[units:]
        new += inner[2 * units:]
        np.tanh(new, out=new)
        h -= new
        h *= gates[:units]
        h += new
        states[t] = h
    return states


def label_texts(net: Network, texts: list[bytes]) -> np.ndarray:
    """The probability of each label for each text, as (text, label).

    Every position gets label probabilities; a text's are the mean over the positions of its
    letters. Texts without a letter get zeros.
    """
    x, owner = to_sequences(texts)
    sums, counts = np.zeros((len(texts), len(net.out))), np.zeros(len(texts))
    units = net.forward.state_in.shape[1]
    for at in range(0, x.shape[1], TOGETHER):
        part, who = x[:, at:at + TOGETHER], owner[at:at + TOGETHER]
        logits = np.matmul(net.out[:, :units], _states(part, net.forward))
        logits += np.matmul(net.out[:, units:], _states(part[::-1], net.backward)[::-1])
        logits += net.out_offset
        np.exp(logits, out=logits)
        weight = letters(part) / logits.sum(1)
        for k in range(len(net.out)):
            sums[:, k] += np.bincount(who, (logits[:, k] * weight).sum(0), len(texts))
        counts += np.bincount(who, letters(part).sum(0), len(texts))
    return sums / np.maximum(counts, 1)[:, None]


def _trace(x: np.ndarray, w: dict[str, np.ndarray]) -> list[tuple[np.ndarray, ...]]:
    """Runs a direction and keeps what backpropagation needs of each step."""
    units = w["state_in"].shape[1]
    h, steps = np.zeros((units, x.shape[1]), np.float32), []
    for row in x:
        a, e = w["state_in"] @ h + w["offset"], w["bytes_in"][:, row]
        gates = 1 / (1 + np.exp(-(a[:2 * units] + e[:2 * units])))
        z, r, m = gates[:units], gates[units:], a[2 * units:]
        n = np.tanh(e[2 * units:] + r * m)
        steps.append((h, z, r, m, n))
        h = n + z * (h - n)
    steps.append((h,))
    return steps


def _gradients(x: np.ndarray, w: dict[str, np.ndarray], steps: list, d_states: np.ndarray) -> dict[str, np.ndarray]:
    """Backpropagation through time; ``d_states`` is the gradient of the state after each step."""
    units = w["state_in"].shape[1]
    d_h, d_in = np.zeros_like(d_states[0]), np.empty((len(x), 3 * units, x.shape[1]), np.float32)
    out = {"state_in": np.zeros_like(w["state_in"]), "offset": np.zeros_like(w["offset"])}
    for t in range(len(x) - 1, -1, -1):
        h, z, r, m, n = steps[t]
        d_h = d_h + d_states[t]
        d_n = d_h * (1 - z) * (1 - n * n)
        d_gates = np.concatenate([d_h * (h - n) * z * (1 - z), d_n * m * r * (1 - r)])
        d_in[t] = np.concatenate([d_gates, d_n])
        d_a = np.concatenate([d_gates, d_n * r])
        out["state_in"] += d_a @ h.T
        out["offset"] += d_a.sum(1, keepdims=True)
        d_h = d_h * z + w["state_in"].T @ d_a
    rows = d_in.transpose(1, 0, 2).reshape(3 * units, -1)
    out["bytes_in"] = np.stack([np.bincount(x.ravel(), row, 256) for row in rows]).astype(np.float32)
    return out


def train(texts: list[bytes], labels: list[int], n_labels: int, units: int = 8, rounds: int = 400,
          batch: int = 256, rate: float = 0.02, seed: int = 1) -> Network:
    """Fits the network to labelled texts; every label weighs the same, whatever its share."""
    rng = np.random.default_rng(seed)
    x, owner = to_sequences(texts)
    y = np.asarray(labels)[owner]
    of_label = [np.flatnonzero((y == k) & (letters(x).sum(0) > STEPS // 4)) for k in range(n_labels)]
    of_label = [np.flatnonzero(y == k) if not len(i) else i for k, i in enumerate(of_label)]
    present = [k for k, i in enumerate(of_label) if len(i)]
    start = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    ways = [{"bytes_in": start(3 * units, 256), "state_in": start(3 * units, units),
             "offset": np.zeros((3 * units, 1), np.float32)} for _ in range(2)]
    last = {"out": start(n_labels, 2 * units), "out_offset": np.zeros((n_labels, 1), np.float32)}
    moments = [{k: np.zeros((2, *v.shape), np.float32) for k, v in w.items()} for w in (*ways, last)]
    for step in range(1, rounds + 1):
        chosen = np.concatenate([rng.choice(of_label[k], batch // len(present) + 1) for k in present])
        seen, wanted = x[:, chosen], y[chosen]
        traces = [_trace(seen, ways[0]), _trace(seen[::-1], ways[1])]
        hidden = np.concatenate([np.stack([s[0] for s in traces[0][1:]]),
                                 np.stack([s[0] for s in traces[1][1:]])[::-1]], 1)
        p = np.stack([_softmax(last["out"] @ h + last["out_offset"]) for h in hidden])
        p[:, wanted, np.arange(len(chosen))] -= 1
        p *= (letters(seen) / max(1, letters(seen).sum()))[:, None]
        d_hidden = np.matmul(last["out"].T, p)
        found = [_gradients(seen, ways[0], traces[0], d_hidden[:, :units]),
                 _gradients(seen[::-1], ways[1], traces[1], d_hidden[::-1, units:]),
                 {"out": np.einsum("tkb,tub->ku", p, hidden), "out_offset": p.sum((0, 2))[:, None]}]
        pace = rate * min(1, 2 * (1 - step / (rounds + 1)))
        for w, g, m in zip((*ways, last), found, moments):
            for k in w:
                m[k][0] += 0.1 * (g[k] - m[k][0])
                m[k][1] += 0.01 * (g[k] ** 2 - m[k][1])
                w[k] -= (pace * m[k][0] / (1 - 0.9 ** step)
                         / (np.sqrt(m[k][1] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return Network(Direction(**ways[0]), Direction(**ways[1]), **last)
