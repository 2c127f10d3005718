"""A small causal self-attention language model in numpy.

The model reads subword ids and predicts the next one as a mixture of a few word distributions.
Attention over the preceding ids sets the mixture's weights.  Each distribution is the corpus's
subword frequencies, reweighted, so the model knows every subword that the corpus has, however
few documents its weights were trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CONTEXT = 64
STRIDE = 48
WIDTH = 16
MIXTURES = 16
_WINDOWS_AT_ONCE = 512


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


@dataclass
class AttentionModel:
    """Weights by name; ``log_frequency`` are the log shares of all subwords in the corpus."""

    weights: dict[str, np.ndarray]
    log_frequency: np.ndarray

    def distributions(self) -> np.ndarray:
        return _softmax(self.weights["reweight"] + self.log_frequency)

    def tables(self) -> dict[str, np.ndarray]:
        """Everything that depends on one id or position only, computed once for scoring."""
        w = self.weights
        out = {"distributions": np.ascontiguousarray(self.distributions().T)}
        for name, matrix in (("query", w["query"] / WIDTH**0.5), ("key", w["key"]), ("value", w["value"] @ w["gate"]), ("own", w["gate"])):
            out[name], out[f"{name}_at"] = w["embed"] @ matrix, w["place"] @ matrix
        out["value"] = np.pad(out["value"], ((0, 0), (0, 1)), constant_values=1)
        out["value_at"] = np.pad(out["value_at"], ((0, 0), (0, 1)))
        return out


def log_shares(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.1) / (counts.sum() + 0.1 * len(counts))).astype(np.float32)


def train(
    batches: list[np.ndarray], counts: np.ndarray, seed: int = 7, rate: float = 0.01, start: dict[str, np.ndarray] | None = None,
) -> AttentionModel:
    """Fit a model with one Adam step for each batch of windows (rows of ``CONTEXT + 1`` ids; -1 pads).

    The weights ``start`` from random numbers unless given.
    """
    random, size = np.random.default_rng(seed), len(counts)
    draw = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
    w = {name: weight.copy() for name, weight in start.items()} if start else {
        "embed": draw(size, WIDTH), "place": draw(CONTEXT, WIDTH), "query": draw(WIDTH, WIDTH), "key": draw(WIDTH, WIDTH),
        "value": draw(WIDTH, WIDTH), "gate": draw(WIDTH, MIXTURES), "reweight": draw(MIXTURES, size),
    }
    model = AttentionModel(w, log_shares(counts))
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    future = np.triu(np.full((CONTEXT, CONTEXT), -1e9, np.float32), 1)
    for step, batch in enumerate(batches, 1):
        ids, target = np.maximum(batch[:, :-1], 0), np.maximum(batch[:, 1:], 0)
        known = (batch[:, 1:] >= 0).astype(np.float32)
        x = w["embed"][ids] + w["place"]
        q, k, v = x @ w["query"], x @ w["key"], x @ w["value"]
        attention = _softmax(q @ k.transpose(0, 2, 1) / WIDTH**0.5 + future)
        hidden = x + attention @ v
        gate, spread = _softmax(hidden @ w["gate"]), model.distributions()
        share = gate * spread.T[target]
        share /= share.sum(axis=-1, keepdims=True)
        scale = known[..., None] / known.sum()
        d_gate = (gate - share) * scale
        d_hidden = d_gate @ w["gate"].T
        d_v, d_attention = attention.transpose(0, 2, 1) @ d_hidden, d_hidden @ v.transpose(0, 2, 1)
        d_scores = attention * (d_attention - (attention * d_attention).sum(axis=-1, keepdims=True)) / WIDTH**0.5
        d_q, d_k = d_scores @ k, d_scores.transpose(0, 2, 1) @ q
        d_x = d_hidden + d_q @ w["query"].T + d_k @ w["key"].T + d_v @ w["value"].T
        flat = lambda a: a.reshape(-1, a.shape[-1])
        share = flat(share * scale)
        order = np.argsort(target.ravel(), kind="stable")
        seen, starts = np.unique(target.ravel()[order], return_index=True)
        d_reweight = share.sum(axis=0)[:, None] * spread
        d_reweight[:, seen] -= np.add.reduceat(share[order], starts).T
        d_embed = np.zeros_like(w["embed"])
        order = np.argsort(ids.ravel(), kind="stable")
        seen, starts = np.unique(ids.ravel()[order], return_index=True)
        d_embed[seen] = np.add.reduceat(flat(d_x)[order], starts)
        gradients = {
            "embed": d_embed, "place": d_x.sum(axis=0), "query": flat(x).T @ flat(d_q), "key": flat(x).T @ flat(d_k),
            "value": flat(x).T @ flat(d_v), "gate": flat(hidden).T @ flat(d_gate), "reweight": d_reweight,
        }
        pace = rate * min(1, step / 20) * (1 - 0.9 * step / len(batches)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, gradient in gradients.items():
            first[name] += 0.1 * (gradient - first[name])
            second[name] += 0.01 * (gradient * gradient - second[name])
            w[name] -= pace * first[name] / (np.sqrt(second[name]) + 1e-8)
    return model


def windows(documents: list[np.ndarray]) -> np.ndarray:
    """Rows of ``CONTEXT + 1`` ids that cover each document, padded with -1, for training."""
    rows = []
    for ids in documents:
        for at in range(0, len(ids) - 1, CONTEXT):
            part = ids[at:at + CONTEXT + 1]
            rows.append(np.pad(part, (0, CONTEXT + 1 - len(part)), constant_values=-1))
    return np.array(rows, np.int64).reshape(-1, CONTEXT + 1)


def log10_probabilities(tables: dict[str, np.ndarray], documents: list[np.ndarray], opens: np.ndarray | None = None) -> np.ndarray:
    """Log10 probability of every id after each document's first, which only gives context.

    The values of all documents follow each other.

    ``opens`` marks the ids that open a word.  The values of a word's ids then add up to the probability of the whole
    word: its first id is drawn from those that open one, and its last also counts the chance that a word opens next, so
    that "ab" does not get the chance of "abc".  The probabilities of all next words sum to at most 1.

    Windows of ``CONTEXT`` ids overlap; each scores its last ``STRIDE`` predictions, which see at
    least ``CONTEXT - STRIDE`` ids before them where the document has as many.
    """
    back = CONTEXT - STRIDE
    lengths = np.array([len(d) - 1 for d in documents], np.int64)
    blocks = -(-lengths // STRIDE)
    owner = np.repeat(np.arange(len(documents)), blocks)
    # Documents stand end to end with room before each for the first window and after it for the last.
    room = back + blocks * STRIDE + 1
    base = np.cumsum(room) - room
    padded = np.full(int(room.sum()), -1, np.int64)
    for at, ids in zip(base, documents):
        padded[at + back:at + back + len(ids)] = ids
    start = base[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * STRIDE
    future = np.triu(np.full((STRIDE, CONTEXT), -1e9, np.float32), back + 1)
    scored, opening = [np.empty(0)], [np.empty(0)]
    opened = None if opens is None else tables["distributions"][opens].sum(axis=0)
    for at in range(0, len(start), _WINDOWS_AT_ONCE):
        rows = padded[start[at:at + _WINDOWS_AT_ONCE, None] + np.arange(CONTEXT + 1)]
        ids, target = np.maximum(rows[:, :-1], 0), rows[:, back + 1:]
        last = ids[:, back:]
        keys, values = tables["key"][ids] + tables["key_at"], tables["value"][ids] + tables["value_at"]
        scores = (tables["query"][last] + tables["query_at"][back:]) @ keys.transpose(0, 2, 1)
        scores += future
        # Only a document's first window has places before it that are empty.
        first = np.flatnonzero(rows[:, 0] < 0)
        scores[first, :, :back] += np.where(rows[first, None, :back] < 0, np.float32(-1e9), np.float32(0))
        scores -= scores.max(axis=-1, keepdims=True)
        np.exp(scores, out=scores)
        mixed = scores @ values
        # The last column of the values is one, so it adds up the attention paid.
        gate = _softmax(mixed[..., :-1] / mixed[..., -1:] + tables["own"][last] + tables["own_at"][back:])
        chance = np.einsum("ntk,ntk->nt", gate, tables["distributions"][np.maximum(target, 0)])
        scored.append(np.log10(np.maximum(chance[target >= 0], 1e-30)))
        if opens is not None:
            opening.append(np.log10(np.maximum((gate @ opened)[target >= 0], 1e-30)))
    values = np.concatenate(scored)
    if opens is not None and len(values):
        boundary = np.where(opens[np.concatenate([d[1:] for d in documents])], np.concatenate(opening), 0)
        values -= boundary
        # After a document's last id nothing follows, so nothing is added there.
        boundary[(np.cumsum(lengths) - lengths)[lengths > 0]] = 0
        values[:-1] += boundary[1:]
    return values
