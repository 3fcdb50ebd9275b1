"""A small causal self-attention language model over subword ids, in numpy.

Every id has embeddings of its own. The model predicts the class of the next
id from the ids before it, and then which id of that class it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Frequent ids with a class each, and how many of the others share one.
ALONE, TOGETHER = 64, 256
#: Tokens that a window scores, and as many more before them as context.
STRIDE = 32
WINDOW = 2 * STRIDE
DIMENSIONS = 8
#: Causal mask: the k-th scored token may look at everything before it in the window.
_VISIBLE = np.arange(WINDOW - 1)[None, :] <= np.arange(STRIDE)[:, None] + STRIDE - 1
_DISTANCE = np.clip(np.arange(STRIDE)[:, None] + STRIDE - 1 - np.arange(WINDOW - 1)[None, :], 0, None)


@dataclass
class Vocabulary:
    """Ids numbered so that those of a class follow each other; one more number stands before and behind texts."""

    number_of: np.ndarray
    class_of: np.ndarray
    first: np.ndarray
    starting: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, starts_word: np.ndarray) -> Vocabulary:
        """Ids of a class are about equally frequent, and all of them start a word or none does."""
        order = np.argsort(-counts, kind="stable")
        rest = order[ALONE:]
        halves = [rest[starts_word[rest]], rest[~starts_word[rest]]]
        groups = [order[k : k + 1] for k in range(min(ALONE, len(order)))]
        groups += [half[k : k + TOGETHER] for half in halves for k in range(0, len(half), TOGETHER)]
        order = np.concatenate(groups)
        number_of = np.empty(len(order), np.uint16)
        number_of[order] = np.arange(len(order))
        sizes = [len(group) for group in groups]
        return cls(
            number_of, np.append(np.repeat(np.arange(len(groups)), sizes), 0), np.cumsum([0, *sizes]),
            starts_word[[group[0] for group in groups]].astype(np.float32), counts[order] + 1.0,
        )

    def windows(self, ids: np.ndarray) -> np.ndarray:
        """Overlapping windows of numbers in which every id of a text is scored once."""
        n = -(-len(ids) // STRIDE)
        padded = np.full((n + 1) * STRIDE, len(self.number_of), np.uint16)
        padded[STRIDE : STRIDE + len(ids)] = self.number_of[ids]
        return np.concatenate([padded[:-STRIDE].reshape(n, STRIDE), padded[STRIDE:].reshape(n, STRIDE)], axis=1)


def initial_weights(vocabulary: Vocabulary, seed: int = 3) -> dict[str, np.ndarray]:
    """Predictions start from how often ids occur. ``ids`` holds query, key, value and what the last id says."""
    rng = np.random.default_rng(seed)
    n, totals = len(vocabulary.number_of), np.add.reduceat(vocabulary.counts, vocabulary.first[:-1])
    ids = rng.normal(0, 0.3, (n + 1, 4 * DIMENSIONS))
    ids[:, 3 * DIMENSIONS :] = 0
    weights = {
        "ids": ids, "distance": np.zeros(WINDOW),
        "classes": rng.normal(0, 0.1, (len(totals), DIMENSIONS)), "class_bias": np.log(totals / totals.sum()),
        "members": rng.normal(0, 0.1, (n, DIMENSIONS)),
        "member_bias": np.log(vocabulary.counts / totals[vocabulary.class_of[:-1]]),
    }
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=-1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=-1, keepdims=True)
    return logits


class AttentionModel:
    """One attention head over the window, plus what the last id alone says."""

    def __init__(self, weights: dict[str, np.ndarray], vocabulary: Vocabulary):
        self.w, self.vocabulary = weights, vocabulary

    def _forward(self, x: np.ndarray):
        query, key, value, last = np.split(self.w["ids"][x[:, :-1]], 4, axis=2)
        query = query[:, STRIDE - 1 :]
        attention = query @ np.swapaxes(key, 1, 2)
        attention += np.where(_VISIBLE, self.w["distance"][_DISTANCE], np.float32(-1e9))
        attention = _softmax(attention)
        hidden = (attention @ value + last[:, STRIDE - 1 :]).reshape(-1, DIMENSIONS)
        return query, key, value, attention, hidden, _softmax(hidden @ self.w["classes"].T + self.w["class_bias"])

    def _members(self, hidden: np.ndarray, target: np.ndarray):
        """For each class with several ids: its tokens, its numbers, and the chance of each number for each token."""
        classes, first = self.vocabulary.class_of[target], self.vocabulary.first
        order = np.argsort(classes, kind="stable")
        edges = np.searchsorted(classes[order], np.arange(len(first)))
        for k in np.flatnonzero((np.diff(edges) > 0) & (np.diff(first) > 1)):
            at, numbers = order[edges[k] : edges[k + 1]], slice(first[k], first[k + 1])
            yield at, numbers, _softmax(hidden[at] @ self.w["members"][numbers].T + self.w["member_bias"][numbers])

    def probabilities(self, x: np.ndarray, batch: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """Of each scored number, and that a word starts there."""
        found, start = [np.empty(0, np.float32)], [np.empty(0, np.float32)]
        for at in range(0, len(x), batch):
            part = x[at : at + batch]
            target = part[:, STRIDE:].ravel()
            *_, hidden, classes = self._forward(part)
            chance = classes[np.arange(len(target)), self.vocabulary.class_of[target]]
            for tokens, numbers, each in self._members(hidden, target):
                chance[tokens] *= each[np.arange(len(tokens)), target[tokens] - numbers.start]
            found.append(chance)
            start.append(classes @ self.vocabulary.starting)
        return np.concatenate(found), np.concatenate(start)

    def gradients(self, x: np.ndarray) -> dict[str, tuple]:
        """Of the summed cross-entropy, as (rows, values); padding behind a text is not scored."""
        w, target = self.w, x[:, STRIDE:].ravel()
        query, key, value, attention, hidden, error = self._forward(x)
        scored = np.flatnonzero(target < len(self.vocabulary.number_of))
        error[scored, self.vocabulary.class_of[target[scored]]] -= 1
        error[target == len(self.vocabulary.number_of)] = 0
        to_hidden = error @ w["classes"]
        members, member_bias = np.zeros_like(w["members"]), np.zeros_like(w["member_bias"])
        for at, numbers, each in self._members(hidden[scored], target[scored]):
            tokens = scored[at]
            each[np.arange(len(at)), target[tokens] - numbers.start] -= 1
            to_hidden[tokens] += each @ w["members"][numbers]
            members[numbers], member_bias[numbers] = each.T @ hidden[tokens], each.sum(axis=0)
        to_mixed = to_hidden.reshape(len(x), STRIDE, DIMENSIONS)
        to_attention = to_mixed @ np.swapaxes(value, 1, 2)
        to_score = attention * (to_attention - (to_attention * attention).sum(axis=2, keepdims=True))
        ids = np.zeros((len(x), WINDOW - 1, 4, DIMENSIONS), np.float32)
        ids[:, STRIDE - 1 :, 0] = to_score @ key
        ids[:, :, 1] = np.swapaxes(to_score, 1, 2) @ query
        ids[:, :, 2] = np.swapaxes(attention, 1, 2) @ to_mixed
        ids[:, STRIDE - 1 :, 3] = to_mixed
        seen = x[:, :-1].ravel()
        order = np.argsort(seen, kind="stable")
        first = np.flatnonzero(np.diff(seen[order].astype(np.int64), prepend=-1))
        every = slice(None)
        return {
            "ids": (seen[order][first], np.add.reduceat(ids.reshape(len(seen), -1)[order], first)),
            "distance": (every, np.bincount(_DISTANCE.ravel(), to_score.sum(axis=0).ravel(), WINDOW).astype(np.float32)),
            "classes": (every, error.T @ hidden), "class_bias": (every, error.sum(axis=0)),
            "members": (every, members), "member_bias": (every, member_bias),
        }


def train(
    weights: dict[str, np.ndarray], vocabulary: Vocabulary, x: np.ndarray, rate: float, batch: int = 256, seed: int = 0,
) -> dict[str, np.ndarray]:
    """One pass over the windows in a shuffled order; steps shrink for weights that moved much (Adagrad)."""
    w = {k: v.copy() for k, v in weights.items()}
    squares = {k: np.ones_like(v) for k, v in w.items()}
    order = np.random.default_rng(seed).permutation(len(x))
    for at in range(0, len(order), batch):
        for k, (rows, g) in AttentionModel(w, vocabulary).gradients(x[order[at : at + batch]]).items():
            squares[k][rows] += g * g
            w[k][rows] -= np.float32(rate) * g / np.sqrt(squares[k][rows])
    return w
