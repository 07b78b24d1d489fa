"""A small convolutional text classifier in numpy.

Words are hashed to embeddings, filters of several widths slide over the whole
text, each filter keeps its largest response anywhere in it, and a logistic
layer reads those. One strong phrase therefore decides a text of any length.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np

WIDTHS, FILTERS, HASHES = (1, 2, 3), 16, 1 << 30
#: Words in fewer training texts than this carry no embedding; the classifier would only learn them by heart.
LEAST_TEXTS = 5
#: Words held in memory at once while scoring.
CHUNK_WORDS = 1 << 17
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def word_ids(body: bytes) -> np.ndarray:
    """Hashes of the words of a text (UTF-8 bytes): runs of letters, digits and characters outside ASCII."""
    words = body.translate(_PLAIN).split()
    return np.fromiter(map(crc32, words), np.uint32, len(words)).astype(np.int64) % HASHES


@dataclass
class ConvNet:
    known: np.ndarray  # ascending hashes of the words that have an embedding
    embedding: np.ndarray  # (words + 1, FILTERS), the last row zero for padding and all other words
    filters: list[np.ndarray]  # per width: (width, FILTERS, FILTERS)
    weights: np.ndarray
    bias: float
    thresholds: dict[str | None, float]  # by language; the one under None holds for all others

    def responses(self, texts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Filter outputs at every position of the joined texts, the padded ids, and where each text starts."""
        gap = np.full(max(WIDTHS), HASHES)
        words = np.concatenate([x for t in texts for x in (t, gap)])
        ids = np.searchsorted(self.known, words)
        ids[np.append(self.known, -1)[ids] != words] = len(self.known)
        begin = np.concatenate([[0], np.cumsum([len(t) + len(gap) for t in texts])[:-1]])
        x = self.embedding[ids]
        size = len(ids) - max(WIDTHS) + 1
        return [sum(x[j:j + size] @ f[j] for j in range(len(f))) for f in self.filters], ids, begin

    def pooled(self, texts: list[np.ndarray]) -> np.ndarray:
        """Largest responses at the words of each text; those in the gap behind it would reach into the next text."""
        outputs, _, begin = self.responses(texts)
        edges = np.stack([begin, begin + [max(len(t), 1) for t in texts]], axis=1).ravel()
        edges = edges[edges < len(outputs[0])]
        return np.maximum(np.concatenate([np.maximum.reduceat(o, edges)[::2] for o in outputs], axis=1), 0)

    def _pooled_long(self, text: np.ndarray, chunk: int) -> np.ndarray:
        """The same for one long text, from pieces that overlap; only the last one has responses at the text's end."""
        step = chunk - max(WIDTHS) + 1
        top = [np.concatenate([o[:min(step, len(text) - at)].max(0) for o in self.responses([text[at:at + chunk]])[0]])
               for at in range(0, len(text), step)]
        return np.maximum(np.max(top, axis=0), 0)

    def score(self, texts: list[np.ndarray], chunk: int = CHUNK_WORDS) -> np.ndarray:
        """Probability of label 1 for each text, whatever the ``chunk`` of words handled at once."""
        result, held, size = [], [], 0
        for i, text in enumerate(texts):
            if len(text) > chunk:
                result.append((i, self._pooled_long(text, chunk)))
                continue
            held.append((i, text))
            size += len(text) + max(WIDTHS)
            if size >= chunk:
                result.append(([i for i, _ in held], self.pooled([t for _, t in held])))
                held, size = [], 0
        if held:
            result.append(([i for i, _ in held], self.pooled([t for _, t in held])))
        pooled = np.zeros((len(texts), len(self.weights)))
        for rows, values in result:
            pooled[rows] = values
        return 1 / (1 + np.exp(-(pooled @ self.weights + self.bias)))


def _word_evidence(texts: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words to embed, and how much the presence of each speaks for label 1: smoothed log odds, 0 at least."""
    words, text = np.concatenate([np.unique(t) for t in texts]), np.repeat(labels, [len(np.unique(t)) for t in texts])
    known, slot, seen = np.unique(words, return_inverse=True, return_counts=True)
    positive = np.bincount(slot, text, len(known))
    share = labels.mean()
    odds = np.log((positive + share) / (seen - positive + 1 - share) * (1 - share) / share)
    often = seen >= LEAST_TEXTS
    return known[often], np.clip(odds[often], 0, 3)


def fit_convnet(texts: list[np.ndarray], labels: np.ndarray, share: float, epochs: int = 12, batch: int = 64,
                rate: float = 0.15) -> ConvNet:
    """Train on ``texts`` (word ids) and ``labels``; ``share`` is the share of label 1 outside the sample.

    A word starts with its evidence in one dimension and each filter with a
    dimension of its own, so that together they begin by counting different
    telling words; all parameters are then trained by Adagrad. Only the positions
    that win a maximum carry a gradient, so a step costs little more than the
    forward pass. Without both labels the score is ``share`` for every text.
    """
    rng = np.random.default_rng(0)
    odds = np.log(share / (1 - share))
    if len(set(labels.tolist())) < 2:
        return ConvNet(np.zeros(0, np.int64), np.zeros((1, FILTERS)), [np.zeros((w, FILTERS, FILTERS)) for w in WIDTHS],
                       np.zeros(len(WIDTHS) * FILTERS), odds, {})
    known, evidence = _word_evidence(texts, labels)
    embedding = rng.normal(0, 0.02, (len(known) + 1, FILTERS))
    embedding[np.arange(len(known)), known % FILTERS] += evidence
    embedding[-1] = 0
    filters = [(np.eye(FILTERS) + rng.normal(0, 0.02, (w, FILTERS, FILTERS))) / w for w in WIDTHS]
    weights = np.full(len(WIDTHS) * FILTERS, 0.3)
    net = ConvNet(known, embedding, filters, weights, odds, {})
    prior = np.log(labels.mean() / (1 - labels.mean()))
    net.bias = prior - 2
    sums = [np.full_like(p, 1e-2) for p in (embedding, *filters, weights)]
    bias_sum = 1e-2

    def step(parameter: np.ndarray, total: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        total[rows] += gradient ** 2
        parameter[rows] -= rate * gradient / np.sqrt(total[rows])

    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            outputs, ids, begin = net.responses([texts[i] for i in chosen])
            ends = np.append(begin[1:], len(outputs[0]))
            best = [np.array([o[a:b].argmax(0) + a for a, b in zip(begin, ends)]) for o in outputs]
            top = np.concatenate([o[p, np.arange(FILTERS)] for o, p in zip(outputs, best)], axis=1)
            pooled = np.maximum(top, 0)
            error = (1 / (1 + np.exp(-(pooled @ weights + net.bias))) - labels[chosen]) / len(chosen)
            back = error[:, None] * weights * (top > 0)
            words, word_gradient = [], []
            for k, (f, place) in enumerate(zip(filters, best)):
                g = back[:, k * FILTERS:(k + 1) * FILTERS]
                change = np.empty_like(f)
                for j in range(len(f)):
                    word = ids[place + j]
                    change[j] = np.einsum("bfd,bf->df", embedding[word], g)
                    words.append(word.ravel())
                    word_gradient.append((g[:, :, None] * f[j].T).reshape(-1, FILTERS))
                step(f, sums[1 + k], change + 1e-4 * f)
            rows, slot = np.unique(np.concatenate(words), return_inverse=True)
            gradient = np.zeros((len(rows), FILTERS))
            np.add.at(gradient, slot, np.concatenate(word_gradient))
            step(embedding, sums[0], gradient, rows)
            embedding[-1] = 0
            step(weights, sums[-1], pooled.T @ error + 1e-4 * weights)
            bias_sum += error.sum() ** 2
            net.bias -= rate * error.sum() / np.sqrt(bias_sum)
    net.bias += odds - prior
    return net


def best_threshold(scores: np.ndarray, positive: np.ndarray, count: np.ndarray) -> float:
    """The score from which calling a text positive gives the best F1, midway to the next lower score.

    The scores differ; each stands for ``count`` texts, of which ``positive`` have label 1.
    """
    order = np.argsort(-scores)
    f1 = 2 * positive[order].cumsum() / (count[order].cumsum() + positive.sum())
    at = int(f1.argmax())
    lower = scores[order[at + 1]] if at + 1 < len(order) else 0.0
    return float((scores[order[at]] + lower) / 2)
