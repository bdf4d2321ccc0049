"""Language of code-switched text by a linear-chain conditional random field over words.

Each word scores every language by its affixes, character n-grams and its own entry in the learned
lexicon; learned transitions tie neighbours together.  Forward-backward gives each word's language
probabilities, and their mean over a document gives its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run of letters, in pieces of about 40 where it is longer, as in scripts without spaces.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]{0,39}\p{M}*")

#: Label of texts without any letter.
UNKNOWN = "und"


def features(word: str) -> list[str]:
    """The word itself, its affixes of up to four characters and its 2- and 3-grams."""
    own = [f"={word}"] + [f"<{word[:k]}" for k in (1, 2, 3, 4)] + [f">{word[-k:]}" for k in (1, 2, 3, 4)]
    return own + [word[i : i + k] for k in (2, 3) for i in range(len(word) - k + 1)]


def marginals(scores: np.ndarray, first: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's label probabilities, and the expected counts of transitions.

    ``scores`` are the emission factors (words x labels), ``first`` marks a document's first word and
    ``move`` holds the transition factors.  All documents form one chain in which a first word ignores
    what stands before it.  The chain is cut into about as many pieces as each has words: the pieces'
    transfer matrices are multiplied side by side, joined one after the other, and then all pieces run
    forward and backward at once.  The result is the same as that of one pass along the chain.
    """
    n, labels = scores.shape
    step = max(1, int(np.sqrt(n)))
    pieces = -(-n // step)
    pad = pieces * step - n
    emit = np.concatenate([scores, np.ones((pad, labels))]).reshape(pieces, step, labels)
    cut = np.concatenate([first, np.ones(pad, bool)]).reshape(pieces, step)

    transfer = np.broadcast_to(np.eye(labels), (pieces, labels, labels)).copy()
    for s in range(step):
        moved = (transfer.reshape(-1, labels) @ move).reshape(transfer.shape)
        moved = np.where(cut[:, s, None, None], transfer.sum(2, keepdims=True), moved) * emit[:, s, None, :]
        transfer = moved / moved.sum((1, 2), keepdims=True)
    ahead, behind = np.ones((pieces, labels)), np.ones((pieces, labels))
    for p in range(1, pieces):
        ahead[p] = ahead[p - 1] @ transfer[p - 1]
        ahead[p] /= ahead[p].sum()
    for p in range(pieces - 2, -1, -1):
        behind[p] = transfer[p + 1] @ behind[p + 1]
        behind[p] /= behind[p].sum()

    forward, backward, before = np.empty_like(emit), np.empty_like(emit), np.empty_like(emit)
    state = ahead
    for s in range(step):
        before[:, s] = state
        state = np.where(cut[:, s, None], state.sum(1, keepdims=True), state @ move) * emit[:, s]
        state /= state.sum(1, keepdims=True)
        forward[:, s] = state
    state = behind
    for s in range(step - 1, -1, -1):
        backward[:, s] = state
        state = state * emit[:, s]
        state = np.where(cut[:, s, None], state.sum(1, keepdims=True), state @ move.T)
        state /= state.sum(1, keepdims=True)
    chance = (forward * backward).reshape(-1, labels)[:n]
    chance /= chance.sum(1, keepdims=True)
    left, right = before.reshape(-1, labels)[:n][~first], (emit * backward).reshape(-1, labels)[:n][~first]
    weight = 1 / np.einsum("ni,ij,nj->n", left, move, right, optimize=True)
    return chance, (left * weight[:, None]).T @ right * move


class LanguageModel:
    """Feature weights and transitions, with the scores of up to ``room`` words kept ready."""

    def __init__(self, labels: list[str], index: dict[str, int], weights: np.ndarray, move: np.ndarray, room: int = 300_000):
        self.labels, self.index, self.weights, self.move, self.room = labels, index, weights, move, room
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(labels)))

    def word_rows(self, words: list[str]) -> np.ndarray:
        """The rows of ``self.scores`` that hold the words' scores."""
        if len(self.known) > self.room:
            self.known, self.scores = {}, self.scores[:0]
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.concatenate([self.scores, self.weigh(new)])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def weigh(self, words: list[str]) -> np.ndarray:
        get = self.index.get
        found = [[i for i in map(get, features(w)) if i is not None] or [len(self.weights) - 1] for w in words]
        starts = np.cumsum([0, *map(len, found[:-1])])
        total = np.add.reduceat(self.weights[np.concatenate(found)], starts)
        return np.exp(np.clip(total - total.max(1, keepdims=True), -30, 0))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and mean probability of each text; ``und`` and 0 without letters, or if no language was learned."""
        words = [WORD.findall(t.lower()) if t else [] for t in texts]
        sizes = np.array([len(w) for w in words])
        full = np.flatnonzero(sizes)
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if len(full) and self.labels:
            starts = np.cumsum(sizes[full]) - sizes[full]
            rows = self.word_rows([w for ws in words for w in ws])
            first = np.zeros(len(rows), bool)
            first[starts] = True
            chance, _ = marginals(self.scores[rows], first, self.move)
            mean = np.add.reduceat(chance, starts) / sizes[full, None]
            best = mean.argmax(1)
            scores[full] = np.clip(mean[np.arange(len(full)), best], 0, 1)
            for i, b in zip(full, best):
                names[i] = self.labels[b]
        return names, scores


def fit(samples: list[tuple[str, str]], rounds: int = 40, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Learn from (label, text) pairs.

    The texts' words are cut into stretches of 5 to 60 and shuffled into one long code-switched chain, so
    that transitions between languages are learned as well.  Weights follow the gradient of the chain's
    likelihood with steps scaled to each weight's history.
    """
    rng = np.random.default_rng(seed)
    labels = sorted({label for label, _ in samples})
    stretches = []
    for label, text in samples:
        words, at = WORD.findall(text.lower()), 0
        while at < len(words):
            size = int(rng.integers(5, 61))
            stretches.append((labels.index(label), words[at : at + size]))
            at += size
    order = rng.permutation(len(stretches))
    gold = np.repeat([stretches[i][0] for i in order], [len(stretches[i][1]) for i in order]).astype(int)
    words = [w for i in order for w in stretches[i][1]]
    types = {w: i for i, w in enumerate(dict.fromkeys(words))}
    at = np.array([types[w] for w in words], int)
    index: dict[str, int] = {}
    of = [[index.setdefault(f, len(index)) for f in features(w)] for w in types]
    of_type, of_feature = np.repeat(np.arange(len(of)), [len(f) for f in of]), np.concatenate([*of, []]).astype(int)
    count, first = len(labels), np.zeros(len(words), bool)
    weights, moves = np.zeros((len(index) + 1, count)), np.zeros((count, count))
    past, past_moves = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    if not words:
        return LanguageModel(labels, index, weights, np.exp(moves))
    first[0] = True
    seen = np.zeros((count, count))
    np.add.at(seen, (gold[:-1], gold[1:]), 1)
    right = np.eye(count)[gold]

    def summed(rows: np.ndarray, into: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(into, rows[:, k], size) for k in range(count)], axis=1)

    for _ in range(rounds):
        total = summed(weights[of_feature], of_type, len(of))
        scores = np.exp(np.clip(total - total.max(1, keepdims=True), -30, 0))
        chance, expected = marginals(scores[at], first, np.exp(moves))
        by_type = summed(right - chance, at, len(of))
        slope = summed(by_type[of_type], of_feature, len(weights)) / len(words) - 1e-7 * weights
        slope_moves = (seen - expected) / len(words)
        past += slope**2
        past_moves += slope_moves**2
        weights += rate * slope / np.sqrt(past)
        moves += rate * slope_moves / np.sqrt(past_moves)
    return LanguageModel(labels, index, weights, np.exp(moves))


def fit_on(docs: DataFrame, rows: int = 2000, chars: int = 2000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a bounded sample.

    The sample is the ``rows`` documents with the lowest hash of their id, and from each a stretch of at
    most ``chars`` characters at a place given by that hash.  Rows without a language or text don't count.
    """
    place = F.xxhash64("doc_id")
    stretch = F.substring("text", F.pmod(place, F.greatest(F.length("text") - chars, F.lit(1))).cast("int") + 1, F.lit(chars))
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Hashes are even, so about twice ``rows`` lie under this bound; what reaches the driver doesn't grow with the table.
    bound = int(2**64 * min(1.0, (2 * rows + 100) / max(labelled.count(), 1))) - 2**63 - 1
    low = labelled.select("lang", stretch.alias("stretch"), place.alias("place")).filter(F.col("place") <= bound)
    sample = low.orderBy("place", "lang", "stretch").limit(rows)
    return fit([(r["lang"], r["stretch"]) for r in sample.collect()])


def identify(docs: DataFrame, model: LanguageModel, chars_at_once: int = 2_000_000) -> Column:
    """The predicted language of column ``text`` of ``docs``, as a struct of ``lang`` and ``score``.

    Whole texts are read; texts are taken together up to about ``chars_at_once`` characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sizes = texts.str.len().fillna(0).cumsum() // chars_at_once
            parts = [shared.value.predict(list(part)) for _, part in texts.groupby(sizes)]
            yield pd.DataFrame({
                "lang": [name for names, _ in parts for name in names],
                "score": np.concatenate([s for _, s in parts]) if parts else np.zeros(0),
            })

    return predict(F.col("text"))
