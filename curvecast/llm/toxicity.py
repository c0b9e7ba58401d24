"""Tag toxic words with a linear-chain conditional random field and score documents by them.

Labels mark whole documents.  Words that stand in many toxic and hardly any other
documents label the tokens of the toxic ones; the field is trained on those
sequences.  Its potentials are a weight for each word and a table of transitions.  For any text, forward and backward passes give each
word's probability of being toxic; together they give the document's score, and
runs of probable words give the offending places.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.llm.calibration import fit_logistic, sigmoid

WORD = re.compile(r"\w+")
ENOUGH = 8.0  # toxic words beyond which a score rises no further


class Emissions(dict):
    """Weight for "toxic" of each word, remembered up to a limit."""

    def __init__(self, weights: dict[str, float], bias: float, limit: int = 300_000):
        super().__init__()
        self.weights, self.bias, self.limit = weights, bias, limit

    def __missing__(self, word: str) -> float:
        value = self.bias + self.weights.get(word, 0.0)
        if len(word) <= 48:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


def marginals(emissions: list[np.ndarray], moves: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, float]:
    """Each token's probability of state 1, the expected number of moves between states, and the log partition sum.

    Sequences run side by side, longest first, so each step handles all that
    are long enough.  moves[a, b] is the potential of going from a to b.
    """
    order = sorted(range(len(emissions)), key=lambda i: -len(emissions[i]))
    sizes = np.array([len(emissions[i]) for i in order], np.int64)
    out, log_sum, expected = [np.zeros(0)] * len(emissions), 0.0, np.zeros((2, 2))
    if not len(sizes) or not sizes[0]:
        return out, expected, log_sum
    flat = np.concatenate([emissions[i] for i in order])
    starts = np.cumsum(sizes) - sizes
    longest = int(sizes[0])
    alive = np.searchsorted(-sizes, -np.arange(longest), "left")  # sequences longer than each step
    lift = np.exp(np.clip(flat, -30, 30))
    t = np.exp(moves)
    # forward[i]: share of state 1 after token i; norm[i]: what the shares were divided by
    forward, norm = np.empty(len(flat)), np.empty(len(flat))
    for step in range(longest):
        at = starts[:alive[step]] + step
        if step:
            p = forward[at - 1]
            zero, one = (1 - p) * t[0, 0] + p * t[1, 0], ((1 - p) * t[0, 1] + p * t[1, 1]) * lift[at]
        else:
            zero, one = 1.0, lift[at]
        norm[at] = total = zero + one
        forward[at] = one / total
    back0, back1 = np.ones(len(flat)), np.ones(len(flat))
    for step in range(longest - 2, -1, -1):
        at = starts[:alive[step + 1]] + step
        after = at + 1
        one = lift[after] * back1[after]
        back0[at] = (t[0, 0] * back0[after] + t[0, 1] * one) / norm[after]
        back1[at] = (t[1, 0] * back0[after] + t[1, 1] * one) / norm[after]
    toxic = np.clip(forward * back1, 0, 1)
    inner = np.ones(len(flat), bool)
    inner[starts[sizes > 0]] = False
    now = np.flatnonzero(inner)
    for a in (0, 1):
        left = forward[now - 1] if a else 1 - forward[now - 1]
        for b in (0, 1):
            expected[a, b] = (left * t[a, b] * (lift[now] * back1[now] if b else back0[now]) / norm[now]).sum()
    for i, s, n in zip(order, starts, sizes):
        out[i] = toxic[s:s + n]
    return out, expected, float(np.log(norm).sum())


@dataclass
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -8.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    scale: np.ndarray = field(default_factory=lambda: np.array([1.0, 0.0]))

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """Each word's probability of being toxic, for whole texts."""
        if not hasattr(self, "emissions"):
            self.emissions = Emissions(self.weights, self.bias)
        look = self.emissions.__getitem__
        words = [WORD.findall(t.lower()) for t in texts]
        return marginals([np.fromiter(map(look, w), float, len(w)) for w in words], self.moves)[0]

    def score(self, tagged: list[np.ndarray]) -> np.ndarray:
        return sigmoid(evidence(tagged) * self.scale[0] + self.scale[1])


def evidence(tagged: list[np.ndarray]) -> np.ndarray:
    """Number of toxic words up to ENOUGH, each weighed by the square of its probability.

    The square keeps the many clearly harmless words of a long text from adding up.
    """
    return np.minimum([(p * p).sum() for p in tagged], ENOUGH).astype(float)


def telling_words(texts: Iterable[set[str]], toxic: np.ndarray, least: int = 3, least_share: float = 0.01, purity: float = 0.8) -> set[str]:
    """Words in at least so many toxic documents, and that share of them, and in hardly any other documents."""
    seen = [Counter(), Counter()]
    for words, label in zip(texts, toxic):
        seen[int(label)].update(words)
    enough = max(least, least_share * toxic.sum())
    return {w for w, n in seen[1].items() if n >= enough and n >= purity * (n + seen[0][w] + 0.5)}


def train_toxicity(texts: list[str], labels: np.ndarray, weight: np.ndarray | None = None, rounds: int = 30, ridge: float = 1e-3) -> ToxicityModel:
    """Fit the field to labelled documents held in memory, by gradient steps scaled to each weight's history.

    weight says how much each document counts when the score is fitted.
    Without toxic documents or telling words every text gets a low score.
    """
    words = [WORD.findall(t.lower()) for t in texts]
    toxic = telling_words(map(set, words), labels)
    if not toxic:
        return ToxicityModel(scale=np.array([0.0, -3.0]))
    # Only words seen as toxic tokens get a weight; the bias holds for all others.
    names = {w: i for i, w in enumerate(sorted(toxic))}
    rows = [np.array([names.get(w, len(names)) for w in doc], np.int64) for doc in words]
    truth = [np.array([label and w in toxic for w in doc], float) for doc, label in zip(words, labels)]
    del words  # the sample's words take far more memory than their numbers
    flat, target = np.concatenate(rows), np.concatenate(truth)
    n = len(names)
    weights, bias, moves = np.append(np.full(n, 9.0), 0.0), -6.0, np.zeros((2, 2))
    history = np.full(n + 6, 1e-8)
    steps = np.zeros((2, 2))
    for y in truth:
        if len(y) > 1:
            a, b = y[:-1].astype(int), y[1:].astype(int)
            np.add.at(steps, (a, b), 1)
    for _ in range(rounds):
        energy = bias + weights[flat]
        found, expected, _ = marginals(np.split(energy, np.cumsum([len(r) for r in rows])[:-1]), moves)
        error = target - np.concatenate(found)
        gain = np.bincount(flat, error, n + 1)
        gain[n] = 0.0
        gradient = np.concatenate([gain - ridge * weights, [error.sum()], (steps - expected).ravel() - ridge * moves.ravel()])
        history += gradient**2
        move = gradient / np.sqrt(history)
        weights, bias, moves = weights + move[:n + 1], bias + move[n + 1], moves + 0.3 * move[n + 2:].reshape(2, 2)
    model = ToxicityModel({f: float(weights[i]) for f, i in names.items()}, float(bias), moves)
    values = [evidence(model.tag(texts[i:i + 256])) for i in range(0, len(texts), 256)]
    model.scale = fit_logistic(np.concatenate(values), labels.astype(float), weight)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts of at most this many documents of each label, by hash of the key, with weights that make the labels equal.

    labels holds doc_id and label.  Keys are drawn from it alone, so only the drawn documents' texts move.  Of rows with
    the same key, one text counts, and the higher label.
    """
    known = labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    drawn = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (0, 1)]
    keys = F.broadcast(drawn[0].unionByName(drawn[1]))  # at most twice most keys
    rows = docs.select("doc_id", "text").where("text is not null").join(keys, "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("label").alias("label")).orderBy("doc_id").collect()
    found = np.array([r.label for r in rows], np.int64)
    weight = most / np.maximum(np.bincount(found, minlength=2), 1)
    return [r.text for r in rows], found, weight[found]


def toxic_words(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """A struct column for docs[text]: score (0 to 1) and spans (start, end, probability) of likely toxic runs.

    Places count code points.  Null and empty texts hold no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample

    @F.pandas_udf("score double, spans array<struct<start: int, end: int, probability: double>>")
    def tag(texts: pd.Series) -> pd.DataFrame:
        scores, spans = [], []
        for i in range(0, len(texts), 1024):
            part = texts[i:i + 1024].fillna("").tolist()
            tagged = shared.value.tag(part)
            scores.append(shared.value.score(tagged))
            spans += [offending(t, p) if len(p) and p.max() >= 0.5 else [] for t, p in zip(part, tagged)]
        return pd.DataFrame({"score": np.concatenate(scores) if scores else np.zeros(0), "spans": pd.Series(spans, dtype=object)})

    return tag(F.col(text))


def offending(text: str, toxic: np.ndarray) -> list[dict]:
    """Runs of neighbouring words that are toxic rather than not."""
    runs: list[dict] = []
    last = -2
    for i, (m, p) in enumerate(zip(WORD.finditer(text.lower()), toxic)):
        if p >= 0.5:
            if last == i - 1:
                runs[-1] = {"start": runs[-1]["start"], "end": m.end(), "probability": max(runs[-1]["probability"], float(p))}
            else:
                runs.append({"start": m.start(), "end": m.end(), "probability": float(p)})
            last = i
    return runs
