"""Language identification by character models with interpolated Kneser-Ney smoothing, one per language.

Texts are reduced to lower-case letters, folded into 63 symbols, with one break
between words.  The counts of three symbols in a row over all training texts
fix the models: at most 2**18 counts a language, however large the corpus.
The models are kept as one ascending array of the hashes of all symbol triples
seen, with each language's log probability beside it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvecast.llm.letters import code_points, letter_symbols

SYMBOLS = 64
UNKNOWN = "und"


def triples(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's symbols with the two before them, and each text's number of them (0 without letters)."""
    lowered = [t.lower() for t in texts]
    symbols = letter_symbols()[code_points(lowered)]
    kept = symbols > 0
    kept[1:] |= symbols[:-1] > 0  # the break after a word
    ends = np.cumsum([len(t) + 1 for t in lowered])
    starts = np.append(0, ends)[:-1]
    sizes = np.add.reduceat(kept, starts, dtype=np.int64) if len(texts) else np.zeros(0, np.int64)
    symbols = symbols[kept].astype(np.int32)
    one, two = np.append(0, symbols)[:-1], np.append([0, 0], symbols)[:-2]
    first = (np.cumsum(sizes) - sizes)[sizes > 0]
    one[first] = two[first] = 0
    two[first + 1] = 0  # a text has at least a letter and a break
    return (two * SYMBOLS + one) * SYMBOLS + symbols, sizes


@dataclass
class LanguageModels:
    languages: list[str]
    hashes: np.ndarray  # ascending
    logs: np.ndarray  # one row a hash, one column a language
    pair_logs: np.ndarray  # order 2, for triples that no language has seen: SYMBOLS**2 rows
    left_logs: np.ndarray  # log of what order 3 leaves to order 2 after each pair
    usual: np.ndarray  # cross-entropy of a language's own training text
    spread: np.ndarray  # its standard deviation for one symbol
    limit: np.ndarray  # cross-entropy above which a text is no language known here

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean of -log probability a symbol, for each text and language, and the number of symbols."""
        hashed, sizes = triples(texts)
        at = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
        logs = self.logs[at]
        unseen = np.flatnonzero(self.hashes[at] != hashed)
        logs[unseen] = self.left_logs[hashed[unseen] // SYMBOLS] + self.pair_logs[hashed[unseen] % SYMBOLS**2]
        sums = np.zeros((len(texts), len(self.languages)))
        full = sizes > 0
        if full.any():
            sums[full] = np.add.reduceat(logs, (np.cumsum(sizes) - sizes)[full], dtype=np.float64)
        return -sums / np.maximum(sizes, 1)[:, None], sizes


def count_triples(docs: DataFrame) -> DataFrame:
    """Counts of symbol triples for each language over all rows with a text and a lang."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for i in range(0, len(batch), 512):
                part = batch[i:i + 512]
                for lang, texts in part.text.groupby(part.lang):
                    hashed, _ = triples(texts.tolist())
                    counts[lang] = counts.get(lang, 0) + np.bincount(hashed, minlength=SYMBOLS**3)
        for lang, n in counts.items():
            seen = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "triple": seen.astype(np.int32), "n": n[seen]})

    rows = docs.where("text is not null and lang is not null").select("lang", "text")
    return rows.mapInPandas(count, "lang string, triple int, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))


def smoothed(counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Interpolate discounted counts (last axis: the next symbol) with a lower order; also what is left to it."""
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    discount = once / (once + 2 * twice) if once else 0.5
    total = counts.sum(-1, keepdims=True)
    left = np.where(total > 0, discount * (counts > 0).sum(-1, keepdims=True) / np.maximum(total, 1), 1.0)
    return np.maximum(counts - discount, 0) / np.maximum(total, 1) + left * lower, left[..., 0]


def train_language_models(docs: DataFrame) -> LanguageModels:
    """Fit the models of all languages in docs (text, lang) from counts over every row.

    limit lies halfway between a language's usual cross-entropy and that of its
    own letters in random order.
    """
    rows = count_triples(docs).toPandas()  # at most SYMBOLS**3 rows a language
    languages = sorted(rows.lang.unique())
    dense, pairs, left, usual, spread, limit = ([] for _ in range(6))
    for lang in languages:
        own = rows[rows.lang == lang]
        counts = np.zeros(SYMBOLS**3)
        counts[own.triple] = own.n
        counts = counts.reshape((SYMBOLS,) * 3)
        follows = (counts > 0).sum(0)  # in how many contexts a pair occurs
        one, _ = smoothed((follows > 0).sum(0), np.full(SYMBOLS, 1 / SYMBOLS))
        two, _ = smoothed(follows, one)
        three, rest = smoothed(counts, two)
        logs, share = np.log(np.maximum(three, 1e-12)), counts / counts.sum()
        single = share.sum((0, 1))
        mean = -(share * logs).sum()
        shuffled = -np.einsum("a,b,c,abc->", single, single, single, logs)
        dense.append(logs.ravel())
        pairs.append(np.log(np.maximum(two, 1e-12)).ravel())
        left.append(np.log(np.maximum(rest, 1e-12)).ravel())
        usual.append(mean)
        spread.append(np.sqrt((share * (logs + mean) ** 2).sum()))
        limit.append((mean + shuffled) / 2)
    hashes = np.unique(rows.triple.to_numpy(np.int32))
    stack = lambda columns, pick=slice(None): np.array([c[pick] for c in columns], np.float32).T.copy()
    return LanguageModels(languages, hashes, stack(dense, hashes), stack(pairs), stack(left),
                          np.array(usual), np.array(spread), np.array(limit))


def identify(docs: DataFrame, models: LanguageModels, text: str = "text") -> Column:
    """A struct column for docs[text]: lang_pred, score (0 to 1), cross_entropy and rejected.

    The language with the lowest cross-entropy a symbol wins, ties going to the
    first in alphabetical order.  A null text or one without letters is und with
    score 0 and rejected.  rejected also marks texts whose cross-entropy, less
    what chance allows at their length, exceeds the winner's limit.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)  # bounded: see train_language_models

    @F.pandas_udf("lang_pred string, score double, cross_entropy double, rejected boolean")
    def best(texts: pd.Series) -> pd.DataFrame:
        m, parts = shared.value, []
        for i in range(0, len(texts), 256):
            part = texts[i:i + 256].fillna("").tolist()
            if not m.languages:
                parts.append(pd.DataFrame({"lang_pred": [UNKNOWN] * len(part), "score": 0.0, "cross_entropy": np.nan, "rejected": True}))
                continue
            entropy, n = m.cross_entropy(part)
            top = entropy.argmin(1)
            least = entropy.min(1)
            odds = np.exp(-(entropy - least[:, None]) * np.minimum(n, 40)[:, None]).sum(1)
            over = least - 3 * m.spread[top] / np.sqrt(np.maximum(n, 1)) > m.limit[top]
            parts.append(pd.DataFrame({"lang_pred": np.where(n > 0, np.array(m.languages, object)[top], UNKNOWN), "score": np.where(n > 0, 1 / odds, 0.0),
                                       "cross_entropy": np.where(n > 0, least, np.nan), "rejected": over | (n == 0)}))
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(
            {"lang_pred": pd.Series(dtype=str), "score": pd.Series(dtype=float), "cross_entropy": pd.Series(dtype=float), "rejected": pd.Series(dtype=bool)})

    return best(F.col(text))
