"""Toxicity of texts by a chain of linear classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from math import exp, fsum
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: ASCII letters in lower case, other ASCII characters as blanks; all other bytes stay.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Lengths of the beginnings that a word is known by, in bytes.
_STEMS = (3, 4, 5, 6)
#: Texts with a higher probability count as toxic.
TOXIC_FROM = 0.4
#: Rarer traits are not learned from.
MIN_TEXTS = 4


def words_of(text: str | None) -> set[bytes]:
    return set((text or "").encode("utf-8", "replace").translate(_LETTERS).split())


def traits(word: bytes) -> list[int]:
    """Hashes of what a word may be known by: itself and its beginnings, which inflected forms share."""
    return [crc32(word), *(crc32(word[:n], 1) for n in _STEMS if len(word) > n)]


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


@dataclass
class LinearModel:
    """A logistic regression: weights of traits, of earlier categories' probabilities, and a constant."""

    traits: np.ndarray
    weights: np.ndarray
    constant: float
    learned: bool = True  # from texts of both classes


def _present(text_of: np.ndarray, trait_of: np.ndarray, chosen: np.ndarray, n_texts: int) -> np.ndarray:
    """A row per text, a column per chosen trait: 1 where the text has it."""
    at = np.searchsorted(chosen, trait_of)
    at[at == len(chosen)] = 0
    has = chosen[at] == trait_of if len(chosen) else np.zeros(len(at), bool)
    x = np.zeros((n_texts, len(chosen)), np.float32)
    x[text_of[has], at[has]] = 1
    return x


def _choose(text_of: np.ndarray, trait_of: np.ndarray, labels: np.ndarray, used: np.ndarray, max_traits: int) -> np.ndarray:
    """The traits whose shares in the two classes lie furthest apart, in standard errors."""
    sizes = [max(1, int((used & (labels == k)).sum())) for k in (0, 1)]
    counts = [np.bincount(trait_of[(used & (labels == k))[text_of]], minlength=trait_of.max(initial=-1) + 1) for k in (0, 1)]
    both = (counts[0] + counts[1]) / sum(sizes)
    error = np.sqrt(both * (1 - both) * (1 / sizes[0] + 1 / sizes[1]) + 1e-12)
    contrast = np.abs(counts[1] / sizes[1] - counts[0] / sizes[0]) / error
    contrast[counts[0] + counts[1] < MIN_TEXTS] = 0
    return np.sort(np.argsort(-contrast, kind="stable")[:max_traits])


def _descend(x: np.ndarray, y: np.ndarray, steps: int, penalty: float) -> np.ndarray:
    """Accelerated gradient descent; the step is one over the loss's greatest curvature."""
    v = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    rate = 1 / (0.25 * float(np.linalg.norm(x @ v)) ** 2 / len(y) * 1.05 + penalty)
    shrink = np.full(x.shape[1], penalty, np.float32)
    shrink[-1] = 0
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        last, w = w, ahead - rate * (x.T @ (_probability(x @ ahead) - y) / len(y) + shrink * ahead)
        ahead = w + step / (step + 3) * (w - last)
    return w


def fit_chain(texts: Iterable[str | None], labels: np.ndarray, folds: int = 3, max_traits: int = 300, steps: int = 300,
              penalty: float = 1e-5) -> list[LinearModel]:
    """Trains a model for each column of ``labels``; later ones also see the earlier categories' probabilities.

    Those that a later model is trained with are out-of-fold: each text's comes from a model
    that never saw the text.  Otherwise later models would trust them more
    than they deserve on new texts.
    """
    found = [np.fromiter({t for w in words_of(text) for t in traits(w)}, np.uint32) for text in texts]
    n = len(found)
    text_of = np.repeat(np.arange(n), [len(f) for f in found])
    names, trait_of = np.unique(np.concatenate([*found, np.zeros(0, np.uint32)]), return_inverse=True)
    common = np.bincount(trait_of, minlength=len(names))[trait_of] >= MIN_TEXTS
    text_of, trait_of = text_of[common], trait_of[common]
    fold, earlier, chain = np.arange(n) % folds, np.zeros((n, 0), np.float32), []

    def fit(y: np.ndarray, used: np.ndarray) -> tuple[LinearModel, np.ndarray]:
        """The model learned from the texts in use, and its probabilities for all texts."""
        chosen = _choose(text_of, trait_of, y, used, max_traits)
        x = np.concatenate([_present(text_of, trait_of, chosen, n), earlier, np.ones((n, 1), np.float32)], axis=1)
        w = _descend(x[used], y[used].astype(np.float32), steps, penalty) if used.any() else np.zeros(x.shape[1], np.float32)
        return LinearModel(chosen, w[:-1], float(w[-1])), _probability(x @ w)

    for category in range(labels.shape[1]):
        y = labels[:, category]
        chain.append(fit(y, np.ones(n, bool))[0])
        if category + 1 < labels.shape[1]:
            unseen = np.zeros(n, np.float32)
            for k in range(folds):
                unseen[fold == k] = fit(y, fold != k)[1][fold == k]
            earlier = np.column_stack([earlier, unseen])
    both = [len(set(y.tolist())) > 1 for y in labels.T]
    return [replace(m, traits=names[m.traits], learned=b) for m, b in zip(chain, both)]  # in the same order, as both are sorted


def train(docs: DataFrame, labels: DataFrame, categories: list[str], max_texts: int = 4000) -> list[LinearModel]:
    """Fits the chain on at most ``max_texts`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and a 0/1 column for each of the ``categories``, in the chain's
    order.  Rows with a null there, or for documents that are not among ``docs``, aren't used.
    """
    order = F.xxhash64("doc_id")
    known = labels.select("doc_id", *(F.col(c).cast("int") for c in categories)).dropna().join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = known.orderBy(order, "doc_id").limit(max_texts)
    # At most max_texts rows of a few numbers: small enough to send to every task that scans the documents.
    # The second limit holds where ids repeat.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy(order, "doc_id", "text").limit(max_texts).toPandas()
    return fit_chain(rows["text"], rows[categories].to_numpy(np.int64).reshape(len(rows), len(categories)))


def probabilities(text: str | None, known: Callable[[bytes], tuple[int, ...]], weights: list[dict[int, float]],
                  chain: list[LinearModel]) -> list[float]:
    """Each category's probability for a text; ``known`` gives a word's traits that any model uses."""
    found, row = set().union(*map(known, words_of(text))), []
    for own, model in zip(weights, chain):
        before = zip(row, model.weights[len(model.traits):].tolist())
        logit = fsum([*(own[t] for t in found if t in own), *(p * w for p, w in before), model.constant])
        row.append(1 / (1 + exp(-max(-30.0, min(30.0, logit)))))
    return row


def score(chain: list[LinearModel], categories: list[str]) -> Callable[..., Column]:
    """A column function: whole text to a struct with the probability of each category."""
    weights = [dict(zip(m.traits.tolist(), m.weights.tolist())) for m in chain]

    @F.pandas_udf(T.StructType([T.StructField(c, T.DoubleType()) for c in categories]))
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        used = set().union(*weights)

        @lru_cache(60_000)
        def known(word: bytes) -> tuple[int, ...]:
            return tuple(t for t in traits(word) if t in used)

        for texts in batches:
            yield pd.DataFrame([probabilities(t, known, weights, chain) for t in texts], columns=categories, dtype="float64")

    return scored


def toxicity(docs: DataFrame, labels: DataFrame, categories: list[str]) -> Column:
    """The probabilities of all ``categories`` for the text of each of the ``docs``, as one struct column.

    Trained on the labelled ones among them (see ``train``).  A category's probability is null
    if they don't include documents both with and without it, as then nothing can be learned.
    A null text counts as empty.
    """
    chain = train(docs, labels, categories)
    found = score(chain, categories)(F.col("text").cast("string"))
    for category, model in zip(categories, chain):
        if not model.learned:
            found = found.withField(category, F.lit(None).cast("double"))
    return found
