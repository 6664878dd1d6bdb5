"""Toxicity grades by cumulative-link ordinal regression on the words of a text.

One weight per word is shared by all grades; ordered thresholds on the summed
weights separate them: P(grade > k) = sigmoid(score - threshold k).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are hashed into this many features.
FEATURES = 1 << 20
#: Steps of the hash that picks training rows: far more than there are labels.
STEPS = 1 << 40


def word_features(text: str) -> Column:
    """The different words of a text and their stems (first four and five letters), hashed; NULL text has none.

    Stems let a word count that the training rows hold in other forms only.
    """
    words = F.array_distinct(F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}]+"), ""))
    forms = F.concat(
        F.transform(words, lambda w: F.xxhash64(w)),
        F.transform(F.filter(words, lambda w: F.length(w) > 3), lambda w: F.xxhash64(F.substring(w, 1, 4), F.lit(4))),
        F.transform(F.filter(words, lambda w: F.length(w) > 4), lambda w: F.xxhash64(F.substring(w, 1, 5), F.lit(5))),
    )
    return F.array_distinct(F.transform(forms, lambda h: F.pmod(h, F.lit(FEATURES)).cast("int")))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Summed weights of each text; ``starts`` has one entry more than there are texts."""
        total = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
        return total[starts[1:]] - total[starts[:-1]]

    def above(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text and each threshold k."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def fit_ordinal(
    features: np.ndarray, starts: np.ndarray, grades: np.ndarray, steps: int = 120, sparsity: float = 2e-3
) -> OrdinalModel:
    """Maximum likelihood with an L1 penalty, by accelerated proximal gradient steps.

    ``grades`` run from 0. Each word has its own step size, from how often and
    in how long texts it occurs. The penalty leaves a weight only to words that
    tell grades apart, so thousands of neutral words in a long text add
    nothing; words of one or two texts and of over a fifth of them have none.
    """
    n, top = len(grades), max(1, int(grades.max(initial=0)))
    text = np.repeat(np.arange(n), np.diff(starts))
    texts = np.bincount(features, minlength=FEATURES)
    telling = ((texts > 2) & (texts <= max(3, n / 5)))[features]
    used, features = np.unique(features[telling], return_inverse=True)
    text = text[telling]
    lengths = np.bincount(text, minlength=n)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    above = grades[:, None] > np.arange(top)[None, :]
    share = np.clip(above.mean(axis=0), 1e-4, 1 - 1e-4) if n else np.full(top, 1e-4)
    limits = ahead_limits = -np.log(share / (1 - share))
    weights = ahead = np.zeros(len(used))
    pace = 1 / np.maximum(np.bincount(features, weights=lengths[text] + 1.0, minlength=len(used)) / (4 * max(n, 1)), 1e-3)
    limit_pace, momentum, at = 4 / (lengths.mean() + 1 if n else 1), 1.0, np.arange(n)
    for _ in range(steps if n else 0):
        model = OrdinalModel(ahead, ahead_limits)
        p = np.column_stack([np.ones(n), model.above(model.scores(features, starts)), np.zeros(n)])
        upper, lower = p[at, grades], p[at, grades + 1]
        likelihood = np.maximum(upper - lower, 1e-9)
        # Slopes of the log-likelihood in the score, and in the thresholds on either side of the grade.
        slope = (upper * (1 - upper) - lower * (1 - lower)) / likelihood
        up = np.bincount(features, weights=slope[text], minlength=len(used)) / n
        edges = p[:, 1:-1] * (1 - p[:, 1:-1]) / likelihood[:, None]
        sides = (grades[:, None] == np.arange(top)).astype(float) - (grades[:, None] == np.arange(1, top + 1))
        new_limits = np.maximum.accumulate(ahead_limits + limit_pace * (edges * sides).mean(axis=0) + 1e-6 * np.arange(top))
        moved = ahead + pace * up
        new = np.sign(moved) * np.maximum(np.abs(moved) - pace * sparsity, 0)
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        push = (momentum - 1) / following
        ahead, ahead_limits = new + push * (new - weights), np.maximum.accumulate(new_limits + push * (new_limits - limits))
        weights, limits, momentum = new, new_limits, following
    whole = np.zeros(FEATURES, dtype=np.float32)
    whole[used] = weights
    return OrdinalModel(whole, limits)


def only(features: np.ndarray, starts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with the wanted features alone."""
    keep = wanted[features]
    return features[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def fit_severity(features: np.ndarray, starts: np.ndarray, toxic: np.ndarray) -> OrdinalModel:
    """A model of grades 0 to 3 from yes/no labels.

    A first, sparse fit finds the features that tell toxic texts from others.
    A toxic text has grade 1 with one typical feature at most, 2 with two or
    three, and 3 with more. The grades are then fitted on those features, with
    next to no penalty, so that their weights are not shrunk.
    """
    found = fit_ordinal(features, starts, toxic).weights
    typical = np.diff(only(features, starts, found > 0.5)[1])
    grades = np.where(toxic > 0, 1 + (typical > 1) + (typical > 3), 0)
    return fit_ordinal(*only(features, starts, found != 0), grades, steps=300, sparsity=1e-5)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> OrdinalModel:
    """Fit on at most about ``max_rows`` labelled documents, chosen by the hash of their id.

    ``labels`` has doc_id and toxic (0 or 1; rows with NULL are left out).
    The driver holds the hashed words of these rows only. Labels of which none
    leads to a training row are an error, since such a model would call
    nothing toxic.
    """
    usable = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    count = usable.count()
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(STEPS)) < int(min(1.0, max_rows / max(1, count)) * STEPS))
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most about max_rows ids
        .select("toxic", word_features("text").alias("words"))
        .toArrow()
    )
    if count and not rows.num_rows and not docs.isEmpty():
        raise ValueError(f"none of {count} labels leads to a training row")
    words = rows["words"].combine_chunks()
    if isinstance(words, pa.ChunkedArray):
        words = pa.concat_arrays(words.chunks) if words.num_chunks else pa.array([], pa.list_(pa.int32()))
    toxic = (rows["toxic"].to_numpy() > 0).astype(int)
    features, starts = words.flatten().to_numpy(), np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())]).astype(int)
    return fit_severity(features, starts, toxic)


def rate_toxicity(docs: DataFrame, model: OrdinalModel, words: str = "words", cut: float = 0.5) -> DataFrame:
    """Replace column ``words`` (from ``word_features``) by ``severity`` and ``toxic``.

    ``severity`` is the expected grade, and ``toxic`` says whether some grade
    above 0 has at least the probability ``cut``. All other columns pass
    through; a text without words gets the severity of neutral words. The few
    features that have a weight are constants of the expression, so rows are
    neither moved nor handed to Python.
    """
    used = np.flatnonzero(model.weights)
    score = F.lit(0.0)
    if len(used):
        weights = F.map_from_arrays(F.lit(used.tolist()), F.lit(model.weights[used].astype(float).tolist()))
        hits = F.array_intersect(F.col(words), F.lit(used.tolist()))
        score = F.aggregate(hits, F.lit(0.0), lambda total, word: total + F.element_at(weights, word))
    rated = docs.drop("severity", "toxic").withColumn("_vt_score", score).drop(words)
    above = [1 / (1 + F.exp(F.lit(float(limit)) - F.col("_vt_score"))) for limit in model.thresholds]
    return rated.withColumns({"severity": sum(above[1:], above[0]), "toxic": above[0] >= cut}).drop("_vt_score")
