"""A quality classifier on document statistics: random Fourier features, ridge regression, isotonic calibration.

Random cosines of the statistics approximate a Gaussian kernel, so a linear
model on them draws curved borders between good and bad documents. The normal
equations of ridge regression are sums over rows: every partition sums its own,
and only their totals reach the driver. So do the calibration's counts, one for
each of at most ``CELLS`` ranges of the score. All labelled rows are used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import quality_rules
from vitrine.llm.storage import in_slices

STOP_WORDS = frozenset(quality_rules.STOP_WORDS)

#: Groups of ASCII characters whose share of the text counts.
GROUPS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:", b"!?", b"#*$%&@^~=+", b"|<>{}[]_/", b"\n"
)
MEMBERS = np.array([[byte in group for group in GROUPS] for byte in range(256)], dtype=float)
#: Raw scores are counted in ranges of this width, clipped to -1..2.
CELL = 1 / 1024
CELLS = round(3 / CELL)


def measures(text: str) -> np.ndarray:
    """What the classifier sees of a whole text: lengths, and shares of characters and words, on a log scale."""
    data, words = np.frombuffer(text.encode("utf-8", "replace"), np.uint8), text.split()
    n, size = max(len(words), 1), max(len(data), 1)
    counts = (sum(map(eq, words, words[1:])), len(set(words)), sum(map(STOP_WORDS.__contains__, text.lower().split())))
    shares = np.concatenate([np.bincount(data, minlength=256) @ MEMBERS / size, np.array(counts) / n])
    return np.log1p(np.concatenate([[len(words), len(text) / n], 100 * shares]))


def with_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``statistics`` of every whole text; NULL counts as empty, and an empty text has zeros."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [measures(value.as_py() or "") for value in batch[text]]
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(found, pa.list_(pa.float64()))], [key, "statistics"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(measured, f"`{key}` {kind}, statistics array<double>")


@dataclass
class QualityModel:
    """Scores statistics; ``rises`` and ``levels`` are the corners of the calibration."""

    centre: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    rises: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """A constant and random cosines, whose products approximate a Gaussian kernel."""
        angles = (statistics - self.centre) / self.spread @ self.waves + self.phases
        return np.hstack([np.ones((len(statistics), 1)), np.cos(angles) * np.sqrt(2 / len(self.phases))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, -1, 2)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The calibrated probability; a hundredth of it follows the raw score, so that few documents tie."""
        raw = self.raw(statistics)
        return 0.99 * np.interp(raw, self.rises, self.levels) + 0.01 * (raw + 1) / 3


def rising_levels(where: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of cells in rising order: neighbours that fall are pooled until no level falls.

    ``labels`` and ``rows`` are the summed labels and the rows of each cell.
    Gives the mean place and the level of every pool.
    """
    pools: list[list[float]] = []
    for x, y, n in zip(where.tolist(), labels.tolist(), rows.tolist()):
        pools.append([x * n, y, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.array([x / n for x, _, n in pools]), np.array([y / n for _, y, n in pools])


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def fit_quality(labelled: DataFrame, features: int = 128, penalty: float = 0.1, seed: int = 7) -> QualityModel:
    """A model from rows of ``statistics`` and ``label`` (0 or 1).

    Rows with NULL in either are left out, and repeated rows count each.
    Without any row the model scores everything 0.5. ``labelled`` is read three
    times and should be a stored table.
    """
    labelled = labelled.where("statistics IS NOT NULL AND label IS NOT NULL").select("statistics", F.col("label").cast("double"))
    entries = labelled.select(F.posexplode("statistics").alias("at", "value")).groupBy("at")
    moments = sorted(entries.agg(F.avg("value"), F.stddev_pop("value")).collect())
    width, draw = len(moments), np.random.default_rng(seed)
    model = QualityModel(
        np.array([m for _, m, _ in moments]), np.array([s or 1.0 for *_, s in moments]),
        draw.standard_normal((width, features)) / np.sqrt(max(width, 1)), draw.uniform(0, 2 * np.pi, features),
        np.zeros(features + 1), np.zeros(1), np.full(1, 0.5),
    )
    if not width:
        return model

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 2, features + 2))
        for batch in batches:
            rows = np.hstack([model.features(_matrix(batch["statistics"])), batch["label"].to_numpy()[:, None]])
            total += rows.T @ rows
        i, j = np.triu_indices(features + 2)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "value"])

    sums = np.zeros((features + 2, features + 2))
    parts = labelled.mapInArrow(products, "i long, j long, value double")
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():  # one number for each pair of features
        sums[i, j] = sums[j, i] = value
    ridge = penalty * np.diag([0.0] + [1.0] * features)
    model.weights = np.linalg.solve(sums[:-1, :-1] + ridge, sums[:-1, -1])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(model.raw(_matrix(batch["statistics"])) / CELL).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(cells), batch["label"]], ["cell", "label"])

    cells = labelled.mapInArrow(placed, "cell long, label double").groupBy("cell").agg(F.sum("label"), F.count("*")).collect()
    at, good, rows = np.array(sorted(cells), dtype=float).T
    model.rises, model.levels = rising_levels((at + 0.5) * CELL, good, rows)
    return model


def score_quality(measured: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher is better) of every row of ``statistics``; no rows are moved."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = len(model.centre) > 0
            scores = model.score(_matrix(batch["statistics"])) if known and len(batch) else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(scores)], [key, "score"])

    kind = measured.schema[key].dataType.simpleString()
    return measured.select(key, "statistics").mapInArrow(scored, f"`{key}` {kind}, score double")


def classify_quality(measured: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` of every document, by a model fitted on those that ``labels`` names.

    ``measured`` has ``key`` and ``statistics`` and should be a stored table.
    Documents without a label, with NULL keys or repeated ones get their own
    scores; an empty table gives an empty result. Other columns are not read.
    """
    known = labels.select(key, F.col(label).alias("label"))
    return score_quality(measured, fit_quality(measured.select(key, "statistics").join(known, key).select("statistics", "label")), key)
