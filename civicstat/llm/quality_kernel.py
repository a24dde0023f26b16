"""Quality scores by kernel ridge regression on statistics of each text.

Random Fourier features make a linear model approximate a Gaussian kernel over
a dozen statistics of a text (length, repetition, symbols, capitals ...).  The
ridge weights solve normal equations that are summed per partition; isotonic
regression on texts left out of the fit turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicstat.llm.batches import slices, with_results
from civicstat.llm.labelled import held_out, training_texts
from civicstat.scratch import stored

#: Byte classes counted in a text; all bytes from 128 on belong to letters beyond ASCII.
CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!",
    b"#*$%&|<>=+~^_{}[]\\/@`", bytes(range(128, 192)), bytes(range(192, 256)),
]
STATISTICS = len(CLASSES) + 8


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    boundaries: np.ndarray
    calibrated: np.ndarray


def statistics(texts: list) -> np.ndarray:
    """Numbers that describe each whole text; a null text counts as empty."""
    member = np.zeros((256, len(CLASSES)))
    for k, chars in enumerate(CLASSES):
        member[list(chars), k] = 1
    found = np.zeros((len(texts), STATISTICS))
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
        n, size = len(words), max(1, len(data))
        shares = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) @ member / size
        same = sum(a == b for a, b in zip(words, words[1:], strict=False))
        found[i] = [
            *np.sqrt(shares), np.log1p(n), len(data) / (n + 1) / 10, len(set(words)) / (n + 1) ** 0.8,
            np.sqrt(same / (n + 1)), len(set(lines)) / (len(lines) + 1), np.log1p(n / (len(lines) + 1)),
            np.sqrt(sum(map(len, set(words))) / size), float(n == 0),
        ]
    return found


def features(values: np.ndarray, centre: np.ndarray, scale: np.ndarray, frequencies: np.ndarray, phases: np.ndarray) -> np.ndarray:
    """Random Fourier features and a constant."""
    waves = np.cos((values - centre) / scale @ frequencies + phases) * np.sqrt(2 / len(phases))
    return np.hstack([waves, np.ones((len(values), 1))])


def fit(documents: DataFrame, labels: DataFrame, most: int = 20_000, width: float = 5.0,
        components: int = 300, ridge: float = 0.05) -> QualityModel:
    """Learn from ``labels.quality`` on at most about ``most`` documents that are not held out.

    A quarter of them calibrates the scores.  ``width`` is the kernel's, in
    standard deviations of the statistics.
    """
    sample = training_texts(documents, labels, "quality", most)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = statistics(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["label"], pa.array([x.tobytes() for x in values], pa.binary())],
                    names=["doc_id", "label", "statistics"],
                )

    measured = stored(sample.mapInArrow(measure, "doc_id bigint, label int, statistics binary"), "quality-statistics")

    def partition_sums(rows: DataFrame, of) -> list[np.ndarray]:
        """Add up the arrays that ``of(values, labels)`` gives for each batch."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    values = np.frombuffer(b"".join(batch["statistics"].to_pylist())).reshape(-1, STATISTICS)
                    new = of(values, batch["label"].to_numpy())
                    total = new if total is None else [a + b for a, b in zip(total, new, strict=True)]
            if total is not None:
                yield pa.RecordBatch.from_pydict({"sums": [[x.tobytes() for x in total]]})

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for sums in batch["sums"]:
                    new = [np.frombuffer(x.as_py()) for x in sums]
                    total = new if total is None else [a + b for a, b in zip(total, new, strict=True)]
            if total is not None:
                yield pa.RecordBatch.from_pydict({"sums": [[x.tobytes() for x in total]]})

        # One task adds up what the others found, a sum at a time.
        found = rows.mapInArrow(run, "sums array<binary>").repartition(1).mapInArrow(add_up, "sums array<binary>").first()
        return [np.frombuffer(x) for x in found.sums] if found else []

    moments = partition_sums(measured, lambda x, y: [x.sum(axis=0), (x**2).sum(axis=0), np.array([float(len(x))])])
    rng = np.random.default_rng(11)
    frequencies = rng.normal(size=(STATISTICS, components)) / width
    phases = rng.uniform(0, 2 * np.pi, components)
    if not moments:  # no labels: every text is as likely good as bad
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), frequencies, phases,
                            np.zeros(components + 1), np.array([0.0]), np.array([0.5]))
    centre = moments[0] / moments[2]
    scale = np.sqrt(np.maximum(moments[1] / moments[2] - centre**2, 1e-6))

    def equations(values: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        z = features(values, centre, scale, frequencies, phases)
        return [(z.T @ z).ravel(), z.T @ label]

    calibrating = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    sums = partition_sums(measured.where(~calibrating), equations) or partition_sums(measured, equations)
    size = components + 1
    weights = np.linalg.solve(sums[0].reshape(size, size) + ridge * np.eye(size), sums[1])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.frombuffer(b"".join(batch["statistics"].to_pylist())).reshape(-1, STATISTICS)
                z = features(values, centre, scale, frequencies, phases) @ weights
                yield pa.RecordBatch.from_pydict({"raw": z, "label": batch["label"].to_numpy().astype(float)})

    left = measured.where(calibrating)
    scored = (measured if left.isEmpty() else left).mapInArrow(raw, "raw double, label double")
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="label").fit(scored)
    return QualityModel(centre, scale, frequencies, phases, weights,
                        isotonic.boundaries.toArray(), isotonic.predictions.toArray())


def score(texts: list, model: QualityModel) -> np.ndarray:
    z = features(statistics(texts), model.centre, model.scale, model.frequencies, model.phases)
    return np.clip(np.interp(z @ model.weights, model.boundaries, model.calibrated), 0, 1)


def score_documents(documents: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """One row per document: id, whether it was held out, score from 0 to 1, and the decision.

    Null texts are scored like empty ones.
    """

    def judge(texts: list) -> dict:
        found = score(texts, model)
        return {"score": found, "predicted": (found >= threshold).astype(np.int32)}

    keep = {"doc_id": F.col("doc_id"), "held_out": held_out(F.col("doc_id"))}
    return with_results(documents, keep, "text", judge, "score double, predicted int")
