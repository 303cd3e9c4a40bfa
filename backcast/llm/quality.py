"""Text quality scores from a regularised quadratic discriminant.

Each document is reduced to a short vector of transformed statistics.  Two
Gaussians, one per quality label, are fitted from sums that Spark adds up over
all labelled rows, with covariances shrunk towards their average and diagonal.
A score is the logistic of the difference in log density, each found from a
Mahalanobis distance with the covariance's Cholesky factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.llm.common import read_table, text_chunks

#: Kinds of bytes whose shares describe a text; the rest counts as lower-case letters.
BYTE_KINDS = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t\n\r\x0b\x0c",
    b".,;:'\"?()-",
    b"!",
    b"|/\\<>[]{}=_~^`",
    b"#$%&*+@",
)
_KIND = np.zeros(256, np.int64)
for _i, _bytes in enumerate(BYTE_KINDS, 1):
    _KIND[list(_bytes)] = _i
#: Numbers in a document's vector.
WIDTH = len(BYTE_KINDS) + 5


def text_statistics(texts: list[str]) -> np.ndarray:
    """One row of ``WIDTH`` transformed statistics per text (finite for any text)."""
    k = len(BYTE_KINDS) + 1
    raw = [t.encode() for t in texts]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    owner = np.repeat(np.arange(len(raw)) * k, sizes)
    kinds = np.bincount(owner + _KIND[np.frombuffer(b"".join(raw), np.uint8)], minlength=k * len(raw))
    shares = np.sqrt(kinds.reshape(-1, k)[:, 1:] / np.maximum(sizes, 1)[:, None])
    counts = np.empty((len(texts), 4))
    for i, text in enumerate(texts):
        words = text.split()
        ends = sum(map(text.count, (". ", ".\n", "? ")))
        counts[i] = len(words), len(set(words)), text.count("\n") + 1, ends
    words, distinct, lines, ends = counts.T
    return np.column_stack(
        [
            shares,
            np.log1p(sizes),
            np.log((sizes + 5) / (words + 1)),
            np.log((distinct + 1) / (words + 1)),
            np.log((words + 5) / (ends + 1)),
            np.log((words + 5) / lines),
        ]
    )


@dataclass
class Discriminant:
    """Means, Cholesky factors and log determinants of the two classes."""

    means: np.ndarray
    factors: np.ndarray
    offset: float

    @classmethod
    def fit(cls, n: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrink: float, blend: float):
        """From each class's count, sums and sums of outer products.

        ``shrink`` moves a covariance towards its diagonal, ``blend`` towards
        the average of both.  Class 1 minus class 0 gives the log odds.
        """
        means = sums / n[:, None]
        own = squares / n[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = np.tensordot(n / n.sum(), own, 1)
        own = (1 - blend) * own + blend * pooled
        floor = 1e-4 * np.eye(len(pooled))
        diagonal = np.stack([np.diag(np.diag(c)) for c in own])
        factors = np.linalg.cholesky((1 - shrink) * own + shrink * diagonal + floor)
        logdet = 2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        return cls(means, factors, float(np.log(n[1] / n[0]) - 0.5 * (logdet[1] - logdet[0])))

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        distance = [
            (np.linalg.solve(f, (x - m).T) ** 2).sum(axis=0)
            for m, f in zip(self.means, self.factors, strict=True)
        ]
        odds = self.offset - 0.5 * (distance[1] - distance[0])
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _statistics(docs: DataFrame) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_chunks(frames):
            frame["x"] = list(text_statistics(frame.pop("text").tolist()))
            yield frame

    slim = docs.select("doc_id", "text")
    return slim.mapInPandas(run, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, x array<double>")


def _class_sums(labelled: DataFrame) -> dict[int, np.ndarray]:
    """Per label: count, sums and sums of outer products, as one flat vector."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 + WIDTH + WIDTH * WIDTH))
        for frame in frames:
            x, y = np.array(frame["x"].tolist()).reshape(-1, WIDTH), frame["quality"].to_numpy()
            for label in (0, 1):
                own = x[y == label]
                total[label] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pd.DataFrame({"label": [0, 1], "total": list(total)})

    parts = labelled.select("x", "quality").mapInPandas(run, "label int, total array<double>")
    cells = parts.select("label", F.posexplode("total")).groupBy("label", "pos").agg(F.sum("col").alias("v"))
    sums = np.zeros((2, 1 + WIDTH + WIDTH * WIDTH))
    for row in cells.collect():  # 2 x (1 + WIDTH + WIDTH**2) numbers at any input size
        sums[row["label"], row["pos"]] = row["v"]
    return sums


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, shrink: float = 0.05, blend: float = 0.2) -> Discriminant | None:
    """Learn from ``labels.quality`` of the documents that are not held out.

    A document with several labels counts once for each; NULL or other labels
    count for nothing.  Without rows of both labels there is no model.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    sums = _class_sums(_statistics(docs.where(~held_out())).join(known, "doc_id"))
    if sums[:, 0].min() == 0:
        return None
    squares = sums[:, WIDTH + 1 :].reshape(2, WIDTH, WIDTH)
    return Discriminant.fit(sums[:, 0], sums[:, 1 : WIDTH + 1], squares, shrink, blend)


def quality_score(model: Discriminant | None, text: str = "text") -> Column:
    """Probability that a text's label is 1 (0.5 without a model).

    NULL and empty texts get a score like any other.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = np.full(len(texts), 0.5)
        frame = pd.DataFrame({"text": texts, "at": np.arange(len(texts))})
        for chunk in text_chunks([frame]) if model else ():
            out[chunk["at"]] = model.scores(text_statistics(chunk["text"].tolist()))
        return pd.Series(out)

    return score(F.col(text))


def score_quality(docs: DataFrame, labels: DataFrame, keep: float = 0.3) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from a score of ``keep``).  Repeated rows and NULL keys are
    kept; other columns are ignored."""
    score = quality_score(fit_quality(docs, labels)).alias("score")
    scored = docs.select("doc_id", held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= keep).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
