"""Toxicity scores from a small convolutional text classifier trained on labelled documents."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
WIDTHS = (1, 2, 3)
DEFAULT_THRESHOLD = 0.3


class TextCNN:
    """Hashed word embeddings, filters over one to three words, max pooling and a logistic output.

    A word's vector is the sum of two hashed embeddings, one for the word and one for its first
    five letters, so that inflected and compound forms share what was learned.
    """

    def __init__(self, buckets: int = 1 << 16, size: int = 8, filters: int = 8, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.buckets, self.filters = buckets, filters
        self.embed = rng.normal(0, 0.1, (buckets + 1, size)).astype(np.float32)
        self.embed[buckets] = 0  # stands for the places after a short text
        self.kernel = rng.normal(0, 0.3, (size, filters * sum(WIDTHS))).astype(np.float32)
        self.bias = np.zeros(filters * len(WIDTHS), np.float32)
        self.out = rng.normal(0, 0.3, filters * len(WIDTHS)).astype(np.float32)
        self.base = np.zeros(1, np.float32)

    def places(self, text: str, known: dict) -> np.ndarray:
        """The two embedding rows of each word of a whole text."""
        rows = []
        for word in WORD.findall(text.lower()):
            row = known.get(word)
            if row is None:
                row = known[word] = tuple(zlib.crc32(part.encode()) % self.buckets for part in (word, "^" + word[:5]))
            rows.append(row)
        rows += [(self.buckets, self.buckets)] * (max(WIDTHS) - len(rows))
        return np.array(rows, np.int64)

    def _blocks(self) -> Iterator[tuple[int, int, slice, slice]]:
        """Width, offset, kernel columns and pooled columns of every filter part."""
        column = 0
        for i, width in enumerate(WIDTHS):
            for offset in range(width):
                yield width, offset, slice(column, column + self.filters), slice(i * self.filters, (i + 1) * self.filters)
                column += self.filters

    def forward(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        words = self.embed[places[:, 0]] + self.embed[places[:, 1]]
        answers = words @ self.kernel
        pooled, peaks = self.bias.copy(), np.zeros(len(self.bias), np.int64)
        maps: dict[int, np.ndarray] = {}
        for width, offset, columns, _ in self._blocks():
            part = answers[offset : len(answers) - width + 1 + offset, columns]
            maps[width] = maps[width] + part if offset else part
        for i, width in enumerate(WIDTHS):
            own = slice(i * self.filters, (i + 1) * self.filters)
            peaks[own] = maps[width].argmax(axis=0)
            pooled[own] += maps[width][peaks[own], np.arange(self.filters)]
        pooled = np.maximum(pooled, 0)
        score = 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.base[0], -30, 30)))
        return words, peaks, pooled, float(score)

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = 8, rate: float = 0.05, seed: int = 7) -> TextCNN:
        """Adaptive gradient descent, one document at a time; only the pooled peaks carry gradients."""
        known: dict = {}
        documents = [self.places(text, known) for text in texts]
        parts = [self.embed, self.kernel, self.bias, self.out, self.base]
        seen = [np.full_like(part, 1e-3) for part in parts]

        def step(i: int, where, gradient: np.ndarray) -> None:
            seen[i][where] += gradient**2
            parts[i][where] -= rate * gradient / np.sqrt(seen[i][where])

        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            for d in rng.permutation(len(documents)).tolist():
                places = documents[d]
                words, peaks, pooled, score = self.forward(places)
                error = np.float32(score - labels[d])
                back = error * self.out * (pooled > 0)
                kernel = np.zeros_like(self.kernel)
                rows, slopes = [], []
                for _, offset, columns, own in self._blocks():
                    at = peaks[own] + offset
                    kernel[:, columns] = words[at].T * back[own]
                    rows.append(places[at])
                    slopes.append(back[own][:, None] * self.kernel[:, columns].T)
                touched = np.concatenate(rows).T.ravel()
                rows_once, inverse = np.unique(touched, return_inverse=True)
                embed = np.zeros((len(rows_once), self.embed.shape[1]), np.float32)
                np.add.at(embed, inverse, np.tile(np.concatenate(slopes), (2, 1)))
                embed[rows_once == self.buckets] = 0
                for i, (where, gradient) in enumerate(
                    [(rows_once, embed), (slice(None), kernel), (slice(None), back), (slice(None), error * pooled), (slice(None), error)]
                ):
                    step(i, where, gradient)
        return self

    def score(self, texts: Iterable[str]) -> np.ndarray:
        known: dict = {}
        scores = []
        for text in texts:
            if len(known) > 500_000:
                known.clear()
            scores.append(self.forward(self.places(text, known))[3])
        return np.array(scores, float)


def best_threshold(bins: pd.DataFrame) -> float:
    """The cut between two bins of a score histogram with the highest F1, or the default with under ten documents of a label.

    A bin has its ``lowest`` and ``highest`` score, and its number of ``toxic`` and ``clean`` documents.
    """
    if min(bins["toxic"].sum(), bins["clean"].sum()) < 10:
        return DEFAULT_THRESHOLD
    bins = bins.sort_values("lowest", ascending=False, ignore_index=True)
    f1 = 2 * bins["toxic"].cumsum() / ((bins["toxic"] + bins["clean"]).cumsum() + bins["toxic"].sum())
    best = int(f1.argmax())
    after = bins["highest"][best + 1] if best + 1 < len(bins) else 0.0
    return float((bins["lowest"][best] + after) / 2)


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    label_col: str = "toxic", max_rows: int = 3000,
) -> tuple[TextCNN, DataFrame]:
    """Fit a classifier, and return with it the labelled documents that it has not seen.

    A quarter of the labelled documents stays out of the fit.  Of the others, at most ``max_rows`` of each
    label, drawn by a hash of the id, go to the driver.  Where that takes a larger share of one
    label than of the other, the model's base rate is set back to that of all labelled documents.
    Rows without text, id or label are left out.
    """
    marks = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")
    ).withColumn("place", F.xxhash64("id"))
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang")
    )
    aside = F.pmod("place", F.lit(4)) == 3
    counts = {r["label"]: r["count"] for r in marks.where(~aside).groupBy("label").count().collect()}
    first = [marks.where(~aside & (F.col("label") == label)).orderBy("place", "id").limit(max_rows) for label in (0, 1)]
    sample = texts.join(first[0].unionAll(first[1]), "id").toPandas().sort_values("id", ignore_index=True)
    # Texts that say nothing belong to the clean ones; without examples, pooling nothing could score anything.
    nothing = len(sample) // 50 + 1
    model = TextCNN().fit([*sample["text"], *[""] * nothing], np.append(sample["label"].to_numpy(np.float32), np.zeros(nothing, np.float32)))
    clean, toxic = (min(1.0, max_rows / counts.get(label, 1)) for label in (0, 1))
    model.base += np.float32(np.log(clean / toxic))
    unseen = aside
    for label in (0, 1):
        last = sample["place"][sample["label"] == label].max() if (sample["label"] == label).any() else None
        unseen = unseen | ((F.col("label") == label) & (F.lit(True) if last is None else F.col("place") > int(last)))
    return model, texts.join(marks.where(unseen).drop("place"), "id")


def language_thresholds(labelled: DataFrame, model: TextCNN) -> dict[str, float]:
    """The best threshold of each language, from the scores of all given documents (``text``, ``lang`` and ``label``)."""
    score = F.col("toxicity")
    bins = score_documents(labelled, model).groupBy("lang", F.floor(score * 1000).alias("bin")).agg(
        F.min(score).alias("lowest"), F.max(score).alias("highest"), F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    return {lang: best_threshold(own) for lang, own in bins.toPandas().groupby("lang")}


def train(docs: DataFrame, labels: DataFrame, **options) -> tuple[TextCNN, dict[str, float]]:
    """Fit a classifier, and a threshold for each language on every labelled document outside the fit.

    Options are those of ``fit``.
    """
    model, unseen = fit(docs, labels, **options)
    return model, language_thresholds(unseen, model)


def score_documents(docs: DataFrame, model: TextCNN, text_col: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, read from the whole text only; null text counts as empty.

    A column of that name is replaced.
    """

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return docs.withColumn("toxicity", toxicity(F.coalesce(F.col(text_col), F.lit(""))))


def drop_toxic(docs: DataFrame, model: TextCNN, thresholds: dict[str, float], text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents scored below their language's threshold, all columns unchanged.

    Languages without a threshold, and null ones, use the default.
    """
    limit = F.lit(DEFAULT_THRESHOLD)
    for lang, threshold in thresholds.items():
        limit = F.when(F.col(f"row.{lang_col}") == lang, F.lit(threshold)).otherwise(limit)
    rows = score_documents(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")), model)
    return rows.where(F.col("toxicity") < limit).select("row.*")
