"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of the lower-case
UTF-8 text; the strongest response of each filter feeds a softmax.  The network
is trained in NumPy on a bounded sample of labelled windows, then applied to
every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.llm.common import documents, whole_text
from tablecraft.session import ship_package

WINDOW_BYTES = 256
WIDTHS, FILTERS = (2, 3, 4), 16
# Labelled documents per language that the training sample holds at most, and characters taken of each.
SAMPLE_PER_LANGUAGE, SAMPLE_CHARS = 1500, 300
STEPS, BATCH, RATE, SEED = 400, 128, 0.01, 5
# Windows convolved at once, so that responses stay in the processor's cache.
BLOCK = 32


class ByteNetwork:
    """Filters ``(width, byte, filter)`` per width, and a dense softmax over their strongest responses."""

    def __init__(self, languages: list[str], filters: list[np.ndarray], dense: np.ndarray, bias: np.ndarray):
        self.languages, self.filters, self.dense, self.bias = languages, filters, dense, bias

    def prepare(self) -> None:
        """Tables of the response to each pair of bytes, so a width of four takes two look-ups."""
        pairs = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(-1, a.shape[1])
        self._tables = [[(i, pairs(f[i], f[i + 1]) if i + 1 < len(f) else f[i], i + 1 < len(f))
                         for i in range(0, len(f), 2)] for f in self.filters]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of windows of ``WINDOW_BYTES`` bytes."""
        out = []
        for block in (windows[i:i + BLOCK] for i in range(0, len(windows), BLOCK)):
            pair = block[:, :-1].astype(np.intp) * 256 + block[:, 1:]
            strongest = []
            for tables, kernel in zip(self._tables, self.filters):
                places = WINDOW_BYTES - len(kernel) + 1
                response = sum(t.take((pair if double else block)[:, i:i + places], axis=0, mode="clip")
                               for i, t, double in tables)
                strongest.append(_column_maximum(response))
            out.append(_softmax(np.concatenate(strongest, axis=1) @ self.dense + self.bias))
        return np.concatenate(out)


def _column_maximum(response: np.ndarray) -> np.ndarray:
    """Maximum over the places, by halves: much faster than reducing the middle axis."""
    while response.shape[1] > 1:
        half = (response.shape[1] + 1) // 2
        response = np.maximum(response[:, :half], response[:, -half:])
    return response[:, 0]


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def windows_of(text: str) -> np.ndarray:
    """The whole text as windows; the last one is padded with zeros."""
    data = np.frombuffer(text.lower().encode(), dtype=np.uint8)
    out = np.zeros((max(1, -(-len(data) // WINDOW_BYTES)), WINDOW_BYTES), dtype=np.uint8)
    out.ravel()[:len(data)] = data
    return out


def train(texts: list[str], labels: list[str]) -> ByteNetwork:
    """Fit a network to the first window of each text with Adam; the same input gives the same network."""
    rng = np.random.default_rng(SEED)
    languages = sorted(set(labels))
    x = np.stack([windows_of(t)[0] for t in texts])
    y = np.searchsorted(languages, labels)
    net = ByteNetwork(languages, [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    weights = [*net.filters, net.dense, net.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        pick = rng.integers(0, len(x), BATCH)
        batch, row = x[pick], np.arange(BATCH)[:, None]
        strongest, place = [], []
        for kernel in net.filters:
            places = WINDOW_BYTES - len(kernel) + 1
            response = sum(k[batch[:, i:i + places]] for i, k in enumerate(kernel))
            place.append(response.argmax(axis=1))
            strongest.append(response.max(axis=1))
        hidden = np.concatenate(strongest, axis=1)
        error = _softmax(hidden @ net.dense + net.bias)
        error[np.arange(BATCH), y[pick]] -= 1
        error /= BATCH
        back = np.split(error @ net.dense.T, len(WIDTHS), axis=1)
        slopes = []
        for kernel, at, up in zip(net.filters, place, back):
            slope = np.zeros_like(kernel)
            for i in range(len(kernel)):
                np.add.at(slope[i], (batch[row, at + i], np.arange(FILTERS)[None, :]), up)
            slopes.append(slope)
        slopes += [hidden.T @ error, error.sum(axis=0)]
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def held_out() -> Column:
    """Documents that training never sees: a quarter, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_languages(docs: DataFrame) -> ByteNetwork | None:
    """Train on labelled documents that are not held out; None if there are none with text.

    The sample has at most ``SAMPLE_PER_LANGUAGE`` documents per language, chosen
    by a hash, each with ``SAMPLE_CHARS`` characters from a hashed place.
    """
    order = F.xxhash64(F.lit(SEED), "doc_id")
    begin = F.pmod(order, F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1).cast("int") + 1
    sample = (
        docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", order.alias("order"), F.substring("text", begin, F.lit(SAMPLE_CHARS)).alias("text"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("order", "text")))
        .where(F.col("place") <= SAMPLE_PER_LANGUAGE).orderBy("lang", "place").toPandas())
    return train(sample["text"].tolist(), sample["lang"].tolist()) if len(sample) else None


def predict_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text.

    Window probabilities are averaged by their share of the text; the score is the
    winner's average.  Texts that are null or have no letter are ``und`` with score
    0, and so is every text when there was nothing to learn from.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(network)  # a fixed number of weights

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        net = shared.value
        if net is not None:
            net.prepare()
        for batch in batches:
            best, score = [], []
            for text, known in zip(batch["text"], batch["has_letter"]):
                if net is None or not known:
                    best.append("und")
                    score.append(0.0)
                    continue
                windows = windows_of(text)
                share = np.count_nonzero(windows, axis=1)
                mean = np.average(net.probabilities(windows), axis=0, weights=share)
                best.append(net.languages[int(mean.argmax())])
                score.append(min(1.0, float(mean.max())))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": best, "score": score})

    rows = docs.select("doc_id", whole_text().alias("text"), whole_text().rlike(r"\p{L}").alias("has_letter"))
    return rows.mapInPandas(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn from the labelled documents and predict the language of all."""
    docs = documents(spark, base_dir)
    return predict_languages(docs, fit_languages(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
