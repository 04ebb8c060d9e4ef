"""Language identification by a small convolutional network over bytes.

Bytes are embedded and convolved with filters of several widths; the maximum of
each filter over a window feeds a softmax. The network is trained with numpy on
windows from a bounded sample of labelled documents, and then reads every
document as a whole, in windows of a fixed length whose probabilities are
averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentary.runtime import cut_lineage

WINDOW = 128
WIDTHS = (2, 3, 4)
EMBEDDING = 8
FILTERS = 24
STEPS = 700
BATCH = 128
# Training sample: about this many labelled documents, shared equally by the languages, but enough for each.
SAMPLE = 6000
LEAST_PER_LANGUAGE = 60
SAMPLE_CHARS = 1000
WINDOWS_AT_ONCE = 256
UNKNOWN = "und"


class ByteNet:
    """Embedding, convolutions with max pooling, and softmax."""

    def __init__(self, classes: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.classes = classes

        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.w = {"embed": normal(256, EMBEDDING, scale=0.5)}
        for k in WIDTHS:
            self.w[f"conv{k}"] = normal(k * EMBEDDING, FILTERS, scale=(k * EMBEDDING) ** -0.5)
            self.w[f"bias{k}"] = np.zeros(FILTERS, dtype=np.float32)
        self.w["out"] = normal(len(WIDTHS) * FILTERS, len(classes), scale=0.1)
        self.w["out_bias"] = np.zeros(len(classes), dtype=np.float32)

    def _patches(self, embedded: np.ndarray, k: int) -> np.ndarray:
        n, length, _ = embedded.shape
        view = np.lib.stride_tricks.sliding_window_view(embedded.reshape(n, -1), k * EMBEDDING, axis=1)
        return view[:, ::EMBEDDING][:, :length - k + 1]

    def _pool(self, x: np.ndarray, places: dict | None = None) -> np.ndarray:
        embedded = self.w["embed"][x]
        pooled = []
        for k in WIDTHS:
            patches = self._patches(embedded, k)
            flat = patches.reshape(-1, k * EMBEDDING) @ self.w[f"conv{k}"]
            flat = flat.reshape(len(x), -1, FILTERS)
            if places is not None:
                places[k] = (patches, flat.argmax(axis=1))
            pooled.append(np.maximum(flat.max(axis=1) + self.w[f"bias{k}"], 0))
        return np.concatenate(pooled, axis=1)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Class probabilities of windows of bytes, one row each."""
        scores = self._pool(x) @ self.w["out"] + self.w["out_bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        places: dict = {}
        pooled = self._pool(x, places)
        scores = pooled @ self.w["out"] + self.w["out_bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = scores / scores.sum(axis=1, keepdims=True)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        g = {"out": pooled.T @ error, "out_bias": error.sum(axis=0), "embed": np.zeros_like(self.w["embed"])}
        back = (error @ self.w["out"].T) * (pooled > 0)
        row = np.arange(len(x))[:, None]
        for n, k in enumerate(WIDTHS):
            patches, best = places[k]
            own = back[:, n * FILTERS:(n + 1) * FILTERS]
            # Only the patch with a filter's maximum passes its gradient on.
            g[f"conv{k}"] = np.einsum("bfp,bf->pf", patches[row, best], own)
            g[f"bias{k}"] = own.sum(axis=0)
            into = own[:, :, None] * self.w[f"conv{k}"].T[None]
            for j in range(k):
                np.add.at(g["embed"], x[row, best + j], into[:, :, j * EMBEDDING:(j + 1) * EMBEDDING])
        return g


def windows(text: bytes) -> np.ndarray:
    """All of ``text`` in rows of ``WINDOW`` bytes, the last one filled up with zeros."""
    data = np.frombuffer(text, dtype=np.uint8)
    out = np.zeros(-(-len(data) // WINDOW) * WINDOW, dtype=np.uint8)
    out[:len(data)] = data
    return out.reshape(-1, WINDOW)


def train(samples: list[tuple[str, str]], seed: int = 7) -> ByteNet:
    """Fit a network to (text, language) pairs with Adam, on windows of mixed lengths.

    Beyond a hundred languages, steps grow with their number.
    """
    classes = sorted({lang for _, lang in samples})
    net = ByteNet(classes, seed)
    rng = np.random.default_rng(seed)
    number = {lang: k for k, lang in enumerate(classes)}
    steps = STEPS * max(100, len(classes)) // 100
    rows = [(w, number[lang]) for text, lang in samples for w in windows(text.encode())]
    x, y = np.array([w for w, _ in rows]), np.array([c for _, c in rows])
    mean = {k: np.zeros_like(v) for k, v in net.w.items()}
    square = {k: np.zeros_like(v) for k, v in net.w.items()}
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(x), BATCH)
        batch = x[pick].copy()
        # Short texts occur too: blank the end of every second window.
        short = rng.integers(8, WINDOW, BATCH // 2)
        batch[:BATCH // 2][np.arange(WINDOW)[None] >= short[:, None]] = 0
        rate = 0.01 * (1 - step / (steps + 1))
        for k, g in net.gradients(batch, y[pick]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            scale = np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8
            net.w[k] -= (rate * mean[k] / (1 - 0.9 ** step) / scale).astype(np.float32)
    return net


def training_sample(labelled: DataFrame, size: int = SAMPLE) -> list[tuple[str, str]]:
    """About ``size`` texts with languages, balanced, chosen by a hash of doc_id; the same on every run.

    Only this sample reaches the driver, ``SAMPLE_CHARS`` characters from the
    middle of each text. With many languages it grows to about
    ``LEAST_PER_LANGUAGE`` texts of each.
    """
    counts = cut_lineage(labelled.groupBy("lang").count())
    languages = counts.count()
    if not languages:
        return []
    shares = counts.select("lang", (max(LEAST_PER_LANGUAGE, size / languages) / F.col("count")).alias("share"))
    luck = F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1_000_000)) / 1e6
    middle = F.substr("text", F.greatest(F.floor(F.length("text") / 2) - SAMPLE_CHARS // 2, F.lit(0)).cast("int") + 1,
                      F.lit(SAMPLE_CHARS))
    chosen = labelled.select("doc_id", "text", "lang").join(F.broadcast(shares), "lang").filter(luck < F.col("share")).select("doc_id", middle.alias("text"), "lang")
    return [(r["text"], r["lang"]) for r in chosen.orderBy("doc_id", "text", "lang").collect()]


def identify(docs: DataFrame, learn_from: Column) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text, lang).

    The network learns from rows where ``learn_from`` holds and text and lang are
    there. Texts that are NULL or have no letter, and all texts if there is nothing to
    learn from, get ``und`` with score 0.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    samples = training_sample(docs.filter(learn_from & F.col("lang").isNotNull() & has_letter))
    net = train(samples) if samples else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for text in batch.column("text"):
                if net is None or not text.is_valid:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                x = windows(text.as_buffer().to_pybytes())
                total = sum(net.probabilities(x[s:s + WINDOWS_AT_ONCE]).sum(axis=0, dtype=np.float64)
                            for s in range(0, len(x), WINDOWS_AT_ONCE)) / len(x)
                langs.append(net.classes[int(total.argmax())])
                scores.append(min(1.0, float(total.max())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", F.when(has_letter, F.col("text")).alias("text")).mapInArrow(
        run, "doc_id bigint, lang_pred string, score double")
