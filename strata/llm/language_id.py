"""Language of a text by a small convolutional network over its bytes.

Bytes are embedded, filters of several widths slide over windows of fixed length, each filter's
maximum goes into a softmax over the languages, and a text's windows are averaged.  The network is trained in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import bounded_sample

WINDOW = 256
EMBEDDING = 8
FILTERS = 12
WIDTHS = (2, 3, 4, 5)
BATCH = 64
SAMPLE_PER_LANGUAGE = 500
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """The parameters: an embedding per byte, filters and offsets per width, and the last layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    offsets: list[np.ndarray]
    last: np.ndarray

    def runs(self, windows: np.ndarray, width: int) -> np.ndarray:
        """Embedded runs of ``width`` bytes: (window, place, width * EMBEDDING)."""
        vectors = self.embedding[windows].reshape(len(windows), -1)
        slid = np.lib.stride_tricks.sliding_window_view(vectors, width * EMBEDDING, axis=1)
        return np.ascontiguousarray(slid[:, ::EMBEDDING])

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's maximum with a constant one beside them, and the places of the maxima."""
        found, places = [], []
        for width, own, offset in zip(WIDTHS, self.filters, self.offsets, strict=True):
            reply = self.runs(windows, width) @ own
            places.append(reply.argmax(axis=1))
            found.append(np.maximum(reply.max(axis=1) + offset, 0))
        return np.concatenate([*found, np.ones((len(windows), 1), np.float32)], axis=1), places

    def chances(self, windows: np.ndarray) -> np.ndarray:
        maxima = [np.maximum((self.runs(windows, w) @ own).max(axis=1) + offset, 0)
                  for w, own, offset in zip(WIDTHS, self.filters, self.offsets, strict=True)]
        return _softmax(np.concatenate([*maxima, np.ones((len(windows), 1), np.float32)], axis=1) @ self.last)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def windows_of(text: bytes) -> np.ndarray:
    """The whole text in windows of ``WINDOW`` bytes, the last one filled with zeros."""
    count = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(count * WINDOW, b"\0"), np.uint8).reshape(count, WINDOW)


def train(texts: list[bytes], labels: list[str], steps: int = 600, seed: int = 0) -> ByteNetwork:
    """A network for the languages in ``labels``, trained with Adam on random batches of windows."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))
    each = [windows_of(t) for t in texts]
    windows = np.concatenate(each)
    truth = np.repeat([languages.index(x) for x in labels], [len(w) for w in each])
    by_language = [np.flatnonzero(truth == i) for i in range(len(languages))]

    def drawn(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    net = ByteNetwork(languages, drawn(256, EMBEDDING) * 8, [drawn(w * EMBEDDING, FILTERS) for w in WIDTHS],
                      [np.zeros(FILTERS, np.float32) for _ in WIDTHS], drawn(len(WIDTHS) * FILTERS + 1, len(languages)))
    held = [net.embedding, *net.filters, *net.offsets, net.last]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in held]
    for step in range(1, steps + 1):
        picked = np.array([random.choice(by_language[i]) for i in random.integers(len(languages), size=BATCH)])
        for parameter, slope, (first, second) in zip(held, _slopes(net, windows[picked], truth[picked]), moments, strict=True):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope ** 2 - second)
            rate = 0.005 * (1 - step / (steps + 1))
            parameter -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return net


def _slopes(net: ByteNetwork, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Derivatives of the mean cross-entropy, in the order of the parameters."""
    found, places = net.features(windows)
    error = _softmax(found @ net.last)
    error[np.arange(len(truth)), truth] -= 1
    error /= len(truth)
    back = (error @ net.last.T)[:, :-1] * (found[:, :-1] > 0)
    embedding, filters, offsets = np.zeros_like(net.embedding), [], []
    rows = np.arange(len(windows))[:, None]
    for i, width in enumerate(WIDTHS):
        own = back[:, i * FILTERS:(i + 1) * FILTERS]
        runs = net.runs(windows, width)[rows, places[i]]
        filters.append(np.einsum("wf,wfe->ef", own, runs))
        offsets.append(own.sum(axis=0))
        to_bytes = (own[:, :, None] * net.filters[i].T).reshape(-1, EMBEDDING)
        np.add.at(embedding, windows[rows[:, :, None], places[i][:, :, None] + np.arange(width)].ravel(), to_bytes)
    return [embedding, *filters, *offsets, found.T @ error]


def fit_language(labelled: DataFrame, seed: int = 0) -> ByteNetwork | None:
    """A network from rows (doc_id, text, lang); None where no row has both text and language.

    It learns from the whole texts of at most ``SAMPLE_PER_LANGUAGE`` rows of each language, chosen by a hash of doc_id, which the
    driver holds at once.
    """
    sample = bounded_sample(labelled, "lang", SAMPLE_PER_LANGUAGE, seed).select("doc_id")
    rows = sorted(labelled.where("length(text) > 0 and lang is not null").join(sample, "doc_id", "left_semi")
                  .select("lang", "doc_id", "text").collect())
    return train([r.text.encode() for r in rows], [r.lang for r in rows], seed=seed) if rows else None


def with_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, its chance from 0 to 1, from whole texts.

    Null texts and texts without any letter get ``und`` with score 0, as do all texts where ``network`` is None.  All rows
    and columns are kept; columns named lang_pred or score are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    place = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(place)]
            known = [i for i, t in enumerate(texts) if shared.value and any(map(str.isalpha, t))]
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            for i, mean in zip(known, _means(shared.value, (texts[i].encode() for i in known)), strict=True):
                names[i], scores[i] = shared.value.languages[mean.argmax()], float(min(mean.max(), 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(predict, docs.limit(0).selectExpr("*", "'' lang_pred", "0D score").schema)


def _means(network: ByteNetwork | None, texts: Iterator[bytes]) -> Iterator[np.ndarray]:
    """The mean chances over each text's windows, evaluated in batches that span texts."""
    waiting: list[np.ndarray] = []

    def flush() -> Iterator[np.ndarray]:
        windows = np.concatenate(waiting)
        chances = np.concatenate([network.chances(windows[at:at + BATCH]) for at in range(0, len(windows), BATCH)])
        ends = np.cumsum([len(w) for w in waiting])[:-1]
        yield from (part.mean(axis=0) for part in np.split(chances, ends))

    for text in texts:
        waiting.append(windows_of(text))
        if sum(map(len, waiting)) >= 16 * BATCH:
            yield from flush()
            waiting.clear()
    if waiting:
        yield from flush()
