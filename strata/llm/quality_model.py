"""Text quality by compression: which of two dictionaries shortens a text more.

One zstandard dictionary is built from good labelled text and one from bad.  A text is compressed in pieces
with each; the normalised difference of the two sizes, beside the share that is left, becomes a score through a
logistic curve fitted on labelled rows that the dictionaries haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import bounded_sample

PIECE = 2_048
DICTIONARY = 65_536
SAMPLE_PER_LABEL = 1_500
LEVEL = 3


def pieces_of(text: bytes) -> list[bytes]:
    """The whole text in pieces of ``PIECE`` bytes."""
    return [text[at:at + PIECE] for at in range(0, len(text), PIECE)]


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve over the two features of :meth:`features`."""

    good: bytes
    bad: bytes
    slopes: tuple[float, float] = (0.0, 0.0)
    offset: float = 0.0

    @property
    def fitted(self) -> bool:
        """Whether there were labelled texts of both kinds to learn from."""
        return bool(self.good and self.bad)

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Per whole text, how much more the good dictionary saves and how far both shorten it.

        The first is (size with the bad dictionary - size with the good one) / their sum, the second
        the logarithm of their mean as a share of the text's size, which tells repetitive text and rarer
        languages apart.  Empty texts get NaN.
        """
        tools = []
        for content in (self.good, self.bad):
            words = zstandard.ZstdCompressionDict(content)
            words.precompute_compress(level=LEVEL)
            tools.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False,
                                                  write_dict_id=False))
        found = np.full((len(texts), 2), np.nan)
        for i, text in enumerate(texts):
            if text:
                pieces = pieces_of(text)
                good, bad = (sum(len(tool.compress(p)) for p in pieces) for tool in tools)
                found[i] = (bad - good) / (bad + good), np.log((good + bad) / 2 / len(text))
        return found

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Chances from 0 to 1 that the texts are good; one half for empty texts."""
        sums = self.features(texts) @ np.array(self.slopes) + self.offset
        return 1 / (1 + np.exp(-np.clip(np.nan_to_num(sums), -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, seed: int = 0) -> QualityModel:
    """A model from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks good 1 or bad 0.

    It learns from the whole texts of at most ``SAMPLE_PER_LABEL`` documents of each label, chosen by a hash of doc_id, which the
    driver holds at once.  Rows with null or empty text or another label are passed over.
    The curve follows the share of good rows among all labels, so a score is the chance that a text is good.
    Where a label has no rows, every text scores one half and the model isn't ``fitted``.
    """
    labels = labels.where("quality in (0, 1)")
    sample = bounded_sample(labels, "quality", SAMPLE_PER_LABEL, seed)
    rows = sorted(docs.select("doc_id", "text").where("length(text) > 0").join(sample, "doc_id")
                  .select("quality", "doc_id", "text").collect())
    texts = {label: [r.text.encode() for r in rows if r.quality == label] for label in (0, 1)}
    if not all(texts.values()):
        return QualityModel(b"", b"")
    # Two thirds build the dictionaries and the others the curve; a single row does both.
    model = QualityModel(*(_dictionary([p for i, t in enumerate(texts[label]) if i % 3 or len(texts[label]) < 3 for p in pieces_of(t)])
                           for label in (1, 0)))
    held = {label: texts[label][::3] for label in (0, 1)}
    y = np.repeat([0.0, 1.0], [len(held[0]), len(held[1])])
    good = labels.agg(F.avg("quality")).first()[0]
    return replace(model, **_logistic(model.features(held[0] + held[1]), y, good))


def _dictionary(pieces: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        return b"\n".join(pieces)[-DICTIONARY:].ljust(8)


def _logistic(x: np.ndarray, y: np.ndarray, good: float) -> dict:
    """Slopes and offset of a lightly damped logistic fit in which the rows labelled 1 have the share ``good`` of the weight."""
    middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    inputs = np.column_stack([(x - middle) / spread, np.ones(len(x))])
    weight = np.where(y == 1, good / y.sum(), (1 - good) / (1 - y).sum())
    fit, damping = np.zeros(3), 1e-4 * np.eye(3)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        slope = inputs.T @ (weight * (chance - y)) + damping @ fit
        curve = (inputs.T * (weight * chance * (1 - chance))) @ inputs + damping
        fit -= np.clip(np.linalg.solve(curve, slope), -5, 5)
    slopes = fit[:2] / spread
    return {"slopes": tuple(slopes.tolist()), "offset": float(fit[2] - slopes @ middle)}


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1; higher is likelier good.

    Whole texts are scored; null and empty ones get one half.  All rows and columns are kept; a column
    named score is replaced.
    """
    docs = docs.drop("score")
    place = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(place).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.scores(texts), pa.float64())],
                                             [*batch.schema.names, "score"])

    return docs.mapInArrow(score, docs.limit(0).selectExpr("*", "0D score").schema)
