"""A quality classifier: a byte-level convolutional network in numpy.

Filters eight bytes wide slide over the text in steps of four. Their inputs are byte values,
told apart by whether the text repeats at that place what stood up to sixteen bytes before.
A filter's highest answer is taken in chunks of 512 bytes that overlap by half and cover the
whole text; a text's chunks are averaged, and a logistic unit turns them into one probability.

Training keeps to bounded windows of a bounded sample of labelled texts; scoring always reads
whole texts. Null and empty texts are scored alike, as one chunk of nothing. A model fitted on
no labelled texts gives 0.5 to all.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwright.llm.arrow_text import raw_bytes, slices
from sheetwright.llm.labelled_sample import sample_ids

FILTERS, TAPS, STRIDE, HALF = 16, 8, 4, 256
SYMBOLS = 512
LAGS = range(2, 17)
STEP = 2048  # half chunks worked on at a time


@dataclass
class QualityModel:
    filters: np.ndarray  # TAPS x SYMBOLS x FILTERS
    offsets: np.ndarray
    weights: np.ndarray
    bias: float


def padded(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts as symbols, each padded with zeros to whole half chunks; and the number of the
    first half chunk of each text."""
    sizes = np.diff(ends)
    halves = (sizes + TAPS + HALF - 1) // HALF
    first = np.concatenate([[0], np.cumsum(halves)])
    out = np.zeros(first[-1] * HALF + TAPS, np.int16)
    at = np.arange(len(data)) + np.repeat(first[:-1] * HALF - ends[:-1], sizes)
    out[at] = data
    code = out[:-2].astype(np.int32) | out[1:-1].astype(np.int32) << 8
    code |= out[2:].astype(np.int32) << 16
    again = np.zeros(len(code), bool)
    for lag in LAGS:
        again[lag:] |= code[lag:] == code[:-lag]
    again &= out[:-2] > 0
    # what repeats the text before this one doesn't count
    starts = first[:-1] * HALF
    for lag in range(LAGS[-1]):
        again[starts + lag] = False
    out[:-2] += 256 * again
    return out, first


def highest(symbols: np.ndarray, first: np.ndarray, model: QualityModel,
            places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Each filter's highest answer in each half chunk, and where it is."""
    total = first[-1]
    best = np.empty((total, FILTERS), np.float32)
    where = np.empty((total, FILTERS), np.int32) if places else None
    last = np.zeros(total, bool)
    last[first[1:] - 1] = True
    for a in range(0, total, STEP):
        b = min(a + STEP, total)
        part = symbols[a * HALF:b * HALF + TAPS]
        count = (b - a) * HALF // STRIDE
        answers = model.filters[0][part[0:count * STRIDE:STRIDE]]
        for tap in range(1, TAPS):
            answers += model.filters[tap][part[tap:tap + count * STRIDE:STRIDE]]
        answers = answers.reshape(b - a, HALF // STRIDE, FILTERS)
        answers[last[a:b], -1] = -np.inf  # it would read the next text's first bytes
        best[a:b] = answers.max(axis=1)
        if places:
            where[a:b] = answers.argmax(axis=1) * STRIDE + np.arange(a, b)[:, None] * HALF
    return best, where


def pooled(best: np.ndarray, first: np.ndarray, model: QualityModel) -> tuple[np.ndarray, ...]:
    """The mean over a text's chunks, a chunk being two neighbouring half chunks; and for each
    chunk and filter the half chunk that had the higher answer."""
    halves = np.arange(len(best))
    follower = np.minimum(halves + 1, np.repeat(first[1:] - 1, np.diff(first)))
    source = np.where(best[follower] > best, follower[:, None], halves[:, None])
    chunk = np.maximum(np.take_along_axis(best, source, 0) + model.offsets, 0)
    return np.add.reduceat(chunk, first[:-1]) / np.diff(first)[:, None], chunk, source


def probability(features: np.ndarray, model: QualityModel) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ model.weights + model.bias, -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, rounds: int = 14, steps: int = 500,
          batch: int = 48, rate: float = 0.01, seed: int = 7) -> QualityModel:
    """Fit by Adam, in at least ``rounds`` over all texts and at least ``steps`` batches. Through
    a maximum, only the place that had it is learned from."""
    draw = np.random.default_rng(seed)
    model = QualityModel(draw.normal(0, 0.1, (TAPS, SYMBOLS, FILTERS)).astype(np.float32),
                         np.zeros(FILTERS, np.float32),
                         np.where(np.arange(FILTERS) % 2, 0.5, -0.5).astype(np.float32), 0.0)
    if len(set(labels.tolist())) < 2:
        return QualityModel(model.filters, model.offsets, np.zeros(FILTERS, np.float32),
                            0.0 if not len(labels) else 4.0 * (2 * float(labels[0]) - 1))
    state = {name: [0.0, 0.0] for name in ("filters", "offsets", "weights", "bias")}
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    rounds = max(rounds, -(-steps * batch // len(texts)))
    step = 0
    for turn in range(rounds):
        order = draw.permutation(len(texts))
        for a in range(0, len(order), batch):
            chosen = order[a:a + batch]
            ends = np.concatenate([[0], np.cumsum([len(texts[i]) for i in chosen])])
            symbols, first = padded(np.frombuffer(b"".join(texts[i] for i in chosen), np.uint8),
                                    ends)
            best, where = highest(symbols, first, model, places=True)
            features, chunk, source = pooled(best, first, model)
            error = (probability(features, model) - labels[chosen]) * balance[chosen] / len(chosen)
            back = np.repeat(error / np.diff(first), np.diff(first))[:, None] * model.weights
            back = back * (chunk > 0)
            place = np.take_along_axis(where, source, 0)
            slopes = np.zeros(TAPS * SYMBOLS * FILTERS)
            for tap in range(TAPS):
                at = (tap * SYMBOLS + symbols[place + tap].astype(np.int64)) * FILTERS
                slopes += np.bincount((at + np.arange(FILTERS)).ravel(), back.ravel(), len(slopes))
            gradients = {"filters": slopes.reshape(model.filters.shape),
                         "offsets": back.sum(axis=0), "weights": features.T @ error,
                         "bias": error.sum()}
            step += 1
            for name, slope in gradients.items():
                mean, square = state[name]
                mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
                state[name] = [mean, square]
                change = rate * (mean / (1 - 0.9 ** step)) / (
                    np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
                value = getattr(model, name) - change * (1 - turn / rounds)
                setattr(model, name, float(value) if name == "bias" else value.astype(np.float32))
    return model


def fit(documents: DataFrame, labels: DataFrame, document_id: str = "doc_id", text: str = "text",
        label: str = "quality", per_label: int = 1200, window: int = 6000) -> QualityModel:
    """Learn from the texts of at most ``per_label`` documents of each label, 0 and 1, and from at
    most ``window`` characters at a random place in each. The documents are chosen from ``labels``
    alone, and only their texts are moved."""
    chosen = sample_ids(labels.select(F.col(document_id).alias("id"),
                                      F.col(label).cast("int").alias("label"))
                        .where("label in (0, 1)"), per_label)
    sample = (documents.select(F.col(document_id).alias("id"), F.col(text).alias("text"))
              .where("text is not null").join(F.broadcast(chosen), "id"))
    room = F.greatest(F.length("text") - window, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("text"), room) + 1).cast("int")
    rows = sorted((row["part"].encode(), row["label"]) for row in
                  sample.select(F.substring("text", start, F.lit(window)).alias("part"), "label")
                  .collect())
    return train([part for part, _ in rows], np.array([label for _, label in rows], float))


def score(text: Column, model: QualityModel) -> Column:
    """The probability that a text column's label is 1."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = [np.zeros(0)]
            for part in slices(batch, 1 << 20):
                symbols, first = padded(*raw_bytes(part))
                best, _ = highest(symbols, first, model)
                out.append(probability(pooled(best, first, model)[0], model).astype(float))
            yield pa.array(np.concatenate(out))

    return scores(text)
