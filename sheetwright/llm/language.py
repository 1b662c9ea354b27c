"""Language identification by string kernels.

Two texts are alike as far as they hold the same byte n-grams of one, two and three bytes: the
blended-spectrum presence kernel counts the n-grams in both, divided by the geometric mean of
the n-grams in each. A bounded sample of landmark texts stands for the whole kernel (Nyström),
and a ridge regression for each language against the rest is fitted on a bounded sample of
labelled texts. A text's kernel values with the landmarks times the regression's coefficients
are two matrix products; as the second doesn't depend on the text, it is multiplied out once.

Presence vectors cover whole texts of any length. A text that is null or has no letter gets
``und`` (undetermined) with score 0, as does every text if no labelled text was given.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwright.llm.arrow_text import raw_bytes, slices
from sheetwright.llm.labelled_sample import sample_by_label

UNDETERMINED = "und"
PAIRS, TRIPLES = 1 << 12, 1 << 13
WIDTH = 256 + PAIRS + TRIPLES
STEP = 1 << 20
ROWS = 256
SHARPNESS = 6.0

# Letters in lower case, other ASCII signs as spaces; bytes of other scripts as they are.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32
                 for b in range(256)], np.uint8)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one column for each language


def presence(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each text, which n-grams it holds: a row of zeros and ones.

    ``data`` has the bytes of all texts and ``ends`` their offsets. Column 0, which belongs to
    the byte 0, also takes n-grams that would reach into the next text, and is then cleared.
    """
    rows = len(ends) - 1
    out = np.zeros((rows, WIDTH), np.float32)
    flat = out.reshape(-1)
    for start in range(0, len(data), STEP):
        stop = min(start + STEP, len(data))
        text = FOLD[data[start:stop + 2]].astype(np.uint32)
        text = np.pad(text, (0, stop + 2 - start - len(text)))
        one, two, three = text[:-2], text[1:-1], text[2:]
        first = np.searchsorted(ends, start, "right") - 1
        last = np.searchsorted(ends, stop, "left")
        length = np.diff(np.clip(ends[first:last + 1], start, stop))
        base = np.repeat(np.arange(first, last) * WIDTH, length)
        over = ends[first + 1:last + 1] - start
        pairs = 256 + ((one * 0x9E3779B1 + two * 0x85EBCA77) >> 15) % PAIRS
        triples = 256 + PAIRS + ((one * 0x9E3779B1 + two * 0x85EBCA77 + three * 0xC2B2AE3D)
                                 >> 15) % TRIPLES
        for back in (1, 2):
            at = over - back
            at = at[(at >= 0) & (at < stop - start)]
            triples[at] = 0
            if back == 1:
                pairs[at] = 0
        for grams in (one, pairs, triples):
            flat[base + grams] = 1
    out[:, 0] = 0
    return out


def normalized(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one, whose inner products are the normalized kernel."""
    return vectors / np.maximum(np.sqrt(vectors.sum(axis=1, keepdims=True)), 1)


def packed_presence(text: Column) -> Column:
    """Presence vectors, eight n-grams a byte."""

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([np.packbits(row > 0).tobytes() for part in slices(batch)
                            for start in range(0, len(part), ROWS)
                            for row in presence(*raw_bytes(part.slice(start, ROWS)))], pa.binary())

    return packed(text)


def fit(labelled: DataFrame, text: str = "text", language: str = "lang",
        per_language: int = 300, most_languages: int = 40, landmarks: int = 200,
        ridge: float = 1e-2) -> LanguageModel:
    """Learn from at most ``per_language`` texts of each language, of which ``landmarks`` in
    all are the landmarks. Only their packed presence vectors reach the driver. Of more than
    ``most_languages`` different labels the most frequent ones count, so that a column full of
    misspelt labels can't outgrow the driver."""
    sample = sample_by_label(
        labelled.select(F.col(text).alias("text"), F.col(language).alias("label"))
        .where(F.col("text").rlike(r"\p{L}")), per_language, most_languages)
    rows = sorted((row["label"], bytes(row["grams"])) for row in
                  sample.select("label", packed_presence(F.col("text")).alias("grams")).collect())
    languages = sorted({label for label, _ in rows})
    if not rows:
        return LanguageModel([], np.zeros((WIDTH, 0), np.float32))
    texts = normalized(np.stack([np.unpackbits(np.frombuffer(grams, np.uint8))[:WIDTH]
                                 for _, grams in rows]).astype(np.float32))
    wanted = np.where(np.array([label for label, _ in rows])[:, None] == languages, 1.0, -1.0)
    chosen = texts[np.unique(np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int))]
    kernel, among = (texts @ chosen.T).astype(np.float64), (chosen @ chosen.T).astype(np.float64)
    left = kernel.T @ kernel + ridge * len(rows) / len(chosen) * among
    left += 1e-6 * np.eye(len(chosen))
    coefficients = np.linalg.solve(left, kernel.T @ wanted)
    return LanguageModel(languages, (chosen.T @ coefficients).astype(np.float32))


def identify(text: Column, model: LanguageModel) -> Column:
    """The language of a text column: a struct of ``language`` and ``score`` (0 to 1)."""

    @F.arrow_udf("struct<language: string, score: double>")
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            found, scores = [], []
            for part in slices(batch):
                for start in range(0, len(part), ROWS):
                    vectors = presence(*raw_bytes(part.slice(start, ROWS)))
                    values = normalized(vectors) @ model.weights
                    share = np.exp(SHARPNESS * (values - values.max(axis=1, keepdims=True)))
                    found.append(values.argmax(axis=1))
                    scores.append(1 / share.sum(axis=1, dtype=np.float64))
            yield pa.StructArray.from_arrays(
                [pa.array(names[np.concatenate([*found, np.zeros(0, int)])], pa.string()),
                 pa.array(np.concatenate([*scores, np.zeros(0)]))], ["language", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), best(text)).otherwise(unknown)
