"""License notices in text, exact and with small errors.

A notice of which at most e signs are wrong, missing or too many still has, by the pigeonhole
principle, one of e + 1 pieces unharmed. So the pieces are looked up as they are, which is fast,
and only around those found does the regex library match the whole notice with bounded errors.

Text is compared as words: runs of digits, letters and all signs outside ASCII, with A-Z in lower
case and one space between two words. Null and empty texts have no words and no notices.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetwright.llm.arrow_text import raw_bytes, slices

FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
                 else 32 for b in range(256)], np.uint8)

RESULT = ("struct<n_words: long, places: array<struct<label: string, word: long>>, "
          "spans: array<struct<label: string, start: long, end: long, errors: int, "
          "likeness: double>>>")


@dataclass(frozen=True)
class Notice:
    """``phrase`` stands for ``label``; up to ``errors`` signs may be wrong."""

    phrase: str
    label: str
    errors: int = 0


PHRASES = (Notice("gnu general public license", "gpl"), Notice("apache license", "apache"),
           Notice("cc by", "cc-by"), Notice("mit license", "mit"))

# Short words take no errors: "it license" and "bit license" are no notices.
NOTICES = (Notice("gnu general public license", "gpl", 3),
           Notice("gnu lesser general public license", "lgpl", 3),
           Notice("mozilla public license", "mpl", 2),
           Notice("apache license", "apache", 1), Notice("mit license", "mit"),
           Notice("creative commons attribution", "cc-by", 3),
           Notice("permission is hereby granted free of charge", "mit", 4),
           Notice("redistribution and use in source and binary forms", "bsd", 4))


class Words:
    """Texts as words, one after the other: a line break before each text, a space before and
    after each word."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        self.data, self.ends = data, ends
        texts = len(ends) - 1
        # two signs of room before each text, for the line break and the first space
        at = np.arange(len(data)) + np.repeat(2 * np.arange(1, texts + 1), np.diff(ends))
        spaced = np.full(len(data) + 2 * texts + 1, 32, np.uint8)
        spaced[at] = FOLD[data]
        spaced[ends[:-1] + 2 * np.arange(texts)] = 10
        blank = spaced == 32
        kept = ~blank
        kept[1:] |= ~blank[:-1]
        self.places = np.flatnonzero(kept)
        self.text = spaced[kept].tobytes()
        self.lines = np.flatnonzero(spaced[kept] == 10)
        blanks = spaced[kept] == 32
        last = np.append(blanks[1:], False)  # a space after which a word begins
        last[:-1] = blanks[:-1] & (spaced[kept][1:] != 10)
        last[-1] = False
        self.starts = np.flatnonzero(last)
        self.before = np.searchsorted(self.starts, np.append(self.lines, len(self.text)))

    def row(self, place: int) -> int:
        return int(np.searchsorted(self.lines, place, "right")) - 1

    def word(self, place: int, row: int) -> int:
        """The number, in its text, of the word behind the space at ``place``."""
        return int(np.searchsorted(self.starts, place) - self.before[row])

    def character(self, place: int, row: int) -> int:
        """The character of the text that stands at ``place``."""
        byte = int(self.places[place]) - 2 * (row + 1)
        return int(((self.data[self.ends[row]:byte] & 0xC0) != 0x80).sum())

    def find(self, wanted: bytes) -> Iterator[int]:
        at = self.text.find(wanted)
        while at >= 0:
            yield at
            at = self.text.find(wanted, at + 1)


def pieces(phrase: bytes, errors: int) -> list[tuple[int, bytes]]:
    """``errors`` + 1 pieces of a phrase with their places in it."""
    cuts = np.linspace(0, len(phrase), errors + 2).astype(int)
    return [(int(a), phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


def fuzzy_spans(words: Words, notice: Notice) -> set[tuple[int, int, int]]:
    """Start, end and errors of each place in ``words`` that holds a notice between two spaces."""
    phrase, most = notice.phrase.encode(), notice.errors
    match = regex.compile(rb"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(phrase), most)).search
    found, done = set(), -1
    for seed in sorted(at - offset for offset, piece in pieces(phrase, most)
                       for at in words.find(piece)):
        if seed <= done:
            continue
        start = max(0, seed - most - 1)
        window = words.text[start:seed + len(phrase) + most + 1]
        hit = match(window)
        if hit and b"\n" not in hit[0]:
            found.add((start + hit.start(), start + hit.end(), sum(hit.fuzzy_counts)))
            done = start + hit.start() + most
    return found


def scan(text: Column, phrases: Sequence[Notice] = PHRASES,
         notices: Sequence[Notice] = NOTICES) -> Column:
    """The number of words of a text; ``places``, the words at which ``phrases`` stand exactly;
    and ``spans``, the characters at which ``notices`` stand with few errors."""

    @F.arrow_udf(RESULT)
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for part in slices(batch):
                words = Words(*raw_bytes(part))
                out = [{"n_words": int(n), "places": [], "spans": []}
                       for n in np.diff(words.before)]
                for phrase in phrases:
                    for at in words.find(b" %s " % phrase.phrase.encode()):
                        row = words.row(at)
                        out[row]["places"].append(
                            {"label": phrase.label, "word": words.word(at, row)})
                for notice in notices:
                    for start, end, errors in fuzzy_spans(words, notice):
                        row = words.row(start)
                        out[row]["spans"].append({
                            "label": notice.label, "start": words.character(start, row),
                            "end": words.character(end - 1, row) + 1, "errors": errors,
                            "likeness": 1 - errors / len(notice.phrase)})
                rows += out
            yield pa.array(rows, pa.struct([
                ("n_words", pa.int64()),
                ("places", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                ("spans", pa.list_(pa.struct([
                    ("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                    ("errors", pa.int32()), ("likeness", pa.float64())])))]))

    return scanned(text)
