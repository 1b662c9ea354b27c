"""Byte-level BPE encoding and decoding as Arrow column functions.

The tokenizers library merges over characters, so each byte of a text is first written as a
printable character (the byte-to-character table of byte-level BPE), and decoding reads the
table backwards. Texts repeat their words, so a worker tokenizes each distinct word once and
keeps its ids; a text's ids are then put together from those of its words. That is exact: no
merge ever crosses a match of the split pattern, and a single space between two visible
characters always starts a match.

Token ids travel as binary columns of little-endian unsigned 32-bit integers.

Null texts encode to no ids, as empty texts do. Ids that the vocabulary lacks are an error.
"""

import base64
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetwright.llm.arrow_text import slices, strings

# How byte-level vocabularies split text before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
KEPT_WORDS = 1_200_000
LONGEST_KEPT = 64

_LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it is printable, else the next
    free code point from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def vocabulary_from_json(path: str) -> str:
    """A byte-level BPE vocabulary kept as a tokenizers JSON file."""
    spec = json.loads(Tokenizer.from_file(path).to_str())
    if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{os.path.basename(path)} isn't a byte-level BPE vocabulary")
    return json.dumps({"vocab": spec["model"]["vocab"], "merges": spec["model"]["merges"]})


def vocabulary_from_ranks(path: str) -> str:
    """A vocabulary kept as lines of base64 bytes and their rank, lowest merged first.

    The ranks don't say which two parts a token is merged from; merging its bytes by the lower
    ranks alone leaves exactly those two.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    names = byte_characters()
    name = {token: "".join(names[b] for b in token) for token in ranks}
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            found = [(ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            lowest, i = min(found)
            if lowest >= rank:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            merges.append([name[parts[0]], name[parts[1]]])
    return json.dumps({"vocab": {name[t]: r for t, r in ranks.items()}, "merges": merges})


class _Words(dict):
    """Ids of single matches of the split pattern, tokenized when first asked for."""

    def __init__(self, vocabulary: str, most: int):
        super().__init__()
        self.most = most
        spec = json.loads(vocabulary)
        self.tokenize = Tokenizer.from_str(json.dumps({
            "version": "1.0", "truncation": None, "padding": None, "added_tokens": [],
            "normalizer": None, "pre_tokenizer": None, "post_processor": None, "decoder": None,
            "model": {"type": "BPE", "dropout": None, "unk_token": None, "fuse_unk": False,
                      "continuing_subword_prefix": None, "end_of_word_suffix": None,
                      "byte_fallback": False, "ignore_merges": False, **spec}})).model.tokenize
        self.names = dict(enumerate(byte_characters()))

    def __missing__(self, match: str) -> bytes:
        letters = match.encode("utf-8").decode("latin-1").translate(self.names)
        ids = array("I", [token.id for token in self.tokenize(letters)]).tobytes()
        if len(match) <= LONGEST_KEPT:
            if len(self) >= self.most:
                self.clear()
            self[match] = ids
        return ids


class Encoder:
    """Encodes columns of text, tokenizing what stands between two spaces once a column."""

    def __init__(self, vocabulary: str, kept_words: int = KEPT_WORDS):
        self.words = _Words(vocabulary, kept_words)
        self.matches = regex.compile(SPLIT_PATTERN).findall

    def encode(self, text: str) -> bytes:
        """Ids of one text."""
        return b"".join(map(self.words.__getitem__, self.matches(text)))

    def _after_space(self, piece: str) -> bytes | None:
        """Ids of a piece with the space before it; none if that space isn't a lone one."""
        if piece.isalpha():
            return self.words[" " + piece]
        if not piece or piece[0].isspace() or piece[-1].isspace():
            return None
        if piece[:-1].isalpha():
            return self.words[" " + piece[:-1]] + self.words[piece[-1]]
        return self.encode(" " + piece)

    def encode_column(self, texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        rows = pc.split_pattern(texts, " ")
        first = np.asarray(rows.offsets)
        pieces = rows.values.dictionary_encode()
        known = [self._after_space(piece) for piece in strings(pieces.dictionary)]
        at = np.array(pieces.indices, dtype=np.int64)
        # a text's first piece has no space before it
        heads = strings(rows.values.take(pa.array(first[:-1])))
        at[first[:-1]] = len(known) + np.arange(len(heads))
        odd = np.array([ids is None for ids in known]
                       + [head[-1:].isspace() for head in heads])[at]
        ids = pa.array([ids or b"" for ids in known] + [self.encode(head) for head in heads],
                       pa.large_binary()).take(pa.array(at))
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[first]
        out = pa.Array.from_buffers(pa.large_binary(), len(texts),
                                    [None, pa.py_buffer(ends), data])
        if odd.any():  # several spaces or other blanks in a row: cut only at lone spaces
            rest = np.add.reduceat(odd, first[:-1]) > 0
            slow = [b"".join([self.encode(piece) for piece in _LONE_SPACE.split(text)])
                    for text in strings(texts.filter(pa.array(rest)))]
            out = pc.replace_with_mask(out, pa.array(rest), pa.array(slow, pa.large_binary()))
        return out.cast(pa.binary())


@lru_cache(maxsize=2)
def _encoder(vocabulary: str, kept_words: int) -> Encoder:
    return Encoder(vocabulary, kept_words)


@lru_cache(maxsize=2)
def token_bytes(vocabulary: str) -> dict[int, bytes]:
    """The bytes behind each token id."""
    value = {c: b for b, c in enumerate(byte_characters())}
    return {i: bytes(value[c] for c in name) for name, i in json.loads(vocabulary)["vocab"].items()}


def encode(text: Column, vocabulary: str, kept_words: int = KEPT_WORDS) -> Column:
    """Token ids of a text column. A worker keeps the ids of up to ``kept_words`` words, about 200 bytes
    each; with fewer it needs less memory and more time."""

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary, kept_words)
        for batch in batches:
            yield pa.concat_arrays([encoder.encode_column(part) for part in slices(batch)]
                                   or [pa.array([], pa.binary())])

    return ids(text)


def decode_bytes(ids: Column, vocabulary: str) -> Column:
    """The bytes that token ids stand for. A character split over several tokens is whole
    again here, as the tokens' bytes are joined before anything reads them as text."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_bytes(vocabulary)
        for batch in batches:
            yield pa.array([b"".join(map(table.__getitem__, memoryview(row or b"").cast("I")))
                            for part in slices(batch) for row in strings(part)], pa.binary())

    return decoded(ids)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text that token ids stand for; bytes that are no text, as when a list of ids was
    cut inside a character, become U+FFFD."""
    return F.decode(decode_bytes(ids, vocabulary), "UTF-8")


def token_offsets(ids: Column, vocabulary: str) -> Column:
    """For each token, the index of the character in which it starts. Tokens that continue a
    split character have the index of that character."""

    @F.arrow_udf("array<int>")
    def starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_bytes(vocabulary)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                tokens = [table[i] for i in memoryview(row or b"").cast("I")]
                data = np.frombuffer(b"".join(tokens), np.uint8)
                # a byte 10xxxxxx continues the character before it
                character = np.cumsum((data & 0xC0) != 0x80) - 1
                at = np.cumsum([0, *map(len, tokens)])[:-1]
                rows.append(character[at].astype(np.int32) if len(at) else [])
            yield pa.array(rows, pa.list_(pa.int32()))

    return starts(ids)


def vocabulary_size(vocabulary: str) -> int:
    """One more than the largest token id."""
    return max(json.loads(vocabulary)["vocab"].values()) + 1
