"""Plain versions of operators over lists of rows, to compare results with."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

UPPER = re.compile("[A-Z]")


def lower(text):
    return UPPER.sub(lambda found: found[0].lower(), text)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


def without_repeated_lines(documents):
    """For each id the number of lines, of dropped ones, and the digest of what is left."""
    def key(line):
        return lower(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for doc_id, text in documents:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not (
            len(key(line)) >= 20 and len(holders[key(line)]) >= 3
            and doc_id < max(holders[key(line)]))]
        out.append((doc_id, len(lines), len(lines) - len(kept),
                    sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out)


def drawn_documents(documents, benchmark):
    def features(text):
        found = words(text)
        runs = found + [f"{a} {b}" for a, b in zip(found, found[1:])]
        return len(found), [crc32(run.encode()) % 10000 for run in runs]

    source, target = Counter(), Counter()
    for _, text in documents:
        source.update(features(text)[1])
    for text in benchmark:
        target.update(features(text)[1])
    rows = []
    for doc_id, text in documents:
        n_words, runs = features(text)
        gains = [math.floor(1000 * math.log(
            (target[b] + 1) * (source.total() + 10000)
            / ((source[b] + 1) * (target.total() + 10000)))) for b in runs]
        weight = sum(gains) // len(gains) if gains else 0
        noise = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296)))
        rows.append((doc_id, len(runs), weight, score, n_words >= 20))
    able = sorted((row for row in rows if row[4]), key=lambda row: (-row[3], row[0]))
    rank = {row[0]: place for place, row in enumerate(able[:25 * len(able) // 100], start=1)}
    return sorted((*row[:4], rank.get(row[0])) for row in rows)


def trie_nodes(conversations):
    """Nodes of conversations, given as lists of (role, text) by id."""
    members = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    out = []
    for path, ids in members.items():
        below = [other for other in members if other[:len(path)] == path]
        ends = sorted(i for i in ids if len(conversations[i]) == len(path))
        out.append((
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
            sum(len(other) == len(path) + 1 for other in below),
            sum(not any(len(o) == len(other) + 1 and o[:-1] == other for o in below)
                for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=lambda row: (row[1], row[0]))
