"""Plain Python versions of what the operators compute, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import xxhash

ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x20\x09-\x0D]+"
UPPER_TO_LOWER = {i: i + 32 for i in range(65, 91)}


def lower(text: str | None) -> str:
    return (text or "").translate(UPPER_TO_LOWER)


def overlap(docs, items, length=10):
    """Per document: words, words hit, items found, digest of the item ids."""
    out = []
    windows = []
    for item_id, text in items:
        words = re.findall(ALPHANUMERIC_WORD, lower(text))
        if words:
            n = min(length, len(words))
            windows += [(tuple(words[i : i + n]), item_id) for i in range(len(words) - n + 1)]
    by_window: dict[tuple, set] = {}
    for w, item_id in windows:
        by_window.setdefault(w, set()).add(item_id)
    sizes = {len(w) for w in by_window}
    for doc_id, text in docs:
        words = re.findall(ALPHANUMERIC_WORD, lower(text))
        hit, found = set(), set()
        for n in sizes:
            for i in range(len(words) - n + 1):
                if items_here := by_window.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= items_here
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        out.append((doc_id, len(words), len(hit), len(found), digest, bool(hit)))
    return out


def simhash(text, size=4):
    words = re.findall(WORD, lower(text))
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if hashes else 0


def components(prints, distance=4):
    """Smallest id reachable, by comparing all pairs of distinct fingerprints."""
    first = {}
    for i, fp in prints:
        first[fp] = min(i, first.get(fp, i))
    keys = sorted(first, key=first.get)
    root = {k: k for k in keys}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for n, a in enumerate(keys):
        for b in keys[:n]:
            if (a ^ b).bit_count() <= distance:
                x, y = sorted((find(a), find(b)), key=first.get)
                root[y] = x
    return [(i, fp, first[find(fp)]) for i, fp in prints]


def quality(text):
    words = re.findall(WORD, text or "")
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = set()
    for i in range(len(words) - 2):
        if windows[tuple(words[i : i + 3])] > 1:
            repeated |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def passages(docs, length=50):
    """Per document: bytes, bytes removed, removed runs, digest of the rest."""
    data = {i: (t or "").encode() for i, t in docs}
    first: dict[bytes, int] = {}
    for i in sorted(data):
        for s in range(len(data[i]) - length + 1):
            first.setdefault(data[i][s : s + length], i)
    out = []
    for i, t in data.items():
        gone = bytearray(len(t))
        for s in range(len(t) - length + 1):
            if first[t[s : s + length]] < i:
                gone[s : s + length] = b"\x01" * length
        rest = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        out.append((i, len(t), sum(gone), len(re.findall(b"\x01+", gone)), hashlib.sha256(rest).hexdigest()))
    return out


def phrase_places(text, phrases):
    """Words of a text, and word number and label of every phrase in it."""
    words = re.findall(ALPHANUMERIC_WORD, lower(text))
    found = []
    for phrase, label in phrases.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    return len(words), sorted(found)


def verdict(url, rules, default="allow"):
    """Host, path, rule and verdict of an address."""
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = (lower(m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, default))


def unigram(docs):
    """Per document: held out, tokens, known tokens, training tokens, log10 probability by add-one counts."""
    tokens = {i: [*re.findall(WORD, lower(t)), None] for i, t in docs}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(t for i, ts in tokens.items() if not held[i] for t in ts)
    total = sum(counts.values())
    return [
        (i, held[i], len(ts), sum(t in counts for t in ts), total, sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in ts))
        for i, ts in tokens.items()
    ]
