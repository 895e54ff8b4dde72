"""Brute-force reference implementations of the corpus operators in plain Python."""

import hashlib
import re
from collections import Counter

import numpy as np
import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWERCASE_TABLE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def split_words(text):
    return WORD_PATTERN.findall(text or "")


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def _rank(doc_id):
    return float("inf") if doc_id is None else doc_id


def _sliding_windows(units, width):
    return [units[pos : pos + width] for pos in range(len(units) - width + 1)]


def _remove_windows(units, starts, width):
    """Remove the windows at `starts` and return the remaining units and the removed spans."""
    covered = np.zeros(len(units), bool)
    for start in starts:
        covered[start : start + width] = True
    boundaries = np.flatnonzero(np.diff(covered, prepend=False, append=False)).tolist()
    remaining = [
        unit for unit, is_covered in zip(units, covered.tolist()) if not is_covered
    ]
    return remaining, list(zip(boundaries[::2], boundaries[1::2]))


def reference_substring_dedup(rows, width):
    """Yield (ID, word count, remaining words, removed spans) for each (ID, text) row."""
    texts = [tuple(split_words(text)) for _, text in rows]
    min_ranks = {}
    for (doc_id, _), words in zip(rows, texts):
        for window in _sliding_windows(words, width):
            min_ranks[window] = min(min_ranks.get(window, float("inf")), _rank(doc_id))
    for (doc_id, _), words in zip(rows, texts):
        windows = enumerate(_sliding_windows(words, width))
        starts = [pos for pos, window in windows if min_ranks[window] < _rank(doc_id)]
        yield doc_id, len(words), *_remove_windows(words, starts, width)


def reference_suffix_dedup(rows, width, keep_first):
    """Yield (ID, byte count, remaining bytes, removed spans) for each (ID, text) row.

    IDs must be unique.
    """
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    counts = Counter(
        hash(window)
        for text in texts.values()
        for window in _sliding_windows(text, width)
    )
    seen = set()
    for doc_id in sorted(texts, key=_rank):
        starts = []
        for pos, window in enumerate(_sliding_windows(texts[doc_id], width)):
            if counts[hash(window)] > 1:
                if window in seen or not keep_first:
                    starts.append(pos)
                seen.add(window)
        remaining, spans = _remove_windows(texts[doc_id], starts, width)
        yield doc_id, len(texts[doc_id]), bytes(remaining), spans


def simhash(text, width=4):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = _sliding_windows(words, min(width, len(words))) if words else []
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, max_distance):
    """Return the connected components of unsigned fingerprints linked within a Hamming distance."""
    unvisited, components = set(fingerprints), []
    while unvisited:
        component = [unvisited.pop()]
        for value in component:
            adjacent = {
                other
                for other in unvisited
                if (value ^ other).bit_count() <= max_distance
            }
            unvisited -= adjacent
            component += adjacent
        components.append(frozenset(component))
    return set(components)


def _extract_digits(match):
    return [int(char) for char in match[0] if char.isdigit()]


def _is_card(match):
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_spans(text, patterns):
    """Return (kind, start, end) for each valid match, sorted by start and then pattern order."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def compute_quality_counts(text):
    """Return the quality counts, followed by whether the text fails the base rules.

    The counts are words, characters in words, symbols, duplicate lines and repeated words.
    """
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = _sliding_windows(words, 3)
    counts = Counter(trigrams)
    remaining, _ = _remove_windows(
        words, [pos for pos, trigram in enumerate(trigrams) if counts[trigram] > 1], 3
    )
    num_repeated = len(words) - len(remaining)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        num_repeated,
        len(words) < 50 or 100 * num_repeated > 50 * len(words),
    )


def compute_mix_targets(sizes, weights, volume, max_repeats):
    """Allocate targets by weight, repeatedly capping sources and redistributing the excess."""
    capped = {}
    while True:
        budget = volume * sum(sizes.values()) - sum(capped.values())
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source
            for source in uncapped
            if shares[source] > max_repeats * sizes[source]
        ]
        if not over_cap:
            return capped | shares
        capped |= {source: max_repeats * sizes[source] for source in over_cap}
