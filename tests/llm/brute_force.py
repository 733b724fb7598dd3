"""Pure-Python reference implementations of the exact operators, with one result tuple per row."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

from xxhash import xxh64_intdigest

from tests.llm.corpora import Row

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_ALPHANUMERIC_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
_SECRET_PATTERNS = [
    (
        "assign",
        rf"""(?ia)(?:{_SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]+)", 32),
]


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (kind, *match.span())
        for kind, pattern, min_length in _SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(matches, key=lambda secret: secret[1])


def compute_quality_rule_counts(
    text: str | None,
) -> tuple[int, int, int, int, int, bool]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    word_chars = sum(map(len, words))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def remove_frequent_lines(rows: list[Row], indexed_rows: list[Row]) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 40:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 5
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained),
                text and "\n".join(retained),
            )
        )
    return results


def compute_contamination(
    rows: list[Row], items: list[Row], width: int = 10
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tuple(_ALPHANUMERIC_PATTERN.findall(ascii_lower(text)))
        for start in range(max(len(words) - width + 1, bool(words))):
            item_ids_by_ngram[words[start : start + width]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    results = []
    for doc_id, text in rows:
        words = tuple(_ALPHANUMERIC_PATTERN.findall(ascii_lower(text)))
        hit_positions, matched_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids - {None}),
                bool(hit_positions),
            )
        )
    return results


def fingerprint(text: str | None) -> int:
    words = WORD_PATTERN.findall(ascii_lower(text))
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        f"{xxh64_intdigest(' '.join(words[i : i + 3]).encode(), 42):064b}"
        for i in starts
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)
    ]
    return int("".join(majority_bits) or "0", 2)


def group_by_hamming_distance(values: set[int], radius: int) -> list[set[int]]:
    groups: list[set[int]] = []
    for value in values:
        adjacent = [
            g
            for g in groups
            if any((value ^ other).bit_count() <= radius for other in g)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return groups


def find_near_duplicates(rows: list[Row]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    results = []
    for group in group_by_hamming_distance({value for _, value in fingerprints}, 3):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        results += [
            (doc_id, f"{value:016x}", component_id) for doc_id, value in members
        ]
    return results


def remove_repeated_spans(rows: list[Row], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(substring)
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        n_spans = len(re.findall(b"\1+", removal_mask))
        results[doc_id, text] = (
            doc_id,
            len(data),
            len(data) - len(retained),
            n_spans,
            retained,
        )
    return [results[row] for row in rows]
