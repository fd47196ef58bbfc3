"""Edge-case texts and brute-force reference implementations independent of the code under test."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_df

# Synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "?!",
    "Twice the same row.",
    "Twice the same row.",
    "\ufeffÉÈ İ K ß 😀 漢字 é\x00nul\x1cfile\x85next\xa0space line",
    "x" * 100_000,
    "7" * 50_000,
    "la " * 20_000,
]


def generate_words(seed: int, length: int, vocab_size: int = 3_000) -> list[str]:
    """Generate random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)

    def make_word(word_id: int) -> str:
        return "".join(
            "bdfgkmnprv"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
        )

    return [
        (
            rng.choice(["the", "of", "and", "is"])
            if rng.random() < 0.3
            else make_word(rng.randrange(10, vocab_size))
        )
        for _ in range(length)
    ]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    rng, edited = random.Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randrange(2)] = [
            f"edit{rng.randrange(3)}"
        ] * rng.randrange(2)
    return edited


def documents(spark, texts):
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return create_df(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(3)


def collect_by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_column(data_dir: str, table: str, column: str = "text") -> dict:
    arrow_table = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def scan_base_licenses(text: str | None) -> tuple:
    """Return (word count, match count, first match index, last match index, labels)."""
    names = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    tokens = words(text)
    matches = [
        (start, label)
        for name, label in names.items()
        for start in range(len(tokens))
        if tokens[start] in name
        and tokens[start : start + len(name.split())] == name.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def certain_spans(text: str | None) -> list[tuple[str, int, int]]:
    def digits(value: str) -> list[int]:
        return [int(char) for char in value if char in "0123456789"]

    def is_valid_card(value: str) -> bool:
        rev_digits = digits(value)[::-1]
        total = sum(rev_digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in rev_digits[1::2]
        )
        return 12 <= len(rev_digits) <= 19 and total % 10 == 0

    pii_rules = [
        ("email", "@", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            ".",
            r"[0-9]+(\.[0-9]+){3}",
            lambda v: all(float(p) <= 255 for p in v.split(".")),
        ),
        ("card", "", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            "+",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    ]
    spans = [
        (pii_type, *match.span())
        for pii_type, required_char, pattern, is_valid in pii_rules
        if required_char in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def shingles(text: str | None, size: int) -> frozenset:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(len(tokens) - size + 1, 1) if tokens else 0)
    return frozenset(" ".join(tokens[start : start + size]) for start in starts)


def find_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def find_duplicate_groups(texts: dict, shingle_size: int, threshold_pct: int) -> dict:
    """Map each ID to (shingle count, component ID, degree) using all-pairs Jaccard similarity."""
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(sorted(sets, key=lambda doc_id: len(sets[doc_id])), 2)
        if sets[a] and 100 * len(sets[a]) >= threshold_pct * len(sets[b])
        if 100 * (overlap := len(sets[a] & sets[b]))
        >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    components = find_connected_components(sets, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return {
        doc_id: (len(sets[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in sets
    }


def compute_contamination(texts: dict, items, window: int = 13) -> dict:
    """Map each ID to (word count, matched word count, item IDs) by looking up every n-gram."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - window + 1, 1) if tokens else 0):
            ngram_index[tuple(tokens[start : start + window])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    results = {}
    for doc_id, text in texts.items():
        tokens = words(text)
        matched_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if matched_ids := ngram_index.get(
                    tuple(tokens[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        results[doc_id] = (
            len(tokens),
            len(matched_positions),
            sorted(map(str, item_ids - {None})),
        )
    return results


def edit_distance(left: str, right: str) -> int:
    """Return the edit distance: insertions, deletions, substitutions, adjacent transpositions."""
    dist = [[max(i, j) for j in range(len(right) + 1)] for i in range(len(left) + 1)]
    for i, a in enumerate(left, 1):
        for j, b in enumerate(right, 1):
            costs = [
                dist[i - 1][j] + 1,
                dist[i][j - 1] + 1,
                dist[i - 1][j - 1] + (a != b),
            ]
            if i > 1 and j > 1 and (a, left[i - 2]) == (right[j - 2], b):
                costs.append(dist[i - 2][j - 2] + 1)
            dist[i][j] = min(costs)
    return dist[-1][-1]


def roc_auc(scores: list[float], labels: list[int]) -> float:
    """Return the probability that a positive scores above a negative, counting ties as half."""
    positives = [score for score, label in zip(scores, labels) if label]
    negatives = [score for score, label in zip(scores, labels) if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)
