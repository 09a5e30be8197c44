"""Brute-force reference implementations of the operators in plain Python."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None) -> set[tuple]:
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(ids, edges) -> dict[int, int]:
    parent = {id_: id_ for id_ in ids}

    def find_root(id_):
        while parent[id_] != id_:
            id_ = parent[id_]
        return id_

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {id_: find_root(id_) for id_ in parent}


def find_duplicate_groups(docs: list[tuple], threshold_percent: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    postings = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    candidates = {
        pair
        for ids in set(map(tuple, postings.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidates
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = find_connected_components(shingle_sets, edges)
    return sorted(
        (id_, len(doc_shingles), roots[id_], roots[id_] == id_)
        for id_, doc_shingles in shingle_sets.items()
    )


def without_repeats(docs: list[tuple], width: int = 50) -> list[tuple]:
    """Remove repeated spans and return `(doc_id, n_bytes, spans, kept)`. IDs must be non-null."""
    seen, result = set(), []
    for doc_id, rows in groupby(
        sorted(docs, key=lambda row: row[0]), lambda row: row[0]
    ):
        doc_windows = set()
        for _, text in rows:
            content, spans = (text or "").encode(), []
            for start in range(len(content) - width + 1):
                doc_windows.add(window := content[start : start + width])
                if window in seen:
                    span_start = (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start
                    )
                    spans.append((span_start, start + width))
            bounds = [0, *(bound for span in spans for bound in span), len(content)]
            kept_bytes = b"".join(
                content[a:b] for a, b in zip(bounds[::2], bounds[1::2])
            )
            result.append((doc_id, len(content), spans, kept_bytes))
        seen |= doc_windows
    return sorted(result)


def compute_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def find_fixed_format_secrets(text: str | None) -> list[tuple]:
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_mix_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: int = 3
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / (sum(uncapped.values()) or 1)
        over_cap = [
            source
            for source, weight in uncapped.items()
            if scale * weight > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


def top_k_dot_products(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    result = []
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        result += [
            (query_id, i + 1, id_, -neg_score)
            for i, (neg_score, id_) in enumerate(sorted(scored)[:k])
        ]
    return sorted(result)
