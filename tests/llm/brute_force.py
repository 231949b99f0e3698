"""Pure Python reference implementations of the corpus operators, favouring clarity over speed."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_quality_counts(text):
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)``."""
    tokens = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    freq = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if freq[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_base_secrets(text):
    """Return ``(kind, start, end)`` for each match of the three fixed secret patterns."""
    rules = [
        (
            "assign",
            re.compile(SECRET_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII),
            2,
            6,
        ),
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


def shingles(text):
    tokens = tokenize(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def find_near_duplicate_groups(docs, threshold_percent):
    """Return ``(doc_id, n_shingles, component_id)`` for ``(doc_id, text)`` rows with unique IDs."""
    sets = {doc_id: shingles(text) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }

    parent = {doc_id: doc_id for doc_id in sets}

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for a, b in pairs:
        overlap = len(sets[a] & sets[b])
        if 100 * overlap >= threshold_percent * (len(sets[a]) + len(sets[b]) - overlap):
            min_root, max_root = sorted([find_root(a), find_root(b)])
            parent[max_root] = min_root
    return [
        (doc_id, len(doc_shingles), find_root(doc_id))
        for doc_id, doc_shingles in sets.items()
    ]


def compute_source_targets(
    sizes, weights=(3, 1, 2), budget_ratio=Fraction(3, 2), max_repeats=2
):
    """Compute each source's target size from a mapping of source names to current sizes."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    pending = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets = {}
    while pending:
        scale = (budget_ratio * sum(sizes.values()) - sum(targets.values())) / sum(
            pending.values()
        )
        capped = [
            name
            for name in pending
            if scale * pending[name] > max_repeats * sizes[name]
        ]
        for name in capped or list(pending):
            targets[name] = min(scale * pending.pop(name), max_repeats * sizes[name])
    return {name: float(target) for name, target in targets.items()}


def find_top_inner_products(embeddings, query_ids, k, scale=256):
    """Return each query's top ``k`` matches as ``(query_id, rank, vec_id, score)``.

    ``embeddings`` must contain ``(vec_id, embedding)`` rows with unique IDs.
    """
    vectors = {
        vec_id: [math.floor(scale * x) for x in embedding]
        for vec_id, embedding in embeddings
        if embedding is not None
        and all(x is not None and math.isfinite(x) for x in embedding)
    }
    hits = []
    for query_id in vectors.keys() & set(query_ids):
        candidates = vectors.keys() - {query_id}
        scores = {
            i: sum(a * b for a, b in zip(vectors[query_id], vectors[i]))
            for i in candidates
        }
        top_k = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        hits += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_k, 1)]
    return hits
