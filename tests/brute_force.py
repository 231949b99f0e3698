"""Pure Python reference implementations of the notice computations, for small test inputs."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable

from tendertill.functions.text import PORTAL_PHRASES, REFERENCE_PREFIXES, build_masks


def mask_text(title: str | None, body: str | None, prefixes=REFERENCE_PREFIXES) -> str:
    text = unicodedata.normalize("NFKC", f"{title or ''} {body or ''}").lower()
    for pattern, placeholder in build_masks(prefixes):
        text = re.sub(pattern, f" {placeholder} ", text)
    return text


def tokenize(
    title: str | None, body: str | None, prefixes=REFERENCE_PREFIXES
) -> list[str]:
    text = mask_text(title, body, prefixes)
    for phrase in PORTAL_PHRASES:
        text = text.replace(phrase, " ")
    return re.findall("[a-z0-9]+", text)


def shingles(title: str | None, body: str | None, length: int = 5) -> frozenset[str]:
    tokens = tokenize(title, body)
    return frozenset(map(" ".join, zip(*(tokens[offset:] for offset in range(length)))))


def jaccard(left: frozenset, right: frozenset) -> float:
    overlap = len(left & right)
    return overlap / (len(left) + len(right) - overlap) if overlap else 0.0


def find_similar_pairs(
    sets: dict[str, frozenset], threshold: float = 0.5
) -> dict[tuple, float]:
    scores = ((a, b, jaccard(sets[a], sets[b])) for a in sets for b in sets if a < b)
    return {(a, b): score for a, b, score in scores if score >= threshold}


def components(edges: Iterable[tuple[str, str]]) -> dict[str, str]:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    adjacency, component_ids = defaultdict(set), {}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids
