"""Brute-force reference implementations of the operators."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations

from tests.llm.support import Rows


def split_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def make_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def connected_components(edges: Iterable[Sequence[int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def label_near_duplicates(rows: Rows, width: int) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row, in input order."""
    shingle_sets = [make_shingles(text, width) for _, text in rows]

    def is_near_duplicate(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= 80 * (len(left) + len(right) - overlap)

    candidate_pairs = (
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if 4 * len(shingle_sets[a]) <= 5 * len(shingle_sets[b])
        and 4 * len(shingle_sets[b]) <= 5 * len(shingle_sets[a])
    )
    roots = connected_components(
        (a, b)
        for a, b in candidate_pairs
        if is_near_duplicate(shingle_sets[a], shingle_sets[b])
    )
    ids_by_root = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            ids_by_root[roots.get(i, i)].append(doc_id)
    labels = [min(ids_by_root[roots.get(i, i)], default=None) for i in range(len(rows))]
    return [
        (row[0], len(shingles), label, row[0] == label)
        for row, shingles, label in zip(rows, shingle_sets, labels)
    ]
