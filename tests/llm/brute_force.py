"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict

WORD_PATTERN = re.compile(rb"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    words = WORD_PATTERN.findall((text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def jaccard_rows(
    texts: dict, threshold_percent: int = 75, width: int = 5
) -> list[dict]:
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    adjacency = {}
    for doc_id, doc_shingles in shingle_sets.items():
        overlaps = Counter(
            other_id
            for shingle in doc_shingles
            for other_id in inverted_index[shingle]
            if other_id != doc_id
        )
        adjacency[doc_id] = [
            other_id
            for other_id, n in overlaps.items()
            if 100 * n >= threshold_percent * len(doc_shingles | shingle_sets[other_id])
        ]
    components = {}
    for doc_id in sorted(shingle_sets):
        stack = [] if doc_id in components else [doc_id]
        while stack:
            node = stack.pop()
            if node not in components:
                components[node] = doc_id
                stack += adjacency[node]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": components[doc_id],
            "n_links": len(adjacency[doc_id]),
        }
        for doc_id in shingle_sets
    ]


def remove_repeated_spans(texts: dict, min_length: int) -> dict:
    """Return the removed spans and the remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"\x01" * min_length
            seen.add(data[start : start + min_length])
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def allocate_capped_budget(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its cap."""
    targets, active_sources = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source)
    }
    remaining = budget * sum(sizes.values())
    while active_sources:
        budget_per_weight = remaining / sum(
            weights[source] for source in active_sources
        )
        targets |= {
            source: min(budget_per_weight * weights[source], max_epochs * sizes[source])
            for source in active_sources
        }
        capped_sources = {
            source
            for source in active_sources
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        }
        if not capped_sources:
            break
        remaining -= sum(targets[source] for source in capped_sources)
        active_sources -= capped_sources
    return targets
