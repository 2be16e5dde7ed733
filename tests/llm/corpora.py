"""Synthetic corpus generators and brute-force reference implementations for tests."""

import random
import re
from collections.abc import Iterable
from fractions import Fraction

import xxhash

DOC_SCHEMA = "doc_id BIGINT, text STRING"


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def generate_text(rng: random.Random, vocabulary: list[str], n_words: int) -> str:
    """Generate text with Zipf-like word frequencies to mimic natural language."""
    return " ".join(
        rng.choices(
            vocabulary, [1 / (rank + 2) for rank in range(len(vocabulary))], k=n_words
        )
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def deduplicate_lines_brute_force(
    texts: dict[int, str | None], threshold: Fraction = Fraction(4, 5)
) -> dict[int, str | None]:
    """Drop each line whose token Jaccard similarity to any earlier line is at least `threshold`."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        retained_lines = []
        for line in (text or "").split("\n"):
            tokens = frozenset(re.findall(r"[^\x20\x09-\x0D]+", line.lower()))
            sizes = ((len(tokens & other), len(tokens) + len(other)) for other in seen)
            if not any(
                overlap
                and overlap * threshold.denominator
                >= (total - overlap) * threshold.numerator
                for overlap, total in sizes
            ):
                retained_lines.append(line)
            seen.add(tokens)
        result[doc_id] = None if text is None else "\n".join(retained_lines)
    return result
