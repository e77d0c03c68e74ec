"""Brute-force reference implementations of the corpus operators."""

import re

import numpy as np
import xxhash


def component_ids(adjacency: np.ndarray, ids: list) -> list:
    """Return the smallest non-null ID in each node's connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(ids))
    while (
        (
            min_labels := np.where(adjacency, labels, labels[:, None]).min(
                axis=1, initial=len(ids)
            )
        )
        < labels
    ).any():
        labels = np.minimum(labels, min_labels)
    min_id_by_label = {}
    for label, node_id in zip(labels, ids):
        if node_id is not None:
            min_id_by_label[label] = min(node_id, min_id_by_label.get(label, node_id))
    return [min_id_by_label.get(label) for label in labels]


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_rule_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(divmod(d * (1 + i % 2), 10))
                for i, d in enumerate(reversed(extract_digits(value)))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
