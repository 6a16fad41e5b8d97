"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections.abc import Sequence
from itertools import combinations, groupby

from tests.llm.corpus import Document, get_sorted_distinct_documents


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


def sliding_windows(tokens: Sequence, length: int) -> list[Sequence]:
    return [tokens[start : start + length] for start in range(len(tokens) - length + 1)]


def _extract_spans(
    tokens: Sequence, starts: list[int], length: int
) -> tuple[tuple, list]:
    is_removed = [False] * len(tokens)
    for start in starts:
        is_removed[start : start + length] = [True] * length
    runs = [
        list(run)
        for removed, run in groupby(range(len(tokens)), is_removed.__getitem__)
        if removed
    ]
    remaining = [token for token, removed in zip(tokens, is_removed) if not removed]
    return tuple((run[0], run[-1] + 1) for run in runs), remaining


def without_repeated_bytes(rows: list[Document], length: int = 100) -> dict:
    seen, results = set(), {}
    for doc_id, text in get_sorted_distinct_documents(rows):
        text_bytes, starts = text.encode(), []
        for start, window in enumerate(sliding_windows(text_bytes, length)):
            if window in seen:
                starts.append(start)
            seen.add(window)
        spans, remaining = _extract_spans(text_bytes, starts, length)
        results[doc_id, text] = len(text_bytes), spans, bytes(remaining)
    return results


def without_repeated_words(rows: list[Document], length: int = 50) -> dict:
    seen, results = set(), {}
    for doc_id, text in get_sorted_distinct_documents(rows):
        words = tuple(spaced_words(text))
        ngrams = sliding_windows(words, length)
        spans, remaining = _extract_spans(
            words,
            [start for start, ngram in enumerate(ngrams) if ngram in seen],
            length,
        )
        seen.update(ngrams)
        results[doc_id, text] = len(words), spans, " ".join(remaining)
    return results


def near_duplicate_classes(rows: list[Document]) -> dict:
    documents = get_sorted_distinct_documents(rows)
    tokenized_docs = [tuple(spaced_words(lower(text))) for _, text in documents]
    shingle_sets = [
        set(sliding_windows(words, min(len(words), 5))) - {()}
        for words in tokenized_docs
    ]
    roots = list(range(len(documents)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and b
            and roots[i] != roots[j]
            and 100 * (overlap := len(a & b)) >= 75 * (len(a) + len(b) - overlap)
        ):
            new_root, old_root = sorted((roots[i], roots[j]))
            roots = [new_root if root == old_root else root for root in roots]
    return {
        document: (len(shingle_sets[i]), documents[roots[i]][0], roots[i] == i)
        for i, document in enumerate(documents)
    }


def find_phrase_matches(
    text: str | None, items: list[Document], length: int = 10, slop: int = 0
) -> set[tuple]:
    """Return the item ID, first and last word positions, and number of skipped words for every match."""
    words, positions, matches = terms(text), {}, set()
    for position, word in enumerate(words):
        positions.setdefault(word, []).append(position)
    for item_id, item_text in items:
        for phrase in sliding_windows(
            terms(item_text), min(len(terms(item_text)), length) or 1
        ):
            for start in positions.get(phrase[0], ()):
                remaining = iter(
                    enumerate(words[start : start + len(phrase) + slop], start)
                )
                hits = [
                    next(
                        (position for position, word in remaining if word == term), None
                    )
                    for term in phrase
                ]
                if None not in hits:
                    item_key = "" if item_id is None else str(item_id)
                    matches.add(
                        (item_key, start, hits[-1], hits[-1] - start + 1 - len(phrase))
                    )
    return matches


def find_identifier_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        return (sum(digits[::-2]) + sum(doubled)) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_licence_phrases(text: str | None) -> tuple[tuple[int, str], ...]:
    phrases = {
        "cc-by": "cc by",
        "gpl": "general public license",
        "reserved": "all rights reserved",
    }
    words = terms(text)
    return tuple(
        (start, label)
        for start in range(len(words))
        for label, phrase in phrases.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    )
