"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]

Document = tuple[int | None, str | None]


def identity(row: dict) -> Document:
    return row["doc_id"], row["text"]


def sort_unique_documents(rows: list[dict]) -> list[Document]:
    return sorted(
        set(map(identity, rows)), key=lambda doc: (doc[0] is None, doc[0] or 0)
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(tokens: Sequence, length: int) -> list[Sequence]:
    tokens = tokens if isinstance(tokens, bytes) else tuple(tokens)
    return [tokens[start : start + length] for start in range(len(tokens) - length + 1)]


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[dict]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


def remove_spans(tokens: Sequence, spans: list[dict]) -> list:
    removed_indices = {
        index for span in spans for index in range(span["start"], span["end"])
    }
    return [token for index, token in enumerate(tokens) if index not in removed_indices]


def find_previously_seen_spans(
    rows: list[dict], ngram_size: int
) -> dict[Document, list[dict]]:
    seen, spans_by_doc = set(), {}
    for doc in sort_unique_documents(rows):
        spans = []
        for start, ngram in enumerate(sliding_windows(words(doc[1]), ngram_size)):
            if ngram in seen:
                spans.append((start, start + ngram_size))
            seen.add(ngram)
        spans_by_doc[doc] = merge_spans(spans)
    return spans_by_doc


def find_repeated_byte_spans(
    rows: list[dict], ngram_size: int
) -> dict[Document, list[dict]]:
    ngrams_by_doc = {
        doc: sliding_windows((doc[1] or "").encode(), ngram_size)
        for doc in sort_unique_documents(rows)
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    return {
        doc: merge_spans(
            (start, start + ngram_size)
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
        )
        for doc, ngrams in ngrams_by_doc.items()
    }


def shingles(text: str | None) -> set:
    tokens = words((text or "").translate(_LOWER))
    return set(sliding_windows(tokens, min(len(tokens), 5))) if tokens else set()


def find_cluster_representatives(rows: list[dict]) -> dict[Document, Document]:
    docs = sort_unique_documents(rows)
    shingle_sets, labels = [shingles(text) for _, text in docs], list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        overlap = (
            len(shingle_sets[a] & shingle_sets[b]) if labels[a] != labels[b] else 0
        )
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return {doc: docs[label] for doc, label in zip(docs, labels, strict=True)}


def find_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple[int, list, list]:
    def tokenize(value: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").translate(_LOWER)
        )

    tokens = tokenize(text)
    spans = []
    matched_ids = set()
    for item_id, item_text in items:
        window_size = min(len(tokenize(item_text)), ngram_size)
        item_ngrams = set(sliding_windows(tokenize(item_text), window_size)) - {()}
        for start, ngram in enumerate(sliding_windows(tokens, window_size)):
            if ngram in item_ngrams:
                spans.append((start, start + window_size))
                matched_ids.add(item_id)
    return len(tokens), merge_spans(spans), sorted(map(str, matched_ids - {None}))


def find_secrets_by_pattern(text: str | None) -> list[dict]:
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, pattern, min_length in _SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def compute_text_statistics(text: str | None) -> dict:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 3))
    starts = [
        start
        for start, trigram in enumerate(sliding_windows(tokens, 3))
        if counts[trigram] > 1
    ]
    n_repeat_words = len({start + offset for start in starts for offset in range(3)})
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(tokens) < 50 or 2 * n_repeat_words > len(tokens),
    }
