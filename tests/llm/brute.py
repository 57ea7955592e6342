"""Brute-force Python reference implementations of the corpus operators, over ``{doc_id: text}``."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import xxhash


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_word_spans(texts: dict, window_size: int) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        tokens, removed = words(texts[doc_id]), set()
        for start in range(len(tokens) - window_size + 1):
            window = tuple(tokens[start : start + window_size])
            if window in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        deduplicated[doc_id] = [
            word for position, word in enumerate(tokens) if position not in removed
        ]
    return deduplicated


def simhash_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(lower(text))
    shingles = [
        tokens[i : i + shingle_size]
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    groups = {key: {key} for key in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) % 2**64
        ).bit_count() <= radius and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {key: min(group) for key, group in groups.items()}


def deduplicate_lines(
    texts: dict, min_chars: int = 40, min_documents: int = 5
) -> dict[int, list[str]]:
    def normalize(line: str) -> str:
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    docs_by_key = defaultdict(set)
    for doc_id, lines in doc_lines.items():
        for line in lines:
            docs_by_key[normalize(line)].add(doc_id)

    def is_kept(doc_id: int, key: str) -> bool:
        return (
            len(key) < min_chars
            or len(docs_by_key[key]) < min_documents
            or doc_id == max(docs_by_key[key])
        )

    return {
        doc_id: [line for line in lines if is_kept(doc_id, normalize(line))]
        for doc_id, lines in doc_lines.items()
    }


def contamination(
    texts: dict, items: list[tuple], ngram_size: int = 10
) -> dict[int, tuple[int, list, list]]:
    """Return each document's word count, contaminated word positions and matching benchmark item IDs."""

    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    items_by_ngram, results = defaultdict(set), {}
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - ngram_size + 1, bool(tokens))):
            items_by_ngram[tokens[start : start + ngram_size]] |= (
                set() if item_id is None else {str(item_id)}
            )
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if (ngram := tokens[start : start + length]) in items_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_items |= items_by_ngram[ngram]
        results[doc_id] = len(tokens), sorted(matched_positions), sorted(matched_items)
    return results


def filter_valid_vectors(vectors: dict) -> dict[int, list[float]]:
    return {
        key: vector
        for key, vector in vectors.items()
        if vector
        and any(vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }


def nearest_neighbours(vectors: dict, query_id: int, k: int = 10) -> list[int]:
    candidates = [
        key
        for key in vectors
        if key != query_id and len(vectors[key]) == len(vectors[query_id])
    ]
    return sorted(
        candidates, key=lambda key: (math.dist(vectors[query_id], vectors[key]), key)
    )[:k]


def deduplicate_byte_spans(
    texts: dict, window_size: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return each document's maximal duplicate byte ranges and the bytes left after removing them."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    results = {}
    counts = Counter(
        data[i : i + window_size]
        for data in encoded.values()
        for i in range(len(data) - window_size + 1)
    )
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if counts[data[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def phrase_counts(rows: list[tuple], max_words: int) -> Counter:
    """Count the n-grams in ``(lang, text)`` rows, keyed by ``(lang, words)``."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            tokens = tuple(re.findall(r"[^\x20\x09]+", segment))
            for size in range(1, max_words + 1):
                phrases = (
                    tokens[start : start + size]
                    for start in range(len(tokens) - size + 1)
                )
                counts.update(
                    ("und" if lang is None else lang, phrase) for phrase in phrases
                )
    return counts


def top_collocations(
    rows: list[tuple], min_count: int, max_words: int, top_k: int
) -> list[tuple]:
    counts = phrase_counts(rows, max_words)
    totals = Counter()
    fragments = set()
    scored = []
    for (lang, phrase), count in counts.items():
        totals[lang] += count * (len(phrase) == 1)
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    for (lang, phrase), freq in candidates.items():
        subphrases = {
            phrase[i:j] for i, j in combinations(range(len(phrase) + 1), 2)
        } - {phrase}
        fragments |= {
            (lang, subphrase)
            for subphrase in subphrases
            if 100 * freq >= 50 * counts[lang, subphrase]
        }
    for lang, phrase in candidates.keys() - fragments:
        freq = counts[lang, phrase]
        split_counts = [
            (counts[lang, phrase[:k]], counts[lang, phrase[k:]])
            for k in range(1, len(phrase))
        ]
        score, _, left, right = min(
            (10**6 * freq * freq // (x * y), k, x, y)
            for k, (x, y) in enumerate(split_counts)
        )
        scored.append((lang, " ".join(phrase), freq, left, right, totals[lang], score))
    scored.sort(key=lambda row: (row[0], -row[6], -row[2], row[1].encode()))
    ranked = (enumerate(group, 1) for _, group in groupby(scored, lambda row: row[0]))
    return [
        (row[0], rank, *row[1:])
        for group in ranked
        for rank, row in group
        if rank <= top_k
    ]


def single_edit_neighbours(vocabulary) -> dict[str, set[str]]:
    """Map each word to the vocabulary words at edit distance 1."""
    known_words = set(vocabulary)
    alphabet = {"", *"".join(vocabulary)}

    def generate_edits(word: str):
        spans = [(i, j) for i in range(len(word) + 1) for j in (i, i + 1)]
        return (word[:i] + letter + word[j:] for i, j in spans for letter in alphabet)

    return {
        word: known_words.intersection(generate_edits(word)) - {word}
        for word in known_words
    }


def spelling_variants(
    occurrences, min_length: int = 6, min_count: int = 5, min_ratio: int = 5
) -> list[tuple]:
    all_counts = Counter(
        word for word in occurrences if word is not None and len(word) >= min_length
    )
    counts = {word: n for word, n in all_counts.items() if n >= min_count}
    neighbours = single_edit_neighbours(counts)
    parents = {}
    for word, n in counts.items():
        best = min(
            neighbours[word],
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        parents[word] = (
            best if best is not None and counts[best] >= min_ratio * n else None
        )

    def find_root(word: str) -> str:
        return word if parents[word] is None else find_root(parents[word])

    return [
        (w, parents[w], find_root(w), n, len(neighbours[w]), counts.get(parents[w]))
        for w, n in counts.items()
    ]
