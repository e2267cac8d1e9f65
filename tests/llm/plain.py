"""Brute-force reference implementations of the operators, using plain Python collections."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Collection
from itertools import accumulate, combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash

from tapeworks.llm.arrays import SpanHasher, as_bytes, split_on_whitespace


def shingle_set(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def near_duplicate_groups(
    texts: dict[int, str], width: int
) -> dict[int, tuple[int, int]]:
    """Return each text's shingle count and its group's minimum id, comparing all pairs."""
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: (len(shingles[doc_id]), min(groups[doc_id])) for doc_id in texts}


def without_repeated_bytes(
    texts: dict[int, str], length: int
) -> dict[int, tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting all byte windows."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    windows = {
        doc_id: [
            text[start : start + length] for start in range(len(text) - length + 1)
        ]
        for doc_id, text in encoded.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    results = {}
    for doc_id, text in encoded.items():
        drop_mask = [False] * len(text)
        for start, window in enumerate(windows[doc_id]):
            if counts[window] > 1:
                drop_mask[start : start + length] = [True] * length
        runs = [
            list(run)
            for is_dropped, run in groupby(range(len(text)), drop_mask.__getitem__)
            if is_dropped
        ]
        remaining = bytes(
            byte for byte, is_dropped in zip(text, drop_mask) if not is_dropped
        )
        results[doc_id] = ([(run[0], run[-1] + 1) for run in runs], remaining)
    return results


def without_repeated_sentences(
    texts: dict[int, str],
    n_sentences: int,
    min_words: int,
    long_span_words: int,
    passage_words: int = 51,
) -> dict[int, str]:
    """Remove previously seen sentence spans from each text, in a single pass in id order."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        words, drop_indices = text.lower().split(), set()
        span_ends = _sentence_spans(
            text, n_sentences, max(min_words, long_span_words * 4 // 5), long_span_words
        )
        run_ends = _sentence_spans(text, n_sentences, min_words, math.inf)
        shorter_spans = [
            span
            for span in span_ends.items()
            if span[1] < run_ends.get(span[0], math.inf)
        ]
        spans = {
            *run_ends.items(),
            *shorter_spans,
            *_run_on_spans(text, span_ends, passage_words),
        }
        for start, stop in sorted(spans):
            span = tuple(words[start:stop])
            if span in seen:
                drop_indices.update(range(start, stop))
            seen.add(span)
        tokens = re.findall(rb"\S+\s*", text)
        remaining = [
            token for index, token in enumerate(tokens) if index not in drop_indices
        ]
        results[doc_id] = b"".join([re.match(rb"\s*", text)[0], *remaining]).decode()
    return results


def _sentence_spans(
    text: bytes, n_sentences: int, min_words: int, long_span_words: int
) -> dict[int, int]:
    """Map each span's starting word index to its exclusive end index."""
    bounds = [0, *accumulate(len(sentence.split()) for sentence in _sentences(text))]
    spans = {}
    for first, start in enumerate(bounds):
        for stop in range(first + 1, len(bounds)):
            if bounds[stop] - start >= (
                min_words if stop - first >= n_sentences else long_span_words
            ):
                spans[start] = bounds[stop]
                break
    return spans


def _run_on_spans(
    text: bytes, span_ends: dict[int, int], passage: int
) -> set[tuple[int, int]]:
    """Select fallback spans by minimum hash. Any ordering works, so reuse the library's hash."""
    width, spans = passage * 4 // 5, set()
    hashes = (
        SpanHasher(split_on_whitespace(as_bytes(pa.array([text]))).hashes)
        .rolling(width)
        .tolist()
    )
    for start in range(len(text.split()) - passage + 1):
        end = start + passage
        if not any(
            span_ends.get(span_start, end) < end for span_start in range(start + 1, end)
        ):
            span_start = min(range(start, end - width + 1), key=hashes.__getitem__)
            spans.add((span_start, span_start + width))
    return spans


def _sentences(text: bytes) -> list[bytes]:
    sentences = [b""]
    for word, space in re.findall(rb"(\S+)(\s*)", text):
        sentences[-1] += word + space
        if b"\n" in space or re.search(rb"[.!?][^0-9A-Za-z]*$", word):
            sentences.append(b"")
    return list(filter(None, sentences))


def simhash(text: str | None, width: int) -> int:
    """Compute the unsigned SimHash fingerprint by majority vote on each bit."""
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in starts
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, n_set in enumerate(bits.sum(axis=0))
        if 2 * n_set > len(hashes)
    )


def hamming_groups(fingerprints: dict[int, int], budget: int) -> dict[int, int]:
    """Map each id to the minimum id in its connected component, comparing all pairs."""
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= budget and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def is_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(map(str.__ne__, shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def near_words_by_wildcard(words: Collection[str]) -> dict[str, set[str]]:
    """Find each word's neighbours at edit distance 1 by masking and deleting each character."""
    neighbours = {word: set() for word in words}
    buckets = defaultdict(set)
    for word in words:
        for i in range(len(word)):
            buckets[word[:i], word[i + 1 :]].add(word)
    for (prefix, suffix), group in buckets.items():
        group |= {prefix + suffix} & neighbours.keys()
        for word in group:
            neighbours[word] |= group - {word}
    return neighbours


def spelling_variants(
    counts: dict[str, int], neighbours: dict[str, Collection[str]]
) -> list[tuple]:
    """Return ``(word, correction, root, count, neighbour count, correction's count)`` per word."""
    most_frequent = {
        word: min([word, *neighbours[word]], key=lambda w: (-counts[w], w))
        for word in counts
    }
    corrections = {
        word: form
        for word, form in most_frequent.items()
        if counts[form] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def hard_negatives(rows: list[tuple], anchor_interval: int) -> list[tuple]:
    """Mine triplets from valid ``(id, vector, label)`` rows, using a full sort per anchor."""
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triplets = []
    for anchor in (vec_id for vec_id in vectors if vec_id % anchor_interval == 0):
        scores = {
            other: sum(map(int.__mul__, vectors[anchor], vectors[other]))
            for other in vectors
        }
        ranked = sorted(
            vectors.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        for positive in [other for other in ranked if labels[other] == labels[anchor]][
            :5
        ]:
            low, high = 50 * scores[positive], 95 * scores[positive]
            negatives = [other for other in ranked if labels[other] != labels[anchor]]
            in_range = [
                other for other in negatives if low <= 100 * scores[other] <= high
            ]
            for rank, negative in enumerate(in_range[:3], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return triplets
