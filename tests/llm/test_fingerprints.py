from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pytest

from tapeworks.llm.arrays import SpanHasher
from tapeworks.llm.fingerprints import fingerprint_texts, fingerprint_similarity
from tests.llm.support import COLLIDING_COLUMNS, collect_by_id, documents, random_text


def reference_signature(text: str, block_size: int) -> str:
    def hash_chunk(chunk: str) -> int:
        return int(
            SpanHasher(np.array([*map(ord, chunk)], np.uint32)).rolling(len(chunk))[0]
        )

    triggers = [
        end
        for end in range(7, len(text))
        if hash_chunk(text[end - 7 : end]) % block_size == 0
    ]
    boundaries = [
        end
        for prev, end in pairwise([-block_size, *triggers])
        if end - prev >= block_size / 4
    ]
    alphabet = f"{ascii_uppercase}{ascii_lowercase}{digits}+/"
    signature = ""
    for start, end in pairwise([0, *boundaries, len(text)]):
        inner_offsets = (
            range(start + block_size, end, block_size)
            if end - start > 4 * block_size
            else []
        )
        signature += "".join(
            alphabet[hash_chunk(text[start:stop]) >> 58]
            for stop in [*inner_offsets, end]
        )
    return signature


def scores(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "left string, right string")
    return [
        score
        for (score,) in pairs_df.select(
            fingerprint_similarity("left", "right")
        ).collect()
    ]


def test_signatures_match_reference_regardless_of_row_position(spark):
    texts = dict(
        enumerate(
            [
                "x",
                "short",
                "naïve 🙂 " + random_text(1, 30),
                random_text(2, 700),
                random_text(3, 9),
            ]
        )
    )
    texts[5] = "over and over again " * 200
    docs_df = documents(spark, [*texts.items(), *texts.items(), (None, None), (7, "")])
    fingerprints_df = fingerprint_texts(docs_df, {"text": "score"})
    assert sorted(fingerprints_df.columns) == sorted(["doc_id", *COLLIDING_COLUMNS])
    fingerprints = {
        doc_id: row.score for doc_id, row in collect_by_id(fingerprints_df).items()
    }
    assert fingerprints[None] == fingerprints[7] == "2::"
    for doc_id, text in texts.items():
        block_size, *signatures = fingerprints[doc_id].split(":")
        assert int(block_size) == min(
            2**power for power in range(1, 20) if len(text) <= 64 * 2**power
        )
        assert signatures == [
            reference_signature(text, int(block_size) * scale) for scale in (1, 2)
        ]


def test_similarity_decreases_with_edit_size_and_covers_end_of_long_text(spark):
    text = random_text(1, 300_000)
    other = random_text(2, 300_000)
    half = len(text) // 2
    variants = [
        text,
        text + "!",
        text[:half] + other[half:],
        text[half:],
        other,
        "ab " * 500_000,
    ]
    fingerprints_df = fingerprint_texts(
        documents(spark, dict(enumerate(variants))), {"text": "print"}
    )
    fingerprints = [
        row.print for _, row in sorted(collect_by_id(fingerprints_df).items())
    ]
    identical, appended, rewritten, halved, *unrelated = scores(
        spark, [(fingerprints[0], fp) for fp in fingerprints]
    )
    assert identical == 1 and 0.9 < appended < 1 and max(unrelated) < 0.2
    assert [rewritten, halved] == pytest.approx([0.5, 0.5], abs=0.2)
    assert max(map(len, fingerprints)) < 600


def test_repetitive_texts_get_short_distinct_fingerprints_covering_full_text(spark):
    text = "over and over again " * 100_000
    other = "and now another tune" * 100_000
    half = len(text) // 2
    pairs = [
        (text, variant)
        for variant in (text + "!", text[:half], text[:half] + other[half:], other)
    ]
    pairs.append(("best loans " * 100, "cheap here " * 100))
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    fingerprint_pairs = fingerprint_texts(
        pairs_df, {"a": "left", "b": "right"}
    ).collect()
    appended, halved, rewritten, *unrelated = scores(spark, fingerprint_pairs)
    assert 0.95 < appended < 1 and max(unrelated) < 0.2
    assert [halved, rewritten] == pytest.approx([0.5, 0.5], abs=0.06)
    assert max(len(fp) for pair in fingerprint_pairs for fp in pair) < 400


def test_only_compatible_block_sizes_are_compared(spark):
    others = ["4:abcf:zz", "8:xy:q", "2:qqqq:abzz", "16:abcd:xy", None]
    assert scores(spark, [("4:abcd:xy", other) for other in others]) == [
        0.5,
        1,
        0.5,
        0,
        None,
    ]


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_texts(documents(spark, []), {"text": "print"}).collect() == []
