import hashlib
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeworks.llm import bwt, inputs, jobs, repeated_bytes
from tapeworks.llm.arrays import as_bytes
from tapeworks.llm.repeated_bytes import remove_repeated_bytes
from tests.llm import plain
from tests.llm.support import collect_by_id, documents, random_text


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.text("ab\0\n", max_size=30), min_size=1, max_size=6), st.integers(1, 8)
)
def test_suffix_and_lcp_arrays_match_brute_force(strings, max_lcp):
    texts = as_bytes(pa.array(strings, pa.binary()))
    suffixes = [text[start:] for text in strings for start in range(len(text) + 1)]
    symbols = np.array(
        [ord(suffix[0]) + 1 if suffix else 0 for suffix in suffixes], np.uint16
    )
    suffix_array = bwt.build_suffix_array(
        symbols, np.repeat(texts.offsets[1:] - 1, np.diff(texts.offsets))
    )
    assert suffix_array.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )

    prefix_lengths = [
        len(commonprefix([suffixes[a], suffixes[b]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    lcp_array = bwt.build_lcp_array(symbols[suffix_array - 1], max_lcp)
    assert lcp_array.tolist() == [
        0,
        *(min(length, max_lcp) for length in prefix_lengths),
        0,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab", max_size=20), st.integers(1, 2)), min_size=1, max_size=6
    )
)
def test_flagging_duplicates_does_not_change_repeated_starts(text_counts):
    texts = as_bytes(
        pa.array([text for text, n in text_counts for _ in range(n)], pa.binary())
    )
    is_duplicate = np.array([i > 0 for _, n in text_counts for i in range(n)])
    assert (
        bwt.repeated_starts(texts, 4, is_duplicate) == bwt.repeated_starts(texts, 4)
    ).all()


@pytest.mark.parametrize("length, anchor_bytes", [(40, 2**20), (40, 160), (3, 50)])
def test_removal_matches_brute_force_regardless_of_anchor_splitting(
    spark, length, anchor_bytes
):
    passage = random_text(1, 30)
    unique = random_text(2, 200).encode().hex()
    texts = [
        f"{random_text(seed, 9)}{passage[seed:]}{random_text(-seed, 9)}"
        for seed in range(10, 50)
    ]
    texts += [
        passage,
        passage,
        "a" * 41,
        "b" * 40,
        "ab" * 500,
        "é\0\n" * 30,
        "",
        None,
        "x",
    ]
    texts += [
        f"<{unique[:39]}>",
        f"({unique[:39]})",
        f"<{unique[50:90]}>",
        f"({unique[50:90]})",
    ]
    texts += [
        unique[100:120],
        unique[120:140],
        unique[100:140],
        random_text(3, 200_000) + passage,
    ]
    texts = {**dict(enumerate(texts)), None: random_text(4, 20)}
    docs_df = documents(spark, [*texts.items(), (None, texts[None]), (0, texts[0])])
    rows_by_id = collect_by_id(remove_repeated_bytes(docs_df, length, anchor_bytes))
    actual = {
        doc_id: ([*map(tuple, row.removed)], row.kept)
        for doc_id, row in rows_by_id.items()
    }
    assert actual == plain.without_repeated_bytes(texts, length)


def test_job_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = dict(
        inputs.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    rows_by_id = collect_by_id(jobs.repeated_bytes(spark, sample_dir))
    for doc_id, (spans, remaining_bytes) in plain.without_repeated_bytes(
        texts, 200
    ).items():
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        assert tuple(rows_by_id[doc_id]) == (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            digest,
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_exact_duplicates_are_detected_only_through_bwt_index(spark, monkeypatch):
    docs_df = documents(spark, dict.fromkeys(range(3), random_text(1, 200)))
    assert {row.kept for row in remove_repeated_bytes(docs_df).collect()} == {b""}
    monkeypatch.setattr(
        repeated_bytes, "repeated_starts", lambda texts, *_: texts.units > 255
    )
    assert not any(row.removed for row in remove_repeated_bytes(docs_df).collect())
