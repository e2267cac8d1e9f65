import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from tapeworks.llm import bpe, inputs, jobs
from tapeworks.llm.vocabulary import Vocabulary
from tests.llm.support import collect_by_id, documents, random_text

EDGE_CASE_STRINGS = [
    *"aaeEéİıßẞΣσςǅﬁ½²٣9'’.!<|>中한🙂",
    *" \t\n\r\x00\x0b\x1c\x1f\x7f\x85\xa0\xad",
    *"\u0301\u0338\u180e\u2000\u200b\u200d\u2028\u3000\ufeff",
    *["'s", "'LL", "the", "</w>", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return inputs.read_vocabulary()


def test_encode_and_decode_match_tokenizers_library(spark, library, vocabulary):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(25)))
        for _ in range(3000)
    ]
    texts += [
        None,
        "a" * 100_001,
        "=" * 77,
        random_text(1, 200_000),
        random_text(2, 2000).replace(" ", ""),
    ]
    texts = {**dict(enumerate(texts)), None: "No id"}
    encoded_df = bpe.encode(
        documents(spark, [*texts.items(), (1, texts[1])]), vocabulary
    )
    encoded_rows = collect_by_id(encoded_df)
    decoded_rows = collect_by_id(bpe.decode(encoded_df, vocabulary))
    for doc_id, text in texts.items():
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert encoded_rows[doc_id].ids == expected, ascii(text)
        assert decoded_rows[doc_id].decoded == library.decode(
            expected, skip_special_tokens=False
        )


def test_encode_matches_tokenizers_library_across_unicode_versions(
    spark, library, vocabulary
):
    chars = [
        chr(code_point)
        for code_point in [*range(0, 0xD800, 7), *range(0xE000, 0x34000, 7)]
    ]
    chunks = [f"A{char}\u0323b {char}!" for char in chars]
    texts = {i: " ".join(chunks[i::100]) for i in range(100)}
    actual = collect_by_id(bpe.encode(documents(spark, texts), vocabulary))
    for doc_id, text in texts.items():
        assert actual[doc_id].ids == library.encode(text, add_special_tokens=False).ids


def test_token_digests_match_tokenizers_library_on_sample_data(
    spark, sample_dir, library
):
    actual = collect_by_id(jobs.token_digests(spark, sample_dir))
    for row in inputs.read_documents(spark, sample_dir).collect():
        ids = library.encode(row.text, add_special_tokens=False).ids
        texts = [
            " ".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        ]
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert list(actual[row.doc_id]) == [row.doc_id, len(ids), *digests]


def test_readable_decode_returns_normalized_words(spark, vocabulary):
    encoded_df = bpe.encode(
        documents(spark, {1: "Él  said:\n中文 isn't<|endoftext|>🙂"}), vocabulary
    )
    decoded = bpe.decode(encoded_df, vocabulary, readable=True).first().decoded
    assert decoded == "él said : 中文 isn 't <|endoftext|> 🙂"


def test_decode_skips_invalid_token_ids(spark, vocabulary):
    rows = [(1, [0, None, -4, 10**6, 1], "old"), (2, None, "old")]
    encoded_df = spark.createDataFrame(
        rows, "doc_id long, ids array<int>, decoded string"
    )
    assert dict(bpe.decode(encoded_df, vocabulary).collect()) == {1: '! "', 2: ""}


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError):
        Vocabulary.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
