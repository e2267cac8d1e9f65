import random

from tapeworks.llm import inputs, jobs
from tapeworks.llm.repeated_sentences import remove_repeated_sentences
from tests.llm import plain
from tests.llm.support import collect_by_id, documents, random_text


def collect_remaining_texts(df) -> dict:
    return {doc_id: row.text for doc_id, row in collect_by_id(df).items()}


def test_removes_only_later_occurrences_of_complete_span(spark):
    span = 'One cat sat. "Two dogs ran!" Three birds flew?'
    rows = [
        (2, f"Before. {span.upper()}\nAfter it."),
        (1, span),
        (1, span),
        (3, 'One cat sat. "Two dogs ran!" Nobody flew.'),
        (4, "Yes. No. Why? Yes. No. Why?"),
        (5, None),
        (None, f"{span} End."),
    ]
    rows_by_id = collect_by_id(
        remove_repeated_sentences(documents(spark, rows), min_words=6)
    )
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == {
        **dict(rows),
        2: "Before. After it.",
        5: "",
        None: "End.",
    }
    assert (rows_by_id[2].n_removed, [*map(tuple, rows_by_id[2].removed)]) == (
        47,
        [(8, 55)],
    )


def test_removes_any_repeated_three_sentence_span_and_reports_passages_separately(
    spark,
):
    notice = "We use cookies on this site. They help us improve. Click accept to go on."
    long_sentence = random_text(1, 30).replace(".", "")
    shared_spans = [
        notice,
        "Yes. No. Why?",
        f"{long_sentence}. So. There.",
        f"{long_sentence[::-1]}.",
    ]
    texts = {n: f"Own {n}. {text}" for n, text in enumerate(shared_spans * 2)}
    rows_by_id = collect_by_id(remove_repeated_sentences(documents(spark, texts)))
    assert [rows_by_id[n].n_removed for n in texts] == [
        0,
        0,
        0,
        0,
        *(len(span.encode()) for span in shared_spans),
    ]
    assert [rows_by_id[n].n_passage_bytes for n in texts] == [0] * 7 + [
        rows_by_id[7].n_removed
    ]


def test_detects_long_passage_regardless_of_sentence_boundaries(spark):
    rng = random.Random(2)
    originals = {}
    duplicates = {}
    for passage_id in range(200):
        sentence_ends = set(rng.sample(range(51), passage_id % 5))
        passage = " ".join(
            f"p{passage_id}w{i}{'.' * (i in sentence_ends)}" for i in range(51)
        )
        for doc_id, texts in ((passage_id, originals), (1000 + passage_id, duplicates)):
            unique_words = [f"d{doc_id}w{i}" for i in range(70)]
            texts[doc_id] = " ".join(
                [
                    *unique_words[: passage_id % 71],
                    passage,
                    *unique_words[passage_id % 71 :],
                ]
            )
    actual = collect_remaining_texts(
        remove_repeated_sentences(documents(spark, originals | duplicates))
    )
    assert {doc_id: actual[doc_id] for doc_id in originals} == originals
    for doc_id, text in duplicates.items():
        removed_words = set(text.split()) - set(actual[doc_id].split())
        assert len(removed_words) >= 20 and all(
            word.startswith("p") for word in removed_words
        )


def test_removes_duplicate_periodic_text_through_end_of_run(spark):
    periods, texts = (1, 2, 7, 12, 13), {}
    for period in periods:
        run = " ".join(f"p{period}w{i % period}" for i in range(1000))
        texts |= {period: run, 100 + period: run, 200 + period: f"before {run} after"}
    actual = collect_remaining_texts(remove_repeated_sentences(documents(spark, texts)))
    for period in periods:
        original, duplicate, embedded = (
            actual[base + period].split() for base in (0, 100, 200)
        )
        assert len(duplicate) < 51 and len(embedded) < 51
        assert len(set(original)) == period and (embedded[0], embedded[-1]) == (
            "before",
            "after",
        )
    assert actual == plain.without_repeated_sentences(texts, 3, 1, 25)


def test_removal_matches_sequential_scan_in_id_order(strained):
    rng = random.Random(1)
    sentences = [
        random_text(seed, seed % 9 + 1) + rng.choice([". ", "\n", "!) "])
        for seed in range(12)
    ]
    texts = ["".join(rng.choices(sentences, k=rng.randrange(12))) for _ in range(80)]
    texts = dict(
        enumerate(
            [
                *texts,
                " \n",
                " a. " * 99,
                random_text(1, 300_000),
                random_text(1, 300_000),
            ]
        )
    )
    result_df = remove_repeated_sentences(documents(strained, texts), 3, 5, 12)
    assert collect_remaining_texts(result_df) == plain.without_repeated_sentences(
        texts, 3, 5, 12
    )


def test_run_on_texts_match_sequential_scan_in_id_order(spark):
    rng = random.Random(3)
    fragments = [
        "la " * 9,
        *(random_text(seed, 9).replace(".", "") + " " for seed in range(5)),
        "so. ",
    ]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=doc_id % 9)) for doc_id in range(60)
    }
    result_df = remove_repeated_sentences(documents(spark, texts), 2, 4, 8, 15)
    assert collect_remaining_texts(result_df) == plain.without_repeated_sentences(
        texts, 2, 4, 8, 15
    )


def test_job_matches_sequential_scan_on_sample_corpus(spark, sample_dir):
    texts = dict(
        inputs.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    expected = plain.without_repeated_sentences(texts, 3, 1, 25)
    assert (
        collect_remaining_texts(jobs.repeated_sentences(spark, sample_dir)) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_sentences(documents(spark, [])).collect() == []
