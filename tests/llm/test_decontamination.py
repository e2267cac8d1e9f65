import random

import pytest

from tapeworks.llm import inputs, jobs
from tapeworks.llm.decontamination import drop_contaminated, detect_contamination
from tests.llm.support import (
    assert_extra_columns_unchanged,
    collect_by_id,
    documents,
    random_text,
    with_colliding_columns,
)

# A synthetic exam question, with placeholders for two names, two numbers and a unit.
QUESTION = "{0} walks {2} {4} to see {1} and then {0} walks {3} {4} back home. How far did {0} go?"
ORIGINAL = QUESTION.format("Ann", "Bob", 3, 4, "km")
SHORT = "which planet lies closest to the sun"


def benchmark(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def found(strained):
    texts = {
        1: f"🙂 {random_text(1, 20)}. {ORIGINAL} {random_text(2, 20)}",
        2: QUESTION.format("Mary Lou", "Zoë", "twenty-five", "1,200.5", "miles"),
        3: ORIGINAL.upper().replace(" ", " \n "),
        4: "Al walks 1 km to see Bo and then Cy walks 2 feet back home. How far did Di go?",
        5: "then Ann walks 4 km back home. How far is it?",
        6: f"{random_text(3, 300_000)} {SHORT}",
        7: f"{SHORT}? {ORIGINAL}",
        8: "yes or no",
        9: "",
        None: None,
    }
    items = [
        (1, ORIGINAL),
        (1, ORIGINAL),
        (3, SHORT),
        (2, SHORT),
        (4, "yes or no"),
        (None, None),
    ]
    docs_df = documents(strained, [*texts.items(), (1, texts[1])])
    return texts, collect_by_id(
        detect_contamination(docs_df, benchmark(strained, items))
    )


def test_locates_verbatim_item_ignoring_case_and_whitespace(found):
    texts, rows = found
    assert texts[1][rows[1].start : rows[1].end] == ORIGINAL.rstrip("?")
    for row in (rows[1], rows[3]):
        assert (row.n_items, row.item_id, row.coverage, row.reparameterised) == (
            1,
            1,
            1,
            False,
        )


def test_detects_item_with_changed_names_numbers_and_units(found):
    row = found[1][2]
    assert (row.contaminated, row.item_id, row.coverage, row.reparameterised) == (
        True,
        1,
        1,
        True,
    )


def test_ignores_inconsistent_substitutions_and_fragments(found):
    for doc_id in (4, 5, 9, None):
        assert tuple(found[1][doc_id]) == (doc_id, False, 0, *[None] * 6)


def test_very_short_item_matches_verbatim_and_sets_is_short(found):
    assert [(found[1][key].item_id, found[1][key].is_short) for key in (8, 1)] == [
        (4, 1),
        (1, 0),
    ]


def test_short_items_match_at_end_of_long_text_and_ties_break_by_id(found):
    rows = found[1]
    assert [(rows[key].n_items, rows[key].item_id) for key in (6, 7)] == [
        (2, 2),
        (3, 1),
    ]


def test_mostly_numeric_items_match_on_words_and_operators(spark):
    # Synthetic exam questions written for this test.
    items = {
        1: "What is 12 + 35 * 7 - 4 / 2?",
        2: "Find the mean of 12, 15, 18, 21, 24, 27, 30, 33, 36 and 39.",
        3: "Sort 8 3 9 1 7 4 6.",
        0: "Ann ran 3 km in 20 minutes and Bob ran 5 km in 30 minutes. Who is faster?",
    }
    texts = {
        key: f"{random_text(key, 20)} 5 {item} {random_text(9, 20)}"
        for key, item in items.items()
    }
    texts |= {
        4: "WHAT IS 12+35*7-4/2",
        5: "What is 11 + 34 * 6 - 3 / 1?",
        6: "Find the mean of 1, 2, 3, 4, 5, 6, 7, 8, 9 and 10.",
        7: "Sort 8 3 9 1 7 4 2.",
        8: "What is 11 - 34 / 6 + 3 * 1?",
        9: f"{list(range(500))} and 39.",
        10: "Zoë ran 7 miles in two hours and Al ran 9 miles in four hours. Who is faster?",
    }
    rows = collect_by_id(
        detect_contamination(
            documents(spark, texts), benchmark(spark, [*items.items()])
        )
    )
    assert [rows[key].item_id for key in texts] == [
        1,
        2,
        3,
        0,
        1,
        1,
        2,
        None,
        None,
        None,
        0,
    ]
    for key, item in items.items():
        assert (rows[key].n_items, rows[key].coverage, rows[key].reparameterised) == (
            1,
            1,
            False,
        )
        assert texts[key][rows[key].start : rows[key].end] == item[:-1]


def test_detects_item_with_changed_names_and_same_number_list(spark):
    # A synthetic exam question written for this test.
    question = "{} wrote down 12, 15, 18, 21, 24, 27, 30, 33 and asked {} for the mean"
    docs_df = documents(spark, {1: question.format("Cy", "Di"), 2: SHORT})
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, [(1, question.format("Ann", "Bob"))])
    )
    assert [row.doc_id for row in clean_df.collect()] == [2]


def reference_contains(item, text):
    """Match the item's tokens against the text at every offset, as a template and verbatim."""
    for normalize in (lambda token: "#" if token.isdigit() else token, str):
        item_tokens, text_tokens, covered = (
            [*map(normalize, item)],
            [*map(normalize, text)],
            set(),
        )
        for offset in range(-len(item), len(text)):
            starts = range(max(-offset, 0), len(item) - 7)
            match_starts = [
                i
                for i in starts
                if item_tokens[i : i + 8] == text_tokens[i + offset :][:8]
            ]
            positions = {i + step for i in match_starts for step in range(8)}
            bindings = {
                (item[i], text[i + offset]) for i in positions if item_tokens[i] == "#"
            }
            if all(len(set(side)) / len(bindings) >= 0.8 for side in zip(*bindings)):
                covered |= positions
        literals = {i for i, token in enumerate(item_tokens) if token != "#"}
        if len(covered) >= min(len(item), 13) and len(covered & literals) >= min(
            len(literals), 7
        ):
            return True
    return False


def test_detection_matches_reference_template_matcher(spark):
    rng = random.Random(1)

    def random_token(is_number):
        return str(rng.randrange(60)) if is_number else rng.choice("uvwxyz") * 2

    number_masks = [
        rng.sample([0] * n_words + [1] * (20 - n_words), 20)
        for n_words in (3, 5, 8, 12, 18)
    ]
    items = [[*map(random_token, mask)] for mask in number_masks]
    texts = [
        [random_token(True) if x.isdigit() else x for x in item] for item in items * 40
    ]
    for text in texts:
        text[rng.randrange(20)] = random_token(rng.random() < 0.5)
    expected = {
        doc_id
        for doc_id, text in enumerate(texts)
        if any(reference_contains(x, text) for x in items)
    }
    doc_rows, item_rows = (
        [*enumerate(map(", ".join, token_lists))] for token_lists in (texts, items)
    )
    contaminated_df = detect_contamination(
        documents(spark, doc_rows), benchmark(spark, item_rows)
    ).filter("contaminated")
    assert (
        collect_by_id(contaminated_df).keys() == expected and 50 < len(expected) < 190
    )


def test_drops_contaminated_rows_and_preserves_columns(spark):
    docs_df = documents(
        spark, [(1, ORIGINAL), (None, ORIGINAL), (2, SHORT), (2, SHORT), (3, None)]
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(None, ORIGINAL)]))
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 2, 3]
    assert_extra_columns_unchanged(clean_df)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        detect_contamination(
            documents(spark, []), benchmark(spark, [(1, ORIGINAL)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(documents(spark, {1: ORIGINAL}), benchmark(spark, [])).count()
        == 1
    )


def test_benchmark_leaks_job_matches_substring_search(spark, sample_dir):
    items = [
        row.text
        for row in inputs.read_corpus_table(spark, sample_dir, "benchmark").collect()
    ]
    doc_rows = inputs.read_documents(spark, sample_dir).collect()
    expected = {
        row.doc_id for row in doc_rows if any(item in row.text for item in items)
    }
    assert (
        collect_by_id(
            jobs.benchmark_leaks(spark, sample_dir).filter("contaminated")
        ).keys()
        == expected
    )
