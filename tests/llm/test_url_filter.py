import random
from urllib.parse import urlsplit

import pytest

from tapeworks.llm import inputs, jobs
from tapeworks.llm.url_filter import (
    UrlModel,
    classify_urls,
    label_by_words,
    lexical_features,
)
from tests.llm.support import collect_by_id, with_colliding_columns
from tests.support.tables import read_rows


def pages(spark, rows):
    return with_colliding_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


def make_rules(spark, rows=jobs.URL_RULES):
    return spark.createDataFrame(rows, "host string, path string, blocked boolean")


def random_url(rng: random.Random, is_spam: bool) -> str:
    alphabet = "abcdefghij0123-" if is_spam else "aeinrst"
    domain = "".join(rng.choices(alphabet, k=rng.randint(5, 14)))
    tld = rng.choice(["test", "invalid", "invalid" if is_spam else "example"])
    query = "&".join(
        f"p={rng.random():.2}" for _ in range(rng.randint(0, 1 + 3 * is_spam))
    )
    return f"https://{domain}.{tld}/{'a/' * rng.randrange(4)}?{query}"


def test_longest_matching_rule_takes_precedence(strained):
    cases = {
        "https://WWW.Example.com/en/A?x=/y#z": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "http://a.b.example.com/en/": ("a.b.example.com", "/en/", "example.com/en/"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com?to=/en/": ("example.com", "", None),
        "http://example.com:80/": ("example.com:80", "/", None),
        "x://É.net/fr/http://b.com/\n": ("É.net", "/fr/http://b.com/\n", "net/fr/"),
        "http://tie.test/"
        + "a" * 200_000: ("tie.test", "/" + "a" * 200_000, "tie.test/"),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    tied_rules = [("tie.test", "/", False), ("TIE.test", "/", True), (None, "/", True)]
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, None)]
    classified_df = classify_urls(
        pages(strained, rows), make_rules(strained, [*jobs.URL_RULES, *tied_rules])
    )
    rows_by_id = collect_by_id(classified_df)
    assert [tuple(rows_by_id[page_id])[1:4] for page_id in range(len(cases))] == list(
        cases.values()
    )
    verdicts = [rows_by_id[page_id].verdict for page_id in (0, 1, 2, 6, 7)]
    assert verdicts == ["allow", "block", "allow", "block", "block"]
    for row in rows_by_id.values():
        assert row.rule or row.verdict == (
            "block" if row.block_score >= 0.5 else "allow"
        )
    assert classified_df.count() == len(rows)


def test_lexical_features_match_expected_values(spark):
    features = lexical_features()
    urls_df = spark.createDataFrame(
        [["x://aa-b.c.d/p/q1?k=2&m#n&o"], [None]], "url string"
    )
    url_features, null_features = (
        dict(zip(features, row)) for row in urls_df.select(*features.values()).collect()
    )
    del url_features["entropy"]
    assert list(url_features.values()) == pytest.approx(
        [27, 8, 4, 3, 1, 2, 2 / 27, 2.5, 2, 5]
    )
    assert set(null_features.values()) == {0}


def test_model_is_accurate_on_held_out_urls(spark):
    rng = random.Random(1)
    rows = [(random_url(rng, i % 3 == 0), i % 3 == 0) for i in range(2000)]
    train_df = spark.createDataFrame(rows[500:], ["url", "blocked"])
    test_df = spark.createDataFrame(rows[:500], ["url", "blocked"])
    assert (
        UrlModel(train_df)
        .score(test_df)
        .filter("(block_score >= 0.5) = blocked")
        .count()
        >= 450
    )


def test_model_meets_precision_and_recall_thresholds_on_held_out_hosts(
    spark, sample_dir
):
    labelled_df = label_by_words(inputs.read_corpus_table(spark, sample_dir, "pages"))
    is_held_out = "crc32(substring_index(parse_url(url, 'HOST'), '.', -3)) % 2 = 0"
    scored_df = UrlModel(labelled_df.filter(f"NOT {is_held_out}")).score(
        labelled_df.filter(is_held_out)
    )
    rows = scored_df.selectExpr("blocked", "block_score >= 0.5").collect()
    true_pos, (actual_pos, predicted_pos) = sum(map(all, rows)), map(sum, zip(*rows))
    assert true_pos >= 0.8 * actual_pos > 0 and true_pos >= 0.8 * predicted_pos, (
        true_pos,
        actual_pos,
        predicted_pos,
    )


def test_job_matches_reference_matcher_and_classifies_unmatched_urls(spark, sample_dir):
    rows_by_id = collect_by_id(jobs.url_verdicts(spark, sample_dir))
    for page in read_rows(sample_dir, "pages"):
        url, row = urlsplit(page["url"]), rows_by_id[page["page_id"]]
        matching_rules = [
            (len(host + path), host + path, "block" if blocked else "allow")
            for host, path, blocked in jobs.URL_RULES
            if f".{url.netloc.lower()}".endswith(f".{host}")
            and url.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, None, row.verdict)
        )[1:]
    model_verdicts = [row.verdict for row in rows_by_id.values() if not row.rule]
    assert 0 < model_verdicts.count("block") < 0.1 * len(model_verdicts)


def test_handles_empty_pages_or_rules(spark):
    assert classify_urls(pages(spark, []), make_rules(spark)).collect() == []
    unmatched_df = classify_urls(
        pages(spark, [(1, "http://a.test/")]), make_rules(spark, [])
    )
    assert tuple(unmatched_df.first()) == (1, "a.test", "/", None, "allow", 0.0)
