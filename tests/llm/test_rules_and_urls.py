"""Tests for quality rules and URL templates, the two operators that run without Python UDFs."""

import random
import re

import pytest

from rxtract.llm import jobs, sql
from rxtract.llm.page_labels import label_pages
from rxtract.llm.quality_rules import (
    apply_rules,
    learn_rules,
    compute_document_statistics,
)
from rxtract.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_template_tree,
    classify_urls,
)
from rxtract.relational import joins
from rxtract.sources.local import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    make_labels_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, get_executed_plan, read_input_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://NET/",
    "http://example.net",
    "http://example.net?x=/en/",
    "http://Sub.EXAMPLE.net/en/a#b",
    "http://myexample.net/en/",
    "http://example.net/EN/",
    "http://example.net:80/en/",
    "http://É.org/fr/\n?u=http://example.com/de/",
    "a?b://example.com/de/*/" + "x/" * 5_000,
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string, bad boolean")
    )


def test_document_statistics_match_hand_computed_values(spark):
    rows = [
        (1, "a b c #é\n \n \na b c #é\nx a b"),
        (None, "z z z z"),
        (2, None),
        (2, None),
    ]
    actual = (
        compute_document_statistics(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row[:6] for row in actual] == [
        (None, 4, 4, 0, 0, 4),
        (1, 11, 13, 2, 1, 8),
        *[(2, 0, 0, 0, 0, 0)] * 2,
    ]


def test_base_statistics_match_reference_sql_at_boundaries(spark, tmp_path):
    def make_numeric_text(count):
        return " ".join(map(str, range(count)))

    boundary_texts = [
        make_numeric_text(49),
        make_numeric_text(50),
        make_numeric_text(50) + " x" * 50,
        make_numeric_text(50) + " x" * 51,
    ]
    texts = [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        "a\r\na\r\na",
        generate_text(random.Random(1), 30_000),
    ]
    data_dir = write_corpus(
        tmp_path, documents=[(i, t, None, None, None) for i, t in enumerate(texts)]
    )
    result_df = jobs.quality_rule_verdicts(spark, data_dir)
    expected = run_corpus_sql(sql.BASE_STATISTICS_SQL, data_dir)
    assert_same_rows(result_df.select(expected.column_names), expected)
    assert [row.kept for row in result_df.orderBy("doc_id").take(4)] == [
        False,
        True,
        True,
        False,
    ]


def test_learns_conjunctive_and_single_condition_rules_from_noisy_labels(spark):
    rng, rows, labels = random.Random(2), [], []
    for doc_id in range(480):
        is_uppercase = doc_id & 1
        repeat_factor = doc_id & 2
        has_symbols = doc_id % 10 == 0
        text = generate_text(rng, 90).replace(" ", " # " if has_symbols else " ")
        text += "\nend" * (1 + 3 * repeat_factor)
        rows.append((doc_id, text.upper() if is_uppercase else text))
        labels.append(
            (doc_id, int(not (has_symbols or is_uppercase and repeat_factor)))
        )
    noisy_labels = [
        (doc_id, label ^ (doc_id % 53 == 0)) for doc_id, label in labels[:360]
    ]
    statistics_df = compute_document_statistics(documents(spark, rows))
    rules = learn_rules(
        statistics_df, make_labels_df(spark, [*noisy_labels, (None, 0), (400, None)])
    )

    assert sorted(map(len, rules.rules)) == [1, 2]
    classified_df = apply_rules(with_conflicting_columns(statistics_df), rules)
    assert sorted(classified_df.select("doc_id", "kept").collect()) == labels
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(classified_df))


def test_learned_rules_agree_with_labels(spark, sample_data):
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(sample_data, "labels")
    }
    result_df = jobs.quality_rule_verdicts(spark, sample_data)
    expected = run_corpus_sql(sql.BASE_STATISTICS_SQL, sample_data)
    assert_same_rows(result_df.select(expected.column_names), expected)
    predictions = [
        row
        for row in result_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in predictions) >= 0.98 * len(
        predictions
    )


def test_url_hosts_paths_and_rules_match_reference_sql(spark, sample_data, tmp_path):
    pages = [tuple(row.values()) for row in read_input_rows(sample_data, "pages")]
    edge_case_pages = [
        (-index, url, None) for index, url in enumerate(EDGE_CASE_URLS, 1)
    ]
    data_dir = write_corpus(tmp_path, pages=pages + edge_case_pages)
    result_df = jobs.url_verdicts(spark, data_dir)
    rule_verdicts_df = result_df.selectExpr(
        *result_df.columns[:4], "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_same_rows(
        rule_verdicts_df, run_corpus_sql(sql.MATCHING_URL_RULES_SQL, data_dir)
    )
    assert {row.verdict for row in result_df.filter("rule IS NULL").collect()} <= {
        ALLOW,
        BLOCK,
    }
    assert not re.search("Python|Arrow", get_executed_plan(result_df))


@pytest.mark.parametrize("broadcast", [True, False])
def test_blocks_bad_templates_and_merges_similar_branches(
    spark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "ROWS_PER_PIECE", 1)
    rng = random.Random(3)
    rows = [
        (
            n,
            f"https://www.shop.test/{section}/{generate_text(rng, 1)}-{n}",
            (section == "tag") != (n == 0),
        )
        for section in ("news", "blog", "help", "about", "jobs", "tag")
        for n in range(20)
    ]
    rows += [(n, f"http://junk.test/p/{n}.html", n < 12 or None) for n in range(15)]
    tree = fit_template_tree(make_pages_df(spark, [*rows, (None, None, None)]))

    expected_by_url = {
        "http://m.shop.test:80/tag/unseen?x": ("shop.test/tag/*", BLOCK),
        "http://shop.test/news/unseen": ("shop.test/*/*", ALLOW),
        "http://junk.test/a/b/c": ("junk.test/*/*/**", BLOCK),
        "http://junk.test/ok/1": ("junk.test/*/*", ALLOW),
        "http://new.test/": ("new.test", ALLOW),
        "http://tie.test/": ("tie.test", BLOCK),
        None: ("", ALLOW),
    }
    rules = [UrlRule(ALLOW, "junk.test", "/ok/")]
    rules += [UrlRule(verdict, "tie.test", "/") for verdict in (ALLOW, BLOCK)]
    pages_df = make_pages_df(
        spark, [(n or None, url, None) for n, url in enumerate(expected_by_url)] * 2
    )
    classified_df = (
        classify_urls(pages_df, tree, rules)
        .orderBy("page_id")
        .select("template", "verdict")
    )
    assert classified_df.collect() == [
        expected for expected in expected_by_url.values() for _ in range(2)
    ]


def test_labels_pages_by_visible_text(spark):
    expected_by_html = {
        "<p class='ads'>Plain <b>words</b> &amp; more</p><script>casino()</script>": False,
        "<p>Visit our Casino</p>": True,
        "<p>buy$$ now!! cheap##</p>": True,
        "<p>" + "again " * 20: True,
        "<p><!-- nothing --></p>": None,
        None: None,
    }
    pages_df = create_local_df(
        spark, [("u", html) for html in expected_by_html], "url string, html string"
    )
    labelled_rows = label_pages(with_conflicting_columns(pages_df)).collect()
    assert [row.bad for row in labelled_rows] == list(expected_by_html.values())
