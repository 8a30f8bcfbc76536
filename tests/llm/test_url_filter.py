"""Tests for URL filtering rules and the n-gram classifier. All URLs are synthetic."""

import random

import numpy as np
import pytest

from riskweir.llm.optimize import minimize
from riskweir.llm.queries import URL_RULES, url_verdicts
from riskweir.llm.url_filter import Rule, fit_url_model, judge_urls
from tests.llm.corpus import (
    assert_rows,
    collect_checking_passthrough,
    with_extra_columns,
    make_df,
    physical_plan,
)


def labelled(spark, seed, n_rows):
    rng = random.Random(seed)
    rows = [(None, True), ("https://casino.test/", None)]
    for _ in range(n_rows):
        is_blocked = rng.random() < 0.4
        name = "".join(rng.choices("aeioulmnrst", k=5))
        word = rng.choice(
            ["casino", "pills", "poker"] if is_blocked else ["news", "wiki", "art"]
        )
        url = rng.choice(
            [f"https://{name}-{word}.test/a", f"http://{name}.test/{word}/1"]
        )
        rows.append((url, is_blocked))
    return make_df(spark, rows, url="string", blocked="bool")


@pytest.fixture(scope="module")
def weights(spark):
    return fit_url_model(labelled(spark, 1, 500), max_rows=400, buckets=2**12, passes=8)


def test_classifies_held_out_urls_by_host_or_path(spark, weights):
    classified = judge_urls(labelled(spark, 2, 300).dropna(), weights).collect()
    assert (
        np.mean([(row.verdict == "block") == row.blocked for row in classified]) >= 0.97
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, weights):
    long_path = "/es/" + "é😀x" * 50_000
    cases = [
        (
            "https://WWW.Example.COM/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            0,
        ),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", 1),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", 1),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", 0),
        ("http://casino-example.com/en/", "casino-example.com", "/en/", "com/", 0),
        ("x://net/fr/?u=http://a.com/", "net", "/fr/", "net/fr/", 1),
        ("http://casino.com?q=/en/", "casino.com", "", None, 1),
        ("http://news.internet/es/", "news.internet", "/es/", None, 0),
        ("http://É-news.com:80/#a", "É-news.com:80", "/", None, 0),
        (f"http://a.net{long_path}", "a.net", long_path, "net/es/", 1),
    ]
    default_label = int(weights[0] > 0)
    cases += [
        (url, "", "", None, default_label) for url in (None, "", "example.com/en/")
    ]
    pages_df = with_extra_columns(
        make_df(spark, [case[:1] for case in cases], url="string"), "host", "verdict"
    )
    expected = [(*case, ("allow", "block")[blocked]) for *case, blocked in cases]
    classified = collect_checking_passthrough(judge_urls(pages_df, weights, URL_RULES))
    assert_rows(classified, "url host path rule verdict", expected)


def test_first_rule_takes_precedence_on_length_tie(spark, weights):
    pages_df = make_df(spark, [("http://a.test/b/",)], url="string")
    rules = [Rule("block", "a.test"), Rule("allow", "test", "/b/")]
    assert judge_urls(pages_df, weights, rules).first().verdict == "block"
    assert judge_urls(pages_df, weights, rules[::-1]).first().verdict == "allow"


def test_handles_empty_input(spark):
    untrained_weights = fit_url_model(labelled(spark, 0, 0), buckets=16)
    assert not untrained_weights.any()
    assert (
        judge_urls(make_df(spark, [], url="string"), untrained_weights).collect() == []
    )


def test_report_plan_has_no_python_udf_or_shuffle(spark, small_tables, weights):
    plan = physical_plan(url_verdicts(spark, small_tables, weights))
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange", "html")
    )


def test_optimizer_solves_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 900.0])
    optimum = np.array([3.0, -2.0, 0.5])
    solution = minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), 3, 60
    )
    np.testing.assert_allclose(solution, optimum, atol=1e-5)
