"""Tests for guess cost estimation and secret scanning. All credentials are fake."""

import hashlib
import random
import time
import tracemalloc
from functools import cache

import pytest

from riskweir.llm.guess_cost import JOIN_COST, GuessCostEstimator
from riskweir.llm.queries import secret_findings
from riskweir.llm.secret_scan import (
    MIN_GUESS_COST,
    find_secrets,
    redact_secrets,
    scan_text,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    collect_checking_passthrough,
    with_extra_columns,
    make_df,
    table,
    write_corpus,
)

# Maps each input text to its expected findings as (kind, matched text) pairs.
CASES = {
    "😀 API_KEY' : 'aaaaaaaaaaaa'": [("assign", "API_KEY' : 'aaaaaaaaaaaa")],
    "token=aaaaaaaaaaa to\u212aen=aaaaaaaaaaaa": [],
    "AKIA0000000000000 AKIA00000000000XYZ": [("access", "AKIA00000000000XYZ")],
    "0123456789abcde 0123456789ABCDEF x0123456789abcdefx": [
        ("hex", "0123456789abcdef")
    ],
    "secret=9f3c07b1e6d2485a.": [
        ("assign", "secret=9f3c07b1e6d2485a."),
        ("hex", "9f3c07b1e6d2485a"),
        ("credential", "9f3c07b1e6d2485a."),
    ],
    'pwd: "k7#V q!2x", passphrase is Zr8$uw3L now': [
        ("credential", "k7#V q!2x"),
        ("credential", "Zr8$uw3L"),
    ],
    "db://me:xT9!kq2Lm@host.test Bearer q8Zt3vKw1x": [
        ("credential", "xT9!kq2Lm"),
        ("credential", "q8Zt3vKw1x"),
    ],
    'pwd := "k7#Vq!2x" pwd\t=\tb"Zr8$uw3L" private_key: xT9!kq2Lm': [
        ("credential", "k7#Vq!2x"),
        ("credential", "Zr8$uw3L"),
        ("credential", "xT9!kq2Lm"),
    ],
    "login --password k7#Vq!2x <Password>Zr8$uw3L</Password>": [
        ("credential", "k7#Vq!2x"),
        ("credential", "Zr8$uw3L"),
    ],
    "Authorization: Basic bWU6eFQ5IWtx\nCREATE USER me IDENTIFIED BY 'xT9!kq2Lm';": [
        ("credential", "bWU6eFQ5IWtx"),
        ("credential", "xT9!kq2Lm"),
    ],
    "Give the --password argument, or --token --retries=3 or --token $CI_JOB_TOKEN.": [],
    "Basic arithmetic, identified by Mendeleev in 1869. pwd=$DB_X9_PASS <token>${X9}</token>": [],
    "pwd=changeme pwd=your_api_key pwd=qwertyuiop pwd=******** pwd=2001-09-30 pwd=P@ssw0rd": [],
    "pwd=${DB_X9_PASS} pwd=environ.fetch(x) pwd='<zq8 xv7k>' The password is unremarkable.": [],
}


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("", []),
        ("Dr4gon1987", ["word", "date"]),
        ("zxcvbnm31.12.1999", ["keyboard walk", "date"]),
        ("x7Qx7Qx7Qmonkey", ["repeat", "word"]),
        ("h7&Kz2mnopqr", ["brute force", "keyboard walk"]),
    ],
)
def test_segments_value_into_expected_patterns(value, patterns):
    assert [
        segment.pattern for segment in GuessCostEstimator().segment(value)
    ] == patterns


def test_guess_cost_is_minimum_over_all_segmentations():
    rng = random.Random(0)
    estimator = GuessCostEstimator()
    fragments = [*"aq1Z_İ", "pass", "word", "1999", "asd", "12", "xyxy"]
    for _ in range(300):
        value = "".join(rng.choices(fragments, k=5))
        segments = [match[1:] for match in estimator.matches(value)]
        segments += [(a, b, b - a) for b in range(len(value) + 1) for a in range(b)]

        @cache
        def min_cost(pos):
            costs = (
                cost + JOIN_COST + min_cost(end)
                for start, end, cost in segments
                if start == pos
            )
            return min(costs, default=-JOIN_COST)

        assert estimator.cost(value) == pytest.approx(min_cost(0))


def test_guess_cost_memory_is_bounded_with_many_date_matches():
    value = "1" * 10_000
    tracemalloc.start()
    try:
        cost = GuessCostEstimator().cost(value)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert GuessCostEstimator().segment(value) == [
        ("repeat", 0, len(value), pytest.approx(cost))
    ]
    assert peak_bytes < 20 * len(value)


@pytest.mark.parametrize(
    "unit", ["pwd>", "--pwd ", "pwd is ", "pwd=$", "://a:", "identified by '"]
)
def test_scans_incomplete_credential_patterns_in_linear_time(unit):
    start_time = time.process_time()
    scan_text(GuessCostEstimator(), MIN_GUESS_COST, f"{unit}-".encode() * 20_000)
    assert time.process_time() - start_time < 10


def test_finds_expected_secret_spans(spark):
    long_value = "".join(random.Random(0).choices("ghkmpwxz#!", k=20_000))
    cases = {
        **CASES,
        f"{'word ' * 50_000}pwd={long_value}": [("credential", long_value)],
    }
    rows = [*enumerate(cases), *enumerate(CASES), *EDGE_CASE_ROWS]
    scanned = collect_checking_passthrough(
        find_secrets(with_extra_columns(make_df(spark, rows), "secrets"))
    )
    assert len(scanned) == len(rows)
    for row in scanned:
        spans = [
            (x["kind"], row["text"][x["start"] : x["end"]]) for x in row["secrets"]
        ]
        assert spans == cases.get(row["text"], [])


def test_redacts_all_secrets_and_preserves_clean_text(spark):
    rows = [(1, "a secret=9f3c07b1e6d2485a b pwd: k7#Vq!2x"), *EDGE_CASE_ROWS]
    redacted = collect_checking_passthrough(
        redact_secrets(with_extra_columns(make_df(spark, rows)))
    )
    assert_rows(
        redacted,
        "doc_id text",
        [(1, "a [REDACTED] b pwd: [REDACTED]"), *EDGE_CASE_ROWS],
    )
    rescanned_df = find_secrets(redact_secrets(make_df(spark, list(enumerate(CASES)))))
    assert not any(row.secrets for row in rescanned_df.collect())


def test_report_hashes_only_pattern_based_findings(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=table([(1, "é secret=9f3c07b1e6d2485a"), (2, None)])
    )
    pattern_findings = "assign:2:25,hex:9:25"
    assert sorted(secret_findings(spark, corpus_dir).collect()) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_findings.encode()).hexdigest(),
            f"{pattern_findings},credential:9:25",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_handles_empty_input(spark):
    assert find_secrets(redact_secrets(make_df(spark, []))).collect() == []
