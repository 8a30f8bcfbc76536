"""Tests for the quality rules and the quality classifier. The low-quality texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from riskweir.llm.languages import LanguageProfile
from riskweir.llm.quality_classifier import (
    fit_discriminant,
    score_quality,
    text_statistics,
    with_statistics,
)
from riskweir.llm.quality_rules import judge_quality, learn_language
from riskweir.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    collect_checking_passthrough,
    with_extra_columns,
    make_df,
    physical_plan,
    generate_text,
    table,
    write_corpus,
)

TEXT_CORRUPTIONS = (
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper(),
    lambda text: re.sub("[aeiou]", "7", text),
    lambda text: " ".join(word for word in text.split() if len(word) > 4),
)


def compute_expected_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def jensen_shannon_distance(p, q):
    p, q = np.array(p), np.array(q)
    return np.sqrt(
        sum(x[x > 0] @ np.log2(2 * x[x > 0] / (p + q)[x > 0]) for x in (p, q)) / 2
    )


def make_labelled_rows(seeds):
    return [
        (
            (seed, TEXT_CORRUPTIONS[seed % 4](generate_text(seed)), 0)
            if seed % 5 == 0
            else (seed, generate_text(seed, 60 + seed), 1)
        )
        for seed in seeds
    ]


def test_quality_rules_compute_counts_and_keep_flags(spark):
    words = generate_text(7, 100).split()
    good_texts = [generate_text(i, 50 + 40 * i) for i in range(8)] + [
        " ".join(words[:75] + words[:25])
    ]
    good_texts += [generate_text(8, 60) + " Call +1 (555) 555-0100 or 192.0.2.1."]
    bad_texts = [corrupt(generate_text(9, 400)) for corrupt in TEXT_CORRUPTIONS] + [
        " ".join(words[:74] + words[:26])
    ]
    bad_texts += [
        generate_text(0, 49),
        "a",
        "a a",
        "a a a",
        "a a a a",
        "x\n\n \nx\nx\r\n \nx <é>",
    ]
    rows = [*enumerate(good_texts), *enumerate(bad_texts, 100), *EDGE_CASE_ROWS]
    docs_df = with_extra_columns(make_df(spark, rows), "kept", "n_words")
    result_df = judge_quality(docs_df)
    assert not any(
        keyword in physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Exchange")
    )
    kept_ids = {*range(len(good_texts)), 903, None, 906}
    expected = [
        (doc_id, *compute_expected_counts(text or ""), doc_id in kept_ids)
        for doc_id, text in rows
    ]
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    assert_rows(collect_checking_passthrough(result_df), columns, expected)


def test_language_distances_match_reference_and_ties_break_by_name(spark):
    profile = LanguageProfile(
        {"letter": 0.7, "space": 0.2, "digit": 0.05}, {"la": 0.3, "él": 0.1}
    )
    docs_df = make_df(spark, [(1, "Él la, la y 42#")])
    row = judge_quality(docs_df, languages={"b": profile, "a": profile}).first()
    char_distance = jensen_shannon_distance(
        np.array([6, 4, 2, 3]) / 15, [0.7, 0.2, 0.05, 0.05]
    )
    assert row.nearest_language == "a" and row.character_distance == pytest.approx(
        char_distance
    )
    assert row.word_distance == pytest.approx(
        jensen_shannon_distance([0.5, 0.25, 0.25], [0.3, 0.1, 0.6])
    )


def test_ignores_non_binary_labels_and_treats_null_statistics_as_empty_text(spark):
    rows = [
        (doc_id, text, float(label))
        for doc_id, text, label in make_labelled_rows(range(30))
    ]
    rows += [(50, "", 0.0), (51, None, 0.0)]
    rows += [
        (i, generate_text(i), label)
        for i, label in enumerate([0.5, 1.5, float("nan"), None], 100)
    ]
    stats_df = with_statistics(
        make_df(spark, rows, doc_id="int64", text="string", quality="float64")
    )
    null_stats_df = stats_df.withColumn(
        "statistics", expr("IF(doc_id = 51, NULL, statistics)")
    )
    model = fit_discriminant(null_stats_df)
    reference_model = fit_discriminant(stats_df.filter("doc_id < 100"))
    for actual, expected in (
        (model.bad, reference_model.bad),
        (model.good, reference_model.good),
    ):
        assert actual.prior == expected.prior and actual.mean == pytest.approx(
            expected.mean
        )
    scores = dict(
        score_quality(null_stats_df, model).select("doc_id", "score").collect()
    )
    assert len(scores) == len(rows) and scores[51] == pytest.approx(scores[50])


def test_learns_language_profile_from_all_texts(spark):
    profile = learn_language(
        make_df(spark, [(1, "Ja ja ei."), (2, None), (3, "on 1 ja")]), 2
    )
    assert profile.words == {"ja": 0.6, "ei": 0.2}
    counts = {"letter": 9, "space": 4, "capital": 1, "digit": 1, "punctuation": 1}
    assert profile.characters == {name: count / 16 for name, count in counts.items()}


def test_discriminant_scores_match_numpy_reference(spark):
    rows = make_labelled_rows(range(150))
    unlabelled = [(*row, None) for row in EDGE_CASE_ROWS]
    docs_df = make_df(
        spark, rows + unlabelled, doc_id="int64", text="string", quality="int32"
    )
    stats_df = with_statistics(with_extra_columns(docs_df, "statistics", "score"))
    scored = collect_checking_passthrough(
        score_quality(stats_df, fit_discriminant(stats_df, "quality", 0.3, 0.6))
    )

    features = np.array([text_statistics(text.encode()) for _, text, _ in rows])
    class_samples = [features[[row[2] == label for row in rows]] for label in (0, 1)]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, ddof=0) for samples in class_samples
    ) / len(rows)

    def log_density(samples, x):
        blended_cov = 0.7 * np.cov(samples.T, ddof=0) + 0.3 * pooled_cov
        covariance = 0.4 * blended_cov + 0.6 * np.diag(features.var(0) + 1e-6)
        delta = x - samples.mean(0)
        mahalanobis_sq = delta @ np.linalg.inv(covariance) @ delta
        return (
            np.log(len(samples) + 1)
            - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )

    assert len(scored) == len(rows) + len(EDGE_CASE_ROWS)
    for row in scored:
        log_bad, log_good = (
            log_density(samples, np.array(row["statistics"]))
            for samples in class_samples
        )
        assert row["score"] == pytest.approx(
            np.exp(log_good - np.logaddexp(log_bad, log_good)), rel=1e-5
        )


def test_predicts_held_out_labels_without_leakage(spark, tmp_path_factory):
    rows = make_labelled_rows(range(300))

    def score_with_labels(labels):
        labels = table(labels, doc_id="int64", quality="int32")
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("x"), documents=table(rows), labels=labels
        )
        return quality_scores(spark, corpus_dir).toArrow().sort_by("doc_id").to_pydict()

    baseline = score_with_labels([(doc_id, label) for doc_id, _, label in rows])
    held_out_ids = [doc_id for doc_id in range(300) if baseline["held_out"][doc_id]]
    assert (
        np.mean(
            [
                baseline["predicted"][doc_id] == rows[doc_id][2]
                for doc_id in held_out_ids
            ]
        )
        >= 0.97
    )
    flipped = score_with_labels(
        [(doc_id, label ^ (doc_id in held_out_ids)) for doc_id, _, label in rows]
    )
    assert flipped["score"] == pytest.approx(baseline["score"])


def test_handles_empty_input_and_single_class(spark):
    assert judge_quality(make_df(spark, [])).collect() == []
    stats_df = with_statistics(make_df(spark, EDGE_CASE_ROWS[:2])).withColumn(
        "quality", lit(1)
    )
    assert score_quality(
        stats_df, fit_discriminant(stats_df)
    ).first().score == pytest.approx(0.75)
    assert (
        score_quality(stats_df.limit(0), fit_discriminant(stats_df.limit(0))).collect()
        == []
    )
