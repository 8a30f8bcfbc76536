"""Tests for the word unigram and byte PPM models against symbol-by-symbol reference scoring."""

import zlib
from collections import Counter, defaultdict
from math import log10

import pytest

from riskweir.llm import likelihood
from riskweir.llm.ppm import fit_ppm
from riskweir.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    with_extra_columns,
    make_df,
    generate_text,
    table,
    write_corpus,
)


def steps(text, order):
    padded = b"\xfe" * order + (text or "").encode().lower() + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def reference_ppm(texts, order):
    counts = defaultdict(Counter)
    for context, symbol in (step for text in texts for step in steps(text, order)):
        for start in range(order + 1):
            counts[context[start:]][symbol] += 1

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            seen = {
                x: n for x, n in counts[context[start:]].items() if x not in excluded
            }
            if symbol in seen:
                return escape_prob * seen[symbol] / (sum(seen.values()) + len(seen))
            if seen:
                escape_prob *= len(seen) / (sum(seen.values()) + len(seen))
                excluded |= set(seen)
        return escape_prob / (256 - len(excluded))

    return probability


def words(text):
    return [*(text or "").encode().lower().split(), None]


def test_scores_match_reference_with_few_broadcast_tokens(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(likelihood, "COMMON_TOKENS", 300)
    rows = [
        *((i, f"{generate_text(i, i)} {chr(0x3B0 + i)}") for i in range(40)),
        *EDGE_CASE_ROWS,
    ]
    held_out_ids = {
        doc_id
        for doc_id, _ in rows
        if doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    counts = Counter(word for text in train_texts for word in words(text))
    total = counts.total()
    probability = reference_ppm(train_texts, 4)

    scored = language_model_scores(
        spark, write_corpus(tmp_path, documents=table(rows))
    ).collect()
    assert held_out_ids and Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        text = dict(rows)[row.doc_id]
        word_counts = [counts[word] for word in words(text)]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(word_counts),
            sum(map(bool, word_counts)),
            total,
        )
        base_score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in word_counts
        )
        score = sum(log10(probability(*step)) for step in steps(text, 4))
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, score), rel=1e-9
        )


def test_ppm_probabilities_sum_to_one_per_context(spark):
    model = fit_ppm(make_df(spark, [(1, "abracadabra"), (2, "bar")]), order=2)
    contexts = [
        int.from_bytes(context) for context in (b"ab", b"ra", b"ca", b"za", b"zz")
    ]
    seen = {row.token: row.log10 for row in model.seen.collect()}
    unseen = [
        (x,)
        for ctx in contexts
        for x in range(256 * ctx, 256 * ctx + 256)
        if x not in seen
    ]
    log_probs = seen | dict(
        model.price_unseen(make_df(spark, unseen, token="int64")).collect()
    )
    for context in contexts:
        assert sum(
            10 ** log_probs[256 * context + byte] for byte in range(256)
        ) == pytest.approx(1)


def test_handles_empty_input_and_column_name_collisions(spark):
    untrained_model = fit_ppm(make_df(spark, []))
    docs_df = with_extra_columns(make_df(spark, [(1, "abc")]), "row", "token", "ppm")
    (row,) = likelihood.score_texts(
        docs_df, ["row", "token"], ppm=untrained_model
    ).collect()
    assert row == ("row", "token", (4, 0, pytest.approx(-4 * log10(256))))
    unigram_model = likelihood.fit_unigrams(make_df(spark, []))
    assert (
        likelihood.score_texts(make_df(spark, []), words=unigram_model).collect() == []
    )
