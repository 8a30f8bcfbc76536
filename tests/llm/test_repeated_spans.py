"""Tests for suffix arrays and repeated span removal against brute-force substring counting."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from riskweir.llm import repeated_spans
from riskweir.llm.queries import repeated_passages
from riskweir.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    collect_checking_passthrough,
    with_extra_columns,
    make_df,
    generate_text,
    table,
    write_corpus,
)


def assert_matches_brute_force(spark, rows, width):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        x[i : i + width] for x in texts for i in range(len(x) - width + 1)
    )
    docs_df = with_extra_columns(make_df(spark, rows), "removed")
    result = collect_checking_passthrough(
        repeated_spans.remove_repeated_spans(docs_df, width)
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    for row in result:
        text = (row["text"] or "").encode()
        is_removed = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            is_removed[i : i + width] |= substring_counts[text[i : i + width]] > 1
        spans = [
            list(span)
            for removed, span in groupby(range(len(text)), is_removed.item)
            if removed
        ]
        assert row["removed"] == [
            {"start": span[0], "end": span[-1] + 1} for span in spans
        ]
        assert row["kept_bytes"] == np.frombuffer(text, np.uint8)[~is_removed].tobytes()


@pytest.mark.parametrize("alphabet", [1, 2, 3, 2_000_000])
def test_suffix_array_matches_naive_sort(alphabet):
    rng = random.Random(alphabet)
    for size in [*range(60), 1_000]:
        text = [rng.randint(1, alphabet) for _ in range(size)]
        expected = sorted(range(size), key=lambda start: text[start:])
        assert build_suffix_array(np.array(text, int)).tolist() == expected


def test_removes_repeated_spans_at_default_width(spark):
    passage = generate_text(50, 200)
    below_width = generate_text(51)[:399]
    at_width = generate_text(52)[:400]
    texts = [
        f"{generate_text(i, 20)} {passage} é{generate_text(-i, 20)}"
        for i in range(1, 20)
    ]
    texts += [
        f"<{below_width}>",
        f"[{below_width}]",
        f"<{at_width}>",
        f"[{at_width}]",
        f"{generate_text(53)}|{generate_text(53)}",
    ]
    # Matches never cross document boundaries, but may self-overlap or end mid-character.
    texts += [
        generate_text(54)[:300],
        generate_text(54)[300:600],
        generate_text(54),
        "a" * 400,
        "b" * 401,
        "xyz" * 30_000,
    ]
    texts += [
        f"{generate_text(55)}é",
        f"{generate_text(55)}è",
        generate_text(903, 30_000)[32_500:33_100],
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *EDGE_CASE_ROWS], 400)


def test_splits_skewed_anchor_groups(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(repeated_spans, "MAX_ANCHOR_BYTES", 100)
    monkeypatch.setattr(repeated_spans, "ARRAY_BYTES", 200)
    rng = random.Random(0)

    def generate_noise():
        return "".join(rng.choices("ab\0", k=rng.randint(0, 25)))

    texts = [
        f"{generate_noise()}a passage in every text here{generate_noise()}"
        for _ in range(150)
    ]
    texts += [
        f"{generate_noise()}{f'{i},' * (7 + i % 9)}{generate_noise()}{'z' * i}"
        for i in range(60)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 33)


def test_trimming_respects_utf8_character_boundaries(spark):
    # The multibyte characters next to the passage share a byte, so the match extends into them.
    rows = [
        (1, f"aé{generate_text(55)}éb"),
        (2, f"cĩ{generate_text(55)}èd"),
        *EDGE_CASE_ROWS,
    ]
    trimmed = collect_checking_passthrough(
        repeated_spans.trim_repeated_spans(with_extra_columns(make_df(spark, rows)))
    )
    expected_edge_cases = [
        (doc_id, "" if doc_id == 906 else text) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(trimmed, "doc_id text", [(1, "ab"), (2, "cd"), *expected_edge_cases])


def test_report_flags_documents_with_repeated_spans(spark, tmp_path):
    passage = generate_text(60)[:400]
    below_width = generate_text(61)[:399]
    # Each case is (input text, remaining text, number of removed spans, has_repeats).
    cases = [
        (f"é<{passage}>", "é<>", 1, True),
        (f"[{passage}|{passage}]", "[|]", 2, True),
        (passage, "", 1, True),
        (f"<{below_width}>", f"<{below_width}>", 0, False),
        (f"[{below_width}]", f"[{below_width}]", 0, False),
        (generate_text(62, 500), generate_text(62, 500), 0, False),
        ("", "", 0, False),
        (None, "", 0, False),
    ]
    documents = table([(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    report_df = repeated_passages(spark, write_corpus(tmp_path, documents=documents))
    expected = []
    for doc_id, (text, remaining_text, n_spans, has_repeats) in enumerate(cases):
        n_bytes = len((text or "").encode())
        kept_bytes = remaining_text.encode()
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, n_bytes, n_bytes - len(kept_bytes), n_spans, digest, has_repeats)
        )
    columns = "doc_id n_bytes n_removed n_spans kept_sha256 has_repeats"
    assert report_df.columns == columns.split()
    assert_rows(report_df.toArrow().to_pylist(), columns, expected)


def test_handles_empty_input(spark):
    assert repeated_spans.remove_repeated_spans(make_df(spark, [])).collect() == []
    assert repeated_spans.trim_repeated_spans(make_df(spark, [])).collect() == []
