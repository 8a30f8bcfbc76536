"""Test multi-pattern search and benchmark contamination detection against brute force."""

import re

import numpy as np
import pytest

from riskweir.llm import decontamination
from riskweir.llm.wu_manber import PatternSet
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_checking_passthrough,
    with_extra_columns,
    make_df,
    generate_text,
)

BENCHMARK_ITEMS = [(i, generate_text(500 + i, 14)) for i in range(12)]
BENCHMARK_ITEMS += [
    (20, "Two words"),
    (21, "É_x"),
    (22, "?!"),
    (23, None),
    (None, "nameless"),
    (24, "solo"),
]
BENCHMARK_ITEMS += [
    (100, BENCHMARK_ITEMS[2][1]),
    BENCHMARK_ITEMS[3],
    (3, "same id, other text"),
]


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text):
    doc_words = words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, words(text)) for item_id, text in BENCHMARK_ITEMS if words(text)
    ):
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                item_ids.add(item_id)
    return (
        len(doc_words),
        sorted(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    "length, alphabet", [(1, 9), (2, 4), (3, 3), (7, 2), (10, 300)]
)
def test_pattern_search_finds_all_occurrences(length, alphabet):
    rng = np.random.default_rng(length)
    text = rng.integers(alphabet, size=3_000, dtype=np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    patterns = windows[[0, 63, 64, -1, -1, *rng.integers(len(windows), size=20)]]
    expected = np.argwhere((windows[:, None] == patterns).all(axis=2)).tolist()
    assert sorted(np.transpose(PatternSet(patterns).find(text)).tolist()) == expected


@pytest.mark.parametrize("part_bytes", [2**20, 500])
def test_matches_brute_force_regardless_of_benchmark_partitioning(
    spark, monkeypatch, part_bytes
):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    item_words = BENCHMARK_ITEMS[1][1].split()
    texts = [
        f"{generate_text(item_id, 30)} {text.upper()} {generate_text(item_id, 3)}"
        for item_id, text in BENCHMARK_ITEMS[:12]
    ]
    texts += [
        " ".join(item_words[:5]),
        " ".join(item_words[5:]),
        "--".join(item_words[2:12]),
        " ".join(item_words * 2),
    ]
    texts += ["two, WORDS; solo solo", "é x", "É x", "nameless"]
    texts.append(" ".join(text or "" for _, text in BENCHMARK_ITEMS))
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, "solo"), (None, "solo")]
    documents = with_extra_columns(make_df(spark, rows), "n_words", "item_id")
    benchmark = with_extra_columns(
        make_df(spark, BENCHMARK_ITEMS, item_id="int64", text="string"), "doc_id"
    )
    result = collect_checking_passthrough(
        decontamination.find_contamination(documents, benchmark)
    )
    assert len(result) == len(rows)
    for row in result:
        actual = tuple(
            row[name] for name in ("n_words", "hit_words", "item_ids", "contaminated")
        )
        assert actual == brute_force_contamination(row["text"])


def test_empty_tables(spark):
    benchmark = make_df(spark, BENCHMARK_ITEMS, item_id="int64", text="string")
    assert (
        decontamination.find_contamination(make_df(spark, []), benchmark).collect()
        == []
    )
    result = decontamination.find_contamination(
        make_df(spark, [(1, "solo")]), benchmark.limit(0)
    )
    assert result.collect() == [(1, "solo", 1, [], [], False)]
