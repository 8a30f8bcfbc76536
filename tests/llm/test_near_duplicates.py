"""Tests for the Hamming join and near-duplicate grouping against brute-force pair comparison."""

from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskweir.llm import hamming
from riskweir.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows,
    collect_checking_passthrough,
    with_extra_columns,
    replace_words,
    make_df,
    generate_text,
)


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def brute_force_near_duplicates(rows, shingle_size):
    sets, labels = [shingle_set(text, shingle_size) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, component in zip(rows, sets, labels):
        ids = [
            row[0]
            for row, label in zip(rows, labels)
            if label == component and row[0] is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None), doc_id == min(
            ids, default=None
        )


@pytest.mark.parametrize(
    "layout", [hamming.SignatureLayout(4, 4, 1), hamming.SignatureLayout(3, 5, 2)]
)
def test_finds_each_cross_group_pair_within_radius_once(
    spark, monkeypatch, as_if_large, layout
):
    monkeypatch.setattr(hamming, "BLOCK_ITEMS", 8)
    rng = np.random.default_rng(0)
    symbols = rng.choice([0, 255], (120, layout.length), p=[0.65, 0.35])
    groups = [0 if i % 2 else i for i in range(len(symbols))]
    columns = {
        "id": range(120),
        "group": groups,
        "signature": list(map(layout.pack, symbols)),
    }
    expected = [
        (a, b)
        for a, b in combinations(range(len(symbols)), 2)
        if groups[a] != groups[b] and (symbols[a] != symbols[b]).sum() <= layout.radius
    ]
    actual = hamming.find_pairs_within_radius(
        spark.createDataFrame(pa.table(columns)), layout
    ).collect()
    assert 1_000 < len(expected) < 5_000 and sorted(map(tuple, actual)) == expected


def test_groups_match_brute_force(spark, as_if_large):
    words = [f"w{i}" for i in range(400)]
    texts = [generate_text(i) for i in range(10)]
    texts += [replace_words(generate_text(1), i) for i in range(60)] + [
        generate_text(2).upper()
    ] * 30
    # Add a transitive chain with disjoint endpoints, and variants above and below the threshold.
    texts += [" ".join(words[i : i + 100]) for i in range(0, 300, 10)]
    texts += [
        replace_words(generate_text(20), *range(i, 120, 30 + i % 9)) for i in range(25)
    ]
    texts += ["a b c d e f", "a b c d e", "p q r s t", "p q r s"]
    texts += ["one", " ONE\n", "É", "é", "x x x"]
    rows = [
        *enumerate(reversed(texts)),
        *EDGE_CASE_ROWS,
        (None, generate_text(3)),
        (7, generate_text(77)),
    ]
    docs_df = with_extra_columns(make_df(spark, rows), "kept", "n_shingles")
    grouped = collect_checking_passthrough(
        group_near_duplicates(docs_df, Similarity(words=2))
    )
    assert_rows(
        grouped,
        "doc_id n_shingles component_id kept",
        brute_force_near_duplicates(rows, 2),
    )


def test_keeps_one_row_per_group_when_min_id_is_duplicated_or_null(spark):
    def make_near_duplicates(seed):
        texts = [
            generate_text(seed),
            generate_text(seed).upper(),
            replace_words(generate_text(seed), 30),
            replace_words(generate_text(seed), 60),
        ]
        return sorted(texts, key=lambda text: sha256(text.encode()).digest())

    same_id_texts, null_id_texts, mixed_id_texts = map(make_near_duplicates, range(3))
    singletons = [(7, generate_text(9)), (8, None), (9, None)]
    rows = [
        *zip([7] * 4, same_id_texts),
        *zip([None] * 4, null_id_texts),
        *zip([None, 5, 4, 4], mixed_id_texts),
        *singletons,
    ]
    deduplicated = drop_near_duplicates(make_df(spark, rows * 2)).collect()
    assert_rows(
        deduplicated,
        "doc_id text",
        [
            (7, same_id_texts[0]),
            (None, null_id_texts[0]),
            (4, mixed_id_texts[2]),
            *singletons,
        ],
    )


def test_pairs_at_threshold_are_within_radius_and_pass_prefilter():
    similarity, texts = Similarity(words=1), []
    for i in range(400):
        words = [f"{i}-{position}" for position in range(10 * (1 + i % 40))]
        texts += [words[len(words) // 10 :], words[: -len(words) // 10]]
    sizes, _, signatures, parities = zip(
        *(similarity.sketch(" ".join(x).encode()) for x in texts)
    )
    symbols = np.array(signatures).view(np.uint8)
    left_idx = np.arange(0, len(texts), 2)
    distances = (symbols[left_idx] != symbols[left_idx + 1]).sum(axis=1)
    assert distances.max() <= 63 and distances.mean() == pytest.approx(0.2 * 192, abs=1)
    batch = pa.record_batch({"n_shingles": sizes, "parities": parities})
    assert similarity.may_be_linked(batch, left_idx, left_idx + 1).all()
    assert not similarity.may_be_linked(batch, left_idx[1:], left_idx[:-1]).any()


def test_rejects_layout_with_high_false_negative_rate():
    assert Similarity().miss_chance < 2e-5 and Similarity(percent=100).miss_chance == 0
    with pytest.raises(ValueError, match="larger radius"):
        Similarity(percent=70)
    assert (
        Similarity(percent=70, layout=hamming.SignatureLayout(48, 4, 1)).miss_chance
        < 1e-6
    )


@pytest.mark.parametrize("settings", [{"words": 0}, {"percent": 0.8}, {"percent": 101}])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="at least one word"):
        Similarity(**settings)


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_df(spark, [])).collect() == []
