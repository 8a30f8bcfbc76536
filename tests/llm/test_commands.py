"""CLI tests for each operator. All texts, URLs and secrets are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskweir.llm.cli import main
from riskweir.llm.queries import tokenizer_file
from tests.llm.corpus import assert_rows, replace_words, generate_text, table


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command with table, list or scalar options and return its output rows."""

    def run_command(name: str, **options) -> list[dict]:
        arguments = [name, "--output", str(tmp_path / "output")]
        for option, value in options.items():
            if isinstance(value, pa.Table):
                pq.write_table(value, tmp_path / option)
                value = tmp_path / option
            values = value if isinstance(value, list) else [value]
            arguments += [f"--{option.replace('_', '-')}", *map(str, values)]
        main(arguments)
        return pq.read_table(tmp_path / "output").to_pylist()

    return run_command


def documents(*texts):
    return table(list(enumerate(texts)))


def test_url_rules_take_precedence_over_model(run):
    labels = [
        (f"https://{site}{i}.test/", site == "bets")
        for site in ("bets", "wiki")
        for i in range(9)
    ]
    expected = [
        ("https://bets.test/", "block"),
        ("https://bets.test/help/a", "allow"),
        ("https://wiki.test/", "allow"),
        ("https://old.wiki.test", "block"),
    ]
    result = run(
        "judge-urls",
        pages=table(expected, url="string"),
        labelled_urls=table(labels, url="string", blocked="bool"),
        allow="bets.test/help/",
        block="OLD.wiki.test",
    )
    assert_rows(result, "url verdict", expected)


def test_extracts_main_text_from_html(run):
    def make_page(seed):
        text = generate_text(seed, 40)
        return f"<nav><a href=/>Home</a></nav><article><p>{text}</p></article>", text

    labelled = table(list(map(make_page, range(8))), html="string", main_text="string")
    extracted = run(
        "extract-text",
        pages=table([make_page(9)], html="string"),
        labelled_pages=labelled,
    )
    assert extracted == [{"text": generate_text(9, 40)}]


def test_quality_filter_learns_additional_language(run, tmp_path):
    def make_foreign_text(seed):
        return generate_text(seed, 900).translate(str.maketrans("aeiot", "ouaek"))

    pq.write_table(
        documents(make_foreign_text(1), make_foreign_text(2)), tmp_path / "trusted"
    )
    texts = documents(make_foreign_text(3), generate_text(4))
    result = run(
        "judge-quality", documents=texts, language=f"xx={tmp_path / 'trusted'}"
    )
    assert_rows(
        result, "doc_id nearest_language kept", [(0, "xx", True), (1, "en", True)]
    )


def test_quality_model_trains_on_separate_table(run):
    def make_text(seed):
        return (
            generate_text(seed) if seed % 2 else generate_text(seed).replace(" ", "$$ ")
        )

    labelled = table(
        [(make_text(seed), seed % 2) for seed in range(2, 60)],
        text="string",
        quality="int32",
    )
    scored = run(
        "score-quality",
        documents=documents(make_text(0), make_text(1)),
        labelled_texts=labelled,
    )
    assert {row["doc_id"]: round(row["score"]) for row in scored} == {0: 0, 1: 1}


def test_in_distribution_text_has_higher_likelihood(run):
    texts = documents(generate_text(1), generate_text(1)[::-1])
    training = documents(generate_text(2, 2_000))
    scores = run("score-likelihood", documents=texts, training=training, order=2)
    assert [row["doc_id"] for row in sorted(scores, key=lambda row: -row["log10"])] == [
        0,
        1,
    ]


def test_drops_near_duplicates(run):
    deduplicated = run(
        "drop-near-duplicates",
        documents=documents(
            generate_text(1), replace_words(generate_text(1), 9), generate_text(2)
        ),
    )
    assert_rows(
        deduplicated, "doc_id text", [(0, generate_text(1)), (2, generate_text(2))]
    )


def test_trims_duplicate_substrings(run):
    trimmed = run(
        "trim-repeats", documents=documents("a shared b", "c shared d", "e"), width=8
    )
    assert_rows(trimmed, "doc_id text", [(0, "ab"), (1, "cd"), (2, "e")])


def test_contamination_reports_matching_item_ids(run):
    benchmark = table(
        [("q1", "which river is longest")], item_id="string", text="string"
    )
    texts = documents("So which river is it?", "The river is wide.")
    result = run("find-contamination", documents=texts, benchmark=benchmark, words=3)
    assert {row["doc_id"]: row["item_ids"] for row in result} == {0: ["q1"], 1: []}


def test_redacts_secrets(run):
    redacted = run(
        "redact-secrets", documents=documents("pwd: k7#Vq!2x", None), mask="..."
    )
    assert_rows(redacted, "doc_id text", [(0, "pwd: ..."), (1, None)])


def test_packing_adds_eos_tokens_and_padding(run):
    tokenizer_options = {"tokenizer": tokenizer_file(), "end_id": 7, "pad_id": 9}
    (sequence,) = run(
        "pack", documents=documents("", None, ""), length=5, **tokenizer_options
    )
    assert np.frombuffer(sequence["ids"], "<u4").tolist() == [7, 7, 7, 9, 9]
