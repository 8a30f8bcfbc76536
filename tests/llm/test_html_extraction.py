"""Tests for leaf block parsing, the CRF, and main text extraction. All pages are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from riskweir.llm.crf import LinearChainCRF, SequenceBatch
from riskweir.llm.html_blocks import extract_leaf_blocks
from riskweir.llm.html_extraction import block_features, extract_text, fit_extractor
from tests.llm.corpus import (
    assert_rows,
    collect_checking_passthrough,
    with_extra_columns,
    make_df,
    generate_text,
)

SEQUENCES = [
    ([["a"], ["a", "b"], ["c"], [], ["b"]], [1, 1, 0, 0, 1]),
    ([["b", "c"]], [0]),
    ([], []),
    ([["c"], ["a"], ["a", "c"]], [0, 1, 1]),
]


def page(seed):
    rng = random.Random(seed)

    def random_line(max_words):
        return " ".join(generate_text(rng.random(), rng.randint(1, max_words)).split())

    main_blocks = [random_line(8), *(random_line(60) for _ in range(rng.randint(1, 6)))]
    body = f"<h1>{main_blocks[0]}</h1>" + "".join(
        f"<p>{text}"
        + rng.choice(["</p>", "", f"<div class=ad>{random_line(20)}</div>"])
        for text in main_blocks[1:]
    )
    sections = [
        "<nav><ul>"
        + "".join(f"<li><a href='/'>{random_line(2)}</a>" for _ in range(4))
        + "</ul></nav>",
        f'<div id="cookie-notice"><p>{random_line(30)}</p></div>',
        f"<aside><p>{random_line(50)}</p></aside>",
        f'<section class="comments"><article><p>{random_line(60)}</p></article></section>',
        f"<form><p>{random_line(9)}</p><button>Go</button></form>",
        f"<footer>&copy; {random_line(9)}</footer>",
    ]
    sections.insert(
        2, rng.choice(["<article>%s</article>", "<div class=post>%s</div>"]) % body
    )
    html = "".join(
        section for i, section in enumerate(sections) if i == 2 or rng.random() < 0.7
    )
    return html, "\n\n".join(main_blocks)


def pages(spark, rows):
    return make_df(spark, rows, html="string", main_text="string")


def brute_force_label_scores(model, sequence):
    return {
        labels: sum(
            model.weights[name]
            for x, label in zip(sequence, labels)
            for name in x
            if label
        )
        + sum(model.transitions[a][b] for a, b in pairwise(labels))
        for labels in product((0, 1), repeat=len(sequence))
    }


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<p> f&amp;g &lt;p&gt;&#233;&nbsp;",
            ["a bc d e", "f&g <p>é"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<DIV title='a>b'>1 < 2<UL><LI>x<LI>y</UL>z</DIV></div></b>",
            ["1 < 2", "x", "y", "z"],
        ),
        ("<svg/>a<svg><text>b</text></svg><template><div>c</template>d", ["a", "d"]),
        ("a<script>never closed<p>b", ["a"]),
        ('<p>a</p><a href="cut off', ["a"]),
        (f"&#{'0' * 5_000}65;&#{'9' * 5_000};", ["A\ufffd"]),
        ("<div><span>" * 20_000 + "deep" + "</i>" * 20_000, ["deep"]),
        (
            '<script src="a.js" /><svg><title/><style/></svg><p>a<iframe/><p>b',
            ["a", "b"],
        ),
        (
            "<p>a<span hidden>x</span> b <i style='display: none'><b>y</b></i>c",
            ["a b c"],
        ),
        (
            "<p>a <button>Share</button><p><button>Go</button> <p hidden>x",
            ["a", "Go", "x"],
        ),
    ],
    ids=range(11),
)
def test_extracts_leaf_block_text(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def test_blocks_inherit_ancestor_marks_despite_missing_end_tags():
    html = "<nav><li class=ad><a>xx</a>yy<li>z</nav><p><b>bold<p>next"
    first, second, _, last = extract_leaf_blocks(html)
    assert (first.link_share, first.element.marks) == (
        0.5,
        {"nav", "li", "#menu", "#advert"},
    )
    assert second.element.marks == {"nav", "li", "#menu"} and last.element.marks == {
        "p"
    }


@pytest.mark.parametrize(
    "attributes, parts",
    [
        ("class='content has-comments noAds'", {"#content"}),
        ('class="post author-jo category-ads comments-open"', {"#content"}),
        ('class="post sponsored"', {"#content", "#advert"}),
        ("class=post id=comment-7", {"#content", "#comments"}),
        ('class="author-bio notice tags"', {"#byline", "#notice", "#menu"}),
    ],
)
def test_section_detection_ignores_modifier_classes(attributes, parts):
    (block,) = extract_leaf_blocks(f"<div {attributes}>a")
    assert block.element.marks == {"div", *parts}


def test_distinguishes_sidebar_from_similarly_named_wrapper():
    html = "<div class=layout-sidebar><p>The longest text.</p><div class=sidebar>Short</div></div>"
    article, sidebar = block_features(extract_leaf_blocks(html))
    assert "setting=wrapped/False" in article and "setting=side/False" in sidebar


@pytest.mark.parametrize("seed", range(5))
def test_crf_loss_gradient_and_decoding_match_brute_force(seed):
    batch = SequenceBatch(SEQUENCES)
    parameters = np.random.default_rng(seed).normal(size=7)
    model = LinearChainCRF(
        dict(zip("abc", parameters)), parameters[3:].reshape(2, 2).tolist()
    )
    expected = 0
    for sequence, labels in SEQUENCES:
        scores = brute_force_label_scores(model, sequence)
        expected += (
            np.logaddexp.reduce(np.array([*scores.values()], float))
            - scores[tuple(labels)]
        )
        assert scores[tuple(model.decode(sequence))] == pytest.approx(
            max(scores.values())
        )
    loss, gradient = batch.loss(parameters)
    finite_diffs = [
        (batch.loss(parameters + 1e-6 * unit)[0] - loss) / 1e-6 for unit in np.eye(7)
    ]
    assert loss == pytest.approx(expected) and gradient == pytest.approx(
        finite_diffs, abs=1e-4
    )


def test_extracts_main_text_from_held_out_and_edge_case_pages(spark):
    train_rows = [*map(page, range(160)), (None, "a"), ("<p>a", None), ("", "")]
    model = fit_extractor(pages(spark, train_rows), max_pages=150)
    lines = [f"Line {i} of a very long article." for i in range(5_000)]
    long_page = "<article><p>" + "<p>".join(lines), "\n\n".join(lines)
    rows = [*map(page, range(200, 240)), page(200), long_page, (None, ""), ("", "")]
    extracted = collect_checking_passthrough(
        extract_text(with_extra_columns(pages(spark, rows), "text"), model)
    )
    assert_rows(extracted, "html text", rows)


def test_handles_empty_input(spark):
    untrained_model = fit_extractor(pages(spark, []))
    assert extract_text(pages(spark, [page(0)]), untrained_model).first().text == ""
    assert extract_text(pages(spark, []), untrained_model).collect() == []
