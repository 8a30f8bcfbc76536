"""Extract the main text of web pages with a conditional random field over their leaf blocks.

Block features come from ancestor tags and classes, the block's text, and its position in the page.
The linear chain lets a short line take the label of the surrounding paragraphs or menu.
"""

from collections import Counter
from difflib import SequenceMatcher
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline

from riskweir.llm.batches import map_texts
from riskweir.llm.columns import ColumnBuilder, bounded_sample, text_or_empty
from riskweir.llm.crf import LinearChainCRF, SequenceBatch
from riskweir.llm.html_blocks import Block, Element, extract_leaf_blocks

MAX_LABELLED_PAGES = 2_000
BLOCK_SEPARATOR = "\n\n"

# A block is penalized for lacking these marks when the title or the longest block has them.
_CONTENT_MARKS = ("article", "main", "#content")


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_LABELLED_PAGES
) -> LinearChainCRF:
    """Fit a CRF on at most ``max_pages`` rows of ``html`` and ``main_text``, sampled by content.

    ``main_text`` holds the target blocks in page order, separated by blank lines. Rows with a null
    in either column are ignored. A model trained on no pages extracts no blocks.
    """
    sample = bounded_sample(
        labelled_pages.select("html", "main_text").dropna(), max_pages
    )
    schema = "features array<string>, labels array<int>"
    example = map_texts(_build_training_example, schema, col("html"), col("main_text"))
    rows = sample.select(inline(array(example))).collect()
    return SequenceBatch(
        [(list(map(str.split, features)), labels) for features, labels in rows]
    ).fit()


def extract_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add ``text``: the main blocks of the full ``html``, in order and separated by blank lines.

    Markup may be malformed or truncated. Nulls and pages without main blocks give an empty string.
    Rows are processed independently, so duplicate rows get identical results and there are no
    restrictions on other columns.
    """
    builder = ColumnBuilder(pages)
    text = map_texts(partial(main_text, model), "string", text_or_empty("html"))
    return builder.finish(text=builder.once(text))


def main_text(model: LinearChainCRF, html: bytes) -> str:
    """Return the main text of one UTF-8 encoded page."""
    blocks = extract_leaf_blocks(html.decode(errors="replace"))
    labels = model.decode(block_features(blocks))
    return BLOCK_SEPARATOR.join(
        block.text for block, label in zip(blocks, labels) if label
    )


def block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the CRF features for each block of a page."""
    if not blocks:
        return []
    container_chars = Counter()
    parent_chars = Counter()
    for text, link_density, element in filter(_may_be_content, blocks):
        container_chars[element.container] += len(text) * (1 - link_density)
        parent_chars[element.parent_block] += len(text) * (1 - link_density)
    container, parent = (
        max(x, key=x.get, default=None) for x in (container_chars, parent_chars)
    )
    h1_indices = [i for i, block in enumerate(blocks) if "h1" in block.element.marks]
    title_index = max(
        h1_indices, key=lambda i: _may_be_content(blocks[i]), default=None
    )
    primary = max(blocks, key=_prominence).element

    features = []
    for i, block in enumerate(blocks):
        text, link_density, element = block
        under_title = title_index is not None and (
            element.container == blocks[title_index].element.container
            or element.parent_block == blocks[title_index].element.parent_block
        )
        mark_features = [
            f"{x}={x in element.marks}/{x in primary.marks}" for x in _CONTENT_MARKS
        ]
        shape_features = (
            "&".join(mark_features),
            *mark_features,
            f"words={min((text.count(' ') + 1).bit_length(), 7)}",
            f"links={round(4 * link_density)}",
            f"sentence={text[-1] in '.!?'}",
            f"tag={element.block_tag}",
        )
        # Cross shape features with the context: they matter less when markup identifies the block.
        context = _block_context(block, primary)
        features.append(
            [
                "bias",
                f"setting={context}/{'h1' in element.marks}",
                *(f"in={mark}" for mark in sorted(element.marks)),
                *(f"{context}:{feature}" for feature in shape_features),
                f"innermost={element.innermost_part}",
                *mark_features,
                f"densest={element.container == container}/{element.parent_block == parent}",
                f"under_title={under_title}/{'article' in element.marks}",
                f"title={'none' if title_index is None else (i > title_index) - (i < title_index)}",
                f"blocks={min(len(blocks), 4)}",
                f"copyright={'©' in text}",
            ]
        )
    return features


def _may_be_content(block: Block) -> bool:
    element = block.element
    return (
        element.innermost_part in ("", "content") and "#comments" not in element.marks
    )


def _block_context(block: Block, primary: Element) -> str:
    """Classify a block by its enclosing section.

    A non-content section that holds the page's most prominent block is not classified as ``side``,
    because it is often a wrapper or was never closed.
    """
    if block.element.side_part not in (0, primary.side_part):
        return "side"
    return block.element.innermost_part if _may_be_content(block) else "wrapped"


def _prominence(block: Block) -> tuple[bool, bool, bool, int]:
    marks = block.element.marks
    is_title = {"h1", "#content"} <= marks
    return _may_be_content(block), "#comments" not in marks, is_title, len(block.text)


def _build_training_example(html: bytes, wanted: str) -> tuple[list[str], list[int]]:
    """Return a page's features and labels, using sequence alignment to resolve repeated text."""
    blocks = extract_leaf_blocks(html.decode(errors="replace"))
    target_texts = [" ".join(text.split()) for text in wanted.split(BLOCK_SEPARATOR)]
    alignment = SequenceMatcher(
        a=[block.text for block in blocks], b=target_texts, autojunk=False
    )
    labels = [0] * len(blocks)
    for start, _, size in alignment.get_matching_blocks():
        labels[start : start + size] = [1] * size
    return list(map(" ".join, block_features(blocks))), labels
