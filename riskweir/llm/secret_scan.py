"""Secret detection and redaction using regex patterns and estimated guess cost."""

import re
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from riskweir.llm.batches import merge_spans, split_around_spans, map_texts
from riskweir.llm.columns import ColumnBuilder, text_or_empty
from riskweir.llm.guess_cost import GuessCostEstimator

# Values below this log10 cost (about 3 million guesses) are treated as placeholders or examples.
MIN_GUESS_COST = 6.5
MASK = "[REDACTED]"

_ANY_CASE = re.IGNORECASE | re.ASCII
_ASSIGNED = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
# Patterns reported regardless of context, as (regex, group index, minimum group length).
SHAPES = {
    "assign": (re.compile(_ASSIGNED, _ANY_CASE), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
CREDENTIAL = "credential"
KINDS = (*SHAPES, CREDENTIAL)

# Contexts where a credential is expected; the single matching group captures its value. Templates,
# variables, calls and subscripts are excluded because they are code. Plain words in prose are
# also excluded.
_NAME = (
    r"(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?"
    r"|(?:api|access|private|secret)[_-]?key)"
)
_NOT_PLACEHOLDER = r"""(?!(?:[bru]?["'])?(?:[<\[{]|[$%][({]|\$(?-i:[A-Z][A-Z0-9_]*+)[.,;]?(?![^\s"'])))"""
_HAS_DIGIT_OR_SYMBOL = r"(?=\S*?[0-9@\#$%*])"
_UNQUOTED_VALUE = r"""[^\s"'`,;<>()\[\]{}]++"""
_CONTEXT = re.compile(
    rf"""
    (?:{_NAME}(?:["']?[\ \t]*+(?>:=|=>|[:=])[\ \t]*+|\ is\ {_HAS_DIGIT_OR_SYMBOL})
        |--{_NAME}\ ++(?!-){_HAS_DIGIT_OR_SYMBOL}
        |(?-i:IDENTIFIED\ BY)\ (?=["'])
    )
    {_NOT_PLACEHOLDER}(?:[bru]?"([^"\n]++)"|[bru]?'([^'\n]++)'|{_UNQUOTED_VALUE}[(\[]|({_UNQUOTED_VALUE}))
    |<{_NAME}>{_NOT_PLACEHOLDER}([^\s<]++)</
    |(?:bearer\ (?=[a-z]*+[0-9])|authorization:\ basic\ )([\w.~+/=-]++)
    |://[^\s:/@]++:([^\s/@<\[{{]++)@
    """,
    _ANY_CASE | re.VERBOSE,
)
# Every context or assignment match contains one of these. Substring search is far cheaper than regex.
_PREFILTER_KEYWORDS = (
    b"pass pwd secret token credential key bearer authorization identified ://".split()
)


class Finding(NamedTuple):
    """A detected secret's kind, code point offsets and, for credentials, log10 guess count."""

    kind: str
    start: int
    end: int
    guess_cost: float | None = None


def find_secrets(
    documents: DataFrame,
    guesser: GuessCostEstimator = GuessCostEstimator(),
    min_cost: float = MIN_GUESS_COST,
) -> DataFrame:
    """Add a ``secrets`` column of findings, sorted by start offset and then by ``KINDS`` order.

    Reports the full match of each ``SHAPES`` pattern that meets its minimum length, and each value
    in a credential context with a guess cost of at least ``min_cost``. Findings of different kinds
    may overlap. Null and empty texts have no findings. Each text is scanned in full and
    independently, so duplicate rows get identical results.
    """
    return_type = (
        "array<struct<kind: string, start: long, end: long, guess_cost: double>>"
    )
    builder = ColumnBuilder(documents)
    findings = map_texts(
        partial(scan_text, guesser, min_cost), return_type, text_or_empty()
    )
    return builder.finish(secrets=builder.once(findings))


def redact_secrets(
    documents: DataFrame,
    guesser: GuessCostEstimator = GuessCostEstimator(),
    min_cost: float = MIN_GUESS_COST,
    mask: str = MASK,
) -> DataFrame:
    """Merge the spans detected by ``find_secrets`` and replace each with ``mask``.

    Nulls and texts without secrets are unchanged.
    """

    def redact(data: bytes) -> str | None:
        spans = merge_spans(
            (finding.start, finding.end)
            for finding in scan_text(guesser, min_cost, data)
        )
        return (
            mask.join(split_around_spans(data.decode(errors="replace"), spans))
            if spans
            else None
        )

    builder = ColumnBuilder(documents)
    redacted = builder.once(map_texts(redact, "string", text_or_empty()))
    return builder.finish(text=coalesce(redacted, col("text").cast("string")))


def scan_text(
    guesser: GuessCostEstimator, min_cost: float, data: bytes
) -> list[Finding]:
    """Scan a single UTF-8 encoded text for secrets."""
    text = data.decode(errors="replace")
    lowercased = data.lower()
    has_keyword = any(keyword in lowercased for keyword in _PREFILTER_KEYWORDS)
    findings = [
        Finding(kind, *match.span())
        for kind, (pattern, group, min_length) in SHAPES.items()
        if has_keyword or kind != "assign"
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    for match in _CONTEXT.finditer(text) if has_keyword else ():
        if (
            match.lastindex
            and (cost := guesser.cost(match[match.lastindex])) >= min_cost
        ):
            findings.append(Finding(CREDENTIAL, *match.span(match.lastindex), cost))
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )
