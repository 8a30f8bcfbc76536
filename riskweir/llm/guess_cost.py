"""Estimate how many guesses an attacker who knows common patterns needs to crack a password.

A value is segmented into words, dates, repeats, keyboard walks and brute-force spans to minimize
the product of their guess counts (following Wheeler, 2016). Costs are log10 guess counts.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from heapq import heappop, heappush, merge
from itertools import chain, groupby, pairwise
from math import log10
from operator import attrgetter
from typing import NamedTuple

# Common passwords and placeholder words, in the order an attacker would try them.
COMMON_WORDS = """
password admin secret test example changeme default user root login pass token key api your here
none null true false empty required optional hidden redacted removed placeholder dummy sample
insert enter replace change new old the not set value string text name access private public
undefined unknown invalid incorrect expired missing todo foo bar baz demo guest temp super
welcome letmein iloveyou love hello master dragon monkey shadow sunshine princess football
baseball soccer hockey batman superman starwars freedom whatever trust hunter ranger tiger
summer winter spring autumn monday friday january flower cookie cheese coffee orange banana apple
purple silver golden black green blue red computer internet server database system service
company office home house world money happy lucky magic angel family mother father friend
""".split()

BRUTE_FORCE_COST = 1.0
# Cost of choosing the pattern type for each additional segment.
JOIN_COST = log10(5)

# US keyboard rows, unshifted and shifted. Each row starts half a key to the right of the one above.
_KEY_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_ROWS = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
_NEIGHBOURS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")
_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_DAY = r"(?:3[01]|[12]\d|0?[1-9])"
# Date patterns, each paired with the number of possible dates in that format.
_DATES = (
    (re.compile(rf"(?=({_YEAR}))"), 200),
    (re.compile(rf"(?=({_YEAR}([-./_]?){_MONTH}\2{_DAY}))"), 200 * 366),
    (re.compile(rf"(?=({_DAY}([-./_]?){_MONTH}\2(?:19|20)?\d\d))"), 200 * 366),
    (re.compile(rf"(?=({_MONTH}([-./_]?){_DAY}\2(?:19|20)?\d\d))"), 200 * 366),
)
_REPEATS = (
    re.compile(r"(.{1,16}?)\1++", re.DOTALL),
    re.compile(r"(.{1,16})\1++", re.DOTALL),
)


class Segment(NamedTuple):
    """A span of a value with its matched pattern type and guess cost."""

    pattern: str
    start: int
    end: int
    cost: float


def _places(*layouts: Sequence[str]) -> dict[str, tuple[int, int]]:
    rows = chain.from_iterable(map(enumerate, layouts))
    return {key: (y, x) for y, row in rows for x, key in enumerate(row) if key != " "}


# Treat the alphabet as a single-row keyboard so that sequences like "abc" match as walks.
_KEYBOARD_LAYOUTS = (
    _places(_KEY_ROWS, _SHIFTED_ROWS),
    _places([string.ascii_lowercase], [string.ascii_uppercase]),
)


@dataclass(frozen=True, order=True, slots=True)
class _Path:
    """A segmentation of a value up to ``end``. Its cost includes joining the next segment.

    ``trail`` is a linked list of ``(last segment, previous trail)``, or None when only the cost
    is needed.
    """

    end: int = 0
    cost: float = 0.0
    trail: tuple | None = field(default=None, compare=False)

    def then(self, segment: Segment) -> "_Path":
        """Return this path extended with a segment that starts at ``self.end``."""
        trail = None if self.trail is None else (segment, self.trail)
        return _Path(segment.end, self.cost + segment.cost + JOIN_COST, trail)

    def forced_to(self, end: int) -> "_Path":
        """Return this path extended to ``end`` with a brute-force segment, if needed."""
        segment = Segment(
            "brute force", self.end, end, (end - self.end) * BRUTE_FORCE_COST
        )
        return self.then(segment) if end > self.end else self


class _SearchFrontier:
    """Candidate paths for the minimum-cost segmentation during a left-to-right scan."""

    def __init__(self, start: _Path) -> None:
        self._ahead = []
        self._origin = start
        self._best = start

    def add(self, match: Segment) -> None:
        """Enqueue the minimum-cost path ending in ``match``. Add matches in start-offset order."""
        heappush(self._ahead, self.advance(match.start).then(match))

    def advance(self, position: int) -> _Path:
        """Return the minimum-cost path ending at ``position``. Positions must be non-decreasing."""
        if position > self._best.end:
            completed = []
            while self._ahead and self._ahead[0].end <= position:
                completed.append(heappop(self._ahead))
            # Brute-force cost is linear in length, so one prefix is optimal for all later offsets.
            prefixes = [self._origin, *completed]
            self._origin = min(
                prefixes, key=lambda path: path.cost - path.end * BRUTE_FORCE_COST
            )
            exact_paths = [path for path in completed if path.end == position]
            self._best = min([*exact_paths, self._origin.forced_to(position)])
        return self._best


class GuessCostEstimator:
    """Estimates guess cost for an attacker who tries the lowercase ``words`` in the given order."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS) -> None:
        self._ranks = {
            word: rank for rank, word in enumerate(dict.fromkeys(words), 1) if word
        }
        self._shortest = min(map(len, self._ranks), default=1)
        self._lengths_by_beginning = defaultdict(set)
        for word in self._ranks:
            self._lengths_by_beginning[word[: self._shortest]].add(len(word))

    def cost(self, value: str) -> float:
        """Compute the minimum segmentation cost in one pass, storing only the active paths."""
        return max(self._cheapest(value, _Path()).cost - JOIN_COST, 0.0)

    def segment(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation, which explains the result of ``cost``."""
        segments = []
        trail = self._cheapest(value, _Path(trail=())).trail
        while trail:
            last_segment, trail = trail
            segments.append(last_segment)
        return segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Return all pattern matches in ``value``, ordered by start offset. Matches may overlap."""
        lowercased = value.translate(_LOWER_CASE)
        variants = dict.fromkeys(
            [lowercased, lowercased.translate(_LEET_SUBSTITUTIONS)]
        )
        return merge(
            *(self._words(value, variant) for variant in variants),
            *(_match_dates(value, *date_format) for date_format in _DATES),
            *(self._repeats(value, pattern) for pattern in _REPEATS),
            *(_match_keyboard_walks(value, layout) for layout in _KEYBOARD_LAYOUTS),
            key=attrgetter("start"),
        )

    def _cheapest(self, value: str, start: _Path) -> _Path:
        frontier = _SearchFrontier(start)
        for match in self.matches(value):
            frontier.add(match)
        return frontier.advance(len(value))

    def _words(self, value: str, variant: str) -> Iterator[Segment]:
        for start in range(len(value)):
            prefix = variant[start : start + self._shortest]
            for length in self._lengths_by_beginning.get(prefix, ()):
                end = start + length
                if end <= len(value) and (
                    rank := self._ranks.get(word := variant[start:end])
                ):
                    # Each uppercase letter or leetspeak substitution doubles the guess count.
                    num_substitutions = sum(
                        a != b for a, b in zip(word, value[start:end])
                    )
                    yield Segment(
                        "word", start, end, cost := log10(rank * 2**num_substitutions)
                    )
                    if value.startswith(("_", "-", " "), end):
                        yield Segment("word", start, end + 1, cost)

    def _repeats(self, value: str, pattern: re.Pattern) -> Iterator[Segment]:
        for match in pattern.finditer(value):
            repeat_count = len(match[0]) // len(match[1])
            yield Segment(
                "repeat", *match.span(), self.cost(match[1]) + log10(repeat_count)
            )


def _match_dates(value: str, pattern: re.Pattern, guesses: int) -> Iterator[Segment]:
    return (
        Segment("date", *match.span(1), log10(guesses))
        for match in pattern.finditer(value)
    )


def _match_keyboard_walks(
    value: str, layout: dict[str, tuple[int, int]]
) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys, scored by possible starts, length and turns."""
    key_pairs = pairwise(map(layout.get, value))
    start = 0
    moves = (a and b and (b[0] - a[0], b[1] - a[1]) for a, b in key_pairs)
    for is_walk, run in groupby(moves, key=_NEIGHBOURS.__contains__):
        straight_run_lengths = [sum(1 for _ in steps) for _, steps in groupby(run)]
        length = sum(straight_run_lengths)
        turns = len(straight_run_lengths) - 1
        if is_walk and length >= 2:
            cost = log10(len(layout) * length) + turns * log10(len(_NEIGHBOURS))
            yield Segment("keyboard walk", start, start + length + 1, cost)
        start += length
