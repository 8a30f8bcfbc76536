"""Rejecting documents that are short, repetitive, or unlike the prose of any known language.

A document's histograms of character classes and of common words are compared with those of each
language by Jensen-Shannon distance. Everything is a built-in expression, and nothing is shuffled.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    arrays_zip,
    create_map,
    desc,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    log2,
    lower,
    map_concat,
    map_entries,
    map_from_entries,
    nvl,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from riskweir.llm.columns import WORD, ColumnBuilder, text_or_empty
from riskweir.llm.languages import CHARACTER_CLASSES, LANGUAGES, LanguageProfile

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class DistanceLimit:
    """How far a histogram may lie from its language's, given the number of items that it counts.

    Below ``min_length`` it is not judged. Above, its squared distance may exceed that of
    ``distance`` by ``slack / length``, as both sampling noise and a stray number weigh that much.
    """

    distance: float
    slack: float
    min_length: int

    def allows(self, distance: Column, length: Column) -> Column:
        """Whether a histogram of ``length`` items is close enough."""
        limit = sqrt(self.distance**2 + self.slack / greatest(length, lit(1)))
        return (length < self.min_length) | (distance <= limit)


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document must keep."""

    min_words: int = 50
    max_repeat_percent: int = 50
    characters: DistanceLimit = DistanceLimit(distance=0.14, slack=18, min_length=200)
    common_words: DistanceLimit = DistanceLimit(distance=0.3, slack=8, min_length=40)


def judge_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    languages: Mapping[str, LanguageProfile] = LANGUAGES,
) -> DataFrame:
    """Add counts, ``base_failed``, ``kept``, and the ``nearest_language`` with both distances.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier one) and ``n_repeat_words`` (words in a run of three that occurs twice).
    ``base_failed`` means too few or too many repeated words. A text is kept if it has not failed
    and both its histograms are near enough to one of the ``languages``; of equally near languages
    the first by name is reported. Texts count whole, null as empty, and each row is judged alone.
    """
    steps = ColumnBuilder(documents)
    text = text_or_empty()
    counts = _count_words_and_lines(steps, text)
    has_failed = (counts["n_words"] < rules.min_words) | (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )

    vocabulary = sorted(
        {word for language in languages.values() for word in language.words}
    )
    common, n_letter_words = _count_common_words(steps, text, vocabulary)
    characters = _count_classes(steps, text)
    n_characters = steps.once(F.length(text))
    distances = steps.once(
        transform(
            _as_literal(languages),
            lambda language: struct(
                language["name"].alias("name"),
                _jensen_shannon_distance(
                    characters, n_characters, language["characters"]
                ).alias("characters"),
                _jensen_shannon_distance(
                    common, n_letter_words, language["words"]
                ).alias("words"),
            ),
        )
    )
    fits = exists(
        distances,
        lambda each: rules.characters.allows(each["characters"], n_characters)
        & rules.common_words.allows(each["words"], n_letter_words),
    )
    ranked = transform(
        distances, lambda x: struct(x["characters"] + x["words"], x.alias("of"))
    )
    nearest = steps.once(array_min(ranked)["of"])
    return steps.finish(
        **counts,
        base_failed=has_failed,
        kept=~has_failed & fits,
        nearest_language=nearest["name"],
        character_distance=nearest["characters"],
        word_distance=nearest["words"],
    )


def learn_language(documents: DataFrame, common_words: int = 20) -> LanguageProfile:
    """The histograms of trusted documents in one language, from all of their text."""
    steps = ColumnBuilder(documents)
    text = text_or_empty()
    counts = map_concat(
        _count_classes(steps, text), create_map(lit(""), F.length(text))
    )
    classes = dict(
        steps.rows.select(explode(counts)).groupBy("key").sum("value").collect()
    )
    n_characters = max(classes.pop("", 0), 1)
    words = documents.select(explode(_letter_words(text)).alias("word"))
    commonest = (
        words.groupBy("word").count().orderBy(desc("count"), "word").take(common_words)
    )
    n_words = words.count()
    return LanguageProfile(
        characters={name: count / n_characters for name, count in classes.items()},
        words={word: count / n_words for word, count in commonest},
    )


def _count_words_and_lines(steps: ColumnBuilder, text: Column) -> dict[str, Column]:
    words = steps.once(regexp_extract_all(text, lit(WORD), 0))
    repeated = steps.once(_count_repeated_words(steps, words))
    lines = steps.once(F.filter(split(text, "\n"), lambda line: line.rlike(WORD)))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(array_join(words, "")),
        "n_symbols": octet_length(text) - octet_length(_remove_chars(text, SYMBOLS)),
        "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
        "n_repeat_words": repeated,
    }
    stored = steps.once(array(*counts.values()).cast("array<long>"))
    return {name: stored[no] for no, name in enumerate(counts)}


def _count_repeated_words(steps: ColumnBuilder, words: Column) -> Column:
    """Sorting brings equal runs together. Those that reach beyond the text equal no other."""
    size = F.size(words)
    parts = ("first", "second", "third")
    shifted = [
        F.slice(words, no + 1, size).alias(name) for no, name in enumerate(parts)
    ]
    runs = steps.once(
        sort_array(arrays_zip(*shifted, sequence(lit(0), size).alias("at")))
    )

    def equals(run: Column, index: Column) -> Column:
        first, second, third = (run[name] == get(runs, index)[name] for name in parts)
        return when(third, first & second).otherwise(False)

    twice = F.filter(runs, lambda run, no: equals(run, no - 1) | equals(run, no + 1))
    covered = transform(twice["at"], lambda at: array(at, at + 1, at + 2))
    return F.size(array_distinct(flatten(covered)))


def _remove_chars(text: Column, members: str) -> Column:
    return regexp_replace(text, f"[{members}]+", "")


def _count_classes(steps: ColumnBuilder, text: Column) -> Column:
    """A map of characters per class. Each class is removed in turn, so little is scanned twice."""
    counts = []
    for name, members in CHARACTER_CLASSES.items():
        rest = steps.once(_remove_chars(text, members))
        counts += [lit(name), F.length(text) - F.length(rest)]
        text = rest
    return steps.once(create_map(*counts))


def _letter_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)


def _count_common_words(
    steps: ColumnBuilder, text: Column, vocabulary: list[str]
) -> tuple[Column, Column]:
    """A map of the counts of the vocabulary's words that occur, and the number of all words."""
    words = steps.once(_letter_words(text))
    common = steps.once(
        sort_array(steps.once(F.filter(words, lambda x: x.isin(vocabulary))))
    )
    bounds = steps.once(
        F.filter(
            sequence(lit(0), F.size(common)),
            lambda no: ~get(common, no).eqNullSafe(get(common, no - 1)),
        )
    )
    entries = transform(
        array_distinct(common),
        lambda word, no: struct(word, bounds[no + 1] - bounds[no]),
    )
    both = steps.once(
        struct(map_from_entries(entries).alias("map"), F.size(words).alias("n"))
    )
    return both["map"], both["n"]


def _as_literal(languages: Mapping[str, LanguageProfile]) -> Column:
    listed = [
        {"name": name, **asdict(language)} for name, language in languages.items()
    ]
    shares = "map<string, double>"
    schema = f"array<struct<name: string, characters: {shares}, words: {shares}>>"
    return from_json(lit(json.dumps(listed)), schema)


def _jensen_shannon_distance(counts: Column, total: Column, shares: Column) -> Column:
    """The Jensen-Shannon distance, from 0 to 1. Items that ``shares`` lacks form one more bin."""

    def divergence(p: Column, q: Column) -> Column:
        first, second, both = (
            x * log2(greatest(x, lit(1e-30))) for x in (p, q, (p + q) / 2)
        )
        return (first + second) / 2 - both

    def add_bin(sums: Column, both: Column) -> Column:
        """The divergence so far, and what is left of either distribution."""
        p, q = both[0], both[1]
        return array(sums[0] + divergence(p, q), sums[1] - p, sums[2] - q)

    bins = transform(
        map_entries(shares),
        lambda x: array(
            nvl(counts[x["key"]], lit(0)) / greatest(total, lit(1)), x.value
        ),
    )
    return aggregate(
        bins,
        lit([0.0, 1.0, 1.0]),
        add_bin,
        lambda sums: sqrt(greatest(sums[0] + divergence(sums[1], sums[2]), lit(0.0))),
    )
