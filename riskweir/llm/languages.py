"""Reference character-class and word frequencies for prose in each supported language."""

from dataclasses import dataclass

# A character is assigned to the first matching class. Unmatched characters count as symbols.
CHARACTER_CLASSES = {
    "letter": r"a-z\p{Ll}\p{Lo}\p{M}",
    "space": r"\x20\x09-\x0D",
    "capital": r"\p{L}",
    "digit": r"\p{N}",
    "punctuation": r""".,;:!?¡¿'"()\p{Pd}\p{Pi}\p{Pf}„…""",
}


@dataclass(frozen=True)
class LanguageProfile:
    """The relative frequencies of character classes and common words in a language."""

    characters: dict[str, float]
    words: dict[str, float]


def _from_percent(
    class_percents: tuple[float, ...], word_percents: str
) -> LanguageProfile:
    pairs = (pair.split(":") for pair in word_percents.split())
    return LanguageProfile(
        characters={
            name: percent / 100
            for name, percent in zip(CHARACTER_CLASSES, class_percents)
        },
        words={word: float(percent) / 100 for word, percent in pairs},
    )


# Approximate frequencies in running text, as percentages: first the character classes in the order
# above, then each language's twenty most frequent function words.
LANGUAGES = {
    "de": _from_percent(
        (78.0, 14.5, 4.0, 0.6, 2.8),
        "der:3.6 die:3.5 und:2.6 in:1.8 den:1.2 von:1.1 zu:1.0 das:1.0 mit:0.9 sich:0.8 "
        "des:0.8 auf:0.8 für:0.8 ist:0.7 im:0.7 dem:0.7 nicht:0.7 ein:0.6 eine:0.6 als:0.5",
    ),
    "en": _from_percent(
        (77.1, 16.9, 2.5, 0.6, 2.8),
        "the:6.2 of:3.1 and:2.7 to:2.6 a:2.2 in:1.9 that:1.1 is:1.0 it:1.0 for:0.9 "
        "was:0.9 on:0.7 with:0.7 as:0.7 be:0.6 by:0.5 at:0.5 this:0.5 are:0.5 from:0.4",
    ),
    "es": _from_percent(
        (78.0, 16.6, 2.2, 0.6, 2.5),
        "de:6.5 la:4.1 que:3.1 el:3.0 en:2.8 y:2.7 a:2.1 los:1.7 se:1.3 del:1.2 "
        "las:1.1 un:1.1 por:1.0 con:1.0 no:1.0 una:0.9 su:0.7 para:0.7 es:0.7 al:0.6",
    ),
    "fr": _from_percent(
        (77.2, 16.3, 2.2, 0.6, 3.6),
        "de:4.7 la:2.6 le:2.1 et:2.1 à:1.8 les:1.7 des:1.5 en:1.3 un:1.1 du:1.1 "
        "une:0.9 que:0.9 est:0.9 pour:0.7 qui:0.7 dans:0.7 par:0.6 sur:0.5 au:0.5 pas:0.5",
    ),
}
