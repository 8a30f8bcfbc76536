"""Normalize and parse client-supplied strings."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, upper, when

from riskweir.schemas import DEFAULT_CURRENCY

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Submitted IDs and codes may also be padded with the four ASCII separator control characters.
REQUEST_PADDING = WHITESPACE + "\x1c\x1d\x1e\x1f"

_DECIMAL = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def strip(text: Column, padding: str = WHITESPACE) -> Column:
    """Strip leading and trailing whitespace; ``trim`` would remove only spaces."""
    return btrim(text, lit(padding))


def normalize_code(text: Column, padding: str = WHITESPACE) -> Column:
    """Uppercase a type or currency code and strip its padding."""
    return strip(upper(text), padding)


def normalize_currency(text: Column, padding: str = WHITESPACE) -> Column:
    """Normalize a currency code, replacing null with the default currency."""
    return coalesce(normalize_code(text, padding), lit(DEFAULT_CURRENCY))


def decimal_number(text: Column) -> Column:
    """Parse text as a double, or null if invalid. A plain cast would accept ``25d`` and ``inf``."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))
