"""Column functions that normalize free-form text into join keys and parse numbers from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.columns import ColumnOrName, any_of, as_column, is_true
from stockwright.functions.numbers import null_to_zero

WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Characters stripped from each kind of field before it is compared or parsed as a number.
# Other punctuation is kept on purpose: some brands differ only by an underscore.
CODE_STRIP_CHARS = " \r$-()/"
REFERENCE_STRIP_CHARS = " \t\r$-()/"
SKU_STRIP_CHARS = " \r\n-()/"
QUANTITY_STRIP_CHARS = " \r+-()/"
PAGE_PRICE_STRIP_CHARS = WHITE_SPACE + "$,-()/"
LISTING_PRICE_STRIP_CHARS = WHITE_SPACE + "$,()/"

PLAIN_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
WHOLE_NUMBER = r"\A[0-9]+\z"
ASCII_WORD = "[A-Za-z0-9]+"
UNICODE_WORD = r"[\p{L}\p{N}]+"


def without(text: ColumnOrName, characters: str) -> Column:
    """Remove all occurrences of the given characters from the text."""
    return F.translate(text, characters, "")


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(as_column(text), F.lit(""))


def match_key(text: ColumnOrName, noise: str = CODE_STRIP_CHARS) -> Column:
    """Build a lowercase join key with ``noise`` stripped. Blanks become null and never match."""
    return empty_to_null(F.lower(without(text, noise)))


def brand_key(brand: ColumnOrName = "brand") -> Column:
    """Normalize a brand name into a grouping key. Missing brands map to ''."""
    return null_to_empty(F.lower(without(brand, CODE_STRIP_CHARS))).alias("brand_key")


def contains_any(text: ColumnOrName, words: Sequence[str]) -> Column:
    """Check whether the text contains any of the words (case-sensitive). False for null."""
    return is_true(any_of(map(as_column(text).contains, words)))


def word_set(text: ColumnOrName, word_pattern: str = ASCII_WORD) -> Column:
    """Return the distinct lowercase words in the text, or an empty array for null."""
    words = F.regexp_extract_all(null_to_empty(text), F.lit(word_pattern), 0)
    return F.array_distinct(F.transform(words, lambda word: F.lower(word)))


def word_set_key(words: Column) -> Column:
    """Sort the words and join them with spaces, so equal sets produce the same key."""
    return F.array_join(F.sort_array(words), " ")


def plain_decimal(text: ColumnOrName) -> Column:
    """Parse a plain decimal like '-1.5' as a double. Anything else, even 'nan' or '1e3', is null."""
    return F.regexp_extract(text, PLAIN_DECIMAL, 0).try_cast("double")


def parse_money(text: ColumnOrName, noise: str = PAGE_PRICE_STRIP_CHARS) -> Column:
    """Parse a price such as '$1,299.00' as 1299.0. Non-numeric prices become null."""
    return plain_decimal(without(text, noise))


def parse_quantity(text: ColumnOrName, noise: str = QUANTITY_STRIP_CHARS) -> Column:
    """Parse a quantity like '10+' as 10, or null if invalid. Dashes are stripped, so '-3' is 3."""
    return F.regexp_extract(without(text, noise), WHOLE_NUMBER, 0).try_cast("double")


def parse_paid_percent(markup: ColumnOrName) -> Column:
    """Extract the percentage from 'PAID: 50%' anywhere in the markup, defaulting to 0."""
    return null_to_zero(
        plain_decimal(without(F.regexp_extract(markup, "PAID:([^%]*)%", 1), " -"))
    )


def strip_markup(markup: ColumnOrName) -> Column:
    """Strip font tags, slashes and tabs from an order status and lowercase it."""
    return F.lower(without(F.regexp_replace(markup, "</?font[^>]*>", ""), "/\t"))


def order_ref(supplier: ColumnOrName, order_date: date) -> Column:
    """Build a PO reference from the supplier's first and last three characters and the date."""
    affix_length = F.lit(3)
    affixes = F.left(supplier, affix_length), F.right(supplier, affix_length)
    return F.concat(F.lit("PO - "), *affixes, F.lit(f"-{order_date:%d%m%y}"))
