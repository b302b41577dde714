"""Decode HTML5 character references such as ``&amp;`` and ``&#8364;`` without Python UDFs."""

from __future__ import annotations

from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.columns import let

# Legacy entities may omit the semicolon, in which case the longest match takes precedence.
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if ";" not in name), key=len, reverse=True
)
_NUMERIC_ENTITY_PATTERN = r"\A&#(?:[xX]0*([0-9a-fA-F]+)|0*([0-9]+));?"


def _build_entity_lookup() -> str:
    """Build a lookup string of NUL-prefixed ``key=value`` entries.

    It covers all named entities and the numeric ones that do not decode to their own code point.
    One string literal is much cheaper in a query plan than a map with two thousand entries. Lookups
    search from the end, so common entities are placed last.
    """
    plane_ends = (
        plane << 16 | offset for plane in range(17) for offset in (0xFFFE, 0xFFFF)
    )
    candidates = (*range(0xA0), *range(0xFDD0, 0xFDF0), *plane_ends)
    keys = [
        f"#{number};"
        for number in candidates
        if unescape(f"&#{number};") != chr(number)
    ]
    keys += sorted(
        html5.keys() - _LEGACY_ENTITY_NAMES, key=lambda name: (name[:-1] in html5, name)
    )
    return "".join(f"\0{key}={unescape('&' + key)}" for key in keys)


_ENTITY_LOOKUP = _build_entity_lookup()


def decode_entities(text: Column) -> Column:
    """Decode the character references in the text, leaving unrecognized ones unchanged."""
    segments = F.transform(F.split(text, "(?=&)"), _decode_leading_entity)
    return F.when(text.contains("&"), F.array_join(segments, "")).otherwise(text)


def _decode_leading_entity(piece: Column) -> Column:
    """Decode the character reference at the start of a text segment, if there is one."""
    hex_digits, dec_digits = (
        F.left(F.regexp_extract(piece, _NUMERIC_ENTITY_PATTERN, n), F.lit(8))
        for n in (1, 2)
    )
    code_point = F.coalesce(
        dec_digits.try_cast("long"), F.conv(hex_digits, 16, 10).try_cast("long")
    )
    remainder = F.regexp_replace(piece, _NUMERIC_ENTITY_PATTERN, "")

    def parse_named_entity(pattern: str) -> Column:
        key = F.concat(F.regexp_extract(piece, pattern, 1), F.lit(";"))
        return F.array(key, F.regexp_replace(piece, pattern, ""))

    # Each candidate parse is a [lookup key, remaining text] pair.
    candidates = F.when(
        code_point.isNotNull(),
        F.array(F.array(F.format_string("#%d;", code_point), remainder)),
    ).when(
        piece.startswith("&"),
        F.array(
            parse_named_entity(r"\A&([A-Za-z0-9]+);"),
            parse_named_entity(rf"\A&({'|'.join(_LEGACY_ENTITY_NAMES)})"),
        ),
    )
    first_match = F.get(F.array_compact(F.transform(candidates, _lookup_entity)), 0)
    return F.coalesce(
        first_match, F.concat(let(code_point, _code_point_to_char), remainder), piece
    )


def _lookup_entity(reading: Column) -> Column:
    key = F.concat(F.lit("\0"), reading[0])
    after_key = F.call_function(
        "substring_index", F.lit(_ENTITY_LOOKUP), key, F.lit(-1)
    )
    decoded = F.get(F.split(F.substring_index(after_key, "\0", 1), "=", 2), 1)
    return F.concat(decoded, reading[1])


def _code_point_to_char(number: Column) -> Column:
    valid = F.when(
        (number > 0x10FFFF) | number.between(0xD800, 0xDFFF), 0xFFFD
    ).otherwise(number)
    hex_with_bom = F.concat(F.lit("0000FEFF"), F.lpad(F.hex(valid), 8, "0"))
    return F.decode(F.unhex(hex_with_bom), "UTF-32")
