"""Elements, tables and text of stored web pages, found without leaving the JVM.

An element is asked for by tag and classes: ``h1``, ``div.mt-3.shipping-indent`` or ``.mb-2``.
Every repetition of a group below is possessive, so broken markup of any length cannot overflow
the stack. Pass a page through ``visible`` first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.columns import ColumnOrName, let
from stockwright.functions.entities import decode_entities
from stockwright.functions.text import WHITE_SPACE

# Tags that never have content or a closing tag.
VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr"
# How deeply an element may nest its own tag and still be delimited by a pattern alone.
PATTERN_DEPTH = 4

_ATTRIBUTE_VALUE = r"""=\s*+"[^"]*+"|=\s*+'[^']*+'|="""
_ATTRIBUTES = rf"(?:[^>=]++|{_ATTRIBUTE_VALUE})*+"
_CLASS_ATTRIBUTE_PREFIX = (
    rf"(?:[^>=\s]++|{_ATTRIBUTE_VALUE}|\s(?!(?i:class)\s*=))*+\s(?i:class)\s*=\s*"
)
_TAG_NAME_END = r"(?=[\s/>])"
_ANY_TAG = rf"<(?:/?[A-Za-z]{_ATTRIBUTES}|[!?][^>]*+)>"
_TAG_AND_TEXT = rf"</?[A-Za-z]{_ATTRIBUTES}(?:[^<]++|<(?!/?[A-Za-z]))*+"
_NON_CONTENT_PATTERN = (
    rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style){_TAG_NAME_END}.*?(?:</\1\s*>|\z))"
)


def strip_non_content(page: ColumnOrName) -> Column:
    """The page without comments, scripts and styles, whose content holds no elements."""
    return F.regexp_replace(page, _NON_CONTENT_PATTERN, "")


def after(markup: ColumnOrName, selector: str) -> Column:
    """Everything after the first such element's opening tag, in which to look for the next one."""
    return F.regexp_extract(markup, f"<{_opening_tag_pattern(selector)}((?s:.*))", 2)


def element(markup: ColumnOrName, selector: str, flatten: bool = False) -> Column:
    """The markup inside the first such element; null if there is none.

    With ``flatten``, inner elements of the same tag are reduced to their text.
    """
    found = F.regexp_extract(
        markup, _element_pattern(selector, 0 if flatten else PATTERN_DEPTH), 1
    )
    return let(found, lambda each: _extract_element_content(each, flatten))


def select_first_per_container(
    markup: ColumnOrName, container: str, **selectors: str
) -> Column:
    """A struct for each container, in document order: the markup of its first such elements.

    A field is null if the container holds no such element. The page's tags are paired up once and
    only the wanted elements are cut out, so unclosed or nested containers cost no more than others.
    """

    def search(pieces: Column, spans: Column) -> Column:
        def selected(selector: str) -> Column:
            opening = rf"\A<{_opening_tag_pattern(selector)}"
            return F.sort_array(
                F.filter(spans, lambda span: pieces[span["start"]].rlike(opening))
            )

        def cut(outer: Column, inner: Column) -> Column:
            end = F.least(inner["end"], outer["end"])
            return F.when(
                inner["start"] < outer["end"],
                _inner_markup(pieces, inner["start"], end),
            )

        def fill(outers: Column) -> Column:
            firsts = {
                name: _find_next_spans(outers, selected(it))
                for name, it in selectors.items()
            }
            return F.arrays_zip(
                *(F.zip_with(outers, firsts[it], cut).alias(it) for it in firsts)
            )

        return let(selected(container), fill)

    return let(
        F.regexp_extract_all(markup, F.lit(_TAG_AND_TEXT), 0),
        lambda pieces: let(_element_spans(pieces), lambda spans: search(pieces, spans)),
    )


def table_rows(markup: ColumnOrName) -> Column:
    """The markup inside each of the first table's own rows; null if there is no table."""
    return _extract_siblings(element(markup, "table", flatten=True), "tr")


def extract_table_sections(markup: ColumnOrName) -> Column:
    """The same rows as a list for each head, body and foot, and for what lies between these."""
    border = f"(?i)</?t(?:head|body|foot){_TAG_NAME_END}"
    sections = F.split(element(markup, "table", flatten=True), border)
    return F.transform(sections, lambda section: _extract_siblings(section, "tr"))


def extract_cell_tags(row: ColumnOrName) -> Column:
    """The opening tag of each cell of a table row."""
    return F.regexp_extract_all(
        row, F.lit(f"(?i)<t[dh]{_TAG_NAME_END}{_ATTRIBUTES}>"), 0
    )


def get_attribute(tag: ColumnOrName, name: str) -> Column:
    """The value of an opening tag's attribute as it is written; empty if the tag lacks it."""
    before = rf"\A(?:[^>=\s]++|{_ATTRIBUTE_VALUE}|\s(?!(?i:{name})\s*=))*+\s(?i:{name})\s*=\s*"
    value = F.regexp_extract(tag, rf"""{before}("[^"]*+|'[^']*+|[^\s>]*+)""", 1)
    return F.regexp_replace(value, r"""\A["']""", "")


def row_cells(row: ColumnOrName) -> Column:
    """The markup inside each cell of a table row."""
    return _extract_siblings(row, "t[dh]")


def raw_text(markup: ColumnOrName) -> Column:
    """The text of the markup and all elements in it, with character references decoded."""
    return let(F.regexp_replace(markup, _ANY_TAG, ""), decode_entities)


def trim(value: ColumnOrName) -> Column:
    """The text without outer white space of any kind."""
    return F.btrim(value, F.lit(WHITE_SPACE))


def text(markup: ColumnOrName) -> Column:
    """``raw_text``, trimmed."""
    return trim(raw_text(markup))


def _opening_tag_pattern(selector: str) -> str:
    """A pattern for the element's opening tag after the ``<``, with the tag's name as a group."""
    tag, *classes = selector.split(".")
    has_classes = "".join(
        rf"""(?={_CLASS_ATTRIBUTE_PREFIX}(?:"(?:[^"]*\s)?{it}[\s"]|'(?:[^']*\s)?{it}[\s']|{it}[\s>]))"""
        for it in map(re.escape, classes)
    )
    return (
        f"((?i:{tag or '[a-z][a-z0-9-]*+'})){_TAG_NAME_END}{has_classes}{_ATTRIBUTES}>"
    )


def _element_pattern(selector: str, depth: int) -> str:
    """A pattern whose first group is an element, starting at the name in its opening tag.

    The group ends with the ``</`` of the closing tag. But a pattern cannot count, so if the element
    nests its own tag more than ``depth`` deep, or never closes, it runs to the end of the markup.
    """
    own_name = rf"(?i:\2){_TAG_NAME_END}"
    other = rf"[^<]++|<(?!/?{own_name})"
    content = f"(?:{other})*+"
    for _ in range(depth):
        content = f"(?:{other}|<{own_name}{content}</)*+"
    return f"<({_opening_tag_pattern(selector)}(?:{content}</|(?s:.*)(?<!</)(?!/)))"


def _extract_element_content(found: Column, flatten: bool) -> Column:
    """The markup between the tags of what ``_element_pattern`` found; null if that is nothing."""
    own = F.when(found.endswith("</"), F.left(found, F.length(found) - 2)).when(
        found != "", _scan_to_closing_tag(found, flatten)
    )
    return F.regexp_replace(
        own, rf"(?is)\A(?:(?:{VOID_TAGS}){_TAG_NAME_END}.*|{_ATTRIBUTES}>)", ""
    )


def _scan_to_closing_tag(found: Column, flatten: bool) -> Column:
    """Walk the tags of the element's own name until it closes, or else to the markup's end."""

    def take(so_far: Column, piece: Column) -> Column:
        # The depth turns null at the closing tag and stays so, which drops all later pieces.
        depth = F.nullifzero(
            so_far["depth"] + F.when(piece.startswith("</"), -1).otherwise(1)
        )
        inner = F.regexp_replace(piece, _ANY_TAG, "") if flatten else piece
        kept = F.when(depth == 1, piece).when(depth > 1, inner)
        return F.struct(
            depth.alias("depth"), F.concat_ws("", so_far["kept"], kept).alias("kept")
        )

    tag = F.regexp_extract(found, "[A-Za-z0-9-]+", 0)
    pieces = F.split(found, F.format_string(f"(?i)(?=</?%s{_TAG_NAME_END})", tag))
    return F.aggregate(pieces, F.expr("struct(0 AS depth, '' AS kept)"), take)["kept"]


def _extract_siblings(markup: ColumnOrName, tag: str) -> Column:
    """The content of elements that end at the next tag of their kind, closed or not."""
    pattern = f"(?i)<{tag}{_TAG_NAME_END}{_ATTRIBUTES}>((?:[^<]++|<(?!/?{tag}{_TAG_NAME_END}))*+)"
    return F.regexp_extract_all(markup, F.lit(pattern), 1)


def _element_spans(pieces: Column) -> Column:
    """For pieces that each begin with a tag: the ``start`` of each, and the ``end`` of its element.

    Among the tags of one name, a tag's depth follows from its rank among all of them and among
    those of its own kind. Sorted by depth, an opening tag is followed by its closing one, if any.
    """

    def describe(piece: Column, place: Column) -> Column:
        name = F.lower(F.regexp_extract(piece, r"[A-Za-z][^\s/>]*", 0))
        return F.struct(name.alias("name"), place.alias("place"))

    def with_depths(tags: Column, closing: bool) -> Column:
        def locate(tag: Column, own_rank: Column) -> Column:
            depth = (
                tag["rank"] - 2 * own_rank - 1
                if closing
                else 2 * own_rank - tag["rank"]
            )
            level = F.struct(tag["name"].alias("name"), depth.alias("depth"))
            return F.struct(level.alias("level"), tag["place"].alias("place"))

        of_kind = F.filter(
            tags, lambda tag: pieces[tag["place"]].startswith("</") == closing
        )
        return F.transform(of_kind, locate)

    def span(tag: Column, following: Column) -> Column:
        end = (
            F.when(tag["level"]["name"].isin(VOID_TAGS.split("|")), tag["place"])
            .when(following["level"] == tag["level"], following["place"])
            .otherwise(F.size(pieces))
        )
        return F.struct(tag["place"].alias("start"), end.alias("end"))

    by_name = F.sort_array(F.transform(pieces, describe))
    ranked = F.transform(by_name, lambda tag, rank: tag.withField("rank", rank))
    located = let(
        ranked, lambda tags: F.concat(with_depths(tags, False), with_depths(tags, True))
    )
    return let(
        F.sort_array(located),
        lambda tags: F.transform(
            tags, lambda tag, index: span(tag, F.get(tags, index + 1))
        ),
    )


def _find_next_spans(outers: Column, inners: Column) -> Column:
    """For each of the sorted outer spans, the first of the sorted inner ones that starts later."""

    def pick(candidates: Column) -> Column:
        # Merged, an outer span (odd) lies behind as many inner ones as its place exceeds its rank.
        evens = F.transform(candidates, lambda span: 2 * span["start"])
        odds = F.transform(outers, lambda span: 2 * span["start"] + 1)
        merged = F.sort_array(F.concat(evens, odds))
        places = F.array_compact(
            F.transform(merged, lambda key, at: F.when(key % 2 == 1, at))
        )
        return F.transform(places, lambda place, rank: F.get(candidates, place - rank))

    return let(inners, pick)


def _inner_markup(pieces: Column, start: Column, end: Column) -> Column:
    own = F.transform(F.sequence(start, end - 1), lambda place: pieces[place])
    inner = F.regexp_replace(F.array_join(own, ""), rf"\A{_ANY_TAG}", "")
    return F.when(end > start, inner).otherwise("")
