"""Column expressions for extracting links, following the HTML standard's tokenization rules.

A single regex consumes each comment, tag and raw-text element in turn, so their contents are not
mistaken for links. Its subpatterns never backtrack, so matching takes linear time on any page.
"""

import html
import html.entities
import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from linkloom.functions.values import bind

# Elements whose content is parsed as text, even if it looks like markup.
RAW_TEXT_ELEMENTS = "iframe|noembed|noframes|script|style|textarea|title|xmp"

_SPACE = r"\t\n\f\r "
_NAME_END = rf"(?=[{_SPACE}/>])"
_EQUALS = rf"[{_SPACE}]*+=[{_SPACE}]*+"
_VALUE = rf"""(?>"[^"]*+"?|'[^']*+'?|[^{_SPACE}>]*+)"""
_ATTRIBUTE = rf"[{_SPACE}/]*+[^>][^{_SPACE}/>=]*+(?:{_EQUALS}{_VALUE})?+"
_REST_OF_TAG = rf"(?:{_ATTRIBUTE})*+[{_SPACE}/]*+"
_HREF = rf"[{_SPACE}/]*+href(?=[{_SPACE}/>=])"
MARKUP_PATTERN = "(?is)" + "|".join(
    [
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        rf"(<(?:a|base){_NAME_END}{_REST_OF_TAG}>)",
        rf"<({RAW_TEXT_ELEMENTS}){_NAME_END}{_REST_OF_TAG}.*?(?=</\2{_NAME_END}|\z)",
        rf"</?[a-z][^{_SPACE}/>]*+{_REST_OF_TAG}",
        r"<[!?/][^>]*+",
    ]
)
FIRST_HREF_PATTERN = (
    rf"(?i)^<[a-z]++(?:(?!{_HREF}){_ATTRIBUTE})*+{_HREF}(?:{_EQUALS}({_VALUE}))?"
)
# In attributes, a named entity with no semicolon is not decoded before `=`, as in `?a=1&copy=2`.
CHAR_REFERENCE_PATTERN = r"^&(#[0-9]++;?|#[xX][0-9A-Fa-f]++;?|[A-Za-z0-9]++(?:;|(?!=)))"


def extract_link_tags(page: Column) -> Column:
    """Extract a page's `<a>` and `<base>` start tags in document order."""
    return array_remove(regexp_extract_all(page, lit(MARKUP_PATTERN), 1), "")


def extract_hrefs(tags: Column, element: str) -> Column:
    """Extract decoded `href` values for `element` (`a` or `base`) from `extract_link_tags` output."""

    def extract_href(tag: Column) -> Column:
        raw_href = regexp_extract(tag, FIRST_HREF_PATTERN, 1)
        return bind(
            regexp_replace(raw_href, r"""(?s)^(["'])(.*)\1\z""", "$2"),
            _decode_char_references,
        )

    href_tags = F.filter(
        tags, lambda tag: tag.ilike(f"<{element}%") & tag.rlike(FIRST_HREF_PATTERN)
    )
    return transform(href_tags, extract_href)


def _decode_char_references(value: Column) -> Column:
    def decode_part(part: Column) -> Column:
        def replace_entity(entity: Column) -> Column:
            decoded = when(
                entity.startswith("#"),
                bind(_parse_code_point(entity), _code_point_to_char),
            )
            decoded = decoded.when(
                entity != "", _map_lookup(html.entities.html5, entity)
            )
            return coalesce(concat(decoded, substr(part, length(entity) + 2)), part)

        return bind(regexp_extract(part, CHAR_REFERENCE_PATTERN, 1), replace_entity)

    parts = transform(split(value, "(?=&)"), decode_part)
    return when(value.contains("&"), array_join(parts, "")).otherwise(value)


def _parse_code_point(entity: Column) -> Column:
    digits = regexp_extract(entity, "^#[xX]?0*([0-9A-Fa-f]+)", 1)
    code_point = when(entity.ilike("#x%"), conv(digits, 16, 10)).otherwise(digits)
    return when(length(digits) < 8, code_point.cast("int"))


def _code_point_to_char(point: Column) -> Column:
    # HTML interprets numeric references in this range as Windows-1252 characters.
    cp1252_chars = {code: html.unescape(f"&#{code};") for code in range(0x80, 0xA0)}
    is_valid = point.between(1, 0x10FFFF) & ~point.between(0xD800, 0xDFFF)
    decoded = when(is_valid, decode(unhex(lpad(F.hex(point), 8, "0")), "UTF-32"))
    return coalesce(_map_lookup(cp1252_chars, point.cast("string")), decoded, lit("�"))


def _map_lookup(mapping: dict, key: Column) -> Column:
    return try_element_at(
        from_json(lit(json.dumps(mapping)), "MAP<STRING, STRING>"), key
    )
