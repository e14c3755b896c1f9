"""HTML to text with regular expressions, as built-in column expressions.

This is not an HTML5 parser. It takes the first title and the first body,
removes scripts, styles and comments, turns other tags into spaces, decodes a
fixed set of entities in one pass and collapses whitespace. Everything runs in
the JVM, so text extraction scales with the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entities decoded; any other entity is kept as written. &amp may lack its ';'.
NAMED_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&nbsp;": " ", "&amp;": "&", "&amp": "&"}
ENTITY_PATTERN = r"&(?:amp;?|lt;|gt;|quot;|nbsp;|#[0-9]{1,8};|#[xX][0-9a-fA-F]{1,8};)"

_SCRIPT_STYLE = r"(?is)<(script|style)(?:\s[^>]*)?>.*?(?:</\1\s*>|\z)"
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_TAG = r"<[^>]*>"
_SPACE = r"(?U)\s+"


def _hex_byte(v: Column) -> Column:
    return F.lpad(F.hex(v), 2, "0")


def codepoint_to_string(cp: Column) -> Column:
    """The character of a Unicode code point, via its UTF-8 bytes; U+FFFD if invalid."""
    cp = cp.cast("long")

    def cont(shift: int) -> Column:
        return _hex_byte(F.shiftright(cp, shift).bitwiseAND(0x3F).bitwiseOR(0x80))

    one = _hex_byte(cp)
    two = F.concat(_hex_byte(F.shiftright(cp, 6).bitwiseOR(0xC0)), cont(0))
    three = F.concat(_hex_byte(F.shiftright(cp, 12).bitwiseOR(0xE0)), cont(6), cont(0))
    four = F.concat(_hex_byte(F.shiftright(cp, 18).bitwiseOR(0xF0)), cont(12), cont(6), cont(0))
    valid = (cp >= 0) & (cp <= 0x10FFFF) & ~((cp >= 0xD800) & (cp <= 0xDFFF))
    hexed = (F.when(~valid, F.lit("EFBFBD")).when(cp < 0x80, one).when(cp < 0x800, two)
             .when(cp < 0x10000, three).otherwise(four))
    return F.unhex(hexed).cast("string")


def _entity_with_codepoint(e: Column) -> Column:
    is_hex = e.startswith("&#x") | e.startswith("&#X")
    digits = F.regexp_extract(e, r"^&#[xX]?([0-9a-fA-F]+);$", 1)
    cp = F.when(is_hex, F.conv(digits, 16, 10)).otherwise(digits).cast("long")
    return F.struct(e.alias("e"), F.when(e.startswith("&#"), cp).alias("cp"))


def _decode_entity(s: Column) -> Column:
    e, cp = s["e"], s["cp"]
    expr = F.when(cp.isNotNull(), codepoint_to_string(cp))
    for k, v in NAMED_ENTITIES.items():
        expr = expr.when(e == k, F.lit(v))
    return expr.otherwise(e)


def decode_entities(text: Column) -> Column:
    """Decode &amp; (also without ';'), &lt;, &gt;, &quot;, &nbsp; and numeric references in one pass.

    With numeric references present, the text is split at entities and
    rejoined with each entity decoded, so a decoded '&' is never decoded
    again. Without them the same result comes from plain replacements, with
    &amp last so that its '&' cannot start another entity.
    """
    pieces = F.split(text, ENTITY_PATTERN, -1)
    ents = F.regexp_extract_all(text, F.lit(ENTITY_PATTERN), 0)
    decoded = F.transform(F.transform(ents, _entity_with_codepoint), _decode_entity)
    joined = F.array_join(
        F.transform(pieces, lambda p, i: F.concat(p, F.coalesce(F.try_element_at(decoded, i + 1), F.lit("")))), "")
    plain = text
    for k, v in NAMED_ENTITIES.items():
        if not k.startswith("&amp"):
            plain = F.replace(plain, F.lit(k), F.lit(v))
    plain = F.regexp_replace(plain, "&amp;?", "&")
    return F.when(~text.contains("&"), text).when(text.contains("&#"), joined).otherwise(plain)


def strip_markup(fragment: Column) -> Column:
    """An HTML fragment without scripts, styles and comments, other tags turned into spaces."""
    # One pass, so that a script tag within a comment, or the other way round, opens nothing.
    s = F.regexp_replace(fragment, f"{_SCRIPT_STYLE}|{_COMMENT}", "")
    return F.regexp_replace(s, _TAG, " ")


def finish_text(stripped: Column) -> Column:
    """Entities decoded, whitespace runs collapsed to one space, ends trimmed.

    Give it a column reference (the output of strip_markup in an earlier
    projection): it reads its input three times.
    """
    return F.trim(F.regexp_replace(decode_entities(stripped), _SPACE, " "))


def clean_fragment(fragment: Column) -> Column:
    """Text of an HTML fragment: no scripts, styles, comments or tags; entities decoded; spaces collapsed."""
    return finish_text(strip_markup(fragment))


def _start_tag(tag: str) -> str:
    return rf"<{re.escape(tag)}(?:\s[^>]*)?>"


def element_content(html: Column, tag: str) -> Column:
    """Raw content of the first element with this tag up to its end tag ('' if none)."""
    return F.regexp_extract(html, rf"(?is){_start_tag(tag)}(.*?)</{re.escape(tag)}\s*>", 1)


def body_content(html: Column) -> Column:
    """Raw content after the first body start tag, up to the next '</body>' or the end ('' if no body).

    Pieces are split off, not cut by position: regex positions count UTF-16
    units and substrings count characters, which differ after an emoji.
    """
    after = F.get(F.split(html, rf"(?i){_start_tag('body')}", 2), F.lit(1))
    return F.coalesce(F.get(F.split(after, "(?i)</body>", 2), F.lit(0)), F.lit(""))


def page_title(html: Column) -> Column:
    return clean_fragment(element_content(html, "title"))


def page_body_text(html: Column) -> Column:
    return clean_fragment(body_content(html))


def join_text(title: Column, body_text: Column, sep: str = " ") -> Column:
    """Title and body text joined by sep; no separator when either is empty."""
    return F.concat_ws(sep, F.nullif(title, F.lit("")), F.nullif(body_text, F.lit("")))


def first_element(html: Column, tag: str = "body") -> Column:
    """HTML of the first element with this tag, start tag through the next end tag (or the end).

    Tag names match case-insensitively; NULL when there is no such start tag.
    """
    t = re.escape(tag)
    pattern = rf"(?is)({_start_tag(tag)}.*?(?:</{t}\s*>|\z))"
    return F.when(html.rlike(rf"(?is){_start_tag(tag)}"), F.regexp_extract(html, pattern, 1))
