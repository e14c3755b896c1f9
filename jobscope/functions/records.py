"""Column expressions over archive records: header maps, status, MIME type, charset.

All are built-in expressions, so they run inside generated code and are
pruned when a query does not use them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Charset names (lower case) decoded as ISO-8859-1 and as windows-1252.
LATIN1_NAMES = ("iso-8859-1", "iso8859-1", "iso_8859-1", "latin1", "latin-1", "l1", "iso-ir-100", "cp819")
CP1252_NAMES = ("windows-1252", "cp1252", "x-cp1252", "win-1252")

# windows-1252 differs from ISO-8859-1 only in bytes 0x80-0x9F. These are its
# characters for those 32 bytes, from the standard codec; the five bytes it
# leaves undefined become U+FFFD.
_C1_BYTES = bytes(range(0x80, 0xA0))
LATIN1_C1 = _C1_BYTES.decode("latin-1")
CP1252_C1 = _C1_BYTES.decode("cp1252", errors="replace")


def header_map(lines: Column) -> Column:
    """Header lines (array of name/value structs) as a map.

    Names are lower-cased; the values of a name repeated in one record are
    joined by ', ' in order of appearance. No lines give an empty map.
    """
    names = F.transform(lines["name"], lambda n: F.lower(n))
    keys = F.array_distinct(F.array_compact(names))
    # Without repeated names, names and values pair up; looking each name up in all lines costs far more.
    single = F.transform(lines["value"], lambda v: F.coalesce(v, F.lit("")))
    joined = F.transform(keys, lambda k: F.array_join(F.filter(lines, lambda h: F.lower(h["name"]) == k)["value"], ", "))
    headers = F.when(F.size(keys) == F.size(lines), F.map_from_arrays(names, single)).otherwise(F.map_from_arrays(keys, joined))
    return F.coalesce(headers, F.create_map().cast("map<string,string>"))


def header_value(headers: Column, name: str) -> Column:
    """One header's value from a header map, matched case-insensitively; NULL if absent."""
    return F.try_element_at(headers, F.lit(name.lower()))


def status_code(status_line: Column, warc_type: Column) -> Column:
    """The integer second field of a response's HTTP status line, else NULL."""
    code = F.regexp_extract(status_line, r"^\S+\s+(\d+)", 1).try_cast("int")
    return F.when(warc_type == "response", code)


def mime_type(content_type: Column) -> Column:
    """Content-Type up to the first ';', trimmed and lower-cased; NULL if absent or empty."""
    return F.nullif(F.lower(F.trim(F.split_part(content_type, F.lit(";"), F.lit(1)))), F.lit(""))


def warc_timestamp(value: Column) -> Column:
    """A WARC-Date (ISO-8601 UTC) as a timestamp; NULL if absent or unparseable."""
    v = F.trim(value)
    return F.coalesce(
        F.try_to_timestamp(v, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
        F.try_to_timestamp(v, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")),
        F.try_to_timestamp(v, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
    )


def declared_charset(content_type: Column) -> Column:
    """The charset parameter of a Content-Type value, lower-cased; quotes and spaces ignored."""
    raw = F.regexp_extract(content_type, r"""(?i)charset\s*=\s*["']?\s*([^;,"'\s]+)""", 1)
    return F.nullif(F.lower(raw), F.lit(""))


def decode_payload(payload: Column, charset: Column) -> Column:
    """Payload bytes as text by the declared charset.

    ISO-8859-1 and windows-1252 are decoded as such (windows-1252 as
    ISO-8859-1 with its 32 differing characters translated); anything else
    as UTF-8, where each malformed sequence becomes U+FFFD instead of
    failing. A NULL payload gives the empty string.
    """
    latin = F.decode(payload, "ISO-8859-1")
    cp1252 = F.translate(latin, LATIN1_C1, CP1252_C1)
    utf8 = F.make_valid_utf8(payload.cast("string"))
    return (F.when(payload.isNull(), F.lit(""))
            .when(charset.isin(*LATIN1_NAMES), latin)
            .when(charset.isin(*CP1252_NAMES), cp1252)
            .otherwise(utf8))
