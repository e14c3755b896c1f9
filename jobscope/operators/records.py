"""Per-record views of archive records: fields, headers, HTML, text, JSON, quality.

The stored record keeps its WARC and HTTP header lines as arrays of
name/value pairs and its body as bytes. These operators turn them into maps,
typed fields, decoded HTML and plain text, one projection stage at a time so
that expensive expressions are evaluated once per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions import html as H
from jobscope.functions import records as R


def warc_type_of(record_headers: Column) -> Column:
    """WARC-Type value (name matched case-insensitively), lower-cased, without building a map."""
    values = F.transform(F.filter(record_headers, lambda h: F.lower(h["name"]) == "warc-type"), lambda h: h["value"])
    return F.when(F.size(values) > 0, F.lower(F.array_join(values, ", ")))


def response_records(records: DataFrame) -> DataFrame:
    """Only the response records (WARC-Type response)."""
    return records.where(warc_type_of(F.col("record_headers")) == "response")


def _fields(records: DataFrame, header: str | None = None) -> DataFrame:
    """All typed fields of each record, header maps built once."""
    maps = records.select(
        "record_id", "http_status_line",
        R.header_map(F.col("record_headers")).alias("record_headers"),
        R.header_map(F.col("http_headers")).alias("http_headers"))
    typed = maps.select(
        "record_id", "record_headers", "http_headers", "http_status_line",
        F.lower(R.header_value(F.col("record_headers"), "WARC-Type")).alias("warc_type"))
    cols = [
        "record_id", "warc_type",
        R.header_value(F.col("record_headers"), "WARC-Target-URI").alias("url"),
        R.warc_timestamp(R.header_value(F.col("record_headers"), "WARC-Date")).alias("warc_date"),
        R.status_code(F.col("http_status_line"), F.col("warc_type")).alias("status"),
        R.mime_type(R.header_value(F.col("http_headers"), "Content-Type")).alias("mime"),
        "record_headers", "http_status_line", "http_headers"]
    if header is not None:
        cols.append(R.header_value(F.col("record_headers"), header).alias("header"))
    return typed.select(*cols)


def record_fields(records: DataFrame, header: str = "WARC-Payload-Digest") -> DataFrame:
    """Type, target URL, date, status, MIME type and WARC headers of every record."""
    return _fields(records, header).select("record_id", "warc_type", "url", "warc_date", "status", "mime",
                                           "record_headers", "header")


def http_fields(records: DataFrame, header: str = "Content-Type") -> DataFrame:
    """HTTP status line and header map of every record, plus one header by name."""
    maps = records.select("record_id", "http_status_line", R.header_map(F.col("http_headers")).alias("http_headers"))
    return maps.select("record_id", "http_status_line", "http_headers",
                       R.header_value(F.col("http_headers"), header).alias("header"))


def content_type_of(http_headers: Column) -> Column:
    """The Content-Type value from raw HTTP header lines, repeated values joined by ', '."""
    values = F.transform(F.filter(http_headers, lambda h: F.lower(h["name"]) == "content-type"),
                         lambda h: h["value"])
    return F.when(F.size(values) > 0, F.array_join(values, ", "))


def html_column(payload: Column, http_headers: Column) -> Column:
    """Payload decoded to HTML by the declared charset (see functions.records.decode_payload)."""
    return R.decode_payload(payload, R.declared_charset(content_type_of(http_headers)))


def payload_html(records: DataFrame) -> DataFrame:
    """Every record's payload as an HTML string; '' when there is no payload."""
    return records.select("record_id",
                                          html_column(F.col("payload"), F.col("http_headers")).alias("html"))


def with_text(df: DataFrame, html: str = "html", keep: list[str] | None = None, sep: str = " ") -> DataFrame:
    """Add title, body_text and text from an HTML column, in staged projections."""
    keep = keep if keep is not None else [c for c in df.columns if c != html]
    raw = df.select(*keep, H.element_content(F.col(html), "title").alias("_title_raw"),
                    H.body_content(F.col(html)).alias("_body_raw"))
    stripped = raw.select(*keep, H.strip_markup(F.col("_title_raw")).alias("_title_s"),
                          H.strip_markup(F.col("_body_raw")).alias("_body_s"))
    text = stripped.select(*keep, H.finish_text(F.col("_title_s")).alias("title"),
                           H.finish_text(F.col("_body_s")).alias("body_text"))
    return text.select(*keep, "title", "body_text", H.join_text(F.col("title"), F.col("body_text"), sep).alias("text"))


def page_text(records: DataFrame, sep: str = " ") -> DataFrame:
    """Title and tag-free body text of each response record, joined by sep."""
    html = payload_html(response_records(records))
    return with_text(html, keep=["record_id"], sep=sep)


def first_element(records: DataFrame, tag: str = "body") -> DataFrame:
    """HTML of the first element with the given tag in each response record (NULL if none)."""
    html = payload_html(response_records(records))
    return html.select("record_id", H.first_element(F.col("html"), tag).alias("element"))


def _utc_iso(ts: Column) -> Column:
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    whole = F.date_trunc("second", utc) == utc
    return (F.when(whole, F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
            .otherwise(F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")))


def record_json(records: DataFrame, pretty: bool = False) -> DataFrame:
    """One JSON document per record with its fields and header maps; NULLs as JSON null."""
    f = _fields(records.select("record_id", "record_headers", "http_status_line", "http_headers"))
    doc = F.struct(
        "record_id", "warc_type", "url", _utc_iso(F.col("warc_date")).alias("warc_date"), "status", "mime",
        "record_headers", "http_status_line", "http_headers")
    opts = {"ignoreNullFields": "false", "pretty": "true" if pretty else "false"}
    return f.select("record_id", F.to_json(doc, opts).alias("json"))


def quality_columns(records: DataFrame) -> DataFrame:
    """Add error and truncated_reason to response records.

    error is 'unreadable' when the status line or payload is missing, else
    'truncated' when a WARC-Truncated header exists or the payload is shorter
    than the HTTP Content-Length, else NULL.
    """
    resp = response_records(records)
    trunc_values = F.transform(F.filter(F.col("record_headers"), lambda h: F.lower(h["name"]) == "warc-truncated"),
                               lambda h: h["value"])
    length_values = F.transform(F.filter(F.col("http_headers"), lambda h: F.lower(h["name"]) == "content-length"),
                                lambda h: h["value"])
    declared = F.trim(F.array_join(length_values, ", ")).try_cast("bigint")
    truncated = (F.coalesce(F.size(trunc_values) > 0, F.lit(False))
                 | F.coalesce(F.octet_length(F.col("payload")) < declared, F.lit(False)))
    error = (F.when(F.col("http_status_line").isNull() | F.col("payload").isNull(), F.lit("unreadable"))
             .when(truncated, F.lit("truncated")))
    reason = F.when(F.size(trunc_values) > 0, F.array_join(trunc_values, ", "))
    return resp.withColumns({"error": error, "truncated_reason": reason})


def record_quality_check(records: DataFrame) -> DataFrame:
    """Per response record: error ('unreadable', 'truncated' or NULL) and the truncation reason."""
    return quality_columns(records).select("record_id", "error", "truncated_reason")
