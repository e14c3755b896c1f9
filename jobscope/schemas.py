"""Declared schemas of the URL index, the archive records and derived layouts."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

# The URL index: 31 nullable columns in this order.
INDEX_SCHEMA = T.StructType(
    [
        T.StructField("url_surtkey", _S),
        T.StructField("url", _S),
        T.StructField("url_host_name", _S),
        T.StructField("url_host_tld", _S),
        T.StructField("url_host_2nd_last_part", _S),
        T.StructField("url_host_3rd_last_part", _S),
        T.StructField("url_host_4th_last_part", _S),
        T.StructField("url_host_5th_last_part", _S),
        T.StructField("url_host_registry_suffix", _S),
        T.StructField("url_host_registered_domain", _S),
        T.StructField("url_host_private_suffix", _S),
        T.StructField("url_host_private_domain", _S),
        T.StructField("url_protocol", _S),
        T.StructField("url_port", T.IntegerType()),
        T.StructField("url_path", _S),
        T.StructField("url_query", _S),
        T.StructField("fetch_time", T.TimestampType()),
        T.StructField("fetch_status", T.ShortType()),
        T.StructField("fetch_redirect", _S),
        T.StructField("content_digest", _S),
        T.StructField("content_mime_type", _S),
        T.StructField("content_mime_detected", _S),
        T.StructField("content_charset", _S),
        T.StructField("content_languages", _S),
        T.StructField("content_truncated", _S),
        T.StructField("warc_filename", _S),
        T.StructField("warc_record_offset", T.IntegerType()),
        T.StructField("warc_record_length", T.IntegerType()),
        T.StructField("warc_segment", _S),
        T.StructField("crawl", _S),
        T.StructField("subset", _S),
    ]
)

INDEX_COLUMNS: list[str] = [f.name for f in INDEX_SCHEMA.fields]

# The month layout of the job index adds two partition columns.
MONTHLY_INDEX_SCHEMA = T.StructType(
    INDEX_SCHEMA.fields
    + [T.StructField("fetch_year", T.IntegerType()), T.StructField("fetch_month", T.IntegerType())]
)

# The 11 pointer columns kept by the job-segment filter, in this order.
POINTER_COLUMNS: list[str] = [
    "url_surtkey",
    "fetch_time",
    "url",
    "content_mime_type",
    "fetch_status",
    "content_digest",
    "fetch_redirect",
    "warc_segment",
    "warc_record_length",
    "warc_record_offset",
    "warc_filename",
]

HEADER_LINES = T.ArrayType(T.StructType([T.StructField("name", _S), T.StructField("value", _S)]))

# Archive records as stored: one row per WARC record.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", _S),
        T.StructField("warc_filename", _S),
        T.StructField("warc_record_offset", T.LongType()),
        T.StructField("warc_record_length", T.LongType()),
        T.StructField("record_headers", HEADER_LINES),
        T.StructField("http_status_line", _S),
        T.StructField("http_headers", HEADER_LINES),
        T.StructField("payload", T.BinaryType()),
    ]
)

# Archive records as read from archive files: the columns of stored records and what reading adds.
ARCHIVE_SCHEMA = T.StructType(
    [
        *RECORD_SCHEMA.fields,
        T.StructField("warc_type", _S),
        T.StructField("payload_digest", _S),
        T.StructField("error", _S),
    ]
)

# Hand labels of archive records.
LABEL_SCHEMA = T.StructType(
    [
        T.StructField("record_id", _S),
        T.StructField("is_job_ad", T.BooleanType()),
        T.StructField("is_tech_job", T.BooleanType()),
        T.StructField("is_entry_level", T.BooleanType()),
    ]
)

CALENDAR_SCHEMA = T.StructType([T.StructField("crawl", _S), T.StructField("month_label", _S)])

# Daily word counts as stored between the word-count and trend jobs.
DAILY_WORDS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("word", _S),
        T.StructField("count", T.LongType()),
    ]
)
