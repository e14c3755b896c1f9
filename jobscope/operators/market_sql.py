"""Check SQL (DuckDB dialect) for the index-side questions, over tables registered as views.

Each constant states in plain SQL what the matching operator computes, so a
test can run it on DuckDB over the same Parquet tables and compare. They are
written independently of the Spark code: equality tests, LIKE-free substring
tests, RE2 splitting and UTC calendar parts of TIMESTAMPTZ values.
"""

from __future__ import annotations

from jobscope.vocab import TECH_TERMS

_TERMS = ", ".join("'" + t + "'" for t in TECH_TERMS)

TECH_JOB_ADS = f"""
SELECT * FROM url_index
WHERE subset = 'warc' AND content_languages = 'eng' AND url_host_tld = 'com'
  AND fetch_status = 200 AND content_mime_type = 'text/html'
  AND (contains(url_path, 'job') OR contains(url_path, 'career'))
  AND list_has_any(string_split_regex(lower(url_path), '[/_%\\-?=()&+.]'), [{_TERMS}])
"""

_ADS = f"WITH ads AS ({TECH_JOB_ADS})\n"
_DAY = "CAST(timezone('UTC', fetch_time) AS DATE)"

PAGE_FILTER = """
SELECT * FROM url_index
WHERE subset = 'warc' AND content_languages = 'eng' AND url_host_tld = 'com'
  AND fetch_status = 200 AND content_mime_type = 'text/html'
"""

JOB_PATH_FILTER = "SELECT * FROM url_index WHERE contains(url_path, 'job') OR contains(url_path, 'career')"

TECH_TERM_FILTER = f"""
SELECT * FROM url_index
WHERE list_has_any(string_split_regex(lower(url_path), '[/_%\\-?=()&+.]'), [{_TERMS}])
"""

JOB_SEGMENT_FILTER = """
SELECT url_surtkey, fetch_time, url, content_mime_type, fetch_status, content_digest, fetch_redirect,
       warc_segment, warc_record_length, warc_record_offset, warc_filename
FROM url_index
WHERE subset = 'warc' AND content_languages = 'eng'
  AND (contains(url_path, '/job/') OR contains(url_path, '/jobs/')
       OR contains(url_path, '/career/') OR contains(url_path, '/careers/'))
"""

CRAWL_FILTER_2023_39 = "SELECT * FROM url_index WHERE crawl = 'CC-MAIN-2023-39' AND subset = 'warc'"

INDEX_SCAN = "SELECT * FROM url_index"

POSTINGS_BY_MONTH = _ADS + f"""
SELECT CAST(year({_DAY}) AS INTEGER) AS fetch_year, CAST(month({_DAY}) AS INTEGER) AS fetch_month,
       count(*) AS count
FROM ads GROUP BY 1, 2 ORDER BY 1, 2
"""

POSTINGS_BY_QUARTER = _ADS + f"""
SELECT CAST(year({_DAY}) AS INTEGER) AS fetch_year, CAST(quarter({_DAY}) AS INTEGER) AS fetch_quarter,
       count(*) AS count
FROM ads GROUP BY 1, 2 ORDER BY 1, 2
"""

DAILY_POSTINGS = _ADS + f"SELECT {_DAY} AS fetch_date, count(*) AS count FROM ads GROUP BY 1 ORDER BY 1"

DAILY_POSTINGS_BY_KEYWORD = _ADS + f"""
SELECT k.keyword, {_DAY} AS fetch_date, count(*) AS count
FROM ads JOIN (VALUES ('data'), ('developer'), ('web')) AS k(keyword) ON contains(ads.url_path, k.keyword)
GROUP BY 1, 2 ORDER BY 1, 2
"""

_LANG = """
  CAST(coalesce(sum(CASE WHEN contains(lower(url), 'java') AND NOT contains(lower(url), 'javascript')
                         THEN 1 ELSE 0 END), 0) AS BIGINT) AS java,
  CAST(coalesce(sum(CASE WHEN contains(lower(url), 'python') THEN 1 ELSE 0 END), 0) AS BIGINT) AS python,
  CAST(coalesce(sum(CASE WHEN contains(lower(url), 'scala') THEN 1 ELSE 0 END), 0) AS BIGINT) AS scala,
  CAST(coalesce(sum(CASE WHEN contains(lower(url), 'matlab') THEN 1 ELSE 0 END), 0) AS BIGINT) AS matlab,
  CAST(coalesce(sum(CASE WHEN contains(lower(url), 'sql') THEN 1 ELSE 0 END), 0) AS BIGINT) AS sql
"""

LANGUAGE_COUNTS = _ADS + f"SELECT {_LANG} FROM ads"

LANGUAGE_TREND_BY_MONTH = _ADS + f"""
SELECT CAST(year({_DAY}) AS INTEGER) AS fetch_year, CAST(month({_DAY}) AS INTEGER) AS fetch_month, {_LANG}
FROM ads GROUP BY 1, 2 ORDER BY 1, 2
"""

DISTINCT_POSTERS = _ADS + """
SELECT crawl, count(*) AS posters
FROM (SELECT DISTINCT crawl, url_host_2nd_last_part FROM ads) GROUP BY crawl
"""

INFREQUENT_POSTERS = _ADS + """
SELECT crawl, url_host_2nd_last_part AS poster, count(url_host_2nd_last_part) AS total
FROM ads GROUP BY 1, 2 HAVING count(url_host_2nd_last_part) <= 3
"""

INFREQUENT_POSTER_SHARE = _ADS + """
, per AS (SELECT crawl, url_host_2nd_last_part AS poster, count(url_host_2nd_last_part) AS total
          FROM ads GROUP BY 1, 2)
SELECT p.crawl, coalesce(c.month_label, p.crawl) AS month,
       100.0 * CAST(sum(CASE WHEN total <= 3 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS pct_infrequent
FROM per p LEFT JOIN crawl_calendar c ON c.crawl = p.crawl
GROUP BY p.crawl, c.month_label
"""

TOP_POSTERS = _ADS + """
SELECT url_host_name, count(*) AS count FROM ads GROUP BY 1 ORDER BY count DESC, url_host_name LIMIT 20
"""

TOP_COMPANIES = _ADS + """
SELECT url_host_2nd_last_part AS company, count(*) AS count FROM ads
WHERE url_host_2nd_last_part IS NOT NULL GROUP BY 1 ORDER BY count DESC, company LIMIT 3
"""

TOP_POSTERS_BY_CRAWL = _ADS + """
SELECT crawl, CAST(rank AS INTEGER) AS rank, url_host_name, count FROM (
  SELECT crawl, url_host_name, count(*) AS count,
         row_number() OVER (PARTITION BY crawl ORDER BY count(*) DESC, url_host_name) AS rank
  FROM ads GROUP BY 1, 2)
WHERE rank <= 20
"""

REPEAT_CAPTURE_REPORT = _ADS + """
SELECT crawl, count(*) AS ads, count(DISTINCT url) AS distinct_urls,
       count(DISTINCT content_digest) AS distinct_digests,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ads a2 WHERE a2.crawl = ads.crawl)) AS exact_repeats
FROM ads GROUP BY crawl
"""

DISTINCT_ADS_BY_MONTH = _ADS + f"""
SELECT CAST(year({_DAY}) AS INTEGER) AS fetch_year, CAST(month({_DAY}) AS INTEGER) AS fetch_month,
       count(*) AS captures, count(DISTINCT url) AS urls
FROM ads GROUP BY 1, 2 ORDER BY 1, 2
"""

INDEX_SAMPLE = _ADS + """
SELECT * FROM ads ORDER BY url, fetch_time, warc_filename, warc_record_offset LIMIT 1000
"""

MONTHLY_JOB_INDEX = _ADS + f"""
SELECT *, CAST(year({_DAY}) AS INTEGER) AS fetch_year, CAST(month({_DAY}) AS INTEGER) AS fetch_month FROM ads
"""

JOB_TRENDS = _ADS + f"""
SELECT 'all' AS series, {_DAY} AS fetch_date, count(*) AS count FROM ads GROUP BY 1, 2
UNION ALL
SELECT k.keyword AS series, {_DAY} AS fetch_date, count(*) AS count
FROM ads JOIN (VALUES ('data'), ('developer'), ('web')) AS k(keyword) ON contains(ads.url_path, k.keyword)
GROUP BY 1, 2
"""

POSTER_COUNTS = _ADS + """
SELECT crawl, url_host_2nd_last_part AS poster, count(*) AS ads FROM ads GROUP BY 1, 2
"""

CDX_PROJECTION = _ADS + """
SELECT url_surtkey AS surtUrl, strftime(timezone('UTC', fetch_time), '%Y-%m-%d %H:%M:%S') AS timestamp,
       url AS originalUrl, content_mime_type AS mime, CAST(fetch_status AS INTEGER) AS status,
       content_digest AS digest, fetch_redirect AS redirectUrl, '-' AS meta,
       CAST(warc_record_length AS BIGINT) AS compressedSize,
       [CAST(warc_record_offset AS VARCHAR), warc_filename] AS additionalFields
FROM ads
"""

LIKE_FOR_LIKE_GROWTH = _ADS + """
, crawls AS (SELECT crawl, lead(crawl) OVER (ORDER BY crawl) AS next_crawl FROM (SELECT DISTINCT crawl FROM url_index)),
seen AS (SELECT crawl, url_host_name AS host, count(*) AS captures FROM url_index WHERE subset = 'warc' GROUP BY 1, 2),
hits AS (SELECT crawl, url_host_name AS host, count(*) AS ads FROM ads GROUP BY 1, 2),
hosts AS (SELECT seen.*, coalesce(hits.ads, 0) AS ads FROM seen LEFT JOIN hits USING (crawl, host))
SELECT c.crawl, c.next_crawl, count(*) AS hosts, sum(a.captures)::BIGINT AS captures, sum(a.ads)::BIGINT AS ads,
       sum(b.captures)::BIGINT AS next_captures, sum(b.ads)::BIGINT AS next_ads,
       CASE WHEN sum(a.ads) > 0 THEN (sum(b.ads) / sum(b.captures)) / (sum(a.ads) / sum(a.captures)) END AS growth
FROM crawls c JOIN hosts a ON a.crawl = c.crawl JOIN hosts b ON b.crawl = c.next_crawl AND b.host = a.host
GROUP BY 1, 2 ORDER BY 1
"""

AD_HISTORY = _ADS + """
, places AS (
  SELECT url, fetch_time, content_digest, min({'f': warc_filename, 'o': warc_record_offset}) AS place FROM ads GROUP BY 1, 2, 3),
marked AS (
  SELECT *, row_number() OVER w AS n, lag(content_digest) OVER w AS before FROM places
  WINDOW w AS (PARTITION BY url ORDER BY fetch_time, content_digest NULLS FIRST)),
starts AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY n)::INT AS version, lead(n) OVER (PARTITION BY url ORDER BY n) AS next_n
  FROM marked WHERE n = 1 OR content_digest IS DISTINCT FROM before)
SELECT s.url, s.version, s.content_digest, s.fetch_time AS valid_from,
       (SELECT m.fetch_time FROM marked m WHERE m.url = s.url AND m.n = s.next_n) AS valid_to,
       (SELECT max(m.fetch_time) FROM marked m WHERE m.url = s.url AND m.n >= s.n AND (s.next_n IS NULL OR m.n < s.next_n)) AS last_seen,
       s.place.f AS warc_filename, s.place.o AS warc_record_offset
FROM starts s
"""

_JUDGED = f"""
WITH labelled AS (
  SELECT record_id, bool_and(is_tech_job) AS tech FROM ad_labels WHERE is_tech_job IS NOT NULL
  GROUP BY record_id HAVING count(DISTINCT is_tech_job) = 1),
judged AS (
  SELECT DISTINCT r.record_id, l.tech, i.url_path,
         coalesce(i.subset = 'warc' AND i.content_languages = 'eng' AND i.url_host_tld = 'com' AND i.fetch_status = 200
           AND i.content_mime_type = 'text/html', false) AS page,
         coalesce(contains(i.url_path, 'job') OR contains(i.url_path, 'career'), false) AS path,
         coalesce(list_has_any(string_split_regex(lower(i.url_path), '[/_%\\-?=()&+.]'), [{_TERMS}]), false) AS term
  FROM warc_records r JOIN labelled l USING (record_id)
  JOIN url_index i ON i.warc_filename = r.warc_filename AND i.warc_record_offset = r.warc_record_offset
  WHERE len(list_filter(r.record_headers, lambda h: lower(h.name) = 'warc-type' AND lower(h.value) = 'response')) > 0)
"""

JOB_FILTER_ACCURACY = _JUDGED + """
, kept AS (
  SELECT r.rule, r.rank, j.tech, CASE r.rule WHEN 'page_filter' THEN page WHEN 'job_path_filter' THEN path
         WHEN 'tech_term_filter' THEN term ELSE page AND path AND term END AS kept
  FROM (VALUES ('page_filter', 1), ('job_path_filter', 2), ('tech_term_filter', 3), ('tech_job_index', 4)) r(rule, rank) LEFT JOIN judged j ON true)
SELECT rule, count(*) FILTER (kept) AS kept, count(*) FILTER (kept AND tech) AS tech_kept,
       100.0::DOUBLE * count(*) FILTER (kept AND tech) / nullif(count(*) FILTER (kept), 0) AS precision_pct,
       100.0::DOUBLE * count(*) FILTER (kept AND tech) / nullif(count(*) FILTER (tech), 0) AS recall_pct
FROM kept GROUP BY rule
"""

VOCABULARY_CANDIDATES = _JUDGED + """
, words AS (
  SELECT tech, unnest(list_distinct(string_split_regex(lower(url_path), '[/_%\\-?=()&+.]'))) AS word
  FROM judged WHERE page AND path AND NOT term)
SELECT word, count(*) FILTER (tech) AS gained, count(*) FILTER (NOT tech) AS let_in
FROM words WHERE word <> '' GROUP BY word HAVING count(*) FILTER (tech) > 0 ORDER BY gained DESC, let_in, word
"""
