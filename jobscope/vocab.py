"""Word lists and fixed values that decide which captures count as tech job ads.

These are parameters with defaults: every operator that uses one takes it as an
argument, so a team can tune the vocabulary without touching the operators.
"""

from __future__ import annotations

import re

# Tech vocabulary: 176 distinct lower-case terms. A URL path is a tech job ad
# path when one of its tokens equals a term; a word is a tech word when it
# starts with a term. Sorted alphabetically.
TECH_TERMS: tuple[str, ...] = tuple(
    """
    agda agile ai aix analysttechnical analytics android angular apache apex arduino aspnet aws azure backend bash c c#
    cassandradb centos cerner cio cissp clojure cloud cms cobol computer computing couchdb crm css cyberintelligence
    cybersecurity dart data database db2 dba deeplearning delphi devops digital dotnet ehr elasticsearch embedded emr
    excel f# fedora firebase firestore firewall firmware flume fortran freebsd frege frontend fullstack gcp gis graphic
    groovy gwbasic hadoop hardware haskell hdfs hive ict idris imaging informatics integratordata internet ios java
    javaee javascript javaux jscript julia kafka keras kotlin labview linux lisp lua machine machinelearning mainframe
    mariadb matlab microservices microsoft microstrategy mlops mongodb mql4 ms mssql mule mysql net network networking
    nodejs nosql ocaml oracle pascal pega peoplesoft perl postgres postgresql powerpoint powershell processing
    programmer programming prolog purescript python pytorch q# rails react redhat redis risc rpa ruby rust salesforce
    scala scrum server sharepoint siebel sklearn soa software spark sparksql sql sqoop ssrs swift system systems tableau
    technical technologist telecom telecommunications tensorflow typescript uat ubuntu ui unix ux vba vbscript visual
    visualbasic voip web webdeveloper webmaster wireless zookeeper
    """.split()
)

# Education and qualification terms looked for in a page's qualification
# section (22 terms, sorted alphabetically).
QUALIFICATION_TERMS: tuple[str, ...] = tuple(
    """
    associate associates bachelor bachelors certificate certification college degree diploma doctor doctoral doctorate
    doctors experienced high highschool masters phd phds school university universitys
    """.split()
)

# Characters that separate tokens of a URL path for the tech-term test.
PATH_TOKEN_SEPARATORS = "/_%-?=()&+."

# Regex form of the separators, as a character class.
PATH_TOKEN_PATTERN = "[" + re.escape(PATH_TOKEN_SEPARATORS) + "]"

# The job-ad page rule: equality tests on these index columns.
PAGE_RULE: dict[str, object] = {
    "subset": "warc",
    "content_languages": "eng",
    "url_host_tld": "com",
    "fetch_status": 200,
    "content_mime_type": "text/html",
}

# Substrings of url_path that mark a job page (case-sensitive).
JOB_PATH_WORDS: tuple[str, ...] = ("job", "career")

# Folder segments that mark a job page for the segment filter (case-sensitive).
JOB_SEGMENTS: tuple[str, ...] = ("/job/", "/jobs/", "/career/", "/careers/")

# Index subsets.
SUBSETS: tuple[str, ...] = ("warc", "robotstxt", "crawldiagnostics")

# Crawl ids look like CC-MAIN-2023-39 (year, ISO week).
CRAWL_ID_PATTERN = r"^CC-MAIN-\d{4}-\d{2}$"

# Path keywords of the daily keyword series (case-sensitive substrings).
TREND_KEYWORDS: tuple[str, ...] = ("data", "developer", "web")

# Languages counted in URLs (lower-cased substring tests; java excludes javascript).
LANGUAGES: tuple[str, ...] = ("java", "python", "scala", "matlab", "sql")

# Default poster threshold: a poster with at most this many ads in a crawl is infrequent.
DEFAULT_MAX_POST = 3

# Text patterns of the entry-level rule.
ENTRY_LEVEL_PATTERN = "[Ee]ntry[- ][Ll]evel"
EXPERIENCE_PATTERN = "[Ee]xperience"
NO_EXPERIENCE_PATTERN = "[Nn]o [Ee]xperience"

# A qualification section starts at the first line matching this pattern.
QUALIFICATION_LINE_PATTERN = "[Qq]ualification"
QUALIFICATION_SECTION_LINES = 20

# Pieces of a qualification line are cut at tags, parenthesised text and these separators.
QUALIFICATION_SPLIT_PATTERN = "<.*?>|[-:; ]|[(].*?[)]"
