"""Pages and tables of unusual form: emoji, letters that grow in lower case, tables stored as folders."""

from pyspark.sql import functions as F

from jobscope.functions import html as H
from jobscope.operators.content import section_lines
from jobscope.sources.index import read_index


def _value(spark, column, text):
    return spark.createDataFrame([(text,)], "html string").select(column.alias("v")).first().v


def test_emoji_before_the_body_do_not_shift_its_text(spark):
    page = "<title>\U0001f680\U0001f680\U0001f680 Jobs</title><body class='x'>Entry level job</BODY>"
    assert _value(spark, H.body_content(F.col("html")), page) == "Entry level job"


def test_letters_that_grow_in_lower_case_do_not_shift_the_body_end(spark):
    assert _value(spark, H.body_content(F.col("html")), "<body>İİİ job</body><p>") == "İİİ job"
    assert _value(spark, H.body_content(F.col("html")), "no body") == ""


def test_a_script_tag_within_a_comment_opens_no_script(spark):
    assert _value(spark, H.clean_fragment(F.col("html")), "a<!-- old <script> tag --> b c") == "a b c"


def test_section_starts_at_its_heading_after_emoji(spark):
    page = "\U0001f600\U0001f600\U0001f600\nintro\n<h2>Qualifications</h2>\nPython"
    assert _value(spark, section_lines(F.col("html")), page) == ["<h2>Qualifications</h2>", "Python"]
