"""Lines that only look alike to short hashes stay, whatever the table's columns are called."""

import glob
import random

import pyarrow.parquet as pq

from jobscope.llm import line_dedup
from jobscope.session import shared_dir


def test_words_with_equal_short_hashes_are_told_apart(spark):
    # The last 31 bits of the XXH64 hashes of these two invented ids are equal.
    texts = ["order id13889", "order id50631", "Order  id13889", "id13889"]
    docs = spark.createDataFrame([(i, t, "x", [1], 7) for i, t in enumerate(texts)], "doc_id long, text string, doc string, gone array<int>, removed_lines int")
    found = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert [found[i].text for i in range(4)] == [texts[0], texts[1], "", texts[3]]
    assert [found[i].removed_lines for i in range(4)] == [0, 0, 1, 0]
    assert found[0].doc == "x" and found[0].gone == [1] and len(found[0]) == 5


def test_tables_of_all_lines_are_gone_when_the_repeated_ones_are_found(spark):
    # Made-up lines: 300 different ones, and 20 that say one of them again.
    texts = [" ".join(f"w{i % 300}x{k}" for k in range(8)) for i in range(320)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stored_files = lambda: set(glob.glob(f"{shared_dir(spark)}/jobscope-runs/**/*.parquet", recursive=True))
    before = stored_files()
    cleaned = line_dedup.dedup_lines(docs)
    assert sum(pq.read_metadata(f).num_rows for f in stored_files() - before) < 50
    assert {r.doc_id for r in cleaned.where("removed_lines = 1").collect()} == set(range(300, 320))


def test_long_lines_that_only_share_words_are_not_compared_in_full(spark, monkeypatch):
    # Made-up lines of 200 words out of 1,000; the last one says the first again but for one word.
    draw = random.Random(5)
    lines = [draw.sample([f"w{i}" for i in range(1000)], 200) for _ in range(40)]
    texts = [" ".join(words) for words in [*lines, [*lines[0][1:], "other"]]]
    compared, stored = [], line_dedup.stored

    def counted(df, name, *folder):
        table = stored(df, name, *folder)
        compared.extend(table.collect() if name == "line-pairs" else [])
        return table

    monkeypatch.setattr(line_dedup, "stored", counted)
    cleaned = line_dedup.dedup_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.doc_id for r in cleaned.where("removed_lines = 1").collect()] == [40]
    assert len({frozenset(pair) for pair in compared}) == 1
