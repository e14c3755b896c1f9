"""Find benchmark items inside documents, whatever the documents' length.

Items and documents are sets of word shingles. An item counts as contained when the
document has at least `containment` of its shingles. Items are partitioned by size;
each size class has a sketch length, and an item's sketch is that many of its smallest
shingle hashes. The length leaves no room for a document that holds enough of the item
and none of the sketch, so every match becomes a candidate. Only candidates are then
verified: each shingle of the item is looked up in the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.membership import marked, membership_filter
from jobscope.session import stored


def _shingled(table: DataFrame, key: str, n: int) -> DataFrame:
    """The key and, as shingles, the hashes of all runs of n words; null for shorter texts.

    Words are letters, marks and digits, in lower case. Rows of short texts are not
    filtered out here: Spark would compute the words a second time for such a filter.
    """
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"), "")
    runs = F.transform(
        F.sequence(F.lit(0), F.size("words") - n), lambda i: F.xxhash64(*(F.col("words")[i + k] for k in range(n)))
    )
    return table.select(key, F.transform(words, lambda w: F.xxhash64(w)).alias("words")).select(
        key, F.when(F.size("words") >= n, runs).alias("shingles")
    )


def _exploded(table: DataFrame, key: str) -> DataFrame:
    """One row for each shingle; the outer form keeps Spark from computing the array twice."""
    return table.select(key, F.explode_outer("shingles").alias("shingle")).where("shingle IS NOT NULL")


def find_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """One row for each document and item it contains: doc_id, item_id, shared, item_shingles, containment.

    docs needs doc_id and text, items item_id and text; other columns are not read.
    Null texts, and items or documents of fewer than shingle_words words, match nothing.
    Rows that repeat a doc_id are read as one document, and so are items.
    """
    listed = _exploded(_shingled(items, "item_id", shingle_words), "item_id").distinct()
    sizes = listed.groupBy("item_id").agg(F.count("*").alias("item_shingles"))
    listed = stored(listed.join(sizes, F.equal_null(listed["item_id"], sizes["item_id"])).drop(sizes["item_id"]), "item-shingles")

    # Size classes are powers of two; the largest size of a class needs the longest sketch.
    largest = F.pow(F.lit(2), F.ceil(F.log2("item_shingles")))
    sketch_length = largest - F.ceil(largest * containment - 1e-9) + 1
    ranked = listed.groupBy("item_id").agg(F.sort_array(F.collect_list("shingle")).alias("all"), F.first(sketch_length).alias("n"))
    sketches = ranked.select("item_id", F.explode(F.slice("all", F.lit(1), F.col("n").cast("int"))).alias("shingle"))

    met = _shingled(docs, "doc_id", shingle_words).withColumn("marks", membership_filter(listed.select("shingle")))
    met = _exploded(met.select("doc_id", F.filter("shingles", lambda h: marked(F.col("marks"), h)).alias("shingles")), "doc_id")
    met = stored(met, "met-shingles").distinct()

    candidates = met.join(sketches, "shingle").select("doc_id", "item_id").distinct()
    claims = candidates.alias("c").join(listed.alias("i"), F.equal_null("c.item_id", "i.item_id")).select("c.*", "item_shingles", "shingle")
    held = claims.alias("c").join(met.alias("m"), F.equal_null("c.doc_id", "m.doc_id") & (F.col("c.shingle") == F.col("m.shingle")), "left_semi")
    found = held.groupBy("doc_id", "item_id", "item_shingles").agg(F.count("*").alias("shared"))
    found = found.withColumn("containment", F.col("shared") / F.col("item_shingles"))
    return found.where(F.col("containment") >= containment - 1e-9).select(
        "doc_id", "item_id", "shared", "item_shingles", "containment"
    )


def without_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """The documents that contain no item; a document with a null doc_id is judged with all such."""
    found = find_items(docs, items, containment, shingle_words).select("doc_id").distinct()
    return docs.join(found, F.equal_null(docs["doc_id"], found["doc_id"]), "left_anti")
