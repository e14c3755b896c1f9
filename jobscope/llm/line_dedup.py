"""Remove lines that repeat an earlier line of the corpus, word for word or nearly.

An exact set-similarity join over the distinct word sets of lines. Each set's words
are put in one order for the whole corpus, rarest first. Two sets of Jaccard
similarity t share a word among the first |s| - ceil(t |s|) + 1 of each, and among
still fewer of the smaller one (prefix filter). Pairs that meet there must have sizes
within a factor of t (length filter) and enough words after the first shared one
(positional filter). A sketch of each set, whose bits flip with its words, drops most
other pairs: two sketches never differ in more bits than their sets in words. It has 64
bits, and 256 for long lines, which would fill 64. The Jaccard similarity of the pairs
left is then computed in full.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.membership import marked, membership_filter
from jobscope.session import passing_folder, stored

#: Word frequencies are kept by word hash, in a table of this fixed size.
FREQUENCY_BITS = 20
#: Words are compared in so many parts, one after the other: only one part's postings take up disk space at a time.
PARTS = 4
#: Sets of so many words have a wide sketch too.
LONG_LINE = 100


def _word_lines(text: str) -> Column:
    """Lower-cased lines whose words stand between spaces; replacing signs one by one is faster than translate."""
    return F.split(reduce(lambda c, sign: F.replace(c, F.lit(sign), F.lit(" ")), "\t\r\x0b\x0c", F.lower(text)), "\n")


def _word_set(line: str) -> Column:
    return F.array_distinct(F.transform(F.array_remove(F.split(line, " "), ""), lambda w: F.xxhash64(w)))


def _bit(rank: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), rank.bitwiseAND(F.lit(63)).cast("int"))


def _sketch(words: str, quarter: int | None = None) -> Column:
    """64 bits that flip with the words, or with those of one quarter of all words."""
    flip = lambda bits, r: bits.bitwiseXOR(_bit(r))
    if quarter is not None:
        flip = lambda bits, r: F.when(r.bitwiseAND(F.lit(192)) == 64 * quarter, bits.bitwiseXOR(_bit(r))).otherwise(bits)
    return F.aggregate(words, F.lit(0).cast("long"), flip)


def _slot(word_hash: Column) -> Column:
    return F.shiftrightunsigned(word_hash, 64 - FREQUENCY_BITS).cast("int")


def word_frequencies(lines: DataFrame) -> Column:
    """In how many lines the words of each hash slot occur, as one array value."""
    counted = lines.select(F.explode_outer("hashes").alias("word")).groupBy(_slot(F.col("word")).alias("slot")).count()
    slots = lines.sparkSession.range(1 << FREQUENCY_BITS).select(F.col("id").cast("int").alias("slot"))
    every = slots.join(counted, "slot", "left").select(F.struct("slot", F.coalesce(F.least("count", F.lit(2**31 - 1)), F.lit(0)).cast("int").alias("n")).alias("s"))
    return stored(every.agg(F.sort_array(F.collect_list("s")).getField("n").alias("n")), "word-frequencies").scalar()


def _may_be_alike(a: str, b: str, t: Column) -> Column:
    """Whether two postings of a word pass the length, positional and sketch filters."""
    a, b = (lambda c, of=of: F.col(f"{of}.{c}") for of in (a, b))
    shared = F.ceil((a("size") + b("size")) * t / (1 + t) - 1e-9)
    differ = a("size") + b("size") - 2 * shared
    wide = reduce(Column.__add__, (F.bit_count(a("wide")[i].bitwiseXOR(b("wide")[i])) for i in range(4)))
    return (
        (a("set") != b("set"))
        & (F.least(a("size"), b("size")) >= F.greatest(a("size"), b("size")) * t - 1e-9)
        & (F.least(a("size") - a("at"), b("size") - b("at")) >= shared)
        & (F.bit_count(a("sketch").bitwiseXOR(b("sketch"))) <= differ)
        & (a("wide").isNull() | b("wide").isNull() | (wide <= differ))
    )


def _postings(sets: DataFrame, part: int) -> DataFrame:
    """A row for each word in the prefix of a set, for one part of the words."""
    each = sets.select(F.posexplode("prefix").alias("at", "word"), F.col("first.doc_id").alias("doc_id"), "set", "size", "sketch", "wide", "open")
    return each.where(F.col("word") % PARTS == part)


def _pairs_with_first(sets: DataFrame, part: int, t: Column) -> DataFrame:
    """Pairs of sets that may be alike, one of them the first holder of a word that both have."""
    posts = _postings(sets, part).select("word", F.struct("doc_id", "set", "size", "at", "sketch", "wide").alias("post"))
    first = F.min("post").over(Window.partitionBy("word")).alias("first")
    return posts.select("post", first).where(_may_be_alike("first", "post", t)).select("first.set", "post.set")


def _pairs_with_open(sets: DataFrame, part: int, t: Column) -> DataFrame:
    """Pairs of an open set and any earlier one that may be alike."""
    posts = _postings(sets, part)
    # The smaller set of a pair has a shared word among fewer of its first words.
    a = posts.where(F.col("at") <= F.col("size") - F.ceil(F.col("size") * 2 * t / (1 + t) - 1e-9)).alias("a")
    b = posts.alias("b")
    smaller = (F.col("a.size") < F.col("b.size")) | ((F.col("a.size") == F.col("b.size")) & (F.col("a.set") < F.col("b.set")))
    open_after = lambda x, y: F.col(f"{x}.open") & (F.col(f"{y}.doc_id").isNull() | (F.col(f"{y}.doc_id") <= F.col(f"{x}.doc_id")))
    later_open = open_after("a", "b") | open_after("b", "a")
    return a.join(b, (F.col("a.word") == F.col("b.word")) & smaller & later_open & _may_be_alike("a", "b", t)).select("a.set", "b.set")


def repeated_lines(docs: DataFrame, similarity: float) -> DataFrame:
    """doc and line of each line whose word set is at least `similarity` like an earlier line's.

    docs has doc (a key), doc_id and text. Lines come in the order of doc_id, doc and line.
    """
    with passing_folder(docs.sparkSession, "line-tables") as folder:
        return stored(_repeated_lines(docs, similarity, folder), "repeated-lines")


def _repeated_lines(docs: DataFrame, similarity: float, folder: str) -> DataFrame:
    """The same, from tables stored in a folder."""
    t = F.lit(float(similarity))
    rarity = lambda h: F.shiftleft(F.col("frequency")[_slot(h)].cast("long"), 32).bitwiseOR(h.bitwiseAND(F.lit(0x7FFFFFFF)))
    said = docs.select("doc_id", "doc", F.posexplode_outer(_word_lines("text")).alias("line", "said")).where(F.col("said").rlike("[^ ]"))
    hashed = said.select(F.struct("doc_id", "doc", "line").alias("place"), F.sort_array(_word_set("said")).alias("hashes"))
    # Texts are read once. Sets are told apart by their whole word hashes, twice: 64 bits as a key and 32 bits as a check.
    lines = stored(hashed.select("place", F.xxhash64("hashes").alias("set"), F.hash("hashes").alias("check"), "hashes"), "lines", folder)
    # Each column is used once from here on, so that Spark never copies the frequencies into a row.
    ranked = lines.withColumn("frequency", word_frequencies(lines)).select(
        "place", "set", "check", F.sort_array(F.transform("hashes", rarity)).alias("words")
    )
    size = F.size("words")
    prefix = F.slice("words", F.lit(1), (size - F.ceil(size * t - 1e-9) + 1).cast("int"))
    ranked = ranked.select(
        "place",
        "set",
        "check",
        size.alias("size"),
        F.transform(prefix, lambda r: r.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")).alias("prefix"),
        _sketch("words").alias("sketch"),
        F.when(size >= LONG_LINE, F.array(*(_sketch("words", quarter) for quarter in range(4)))).alias("wide"),
    )
    one_of = (F.first(c).alias(c) for c in ("size", "prefix", "sketch", "wide"))
    sets = ranked.groupBy("set").agg(F.min("place").alias("first"), *one_of, F.min_by("check", "place").alias("first_check"), F.count("*").alias("n"))
    sets = stored(sets, "line-sets", folder)

    def alike(compared: DataFrame, pairs_of: Callable[[DataFrame, int, Column], DataFrame]) -> DataFrame:
        """The later set of each pair that is similar indeed."""
        parts = [stored(pairs_of(compared, part, t).toDF("one", "other").distinct(), "line-pairs", folder) for part in range(PARTS)]
        pairs = reduce(DataFrame.unionByName, parts).distinct()
        met = pairs.select(F.explode(F.array("one", "other")).alias("set")).distinct()
        met = stored(sets.select("set", "first").join(met, "set"), "met-lines", folder)
        marks = membership_filter(met.select(F.xxhash64("first.doc", "first.line").alias("place")))
        held = lines.withColumn("marks", marks).where(marked(F.col("marks"), F.xxhash64("place.doc", "place.line")))
        held = held.select(F.col("place.doc").alias("doc"), F.col("place.line").alias("line"), F.col("hashes").alias("words"))
        words = met.join(held, (F.col("first.doc") == held["doc"]) & (F.col("first.line") == held["line"]))
        words = stored(words.select("set", "first", "words").dropDuplicates(["set"]), "met-words", folder)
        both = pairs.join(words.toDF("one", "first_x", "x"), "one").join(words.toDF("other", "first_y", "y"), "other")
        common = F.size(F.array_intersect("x", "y"))
        enough = common >= (F.size("x") + F.size("y") - common) * t - 1e-9
        later = F.when(F.col("first_x") < F.col("first_y"), F.col("other")).otherwise(F.col("one"))
        return both.where(enough).select(later.alias("set")).distinct()

    # A passage that thousands of documents vary is mostly settled by its first holder, so
    # only the sets still open meet all others.
    settled = stored(alike(sets.withColumn("open", F.lit(True)), _pairs_with_first), "settled-lines", folder)
    open_sets = sets.join(settled.withColumn("near", F.lit(True)), "set", "left").withColumn("open", F.col("near").isNull())
    alike_sets = settled.unionByName(alike(open_sets, _pairs_with_open)).distinct()
    firsts = sets.select("set", "first", "first_check", "n").join(alike_sets.withColumn("near", F.lit(True)), "set", "left")
    return (
        lines.select("set", "check", "place")
        .join(firsts.where("n > 1 OR near").drop("n"), "set")
        .where((F.col("check") == F.col("first_check")) & ((F.col("place") != F.col("first")) | F.col("near")))
        .select("place.doc", "place.line")
    )


def dedup_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """docs with every line removed that an earlier line already says, and removed_lines (their count).

    Lines are compared as sets of lower-cased words. Earlier means a smaller doc_id, or a
    line further up in the same document. Lines without words stay, and every document
    stays: one whose lines all went has an empty text. A null text stays null. Repeated
    rows count as one document and are cleaned alike. Other columns are passed on, but an
    earlier removed_lines is replaced.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("doc"))
    gone = repeated_lines(keyed.select("doc", "row.doc_id", "row.text"), similarity)
    gone = gone.groupBy("doc").agg(F.collect_set("line").alias("gone"))
    kept = F.filter(F.split("row.text", "\n"), lambda line, at: ~F.array_contains("gone", at))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    others = [c for c in docs.columns if c != "removed_lines"]
    return keyed.join(gone, "doc", "left").select(
        *(text if c == "text" else F.col("row")[c].alias(c) for c in others), F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines")
    )
