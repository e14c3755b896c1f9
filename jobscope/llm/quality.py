"""Find junk and abusive documents with a weak-label model and a hashed linear scorer.

Several rough labellers look at each document, and each may call it bad. Their votes
overlap and some are wrong. Expectation-maximisation over the counts of vote patterns
of all documents estimates how often each labeller is right, and from that the probability that a
document with a given pattern is bad. These probabilities are the labels on which a
linear scorer over hashed features learns, which then judges all documents. It learns
from a sample that holds documents of every pattern, however rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.tokenizing import portions
from jobscope.session import stored

#: Documents that the list of marked words learns from at most, and the scorer besides those of rare patterns.
TRAINING_DOCUMENTS = 20_000
#: Documents of each vote pattern that the scorer learns from at least, if there are as many.
PATTERN_DOCUMENTS = 50
FEATURE_SLOTS = 1 << 18
LABELLERS = ["capitals", "symbols", "few letters", "few different words", "repeated phrases", "marked words", "several marked words"]
BEGINNING = 5


class Traits:
    """Votes and hashed features of a batch of texts."""

    def __init__(self, texts: pa.Array, marked: set[str]):
        texts = pc.fill_null(texts, "")
        n = len(texts)
        words = pc.split_pattern_regex(texts, r"\s+")
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        numbers = coded.indices.to_numpy().astype(np.int64)
        plain = [w.strip(".,;:!?'\"()").lower() for w in coded.dictionary.to_pylist()]
        text_of = np.repeat(np.arange(n), np.diff(offsets))
        total = lambda of_word: np.bincount(text_of, of_word[numbers], n)
        chars = np.maximum(total(pc.utf8_length(coded.dictionary).to_numpy() + 1.0), 1)
        share = lambda pattern: total(pc.count_substring_regex(coded.dictionary, pattern).to_numpy().astype(float)) / chars
        letters, capitals, symbols = share(r"\p{L}"), share(r"\p{Lu}"), share(r"[^\p{L}\p{M}\p{N}.,;:'\"()?-]")

        def different(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
            """Different values of each text as a share of all."""
            pairs = np.unique(owner * (int(values.max(initial=0)) + 1) + values) // (int(values.max(initial=0)) + 1)
            return np.bincount(pairs, minlength=n) / np.maximum(np.bincount(owner, minlength=n), 1)

        size = np.diff(offsets)
        phrase = (numbers[:-2] * 1_000_003 + numbers[1:-1] * 10_007 + numbers[2:]) % (1 << 31) if len(numbers) > 2 else np.empty(0, np.int64)
        within = text_of[: len(phrase)] == text_of[2:] if len(phrase) else np.empty(0, bool)
        words_new, phrases_new = different(numbers, text_of), different(phrase[within], text_of[: len(phrase)][within])
        marks = total(np.array([w[:BEGINNING] in marked for w in plain], float))
        self.votes = np.stack(
            [
                capitals > 0.5 * np.maximum(letters, 0.01),
                symbols > 0.04,
                letters < 0.5,
                (words_new < 0.25) & (size >= 50),
                (phrases_new < 0.4) & (size >= 20),
                marks > 0,
                marks > 1,
            ],
            axis=1,
        )
        shape = np.stack([letters, capitals, symbols * 4, words_new, phrases_new], axis=1)
        shapes = (np.clip(shape, 0, 1) * 8).astype(np.int64) + np.arange(5) * 16
        hashed = np.array([128 + crc32(w[:BEGINNING].encode("utf-8", "surrogatepass")) % (FEATURE_SLOTS - 128) for w in plain], np.int64)
        voted, labeller = np.nonzero(self.votes)
        owner = np.concatenate([np.repeat(np.arange(n), 5), voted, text_of])
        found = np.unique(owner * FEATURE_SLOTS + np.concatenate([shapes.ravel(), 96 + labeller, hashed[numbers]]))
        self.features = found % FEATURE_SLOTS
        self.offsets = np.searchsorted(found // FEATURE_SLOTS, np.arange(n + 1))


def marked_beginnings(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> set[str]:
    """Word beginnings that at least five abusive documents use and hardly any others.

    labels has doc_id and toxic (0 or 1). At most a thousand beginnings are kept.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_documents / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    starts = F.transform(F.split(F.lower("text"), r"[^\p{L}\p{M}]+"), lambda w: F.substring(w, 1, BEGINNING))
    used = docs.select("doc_id", "text").join(known, "doc_id").select("toxic", F.explode_outer(F.array_distinct(starts)).alias("start"))
    counted = used.groupBy("start").agg(F.sum("toxic").alias("bad"), F.count("*").alias("uses"))
    found = counted.where("length(start) >= 4 AND bad >= 5 AND bad >= 0.9 * uses").orderBy(F.desc("bad"), "start").limit(1000)
    return {row.start for row in found.collect()}


def labeller_accuracy(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (rows of 0 and 1) and how often each occurs.

    Gives the probability that a document of each pattern is bad, and how often each
    labeller votes on good documents (first row) and on each kind of bad ones. There are
    as many kinds as labellers, since faults such as shouting and abuse need not occur
    together; a document starts in the kind of its first vote.
    """
    n = patterns.shape[1]
    first = np.where(patterns.any(axis=1), patterns.argmax(axis=1) + 1, 0)
    member = np.where(np.arange(n + 1)[:, None] == first, 0.99, 0.01 / n)
    for _ in range(rounds):
        weights = member * counts
        total = weights.sum(axis=1, keepdims=True)
        rates = (weights @ patterns + 0.01) / (total + 0.02)
        fit = np.log(total + 0.01) + np.log(rates) @ patterns.T + np.log(1 - rates) @ (1 - patterns.T)
        member = np.exp(fit - fit.max(axis=0))
        member /= member.sum(axis=0)
    return 1 - member[0], rates


def _values(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Votes and shapes count in full; the words of a text share one unit between them."""
    sizes = np.diff(offsets)
    return np.where(features < 128, 1.0, np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes))


def badness_logit(weights: np.ndarray, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The scorer's sum for each text, kept within the range that exp can take."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    total = np.bincount(owner, weights[features] * _values(features, offsets), len(offsets) - 1) + weights[-1]
    return np.clip(total, -50, 50)


def train_scorer(features: np.ndarray, offsets: np.ndarray, bad: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Weights of a logistic scorer, the last one its bias, for documents that are bad with probability `bad`."""
    weights, seen = np.zeros(FEATURE_SLOTS + 1), np.full(FEATURE_SLOTS + 1, 1e-6)
    share = np.clip(bad.mean(), 0.001, 0.999)
    weights[-1] = np.log(share / (1 - share))
    owner, values = np.repeat(np.arange(len(bad)), np.diff(offsets)), _values(features, offsets)
    for _ in range(rounds):
        off = 1 / (1 + np.exp(-badness_logit(weights, features, offsets))) - bad
        slope = np.append(np.bincount(features, off[owner] * values, FEATURE_SLOTS), off.sum())
        seen += slope**2
        weights -= 0.4 * slope / np.sqrt(seen)
    return weights


def judge(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """doc_id, bad_votes (names of labellers), badness (0 to 1) and kept (badness below a half).

    docs needs doc_id and text; a null text is empty. labels may be empty: the labeller
    of marked words then never votes. Repeated rows are judged alike.
    """
    spark = docs.sparkSession
    marked = spark.sparkContext.broadcast(marked_beginnings(docs, labels, max_documents))
    texts = docs.select("doc_id", F.col("text").cast("string"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            traits = Traits(batch.column("text"), marked.value)
            patterns = traits.votes @ (1 << np.arange(len(LABELLERS)))
            features = pa.ListArray.from_arrays(pa.array(traits.offsets, pa.int32()), pa.array(traits.features, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(patterns, pa.int32()), features], names=["doc_id", "pattern", "features"])

    seen = stored(texts.mapInArrow(look, "doc_id long, pattern int, features array<int>"), "document-features")
    found = seen.groupBy("pattern").agg(F.count("*").alias("n")).orderBy("pattern").toPandas()
    pattern, counts = found.pattern.to_numpy(np.int64), found.n.to_numpy(np.int64)
    bad, _ = labeller_accuracy((pattern[:, None] >> np.arange(len(LABELLERS)) & 1).astype(float), counts)
    shares = np.maximum(max_documents / max(1, counts.sum()), PATTERN_DOCUMENTS / counts)
    if len(pattern):
        share = F.create_map(*(F.lit(v) for pair in zip(pattern.tolist(), shares.tolist()) for v in pair))[F.col("pattern")]
        sample = seen.where(F.pmod(F.xxhash64("doc_id", "features"), F.lit(1 << 30)) < share * (1 << 30)).select("pattern", "features").toArrow().combine_chunks()
        lists = sample.column("features").combine_chunks()
        at = np.searchsorted(pattern, sample.column("pattern").to_numpy())
        weights = train_scorer(lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py(), bad[at])
    else:
        weights = np.zeros(FEATURE_SLOTS + 1)
    scorer = spark.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            lists = batch.column("features")
            total = badness_logit(scorer.value, lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py())
            names = [[name for i, name in enumerate(LABELLERS) if p >> i & 1] for p in batch.column("pattern").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.list_(pa.string())), pa.array(1 / (1 + np.exp(-total)))],
                names=["doc_id", "bad_votes", "badness"],
            )

    return seen.mapInArrow(score, "doc_id long, bad_votes array<string>, badness double").withColumn("kept", F.col("badness") < 0.5)
