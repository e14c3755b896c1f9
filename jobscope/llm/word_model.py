"""Log probabilities of texts under a word model smoothed by deleted interpolation.

A token is predicted by a mixture of three estimates: the word's share after the word
before it, its share of all tokens, and the share of words never seen before. The mixture
weights depend on how often the word before was seen; expectation-maximisation learns
them on documents set apart for it.

Counts of words and word pairs cover the whole corpus and are never gathered in one place.
Each block of documents sends its counts out by ranges of hashes; each range adds them up
and answers every block with the totals, in the order of the hashes that it sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.session import stored

#: Documents that are counted and scored at a time.
BLOCK_ROWS = 1024
#: Documents for each range of hashes, and ranges at least, so that small corpora are added up in parallel too.
RANGE_ROWS = 4096
LEAST_RANGES = 64
#: Steps of an octave to which ratios of two estimates are rounded when the weights are learned.
RATIO_STEPS = 16
#: The end token's hash, odd like those of all words: from 0 the pair of two ends would get the same key as the end.
END = 1


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text of each token, its word's number, and a hash for each number.

    Words are lower-cased in A-Z and parted by ASCII white space; each text closes with
    an end token, whose hash is END. A null text has only that.
    """
    from xxhash import xxh3_64_intdigest

    words = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), r"[\x20\x09-\x0D]+")
    owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    flat = words.flatten()
    real = pc.not_equal(flat, "")
    owner, coded = owner[real.to_numpy(zero_copy_only=False)], flat.filter(real).dictionary_encode()
    hashes = [xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) | 1 for w in coded.dictionary.to_pylist()]
    ends = np.searchsorted(owner, np.arange(len(texts)), "right")
    numbers = np.insert(coded.indices.to_numpy().astype(np.int64), ends, len(hashes))
    return np.insert(owner, ends, np.arange(len(texts))), numbers, np.array([*hashes, END], np.uint64)


class Steps:
    """The tokens of some texts, and their distinct pairs of a word and the one before it.

    keys holds the hashes of the words (odd) and then those of the pairs (even).
    """

    def __init__(self, texts: pa.Array):
        self.owner, self.numbers, words = tokens(texts)
        self.n_words = len(words)
        # Each text closes with an end token, which is thus also what precedes the next text.
        before = np.concatenate(([len(words) - 1], self.numbers))[:-1]
        pairs, self.pair = np.unique(before * len(words) + self.numbers, return_inverse=True)
        self.before, self.word = pairs // len(words), pairs % len(words)
        mixed = words[self.before] * np.uint64(0x9E3779B97F4A7C15) + words[self.word]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        self.keys = np.concatenate([words, (mixed ^ (mixed >> np.uint64(32))) & ~np.uint64(1)])

    def counts(self, texts: np.ndarray) -> np.ndarray:
        """How often each key occurs in the texts for which `texts` is true."""
        used = texts[self.owner]
        words = np.bincount(self.numbers[used], minlength=self.n_words)
        return np.concatenate([words, np.bincount(self.pair[used], minlength=len(self.before))])


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The values between each two cuts as one binary value.

    It holds the lowest bytes of all values, then the next ones, and so on: the high bytes
    of counts and of sorted hashes are much alike, and so take hardly any room on disk.
    """
    rows = values.view(np.uint8).reshape(-1, values.itemsize)
    return pa.array([rows[a:b].T.tobytes() for a, b in pairwise(cuts.tolist())], pa.binary())


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    rows = [np.frombuffer(b, np.uint8).reshape(size, -1).T for b in column.to_pylist()]
    return np.concatenate([np.empty((0, size), np.uint8), *rows]).reshape(-1).view(kind)


def _blocked(docs: DataFrame, part: Column) -> DataFrame:
    """doc_id, text, part and block: rows that lie together in a file form a block."""
    place = F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / BLOCK_ROWS))
    columns = [F.col("doc_id"), F.col("text").cast("string"), part.cast("int").alias("part")]
    try:
        return docs.select(*columns, place.alias("block"))
    except AnalysisException:
        return stored(docs.select(*columns), "documents").select("doc_id", "text", "part", place.alias("block"))


def _corpus_counts(docs: DataFrame) -> DataFrame:
    """Totals of words and pairs over the corpus, for each block and range of hashes.

    seen has the counts in documents of part 0 and 1 for all keys of the block, in the order
    of the keys. keys has those keys that the block holds in part 1, and main their counts in
    part 0. Rows without a block sum up a range: its tokens and its words.
    """
    ranges = LEAST_RANGES + docs.count() // RANGE_ROWS
    bounds = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)

    def count(texts: pa.Table) -> pa.Table:
        steps = Steps(texts.column("text").combine_chunks())
        part = texts.column("part").to_numpy()
        order = np.argsort(steps.keys)
        keys = steps.keys[order]
        cuts = np.append(np.searchsorted(keys, bounds), len(keys))
        main, apart = (_packed(steps.counts(part == p)[order].astype(np.int32), cuts) for p in (0, 1))
        block = pa.array([texts.column("block")[0].as_py()] * ranges, pa.int64())
        return pa.table([pa.array(np.arange(ranges), pa.int32()), block, _packed(keys, cuts), main, apart], names=["range", "block", "keys", "main", "apart"])

    def add_up(group: pa.Table) -> pa.Table:
        keys = _unpacked(group.column("keys"), np.uint64)
        main, apart = (_unpacked(group.column(c), np.int32) for c in ("main", "apart"))
        distinct, at = np.unique(keys, return_inverse=True)
        all_main, seen = (np.bincount(at, n, len(distinct)).astype(np.int64) for n in (main, main + apart))
        word = distinct % 2 == 1
        sums = {"main_tokens": all_main[word].sum(), "tokens": seen[word].sum(), "words": np.count_nonzero(seen[word])}
        cuts = np.concatenate(([0], np.cumsum(pc.binary_length(group.column("keys")).to_numpy()) // 8))
        asked = apart > 0
        asked_cuts = np.concatenate(([0], np.cumsum(asked)))[cuts]
        totals = [_packed(seen[at], cuts), _packed(keys[asked], asked_cuts), _packed(all_main[at[asked]], asked_cuts)]
        answers = pa.table([group.column("range"), group.column("block"), *totals], names=["range", "block", "seen", "keys", "main"])
        return pa.concat_tables([answers, pa.table({k: pa.array([v], pa.int64()) for k, v in sums.items()})], promote_options="default")

    sent = docs.groupBy("block").applyInArrow(count, "range int, block long, keys binary, main binary, apart binary")
    answer = "range int, block long, seen binary, keys binary, main binary, main_tokens long, tokens long, words long"
    return stored(sent.groupBy("range").applyInArrow(add_up, answer), "word-counts")


def _bucket(seen: np.ndarray) -> np.ndarray:
    return np.log2(seen + 1).astype(np.int64)


def mixture_weights(bucket: np.ndarray, estimates: np.ndarray, apart: np.ndarray, rounds: int = 50) -> np.ndarray:
    """For each bucket the weights of the estimates (rows) that make the counts `apart` likeliest.

    The weights over all buckets count as one more token in each, for buckets with few or none.
    """
    weights = np.full((bucket.max(initial=0) + 1, len(estimates)), 1 / len(estimates))
    for _ in range(rounds):
        parts = weights[bucket] * estimates.T
        share = apart[:, None] * parts / parts.sum(axis=1, keepdims=True)
        total = np.stack([np.bincount(bucket, share[:, k], len(weights)) for k in range(len(estimates))], axis=1)
        overall = total.sum(axis=0) + 1e-3
        total = total + overall / overall.sum()
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def _learned_weights(docs: DataFrame, counts: DataFrame, main_tokens: int) -> np.ndarray:
    """Weights of the three estimates for each bucket of the word before, learned on part 1."""

    def compare(texts: pa.Table, counts: pa.Table) -> pa.Table:
        steps = Steps(texts.column("text").combine_chunks())
        known = np.argsort(keys := _unpacked(counts.column("keys"), np.uint64))
        main = _unpacked(counts.column("main"), np.int64)[known[np.searchsorted(keys, steps.keys, sorter=known)]]
        words, pairs = main[: steps.n_words], main[steps.n_words :]
        before, word = words[steps.before], words[steps.word]
        ratio = pairs / np.maximum(before, 1) * main_tokens / np.maximum(word, 1)
        rounded = np.exp2(np.round(np.log2(np.where(pairs > 0, ratio, 1)) * RATIO_STEPS) / RATIO_STEPS)
        n = np.bincount(steps.pair, minlength=len(pairs))
        found = pa.table({"bucket": _bucket(before), "new": word == 0, "ratio": np.where(pairs > 0, rounded, 0.0), "n": n})
        return found.group_by(["bucket", "new", "ratio"]).aggregate([("n", "sum")]).rename_columns(["bucket", "new", "ratio", "n"])

    apart = docs.where("part = 1").groupBy("block").cogroup(counts.where("length(keys) > 0").groupBy("block"))
    found = apart.applyInArrow(compare, "bucket long, new boolean, ratio double, n long")
    found = found.groupBy("bucket", "new", "ratio").agg(F.sum("n").alias("n")).toPandas()
    new = found.new.to_numpy(bool)
    # Only the ratio of the first two estimates matters for their weights.
    estimates = np.stack([np.where(new, 0, found.ratio.to_numpy(float)), ~new, new]).astype(float)
    return mixture_weights(found.bucket.to_numpy(np.int64), estimates, found.n.to_numpy(float))


def score_texts(docs: DataFrame, part: Column) -> DataFrame:
    """doc_id, part, n_tokens, n_known, train_tokens, base_score and score of every document.

    part is 0 for documents whose words are counted, 1 for those that also set the
    mixture weights, and null for those that the model never learns from. score is the
    model's log10 probability of the text; base_score is that of single words with one
    added to each count. docs needs doc_id and text. A null text is only an end token.
    """
    docs = _blocked(docs, part)
    answers = _corpus_counts(docs)
    sums = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("main_tokens", "tokens", "words"))).first()
    n_tokens, n_words = sums.tokens, sums.words
    counts = answers.where("block IS NOT NULL")
    weights = _learned_weights(docs, counts.select("block", "keys", "main"), sums.main_tokens)

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        steps = Steps(texts.column("text").combine_chunks())
        seen = np.empty(len(steps.keys), np.int64)
        seen[np.argsort(steps.keys)] = _unpacked(counts.sort_by("range").column("seen"), np.int64)
        words, pairs = seen[: steps.n_words], seen[steps.n_words :]
        before, word = words[steps.before], words[steps.word]
        after, overall, new = weights[np.minimum(_bucket(before), len(weights) - 1)].T
        likely = after * pairs / np.maximum(before, 1) + overall * word / max(1, n_tokens)
        logs = np.log10(np.where(word > 0, likely, new))
        base = np.log10((words + 1) / (n_tokens + n_words + 1))
        size = texts.num_rows
        return pa.table(
            {
                "doc_id": texts.column("doc_id"),
                "part": texts.column("part"),
                "n_tokens": np.bincount(steps.owner, minlength=size),
                "n_known": np.bincount(steps.owner, words[steps.numbers] > 0, size).astype(np.int64),
                "train_tokens": np.full(size, n_tokens, np.int64),
                "base_score": np.bincount(steps.owner, base[steps.numbers], size),
                "score": np.bincount(steps.owner, logs[steps.pair], size),
            }
        )

    return (
        docs.groupBy("block")
        .cogroup(counts.select("block", "range", "seen").groupBy("block"))
        .applyInArrow(score, "doc_id long, part int, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )
