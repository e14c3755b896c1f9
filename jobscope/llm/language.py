"""Languages of whole texts and of the spans of mixed-language texts.

The script of a word narrows its candidate languages to those that are written in
it. Each candidate scores the word by its letter trigrams, and a Viterbi search over
the words, with a penalty for each switch, finds the best sequence of languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.tokenizing import portions

#: Trigrams are counted by hash value, in a table of this size for each language.
TRIGRAM_SLOTS = 1 << 16
#: First code points of scripts; what lies between belongs to the script before.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai"), (0x0E80, "Other"), (0x1100, "Hangul"),
    (0x1200, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"),
    (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Other"),
]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
#: A language is a candidate for a word if it has this share of its words in the word's script.
SCRIPT_SHARE = 0.01
SWITCH_PENALTY = 12.0
#: Documents that the model learns from at most; more labelled documents are sampled by their id.
TRAINING_DOCUMENTS = 50_000


class Words:
    """The words of a batch of texts, and the letter trigrams of the distinct ones."""

    def __init__(self, texts: pa.Array):
        spaced = pc.replace_substring_regex(pc.fill_null(texts, ""), r"[\t\n\r]", " ")
        words = pc.split_pattern(spaced, " ")
        coded = words.flatten().dictionary_encode()
        offsets = words.offsets.to_numpy()
        self.bounds = (offsets - offsets[0]).astype(np.int64)
        self.numbers = coded.indices.to_numpy()
        self.characters = pc.utf8_length(coded.dictionary).to_numpy().astype(np.int64)
        letters = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"[^\p{L}\p{M}]+", "")
        self.letters = pc.utf8_length(letters).to_numpy().astype(np.int64)
        self.written = np.flatnonzero(self.letters)
        line = " " + " ".join(w for w in letters.to_pylist() if w) + " "
        codes = np.frombuffer(line.encode("utf-32-le"), np.uint32)
        sizes = self.letters[self.written]
        #: Where each written word's trigrams begin; a word has as many as letters.
        self.first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)
        mixed = (codes[at] * np.uint32(2654435761)) ^ (codes[at + 1] * np.uint32(2246822519)) ^ (codes[at + 2] * np.uint32(3266489917))
        self.trigrams = (mixed * np.uint32(668265263)) >> np.uint32(16)
        scripts = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
        begins = np.array([begin for begin, _ in SCRIPTS])
        self.scripts = scripts[np.searchsorted(begins, codes[at[self.first]], "right") - 1] if len(sizes) else np.empty(0, int)


def learn(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> dict:
    """A model from the columns doc_id, text and lang; rows without text or lang are skipped.

    It holds one table of TRIGRAM_SLOTS numbers for each language, whatever the rows.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", F.col("lang").cast("string"))
    share = min(1.0, max_documents / max(1, rows.count()))
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in portions(batches):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                words = Words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
                uses = np.bincount(words.numbers, minlength=len(words.letters))[words.written]
                grams = np.bincount(words.trigrams, np.repeat(uses, words.letters[words.written]), TRIGRAM_SLOTS)
                scripts = np.bincount(words.scripts, uses, len(SCRIPT_NAMES))
                totals[lang] = totals.get(lang, 0) + np.concatenate([grams, scripts])
        for lang, total in totals.items():
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slots), pa.string()), pa.array(slots, pa.int32()), pa.array(total[slots], pa.float64())],
                names=["lang", "slot", "n"],
            )

    counted = rows.mapInArrow(count, "lang string, slot int, n double").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    langs = sorted(table.lang.unique())
    totals = np.zeros((TRIGRAM_SLOTS + len(SCRIPT_NAMES), len(langs)))
    totals[table.slot, np.searchsorted(langs, table.lang) if langs else table.slot] = table.n
    grams, scripts = totals[:TRIGRAM_SLOTS] + 0.1, totals[TRIGRAM_SLOTS:]
    return {
        "langs": langs,
        "scores": np.log(grams / grams.sum(axis=0)).astype(np.float32),
        "candidates": scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=0), 1),
    }


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """For each row of scores (a word by languages) the language on its text's best path.

    All texts advance by one word at a time, the longest first, so that those still
    under way are the first rows.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    n_langs, longest = scores.shape[1], int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")
    came_from = np.empty(scores.shape, np.int8)
    total = np.zeros((len(lengths), n_langs), np.float32)
    own = np.arange(n_langs, dtype=np.int8)
    for t in range(longest):
        rows = starts[: active[t]] + t
        now = total[: active[t]]
        best = now.argmax(axis=1)
        switched = now[np.arange(len(now)), best][:, None] - (penalty if t else 0)
        came_from[rows] = np.where(switched > now, best[:, None], own)
        total[: active[t]] = np.maximum(now, switched) + scores[rows]
    path = np.empty(len(scores), np.int8)
    state = total.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        rows = starts[: active[t]] + t
        path[rows] = state[: active[t]]
        state[: active[t]] = came_from[rows, state[: active[t]]]
    return path


def identify(docs: DataFrame, model: dict, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """docs with lang_pred, lang_score and lang_spans, from the column text alone.

    lang_spans lists the stretches of one language with their first character and the
    one after their last. lang_pred is the language of most letters and lang_score
    their share. A text that is null or has no letter is `und` with score 0 and no
    spans, and so is every text if the model has no language. Columns of docs with
    these names are replaced.
    """
    spans_type = "array<struct<lang: string, start: int, end: int>>"
    shared: Broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [label(texts.slice(at, 2000)) for at in range(0, max(1, len(texts)), 2000)]
            yield pa.concat_arrays(parts)

    def label(texts: pa.Array) -> pa.Array:
        model = shared.value
        langs = [*model["langs"], "und"]
        words = Words(texts)
        n_words, n_langs = len(words.letters), len(langs) - 1
        scores = np.zeros((n_words, n_langs), np.float32)
        if n_langs and len(words.written):
            fits = model["candidates"][words.scripts]
            barred = np.where(fits | ~fits.any(axis=1, keepdims=True), 0, -100).astype(np.float32)
            scores[words.written] = np.add.reduceat(model["scores"][words.trigrams], words.first) + barred
            path = best_path(scores[words.numbers], words.bounds, penalty)
        else:
            path = np.zeros(len(words.numbers), np.int8)
        text_of = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        letters = words.letters[words.numbers]
        held = np.bincount(text_of * (n_langs + 1) + path, letters, len(texts) * (n_langs + 1)).reshape(len(texts), -1)
        all_letters = held.sum(axis=1)
        best = np.where(all_letters > 0, held.argmax(axis=1), n_langs) if n_langs else np.zeros(len(texts), int)
        share = held.max(axis=1) / np.maximum(all_letters, 1) if n_langs else np.zeros(len(texts))

        ends = np.cumsum(words.characters[words.numbers] + 1)
        begins = ends - words.characters[words.numbers] - 1
        known = np.flatnonzero(all_letters[text_of] > 0) if n_langs else np.empty(0, int)
        text, lang = text_of[known], path[known]
        new = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(lang, prepend=-1))
        last = np.append(new[1:], len(known))[: len(new)] - 1
        origin = begins[words.bounds[text[new]]]
        spans = pa.StructArray.from_arrays(
            [
                pa.array(np.array(langs, object)[lang[new]], pa.string()),
                pa.array(begins[known[new]] - origin, pa.int32()),
                pa.array(ends[known[last]] - 1 - origin, pa.int32()),
            ],
            names=["lang", "start", "end"],
        )
        offsets = np.concatenate(([0], np.cumsum(np.bincount(text[new], minlength=len(texts)))))
        return pa.StructArray.from_arrays(
            [
                pa.array(np.array(langs, object)[best], pa.string()),
                pa.array(share, pa.float64()),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
            ],
            names=["lang", "score", "spans"],
        )

    # Spark copies a deterministic function into filters on its result, and would then read every text twice.
    found = F.arrow_udf(predict, f"struct<lang: string, score: double, spans: {spans_type}>").asNondeterministic()
    return (
        docs.withColumn("_found", found(F.col("text").cast("string")))
        .withColumns({"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score"), "lang_spans": F.col("_found.spans")})
        .drop("_found")
    )


def held_out(folds: int = 5) -> Column:
    """Documents that the model never learns from, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == 0
