"""Token ids of whole texts, by a tokenizer that drops white space.

Such a tokenizer never joins characters across a space, so a text's ids are its
words' ids in a row. Arrow finds the distinct words of a batch, and each one is
encoded once by the tokenizers library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: About 150 MB in each worker process.
WORDS_REMEMBERED = 600_000

# Latin-1 letters with closing ASCII signs: lower-casing maps them one to one, and the
# letters and the signs are separate pieces for the tokenizer. Apostrophes are not among
# the signs, since some endings begin with one.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_LETTERS = re.compile(r"[a-zß-öø-ÿ]+")


def portions(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Batches of fewer rows, so that a task holds the words of few texts at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


class WordEncoder:
    """Encodes batches of texts, remembering the words of earlier batches."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        self._known: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        #: Whether a token is the last one of a word of letters.
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _learn_letters(self, words: list[str]) -> bool:
        """Learn words of letters a hundred to a text, which is faster; False if the tokens do not show where they end."""
        texts = [" ".join(words[at : at + 100]) for at in range(0, len(words), 100)]
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), "<u4")
        ends = (4 * (np.flatnonzero(self._last[ids]) + 1)).tolist()
        if len(ends) != len(words):
            return False
        raw = ids.tobytes()
        self._known.update((w, raw[a:b]) for w, a, b in zip(words, [0, *ends], ends))
        return True

    def _learn(self, words: set[str]) -> None:
        todo = [w for w in words if w not in self._known]
        if len(self._known) + len(todo) > WORDS_REMEMBERED:
            self._known.clear()
            todo = list(words)
        letters = [w for w in todo if _LETTERS.fullmatch(w)]
        single = [w for w in todo if not _LETTERS.fullmatch(w)]
        for at in range(0, len(letters), 10_000):
            part = letters[at : at + 10_000]
            if not self._learn_letters(part):
                single += part
        for at in range(0, len(single), 10_000):
            part = single[at : at + 10_000]
            ids = [e.ids for e in self._tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            raw = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
            ends = [4 * n for n in accumulate(map(len, ids))]
            self._known.update((w, raw[a:b]) for w, a, b in zip(part, [0, *ends], ends))

    def distinct(self, words: list[str]) -> list[bytes]:
        """For each word its ids as little-endian unsigned 32-bit integers."""
        known = self._known
        found = list(map(known.get, words))
        new = [at for at, ids in enumerate(found) if ids is None]
        parts = [(m[1].lower(), m[2]) if (m := _PLAIN_WORD.fullmatch(words[at])) else (words[at], "") for at in new]
        # Forms of words met before are likely to come again; those of rare words would only fill the memory.
        again = [at for at, (a, _) in zip(new, parts) if a in known]
        self._learn({a for a, _ in parts} | {b for _, b in parts})
        for at, (a, b) in zip(new, parts):
            found[at] = known[a] + known[b] if b else known[a]
        known.update((words[at], found[at]) for at in again)
        return found

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Where each text's words begin and end, each word's number, and the numbered words."""
        filled = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        words = pc.split_pattern(filled, " ")
        coded = words.flatten().dictionary_encode()
        offsets = words.offsets.to_numpy()
        return offsets - offsets[0], coded.indices.to_numpy(), coded.dictionary

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each text's words begin and end, and each word's characters and tokens."""
        bounds, numbers, words = self._words(texts)
        tokens = np.fromiter(map(len, self.distinct(words.to_numpy(zero_copy_only=False).tolist())), np.int64, len(words)) // 4
        characters = pc.utf8_length(words).to_numpy().astype(np.int64)
        return bounds, characters[numbers], tokens[numbers]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin and end."""
        bounds, numbers, words = self._words(texts)
        ids = pa.array(self.distinct(words.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(pa.array(numbers))
        _, ends, flat = ids.buffers()
        return np.frombuffer(flat or b"", "<u4"), np.frombuffer(ends, np.int64)[: len(numbers) + 1][bounds] // 4


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file to the tasks; it has a few megabytes whatever the tables' size."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast({"spec": f.read()})


def encoder_of(shared: Broadcast) -> WordEncoder:
    """The worker process's encoder: what it learns in one task serves the next."""
    state = shared.value
    if "encoder" not in state:
        state["encoder"] = WordEncoder(state["spec"])
    return state["encoder"]
