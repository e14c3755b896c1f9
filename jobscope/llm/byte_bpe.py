"""Encoding and decoding with byte-level BPE, in fragments between certain cuts.

Where two neighbouring bytes occur inside no token of the vocabulary, no token can span
them. A text is cut at all such places, each distinct fragment is encoded once, and the
ids are joined again. The cuts leave out the few places where the tokenizer's own
splitting looks at the neighbouring character: after white space, and at apostrophes.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.tokenizing import share_tokenizer

#: Bytes of text, or ids, that a task works on at a time; a longer text is a portion of its own.
PORTION = 4 << 20
#: About 40 MB in each worker process.
FRAGMENTS_REMEMBERED = 200_000
LONGEST_REMEMBERED = 48


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary: printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def token_bytes(spec: str) -> list[bytes]:
    """The bytes of each token, by id."""
    described, letters = json.loads(spec), byte_letters()
    tokens = described["model"]["vocab"] | {t["content"]: t["id"] for t in described["added_tokens"]}
    found = [b""] * (max(tokens.values()) + 1)
    for token, number in tokens.items():
        found[number] = bytes(letters[c] for c in token) if letters.keys() >= set(token) else token.encode()
    return found


def check_byte_level(spec: str) -> None:
    """Raise unless the tokenizer is byte-level BPE whose splitting these cuts respect."""
    described = json.loads(spec)
    split, model = described.get("pre_tokenizer") or {}, described["model"]
    sound = (
        described.get("normalizer") is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix", "end_of_word_suffix"))
        and not any(t[k] for t in described["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))
    )
    if not sound:
        raise ValueError("only byte-level BPE tokenizers without a normalizer or an added first space can be used")


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """For each pair of bytes (256 * first + second), whether a text may be cut between them."""
    inside = np.zeros((256, 256), bool)
    for token in tokens:
        pairs = np.frombuffer(token, np.uint8)
        inside[pairs[:-1], pairs[1:]] = True
    cut = ~inside
    cut[: ord(" ") + 1] = cut[0x7F] = False
    cut[:, 0x80:0xC0] = False  # within a character
    cut[:, ord("'")] = False
    cut[ord("'"), ord("a") : ord("z") + 1] = False
    return cut.ravel()


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place may be white space beyond ASCII."""
    last, middle, first = (data[np.maximum(at - n, 0)] for n in (1, 2, 3))
    spaces = ((0xE1, 0x9A), (0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80))
    return (last >= 0x80) & ((middle == 0xC2) | np.logical_or.reduce([(first == a) & (middle == b) for a, b in spaces]))


def portions(batches: Iterator[pa.RecordBatch], column: str, size: int = PORTION) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts or lists in a column hold about size bytes or values together."""
    for batch in batches:
        ends, at = _offsets(batch.column(column)), 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def _offsets(array: pa.Array) -> np.ndarray:
    return np.frombuffer(array.buffers()[1] or b"\0\0\0\0", np.int32)[array.offset : array.offset + len(array) + 1]


def _pieces(data: pa.Buffer, ends: np.ndarray) -> pa.Array:
    """The stretches of a buffer between the given places, without copying it."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), data])


class FragmentEncoder:
    """Encodes batches of texts, remembering short fragments of earlier batches."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cut = certain_cuts(token_bytes(spec))
        self._known: dict[bytes, bytes] = {}

    def fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The fragments of all texts in a row, and where each text's fragments begin and end."""
        ends, data = _offsets(texts), texts.buffers()[2]
        if not len(texts) or ends[0] == ends[-1]:
            return pa.array([], pa.binary()), np.zeros(len(texts) + 1, np.int64)
        raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
        at = np.flatnonzero(self._cut[raw[:-1].astype(np.uint16) << 8 | raw[1:]]) + 1
        at = at[~_after_wide_space(raw, at)] + ends[0]
        places = np.union1d(at, ends)
        return _pieces(data, places), np.searchsorted(places, ends)

    def _ids(self, fragments: list[bytes]) -> list[bytes]:
        """For each fragment its ids as little-endian unsigned 32-bit integers."""
        if len(self._known) > FRAGMENTS_REMEMBERED:
            self._known.clear()
        known, new = self._known, {}
        todo = [f for f in fragments if f not in known]
        for start in range(0, len(todo), 10_000):
            part = todo[start : start + 10_000]
            ids = [e.ids for e in self._tokenizer.encode_batch_fast([f.decode() for f in part], add_special_tokens=False)]
            raw = np.fromiter(chain.from_iterable(ids), "<u4").tobytes()
            ends = [4 * n for n in accumulate(map(len, ids))]
            new.update((f, raw[a:b]) for f, a, b in zip(part, [0, *ends], ends))
        found = [known[f] if f in known else new[f] for f in fragments]
        known.update((f, ids) for f, ids in new.items() if len(f) <= LONGEST_REMEMBERED)
        return found

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Each text's ids."""
        pieces, bounds = self.fragments(texts)
        coded = pieces.dictionary_encode()
        ids = self._ids(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, starts = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
        numbers = coded.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[numbers])))
        jump = np.repeat(starts[numbers] - ends[:-1], sizes[numbers])
        return pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), pa.array(flat[jump + np.arange(ends[-1])].view(np.int32)))


def _remembered(shared: Broadcast, name: str, make):
    """What a worker process makes of a tokenizer file, once for all of its tasks."""
    state = shared.value
    if name not in state:
        state[name] = make(state["spec"])
    return state[name]


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id and ids (array of int) of every whole text, as the tokenizers library encodes it.

    No tokens are added; special strings inside a text become their tokens. docs needs
    doc_id and text, and other columns are not read. A null or empty text has no ids, bytes
    that are not UTF-8 count as U+FFFD, and repeated rows stay. Raises ValueError for a
    tokenizer file of another kind than byte-level BPE.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)
    check_byte_level(shared.value["spec"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _remembered(shared, "fragments", FragmentEncoder)
        for batch in portions(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), encoder.encode(batch.column("text"))], names=["doc_id", "ids"])

    text = F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """encoded with a column text, made from its column ids; an earlier text column is replaced.

    Special tokens become their strings. Null or unknown ids add nothing, bytes that are not
    UTF-8 become U+FFFD, and a null array gives an empty text.
    """
    shared = share_tokenizer(encoded.sparkSession, tokenizer_path)
    kept = encoded.drop("text").withColumn("ids", F.coalesce(F.col("ids").cast("array<int>"), F.array().cast("array<int>")))
    names = [*kept.columns, "text"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _remembered(shared, "tokens", lambda spec: pa.array([*token_bytes(spec), b""], pa.binary()))
        for batch in portions(batches, "ids"):
            lists = batch.column("ids")
            ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            joined = tokens.take(pa.array(np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1)))
            ends = _offsets(lists)
            texts = _pieces(joined.buffers()[2], _offsets(joined)[ends - ends[0]])
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:
                texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=names)

    schema = kept.withColumn("text", F.lit("")).schema
    return kept.mapInArrow(decode, schema)
