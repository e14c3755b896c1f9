"""Pack tokenised documents into training sequences of several lengths.

Context sizes are powers of two. A document longer than the longest context
fills whole windows of it; what is left goes to the smallest context that holds
it. Windows are packed from the longest context to the shortest, and the gap
behind a document is filled with shorter documents, the last one cut to fit. So
every sequence is full and needs no padding. Sequences are then dealt to step
groups of about equal token counts.

All of it happens within a task, on the documents the task reads: nothing is
shuffled, and a lost task gives the same sequences when it runs again.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.tokenizing import encoder_of, portions, share_tokenizer

CONTEXTS = (2048, 1024, 512, 256)
STEP_TOKENS = 32 * 2048
#: Sequences that a task hands over at a time: two megabytes of tokens.
WINDOWS_SENT = 256
SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, sequence_length long, step long"
)


class Piece:
    """Tokens start to start + length of one document; ids holds their bytes."""

    __slots__ = ("doc_id", "start", "length", "ids", "doc_tokens")

    def __init__(self, doc_id, start, length, ids, doc_tokens):
        self.doc_id, self.start, self.length, self.ids, self.doc_tokens = doc_id, start, length, ids, doc_tokens

    def cut(self, n: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, n, self.ids[: 4 * n], self.doc_tokens),
            Piece(self.doc_id, self.start + n, self.length - n, self.ids[4 * n :], self.doc_tokens),
        )


def _length(piece: Piece) -> int:
    return piece.length


class Packer:
    """Holds the documents that wait for a window, by context size."""

    def __init__(self, contexts: tuple[int, ...]):
        self.contexts = sorted(contexts, reverse=True)
        if any(c < 1 or c & (c - 1) for c in self.contexts):
            raise ValueError("context sizes must be powers of two")
        self.waiting: dict[int, list[Piece]] = {c: [] for c in self.contexts}

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Route a document; gives the windows that it fills alone."""
        longest = self.contexts[0]
        while piece.length >= longest:
            head, piece = piece.cut(longest)
            yield [head]
        if piece.length:
            self._wait(piece)

    def _wait(self, piece: Piece) -> None:
        insort(self.waiting[min(c for c in self.contexts if c >= piece.length)], piece, key=_length)

    def _best(self, gap: int, below: int) -> Piece | None:
        """The longest waiting document of at most gap tokens, from contexts up to below."""
        for c in self.contexts:
            if c <= below and self.waiting[c]:
                at = bisect_right(self.waiting[c], gap, key=_length)
                if at:
                    return self.waiting[c].pop(at - 1)
        return None

    def windows(self) -> Iterator[list[Piece]]:
        """Pack full windows, longest context first, until too few documents wait."""
        for context in self.contexts:
            while self.waiting[context]:
                window, gap = [self.waiting[context].pop()], context
                gap -= window[0].length
                while gap and (piece := self._best(gap, context)):
                    window.append(piece)
                    gap -= piece.length
                if gap:
                    if longer := next((c for c in reversed(self.contexts) if self.waiting[c]), None):
                        head, rest = self.waiting[longer].pop(0).cut(gap)
                        window.append(head)
                        self._wait(rest)
                    else:
                        for piece in window:
                            self._wait(piece)
                        return
                yield window

    def rest(self) -> Iterator[list[Piece]]:
        """The last documents, in sequences whose lengths are falling powers of two."""
        pieces = [p for c in self.contexts for p in self.waiting[c]]
        left = sum(p.length for p in pieces)
        while left:
            size = min(1 << (left.bit_length() - 1), self.contexts[0])
            left -= size
            window = []
            while size:
                piece = pieces.pop()
                if piece.length > size:
                    piece, more = piece.cut(size)
                    pieces.append(more)
                window.append(piece)
                size -= piece.length
            yield window


def _dealt(windows: list[list[Piece]], step_tokens: int) -> list[int]:
    """A step group for each window, so that all groups hold about the same tokens."""
    sizes = [sum(p.length for p in w) for w in windows]
    loads = [(0, g) for g in range(max(1, round(sum(sizes) / step_tokens)))]
    groups = [0] * len(windows)
    for at in sorted(range(len(windows)), key=lambda i: -sizes[i]):
        load, groups[at] = loads[0]
        heapq.heapreplace(loads, (load + sizes[at], groups[at]))
    return groups


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 1,
    contexts: tuple[int, ...] = CONTEXTS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """One row for each piece of a document in a sequence.

    docs needs doc_id and text; a null text is empty and other columns are not
    read. A document's tokens are those of its whole text and then end_id. ids
    holds a piece's tokens as little-endian unsigned 32-bit integers. A document
    without text is one token long. Repeated rows are packed as often as they
    occur; an empty table gives no rows.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)
    schema = pa.schema(
        [(n, pa.binary() if t == "binary" else pa.int64()) for n, t in (c.split() for c in SCHEMA.split(", "))]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoder_of(shared), Packer(contexts)
        first = TaskContext.get().partitionId() << 32
        made = steps = 0
        end = end_id.to_bytes(4, "little")

        def rows(windows: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal made, steps
            groups = _dealt(windows, step_tokens)
            for begin in range(0, len(windows), WINDOWS_SENT):
                out = []
                for window, group in zip(windows[begin : begin + WINDOWS_SENT], groups[begin:]):
                    at, total = 0, sum(p.length for p in window)
                    for p in window:
                        out.append((p.doc_id, p.start, p.length, p.ids, p.doc_tokens, first + made, at, total, first + steps + group))
                        at += p.length
                    made += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
            steps += max(groups, default=-1) + 1

        for batch in portions(batches, 4000):
            ids, ends = encoder.encode(batch.column("text"))
            raw, windows = memoryview(ids).cast("B"), []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                n = b - a + 1
                windows += packer.add(Piece(doc_id, 0, n, bytes(raw[4 * a : 4 * b]) + end, n))
            del ids, raw
            windows += packer.windows()
            for at in range(0, len(windows), 4096):
                yield from rows(windows[at : at + 4096])
        yield from rows(list(packer.rest()))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)
