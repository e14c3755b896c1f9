"""Exact token counts of every prefix of a text that ends with a word.

The count of a prefix is the count of the prefix one word shorter plus the
tokens of the last word, because the tokenizer never joins characters across
white space. The stored counts answer budget and truncation questions, for any
budget, without encoding the text again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.tokenizing import encoder_of, portions, share_tokenizer


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), prefix_chars and prefix_tokens.

    Words are the stretches between spaces or line feeds. prefix_chars[i] is
    where word i ends, in characters, and prefix_tokens[i] the number of tokens
    up to there. docs needs doc_id and text; a null text is empty, and an empty
    text has one empty prefix. Special strings inside a text count as the
    tokenizer treats them by default; none are added.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared)
        for batch in portions(batches):
            bounds, characters, tokens = encoder.count(batch.column("text"))
            n_words = np.diff(bounds)

            def running(values: np.ndarray) -> np.ndarray:
                total = np.concatenate(([0], np.cumsum(values)))
                return total[1:] - np.repeat(total[bounds[:-1]], n_words)

            offsets = pa.array(bounds, pa.int32())
            lists = [
                pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32()))
                for x in (running(characters + 1) - 1, running(tokens))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), *lists],
                names=["doc_id", "n_bytes", "prefix_chars", "prefix_tokens"],
            )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    columns = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return columns.mapInArrow(count, "doc_id long, n_bytes long, prefix_chars array<int>, prefix_tokens array<int>")


def total_tokens() -> Column:
    """Tokens of the whole text."""
    return F.element_at("prefix_tokens", -1).cast("long")


def chars_within(budget: int) -> Column:
    """Characters of the longest prefix of whole words that has at most budget tokens."""
    fitting = F.size(F.filter("prefix_tokens", lambda n: n <= budget))
    return F.when(fitting > 0, F.element_at("prefix_chars", fitting)).otherwise(0).cast("long")
