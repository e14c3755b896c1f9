"""Byte-level encoding against the tokenizers library, on invented texts."""

import json
import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobscope.llm import byte_bpe

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATH = os.path.join(FOLDER, "byte_bpe_50k.json")
DOCS = "doc_id long, text string, ids string"

TEXTS = [
    None,
    "",
    " ",
    "one",
    "  two  words \n\n\tq  x\t z",
    "Don't stop, they'll've said: it's ''s )'s <|endoftext|> 42 \x1c é é İstanbul 日本語。　かな",
    "no-break space, thin space  x, ideographic　space   line\u0085next ﻿",
    "zxqjv" * 4000,
    "👩‍👩‍👧 ünïcode “quotes” — dashes…\r\n\r\n    indented(code) == x_y\n",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_ids_and_texts_equal_the_library(spark, library):
    rows = [(i, t, "clash") for i, t in enumerate([*TEXTS, TEXTS[5]])]
    encoded = byte_bpe.encode_texts(spark.createDataFrame(rows, DOCS), PATH)
    found = {r.doc_id: (r.ids, r.text) for r in byte_bpe.decode_ids(encoded, PATH).collect()}
    ids = [library.encode(t or "", add_special_tokens=False).ids for _, t, _ in rows]
    assert found == {i: (x, library.decode(x, skip_special_tokens=False)) for i, x in enumerate(ids)}
    assert byte_bpe.encode_texts(spark.createDataFrame([], DOCS), PATH).count() == 0


def test_cuts_never_change_ids_whatever_stands_beside_them(library):
    pick = random.Random(7)
    signs = ["'", "'s", "'re", " ", "  ", "\t", "\n", " ", " ", "　", "\x85", "\x1f", "a", "q", "Zx", "7", "!", ")", "é", "ß", "語", "か", "。", "’", "<|endoftext|>", "<|", "́"]
    texts = ["".join(pick.choice(signs) for _ in range(pick.randrange(1, 30))) for _ in range(4000)]
    with open(PATH, encoding="utf-8") as f:
        encoder = byte_bpe.FragmentEncoder(f.read())
    pieces, bounds = encoder.fragments(pa.array(texts))
    assert len(pieces) > 3 * len(texts) and b"".join(pieces.to_pylist()).decode() == "".join(texts)
    found = encoder.encode(pa.array(texts)).to_pylist()
    for text, ids in zip(texts, found):
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_odd_ids_are_decoded_without_failing(spark, library):
    """Made up: half of a character, ids beyond the vocabulary, nulls."""
    half = library.encode("語", add_special_tokens=False).ids[:1]
    lists = spark.createDataFrame([(1, half), (2, [None, -5, 10**6, 40]), (3, None), (4, [])], "doc_id long, ids array<int>")
    texts = {r.doc_id: r.text for r in byte_bpe.decode_ids(lists, PATH).collect()}
    assert texts == {1: "�", 2: library.decode([40]), 3: "", 4: ""}


def test_bytes_that_are_no_text_count_as_replacement_characters(spark, library):
    """Made up: a text with a stray byte."""
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.expr("cast(X'61FF62' as string)").alias("text"))
    assert byte_bpe.encode_texts(docs, PATH).first().ids == library.encode("a�b", add_special_tokens=False).ids


def test_other_kinds_of_tokenizers_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        byte_bpe.encode_texts(spark.createDataFrame([], DOCS), os.path.join(FOLDER, "word_bpe_49k.json"))
    with open(PATH, encoding="utf-8") as f:
        described = json.load(f)
    described["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="first space"):
        byte_bpe.check_byte_level(json.dumps(described))
