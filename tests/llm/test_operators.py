"""Each operator against a plain computation on small invented rows, odd ones included."""

import os
import re
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobscope.llm import (
    decontaminate,
    language,
    line_dedup,
    packing,
    quality,
    sharding,
    simhash,
    token_counts,
    tokenizing,
    vectors,
    word_model,
)

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DOCS = "doc_id long, text string, tokens string, key long"

# Invented for the tests: words without meaning, repeated and slightly changed texts.
WORDS = "amber birch cedar dune ember fjord grove heath islet jetty knoll ledge marsh notch oasis plain quarry ridge".split()
BASE = " ".join(WORDS * 2)
TEXTS = [
    BASE,
    BASE,
    BASE.replace("plain", "plateau", 1),
    None,
    "",
    "   \n\t",
    "one",
    "Don't stop, it's <|endoftext|> 42 x\x1cy é é İstanbul 日本語",
    "short line here\n" + BASE + "\nshort line here\n\nlast",
    " ".join(f"w{i}" for i in range(3000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(TEXTS)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def _library_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library_for_every_prefix_of_words(docs, no_docs):
    for row in token_counts.prefix_token_counts(docs, TOKENIZER).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.n_bytes == len(text.encode())
        assert row.prefix_chars[-1] == len(text) and row.prefix_tokens[-1] == len(_library_ids(text))
        for chars, tokens in list(zip(row.prefix_chars, row.prefix_tokens))[:40]:
            assert tokens == len(_library_ids(text[:chars]))
    assert token_counts.prefix_token_counts(no_docs, TOKENIZER).count() == 0


def test_packed_pieces_give_back_every_document_without_padding(docs, no_docs):
    rows = packing.pack_documents(docs, TOKENIZER).toPandas()
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        assert b"".join(pieces.ids) == np.array([*_library_ids(TEXTS[doc_id]), 1], "<u4").tobytes()
    assert set(rows.doc_id) == set(range(len(TEXTS)))
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        total = sequence.length.sum()
        assert total <= 2048 and total & (total - 1) == 0
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    assert packing.pack_documents(no_docs, TOKENIZER).count() == 0


def test_repeated_lines_go_and_every_document_stays(docs, no_docs):
    kept = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    seen, expected = [], {}
    for doc_id, text in enumerate(TEXTS):
        lines = []
        for line in (text or "").split("\n"):
            words = {w for w in re.split(r"[\x20\x09-\x0D]+", line.lower()) if w}
            if words and any(len(words & s) >= 0.8 * len(words | s) - 1e-9 for s in seen):
                continue
            seen += [words] if words else []
            lines.append(line)
        expected[doc_id] = None if text is None else "\n".join(lines)
    assert {i: r.text for i, r in kept.items()} == expected
    assert kept[0].tokens == "clash" and line_dedup.dedup_lines(no_docs).count() == 0


def test_fingerprints_and_groups_equal_brute_force(docs, no_docs):
    from xxhash import xxh64_intdigest

    def expected(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [expected(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for a, b in combinations(range(len(TEXTS)), 2):
        if bin(marks[a] ^ marks[b]).count("1") <= 4:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = simhash.near_duplicate_groups(docs, 4, 4).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == dict(enumerate(zip(marks, group)))
    assert simhash.near_duplicate_groups(no_docs, 4, 4).count() == 0


def test_ring_finds_every_pair_within_the_distance():
    rng = np.random.default_rng(1)
    ring = simhash.Ring(4)
    for _ in range(300):
        value = rng.integers(0, 2**63, dtype=np.uint64)
        other = value ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, 4, replace=False)))
        a, b = np.array([value]), np.array([other])
        assert {int(k[0]) for k in ring.keys(a, True)} & {int(k[0]) for k in ring.keys(b, False)}
        assert len(ring.close(a, b)) == 1


def test_items_are_found_inside_longer_documents(spark, docs, no_docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[3:15])), (2, "never seen words in any document"), (3, None), (4, "too short")], "item_id long, text string")
    found = decontaminate.find_items(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, 1) for i in (0, 1, 2, 8)}
    assert {r.doc_id for r in decontaminate.without_items(docs, items).collect()} == {3, 4, 5, 6, 7, 9}
    assert decontaminate.find_items(no_docs, items).count() == 0
    assert decontaminate.find_items(docs, items.limit(0)).count() == 0


def test_languages_of_texts_and_spans(spark, docs):
    english, french = "the and of with that this from have", "les des une dans pour avec vous nous"
    learned = [(i, " ".join(np.random.default_rng(i).permutation(t.split())), lang) for i in range(20) for t, lang in ((english, "en"), (french, "fr"))]
    model = language.learn(spark.createDataFrame([*learned, (99, None, "en"), (98, "x", None)], "doc_id long, text string, lang string"))
    texts = [f"{english} {english}\n{french} {french}", None, "12 !", "", french]
    rows = language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [(s.lang, texts[0][s.start : s.end]) for s in rows[0].lang_spans] == [("en", f"{english} {english}"), ("fr", f"{french} {french}")]
    assert [r.lang_pred for r in rows[1:]] == ["und", "und", "und", "fr"]
    nothing = language.learn(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_a_filter_on_languages_reads_no_text_twice(spark):
    docs = spark.range(10).select(F.col("id").alias("doc_id"), F.concat(F.lit("the text "), "id").alias("text"), F.lit("en").alias("lang"))
    found = language.identify(docs, language.learn(docs)).where("lang_pred <> 'und' AND lang_score >= 0.5")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert found.count() == 10


def test_shards_have_equal_bytes_and_gapless_slots(spark, no_docs):
    rows = [(i, "same text" if i % 3 == 0 else f"text {i} " * (i % 7)) for i in range(3000)] + [(3000, None)]
    dealt = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    sizes = dealt.groupby("shard")["size"].sum()
    assert len(dealt) == 3001 and len(sizes) == 8 and sizes.max() - sizes.min() < 0.03 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in dealt.groupby("shard").slot)
    assert sharding.assign_shards(no_docs).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 8))
    good = np.concatenate([centres[i % 5] + rng.normal(scale=0.25, size=8) for i in range(300)]).reshape(-1, 8)
    rows = [(i, v.tolist()) for i, v in enumerate(good)] + [(300 + i, good[0].tolist()) for i in range(50)]
    odd = [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8), (404, []), (405, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(len(rows))
    for _ in range(len(rows)):
        new = np.array([label[n].min() for n in near])
        if (new == label).all():
            break
        label = new
    expected = {i: (int(near[i].sum()) - 1, int(label[i])) for i in range(len(rows))} | {i: (0, i) for i, _ in odd}
    # One cell in one block, then seven cells in many blocks.
    for options in ({}, {"pivots": 7, "block_numbers": 400}):
        found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vector_groups(table, 0.95, **options).collect()}
        assert found == expected
    assert vectors.near_vector_groups(table.limit(0)).count() == 0


def test_a_vector_of_another_length_leaves_the_others_linked(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.1]), (2, [2.0, -1.0]), (3, [1.0, 2.0, 0.0]), (4, [1.0, 2.0, 0.1]), (5, [1.0] * 9)]
    found = vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


def test_vectors_without_an_id_and_vectors_of_one_id(spark):
    rows = [(None, [1.0, 2.0]), (1, [1.0, 2.1]), (1, [2.0, -1.0]), (3, [2.0, -1.1]), (4, [1.0, 2.1])]
    found = vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(map(str, ((r.vec_id, r.component_id) for r in found))) == ["(1, 1)", "(1, 1)", "(3, 1)", "(4, 1)", "(None, None)"]


def test_base_score_is_exact_and_the_model_beats_it_on_unseen_texts(spark, no_docs):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(WORDS, 30)) + f" rare{i}" for i in range(200)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    part = F.when(F.col("doc_id") % 4 != 0, F.when(F.col("doc_id") % 4 == 1, 1).otherwise(0))
    rows = {r.doc_id: r for r in word_model.score_texts(docs, part).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(texts)}
    seen = [w for i, t in tokens.items() if i % 4 for w in t]
    n, v = len(seen), len(set(seen))
    for i in (0, 1, 200):
        base = sum(np.log10((seen.count(w) + 1) / (n + v + 1)) for w in tokens[i])
        assert rows[i].base_score == pytest.approx(base) and rows[i].n_tokens == len(tokens[i])
    held_out = [r for r in rows.values() if r.part is None]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert word_model.score_texts(no_docs, part).count() == 0


def test_texts_without_words_count_as_one_end_token_each(spark):
    docs = spark.createDataFrame(list(enumerate(["a b", "", None, " \t", "b"])), "doc_id long, text string")
    rows = word_model.score_texts(docs, F.lit(0)).collect()
    assert {r.train_tokens for r in rows} == {8}
    base = {r.doc_id: r.base_score for r in rows}
    assert base[1] == base[2] == base[3] == pytest.approx(np.log10(6 / 12))
    assert base[0] == pytest.approx(np.log10(2 / 12) + np.log10(3 / 12) + np.log10(6 / 12))


def test_rare_words_are_predicted_from_the_word_before(spark):
    rng = np.random.default_rng(11)
    texts = [" ".join(f"first{i} second{i}" for i in rng.integers(0, 1500, 50)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    part = F.when(F.col("doc_id") % 4 != 0, F.when(F.col("doc_id") % 4 == 1, 1).otherwise(0))
    held_out = word_model.score_texts(docs, part).where("part IS NULL").toPandas()
    assert len(held_out) == 100 and (held_out.score > 0.6 * held_out.base_score).all()


def test_junk_and_abuse_are_told_from_plain_texts(spark, no_docs):
    rng = np.random.default_rng(7)
    plain = [" ".join(rng.choice(WORDS, 40)) + f" word{i}" for i in range(200)]
    junk = [t.upper() + "!!" for t in plain[:15]] + [t.replace(" ", " $$ ") for t in plain[:15]] + [t + " you idiot" for t in plain[:15]]
    docs = spark.createDataFrame(list(enumerate(plain + junk)) + [(999, None)], "doc_id long, text string")
    # A third of the abusive documents has no label.
    labels = spark.createDataFrame([(i, int(i >= 230)) for i in [*range(50), *range(230, 240)]], "doc_id long, toxic int")
    kept = {r.doc_id: r.kept for r in quality.judge(docs, labels).collect()}
    assert sum(kept[i] for i in range(200)) >= 198 and not any(kept[i] for i in range(200, 245))
    assert len(kept) == 246 and quality.judge(no_docs, labels).count() == 0


def test_a_rare_kind_of_junk_is_found_when_few_documents_are_learned_from(spark):
    rng = np.random.default_rng(13)
    # Invented for the test: plain texts, and a few with signs between all words.
    plain = [" ".join(rng.choice(WORDS, 40)) + f" word{i}" for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(plain + [t.replace(" ", " $$ ") for t in plain[:6]])), "doc_id long, text string")
    judged = quality.judge(docs, spark.createDataFrame([], "doc_id long, toxic int"), max_documents=100)
    kept = {r.doc_id: r.kept for r in judged.collect()}
    assert sum(kept[i] for i in range(3000)) >= 2970 and not any(kept[i] for i in range(3000, 3006))


def test_packed_sequences_leave_a_task_in_small_batches(spark, monkeypatch):
    """Runs the task's function here, on made-up texts of 1.2 million tokens."""
    import pyarrow as pa

    class Table:
        sparkSession = spark
        select = lambda self, *columns: self
        mapInArrow = lambda self, function, schema: function

    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    texts = pa.RecordBatch.from_pydict({"doc_id": list(range(400)), "text": ["one " * 3000] * 400})
    batches = list(packing.pack_documents(Table(), TOKENIZER)(iter([texts])))
    assert sum(sum(b.column("length").to_pylist()) for b in batches) == 400 * 3001
    assert max(sum(b.column("length").to_pylist()) for b in batches) <= 256 * 2048


def test_plain_words_are_encoded_in_groups_with_the_ids_they_have_alone():
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = tokenizing.WordEncoder(f.read())
    library, sent = encoder._tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder._tokenizer = Counted()
    words = [f"{a}{b}{c}" for a in ("über", "the", "q") for b in "abcdefghij" for c in ("ing", "ßt", "xqz")] + ["it's", "a1b2", "日本", "w</w>"]
    alone = [library.encode(w, add_special_tokens=False).ids for w in words]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.distinct(words)] == alone
    assert len(sent) < 10
