"""Small corpora built here, compared with brute force, round trips or held-out labels."""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rill.llm import (common, exact_dedup, fingerprints, fixity, language, language_model, near_dedup, packing, queries,
                      subwords, toxicity)
from tests.oracle import compare, duck

DOCS = "doc_id long, text string, lang string, norm string, block string, node long"
WORDS = [a + b for a in "ba de fi go lu ma ne po ri su".split() for b in "kar len mis nor tup".split()]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: random words, copies, near copies, and odd ones."""
    rng = random.Random(5)
    out = [" ".join(rng.choices(WORDS, k=rng.choice([3, 40, 200]))) for _ in range(60)]
    out += [out[1].upper(), out[1], out[2] + " tail", " ".join(out[3].split()[:-1] + ["other"]), None, "", " \n\t ", "one two", "12 34",
            "é ß 日本 ▁ \U0001f600", " ".join(rng.choices(WORDS, k=30_000))]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", "clash", "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_groups(docs, texts, empty):
    found = by_id(exact_dedup.exact_groups(docs, keep="largest"))
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if lower(other) == lower(text)]
        assert tuple(found[i])[1:] == (max(same), len(same), i == max(same), hashlib.sha256(lower(text).encode()).hexdigest())
    assert exact_dedup.exact_groups(empty).isEmpty()


def test_exact_duplicates_match_sql(spark, small_root):
    assert compare(queries.exact_duplicates(spark, small_root), duck(small_root), exact_dedup.EXACT_GROUPS_SQL) is None


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def linked(sets, percent):
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    root = list(range(len(sets)))
    before = None
    while root != before:
        before = list(root)
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return root


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_groups(docs, texts, empty, width, percent):
    sets = [shingles(t, width) for t in texts]
    found = by_id(near_dedup.near_groups(docs, width, percent))
    assert [found[i]["component_id"] for i in range(len(texts))] == linked(sets, percent)
    assert [found[i]["n_shingles"] for i in range(len(texts))] == list(map(len, sets))
    assert near_dedup.near_groups(empty).isEmpty()


def test_a_large_group_of_near_copies_is_one_component(spark):
    rng = random.Random(1)
    base = rng.choices(WORDS, k=150)
    rows = []
    for i in range(400):
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(150)] = f"new{rng.random()}"
        rows.append((i, " ".join(words)))
    found = by_id(near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85))
    assert [found[i]["component_id"] for i in range(400)] == linked([shingles(t, 3) for _, t in rows], 85)


def test_repeated_links_of_a_node_are_thinned_before_the_joins(spark, monkeypatch):
    sizes = []

    def counted(df, purpose):
        table = common.stored(df, purpose)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(near_dedup, "stored", counted)
    links = spark.range(0, 300 * 20, 1, 20).selectExpr("id div 300 AS a", "20 + id % 300 AS b")  # 300 nodes, each linked in every task
    assert near_dedup.components(links).where("root = 0").count() == 320
    assert sizes[0] < 1000


def test_superminhash_estimates_likeness():
    a, b = (common.mix(np.arange(s, s + 1000, dtype=np.uint64)) for s in (0, 200))
    x, y = near_dedup.superminhash([a, b], 256)
    assert abs((x == y).mean() - 800 / 1200) < 0.12


def test_packing_fills_sequences_without_gaps(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack(packing.token_pieces(docs, path, 100), 100).collect()
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for runs in places.values():
        at = 0
        for offset, length in sorted(runs):
            assert offset == at
            at += length
        assert at <= 100
    assert len(places) <= 1.02 * sum(r["length"] for r in rows) / 100 + 1
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    assert packing.pack(packing.token_pieces(empty, path)).isEmpty()


def test_remembered_words_encode_like_whole_texts(texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, encode = Tokenizer.from_file(path), packing.word_encoder(path)
    for text in [*filter(None, texts), "it's  o'clock now\r\nÁ <|endoftext|>x"]:
        assert np.frombuffer(encode([text])[0], np.uint32).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_exact_complements_are_used():
    assert packing.plan_sequences({60: 2, 30: 2, 10: 2}, 100) == [(2, [60, 30, 10])]


def test_subwords_decode_to_the_text(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = by_id(subwords.segment(docs, path, dropout=0.3))
    assert all(r["lossless"] for r in found.values()) and len(found) == len(texts)
    with open(path, "rb") as file:
        plain = subwords.Segmenter(file.read(), 0.0)
    assert found[0]["ids"] != plain.encode(texts[0]) and plain.decode(found[0]["ids"]) == texts[0]
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=path)
    assert all(plain.encode(t) == library.encode(t) for t in texts if t and "▁" not in t)
    assert subwords.segment(empty, path).isEmpty()


def test_short_and_long_chunks_merge_alike():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        segmenter = subwords.Segmenter(file.read(), 0.2)
    rng = random.Random(3)
    skips = set()
    for _ in range(3000):
        chunk = subwords.GAP + "".join(rng.choices("aabeeilnorst", k=rng.randrange(30)))
        draw = rng.randrange(2**64)
        found = segmenter.merge(chunk, segmenter.passed(draw), draw)
        assert found == segmenter.merge_long(chunk, segmenter.passed(draw), draw)
        skips.add(len(found[1]))
    assert {0, 1, 2, 3} <= skips


def test_texts_cut_together_have_the_ids_of_single_chunks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        segmenter = subwords.Segmenter(file.read(), 0.3)
    rng = random.Random(5)
    # Made-up texts with spaces, signs for a space, characters without a piece and long words.
    texts = ["", "x" * 300, *("".join(rng.choices("aet \n▁é\ue000\U0001f600", k=rng.randrange(80))) for _ in range(200))]
    for place, (text, found) in enumerate(zip(texts, segmenter.encode_all(texts, list(range(len(texts)))))):
        expected, turn = [], 0
        start = int(subwords.mix(np.array([place ^ segmenter.seed], np.uint64))[0])
        for n, plain in enumerate(f" {text}".split(subwords.GAP) if text else ()):
            expected += [segmenter.bytes[b] for b in subwords.GAP.encode()] if n else []
            for chunk in subwords.CHUNK.findall(plain.replace(" ", subwords.GAP)):
                draw = int(subwords.mix(np.array([(start + turn) % 2**64], np.uint64))[0])
                for piece in segmenter.merge_long(chunk, segmenter.passed(draw), draw)[0]:
                    expected += [segmenter.ids[piece]] if piece in segmenter.ids else [segmenter.bytes[b] for b in piece.encode()]
                turn += 1
        assert found.tolist() == expected


def test_each_occurrence_of_a_word_is_cut_anew():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        segmenter = subwords.Segmenter(file.read(), 0.1)

    def cuts(word):
        ids = segmenter.encode(" ".join([word] * 4000))
        starts = [i for i, x in enumerate(ids) if segmenter.decoded[x].startswith(b" ")] + [len(ids)]
        return [tuple(ids[a:b]) for a, b in zip(starts, starts[1:])]

    # The word "a" is one merge, of the space and the letter.
    assert cuts("a").count((segmenter.ids[f"{subwords.GAP}a"],)) / 4000 == pytest.approx(0.9, abs=0.02)
    assert len(set(cuts("segmentation"))) > 10
    assert segmenter.encode("of " * 99, 1) != segmenter.encode("of " * 99, 2)


def test_fingerprints_recover_the_share_of_paragraphs(docs, texts, empty):
    found = by_id(fingerprints.compare_versions(docs))
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        owner, digest = fingerprints.paragraph_digests([text, edited, after])
        one, two, three = (set(digest[owner == k]) for k in range(3))
        assert found[i]["near_edited"] == pytest.approx(len(one & two) / len(one | two) if one | two else 1)
        assert found[i]["near_next"] == pytest.approx(len(one & three) / len(one | three) if one | three else 1)
    assert fingerprints.compare_versions(empty).isEmpty()


def test_stored_fingerprints_are_enough_to_compare_texts(docs, texts):
    rows = docs.sort("doc_id").collect()
    found = by_id(fingerprints.compare_versions(docs))
    ids = [r["doc_id"] for r in rows]
    stored = [found[i]["fingerprint"] for i in ids]
    assert list(fingerprints.alike(stored, [found[i]["edited_fingerprint"] for i in ids])) == [found[i]["near_edited"] for i in ids]
    assert list(fingerprints.alike(stored, stored[-1:] + stored[:-1])) == [found[i]["near_next"] for i in ids]
    assert len(set(stored)) == len({t or "" for t in texts})


def test_a_text_is_cut_alike_after_any_other():
    text = "a b c d e f g h i j k l m n o p"
    owner, digest = fingerprints.paragraph_digests([text, "x", text, "yz", " " + text, "q", " " + text])
    same = [set(digest[owner == i]) for i in range(7)]
    assert same[0] == same[2] and same[4] == same[6]


def test_languages_of_held_out_texts(spark, empty):
    rng = random.Random(2)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгде"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30)), lang)
            for i, lang in enumerate(list(letters) * 20)] + [(90, None, "aa"), (91, "12 !", "aa"), (92, "abc", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(language.identify(table, F.col("doc_id") < 30))
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[:60])
    assert [found[i]["lang_pred"] for i in (90, 91)] == ["und", "und"]
    assert sorted(r["doc_id"] for r in language.in_known_language(table, F.col("doc_id") < 30).where("doc_id > 80").collect()) == [92]
    assert {r["lang_pred"] for r in language.identify(table, F.lit(False)).collect()} == {"und"}
    assert language.identify(empty, F.lit(True)).isEmpty()


def test_texts_in_unlearned_scripts_are_in_no_known_language(spark):
    rng = random.Random(8)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", None: "αβγδεζηθ"}
    rows = [(i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(60)), lang) for i, lang in enumerate(list(letters) * 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.in_known_language(table, F.lit(True)).collect()
    assert sorted(r["doc_id"] for r in kept) == [i for i, _, lang in rows if lang]


def test_toxic_texts_are_rejected(spark, docs, empty):
    # Made up for the test: "zork" and its forms stand for insults.
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(WORDS, k=40) + (["zork" + rng.choice(WORDS), "blem"] if i % 5 == 0 else []))) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = table.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    found = by_id(toxicity.toxicity(table, labels))
    assert all(found[i]["rejected"] == (i % 5 == 0) for i in range(300))
    assert toxicity.without_toxic(table, labels).count() == 240
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.toxicity(empty, labels).isEmpty()


def test_language_model_beats_word_counts_on_held_out_texts(spark, docs, texts, empty):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(WORDS, k=20) + [rng.choice(WORDS) + rng.choice(WORDS)])) for i in range(600)]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 0).collect()
    held = [r for r in found if r["held_out"]]
    assert len(found) == 600 and sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    odd = by_id(language_model.score_texts(docs, F.lit(False)))
    assert all(odd[i]["n_tokens"] == len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) + 1 for i, t in enumerate(texts))
    assert {r["score"] for r in language_model.score_texts(docs, F.lit(True)).collect()} == {0.0}
    assert language_model.score_texts(empty, F.lit(False)).isEmpty()


def test_language_model_prefers_texts_to_their_shuffled_words(spark):
    # Made-up language: each word is followed by one of three others.
    rng = random.Random(11)
    after = {w: rng.sample(WORDS, 3) for w in WORDS}
    rows = []
    for i in range(400):
        words = [rng.choice(WORDS)]
        while len(words) < 30:
            words.append(rng.choice(after[words[-1]]))
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(rng.sample(words, 30)))]
    table = spark.createDataFrame([r for r in rows if r[0] % 2 == 0 or r[0] >= 700], "doc_id long, text string")
    found = by_id(language_model.score_texts(table, F.col("doc_id") >= 700))
    assert all(found[i]["score"] > found[i + 1]["score"] + 5 for i in range(700, 800, 2))
    train = [w for i, t in rows if i < 700 and i % 2 == 0 for w in [*t.split(), ""]]
    count = {w: train.count(w) for w in set(train)}
    for i, text in rows:
        if i in found:
            tokens = [*text.split(), ""]
            assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (31, sum(w in count for w in tokens), len(train))
            assert found[i]["base_score"] == pytest.approx(sum(np.log10((count.get(w, 0) + 1) / (len(train) + len(count) + 1)) for w in tokens))


def test_common_words_get_more_tables_than_fixed_phrases():
    # Word 0 follows each of 200 words, 40 times; word 1 follows only word 7, as often.
    before = np.array([*range(200), 7, *range(200)])
    word = np.array([0] * 200 + [1] + [2 + u for u in range(200)])
    counts = np.array([40] * 201 + [1] * 200)
    tables = language_model.seat_words(before, word, counts, 1.0, np.random.default_rng(3))
    assert (tables >= 1).all() and (tables <= counts).all()
    assert tables[:200].mean() > 3 and tables[200] == 1 and (tables[201:] == 1).all()


def test_preparing_a_corpus_keeps_one_row_of_each_text(spark, tmp_dir):
    rng = random.Random(7)
    one, two, three, four = (" ".join(rng.choices(WORDS, k=60)) for _ in range(4))
    rows = [(None, one), (None, two), (5, three), (5, three), (5, four), (7, two), (None, two + " tail"), (3, three + " tail")]
    spark.createDataFrame([(i, t, "xx") for i, t in rows], "doc_id long, text string, lang string").write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    docs = common.read_documents(spark, tmp_dir)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = common.stored(stage(spark, docs, tmp_dir), "test-stage")
    assert sorted(map(tuple, docs.select("text", "doc_id").collect())) == sorted(
        [(one, None), (two, 7), (three + " tail", 3), (four, 5)])
    assert corpus_pipeline.run(spark, tmp_dir).count() == 4


def test_audit_finds_damaged_records(spark):
    schema = "file string, offset long, record string"
    good = [(f"f{i % 3}", i * 50_000, f"record {i}") for i in range(60)] + [(None, 0, None)]
    bad = [(f, o, "damaged" if o == 500_000 else r) for f, o, r in good if o != 1_000_000] + [("f9", 7, "new")]
    found = fixity.audit(spark.createDataFrame(good, schema), spark.createDataFrame(bad, schema))
    assert sorted((r["file"], r["offset"], r["status"]) for r in found.collect()) == [
        ("f1", 500_000, "changed"), ("f2", 1_000_000, "missing"), ("f9", 7, "extra")]
    assert fixity.audit(spark.createDataFrame(good, schema), spark.createDataFrame(good, schema)).isEmpty()


def test_words_are_spelled_in_bounded_memory():
    words = [b"", *(b"%d" % (i % 50_000) for i in range(200_000))]
    tracemalloc.start()
    grams, uses = language_model.spelled_grams(words, np.ones(len(words), np.int64))
    language_model.word_keys(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    owner, gram = language_model.spelled(words)
    expected, counts = np.unique(gram, return_counts=True)
    assert np.array_equal(grams, expected) and np.array_equal(uses, counts)
    # Spelling all words at once takes about twice as much.
    assert peak < 5 * gram.nbytes
