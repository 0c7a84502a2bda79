"""Corpus operators against brute force, on rows made up for these tests."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from rentscope.llm import (
    decontamination, languages, licences, near_duplicates, packing, personal_data, repeated_text, sharding,
    token_files, top_scores,
)
from rentscope.llm.components import components
from rentscope.llm.suffix_order import suffix_array
from rentscope.llm.tokens import Encoder, read_tokenizer

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "s", "ra", "vi", "do", "pe")]


@pytest.fixture(scope="module")
def texts():
    """Odd texts, copies, near copies and a shared passage, all invented."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    base, shared = prose(120), prose(60)
    near = [" ".join(w if rng.random() > 0.02 else "new" for w in base.split()) for _ in range(12)]
    rows = [None, "", " \n\t ", "one", "ONE", "é😀 ß", base, base, *near, *(f"{prose(30)} {shared} {prose(20)}" for _ in range(6)), prose(9000)]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns whose names some operators write themselves."""
    rows = [(i, t, "x", 0.5, "y") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, Spans string, score double, lang_pred string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_passages_match_brute_force(spark, texts, docs, empty):
    passage = texts[6][1].split()
    items = [(1, " ".join(passage[10:25]).upper()), (2, "One"), (3, None), (None, "absent words only"), (2, "One")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {tuple(w[i : i + min(10, len(w))]) for _, t in items if (w := words(t)) for i in range(len(w) - min(10, len(w)) + 1)}
    want = {}
    for i, t in texts:
        w, hit = words(t), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
        want[i] = (len(w), len(hit))
    for block_bytes in (1 << 20, 40):  # at once, and in several blocks
        found = decontamination.find_passages(docs, benchmark, block_bytes=block_bytes).collect()
        assert {r["doc_id"]: (r["benchmark_words"], sum(b - a for a, b in r["benchmark_spans"])) for r in found} == want
    clean = decontamination.remove_passages(docs, benchmark)
    assert clean.columns == docs.columns
    again = decontamination.find_passages(clean, benchmark)
    assert again.where(F.size("benchmark_spans") > 0).count() == 0
    assert decontamination.find_passages(empty, benchmark.where("false")).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_whole_tokenizer(texts, name):
    encoder = Encoder(read_tokenizer(name), known_pieces=50)
    odd = ["  a   b ", "a\n \nb", "don't 'the it's", "İ Σας é á x", "12 345,6", "a  ", "<|endoftext|>", "a  b"]
    for text in [*odd, *(t for _, t in texts if t)]:
        whole = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_texts_cut_together_equal_the_whole_tokenizer(texts, name):
    encoder = Encoder(read_tokenizer(name), known_pieces=50)
    rng = random.Random(3)
    signs = [*"  \n\n\t\r.,'!17azsSÉé×ßπΣж世ế’😀\u0301\u0085\u00a0\u2003\u3000\x00\x1c\x7f", "'ll", "word", "<|endoftext|>"]
    odd = ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(5000)]
    rows = [None, *odd, *(t for _, t in texts)]
    found = encoder.encode_all([t and t.encode() for t in rows], at_once=2000)
    for text, ids in zip(rows, found, strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_a_word_is_merged_once_whatever_follows_it():
    encoder, merged = Encoder(read_tokenizer("byte_bpe_50k.json")), []
    merge = encoder.merge
    encoder.merge = lambda piece: merged.append(piece) or merge(piece)
    list(encoder.encode_all([b"So bright, so bright. So bright!\nSo bright\nso bright; bright"]))
    assert sorted(merged) == sorted(["So", "Ġbright", ",", "Ġso", ".", "ĠSo", "!", "Ċ", "so", ";"])


def test_token_files_round_trip(spark, texts, docs, empty, tmp_path):
    definition = read_tokenizer("byte_bpe_50k.json")
    encoder = Encoder(definition)
    token_files.write_token_files(docs, f"{tmp_path}/ids", definition, segment_ids=500, block_ids=64)
    start = 0
    rows = token_files.read_token_files(spark, f"{tmp_path}/ids", with_ids=True).orderBy("doc_id").collect()
    for (i, text), row in zip(texts, rows, strict=True):
        ids = [*np.frombuffer(encoder.encode(text), "<u4").tolist(), 0]
        assert (row["doc_id"], row["start"], row["ids"]) == (i, start, ids)
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(empty, f"{tmp_path}/none", definition)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_packed_ids_unpack_with_escapes():
    rng = np.random.default_rng(1)
    for n in (0, 1, 59, 61, 4097):
        for high in (2, 300, 2**40):
            ids = rng.integers(0, high, n).astype(np.uint64)
            ids[n // 2 : n // 2 + 1] = 2**63 + 5
            words, blocks, escapes = token_files.pack(ids, 100)
            assert (token_files.unpack(words, blocks, escapes, n, 100) == ids).all()


def test_sequences_are_gapless_and_few(docs, empty):
    definition = read_tokenizer("word_bpe_49k.json")
    pieces = packing.token_pieces(docs, definition, capacity=256).cache()
    rows = packing.pack_pieces(pieces, capacity=256).collect()
    assert len(rows) == pieces.count()
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    # no packing has fewer: no two pieces longer than half a sequence share one
    lengths = [r["length"] for r in rows]
    assert len(sequences) <= max(-(-sum(lengths) // 256), sum(n > 128 for n in lengths)) + 1
    assert packing.pack_pieces(packing.token_pieces(empty, definition)).count() == 0


def test_sequence_plan_finds_a_perfect_packing():
    plan = packing.plan_sequences({6: 2, 5: 2, 4: 2, 3: 2, 2: 1}, 10)
    assert sum(times for _, times in plan) == 4


def test_languages_are_told_apart(spark, docs, empty):
    rng = random.Random(2)
    alphabets = {"aa": "abcdefg", "bb": "abcdxyz", "cc": "éèêëàâç", "dd": "éèêëùûî"}  # invented languages
    rows = [(i, "".join(rng.choice(letters + " ") for _ in range(200)), name)
            for i, (name, letters) in enumerate(list(alphabets.items()) * 60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(labelled.where("doc_id % 3 != 1"))
    held_out = languages.identify(labelled.where("doc_id % 3 = 1"), model)
    assert held_out.where("lang = lang_pred").count() >= 0.95 * held_out.count()
    found = {r["doc_id"]: r for r in languages.identify(docs, model).collect()}
    assert [found[i]["lang_pred"] for i in range(3)] == ["und"] * 3 and found[0]["score"] == 0
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = languages.train(labelled.where("false"))
    assert {r["lang_pred"] for r in languages.identify(docs, nothing).collect()} == {"und"}


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_stay_without_known_languages(spark, texts, label):
    rows = [(i, t, label) for i, t in [*texts, (100, "12 — 34"), (101, "你好")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, t, _ in rows if any(map(str.isalpha, t or ""))]


@pytest.mark.parametrize("block_rows", [30, 3])
def test_top_scores_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(top_scores, "PIECE_ROWS", 2)
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=10).tolist()) for i in range(80)]
    vectors[7] = (7, vectors[3][1])
    odd = [(100, None), (101, [1.0, None]), (102, [float("nan")] * 10), (103, [float("inf")] * 10), (None, [9.0] * 10), (104, [3.0, 0.0])]
    short = [(104, [2.0, 1.0]), (120, [])]  # of two vectors with one id, the smaller counts
    table = spark.createDataFrame([*vectors, *odd, *short], "vec_id long, embedding array<double>").repartition(4)
    whole = {i: np.floor(64 * np.pad(v, (0, 10 - len(v)))).astype(int) for i, v in [*vectors, *short]}
    want = []
    for q in [i for i in whole if i % 20 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    got = top_scores.top_scores(table, F.col("vec_id") % 20 == 0, k=5, block_rows=block_rows)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)
    assert top_scores.top_scores(table.where("false"), F.col("vec_id") % 20 == 0).count() == 0


def test_every_pair_of_blocks_has_its_own_task(spark, monkeypatch):
    def tasks(k, gather):
        def score(block, pieces):
            found = [TaskContext.get().partitionId(), block["pair"][0].as_py(), 0]
            return pa.table([pa.array([value], pa.int64()) for value in found], ["query_id", "vec_id", "score"])

        return score

    monkeypatch.setattr(top_scores, "_scorer", tasks)
    table = spark.range(200).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))
    found = top_scores.top_scores(table, F.col("vec_id") % 10 == 0, block_rows=10).collect()
    assert sorted((row["query_id"], row["vec_id"]) for row in found) == [(i, i) for i in range(40)]


def test_suffix_arrays_are_sorted():
    rng = random.Random(4)
    for _ in range(500):
        text = [rng.randint(1, rng.choice((1, 2, 5))) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("crowd", [2000, 4, 1])
def test_repeated_text_matches_brute_force(texts, docs, empty, crowd):
    seen, want = {}, {}
    for _, t in texts:
        data = (t or "").encode()
        for k in range(len(data) - 199):
            seen[data[k : k + 200]] = seen.get(data[k : k + 200], 0) + 1
    for i, t in texts:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 199):
            if seen[data[k : k + 200]] > 1:
                gone[k : k + 200] = True
        want[i] = bytes(b for b, g in zip(data, gone) if not g)
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeated_text.remove_repeated_text(docs, crowd=crowd).collect()} == want
    assert repeated_text.remove_repeated_text(empty).count() == 0


@pytest.mark.parametrize("block_rows", [2000, 4])
def test_near_duplicates_match_brute_force(texts, docs, empty, block_rows):
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    name = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = {i: low if n == high else n for i, n in name.items()}
    found = near_duplicates.near_duplicates(docs, block_rows=block_rows).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), name[i]) for i in sets}
    if block_rows == 2000:
        kept = near_duplicates.remove_near_duplicates(docs.union(docs.where("doc_id = 3")))
        assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(name.values()))
        assert near_duplicates.near_duplicates(empty).count() == 0


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60)], "a long, b long")
    assert {r["component"] for r in components(edges).collect()} == {1, 50}


def test_personal_data_is_found_and_masked(spark, docs, empty):
    # invented addresses and numbers
    text = "é😀 mail a@b.example, ip 10.0.0.1 not 999.1.1.1 card 4111 1111 1111 1111 tel +1 (234) 567-8901"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "a" * 50_000 + "@")], "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(rows).collect()}
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in found[1]] == [
        ("email", "a@b.example"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (234) 567-8901")]
    assert found[2] == found[3] == []
    masked = personal_data.redact(rows.where("doc_id = 1")).first()["text"]
    assert masked == "é😀 mail <email>, ip <ip> not 999.1.1.1 card <card> tel <phone>"
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(empty).count() == 0


def test_trusted_labels_find_unseen_values(spark):
    # invented accounts: most are addresses, one is of a form no pattern knows
    rows = [(i, f"Write to account: user{i}@mail.example now") for i in range(30)] + [(99, "Write to account: QX-77812-b now")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 99")
    assert [(s["kind"], s["value"]) for s in found.first()["spans"]] == [("id", "QX-77812-b")]


def test_trusted_values_support_further_labels(spark):
    # invented accounts and passports: no pattern knows a passport, but some stand after a trusted label too
    lines = [f"account: user{i}@mail.example" for i in range(30)] + [f"{label} K123456{i}" for i in range(6) for label in ("account:", "passport")]
    rows = [*enumerate(lines), (99, "passport Z7654321")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 99")
    assert [(s["kind"], s["value"]) for s in found.first()["spans"]] == [("id", "Z7654321")]


def test_rare_labels_are_trusted_in_large_tables(spark):
    # invented addresses; the rare label has six of 70,000 known values
    many = spark.range(70_000).selectExpr("id doc_id", "concat('Write to account: user', id, '@mail.example now') text")
    few = [(-i, f"Member: m{i}@mail.example") for i in range(1, 7)] + [(-99, "Member: QX-77812-b")] * 2
    docs = many.union(spark.createDataFrame(few, "doc_id long, text string"))
    found = personal_data.find_personal_data(docs).where("doc_id = -99").collect()
    assert [[(s["kind"], s["value"]) for s in r["spans"]] for r in found] == [[("id", "QX-77812-b")]] * 2


def test_licence_notices_are_found(spark, docs, empty):
    lines = ["Some words.\nReleased under the MIT license\nMore words.", "LICENSED under the Apache License, version 2.0!", "A licence to drive."]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).orderBy("doc_id")
    assert [r["licence"] for r in found.collect()] == ["mit", "apache-2.0", None]
    assert licences.scan_licences(docs).where("licence is null").count() == docs.count()
    assert licences.scan_licences(empty).count() == 0


def test_licences_are_found_across_lines(spark, texts):
    prose = texts[-1][1]
    header = licences.TEMPLATES["gpl-3.0-header"].split()
    wrapped = "\n".join(" * " + " ".join(header[i : i + 9]) for i in range(0, len(header), 9))
    mit, gpl = (licences.known_templates()[f"{name}-text"] for name in ("mit", "gpl-3.0"))
    terms = gpl[: gpl.index("END OF TERMS")]  # a notice follows
    rows = [
        f"{prose}\n{wrapped}\n{prose}", f"{prose} Released under the MIT License. {prose}", f"The MIT License\n\n{mit}\n{prose}",
        f"{prose}\n{terms}", "-" * 5000 + "Released under the MIT License.", f"{wrapped}\n{prose}\n{wrapped}",
    ]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["licence"] for r in found] == ["gpl-3.0-header", "mit", "mit-grant", "gpl-3.0-text", "mit", "gpl-3.0-header"]
    assert [found[i]["licence_passages"] for i in (0, 1, 4, 5)] == [1, 1, 1, 2]


def test_shards_balance_bytes_and_keep_copies_together(texts, docs, empty):
    rows = sharding.shard_documents(docs.where("doc_id < 27"), shards=3).collect()
    of = {r["doc_id"]: r["shard"] for r in rows}
    assert of[6] == of[7] and len(rows) == len(texts)
    for shard in set(of.values()):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(list(of.values()).count(shard)))
    assert sharding.shard_documents(empty).count() == 0


def test_differencing_balances_better_than_its_largest_group():
    weights = np.zeros((500, 8), np.int64)
    weights[:, 0] = np.random.default_rng(6).integers(1, 1000, 500)
    sums = np.bincount(sharding.difference(weights)[:, 0], weights[:, 0], minlength=8)
    assert sums.max() - sums.min() <= 5
