"""Text operators against plain versions, on small rows with nulls, empty and repeated texts, ties and clashing names."""


import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from adsight.llm import bpe, language, mixture, quality, repeats, secret_scan, simhash, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, ids string, key string, _text string, spans string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def make(spark, texts, source=lambda i: f"s{i % 3}"):
    """Documents with extra columns whose names operators use themselves."""
    rows = [(None if i == 5 else i // 2 if i in (8, 9) else 100 + i, t, "en" if i % 2 else None, source(i), None, 1.5, "x", "y", "z", "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["the", "Café", "漢字", "don't", "12", "🙂", "  ", "\n", "x'll", "ready", "password", "!!", "\t", "über", "　"]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(30)]
    passage = " ".join(rng.choices(words, k=120))
    return [None, "", made[0], made[0], None, passage, "a " + passage + " b", passage, "same", "same", "word " * 3000, *made]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_bpe_equals_the_reference_library_and_decodes(spark, texts):
    import tiktoken
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.load_ranks(bpe.read_file(path)).ranks, special_tokens={})
    docs = make(spark, texts)
    coded = bpe.encode_documents(docs, path, keep=("text",))
    assert all(r.ids == plain.encode_ordinary(r.text or "") for r in coded.collect())
    numbered = spark.createDataFrame([(i, plain.encode_ordinary(t or "")) for i, t in enumerate(texts)] + [(99, None)], "doc_id long, ids array<int>")
    back = {r.doc_id: bytes(r.data) for r in bpe.decode_documents(numbered, path).collect()}
    assert back == {**{i: (t or "").encode() for i, t in enumerate(texts)}, 99: b""}
    assert bpe.encode_documents(docs.limit(0), path).count() == 0


def test_round_trip_digests(spark, texts):
    import tiktoken
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.load_ranks(bpe.read_file(path)).ranks, special_tokens={})
    # Very long pieces: letters without a space.
    texts = [*texts, "acgt" * 30_000 + "tag" * 5, "no" * 3_000 + " end", "".join(random.Random(1).choices("etaoin", k=50_000))]
    found = {r.doc_id: tuple(r)[1:] for r in bpe.round_trips(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()}
    for i, text in enumerate(t or "" for t in texts):
        ids = plain.encode_ordinary(text)
        assert found[i] == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(text.encode()).hexdigest())


def test_fingerprints_equal_a_plain_vote(texts):
    texts = [*(t or "" for t in texts), "ONE two\x0bthree", " a  b\tc d e ", "long words " * 50_000]
    data = [t.encode() for t in texts]
    found = simhash.fingerprints_of(np.frombuffer(b"".join(data), np.uint8), np.concatenate([[0], np.cumsum(list(map(len, data)))]))
    for text, fingerprint in zip(data, found.tolist()):
        words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), text))
        shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        votes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert fingerprint == sum(1 << bit for bit in range(64) if 2 * sum(v >> bit & 1 for v in votes) > len(votes))


def test_packing_round_trip_and_random_access():
    for width in (1, 5, 16, 17, 31, 32):
        ids = np.random.default_rng(width).integers(0, 2 ** width, 300)
        packed = token_files.pack(ids, width)
        assert (token_files.unpack(packed, width, 0, 300) == ids).all() and (token_files.unpack(packed, width, 130, 131) == ids[130]).all()


def test_token_file_holds_all_documents_in_order(spark, texts, scratch):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    token_files.write_token_file(make(spark, texts), tokenizer("byte_bpe_50k.json"), scratch + "/t", end_id=0)
    rows = sorted(token_files.read_token_file(spark, scratch + "/t").collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows[:-1]]).tolist()
    assert [r.doc_id or 0 for r in rows] == sorted(r.doc_id or 0 for r in rows)
    want = sorted(np.array(plain.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes() for t in texts)
    assert sorted(bytes(r.ids) for r in rows) == want


def test_repeats_equal_a_plain_search(spark, texts):
    docs = make(spark, texts)
    for wide in (20_000, 2):  # the second bound sends every mixed group over many tasks
        repeats.repeated_spans.__kwdefaults__["wide"] = wide
        got = sorted((r.n_bytes, bytes(r.kept)) for r in repeats.cut_repeats(docs).collect())
        raw = [(t or "").encode() for t in texts]
        seen = {}
        for t in raw:
            for i in range(len(t) - 199):
                seen[t[i:i + 200]] = seen.get(t[i:i + 200], 0) + 1
        want = []
        for t in raw:
            gone = np.zeros(len(t), bool)
            for i in range(len(t) - 199):
                gone[i:i + 200] |= seen[t[i:i + 200]] > 1
            want.append((len(t), bytes(np.frombuffer(t, np.uint8)[~gone])))
        assert got == sorted(want)
    assert repeats.cut_repeats(docs.limit(0)).count() == 0
    repeats.repeated_spans.__kwdefaults__["wide"] = repeats.WIDE_GROUP


def test_equal_windows_by_digits():
    rng = np.random.default_rng(5)
    for length in (8, 13, 24, 40):
        data = rng.integers(0, 2, 3_000).astype(np.uint8)
        data[1_000:1_300] = data[200:500]
        data[2_000:2_200] = 7
        starts = np.sort(rng.choice(len(data) - length, 2_000, replace=False))
        windows = [data[i:i + length].tobytes() for i in starts]
        counts = {w: windows.count(w) for w in set(windows)}
        assert repeats.equal_windows(data, starts, length).tolist() == [counts[w] > 1 for w in windows]
    assert repeats.equal_windows(data[:0], starts[:0], 8).tolist() == []


def plain_groups(values, max_bits=4):
    """The smallest fingerprint that links lead to, from all pairs."""
    group = {v: v for v in values}
    def top(v):
        while group[v] != v:
            v = group[v]
        return v
    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= max_bits:
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {v: top(v) for v in values}


def test_simhash_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    flip = lambda v, n: v ^ sum(1 << int(b) for b in rng.choice(64, n, replace=False))
    centres = [int(c) for c in rng.integers(0, 2 ** 64, 80, np.uint64)]
    # Pairs that only their own link joins, at every distance around the limit, then groups that chains hold together.
    pairs = [v for i, c in enumerate(centres[:60]) for v in (c, flip(c, 1 + i % 6))]
    chains = [flip(c, int(rng.integers(0, 6))) for c in centres[60:] for _ in range(12)]
    values = sorted({signed(v) for v in pairs + chains} | {0, 1, -1, -(1 << 63)})
    nodes = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for max_bits in (4, 1):
        found = simhash.near_groups(nodes, max_bits).collect()
        assert len(found) == len(values) and dict(map(tuple, found)) == plain_groups(values, max_bits)
    assert simhash.near_groups(nodes.limit(0)).count() == 0


def test_a_dense_group_has_few_links(spark):
    # All fingerprints within two bits of one: each of their two million pairs is a link.
    values = {0} | {1 << a | 1 << b for a in range(63) for b in range(63)}
    nodes = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    assert simhash.star_links(simhash.meeting_places(nodes)).count() < 66 * len(values)
    assert {r.component for r in simhash.near_groups(nodes).collect()} == {0}


def test_near_duplicates_keep_one_of_each(spark, texts):
    docs = make(spark, texts)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    groups = simhash.simhash_groups(docs).select("fingerprint").distinct().count()
    assert 0 < kept.count() <= groups
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0
    empty = simhash.simhash_groups(docs).where("fingerprint = 0").select("component_id").distinct().collect()
    assert [r.component_id for r in empty] == [100]


def test_quality_learns_and_filters(spark):
    rng = random.Random(5)
    words = lambda: [rng.choice("river stone walks under the old bridge near towns".split()) for _ in range(rng.randint(5, 60))]
    rows = [(i, " ".join(w.upper() + "$$" for w in words()) if i % 3 == 0 else " ".join(words()) + ".") for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None), (601, "")], "doc_id long, text string").withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(7, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.3) == (i % 3 > 0) for i in range(400, 600)]) > 0.98 and all(0 <= s <= 1 for s in scores.values())
    kept = {r.doc_id for r in quality.keep_good(docs, model, least_score=0.3).where("doc_id < 600").collect()}
    assert kept == {i for i, s in scores.items() if i is not None and i < 600 and s >= 0.3}
    assert quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0))).count() == 602


def test_languages(spark):
    # Made-up sentences in two languages.
    en, de = "the house and the garden are where they were with this".split(), "das Haus und der Garten sind nicht wo sie mit dem waren".split()
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, " ".join(rng.choices(de if i % 2 else en, k=12)), "de" if i % 2 else "en") for i in range(200)] + [(900, None, "en"), (901, "12 !?", None), (902, "", "de")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.predict_languages(docs, language.fit_languages(docs.where("doc_id % 4 != 2"))).collect()}
    assert np.mean([got[i].lang_pred == ("de" if i % 2 else "en") for i in range(2, 200, 4)]) == 1
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902))
    assert {r.lang_pred for r in language.predict_languages(docs, language.fit_languages(docs.limit(0))).collect()} == {"und"}


def test_secrets(spark):
    # All credentials here are random strings made up for the test.
    rng = random.Random(2)
    code = lambda n, chars="abcdefghijklmnopqrstuvwxyz0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ": "".join(rng.choices(chars, k=n))
    long_words = lambda: " ".join("".join(rng.choices(["ver", "stand", "lich", "keit", "haus"], k=6)) for _ in range(4))
    texts = [f"é {long_words()} api_key = '{code(24)}' {long_words()}" for _ in range(150)]
    odd = [None, "", "Password:short", "TOKEN=token=abcdefghijklm", "secret=token:abcdefghijklm", "AKIA" + "Z9" * 8, "xAKIAAKIA", "0123456789abcdef" * 5, long_words(), f"see {code(30)} there"]
    docs = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id long, text string").withColumn("spans", F.lit(1))
    network = secret_scan.fit_scanner(secret_scan.findings(docs))
    got = {r.doc_id - 150: [tuple(s) for s in r.spans] for r in secret_scan.scan_secrets(docs, network).collect()}
    assert all([s[0] for s in got[i]].count("assign") == 1 for i in range(-150, 0))
    assert [got[i] for i in range(8)] == [[], [], [], [("assign", 0, 25)], [], [("access", 0, 20)], [], [("hex", 0, 80)]]
    assert got[8] == [] and got[9] == [("model", 4, 34)]
    clean = {r.doc_id - 150: r.text for r in secret_scan.redact_secrets(docs, network).collect()}
    assert clean[0] is None and clean[3] == "[SECRET]" and clean[8] == odd[8] and clean[9] == "see [SECRET] there"
    assert secret_scan.fit_scanner(secret_scan.findings(docs.limit(0))) is None


def test_network_finds_secrets_that_no_pattern_describes(spark):
    # All credentials here are random strings made up for the test.
    rng = random.Random(8)
    code = lambda n, chars: "".join(rng.choices(chars, k=n))
    word = lambda k=6: "".join(rng.choices(["ver", "stand", "lich", "keit", "haus", "tion", "the", "an", "er"], k=k))
    prose = lambda: " ".join(word(rng.randint(1, 3)) for _ in range(5))
    learned = [f"{prose()} token = '{code(40, '0123456789abcdef')}' {prose()} {word()}lich {word(7)} {prose()}" for _ in range(300)]
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    planted = [f"{prose()} {code(rng.randint(20, 90), letters)} {prose()}" for _ in range(200)]
    clean = [f"{prose()} {rng.choice([word(7), word(7).title(), word(7).upper(), '_'.join(word(2) for _ in range(3))])} {prose()}" for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(learned + planted[:1] * 2 + planted + clean)), "doc_id long, text string")
    network = secret_scan.fit_scanner(secret_scan.findings(docs.where("doc_id < 300")))
    found = {r.doc_id - 302: [s.kind for s in r.spans] for r in secret_scan.scan_secrets(docs, network).collect()}
    assert found[-2] == found[-1] == found[0]  # rows that repeat
    recall, alarms = np.mean([found[i] == ["model"] for i in range(200)]), np.mean([bool(found[i]) for i in range(200, 600)])
    assert recall > 0.95 and alarms < 0.03, (recall, alarms)


def test_network_learns_from_every_finding(spark):
    # All credentials here are random strings made up for the test.
    rng = random.Random(9)
    code = lambda n, chars="abcdefghijklmnopqrstuvwxyz0123456789": "".join(rng.choices(chars, k=n))
    word = lambda k: "".join(rng.choices(["ver", "stand", "lich", "keit", "haus", "tion", "the"], k=k))
    docs = spark.createDataFrame([(i, f"see token = '{code(30)}' or {word(7)} there") for i in range(600)] + [(600, "a" * 5000)], "doc_id long, text string")
    found = secret_scan.findings(docs)
    assert found.count() == 1201
    network = secret_scan.fit_scanner(found, group_findings=300)
    again = secret_scan.fit_scanner(found.repartition(7), group_findings=300)
    assert network.threshold == again.threshold and (network.filters == again.filters).all()
    planted = spark.createDataFrame([(i, f"see {code(30) if i % 2 else word(7)} there") for i in range(200)], "doc_id long, text string")
    flagged = {r.doc_id: len(r.spans) for r in secret_scan.scan_secrets(planted, network).collect()}
    assert np.mean([flagged[i] == i % 2 for i in range(200)]) > 0.95


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * rng.randint(0, 900)) or None, rng.choice(["a", "a", "a", "b", "ü", None])) for i in range(400)]
    docs = spark.createDataFrame([*rows, rows[3], rows[3]], "doc_id long, text string, source string").withColumn("taken", F.lit(1))
    plan = mixture.plan_mix(docs)
    got = sorted(tuple(r) for r in plan.select("doc_id", "size", "taken").collect())
    assert got == sorted(tuple(r) for r in mixture.plan_mix(docs).select("doc_id", "size", "taken").collect())
    assert len(got) == 402 and all(0 <= taken <= 2 * size for _, size, taken in got)
    for r in plan.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).collect():
        assert r.size == r.source_size and abs(r.taken - r.target) < 0.02 * r.target
    mixed = mixture.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(taken for *_, taken in got)
    assert mixture.plan_mix(docs.limit(0)).count() == 0


def test_mix_is_laid_out_in_blocks(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(f"{i}.{j}" for j in range(rng.randint(0, 300))), "ab"[i % 2]) for i in range(60)]
    docs = spark.createDataFrame([*rows, (None, None, None), (61, "", "a"), rows[4]], "doc_id long, text string, source string").withColumn("shard", F.lit(1))
    blocks = mixture.mixed_blocks(docs, block_words=16).collect()
    assert len({(r.source, r.block, r.copy) for r in blocks}) == len(blocks) and all(1 <= len(r.text.split()) <= 16 for r in blocks)
    assert sum(len(r.text.split()) < 16 for r in blocks) <= 4  # the last block of each source, taken up to twice
    used = {}
    for word in (w for r in blocks for w in r.text.split()):
        used[int(word.split(".")[0])] = used.get(int(word.split(".")[0]), 0) + 1
    taken = mixture.plan_mix(docs, block_words=16).where("taken > 0").groupBy("doc_id").agg(F.sum("taken").alias("taken")).collect()
    assert used == {r.doc_id: r.taken for r in taken}
    # Within a block, words keep the order of their document.
    for r in blocks:
        places = [tuple(map(int, w.split("."))) for w in r.text.split()]
        assert all(b[1] == a[1] + 1 or b[1] == 0 for a, b in zip(places, places[1:]))
    assert mixture.mixed_blocks(docs.limit(0)).count() == 0


def test_shards_of_a_mix_have_one_size_and_draw_from_all_sources(spark):
    docs = spark.range(9_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"))
    blocks = mixture.mixed_blocks(docs, block_words=1).groupBy("shard").pivot("source").count().orderBy("shard").collect()
    assert [r.a + r.b for r in blocks] == [4096, 4096, 4096, 1212]
    share = sum(r.a for r in blocks) / 13_500
    assert all(abs(r.a / (r.a + r.b) - share) < 0.06 for r in blocks) and len({r.a for r in blocks[:3]}) > 1
    # Each block is taken once before any is taken again.
    taken = mixture.plan_mix(docs, block_words=1).groupBy("target").agg(F.max("taken").alias("most"), F.min("taken").alias("least")).collect()
    assert all(r.most - r.least <= 1 for r in taken)


def test_targets_share_what_is_over(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100)], "source string, size long")
    # Weights 3, 1, 2 of 315 words: a stops at 20, and the others share 295 by 1 to 2.
    assert [round(r.target, 6) for r in mixture.source_targets(sizes).orderBy("source").collect()] == [20, 98.333333, 196.666667]
    total = sum(r.target for r in mixture.source_targets(sizes).collect())
    assert abs(total - 315) < 1e-6
