"""Phrase counts and scores against counting every phrase in a dictionary."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from adsight.llm.collocations import Trie, Words, collocations, phrase_counts


def plain(rows, least, top, within=80):
    f, n, out = Counter(), Counter(), defaultdict(list)
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {k: a for k, a in f.items() if a >= least and len(k[1]) > 1}
    hidden = {(lang, w[i:i + m]) for (lang, w), a in found.items() for m in range(2, len(w)) for i in range(len(w) - m + 1)
              if 100 * a >= within * found[lang, w[i:i + m]]}
    for (lang, w), a in found.items():
        if (lang, w) not in hidden:
            score, k = min((2_000_000 * a // (f[lang, w[:k]] + f[lang, w[k:]]), k) for k in range(1, len(w)))
            out[lang].append((-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]]))
    return sorted((lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for lang, all_ in out.items() for i, (s, a, p, l, r) in enumerate(sorted(all_)[:top]))


def made_up_rows():
    rng = random.Random(3)
    words = ["New", "york", "is", "a", "city", "été", "x" * 300, "of", "the", "\U0001F600"]
    texts = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", "\r"]) for _ in range(60))) for _ in range(200)]
    return texts + [("en", None), ("en", ""), (None, " ,. \t"), ("fr", "the only french text"), ("en", "a a a a a a a a a a a a"), ("en", "new york " * 20_000)] + [("en", "same row again")] * 12


def test_phrases_equal_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(4)
    for top, trie_bytes in ((2000, 1 << 22), (25, 600)):
        assert sorted(map(tuple, collocations(docs, least=10, top=top, trie_bytes=trie_bytes).collect())) == plain(rows, 10, top)


def test_phrases_that_share_a_hash_are_counted_apart(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    for hash_bits, trie_bytes in ((4, 1 << 22), (9, 600)):
        assert sorted(map(tuple, collocations(docs, least=10, hash_bits=hash_bits, trie_bytes=trie_bytes).collect())) == plain(rows, 10, 2000)


def test_a_frequent_phrase_is_handed_on_once_not_by_every_task(spark, monkeypatch):
    made = []
    plan = type(spark.range(1)).mapInArrow
    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", lambda self, *a, **k: made.append(plan(self, *a, **k)) or made[-1])
    rng = random.Random(7)
    texts = [("en", f"text {i} " + " ".join(rng.choices("abcdefgh", k=400))) for i in range(160)]
    docs = spark.createDataFrame(texts, "lang string, text string").repartition(16)
    counts, _ = phrase_counts(docs)
    phrases = counts.where("size(words) > 1").count()
    assert phrases > 500 and made[-1].count() < 1.5 * phrases


def test_tasks_hand_on_few_bytes_for_each_phrase(spark, monkeypatch):
    made = []
    plan = type(spark.range(1)).mapInArrow
    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", lambda self, *a, **k: made.append(plan(self, *a, **k)) or made[-1])
    rng = random.Random(11)
    texts = [("en", " ".join(f"w{rng.randrange(20_000)}" for _ in range(1000))) for _ in range(200)]
    phrase_counts(spark.createDataFrame(texts, "lang string, text string").repartition(2), least=1)
    width = lambda name, kind: F.coalesce(F.length(name), F.lit(0)) if kind in ("binary", "string") else F.lit({"int": 4, "bigint": 8}[kind])
    handed_on = sum(df.select(F.sum(sum(width(*column) for column in df.dtypes))).first()[0] for df in made[:2])
    # A word starts up to four phrases, and two of them are counted twice.
    assert handed_on < 60 * 200_000


def test_rare_phrases_of_frequent_pairs_are_not_handed_on_again(spark, monkeypatch):
    made = []
    plan = type(spark.range(1)).mapInArrow
    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", lambda self, *a, **k: made.append(plan(self, *a, **k)) or made[-1])
    rng = random.Random(13)
    # All 900 pairs occur about 67 times, and all phrases of three words about twice.
    texts = [("en", " ".join(f"w{rng.randrange(30)}" for _ in range(1000))) for _ in range(60)]
    counts, _ = phrase_counts(spark.createDataFrame(texts, "lang string, text string").repartition(2))
    assert counts.count() == 930
    assert made[1].select(F.sum(F.length("counts"))).first()[0] < 3 * 930


def test_languages_whose_names_begin_alike_are_counted_apart(spark):
    rows = [("zh-Hans-CN", "one two three")] * 12 + [("zh-Hans-TW", "one two four")] * 15
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    assert sorted(map(tuple, collocations(docs, least=10).collect())) == plain(rows, 10, 2000)


def test_without_frequent_phrases(spark):
    docs = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    assert collocations(docs).collect() == [] and collocations(docs.limit(0)).collect() == []


def test_trie_counts_whole_words():
    entries = sorted({bytes([a, b, c]) + tail for a in range(97, 123) for b in range(97, 123) for c in b"xyz" for tail in (b"", b" w", b" wide")})
    trie, counts = Trie(entries), np.zeros(len(entries), np.int64)
    trie.count(Words("en", [[b"abx", b"w", b"wide"], [b"abx", b"wide"], [b"abxx"], [b"zzz"]]), 0, counts)
    assert {entries[i]: int(counts[i]) for i in np.flatnonzero(counts)} == {b"abx": 2, b"abx w": 1, b"abx wide": 1, b"zzz": 1}
    assert trie.walk(b"ab") > 0 and trie.walk(b"a1") == -1


def test_texts_are_read_as_often_for_many_frequent_phrases(spark, monkeypatch):
    reads = []
    plan = type(spark.range(1)).mapInArrow
    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", lambda self, *a, **k: reads.append(1) or plan(self, *a, **k))
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    used = []
    for trie_bytes in (1 << 22, 600, 60):
        reads.clear()
        assert sorted(map(tuple, collocations(docs, least=10, trie_bytes=trie_bytes).collect())) == plain(rows, 10, 2000)
        used.append(len(reads))
    assert used == [3, 3, 3]


def test_memory_of_a_stretch_of_texts():
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 9))).encode() for _ in range(60_000)]
    entries = sorted({b" ".join(rng.sample(names, 3)) for _ in range(100_000)})
    tracemalloc.start()
    trie = Trie(entries)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Under 45 bytes for each of the trie's states, of which there are about as many as letters.
    assert trie.walk(entries[0]) > 0 and peak < 45 * sum(map(len, entries))


def test_words_of_texts_with_many_gaps():
    words = Words("en", [[b"  one  two\n\n three"], [b""], [b" "], [b"four "]])
    assert words.text.tobytes() == b"one two\nthree\nfour\n"
    assert [words.text[a:b].tobytes() for a, b in zip(words.starts, words.ends)] == [b"one", b"two", b"three", b"four"]
    assert words.goes_on.tolist() == [True, False, False, False]
    assert not len(Words("en", [[b" \n"]]).starts)
