import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from labelwork.llm import simhash_dedup as S


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints, radius=3):
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j][1]).bit_count() <= radius:
                group = [group[j] if g == group[i] else g for g in group]
    return sorted((d, f"{p:016x}", min(prints[j][0] for j, h in enumerate(group) if h == g)) for (d, p), g in zip(prints, group))


def test_fingerprints(spark):
    texts = [None, "", " \n", "One", "one two", "a b c", "A  b\tc", "x y z " * 50, "Ä é 漢 字 ok", " ".join(map(str, range(3000)))]
    for text in texts:
        assert S.text_fingerprint(text) == brute_fingerprint(text)
    # A single shingle's fingerprint is its hash, which Spark computes alike.
    one = spark.createDataFrame([("a b c",)], "text string").select(F.xxhash64("text"), S.fingerprint(F.col("text"))).first()
    assert one[0] == one[1]


def test_groups_match_comparing_all_pairs(spark, monkeypatch):
    # Texts made up for the test: copies with more and more words exchanged; long texts change in few bits.
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    docs = [(None, None)]
    for _ in range(25):
        text = rng.choices(words, k=rng.choice([3, 30, 800]))
        for _ in range(rng.choice([1, 5, 9])):
            docs.append((len(docs) * 3, " ".join(text)))
            text[rng.randrange(len(text))] = rng.choice(words)
    docs += [(9001, None), (9000, ""), (9002, "One"), (9003, "one"), (9003, "one")]
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, fingerprint int").repartition(6)
    expected = brute_groups([(d, brute_fingerprint(t)) for d, t in docs if d is not None])
    for share in (0.001, 0.9):
        monkeypatch.setattr(S, "HOT_SHARE", share)
        got = [tuple(r) for r in S.group_by_fingerprint(df).collect()]
        assert sorted(r for r in got if r[0] is not None) == expected
        assert [r for r in got if r[0] is None] == [(None, "0" * 16, 9000)]
    assert len({g for *_, g in expected}) < len({p for _, p, _ in expected})


def test_links_of_planted_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(S, "MAX_LINKS", 50)
    rng = random.Random(6)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(rng.choice([0, 1, 12])):
            for b in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4])):
                p ^= 1 << b
            prints.add(p)
    rows = [(i, p) for i, p in enumerate(sorted(prints))]
    for radius in (0, 1, 2, 3):
        signed = [(int(np.uint64(p).view(np.int64)), i) for i, p in rows]
        df = spark.createDataFrame(signed, "fingerprint long, doc_id long").repartition(5)
        links = S.linked_documents(df, radius)
        found = dict(S.connected_components(links).collect())
        assert sorted((i, f"{p:016x}", found.get(i, i)) for i, p in rows) == brute_groups(rows, radius)


def test_no_documents(spark):
    assert S.group_by_fingerprint(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    got = S.group_by_fingerprint(spark.createDataFrame([(None, "x")], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.component_id) for r in got] == [(None, None)]
