import random

from labelwork.llm import phrase_dedup


def brute_force(docs, size=13):
    words = [(d, (t or "").encode().split()) for d, t in docs]
    first = {}
    for d, own in words:
        for i in range(len(own) - size + 1) if d is not None else ():
            key = tuple(own[i:i + size])
            first[key] = min(d, first.get(key, d))
    out = []
    for d, own in words:
        gone = set()
        for i in range(len(own) - size + 1) if d is not None else ():
            if first[tuple(own[i:i + size])] < d:
                gone.update(range(i, i + size))
        kept = b" ".join(w for i, w in enumerate(own) if i not in gone)
        out.append((d, len(own), len(gone), kept.decode()))
    return sorted(out, key=str)


def test_removes_what_comparing_all_windows_removes(spark, monkeypatch):
    # Texts made up for the test: passages of a few common texts, cut anywhere, between words of their own.
    rng = random.Random(2)
    common = [[f"é{k}x{i % 40}" for i in range(150)] for k in range(4)]
    docs = []
    for d in rng.sample(range(1000), 60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            text = rng.choice(common)
            a = rng.randrange(len(text))
            parts += text[a:a + rng.choice([5, 12, 13, 14, 60])] + [f"own{rng.randrange(10 ** 6)}"] * rng.randint(0, 3)
        docs.append((d, "\n ".join(parts)))
    docs += [(2000, docs[0][1]), (2000, docs[0][1]), (2000, "another text with the same id"), (None, docs[0][1]),
             (2001, None), (2002, ""), (2003, "a " * 300), (2004, "a " * 50), (2005, "A " * 50), (2006, "x" * 30_000)]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n_words int").repartition(5)
    got = sorted((tuple(r) for r in phrase_dedup.remove_repeated_passages(df).collect()), key=str)
    assert got == brute_force(docs)
    assert phrase_dedup.remove_repeated_passages(df.limit(0)).count() == 0


def test_small_automata_find_the_same():
    words = [f"w{i}" for i in range(40)]
    passages = [(" ".join(words[i:i + 13]), i % 3) for i in range(20)]
    texts = [(2, words), (1, words[5:]), (0, words)]
    whole = phrase_dedup.find_passages(texts, passages)
    assert all((a == b).all() for a, b in zip(whole, phrase_dedup.find_passages(texts, passages, automaton_chars=1)))
    assert not whole[2].any() and whole[0].sum() == 32
