import random

import numpy as np

from labelwork.llm import ngram_join
from labelwork.llm.components import connected_components, union_find


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs):
    sets, group = [shingles(t) for _, t in docs], list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return sorted((d, len(s), min(docs[j][0] for j, h in enumerate(group) if h == g))
                  for (d, _), s, g in zip(docs, sets, group))


def test_groups_match_comparing_all_pairs(spark):
    # Texts made up for the test: copies with more and more words exchanged, around one common passage.
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    docs = []
    for _ in range(12):
        text = rng.choices(words, k=rng.choice([3, 7, 40, 120])) + words[:20]
        for _ in range(rng.choice([1, 4, 12])):
            docs.append(" ".join(text))
            text = list(text)
            for _ in range(rng.choice([0, 1, 2])):
                text[rng.randrange(len(text))] = rng.choice(words)
    docs += [None, "", " \n", "one", "ONE", "one two", "a b c d e", "a  b\nc d e ", "a b c d e f", "Ä b c d", "ä b c d"]
    docs = [(i * 3 + 1, t) for i, t in enumerate(docs)]
    rng.shuffle(docs)
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, component_id int")
    assert sorted(map(tuple, ngram_join.group_similar_documents(df).collect())) == brute_force(docs)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(5, "x y z"), (5, "x y z"), (2, "x y z"), (None, "x y z"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(str, (tuple(r) for r in ngram_join.group_similar_documents(df).collect())))
    assert got == sorted(map(str, [(5, 1, 2), (5, 1, 2), (2, 1, 2), (None, 1, 2), (None, 0, None)]))
    assert ngram_join.group_similar_documents(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = np.random.default_rng(4)
    edges = [(i, i + 1) for i in range(0, 200)] + [(1000, i) for i in range(900, 960)] + [(7, 7), (500, 499), (499, 500)]
    edges = [edges[i] for i in rng.permutation(len(edges))] + [(None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect())
    assert got == {**{i: 0 for i in range(201)}, **{i: 900 for i in [*range(900, 960), 1000]}, 499: 499, 500: 499}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    node, root = union_find(np.array([3, 2, 9]), np.array([2, 1, 8]))
    assert dict(zip(node.tolist(), root.tolist())) == {2: 1, 3: 1, 9: 8}
