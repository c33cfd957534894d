import random
from hashlib import sha256

from pyspark.sql import functions as F

from labelwork.llm import merkle_manifest as M

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root int, place string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """The root and, for each node, the hashes beside its path, level by level."""
    beside, own = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for i, below in enumerate(own):
            start = i // 16 * 16
            for j in below:
                beside[j] += "".join(nodes[start:i] + nodes[i + 1:start + 16])
        own = [sum(own[s:s + 16], []) for s in runs]
        nodes = [digest("".join(nodes[s:s + 16])) for s in runs]
    return nodes[0], beside


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    docs = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources}
    trees = {s: tree([leaf(r) for r in docs[s]]) for s in sources}
    root, above = tree([trees[s][0] for s in sources])
    return sorted((str(r[0]), leaf(r), trees[s][0], root, digest(own + up))
                  for s, up in zip(sources, above) for r, own in zip(docs[s], trees[s][1]))


def sealed(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return M.seal_documents(df.select("*", M.document_hash().alias("leaf"))), df


def check(spark, rows):
    got, df = sealed(spark, rows)
    assert got.columns == [c for c in df.columns if c != "root"] + ["leaf", "subroot", "root", "witness"]
    got = got.select("doc_id", "leaf", "subroot", "root", M.siblings_hash(F.col("witness")),
                     M.recompute_root(F.col("leaf"), F.col("witness")).alias("again")).collect()
    assert sorted((str(r[0]), *r[1:5]) for r in got) == expected(rows)
    assert all(r.again == r.root for r in got)


def documents(n, sources, rng):
    # Documents made up for the test, with nulls, repeated rows and repeated ids.
    rows = [(i if rng.random() < 0.98 else None, rng.choice(sources), rng.choice(["en", None]), rng.choice([7, None]),
             rng.choice(["Ab Ä 漢", "", None, f"T{i}"]), 1, "x") for i in range(n)]
    return rows + rows[:5] + [(rows[6][0], rows[6][1], None, None, "other text", 1, "x")]


def test_matches_whole_tree(spark, monkeypatch):
    rng = random.Random(3)
    check(spark, documents(700, ["a", "b", None, "", "é"] + [f"s{i}" for i in range(40)] + ["hot"] * 60, rng))
    # Smaller blocks, so that sources span many blocks and several levels of them.
    monkeypatch.setattr(M, "BLOCK_LEVELS", 1)
    monkeypatch.setattr(M, "BLOCK", 16)
    check(spark, documents(700, ["a", "b", None] + [f"s{i}" for i in range(40)] + ["hot"] * 60, rng))


def test_few_documents(spark):
    one = [(1, "a", None, None, "T", 0, None)]
    check(spark, one)
    check(spark, one + [(1, "b", None, None, "T", 0, None)])
    got, _ = sealed(spark, [])
    assert got.count() == 0


def test_changed_documents_are_found(spark, tmp_path):
    rows = [r for r in documents(300, ["a", "b", None], random.Random(5)) if r[0] is not None]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = M.audited_documents(spark, str(tmp_path))
    upper = {r[0] for r in rows if r[4] and r[4] != r[4].lower()}
    from zlib import crc32
    for r in got.collect():
        changed = crc32(str(r.doc_id).encode()) % 5 == 0
        assert r.verified == (r.folded_root == r.root)
        assert r.verified or (changed and r.doc_id in upper)
        if changed and r.doc_id in upper and [x[0] for x in rows].count(r.doc_id) == 1:
            assert not r.verified
