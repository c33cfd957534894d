import re

from labelwork.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute_force(docs, items, window=13):
    out = []
    for doc_id, text in docs:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for item_id, item in items:
            own = WORD.findall(lower(item))
            size = min(window, len(own))
            for i in range(len(own) - size + 1 if size else 0):
                for j in range(len(words) - size + 1):
                    if words[j:j + size] == own[i:i + size]:
                        hit.update(range(j, j + size))
                        found.add(str(item_id))
        out.append((doc_id, len(words), sorted(hit), sorted(found)))
    return out


def test_matches_a_search_of_every_window(spark, monkeypatch):
    # Passages made up for the test.
    passage = " ".join(f"w{i}" for i in range(30))
    items = [(1, passage), (2, "the the the " * 8), (10, "Café du Monde"), (3, "solo"), (4, ""), (5, None), (6, "!!"),
             (1, passage), (7, "w20 w21 w22 w23 w24 w25 w26 w27 w28 w29 w30 w31 w32 w33")]
    docs = [(0, "x " + passage.upper() + ", y"), (1, " ".join(f"w{i}" for i in range(12))), (2, "the " * 40), (3, None),
            (4, ""), (5, "un café-du\nmonde!"), (6, "solo"), (7, "w1 " + " ".join(f"w{i}" for i in range(5, 40))),
            (0, "x " + passage), (8, ("pad " * 500) + passage)]
    left = spark.createDataFrame([(*d, "c") for d in docs], "doc_id long, text string, item_id string")
    right = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (10_000, 60):
        monkeypatch.setattr(dc, "BLOCK_WORDS", block_words)
        found = dc.find_benchmark_passages(left, right).collect()
        got = sorted((r.doc_id, r.passages.n_words, sorted(r.passages.hit_words), sorted(r.passages.item_ids)) for r in found)
        assert got == sorted(brute_force(docs, items))


def test_no_benchmark_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert dc.find_benchmark_passages(docs, empty).first().passages.n_words == 3
    assert dc.find_benchmark_passages(docs.limit(0), empty).count() == 0
