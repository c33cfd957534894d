import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labelwork.llm import packing, token_counts, tokenizing

tokenizers = pytest.importorskip("tokenizers")

# Texts made up for the tests.
TEXTS = [None, "", " ", "one", "Two  words\n", "a <|endoftext|> b", "x" * 5000, "naïve café 中文 \U0001F600 é", "word " * 3000,
         "tab\tand\r\nline", "word " * 3000, "!\x1c! \x85 　", "don't we'll"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", i) for i, t in enumerate(TEXTS)] + [(3, "one", "en", 0), (None, "no id", None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, sequence_id int")


def library(name):
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=80))
def test_both_tokenizer_libraries_give_the_same_ids(text):
    fast = tokenizing.byte_bpe(tokenizing.tokenizer_file("byte_bpe_50k.tiktoken"))
    assert fast.encode_to_numpy(text, allowed_special="all").tolist() == library("byte_bpe_50k.json").encode(
        text, add_special_tokens=False).ids


@given(st.integers(1, 9000), st.sampled_from([64, 100, 2048]))
def test_pieces_cover_a_document(n, capacity):
    pieces = packing.cut_lengths(n, capacity)
    assert sum(pieces) == n and all(0 < p <= capacity for p in pieces)


def test_packing_places_every_token_once(docs):
    pieces = packing.pack_documents(docs.repartition(2), tokenizing.tokenizer_file("byte_bpe_50k.tiktoken"), 256).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length * 4 == len(p.ids) > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    tokenizer = library("byte_bpe_50k.json")
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        copies = 2 if i == 3 else 1
        assert sorted(documents[i]) == sorted(documents[i]) and sum(len(x) for _, x in documents[i]) == copies * len(ids)
        if copies == 1:
            assert [t for _, part in sorted(documents[i]) for t in part] == ids
    total = sum(p.length for p in pieces)
    assert len(sequences) * 256 - total < 2 * 256 + 0.02 * total  # an unfilled sequence for each task, and little else


def test_packing_nothing(docs):
    assert packing.pack_documents(docs.limit(0), tokenizing.tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_token_counts_and_truncation(docs):
    path, tokenizer = tokenizing.tokenizer_file("word_bpe_49k.json"), library("word_bpe_49k.json")
    counted = docs.withColumn("p", token_counts.token_prefixes(F.col("text"), path))
    rows = counted.select("text", "p", token_counts.count_tokens(F.col("p")).alias("n"),
                          token_counts.truncate_to_budget(F.col("text"), F.col("p"), 40).alias("cut")).collect()
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        raw = (r.text or "").encode()
        assert r.n == count(r.text or "") and r.p.n_bytes == len(raw)
        for end, n in list(zip(r.p.word_ends, r.p.prefix_tokens))[:50]:
            assert n == count(raw[:end].decode())
        if r.text:
            assert r.text.startswith(r.cut) and count(r.cut) <= 40
            assert r.n > 40 or r.cut == r.text.rstrip(" \t\r\n")
