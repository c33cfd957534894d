"""Token counts at every word end of a text, for cutting texts to a token budget.

The count of a prefix is the count of the prefix one word shorter plus the
tokens of its last word. The stored table answers how long a text is, where it
must end to fit a budget and how many tokens lie between two places, without
encoding again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwork.llm.tokenizing import tokenizer_file, word_counter

TOKEN_LIMIT = 2048
PREFIXES = "struct<n_bytes: long, word_ends: array<int>, prefix_tokens: array<int>>"
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def _word_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte offset after each word within its text, the texts' word borders and their sizes."""
    sizes = np.fromiter((len(t) for t in texts.to_pylist()), np.int64, len(texts))
    border = np.r_[0, np.cumsum(sizes)]
    space = _IS_SPACE[np.frombuffer(b"".join(texts.to_pylist()), np.uint8)]
    stops = np.r_[space, True]
    stops[border] = True
    ends = np.flatnonzero(~space & stops[1:]) + 1
    words = np.searchsorted(ends, border, side="right")
    return ends - np.repeat(border[:-1], np.diff(words)), words, sizes


def token_prefixes(text: Column, tokenizer_path: str) -> Column:
    """For each text its bytes, where its words end, and the tokens up to each word end.

    Words are runs without ASCII white space, ends are offsets in UTF-8 bytes.
    ``tokenizer_path`` is a ``tokenizers`` file that drops the white space
    between words. Null and empty texts have no bytes and no words.
    """
    @F.arrow_udf(PREFIXES)
    def prefixes(column: pa.Array) -> pa.Array:
        texts = column.cast(pa.string()).cast(pa.binary()).fill_null(b"")
        ends, words, sizes = _word_ends(texts)
        counts = word_counter(tokenizer_path).counts([t.split() for t in texts.to_pylist()])
        total = np.r_[0, np.cumsum(counts)]
        running = total[1:] - np.repeat(total[words[:-1]], np.diff(words))
        offsets = pa.array(words, pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (ends, running)]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists],
                                          names=["n_bytes", "word_ends", "prefix_tokens"])

    return prefixes(text)


def count_tokens(prefixes: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefixes["prefix_tokens"], F.lit(-1)), F.lit(0)).cast("long")


def truncate_to_budget(text: Column, prefixes: Column, budget: int) -> Column:
    """The longest beginning of whole words that takes at most ``budget`` tokens."""
    fitting = F.size(F.filter(prefixes["prefix_tokens"], lambda n: n <= budget))
    end = F.when(fitting > 0, F.get(prefixes["word_ends"], fitting - 1)).otherwise(0)
    return F.substring(text.cast("binary"), F.lit(1), end).cast("string")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the token limit.

    A null text counts as empty. Rows are kept as they are, repeated or not.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counted = docs.select("doc_id", token_prefixes(F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("p"))
    n_tokens = count_tokens(F.col("p"))
    return counted.select("doc_id", F.col("p.n_bytes").alias("n_bytes"), n_tokens.alias("n_tokens"),
                          (n_tokens > TOKEN_LIMIT).alias("over_limit"))
