"""Tokenizer files and a memory of tokenized words."""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

# The memory starts afresh beyond this many words (about 100 MB), which costs time but never changes a count.
MAX_WORDS = 500_000
# How byte-level BPE splits a text into words before it merges bytes.
BYTE_BPE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def byte_bpe(path: str):
    """Byte-level BPE from a rank file, with ``<|endoftext|>`` as the id after the last rank.

    It gives the ids of the ``tokenizers`` file of the same vocabulary, at
    several times the speed on words that it has not seen before.
    """
    import tiktoken
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": len(ranks)})


class WordCounter:
    """Token counts of words, for a ``tokenizers`` file that drops the white space between words.

    Such a tokenizer treats each word on its own, so each worker asks it for a
    word only once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, int] = {}
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}

    def count(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _learn(self, missing: list[bytes]) -> None:
        """Encode many words in one call, with a special token between them as the border."""
        words = [w.decode() for w in missing]
        joined = []
        for i, word in enumerate(words):
            if not self.special or any(s in word for s in self.special):
                self.known[missing[i]] = self.count(word)
            else:
                joined.append(i)
        for start in range(0, len(joined), 4096):
            some = joined[start:start + 4096]
            border, border_id = next(iter(self.special.items()))
            ids = np.asarray(self.tokenizer.encode(border.join(words[i] for i in some), add_special_tokens=False).ids)
            cuts = np.r_[-1, np.flatnonzero(ids == border_id), len(ids)]
            self.known.update(zip((missing[i] for i in some), (np.diff(cuts) - 1).tolist()))

    def counts(self, texts: Sequence[list[bytes]]) -> np.ndarray:
        """Tokens of every word of all texts in a row; words are UTF-8 without ASCII white space."""
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        self._learn(list(set().union(*texts) - self.known.keys()))
        return np.fromiter((n for words in texts for n in map(self.known.__getitem__, words)), np.int64)


@lru_cache(maxsize=2)
def word_counter(path: str) -> WordCounter:
    return WordCounter(path)
