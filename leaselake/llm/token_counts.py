"""Token counts by byte-pair merging, without making any token.

A word's symbols form a linked list, and a heap holds its adjacent pairs by
merge rank. The lowest pair is merged again and again; the count is the
number of symbols at the start less the number of merges. A corpus repeats
its words, so each worker keeps the counts of those it has met.
"""

from __future__ import annotations

import heapq
import json
import os
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from leaselake.llm.texts import annotate, free_name

#: Words a worker remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 800_000
#: Marks that may follow a word's letters.
MARKS = ".,;:!?|*#&%$"


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when no adjacent pair has a merge rank."""
    symbols = list(symbols)
    left = len(symbols)
    after = [*range(1, left), -1]
    before = list(range(-1, left - 1))
    heap = [(ranks[p], i, p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j < 0 or symbols[i] != pair[0] or symbols[j] != pair[1]:
            continue  # a neighbour was merged since
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        left -= 1
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b >= 0 and (p := (symbols[a], symbols[b])) in ranks:
                heapq.heappush(heap, (ranks[p], a, p))
    return left


class TokenCounter(dict):
    """Token counts of texts, as the tokenizer file defines them. As a
    mapping: the counts of the normalised words met so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): r for r, m in enumerate(spec["model"]["merges"])}
        self.suffix = spec["model"].get("end_of_word_suffix") or ""
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        plain = word.rstrip(MARKS)
        if plain != word and plain[-1:].isalpha():  # letters and marks never share a token
            n = self[plain] + self[word[len(plain) :]]
        else:
            pieces = [p for p, _ in self.splitter.pre_tokenize_str(word)] if word else []
            n = sum(merged_length([*p[:-1], p[-1] + self.suffix], self.ranks) for p in pieces)
        self[word] = n
        return n

    def normalize(self, text: str) -> str:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.normalizer.normalize_str(text)
        return text.lower().replace("\n", " ")  # all that normalising changes in Latin-1 words

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one token.
        Spaces always end a word, so words count alone."""
        parts = self.special.split(text) if self.special and "<" in text else [text]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.normalize(p).split(" "))) for p in parts if p)


_counters: dict[str, TokenCounter] = {}


def count_tokens(
    docs: DataFrame, tokenizer_dir: str, tokenizer_file: str = "word_bpe_49k.json", limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) for each row of ``docs``.

    Texts are never cut. A null or empty text has 0 bytes and 0 tokens; rows
    with equal or null ids each give a row; other columns are ignored. The
    tokenizer must drop white space and end words with it.
    """
    path = os.path.join(tokenizer_dir, tokenizer_file)

    def measure(texts: pa.Array) -> list[pa.Array]:
        if path not in _counters:
            _counters[path] = TokenCounter(path)
        count = _counters[path].count
        return [pa.array([count(t.as_py() or "") for t in texts], pa.int64())]

    into = free_name([id_col], "tokens")
    size = free_name([id_col, into], "size")
    sized = docs.select(id_col, text_col, F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias(size))
    counted = annotate(sized, text_col, measure, StructType([StructField("n", LongType())]), [id_col, size], into)
    n = F.col(f"{into}.n")
    return counted.select(id_col, F.col(size).alias("n_bytes"), n.alias("n_tokens"), (n > limit).alias("over_limit"))
