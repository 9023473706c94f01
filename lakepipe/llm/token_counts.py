"""Token counts of whole texts under a ``tokenizers`` vocabulary.

Most words of a text are vocabulary entries in themselves.  Which strings do
encode alone as one token is proved once, on the driver, by running every
word-final vocabulary entry through the merges.  Tasks then count such words
with one dictionary lookup and run the merges only for the rest, remembering
recent results.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, normalizers, pre_tokenizers

import lakepipe
from lakepipe.session import ship_package

# Words whose merged length a worker remembers at a time.
REMEMBERED_WORDS = 500_000

_byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)




@lru_cache(maxsize=1)
def _young_characters() -> re.Pattern:
    """Characters assigned after Unicode 3.2.

    Libraries built on different Unicode versions may class these differently,
    so words around them are left to the tokenizer's own splitter.
    """
    category, ranges, start = unicodedata.ucd_3_2_0.category, [], None
    for code in range(0x110001):
        young = code < 0x110000 and category(chr(code)) == "Cn"
        if young and start is None:
            start = code
        elif not young and start is not None:
            ranges.append(f"{chr(start)}-{chr(code - 1)}")
            start = None
    return re.compile(f"[{''.join(ranges)}]")


def _merged_length(tokenizer: Tokenizer, word: str) -> int:
    return sum(len(tokenizer.model.tokenize(part)) for part, _ in _byte_level.pre_tokenize_str(word))


def whole_token_words(tokenizer: Tokenizer) -> list[str]:
    """Words that the merges turn into exactly one token."""
    word_end = tokenizer.model.end_of_word_suffix or ""
    plain = decoders.ByteLevel().decode
    entries = tokenizer.get_vocab(with_added_tokens=False)
    words = (plain([entry.removesuffix(word_end)]) for entry in entries if entry.endswith(word_end))
    return [word for word in words if word and _merged_length(tokenizer, word) == 1]


class WordLengths(dict):
    """Tokens per word: known whole tokens first, the merges on a miss."""

    def __init__(self, tokenizer: Tokenizer, whole: tuple[str, ...]):
        super().__init__(dict.fromkeys(whole, 1))
        self._tokenizer, self._whole = tokenizer, whole

    def __missing__(self, word: str) -> int:
        if len(self) >= len(self._whole) + REMEMBERED_WORDS:
            self.clear()
            self.update(dict.fromkeys(self._whole, 1))
        length = self[word] = _merged_length(self._tokenizer, word)
        return length


class TokenCounter:
    """Counts tokens as ``tokenizer.encode(text, add_special_tokens=False)`` would.

    Made for tokenizers that keep only the matches of one pattern as words and
    merge their bytes.  Since white space between words is dropped, the
    normaliser's white-space rule has no effect on counts and is left out.
    """

    def __init__(self, definition: str, whole: tuple[str, ...]):
        rules, tokenizer = json.loads(definition), Tokenizer.from_str(definition)
        split = rules["pre_tokenizer"]["pretokenizers"][0]
        if not (split["type"] == "Split" and split["behavior"] == "Removed" and split["invert"]):
            raise ValueError("the tokenizer does not keep the matches of a single pattern")
        kinds = [rule["type"] for rule in rules["normalizer"]["normalizers"]]
        self._normalize = normalizers.Sequence(
            [getattr(normalizers, kind)() for kind in kinds if kind != "Replace"]).normalize_str
        self._find = regex.compile(split["pattern"]["Regex"]).findall
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._young = _young_characters().search
        self._length = WordLengths(tokenizer, whole).__getitem__
        added = sorted((t["content"] for t in rules["added_tokens"]), key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, added))) if added else None

    def _words(self, part: str) -> list[str]:
        if part.isascii() or not self._young(part):
            return self._find(part)
        return [part[start:end] for _, (start, end) in self._split(part)]

    def count(self, text: str | None) -> int:
        """Tokens of ``text``; NULL counts as empty.  Added tokens' strings count as one each."""
        parts, total = [text or ""], 0
        if self._added and self._added.search(parts[0]):
            parts = self._added.split(parts[0])
            total = len(parts) - 1
        return total + sum(sum(map(self._length, self._words(self._normalize(part))))
                           for part in parts)


@lru_cache(maxsize=1)
def _counter(definition: str, whole: tuple[str, ...]) -> TokenCounter:
    """One counter a worker process, so that later tasks find the words of earlier ones."""
    return TokenCounter(definition, whole)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``tokenizer_file`` is read on the driver; its text and the proven words,
    both bounded by the vocabulary, are broadcast.
    """
    ship_package(docs.sparkSession, lakepipe)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    whole = tuple(whole_token_words(Tokenizer.from_str(definition)))
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(*shared.value)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        tokens("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))

