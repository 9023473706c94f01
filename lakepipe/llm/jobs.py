"""The operators applied to the tables of a folder.

Each job takes a session and the folder that holds ``documents.parquet``,
``pages.parquet`` and ``labels.parquet``, and returns one row per document or
page.  Tokenizer files come from the folder that the environment variable
``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakepipe.llm import (byte_bpe, exact_dedup, jaccard_join, licences, mixing, page_text, quality,
                          repeated_passages, token_counts, toxicity, warc)
from lakepipe.session import read_table


def _tokenizer_file(path: str | None, name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens per document, and whether they exceed a context of 2048."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"),
                                     _tokenizer_file(tokenizer_file, "word_bpe_49k.json"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as web archives without repeated payloads, as read back."""
    return warc.archive_pages(read_table(spark, data_dir, "pages"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 over three-word shingles."""
    return jaccard_join.jaccard_components(read_table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in each document, to keep or drop texts by their terms."""
    return licences.find_licences(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of rules learned from quality labels."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents"),
                                    read_table(spark, data_dir, "labels"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, white space aside."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def document_encodings(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return byte_bpe.round_trip_digests(read_table(spark, data_dir, "documents"),
                                       _tokenizer_file(ranks_file, "byte_bpe_multi_50k.tiktoken"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document enters a mix with the wanted share per source."""
    return mixing.mix_sizes(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated toxicity score of each document."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"),
                                   read_table(spark, data_dir, "labels"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page."""
    return page_text.extract_main_text(read_table(spark, data_dir, "pages"))


def document_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes or more that occur earlier."""
    return repeated_passages.removal_digests(read_table(spark, data_dir, "documents"))
