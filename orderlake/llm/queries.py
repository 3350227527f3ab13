"""The training-data operators applied to whole table folders.

Each function takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and returns one digest row per result.  Tokenizer files are found
in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (line_quality, packing, personal_data, phrases, piece_codec, shingle_join, source_audit,
                           token_files, toxicity, url_rules, vector_dedup, vector_search)
from orderlake.session import fresh_folder
from orderlake.sources.tables import read_table

#: Host, path and verdict of the URL rules that the crawl is judged by.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with the fold that no label was learnt from."""
    return line_quality.judge_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents in id order and return a digest per document read from the files."""
    folder = f"{fresh_folder(spark, 'token-files')}/ids"
    token_files.write_token_files(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), folder)
    return token_files.token_digests(spark, folder)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document, by the Jaccard similarity of five-word shingles."""
    return shingle_join.join_similar(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    docs = read_table(spark, root, "documents")
    return personal_data.span_digests(docs, personal_data.train_trees(docs))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, with the fold that no label was learnt from."""
    return toxicity.judge_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, root, "pages"), rules)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece."""
    folder = f"{fresh_folder(spark, 'packed')}/ids"
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), folder)


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return vector_dedup.link_vectors(read_table(spark, root, "embeddings"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return vector_search.search(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document with a SentencePiece model, as digests."""
    return piece_codec.round_trip_digests(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return phrases.mine_phrases(read_table(spark, root, "documents"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the word use of every source differs from the others of its language."""
    return source_audit.source_differences(read_table(spark, root, "documents"))
