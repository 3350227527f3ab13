"""The training corpus from raw documents: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, root)``, with the labels in the table folder
``root``, and returns a DataFrame.  ``run`` writes every stage's result as Parquet
to the shared folder and rereads it, so that a lost executor costs one stage's tasks and no
plan spans two stages.  All stages but the last return the columns of documents.
Null and empty texts, repeated rows and extra columns pass through every stage; an
empty table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import line_quality, packing, personal_data, shingle_join, toxicity
from orderlake.llm.queries import tokenizer_file
from orderlake.session import fresh_folder
from orderlake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity network rejects go."""
    return toxicity.drop_toxic(docs, read_table(spark, root, "labels"))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the line field rejects go."""
    return line_quality.keep_good(docs, read_table(spark, root, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents that resemble one another, one stays."""
    return shingle_join.keep_one_per_class(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Personal data is replaced by its kind."""
    return personal_data.redact(docs, personal_data.train_trees(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids as pieces of fixed-length sequences."""
    folder = f"{fresh_folder(spark, 'packed')}/ids"
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), folder, with_tokens=True)


STAGES = [("drop_toxic", drop_toxic), ("keep_good", keep_good), ("keep_one_of_similar", keep_one_of_similar),
          ("redact_personal_data", redact_personal_data), ("pack_sequences", pack_sequences)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        folder = f"{fresh_folder(spark, name)}/rows"
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
