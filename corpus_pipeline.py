"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, tables_dir).  All but the last return the documents they
keep, with the columns of the stored table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.decontamination import without_benchmark
from leadlens.llm.packing import pack_documents
from leadlens.llm.pseudonyms import pseudonym_key, pseudonymise_documents
from leadlens.llm.simhash import near_duplicates
from leadlens.llm.tokens import tokenizer_definition
from leadlens.llm.toxicity import fit_toxicity
from leadlens.session import cut_lineage, scratch_path
from leadlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half, learnt from the labelled ones among them."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(model.score("text")["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-equal documents, one row: that with the smallest id, or any if none has one.

    Each row has a key of its own, so ids may repeat or be missing.
    """
    row_key = max(docs.columns, key=len) + "_row"  # no column has this name
    rows = cut_lineage(docs.withColumn(row_key, F.monotonically_increasing_id()))
    keyed = rows.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(row_key).alias("row_key")).alias("key"), "text")
    groups = near_duplicates(keyed, shingle_words=4, max_distance=4, id_column="key")
    repeats = groups.where("doc_id.row_key != component_id.row_key").select(F.col("doc_id.row_key").alias(row_key))
    return rows.join(repeats, row_key, "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and the new length in ``n_chars``."""
    docs = pseudonymise_documents(docs, pseudonym_key(spark))
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_definition(), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each result written to the checkpoint folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
