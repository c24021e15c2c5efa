"""Jobs over the stored tables ``documents``, ``labels``, ``benchmark`` and ``pages``.

Each function takes a session and the folder of the tables and returns one table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.decontamination import contaminated
from leadlens.llm.licenses import scan_licenses
from leadlens.llm.packing import pack_documents
from leadlens.llm.pages import page_text
from leadlens.llm.pseudonyms import pseudonym_key, pseudonymise
from leadlens.llm.quality import assess_quality
from leadlens.llm.search import rank_documents
from leadlens.llm.simhash import near_duplicates
from leadlens.llm.tokens import token_count, tokenizer_definition
from leadlens.llm.toxicity import fit_toxicity
from leadlens.sources.tables import read_table


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, picked by their id, from which nothing is learnt; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones that aren't held out.

    One row per document: ``score`` from 0 to 1, ``predicted`` (1 from 0.5 on), and as
    evidence the nearest labelled examples with the highest cosine.
    """
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("s"))
    return scored.select(
        "doc_id", "held_out", "s.score", (F.col("s.score") >= 0.5).cast("int").alias("predicted"), "s.nearest", "s.similarity"
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a sequence of 2,048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_definition()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of at most 2,048 tokens, as few of them as best fit needs."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_definition(), capacity=2048)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint over shingles of four words and its group of near-equal documents (four bits)."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_distance=4)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether to keep it for training.

    Trusted documents are those that ``labels`` calls good.
    """
    docs = read_table(spark, tables_dir, "documents")
    return assess_quality(docs, read_table(spark, tables_dir, "labels").where("quality = 1"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices in every document, with the passage that names each."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page, without menus, adverts and other page furniture."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", page_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, even with some words replaced, and the items they hold."""
    return contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with pseudonyms in place of personal data, and whether it had any."""
    docs = read_table(spark, tables_dir, "documents")
    new = docs.select("doc_id", F.col("text").alias("original"), pseudonymise("text", pseudonym_key(spark)).alias("text"))
    return new.select("doc_id", "text", F.coalesce(F.col("text") != F.col("original"), F.lit(False)).alias("changed"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=50)


# What benchmark_search returns, as DuckDB SQL over the same tables.
BENCHMARK_SEARCH_SQL = r"""
WITH terms AS (
    SELECT row, doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT row_number() OVER () AS row, * FROM documents)
), wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), lengths AS (SELECT row, count(*) AS n FROM terms GROUP BY row
), totals AS (SELECT count(*) AS n_docs, sum(n)::BIGINT AS n_terms FROM lengths
), norms AS (SELECT row, 100 - 50 + (50 * n * n_docs) // n_terms AS m FROM lengths, totals
), counts AS (SELECT row, doc_id, term, count(*) AS tf FROM terms WHERE term IN (SELECT term FROM wanted) GROUP BY ALL
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, totals GROUP BY term, n_docs
), scores AS (
    SELECT item_id, row, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM wanted JOIN counts USING (term) JOIN weights USING (term) JOIN norms USING (row) GROUP BY item_id, row, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
