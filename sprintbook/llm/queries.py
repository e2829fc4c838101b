"""One job per operator over a folder of tables; each takes (spark, root) and returns a table.

Jobs that report on texts return lengths and digests instead of the texts themselves, so
two runs can be compared without storing the collection again.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintbook.llm import bpe, collocations, decontamination, jaccard, language, lines, passages, suffixes, topk, warc
from sprintbook.llm import toxicity as tox
from sprintbook.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Score from which a text counts as toxic.
TOXIC = 0.3


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode the ids again, and digest both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = bpe.encode(read_table(spark, root, "documents"), ranks)
    return bpe.decode(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and which items they are from."""
    hits = decontamination.benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    return hits.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def _taught(column: str) -> Column:
    """Whether a document's label may be learned from; the others are held out for testing."""
    return F.crc32(F.col(column).cast("string")) % 4 != 2


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is never learned from."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = tox.learn(docs, labels.where(_taught("doc_id")))
    return tox.toxicity_scores(docs, model).select(
        "doc_id", F.coalesce(~_taught("doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    return jaccard.near_duplicates(read_table(spark, root, "documents"), width=4, least=Fraction(85, 100))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Which lines of each document repeat an earlier line of the collection, up to two edits."""
    return lines.repeated_lines(read_table(spark, root, "documents")).select(
        "doc_id", "n_lines", F.size("repeated").cast("bigint").alias("n_repeated"), "repeated")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 20 words that stand earlier."""
    return passages.without_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur more than once."""
    return suffixes.without_repeated_strings(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives and list the records that are read back."""
    return warc.archived(read_table(spark, root, "pages")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return topk.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the known languages is never learned from."""
    docs = read_table(spark, root, "documents")
    model = language.learn(docs.where(_taught("doc_id")))
    return language.languages(docs, model).select(
        "doc_id", F.coalesce(~_taught("doc_id"), F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 best phrases of each language."""
    return collocations.collocations(read_table(spark, root, "documents"))
