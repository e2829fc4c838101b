"""Prepare a text collection for training, one stage after the other.

Each stage takes (spark, docs, root): the session, the documents that the stage before it
kept, and the folder with the tables benchmark and labels. Every stage but the last returns
documents with their columns unchanged; the last one returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintbook.llm import bpe, decontamination, jaccard, lines, toxicity
from sprintbook.llm.cluster import staged
from sprintbook.llm.queries import RANK_FILE, TOXIC
from sprintbook.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that a model, learned from the labels, finds toxic."""
    model = toxicity.learn(docs, read_table(spark, root, "labels"))
    return toxicity.without_toxic(docs, model, TOXIC)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that repeat an earlier line up to two edits; every document stays."""
    cut = lines.without_repeated_lines(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word runs."""
    return jaccard.first_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that repeat ten consecutive words of a benchmark item, or a shorter item as whole lines."""
    return decontamination.without_benchmark(docs, read_table(spark, root, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, as little-endian unsigned 32-bit integers."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated_lines", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_passages),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table documents, each stage's result written to the shared folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
