"""A corpus from raw documents to tokens, in stages that are each written and read again.

Toxic documents go first, then exact copies, then all but one document of each group of near
duplicates. What stays is mixed by source and encoded. Each stage is a function of (spark,
docs, tables), where ``tables`` is the folder of all input tables. All stages but the last
return the columns of the documents. The last returns ``doc_id``, ``source``, ``n_tokens`` and
``ids``, the tokens of each text that the mix takes, once for each time it takes it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelhouse.llm.byte_pairs import RANKS_FILE, encode
from panelhouse.llm.exact_duplicates import drop_exact_duplicates
from panelhouse.llm.lineage import written
from panelhouse.llm.near_duplicates import drop_near_duplicates
from panelhouse.llm.source_mixture import mixed_documents
from panelhouse.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    tokens = encode(docs.select("doc_id", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return tokens.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_duplicates),
    ("source mixture", mixed_by_source),
    ("byte pairs", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The last stage's result for the table of documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables))
    return STAGES[-1][1](spark, docs, tables)
