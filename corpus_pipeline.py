"""From raw documents to a deduplicated, mixed and encoded training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of
``documents``, and returns what it keeps in the same columns. Source mixing
adds ``copy``, which tells repeated documents apart. The last one returns the
encoded texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.language_id import UNKNOWN, identify_languages, learn_profiles
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.ngram_join import similar_text_groups
from starmart.llm.pieces import encode_texts
from starmart.llm.pins import pin
from starmart.llm.source_mix import mix_sources


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language identified; drop texts without letters.

    If no document has a ``lang``, there is nothing to learn from, and the column stays as it is.
    """
    found = identify_languages(docs, learn_profiles(docs.select("text", "lang")))
    known = F.col("lang_pred") != UNKNOWN
    return (found.where(known | F.col("text").rlike(r"\p{L}"))
            .withColumn("lang", F.when(known, F.col("lang_pred")).otherwise(F.col("lang"))).select(docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that several sources repeat, and documents that held nothing else."""
    left = remove_repeated_lines(docs)
    return (left.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    groups = similar_text_groups(docs)
    copies = pin(groups.where("doc_id <> component_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def reach_source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, and shuffle them."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document, under the model in the folder ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, model, copy_col="copy").select("doc_id", "lang", "source", "pieces")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-copy removal", drop_near_copies),
    ("source mixing", reach_source_weights),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``sf_dir``, writing each one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
