"""One job per operator over the tables below a folder: ``documents``, ``labels``, ``embeddings``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.disclosure import PATTERNS, find_personal_data
from starmart.llm.infilling import fill_in_middle, restore_texts
from starmart.llm.language_id import identify_languages, learn_profiles
from starmart.llm.license_scan import scan_licenses
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.near_vectors import near_duplicate_vectors
from starmart.llm.nearest_vectors import nearest_neighbours
from starmart.llm.ngram_join import similar_text_groups
from starmart.llm.pieces import decode_texts, encode_texts
from starmart.llm.source_mix import mix_sources
from starmart.llm.suffix_tree import learn_suffix_tree, score_texts
from starmart.llm.toxicity import score_toxicity, train_toxicity
from starmart.llm.vector_codes import compress_vectors, with_group_total


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents, by their word 5-grams."""
    return similar_text_groups(_table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").select("doc_id", "toxic").where(_fold(5) != 0)
    model = train_toxicity(docs.where(_fold(5) != 0), labels)
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from the profiles."""
    docs = _table(spark, root, "documents")
    profiles = learn_profiles(docs.where(_fold(4) != 2).select("text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), profiles).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a tenth of the ids is held out from the models."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    training = docs.where(_fold(10) != 0).select("text")
    return score_texts(docs, training, learn_suffix_tree(training)).select(
        "doc_id", F.coalesce(_fold(10) == 0, F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate vectors among all embeddings."""
    return near_duplicate_vectors(_table(spark, root, "embeddings"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all embeddings."""
    return nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    found = find_personal_data(_table(spark, root, "documents"))
    return found.select("doc_id", *map(count, PATTERNS),
                        F.sha2(joined(F.filter("spans", lambda s: s.kind != "term")), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """All documents, repeated and shuffled so that small sources weigh more."""
    return mix_sources(_table(spark, root, "documents"))


def texts_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that several sources repeat."""
    return remove_repeated_lines(_table(spark, root, "documents"))


def text_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of every document with merge-dropout, and whether they decode to its text.

    The folder in ``TOKENIZER_DIR`` holds the model.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(_table(spark, root, "documents").select("doc_id", "text"), model)
    return decode_texts(encoded, model).select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Eight-byte codes of all embeddings, with their errors and a digest of the codebooks."""
    found = compress_vectors(_table(spark, root, "embeddings"), keep_col="label")
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    return with_group_total(found.codes, "label", "error", "label_error").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def infilled_texts(spark: SparkSession, root: str) -> DataFrame:
    """Fill-in-the-middle form of every document, and digests of it and of the text rebuilt from it."""
    return restore_texts(fill_in_middle(_table(spark, root, "documents"))).select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256",
        F.col("text_sha256").alias("restored_sha256"))


def license_matches(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    def labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m.label))), ",")

    places = F.filter("matches", lambda m: m.kind == "phrase")
    words = F.transform(places, lambda m: m.first_word)
    return scan_licenses(_table(spark, root, "documents")).select(
        "doc_id", "n_words", F.size(places).cast("bigint").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), labels(places).alias("base_labels"),
        labels(F.col("matches")).alias("labels"), "score")
