"""Jobs of the corpus operators over a folder of tables: each reads ``<folder>/<table>.parquet``,
applies one operator to the whole table and returns one row per input row or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.llm import (alignment, decontamination, embeddings, htmltext, lexicon, licenses, linededup,
                          ngram_join, packing, sharding, toxicity, urlfilter)
from adfunnel.llm.text import words


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 40 shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(rows, ["doc_id"], 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL allowed or blocked, by the rules or else by the model."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return urlfilter.judge_urls(pages).select(
        "page_id", "host", "path", "rule", "verdict", "block_score")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, with a checksum of each piece's ids.
    The environment variable ``TOKENIZER_DIR`` names the folder of tokenizer files."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack(_table(spark, folder, "documents"), path, id_bytes=4)
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements of every document: fixed phrases and the templates found."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return licenses.find_licenses(docs).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def held_out() -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic")
    model = toxicity.fit(docs.join(toxicity.label_sample(labels), "doc_id"))
    return toxicity.score_texts(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that stand in benchmark passages, and the items
    these come from."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_items(docs, _table(spark, folder, "benchmark")).toDF(
        "hit_doc", "text_hash", "n_hit", "items")
    n_hit, items = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    counted = docs.select("doc_id", F.xxhash64("text").alias("own_hash"),
                          F.size(words(F.col("text"))).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_doc")) & (F.col("own_hash") == F.col("text_hash"))
    return counted.join(found, same, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of near duplicates and its class; one per class is kept."""
    found = ngram_join.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(F.col("id").alias("doc_id"), "n_links", "class_id",
                        (F.col("id") == F.col("class_id")).alias("kept"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier place of the corpus already holds."""
    return linededup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near duplicates and its class; one per class is kept."""
    return embeddings.near_vectors(_table(spark, folder, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("class_id").alias("component_id"),
        (F.col("id") == F.col("class_id")).alias("kept"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    found = htmltext.extract_main_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids and the text they decode to, as digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = lexicon.encode(_table(spark, folder, "documents").select("doc_id", "text"), path)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(lexicon.decode("ids", path).cast("binary"), 256).alias("decoded_sha256"))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer cover each document, the groups as a
    digest, and how common its links are in the corpus."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name)
             for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.align(_table(spark, folder, "documents").select("doc_id", "text"), *paths)
    digest = F.when(F.col("n_links") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
