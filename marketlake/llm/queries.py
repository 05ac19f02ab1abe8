"""The corpus jobs over whole landed tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    exact_dedup,
    language_id,
    main_text,
    pieces,
    shards,
    simhash,
    source_mix,
    token_files,
    url_filter,
    vector_search,
    warc,
)
from marketlake.llm.common import read_table, stored
from marketlake.session import fresh_folder


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the block and allow rules, else by its host's reputation."""
    outcomes = url_filter.document_outcomes(
        read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "labels")
    )
    return url_filter.judge_urls(outcomes)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_groups(read_table(spark, tables_dir, "documents"))


def weighted_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the source mix takes."""
    return source_mix.mix_sources(read_table(spark, tables_dir, "documents"))


def byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 24 shards of nearly equal size in bytes."""
    return shards.assign_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_key")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, with the quarter of documents marked that the model didn't learn from."""
    docs = read_table(spark, tables_dir, "documents")
    found = language_id.identify(docs, language_id.fit_languages(docs))
    return found.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def token_files_round_trip(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's place and checksum in token files, as read back from them."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    listed = token_files.write_token_files(
        read_table(spark, tables_dir, "documents"), fresh_folder(spark, "token-files"), tokenizer_path
    )
    return token_files.read_token_files(listed).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, as read back from WARC archives; a revisit has the size of the page it refers to."""
    listed = warc.write_archives(read_table(spark, tables_dir, "pages"), fresh_folder(spark, "warc"))
    records = stored(
        warc.read_archives(listed).select(
            "page_id",
            F.octet_length("payload").cast("long").alias("own_bytes"),
            "payload_digest",
            "record_type",
            "refers_to",
            "record_id",
            "refers_to_record",
        )
    )
    referred = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("own_bytes").alias("referred_bytes")
    )
    return records.join(referred, "refers_to_record", "left").select(
        "page_id",
        F.coalesce("own_bytes", "referred_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def sampled_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's sampled subword pieces, and whether they decode to the very text."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(read_table(spark, tables_dir, "documents"), model_path)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", vector_search.quantised(F.col("embedding")).alias("vector")
    )
    return vector_search.search(vectors.where("vec_id % 50 = 0"), vectors, 5)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(read_table(spark, tables_dir, "pages"))
