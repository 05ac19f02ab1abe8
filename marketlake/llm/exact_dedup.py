"""Exact deduplication that keeps very frequent texts out of the shuffle.

Texts are compared by the SHA-256 of their text with A-Z lower-cased. A
Misra-Gries summary names the digests that may hold a large share of all rows;
their true counts are then taken, and the verified winners, a bounded number,
are broadcast so that their copies are settled where they are read. All other
digests, each a small share of the rows, go through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import ascii_lower, stored, text_or_empty, without

#: A digest counts as frequent from this share of all rows on, so there are at most 1 / FREQUENT of them.
FREQUENT = 1 / 1000
#: Digests the summary tracks. Its counts are off by less than a quarter of FREQUENT, so it misses no frequent digest.
TRACKED = 10_000


def text_digest() -> Column:
    """SHA-256 of the text with A-Z lower-cased; a null text counts as empty."""
    return F.sha2(ascii_lower(text_or_empty()), 256)


def frequent_digests(digests: DataFrame) -> DataFrame:
    """text_sha256, keep_id and group_size of every digest that holds at least FREQUENT of all rows."""
    candidates = digests.agg(
        F.expr(f"approx_top_k(text_sha256, {2 * round(1 / FREQUENT)}, {TRACKED})").alias("top"),
        F.count("*").alias("all_rows"),
    ).select(F.explode("top.item").alias("text_sha256"), "all_rows")
    return (
        digests.join(F.broadcast(candidates), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.first("all_rows").alias("all_rows"))
        .where(F.col("group_size") >= F.col("all_rows") * FREQUENT)
        .drop("all_rows")
    )


def mark_copies(digests: DataFrame) -> DataFrame:
    """Every row of ``digests`` with its group: doc_id, keep_id, group_size, kept, text_sha256.

    The largest doc_id of a group stays. Rows that share that doc_id all stay;
    a row without doc_id stays only in a group without any. An empty table
    gives an empty result.
    """
    winners = frequent_digests(digests)
    matched = digests.join(F.broadcast(winners), "text_sha256", "left")
    frequent = matched.where("group_size is not null")
    group = Window.partitionBy("text_sha256")
    rest = (
        matched.where("group_size is null")
        .withColumn("keep_id", F.max("doc_id").over(group))
        .withColumn("group_size", F.count("*").over(group))
    )
    return frequent.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_groups(docs: DataFrame) -> DataFrame:
    """``mark_copies`` of whole documents; needs the columns doc_id and text and ignores all others."""
    return mark_copies(stored(docs.select("doc_id", text_digest().alias("text_sha256"))))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; of rows that agree in doc_id and text, all or none."""
    dropped = exact_groups(docs).where("not kept").withColumn("text_key", F.unhex("text_sha256"))
    return without(docs, dropped, F.unhex(text_digest()))
