"""Sharding by bytes: the smallest possible largest shard over ordered, undivided groups of equal texts.

Documents are ordered by the checksum of their text and fall into at most
GROUPS groups by its leading bits, so equal texts always share a group. A
binary search finds the smallest capacity with which a greedy walk over the
ordered group sizes needs no more than the wanted number of shards, and the
walk's cuts become the shard borders. Groups larger than an even share of
what the other shards hold get a shard of their own first, so one very common
text doesn't leave the other shards uneven. Only group totals are searched, at
most GROUPS numbers in one row, whatever the size of the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import stored, text_or_empty

GROUP_BITS = 16
GROUPS = 2**GROUP_BITS
#: What a document takes in a shard beside its text.
ROW_BYTES = 8


class Borders(NamedTuple):
    """Groups with a shard of their own, and the first group of each further shard but one, in order."""

    alone: list[int]
    cuts: list[int]

    def shard_of(self, group: Column) -> Column:
        shard = F.lit(len(self.alone))
        for cut in self.cuts:
            shard = shard + (group >= cut).cast("int")
        for number, own in enumerate(self.alone):
            shard = F.when(group == own, number).otherwise(shard)
        return shard.cast("int")


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text and ROW_BYTES), text_crc32 and text_group; a null text counts as empty."""
    text = text_or_empty()
    return docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    ).withColumn("text_group", F.shiftright("text_crc32", 32 - GROUP_BITS).cast("int"))


def _oversized(groups: Column, shards: int) -> Column:
    """Groups, largest first, that exceed an even share of all that is left for them and the shards after them."""
    ranked = F.sort_array(F.transform(groups, lambda g: F.struct(g["bytes"], g["text_group"])), asc=False)
    total = F.aggregate(groups, F.lit(0).cast("long"), lambda a, g: a + g["bytes"])
    start = F.struct(total.alias("left"), F.array().cast("array<int>").alias("alone"))

    def step(state: Column, group: Column) -> Column:
        too_large = group["bytes"] * (shards - F.size(state["alone"])) > state["left"]
        taken = F.struct(
            (state["left"] - group["bytes"]).alias("left"),
            F.concat(state["alone"], F.array(group["text_group"])).alias("alone"),
        )
        return F.when(too_large, taken).otherwise(state)

    return F.aggregate(F.slice(ranked, 1, shards - 1), start, step)["alone"]


def _walk(groups: Column, capacity: Column) -> Column:
    """First group of every shard after the first, when a greedy walk fills shards up to the capacity."""
    start = F.struct(
        capacity.cast("long").alias("capacity"),
        F.lit(0).cast("long").alias("load"),
        F.array().cast("array<int>").alias("cuts"),
    )

    def step(state: Column, group: Column) -> Column:
        load = state["load"] + group["bytes"]
        cuts = F.concat(state["cuts"], F.array(group["text_group"]))
        return F.when(
            load <= state["capacity"], F.struct(state["capacity"], load.alias("load"), state["cuts"])
        ).otherwise(F.struct(state["capacity"], group["bytes"].alias("load"), cuts.alias("cuts")))

    return F.aggregate(groups, start, step)["cuts"]


def _smallest_capacity(groups: Column, shards: int) -> Column:
    """Binary search between the largest group and the sum of all groups."""
    sizes = F.transform(groups, lambda g: g["bytes"])
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, x: a + x)
    start = F.struct(F.coalesce(F.array_max(sizes), F.lit(0)).alias("low"), total.alias("high"))

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2)
        return (
            F.when(state["low"] >= state["high"], state)
            .when(F.size(_walk(groups, middle)) < shards, F.struct(state["low"], middle.alias("high")))
            .otherwise(F.struct((middle + 1).alias("low"), state["high"]))
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), start, halve)["high"]


def shard_borders(group_sizes: DataFrame, shards: int) -> Borders:
    """Borders for ``group_sizes`` (text_group, bytes), at most GROUPS rows."""
    one_row = stored(
        group_sizes.agg(F.sort_array(F.collect_list(F.struct("text_group", F.col("bytes").cast("long")))).alias("groups"))
    ).select(F.col("groups").cast("array<struct<text_group:int,bytes:bigint>>").alias("groups"))
    alone = one_row.select(_oversized(F.col("groups"), shards)).first()[0]
    rest = F.filter("groups", lambda g: ~g["text_group"].isin(alone)) if alone else F.col("groups")
    rest_row = stored(one_row.select(rest.alias("groups")))
    capacity = rest_row.select(_smallest_capacity(F.col("groups"), shards - len(alone))).first()[0]
    return Borders(alone, rest_row.select(_walk(F.col("groups"), F.lit(capacity))).first()[0])


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs`` (doc_id, text; other columns are ignored).

    Equal texts share a shard. Slots number a shard's rows from 0 without gaps,
    by text group and, within a group, by a hash of doc_id that splits large
    groups into pieces of an even size; rows that agree in doc_id take
    neighbouring slots. With fewer groups than shards the last shards stay
    empty; an empty table gives an empty result.
    """
    sizes = stored(document_sizes(docs))
    groups = sizes.groupBy("text_group").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    groups = stored(groups)
    borders = shard_borders(groups, shards)

    # A group of common texts can hold any number of rows: pieces of at most about 1/GROUPS of all rows are numbered apart.
    all_rows = groups.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    pieces_of = groups.select("text_group", F.ceil(F.col("rows") * GROUPS / F.lit(max(all_rows, 1))).alias("pieces"))
    pieced = sizes.join(F.broadcast(pieces_of), "text_group").withColumn(
        "piece", F.pmod(F.xxhash64("doc_id"), F.col("pieces"))
    )
    pieced = pieced.withColumn("shard", borders.shard_of(F.col("text_group")))
    in_shard = Window.partitionBy("shard").orderBy("text_group", "piece")
    starts = (
        pieced.groupBy("shard", "text_group", "piece")
        .agg(F.count("*").alias("rows"))
        .select("text_group", "piece", (F.sum("rows").over(in_shard) - F.col("rows")).alias("start"))
    )
    in_piece = Window.partitionBy("text_group", "piece").orderBy("doc_id")
    numbered = pieced.withColumn("number", F.row_number().over(in_piece) - 1)
    # At most two pieces for each of the GROUPS groups.
    return numbered.join(F.broadcast(starts), ["text_group", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number")).cast("long").alias("slot")
    )
