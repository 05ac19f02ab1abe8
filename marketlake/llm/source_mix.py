"""Mixing sources to target weights with the Sainte-Laguë method.

The mix consists of blocks of equal size in words, whose number grows with the
documents. Sources get blocks by highest quotient (target / 1, / 3, / 5, ...), and each source's blocks are dealt
in the same way to its shards, by the words a shard has. Sources and shards too
small to win a block get their exact share instead. A shard then takes its quota
from its documents in seeded order, again from the start when the documents are
used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import listed, stored, text_key, text_or_empty, word_count

LEAST_BLOCKS = 2**16
#: A source is split into shards with about so many documents each, but at least so many blocks.
#: Above a million documents, shards grow as the square root does, and so does their number.
DOCUMENTS_PER_SHARD = 1000
BLOCKS_PER_SHARD = 64


def source_targets(source_sizes: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """source, source_size, source_no and target words of every source of ``source_sizes`` (source, source_size).

    Weights go to the sources in code-point order, null last, and repeat. The
    targets share out the sum of all sizes by weight; none exceeds
    ``most_repeats`` times its source, and what is cut off goes to the others by
    weight. That makes every target the smaller of its limit and weight * level,
    with one level for all: the one at which the targets add up.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = (
        source_sizes.withColumn("source_no", F.row_number().over(in_order) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
    )
    # Sources reach their limit in the order of limit / weight. Level: what is left once those before are at their limit.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, onwards = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = sources.withColumn("level", left / F.sum("weight").over(onwards))
    under_limit = F.when(F.col("limit") >= F.col("weight") * F.col("level"), F.col("level"))
    level = F.coalesce(F.max(under_limit).over(everything), F.lit(float("inf")))
    return levels.withColumn("level", level).select(
        *source_sizes.columns, "source_no", F.least("limit", F.col("weight") * F.col("level")).alias("target")
    )


def highest_quotients(claims: DataFrame, party: str, votes: str, seats: Column, within: Sequence[str] = ()) -> DataFrame:
    """Sainte-Laguë: ``within``, ``party`` and won, the number of ``seats`` that each party with any gets.

    The seats of a party differ from votes / divisor by at most a half, and the
    divisor from the mean votes of a seat by so little that a party's seats are
    known but for a few. Only the quotients of those few are ranked, about four
    for each party however many seats there are.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    share = F.col(votes) * F.col("_seats") / F.col("_votes")
    leeway = F.col("_parties") / (2 * F.col("_seats"))
    quotients = (
        claims.where(F.col(votes) > 0)
        .withColumn("_seats", seats)
        .where("_seats > 0")
        .withColumn("_votes", F.sum(votes).over(group))
        .withColumn("_parties", F.count("*").over(group))
        .withColumn("_sure", F.greatest(F.lit(0), F.floor(share * (1 - leeway) - 0.5)).cast("long"))
        .withColumn("_open", F.col("_seats") - F.sum("_sure").over(group))
        .withColumn("_seat", F.explode(F.sequence("_sure", F.ceil(share * (1 + leeway) + 0.5).cast("long"))))
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") + 1))
    )
    ranked = quotients.withColumn("_won", F.row_number().over(group.orderBy(F.desc("_quotient"), party)) <= F.col("_open"))
    won = F.first("_sure") + F.count_if("_won")
    return ranked.groupBy(*within, party).agg(won.alias("won")).where("won > 0")


def _taken_words(docs: DataFrame, weights: Sequence[float], most_repeats: int, seed: int) -> DataFrame:
    """doc_id, source, text_key, size, rows, source_size, target, before, passes and last_pass of all distinct documents.

    ``rows`` documents are equal in doc_id, source and text. ``before`` counts
    the words that come earlier in their shard. The mix takes each word
    ``passes`` times, and once more while the shard's words are within ``last_pass``.
    """
    sized = stored(
        docs.select("doc_id", "source", text_key().alias("text_key"), word_count(text_or_empty()).alias("size"))
        .groupBy("doc_id", "source", "text_key", "size")
        .agg(F.count("*").alias("rows"))
    )
    words_of_all = F.col("size") * F.col("rows")
    targets = source_targets(
        sized.groupBy("source").agg(F.sum(words_of_all).alias("source_size"), F.sum("rows").alias("documents")),
        weights,
        most_repeats,
    )
    documents = F.sum("documents").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    per_shard = F.greatest(F.lit(DOCUMENTS_PER_SHARD), F.sqrt(documents))
    targets = targets.withColumn("per_shard", per_shard).withColumn(
        "all_blocks", F.greatest(F.lit(LEAST_BLOCKS), F.ceil(documents / F.col("per_shard")) * BLOCKS_PER_SHARD)
    )
    blocks = highest_quotients(targets, "source_no", "target", F.col("all_blocks"))
    sources = stored(
        targets.join(blocks, "source_no", "left")
        .withColumn("won", F.coalesce("won", F.lit(1)))
        .withColumn(
            "shards",
            F.greatest(
                F.lit(1),
                F.least(F.floor(F.col("won") / BLOCKS_PER_SHARD), F.ceil(F.col("documents") / F.col("per_shard"))),
            ),
        )
        .withColumnRenamed("source", "_source")
    )
    dealt = stored(
        sized.join(sources, sized["source"].eqNullSafe(sources["_source"]))
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_key"), "shards"))
        .drop("_source", "shards")
    )
    words = dealt.groupBy("source_no", "shard").agg(
        F.sum(words_of_all).alias("words"),
        F.first("won").alias("blocks"),
        F.first("target").alias("source_target"),
        (F.sum(words_of_all) * F.first("target") / F.greatest(F.first("source_size"), F.lit(1))).alias("share"),
    )
    won = highest_quotients(words, "shard", "words", F.col("blocks"), ["source_no"])
    # Shards without a block take their exact share first; the blocks divide what is left.
    in_blocks = F.col("source_target") - F.sum(F.when(F.col("won").isNull(), F.col("share")).otherwise(0.0)).over(
        Window.partitionBy("source_no")
    )
    quotas = words.join(won, ["source_no", "shard"], "left").select(
        "source_no",
        "shard",
        "words",
        F.least(
            F.coalesce(F.col("won") * in_blocks / F.col("blocks"), F.col("share")),
            F.col("words") * F.lit(float(most_repeats)),
        ).alias("quota"),
    )
    in_seeded_order = (F.xxhash64(F.lit(seed + 1), "doc_id", "text_key"), "doc_id", "text_key")
    seeded = Window.partitionBy("source_no", "shard").orderBy(*in_seeded_order)
    passes = F.floor(F.col("quota") / F.greatest("words", F.lit(1)))
    before = F.sum(words_of_all).over(seeded.rowsBetween(Window.unboundedPreceding, 0)) - words_of_all
    return (
        dealt.withColumn("before", before)
        .join(quotas, ["source_no", "shard"])
        .withColumn("passes", passes)
        .withColumn("last_pass", F.round(F.col("quota") - F.col("passes") * F.col("words")))
    )


def _taken(size: Column, before: Column) -> Column:
    """Words taken of ``size`` words that have ``before`` words of their shard before them."""
    return (F.col("passes") * size + F.greatest(F.lit(0), F.least(size, F.col("last_pass") - before))).cast("long")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seed: int = 17
) -> DataFrame:
    """doc_id, size, source_size, target and taken of every row of ``docs`` (doc_id, text, source; others are ignored).

    ``taken`` counts the words of a document in the mix: up to ``most_repeats``
    times its size, and part of it where a quota ends within it. A null text has
    no words; a null source is a source of its own. Same rows, weights and seed
    give the same mix.
    """
    each = _taken_words(docs, weights, most_repeats, seed).withColumn(
        "row", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1))
    )
    taken = _taken(F.col("size"), F.col("before") + F.col("row") * F.col("size"))
    return each.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, seed: int = 17
) -> DataFrame:
    """The documents of the mix with all their columns, each repeated as often as the mix takes it, to the nearest whole.

    Rows that agree in doc_id, source and text share the copies that the mix
    takes of them all, as evenly as whole copies allow. Documents without words,
    of which a mix by words takes nothing, are left out.
    """
    copies = F.round(_taken(F.col("size") * F.col("rows"), F.col("before")) / F.col("size")).cast("long")
    taken = stored(
        _taken_words(docs, weights, most_repeats, seed)
        .where("size > 0")
        .select(
            F.col("doc_id").alias("_id"),
            F.col("source").alias("_source"),
            F.col("text_key").alias("_key"),
            F.col("rows").alias("_rows"),
            copies.alias("_copies"),
        )
        .where("_copies > 0")
    )

    def found(rows: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(rows["_id"]) & docs["source"].eqNullSafe(rows["_source"])
        return docs.join(rows, same & (text_key() == rows["_key"]))

    def repeated(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).select(*docs.columns)

    even = F.col("_copies") % F.col("_rows") == 0
    alike = found(taken.where(even).withColumn("_copies", F.expr("_copies div _rows")))
    # Equal rows are counted first, so that no task has to number a very frequent document's rows.
    kinds = found(listed(taken.where(~even), "mixed")).groupBy(*docs.columns, "_key", "_rows", "_copies").agg(F.count("*").alias("_equal"))
    in_order = Window.partitionBy("doc_id", "source", "_key").orderBy(F.xxhash64(*docs.columns), *docs.columns)
    upto = F.sum("_equal").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    shared = kinds.withColumn("_upto", upto).withColumn(
        "_copies", F.expr("_copies * _upto div _rows - _copies * (_upto - _equal) div _rows")
    )
    return repeated(alike).unionByName(repeated(shared.where("_copies > 0")))
