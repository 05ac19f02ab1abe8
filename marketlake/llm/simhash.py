"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked, directly or through others.

Fingerprints are compared exactly, tile by tile. A tile holds fingerprints
with one population count (number of set bits), and two fingerprints can't be
closer than their population counts, so only tiles within the radius meet.
Within a pair of tiles the same rule on the counts of 16-bit quarters skips
most blocks before the exclusive-or. Each pair of tiles reports a spanning
forest of its links, never all pairs, so groups of many near copies stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import map_batches, stored, text_key, without
from marketlake.llm.components import connected_components
from marketlake.session import find_package

WORDS = 4
RADIUS = 4
SEED = 42
TILE = 2**17
BLOCK = 512
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 2**16

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: The bits of every byte value, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_NO = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes | None, words: int = WORDS) -> int:
    """64-bit SimHash over the text's word shingles, repeats included, with A-Z lower-cased.

    Bit i is set when more than half of the shingles' XXH64 hashes have it. A
    text with fewer words is one shingle; one without words has fingerprint 0.
    """
    raw = np.frombuffer((text or b"").lower(), np.uint8)
    space = _SPACE[raw]
    if space.all():
        return 0
    # One space after each word but the last, none elsewhere.
    ends_word = space.copy()
    ends_word[1:] &= ~space[:-1]
    ends_word[:1] = False
    kept = raw[~space | ends_word]
    kept = np.where(_SPACE[kept], np.uint8(32), kept)
    joined = kept[:-1].tobytes() if kept[-1] == 32 else kept.tobytes()
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.concatenate(([0], gaps + 1)), np.append(gaps, len(joined))
    last = min(words, len(starts)) - 1
    starts, ends = starts[: len(starts) - last], ends[last:]
    counts = np.zeros((8, 256), np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans], "<u8")
        by_byte = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_NO
        counts += np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256)
    set_bits = (counts @ _BITS).ravel()
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """doc_id, fingerprint (the 64 bits as a long) and text_key of every row of ``docs`` (doc_id, text)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            columns = [batch.column(0), pa.array(prints.view(np.int64)), batch.column(2)]
            yield pa.record_batch(columns, ["doc_id", "fingerprint", "text_key"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), text_key())
    return map_batches(texts, hashed, "doc_id long, fingerprint long, text_key binary")


class _Forest:
    """Union-find over array positions, joined many pairs at a time."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            self.root[np.maximum(a, b)] = np.minimum(a, b)
            while (shorter := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = shorter


def _quarters(prints: np.ndarray) -> np.ndarray:
    return np.bitwise_count(np.ascontiguousarray(prints).view(np.uint16).reshape(-1, 4)).astype(np.int16)


def linked(left: np.ndarray, right: np.ndarray | None, radius: int) -> np.ndarray:
    """Root of every position of ``left`` and ``right`` (or ``left`` alone) when prints within the radius are joined."""
    sides, order, ranges = [left] if right is None else [left, right], [], []
    offset = 0
    for side in sides:
        counts = _quarters(side)
        by_count = np.lexsort(counts.T)
        cuts = np.arange(0, len(side), BLOCK)
        ranges.append((np.minimum.reduceat(counts[by_count], cuts), np.maximum.reduceat(counts[by_count], cuts)))
        order.append(by_count + offset)
        offset += len(side)
    prints, forest = np.concatenate(sides), _Forest(offset)
    (low_a, high_a), (low_b, high_b) = ranges[0], ranges[-1]
    for i in range(len(low_a)):
        apart = np.maximum(0, np.maximum(low_a[i] - high_b, low_b - high_a[i])).sum(axis=1)
        rows = order[0][i * BLOCK : (i + 1) * BLOCK]
        for j in np.flatnonzero(apart <= radius):
            if right is None and j < i:
                continue
            others = order[-1][j * BLOCK : (j + 1) * BLOCK]
            near = np.bitwise_count(prints[rows][:, None] ^ prints[others]) <= radius
            a, b = np.nonzero(near)
            forest.join(rows[a], others[b])
    return forest.root


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between fingerprints that connect all within the radius; ``prints`` has each fingerprint once."""
    find_package(prints.sparkSession)
    prints = prints.withColumn("count", F.bit_count("fingerprint"))
    sizes = {r["count"]: r["rows"] for r in prints.groupBy("count").agg(F.count("*").alias("rows")).collect()}
    tiles = F.array(*[F.lit(-(-sizes.get(count, 0) // TILE)) for count in range(65)])

    def tiles_of(count: Column) -> Column:
        return F.element_at(tiles, (count + 1).cast("int"))

    own = F.struct(F.col("count"), F.pmod(F.xxhash64("fingerprint"), tiles_of(F.col("count"))).cast("int").alias("tile"))
    near_counts = F.sequence(F.greatest(F.lit(0), F.col("count") - radius), F.least(F.lit(64), F.col("count") + radius))
    met = (
        prints.withColumn("own", own)
        .withColumn("other_count", F.explode(near_counts))
        .withColumn("tiles", tiles_of(F.col("other_count")))
        .where("tiles > 0")
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("other", F.struct(F.col("other_count").alias("count"), F.col("other_tile").alias("tile")))
        .select(
            F.least("own", "other").alias("first"),
            F.greatest("own", "other").alias("second"),
            (F.col("own") > F.col("other")).alias("is_second"),
            "fingerprint",
        )
    )

    def links(pair: pa.Table) -> pa.Table:
        prints, second = pair.column("fingerprint").to_numpy(), pair.column("is_second").to_numpy()
        left, right = prints[~second], prints[second]
        both = np.concatenate((left, right))
        same = pair.column("first")[0].as_py() == pair.column("second")[0].as_py()
        if not same and not (len(left) and len(right)):
            root = np.arange(0)
        else:
            root = linked(left.view(np.uint64), None if same else right.view(np.uint64), radius)
        hangs = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": both[hangs], "b": both[root[hangs]]})

    return met.groupBy("first", "second").applyInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id (the smallest doc_id linked to it) and text_key of every row.

    ``docs`` needs the columns doc_id and text and ignores all others. Null and
    blank texts have fingerprint 0 and are linked like any other text. Rows
    without doc_id link others too, but a component of such rows alone has no id.
    """
    prints = stored(fingerprints(docs, words))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(near_links(distinct.select("fingerprint"), radius))
    members = stored(
        distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
            "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
        )
    )
    ids = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = members.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "text_key"
    )


def drop_near_copies(docs: DataFrame, words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """The documents with the smallest doc_id of each component, with all their columns.

    Rows without doc_id stay only where no row of their component has one.
    """
    found = near_duplicates(docs, words, radius)
    return without(docs, found.where("not doc_id <=> component_id"), text_key())
