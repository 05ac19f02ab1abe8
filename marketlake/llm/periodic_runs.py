"""Runs in a text: stretches of words that repeat with a period, such as a line that a crawler copied many times.

Words are numbered and their suffixes sorted. Suffixes are then united by
decreasing length of their common prefix (LCP), like edges in Kruskal's
algorithm; every class keeps its positions in order. When two positions become
neighbours at a distance within the LCP, the words between them repeat. Each
run is found where it starts, with its smallest period and its exact end.

Only texts in which some stretch long enough for a run occurs twice are sorted.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import map_batches

LEAST_WORDS = 24
LEAST_REPEATS = 3
#: Texts are worked on together until they have so many words; a longer text is worked on alone.
GROUP_WORDS = 2**18
#: Word pairs compared at a time.
COMPARED = 2**20

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions of ``symbols`` sorted by the suffixes that start there; the last symbol must be unique.

    Each pass doubles the number of symbols that suffixes are sorted by and
    sorts only those still equal to others.
    """
    size = len(symbols)
    equal = np.argsort(symbols, kind="stable")
    _, first, inverse = np.unique(symbols[equal], return_index=True, return_inverse=True)
    rank = np.empty(size, np.int64)
    rank[equal] = first[inverse]
    length = 1
    while True:
        alone = np.bincount(rank[equal], minlength=size) == 1
        equal = equal[~alone[rank[equal]]]
        if not len(equal):
            order = np.empty(size, np.int64)
            order[rank] = np.arange(size)
            return order
        old, after = rank[equal], rank[equal + length]
        by_both = np.argsort(old * size + after, kind="stable")
        equal, old, after = equal[by_both], old[by_both], after[by_both]
        place = np.arange(len(equal))
        new_class = np.append(True, (old[1:] != old[:-1]))
        new_rank = new_class | np.append(True, after[1:] != after[:-1])
        class_start = np.maximum.accumulate(np.where(new_class, place, 0))
        rank_start = np.maximum.accumulate(np.where(new_rank, place, 0))
        rank[equal] = old + rank_start - class_start
        length *= 2


def common_prefixes(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Symbols that the suffix at each place of ``order`` shares with the one before it.

    A suffix shares one symbol less than its predecessor in the text when both
    pairs are preceded by equal symbols, so only the other pairs are compared.
    """
    size = len(symbols)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    follows = np.zeros(size, bool)
    follows[1:] = (before[1:] > 0) & (symbols[:-1] == symbols[np.maximum(before[1:] - 1, 0)])
    shared = np.zeros(size, np.int64)
    at = np.flatnonzero(~follows & (before >= 0))
    width = 4
    while len(at):
        longer = []
        for part in np.array_split(at, -(-len(at) * width // COMPARED)):
            steps = shared[part, None] + np.arange(width)
            left, right = np.minimum(part[:, None] + steps, size - 1), np.minimum(before[part, None] + steps, size - 1)
            differ = symbols[left] != symbols[right]
            # Clipped positions come after a difference, as the last symbol is unique.
            ended = differ.any(axis=1)
            shared[part] += np.where(ended, differ.argmax(axis=1), width)
            longer.append(part[~ended])
        at = np.concatenate(longer)
        width = min(2 * width, COMPARED)
    place = np.arange(size)
    compared = np.maximum.accumulate(np.where(follows, 0, place))
    return (shared[compared] - (place - compared))[order]


def runs(symbols: np.ndarray, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every stretch of at least ``least_words`` symbols and ``least_repeats`` periods.

    ``least_repeats`` is 2 or more. No run can be extended with its period. The last symbol must be unique.
    """
    order = suffix_order(symbols)
    shared = common_prefixes(symbols, order)
    linked = np.flatnonzero(shared >= shortest_repeat(least_words, least_repeats))
    linked = linked[np.argsort(-shared[linked], kind="stable")]
    root: dict[int, int] = {}
    classes: dict[int, list[int]] = {}

    def find(position: int) -> int:
        while (above := root.setdefault(position, position)) != position:
            root[position] = position = root[above]
        return position

    found = []
    pairs = zip(order[linked - 1].tolist(), order[linked].tolist(), shared[linked].tolist(), strict=True)
    for a, b, common in pairs:
        large, small = find(a), find(b)
        positions, others = classes.pop(large, None) or [large], classes.pop(small, None) or [small]
        if len(positions) < len(others):
            large, small, positions, others = small, large, others, positions
        places = [bisect(positions, p) for p in others]
        # Positions of one class that meet no position of the other in between were neighbours before.
        met = [(positions[at - 1], p) for at, last, p in zip(places, [0, *places], others) if at > last]
        met += [(p, positions[at]) for at, then, p in zip(places, [*places[1:], len(positions)], others) if at < then]
        for start, end in met:
            period = end - start
            if period * (least_repeats - 1) <= common and period + common >= least_words:
                found.append((start, period + common, period))
        for p in others:
            insort(positions, p)
        root[small] = large
        classes[large] = positions
    return sorted(r for r in found if not r[0] or symbols[r[0] - 1] != symbols[r[0] - 1 + r[2]])


def shortest_repeat(least_words: int, least_repeats: int) -> int:
    """Symbols that any run shares with itself, one period later."""
    return least_words - least_words // least_repeats


def _repeats_itself(symbols: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Owners for which a stretch of ``length`` symbols may occur twice, judged by 64-bit hashes."""
    if len(symbols) < length:
        return owner[:0]
    odd = np.uint64(0x9E3779B97F4A7C15)
    mixed = (symbols.astype(np.uint64) + np.uint64(1)) * odd
    mixed ^= mixed >> np.uint64(29)
    powers = np.cumprod(np.full(len(symbols) + 1, odd))
    sums = np.append(np.uint64(0), np.cumsum(mixed * powers[:-1]))
    hashes = (sums[length:] - sums[:-length]) * powers[::-1][: len(symbols) - length + 1]
    by_hash = np.sort(hashes)
    twice = by_hash[1:][by_hash[1:] == by_hash[:-1]]
    return np.unique(owner[: len(hashes)][np.isin(hashes, twice)]) if len(twice) else owner[:0]


def text_runs(texts: list[list[bytes]], least_words: int, least_repeats: int) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, given as its words."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    lengths = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), lengths)
    words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
    # Texts have symbols of their own, so that no suffix is like one of another text.
    symbols = words.indices.to_numpy() + owner * (len(words.dictionary) + 1)
    ends = np.cumsum(lengths)
    for text in _repeats_itself(symbols, owner, shortest_repeat(least_words, least_repeats)).tolist():
        own = symbols[ends[text] - lengths[text] : ends[text]]
        found[text] = runs(np.append(own, -1), least_words, least_repeats)
    return found


def collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, with each run cut down to its first period."""
    if not found:
        return b" ".join(words)
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    kept = np.cumsum(dropped[:-1]) == 0
    return b" ".join(word for word, stays in zip(words, kept.tolist(), strict=True) if stays)


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """doc_id, n_words, runs (array of start, length and period, in this order) and collapsed text of every row of ``docs``.

    ``docs`` needs the columns doc_id and text and ignores all others; repeated
    rows give repeated results. Words are separated by ASCII white space. Null and blank
    texts have no words, no runs and an empty collapsed text.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _groups(batches):
            found = text_runs(texts, least_words, least_repeats)
            short = [collapsed(*pair).decode() for pair in zip(texts, found, strict=True)]
            as_rows = [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs in found]
            columns = [pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array(as_rows, pa.list_(_RUN))]
            yield pa.record_batch([*columns, pa.array(short, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    run = "struct<start: long, length: long, period: long>"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_batches(rows, searched, f"doc_id long, n_words long, runs array<{run}>, collapsed string")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """Ids and words of rows that have about GROUP_WORDS words together."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(*batch.columns, strict=True):
            words = (text.as_py() or b"").split()
            ids.append(doc_id.as_py())
            texts.append(words)
            size += len(words)
            if size >= GROUP_WORDS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def run_columns(found: DataFrame) -> DataFrame:
    """doc_id, the number of runs, the run with most repeats (ties: smallest start, then period), and hashes of runs and collapsed text.

    ``runs_sha256`` covers a line ``start,length,period`` for every run.
    """
    # Repeats are compared as fractions, in whole numbers.
    best = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.try_element_at("runs", F.lit(1)),
        lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a),
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
