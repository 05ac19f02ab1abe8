"""Language identification by prediction with partial matching.

Every language has a tree of byte contexts up to three bytes long, grown from a
bounded sample of labelled texts. A byte's probability comes from the longest
context seen in that language; bytes new to a context are reached by its escape
probability and the next shorter context, without the bytes already ruled out.
After fitting, the statistics are frozen: a text's code length in a language is
then a sum of fixed costs, looked up for whole texts at once. The language with
the shortest code wins.

Every labelled language is learned, and its tree holds only its own bytes and contexts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import map_batches, text_key, without
from marketlake.session import find_package

ORDER = 3
#: A language learns from so many pieces of texts at most. All languages together have MOST_PIECES (or one each).
SAMPLE_PIECES = 300
MOST_PIECES = 30_000
#: Characters of a piece. A longer text gives a piece from a place drawn by a hash.
PIECE = 2_000
#: A context needs this many bytes in a language's sample.
LEAST_SEEN = 4
#: Bytes' worth of evidence that the score rests on. Longer texts count as if they had so many.
EVIDENCE = 30
#: Bytes coded at a time, which bounds the memory that a very long text takes.
CHUNK = 2**18
UNDETERMINED = "und"
#: What comes before a text.
START = b"\n" * ORDER


class Tree(NamedTuple):
    #: Symbol of each byte; 0 for bytes that the sample doesn't have.
    symbol: np.ndarray
    #: Node of the longest known context, by the last two symbols.
    node: np.ndarray
    #: Node of the longest known context, by the node for the last two symbols and the symbol before them.
    longer: np.ndarray
    #: Bits for a symbol after a node.
    cost: np.ndarray


def sample_pieces(labelled: DataFrame) -> DataFrame:
    """lang and piece: lower-cased parts of texts of every language in ``labelled`` (doc_id, text, lang), drawn by a hash.

    The sample has at most MOST_PIECES pieces, or one for each language if there are more.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.char_length("text") > 0)).select("doc_id", "lang", "text")
    counts = usable.groupBy("lang").count().collect()
    each = min(SAMPLE_PIECES, max(1, MOST_PIECES // max(1, len(counts))))
    # More texts than needed are drawn, so that even the rarest draw leaves enough.
    shares = labelled.sparkSession.createDataFrame([(r["lang"], 2 * (each + 10) / r["count"]) for r in counts], "lang string, share double")
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003))
    start = F.pmod(F.xxhash64("text", "doc_id"), F.greatest(F.char_length("text") - PIECE, F.lit(0)) + 1) + 1
    drawn = (
        usable.join(F.broadcast(shares), "lang")
        .withColumn("place", place)
        .where(F.col("place") < F.col("share") * 1_000_003)
        .select("lang", "place", F.lower(F.substring("text", start.cast("int"), F.lit(PIECE))).alias("piece"))
    )
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("place", "piece"))
    return drawn.withColumn("turn", turn).where(F.col("turn") <= each).select("lang", "piece")


def _windows(symbols: np.ndarray, length: int, size: int) -> np.ndarray:
    """Number of each run of ``length`` symbols, the last symbol counting least."""
    number = np.zeros(max(0, len(symbols) - length + 1), np.int64)
    for k in range(length):
        number = number * size + symbols[k : len(symbols) - length + 1 + k]
    return number


def fit(texts: list[bytes]) -> Tree:
    """The context tree of one language. Below order 0, all bytes are equally likely."""
    sample = np.frombuffer(START + START.join(texts), np.uint8)
    known = np.unique(sample)
    symbol = np.zeros(256, np.int32)
    symbol[known] = np.arange(1, len(known) + 1)
    size = len(known) + 1
    #: Bytes that a symbol stands for.
    width = np.append(256 - len(known), np.ones(len(known)))
    chances, node = np.full((1, size), 1 / 256), np.zeros(1, np.int32)
    for order in range(ORDER + 1):
        windows, numbers = np.unique(_windows(symbol[sample], order + 1, size), return_counts=True)
        contexts, row = np.unique(windows // size, return_inverse=True)
        enough = np.bincount(row, numbers) >= (LEAST_SEEN if order else 1)
        seen = np.zeros((len(contexts), size))
        seen[row, windows % size] = numbers
        contexts, seen = contexts[enough], seen[enough]
        # The parent of a context is the context without its first symbol.
        parent = node[contexts % size ** max(order - 1, 0)]
        unseen = np.where(seen > 0, 0, chances[parent])
        left = (unseen * width).sum(1, keepdims=True)
        total = seen.sum(1, keepdims=True)
        kinds = np.where(left > 0, (seen > 0).sum(1, keepdims=True), 0)
        mixed = np.where(seen > 0, seen, kinds * unseen / np.maximum(left, 1e-300)) / (total + kinds)
        if order == 0:
            chances = mixed
            continue
        new = len(chances) + np.arange(len(contexts), dtype=np.int32)
        if order < ORDER:
            node = np.tile(node, size)
            node[contexts] = new
        else:
            longer = np.repeat(np.arange(len(chances), dtype=np.int32)[:, None], size, axis=1)
            longer[parent, contexts // size ** (ORDER - 1)] = new
        chances = np.concatenate((chances, mixed))
    return Tree(symbol, node, longer, -np.log2(np.maximum(chances, 1e-12)).astype(np.float32))


def code_length(tree: Tree, text: bytes) -> float:
    """Bits that a language takes for a lower-cased text, as if it followed an empty line."""
    size, bits = tree.cost.shape[1], 0.0
    raw = np.frombuffer(START + text, np.uint8)
    for at in range(0, len(text), CHUNK):
        symbols = tree.symbol[raw[at : at + CHUNK + ORDER]]
        node = tree.node[symbols[1:-2] * size + symbols[2:-1]]
        node = tree.longer.ravel()[node * size + symbols[:-3]]
        bits += float(tree.cost.ravel()[node * size + symbols[3:]].sum(dtype=np.float64))
    return bits


def predict(model: dict[str, Tree], text: bytes) -> tuple[str, float]:
    """The language with the shortest code, and its share of the probability that EVIDENCE bytes like these give."""
    bits = np.array([code_length(tree, text) for tree in model.values()])
    best = int(bits.argmin())
    odds = np.exp2((bits[best] - bits) * min(1, EVIDENCE / len(text)))
    return list(model)[best], float(1 / odds.sum())


def identify(docs: DataFrame, model: dict[str, Tree]) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and text_key of every row of ``docs`` (doc_id, text; others are ignored).

    Null texts, texts without a letter, and all texts when nothing could be
    learned, are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (UNDETERMINED, 0.0) if text.as_py() is None else predict(shared.value, text.as_py())
                for text in batch.column(1)
            ]
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            names = ["doc_id", "lang_pred", "score", "text_key"]
            yield pa.record_batch([batch.column(0), *columns, batch.column(2)], names)

    has_letter = F.col("text").rlike(r"\p{L}") & F.lit(bool(model))
    text = F.when(has_letter, F.lower("text")).cast("binary").alias("text")
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), text, text_key()),
        predicted,
        "doc_id long, lang_pred string, score double, text_key binary",
    )


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_languages(docs: DataFrame) -> dict[str, Tree]:
    """A tree for every language in ``docs`` (doc_id, text, lang), learned without the held-out quarter."""
    find_package(docs.sparkSession)

    def fitted(pieces: pa.Table) -> pa.Table:
        tree = fit(sorted(piece.encode() for piece in pieces.column("piece").to_pylist()))
        return pa.table({"lang": pieces.column("lang")[:1], "tree": [pickle.dumps(tuple(tree))]})

    pieces = sample_pieces(docs.where(~held_out(F.col("doc_id"))))
    trees = pieces.groupBy("lang").applyInArrow(fitted, "lang string, tree binary").collect()
    return {r["lang"]: Tree(*pickle.loads(r["tree"])) for r in sorted(trees)}


def drop_unidentified(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """The documents whose language is recognised with a score of at least ``least_score``, with all their columns."""
    found = identify(docs, fit_languages(docs))
    rejected = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < least_score)
    return without(docs, found.where(rejected), text_key())
