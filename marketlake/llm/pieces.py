"""Sampled subword segmentations of texts, and their lossless decoding.

A text's segmentations form a lattice over the pieces of a SentencePiece model.
Forward filtering sums the weight of all ways to reach each position; backward
sampling then draws one segmentation from the end, each with its exact
probability. The draws are hashes of the row's key and the place in the text,
so a row gets the same pieces wherever and whenever it is encoded.

No piece crosses from a word into the space after it. The lattice therefore
falls apart into words, which are filtered once however often they occur. Long
words, such as whole texts without spaces, fall apart further: between two
characters that stand side by side in no piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import map_batches

SPACE, SPACE_SIGN = " ", "▁"
#: Stands for a space sign in the text itself, which no piece may match. Beyond Unicode.
LITERAL_SIGN = 0x110000
#: Characters without a piece are written as the pieces of their bytes; until then they count from here on.
BY_BYTES = 2**24
#: Bytes of text segmented at a time.
GROUP_BYTES = 2**21
#: Words with more characters are taken apart where no piece can cross.
LONG_WORD = 64
HASH_BITS = 18
_WORDS = re.compile(" +[^ ]*").findall


class Vocabulary(NamedTuple):
    #: Text bytes of every piece.
    content: list[bytes]
    #: Piece of every byte value.
    byte_piece: np.ndarray
    #: For each length in characters: sorted hashes, their pieces and log weights.
    by_length: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    #: For each length: which hashes, by their first HASH_BITS bits, may be pieces, and which may start longer pieces.
    sieves: list[tuple[np.ndarray, np.ndarray]]
    #: Log weight of a character written by its bytes.
    byte_weight: float
    #: Pairs of characters that stand side by side in some piece, sorted.
    pairs: np.ndarray


_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Hash of 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _codes(texts: str) -> np.ndarray:
    return np.frombuffer(texts.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def _piece_codes(text: str) -> np.ndarray:
    """Characters as pieces have them: spaces are space signs, and a sign in the text itself matches none."""
    codes = _codes(text)
    return np.where(codes == ord(SPACE_SIGN), LITERAL_SIGN, np.where(codes == 32, ord(SPACE_SIGN), codes)).astype(np.uint64)


def _pairs(codes: np.ndarray) -> np.ndarray:
    return codes[:-1] << np.uint64(21) | codes[1:]


def _parts(word: str, vocabulary: Vocabulary) -> list[str]:
    """A word, taken apart where no piece can cross if it is long. Its segmentations are those of its parts."""
    if len(word) <= LONG_WORD:
        return [word]
    pairs = _pairs(_piece_codes(word))
    known = vocabulary.pairs[np.minimum(np.searchsorted(vocabulary.pairs, pairs), len(vocabulary.pairs) - 1)] == pairs
    cuts = [0, *(np.flatnonzero(~known) + 1).tolist(), len(word)]
    return [word[i:j] for i, j in zip(cuts, cuts[1:])]


def load_vocabulary(path: str, sharpness: float = 1.0) -> Vocabulary:
    """Pieces of a byte-pair model with bytes to fall back on.

    Such a model ranks its pieces by merge. As in natural text, a piece's weight
    is taken to fall with its rank, as rank ** -sharpness.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    byte_piece = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    usual = [i for i in range(len(names)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    if any(SPACE_SIGN in names[i].lstrip(SPACE_SIGN) for i in usual):
        raise ValueError(f"{path} has pieces that cross words")
    content = [b""] * len(names)
    for b, i in enumerate(byte_piece.tolist()):
        content[i] = bytes([b])
    ranks = np.array([min(-model.get_score(i), len(names)) + 2 for i in usual])
    weights = -sharpness * np.log(ranks)
    by_length: dict[int, list[tuple[int, int, float]]] = {}
    starts: dict[int, set[int]] = {}
    for i, weight in zip(usual, weights.tolist(), strict=True):
        content[i] = names[i].replace(SPACE_SIGN, SPACE).encode()
        number = 0
        for length, code in enumerate(_codes(names[i]).tolist(), 1):
            starts.setdefault(length - 1, set()).add(number)
            number = (number * int(_PRIME) + code + 1) % 2**64
        by_length.setdefault(len(names[i]), []).append((number, i, weight))
    tables, sieves = [], []
    for length in range(1, max(by_length) + 1):
        hashes, pieces, logs = zip(*sorted(by_length.get(length, [(0, 0, 0.0)])), strict=True)
        tables.append((np.array(hashes, np.uint64), np.array(pieces, np.int32), np.array(logs, np.float32)))
        sieves.append((_sieve(hashes), _sieve(starts.get(length, ()))))
    pairs = np.unique(np.concatenate([np.zeros(1, np.uint64), *[_pairs(_codes(names[i])) for i in usual]]))
    return Vocabulary(content, byte_piece, tables, sieves, -sharpness * 2 * np.log(len(names)), pairs)


def _sieve(hashes: Iterable[int]) -> np.ndarray:
    sieve = np.zeros(2**HASH_BITS, bool)
    sieve[[h >> (64 - HASH_BITS) for h in hashes]] = True
    return sieve


class Lattices(NamedTuple):
    """Filtered lattices of distinct words: how each of their positions may have been reached."""

    #: Last position of every word.
    end: np.ndarray
    #: First step into every position, and behind the last the number of steps.
    first: np.ndarray
    #: For every step: position + share of this and the steps before it, piece, and position it comes from (-1: start).
    share: np.ndarray
    piece: np.ndarray
    origin: np.ndarray


def filter_forward(words: Sequence[str], vocabulary: Vocabulary) -> Lattices:
    lengths = np.array([len(w) for w in words])
    # Longest words first: those that have a k-th character are then always the first so many.
    order = np.argsort(-lengths, kind="stable")
    codes = _piece_codes("".join([words[i] for i in order.tolist()]))
    lengths = lengths[order]
    start = np.cumsum(lengths) - lengths
    room = (np.repeat(start + lengths, lengths) - np.arange(len(codes))).astype(np.int32)

    # Every piece that matches somewhere: its last and first character, number and weight.
    matches = []
    at, number = np.arange(len(codes), dtype=np.int32), np.zeros(len(codes), np.uint64)
    tables = zip(vocabulary.by_length, vocabulary.sieves, strict=True)
    for length, ((hashes, pieces, weights), (may_be_piece, may_go_on)) in enumerate(tables, 1):
        fits = room[at] >= length
        at, number = at[fits], number[fits]
        number = number * _PRIME + codes[at + length - 1] + np.uint64(1)
        short = (number >> np.uint64(64 - HASH_BITS)).astype(np.int32)
        maybe = np.flatnonzero(may_be_piece[short])
        found = np.minimum(np.searchsorted(hashes, number[maybe]), len(hashes) - 1)
        true = hashes[found] == number[maybe]
        starts, found = at[maybe[true]], found[true]
        matches.append((starts + length - 1, starts, pieces[found], weights[found]))
        if length == 1:
            other = np.ones(len(codes), bool)
            other[starts] = False
            other = np.flatnonzero(other).astype(np.int32)
            bytewise = np.full(len(other), vocabulary.byte_weight, np.float32)
            matches.append((other, other, BY_BYTES + codes[other].astype(np.int32), bytewise))
        going_on = may_go_on[short]
        at, number = at[going_on], number[going_on]
    to, origin, piece, weight = map(np.concatenate, zip(*matches, strict=True))
    del matches, at, number

    # Steps by the place of their last character in its word, so that all words are filtered side by side.
    word_start = np.repeat(start.astype(np.int32), lengths)
    place, longest = to - word_start[to], len(vocabulary.by_length) + 1
    by_place = np.argsort((place.astype(np.int64) * len(codes) + to) * longest + to - origin)
    to, origin, piece, weight, place = to[by_place], origin[by_place] - 1, piece[by_place], weight[by_place], place[by_place]
    origin[origin < word_start[to]] = -1
    bounds = np.searchsorted(place, np.arange(int(lengths[0]) + 1 if len(lengths) else 1))
    is_head = np.diff(to, prepend=-1) != 0
    reached = np.zeros(len(codes) + 1)  # log of the summed weight; the last entry is the start of a word, whose weight is 1
    logs = np.empty(len(to))
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        logs[low:high] = reached[origin[low:high]] + weight[low:high]
        heads = np.flatnonzero(is_head[low:high])
        most = np.maximum.reduceat(logs[low:high], heads)
        spread = np.repeat(most, np.diff(heads, append=high - low))
        reached[to[low + heads]] = most + np.log(np.add.reduceat(np.exp(logs[low:high] - spread), heads))
    by_end = np.argsort(to.astype(np.int64) * len(to) + np.arange(len(to)))
    to, origin, piece = to[by_end], origin[by_end], piece[by_end]
    chance = np.exp(logs[by_end] - reached[to])
    del logs, by_end, by_place
    first = np.concatenate((np.flatnonzero(np.diff(to, prepend=-1)), [len(to)]))
    summed = np.concatenate(([0], np.cumsum(chance)))
    share = summed[1:] - summed[first[to]]
    end = np.empty(len(words), np.int64)
    end[order] = start + lengths - 1
    return Lattices(end, first, to + np.minimum(share, 1), piece, origin)


def sample_backward(lattices: Lattices, words: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of every occurrence in ``words`` (numbers of distinct words), end to end, and how many each has.

    ``draws`` holds a 64-bit number for every occurrence, which seeds its draws.
    """
    order = np.argsort(words, kind="stable")
    position, active = lattices.end[words[order]], order
    counts, taken = np.zeros(len(words), np.int64), []
    step = 0
    while len(active):
        step += 1
        draw = (_mix(draws[active] + np.uint64(step * int(_PRIME) % 2**64)) >> np.uint64(11)) * 2.0**-53
        chosen = np.searchsorted(lattices.share, position + draw, side="right")
        chosen = np.clip(chosen, lattices.first[position], lattices.first[position + 1] - 1)
        taken.append((active, lattices.piece[chosen]))
        counts[active] += 1
        position = lattices.origin[chosen]
        going_on = position >= 0
        active, position = active[going_on], position[going_on]
    ends = np.cumsum(counts)
    pieces = np.empty(int(ends[-1]) if len(ends) else 0, np.int64)
    for k, (occurrence, piece) in enumerate(taken, 1):
        pieces[ends[occurrence] - k] = piece
    return pieces, counts


def encode(texts: Sequence[str], keys: np.ndarray, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Piece ids of every text, sampled by its key (unsigned 64-bit)."""
    words, sizes = [], []
    for text in texts:
        found = [part for word in _WORDS(SPACE + text) for part in _parts(word, vocabulary)]
        words += found
        sizes.append(len(found))
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    words = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    sizes = np.array(sizes)
    ends = np.cumsum(sizes)
    place = np.arange(len(words)) - np.repeat(ends - sizes, sizes)
    draws = _mix(np.repeat(_mix(keys), sizes) + place.astype(np.uint64))
    pieces, counts = sample_backward(filter_forward(list(number), vocabulary), words, draws)
    bounds = np.concatenate(([0], np.cumsum(counts)))[np.concatenate(([0], ends))]
    return [_write_bytes(pieces[i:j], vocabulary) for i, j in zip(bounds[:-1], bounds[1:], strict=True)]


def _write_bytes(pieces: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The pieces, with characters that have none written as the pieces of their UTF-8 bytes."""
    odd = np.flatnonzero(pieces >= BY_BYTES)
    if not len(odd):
        return pieces.astype(np.int32)
    codes = pieces[odd] - BY_BYTES
    codes[codes == LITERAL_SIGN] = ord(SPACE_SIGN)
    spelled = [np.frombuffer(chr(c).encode(), np.uint8) for c in codes.tolist()]
    repeats = np.ones(len(pieces), np.int64)
    repeats[odd] = [len(s) for s in spelled]
    out = np.repeat(pieces, repeats)
    out[np.repeat(pieces >= BY_BYTES, repeats)] = vocabulary.byte_piece[np.concatenate(spelled)]
    return out.astype(np.int32)


def decode(pieces: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text, without the space that encoding puts before it."""
    content = vocabulary.content
    return b"".join([content[i] for i in pieces.tolist()])[1:].decode()


_loaded: dict[tuple[str, float], Vocabulary] = {}


def _vocabulary(path: str, sharpness: float) -> Vocabulary:
    if (path, sharpness) not in _loaded:
        _loaded[path, sharpness] = load_vocabulary(path, sharpness)
    return _loaded[path, sharpness]


def encode_texts(docs: DataFrame, model_path: str, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """doc_id, pieces and lossless (the pieces decode to the very text) of every row of ``docs`` (doc_id, text).

    A row's segmentation depends on its doc_id, its text and ``seed`` alone. A
    null text counts as empty and, like it, gives the piece of the leading space.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model_path, sharpness)
        for batch in batches:
            sizes = np.cumsum(batch.column(3).to_numpy())
            cuts = np.searchsorted(sizes, np.arange(0, sizes[-1] if len(sizes) else 0, GROUP_BYTES))
            for low, high in zip(cuts, [*cuts[1:], batch.num_rows], strict=True):
                part = batch.slice(low, high - low)
                if part.num_rows == 0:
                    continue
                texts = part.column(1).to_pylist()
                pieces = encode(texts, part.column(2).to_numpy().view(np.uint64), vocabulary)
                same = [decode(p, vocabulary) == t for p, t in zip(pieces, texts, strict=True)]
                ends = np.concatenate(([0], np.cumsum([len(p) for p in pieces])))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(pieces)))
                yield pa.record_batch([part.column(0), lists, pa.array(same)], ["doc_id", "pieces", "lossless"])

    text = F.coalesce("text", F.lit("")).alias("text")
    keyed = docs.select(F.col("doc_id").cast("long"), text).select(
        "doc_id", "text", F.xxhash64(F.lit(seed), "doc_id").alias("key"), (F.octet_length("text") + 1).cast("long")
    )
    return map_batches(keyed, encoded, "doc_id long, pieces array<int>, lossless boolean")
