"""Token ids of documents in compressed binary files that give single documents without reading the rest.

A file holds one zstandard frame for each document, in ascending doc_id order:
its ids as little-endian unsigned 32-bit integers. A skippable frame with the
doc_ids (signed 64-bit) and the seek table of the zstandard seekable format
follow: for each frame its compressed size, its size and the low half of the
XXH64 of its content, all unsigned 32-bit, then the number of frames.
"""

from __future__ import annotations

import bisect
import re
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketlake.llm.files import open_file, read_files, write_files

END_OF_DOCUMENT = 2
#: Words and parts of words whose ids a worker remembers, each.
REMEMBERED = 600_000
IDS_MAGIC, SEEK_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
#: Bytes of frames asked from storage at a time when a whole file is read.
READ_BYTES = 2**23
#: Written for a row without doc_id.
NO_ID = -(2**63)

_LETTERS = "ß" + "".join(chr(c) for c in range(0xE0, 0x100) if c != 0xF7)
_PLAIN = re.compile(f"[!-~{_LETTERS}{_LETTERS[1:-1].upper()}]*").fullmatch
_PARTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[a-z{_LETTERS}]+|[0-9]|[^a-z0-9{_LETTERS}]+")
_PROBES = ["Don't", "x1.Y22,", "GROSSE", "Größe!!", "(À", "they'll've", "ÿ-ß", "a", "'"]


class WordTokenizer:
    """Encodes texts word by word with a tokenizer that drops white space, and remembers the words.

    Words of plain Latin letters, digits and signs take a short way: parts that
    the tokenizer would split off go straight to its BPE model. It is taken only
    if it gives the tokenizer's own ids for a few probing words.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): as_bytes.pre_tokenize_str(c)[0][0] for c in _LETTERS}
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        if self._whole("a b") != self._whole("a") + self._whole("b"):
            raise ValueError(f"{path} doesn't encode words on their own")
        self.short_way = all(self._by_parts(word) == self._whole(word) for word in _PROBES)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _by_parts(self, word: str) -> bytes:
        ids = []
        for part in _PARTS.findall(word.lower()):
            if (known := self.parts.get(part)) is None:
                tokens = self.tokenizer.model.tokenize(part.translate(self.letters))
                known = self.parts[part] = np.array([t.id for t in tokens], "<u4").tobytes()
            ids.append(known)
        return b"".join(ids)

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        words = text.split()
        if len(self.words) > REMEMBERED or len(self.parts) > REMEMBERED:
            self.words, self.parts = {}, {}
        for word in set(words).difference(self.words):
            plain = word.decode()
            short = self.short_way and "<|" not in plain and _PLAIN(plain)
            self.words[word] = self._by_parts(plain) if short else self._whole(plain)
        return b"".join([self.words[word] for word in words])


_loaded: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """The worker's own tokenizer, which keeps its remembered words from task to task."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def write_frames(file: pa.NativeFile, documents: Iterator[tuple[int | None, bytes]]) -> int:
    """Writes (doc_id, ids) in the order given and returns the number of ids."""
    compressor, table, doc_ids, total = zstandard.ZstdCompressor(level=3), [], [], 0
    for doc_id, ids in documents:
        frame = compressor.compress(ids)
        file.write(frame)
        table.append(struct.pack("<III", len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        doc_ids.append(NO_ID if doc_id is None else doc_id)
        total += len(ids) // 4
    index = np.array(doc_ids, "<i8").tobytes()
    file.write(struct.pack("<II", IDS_MAGIC, len(index)) + index)
    table.append(struct.pack("<III", len(index) + 8, 0, 0))
    entries = b"".join(table)
    file.write(struct.pack("<II", SEEK_MAGIC, len(entries) + 9) + entries)
    file.write(struct.pack("<IBI", len(table), CHECKSUMS, SEEKABLE_MAGIC))
    return total


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, uri: str):
        self.file = open_file(uri)
        end = self.file.size()
        frames, flags, magic = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if magic != SEEKABLE_MAGIC or flags != CHECKSUMS:
            raise ValueError(f"{uri} has no seek table with checksums")
        table = np.frombuffer(self.file.read_at(12 * frames, end - 9 - 12 * frames), "<u4").reshape(-1, 3)
        self.sizes, self.checksums = table[:-1, 1].astype(np.int64), table[:-1, 2]
        self.offsets = np.concatenate(([0], np.cumsum(table[:, 0], dtype=np.int64)))
        index = self.file.read_at(int(table[-1, 0]) - 8, int(self.offsets[-2]) + 8)
        self.doc_ids = np.frombuffer(index, "<i8")

    def _checked(self, place: int, frame: bytes) -> bytes:
        ids = zstandard.ZstdDecompressor().decompress(frame)
        if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != self.checksums[place]:
            raise ValueError(f"document {self.doc_ids[place]} is damaged")
        return ids

    def ids(self, place: int) -> bytes:
        """Ids of the document at a place in the file; an error if they don't match their checksum."""
        start, end = self.offsets[place : place + 2].tolist()
        return self._checked(place, self.file.read_at(end - start, start))

    def all_ids(self) -> Iterator[bytes]:
        """Ids of every document in the order of the file, from reads of about READ_BYTES or one longer document."""
        place, documents = 0, len(self.doc_ids)
        while place < documents:
            start = int(self.offsets[place])
            fitting = int(np.searchsorted(self.offsets, start + READ_BYTES, "right")) - 1
            after = min(max(fitting, place + 1), documents)
            frames = memoryview(self.file.read_at(int(self.offsets[after]) - start, start))
            for at in range(place, after):
                yield self._checked(at, frames[int(self.offsets[at]) - start : int(self.offsets[at + 1]) - start])
            place = after

    def find(self, doc_ids: Sequence[int]) -> dict[int, np.ndarray]:
        """Ids of those of the given documents that the file has."""
        places = {x: bisect.bisect_left(self.doc_ids, x) for x in doc_ids}
        return {
            x: np.frombuffer(self.ids(at), "<u4")
            for x, at in places.items()
            if at < len(self.doc_ids) and self.doc_ids[at] == x
        }


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str) -> DataFrame:
    """Writes the ids of every text of ``docs`` (doc_id, text), each with END_OF_DOCUMENT, and returns the list of files.

    Files follow each other in ascending doc_id order, rows without doc_id first.
    A null text counts as empty.
    """
    end = struct.pack("<I", END_OF_DOCUMENT)

    def write(file: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> int:
        tokenizer = _tokenizer(tokenizer_path)
        rows = (
            (doc_id.as_py(), tokenizer.encode(text.as_py() or b"") + end)
            for batch in batches
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True)
        )
        return write_frames(file, rows)

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    return write_files(ordered, folder, ".zst", write)


def read_token_files(listed: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (binary) of every document in the listed files."""

    def read(path: str, start: int) -> Iterator[tuple]:
        file = TokenFile(path)
        for doc_id, ids in zip(file.doc_ids.tolist(), file.all_ids(), strict=True):
            yield None if doc_id == NO_ID else doc_id, start, ids
            start += len(ids) // 4

    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
    return read_files(listed, read, schema, "doc_id long, start long, ids binary")
