"""Pack tokenised documents into training sequences of one length, without padding.

Every task keeps a fixed number of open windows. A document goes to the window that it fills
best. If none has room for it, its start fills up the fullest window, which is then emitted, and
the rest looks for a place again; so documents are cut only when they have to be. What the tasks
have left over, less than one window each, is laid end to end and cut into windows as well. The
last of these is cut into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.session import stored
from starmart.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: Closes each document.
END_ID = 2
WINDOW_IDS = 4096
OPEN_WINDOWS = 32
#: Words that a task remembers with their ids; it starts anew when it holds so many.
REMEMBERED_WORDS = 500_000
#: Longer words are encoded each time.
LONG_WORD = 64
#: Lower-case letters of most western European texts.
LETTERS = re.compile("[a-zß-öø-ÿ]+")
#: A word and the marks that it ends with; letters and marks never share a token.
WORD_WITH_MARKS = re.compile(r"(.*[A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~]+)", re.DOTALL)
#: Bytes of one id, an unsigned 32-bit integer in little-endian order.
WIDTH = 4


class Spelling(dict):
    """How the vocabulary writes characters, by code point: one sign for each UTF-8 byte."""

    def __init__(self, library: Tokenizer):
        self.library = library

    def __missing__(self, code: int) -> str:
        self[code] = signs = "".join(part for part, _ in self.library.pre_tokenizer.pre_tokenize_str(chr(code)))
        return signs


class WordEncoder(dict):
    """Encodes texts with a lower-case vocabulary of words and marks; remembers the ids of each word.

    Strings that look like the vocabulary's special tokens are ordinary text.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already share out the cores
        self.library = Tokenizer.from_str(vocabulary)
        self.library.encode_special_tokens = True
        self.model, self.spelling = self.library.model, Spelling(self.library)

    def __missing__(self, word: str) -> bytes:
        if LETTERS.fullmatch(word):  # already one part of a text, so only its tokens are to be found
            ids = array("I", [token.id for token in self.model.tokenize(word.translate(self.spelling))]).tobytes()
        elif parts := WORD_WITH_MARKS.fullmatch(word):
            ids = self[parts[1]] + self[parts[2]]
        elif LETTERS.fullmatch(lower := word.lower()):
            ids = self[lower]
        else:
            ids = array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONG_WORD:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * WIDTH
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + length, ids=self.ids[at:])


class OpenWindow:
    def __init__(self, room: int):
        self.room, self.pieces = room, []

    def put(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= len(piece.ids) // WIDTH

    def take_last(self) -> Piece:
        piece = self.pieces.pop()
        self.room += len(piece.ids) // WIDTH
        return piece


class Packer:
    """Places documents into at most ``limit`` open windows of ``size`` ids each."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit, self.open = size, limit, []

    def place(self, doc_id: int | None, ids: bytes) -> Iterator[list[Piece]]:
        """Give a document its place; yields the pieces of each window that it fills."""
        start, total = 0, len(ids) // WIDTH
        while start < total:
            left = total - start
            fitting = [w for w in self.open if w.room >= left]
            if fitting:
                window = min(fitting, key=lambda w: w.room)
            elif left >= self.size or len(self.open) < self.limit:
                self.open.append(window := OpenWindow(self.size))
            else:
                window = min(self.open, key=lambda w: w.room)
            end = start + min(left, window.room)
            window.put(Piece(doc_id, start, ids[start * WIDTH : end * WIDTH], total))
            start = end
            if not window.room:
                self.open.remove(window)
                yield window.pieces

    def join_open(self) -> Iterator[list[Piece]]:
        """Fill up the fullest windows from the emptiest, until all that is open would fit into one."""
        while sum(self.size - w.room for w in self.open) >= self.size:
            fullest = min(self.open, key=lambda w: w.room)
            self.open.remove(fullest)
            while fullest.room:
                emptiest = max(self.open, key=lambda w: w.room)
                piece = emptiest.take_last()
                if len(piece.ids) // WIDTH > fullest.room:
                    piece, rest = piece.cut(fullest.room)
                    emptiest.put(rest)
                fullest.put(piece)
                self.open = [w for w in self.open if w.pieces]
            yield fullest.pieces


PACKED = "doc_id long, start long, ids binary, doc_tokens long, task long, sequence long, offset long"


def _task_packer(vocabulary: str, size: int, limit: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs the rows of one task; pieces left over have no ``sequence``, and offsets count through them."""

    def rows_of(windows: Iterator[tuple[int | None, list[Piece]]], task: int) -> pa.RecordBatch:
        rows = []
        for sequence, pieces in windows:
            offset = 0
            for piece in pieces:
                rows.append((*piece, task, sequence, offset))
                offset += len(piece.ids) // WIDTH
        types = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        names = ["doc_id", "start", "ids", "doc_tokens", "task", "sequence", "offset"]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, task = WordEncoder(vocabulary), Packer(size, limit), TaskContext.get().partitionId()
        end, count = END_ID.to_bytes(WIDTH, "little"), 0
        for batch in batches:
            full = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                for pieces in packer.place(doc_id.as_py(), encoder.encode(text.as_py() or "") + end):
                    full.append((count, pieces))
                    count += 1
            yield rows_of(full, task)
        yield rows_of(((count + i, pieces) for i, pieces in enumerate(packer.join_open())), task)
        yield rows_of([(None, [piece for window in packer.open for piece in window.pieces])], task)

    return packed


def _merge_left_over(pieces: DataFrame, size: int) -> DataFrame:
    """Lay what tasks left over end to end and cut it into windows, the last into powers of two."""
    length = (F.octet_length("ids") / WIDTH).cast("long")
    tasks = pieces.groupBy("task").agg(F.sum(length).alias("task_ids"))  # one small row for each task
    before = F.sum("task_ids").over(Window.orderBy("task")) - F.col("task_ids")
    total = tasks.agg(F.coalesce(F.sum("task_ids"), F.lit(0))).first()[0]
    whole = total - total % size
    ends = sorted({whole + (total - whole & -(1 << bit)) for bit in range(size.bit_length() + 1)} | {whole, total})
    short = [F.struct(F.lit(a).cast("long").alias("from"), F.lit(b).cast("long").alias("to")) for a, b in pairwise(ends)]

    placed = pieces.join(tasks.select("task", before.alias("before")), "task").withColumn("first", F.col("before") + F.col("offset"))
    placed = placed.withColumn("last", F.col("first") + length)
    near = F.transform(
        F.sequence(F.floor(F.col("first") / size), F.floor((F.col("last") - 1) / size)),
        lambda i: F.struct((i * size).alias("from"), ((i + 1) * size).alias("to")),
    )
    windows = F.concat(F.filter(near, lambda w: w["to"] <= whole), F.array(*short)) if short else near
    met = F.filter(windows, lambda w: (w["from"] < F.col("last")) & (w["to"] > F.col("first")))
    cut = placed.withColumn("window", F.explode(met)).withColumn("skipped", F.greatest(F.col("window.from") - F.col("first"), F.lit(0)))
    held = F.least("last", "window.to") - F.col("first") - F.col("skipped")
    return cut.select(
        "doc_id",
        (F.col("start") + F.col("skipped")).alias("start"),
        F.substring("ids", (F.col("skipped") * WIDTH + 1).cast("int"), (held * WIDTH).cast("int")).alias("ids"),
        "doc_tokens",
        F.col("window.from").alias("sequence_id"),
        (F.col("first") + F.col("skipped") - F.col("window.from")).alias("offset"),
    )


def pack_documents(documents: DataFrame, vocabulary: str | None = None, size: int = WINDOW_IDS, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row for each piece of a document: doc_id, start, ids, doc_tokens, sequence_id, offset.

    ``documents``: doc_id, text; other columns are left out. ``vocabulary`` is the path of a file for
    the tokenizers library with lower-case words and separate marks. A document is its ids and a closing one,
    so a null or empty text has that one alone. Repeated rows are packed each by itself. ``size`` must
    be a power of two. Every sequence is full or has a power of two as its length. Which documents
    share one depends on how the rows are dealt to tasks; the result is stored, so it stays the same
    for all readers.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("the window size must be a power of two")
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        packer = _task_packer(file.read(), size, open_windows)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(rows.mapInArrow(packer, PACKED), "packed-pieces")
    own = F.shiftleft(F.col("task") + 1, 40) + F.col("sequence")  # lower numbers are for what was left over
    full = pieces.where(F.col("sequence").isNotNull())
    full = full.select("doc_id", "start", "ids", "doc_tokens", own.alias("sequence_id"), "offset")
    return full.unionByName(_merge_left_over(pieces.where(F.col("sequence").isNull()), size))


def training_sequences(pieces: DataFrame) -> DataFrame:
    """sequence_id and ``ids``, the packed ids of all its pieces in order."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    joined = F.unhex(F.array_join(F.transform(ordered, lambda p: p["ids"]), ""))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    return pack_documents(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / WIDTH).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
