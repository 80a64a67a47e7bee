"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

A byte string has exactly one BPE encoding, so each of its prefixes has exactly one last
token. The table of those last tokens is filled from left to right: a token that ends at a
position is the right one if it can stand behind the last token of the prefix before it.
Reading the table backwards gives the encoding. Appending bytes only adds entries, and
after an edit only the entries near it have to be found anew.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from starmart.sources.tables import read_table

#: Published with the vocabulary: tokens never cross the borders of these matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
#: Entries that each of an encoder's memories may hold; a fuller one starts anew with the next text.
REMEMBERED = 250_000
#: Longer pieces get a table of their own, which is not kept.
SHORT_PIECE = 48


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file: one base64 token and its id a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


def merge_pairs(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """BPE by its definition: merge the neighbours of lowest rank until none can merge."""
    parts = [data[i : i + 1] for i in range(len(data))]
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, len(ranks) + 1), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank > len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[x] for x in parts]


class PrefixEncoder:
    """Encodes byte pieces with one vocabulary; remembers pieces, prefixes and which tokens can be neighbours."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.pieces = PieceMemory(self)
        self.prefixes: dict[bytes, int] = {b"": -1}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)

    def fits(self, before: int, token: int) -> bool:
        """Whether BPE leaves ``token`` standing behind ``before``; -1 stands for the start."""
        known = self.neighbours.get((before, token))
        if known is None:
            pair = [token] if before < 0 else [before, token]
            known = merge_pairs(b"".join(self.tokens[x] for x in pair), self.ranks) == pair
            self.neighbours[before, token] = known
        return known

    def last_token(self, data: bytes, end: int, last: list[int]) -> int:
        for start in range(max(0, end - self.longest), end):
            token = self.ranks.get(data[start:end])
            if token is not None and self.fits(last[start], token):
                return token
        raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Fill the table of last tokens up to the end of ``data``; entries that are there stay valid."""
        for end in range(len(last), len(data) + 1):
            last.append(self.last_token(data, end, last) if end else -1)
        return last

    def edited(self, data: bytes, last: list[int], start: int, removed: int, added: int) -> list[int]:
        """The table of ``data``, made from an old one by replacing ``removed`` bytes at ``start`` by ``added``.

        New entries are computed until as many agree with the old ones as the longest
        token has bytes; all later ones then agree too.
        """
        new, shift, agree = last[: start + 1], removed - added, 0
        while len(new) <= len(data):
            end = len(new)
            new.append(self.last_token(data, end, new))
            agree = agree + 1 if end > start + added and new[end] == last[end + shift] else 0
            if agree > self.longest:
                return new + last[end + shift + 1 :]
        return new

    def read_back(self, last: list[int]) -> list[int]:
        ids, end = [], len(last) - 1
        while end > 0:
            ids.append(last[end])
            end -= len(self.tokens[last[end]])
        return ids[::-1]

    def prefix_end(self, prefix: bytes) -> int:
        """Last token of a short prefix, remembered for all pieces that begin alike."""
        token = self.prefixes.get(prefix)
        if token is None:
            for start in range(len(prefix)):
                token = self.ranks.get(prefix[start:])
                if token is not None and self.fits(self.prefix_end(prefix[:start]), token):
                    break
            else:
                raise ValueError(f"the vocabulary has no token for byte {prefix[-1]}")
            self.prefixes[prefix] = token
        return token

    def encode_piece(self, piece: str) -> bytes:
        """Ids of one piece as little-endian unsigned 32-bit integers."""
        data = piece.encode("utf-8", "replace")
        if len(data) > SHORT_PIECE:
            ids = self.read_back(self.extend(data, []))
        else:
            ids = []
            while data:
                ids.append(self.prefix_end(data))
                data = data[: -len(self.tokens[ids[-1]])]
            ids.reverse()
        return array("I", ids).tobytes()

    def encode(self, text: str, split: regex.Pattern) -> bytes:
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        if len(self.prefixes) > REMEMBERED:
            self.prefixes = {b"": -1}
        if len(self.neighbours) > REMEMBERED:
            self.neighbours.clear()
        return b"".join(map(self.pieces.__getitem__, split.findall(text)))

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


class PieceMemory(dict):
    """Ids of pieces, found when first asked for; long pieces are not kept."""

    def __init__(self, encoder: PrefixEncoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = self.encoder.encode_piece(piece)
        if len(piece) <= SHORT_PIECE:
            self[piece] = ids
        return ids


class BytePairCodec:
    """Column functions for one vocabulary file, which is read once and sent to every worker.

    What an encoder remembers ends with its task, so it never adds up in workers that serve many.
    """

    def __init__(self, spark: SparkSession, vocabulary: str, pattern: str = SPLIT_PATTERN):
        self.shared = spark.sparkContext.broadcast(read_ranks(vocabulary))
        self.pattern = pattern

    def encode(self, text: Column) -> Column:
        """Ids of a whole text, packed as little-endian unsigned 32-bit integers; null gives none."""
        shared, pattern = self.shared, self.pattern

        @pandas_udf("binary")
        def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            encoder, split = PrefixEncoder(shared.value), regex.compile(pattern)
            for texts in batches:
                yield pd.Series([encoder.encode(t, split) if isinstance(t, str) else b"" for t in texts], dtype=object)

        return encoded(text)

    def round_trip(self, text: Column) -> Column:
        """``ids`` as from :meth:`encode`, and ``decoded``, the bytes that they stand for, by one encoder."""
        shared, pattern = self.shared, self.pattern

        @pandas_udf("ids binary, decoded binary")
        def there_and_back(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            encoder, split = PrefixEncoder(shared.value), regex.compile(pattern)
            for texts in batches:
                ids = [encoder.encode(t, split) if isinstance(t, str) else b"" for t in texts]
                yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(x) for x in ids]}, dtype=object)

        return there_and_back(text)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def tokenize(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The rows with ``n_tokens`` and ``token_ids`` (packed, little-endian 32 bits) in place of ``text``.

    Columns that already have these names are replaced. A null text has no tokens.
    """
    codec = BytePairCodec(documents.sparkSession, vocabulary or default_vocabulary())
    kept = [c for c in documents.columns if c.lower() not in ("text", "n_tokens", "token_ids")]
    encoded = documents.select(*kept, codec.encode(F.col("text")).alias("token_ids"))
    return encoded.select(*kept, F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"), "token_ids")


def token_digests(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every text; doc_id, n_tokens, ids_sha256, decoded_sha256 for each row.

    A null text counts as empty: no tokens, and the digests of no bytes.
    """
    codec = BytePairCodec(documents.sparkSession, vocabulary or default_vocabulary())
    encoded = documents.select("doc_id", codec.round_trip(F.col("text")).alias("tokens"))
    return encoded.select(
        "doc_id",
        F.expr("octet_length(tokens.ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def token_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return token_digests(read_table(spark, source_dir, "documents"))
