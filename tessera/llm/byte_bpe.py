"""Byte-level BPE encoding and decoding of whole documents.

An Aho-Corasick automaton over the vocabulary (bytes read as Latin-1
characters) finds every token that occurs in a piece of text. The encoder
walks left to right with the longest token, keeps it only if it may stand
beside the token before it, and otherwise tries shorter ones or steps back.
Two tokens may stand beside each other when the merges of their joined bytes
would leave the border between them alone, so the walk ends with exactly the
tokens that merging pair by pair gives. No position is given up twice, which
keeps the work linear in the length of the piece.

Ids are kept as packed little-endian unsigned 32-bit integers, the form in
which training shards store them.

Letter and number classes follow the ``regex`` library; code points assigned
after Unicode 16 may be split differently by tokenizers with older tables.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import ship_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No match of the split pattern reaches over the start of a run of white space,
# so texts are looked up in chunks of white space and what follows it.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
find_chunks = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+").findall
VOCABULARY = "byte_bpe_50k.tiktoken"

# These bound what a task holds to encode faster: about 150 MB.
CACHED_PIECES = 300_000
CACHED_PIECE_CHARS = 48
CACHED_PAIRS = 300_000
# Texts whose ids and decoded bytes are held together.
TEXTS_AT_ONCE = 256


class BytePairEncoder:
    """Encoder and decoder for one vocabulary, given as the text of its rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.sizes = [len(t) for t in self.tokens]
        self.token_lengths, self.longest = np.array(self.sizes), max(self.sizes)
        self.pattern = pattern
        self.shorter: dict[int, int] = {}
        self.edges: dict[int, tuple[list[int], list[int]]] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.pieces = _Pieces(self)

    @cached_property
    def automaton(self):
        import ahocorasick

        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self.ranks.items():
            automaton.add_word(token.decode("latin-1"), rank)
        automaton.make_automaton()
        return automaton

    @cached_property
    def find_pieces(self):
        import regex

        return regex.compile(self.pattern).findall

    def forget(self) -> None:
        """Free what was kept to encode further texts faster."""
        self.pieces = _Pieces(self)
        self.fits.clear()

    def encode(self, text: str) -> bytes:
        """The packed token ids of a text."""
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.retire()
        return b"".join(map(self.pieces.__getitem__, find_chunks(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        size, longest, lengths, fits = len(piece), self.longest, self.sizes, self.fits
        text, longest_from = piece.decode("latin-1"), self.automaton.iter_long
        chosen: list[int] = []
        given_up: set[int] = set()
        at, before, token = 0, -1, next(longest_from(text[:longest]))[1]
        while at < size:
            while token >= 0:
                after = at + lengths[token]
                if after not in given_up:
                    if before < 0 or fits.get((before, token)) or self.may_adjoin(before, token):
                        break
                token = self.next_shorter(token)
            if token >= 0:
                chosen.append(token)
                at, before = after, token
                token = next(longest_from(text[at:at + longest]))[1] if at < size else -1
            elif chosen:
                given_up.add(at)
                dropped = chosen.pop()
                at -= lengths[dropped]
                before, token = chosen[-1] if chosen else -1, self.next_shorter(dropped)
            else:
                raise ValueError("the vocabulary lacks a single byte of this text")
        return chosen

    def next_shorter(self, token: int) -> int:
        """The longest token that is a proper prefix of this one, or -1."""
        known = self.shorter.get(token)
        if known is None:
            text = self.tokens[token]
            known = next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), -1)
            self.shorter[token] = known
        return known

    def may_adjoin(self, left: int, right: int) -> bool:
        """Whether the border between two tokens outlives the merging of their joined bytes."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > CACHED_PAIRS:
                self.fits.clear()
            known = self.fits[left, right] = self._border_holds(left, right)
        return known

    def _border_holds(self, left: int, right: int) -> bool:
        # The tokens at the border grow in rank order on either side. Each
        # pair that meets there merges if its own rank comes up before either
        # side grows; of equal merges the left one goes first.
        ends, starts = self._edges(left)[1], self._edges(right)[0]
        i = j = 0
        never = len(self.tokens)
        while True:
            grow_left = ends[i + 1] if i + 1 < len(ends) else never
            grow_right = starts[j + 1] if j + 1 < len(starts) else never
            merged = self.ranks.get(self.tokens[ends[i]] + self.tokens[starts[j]], never)
            if merged < grow_left and merged <= grow_right and merged < never:
                return False
            if grow_left == grow_right == never:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def _edges(self, token: int) -> tuple[list[int], list[int]]:
        """The tokens at a token's left and right edge while it is merged, from single bytes to the whole."""
        known = self.edges.get(token)
        if known is None:
            text = self.tokens[token]
            if len(text) == 1:
                known = [token], [token]
            else:
                first, second = self._last_merge(text)
                known = self._edges(first)[0] + [token], self._edges(second)[1] + [token]
            self.edges[token] = known
        return known

    def _last_merge(self, text: bytes) -> tuple[int, int]:
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, len(self.tokens)) for a, b in zip(parts, parts[1:])]
            i = ranks.index(min(ranks))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]


class _Pieces(dict):
    """Packed ids of the chunks met lately; long chunks are not kept.

    When it is full, what was not looked up since it was last full is forgotten.
    """

    def __init__(self, encoder: BytePairEncoder):
        super().__init__()
        self.encoder = encoder
        self.older: dict[str, bytes] = {}

    def retire(self) -> None:
        self.older = dict(self)
        self.clear()

    def __missing__(self, chunk: str) -> bytes:
        packed = self.older.get(chunk) or self.encode(chunk)
        if len(chunk) <= CACHED_PIECE_CHARS:
            self[chunk] = packed
        return packed

    def encode(self, chunk: str) -> bytes:
        if chunk[chunk[0] == " ":].isalpha():  # a word is one match of the split pattern
            ids = self.encoder.encode_piece(chunk.encode())
        else:
            ids = [i for piece in self.encoder.find_pieces(chunk) for i in self.encoder.encode_piece(piece.encode())]
        return pack("<%dI" % len(ids), *ids)


@lru_cache(maxsize=2)
def encoder_of(rank_file: bytes) -> BytePairEncoder:
    """One encoder per worker process and vocabulary."""
    return BytePairEncoder(rank_file)


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file's bytes; without a path, ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encode_text(text: Column, rank_file: bytes) -> Column:
    """Token ids of a text column as packed little-endian unsigned 32-bit integers; null counts as empty."""
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(rank_file)
        for texts in batches:
            yield pa.array([encoder.encode(t.as_py() or "") for t in texts], pa.binary())
        encoder.forget()  # the worker process may serve other work next

    return F.arrow_udf(encode, "binary")(text)


def decode_ids(ids: Column, rank_file: bytes) -> Column:
    """The bytes that packed token ids stand for; null gives null."""
    def decode(packed: pa.Array) -> pa.Array:
        encoder = encoder_of(rank_file)
        return pa.array([None if p is None else encoder.decode(p) for p in packed.to_pylist()], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def encode_documents(docs: DataFrame, vocabulary: str | None = None, check: bool = False) -> DataFrame:
    """Add ``token_ids``, each whole text's packed token ids.

    With ``check``, ``lossless`` tells whether they decode to the very same text.
    Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    rank_file = read_vocabulary(vocabulary)
    if not check:
        return docs.withColumn("token_ids", encode_text(F.col("text"), rank_file))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(rank_file)
        for texts in batches:
            rows = [(encoder.encode(t), t) for t in (t.as_py() or "" for t in texts)]
            yield pa.array([{"token_ids": ids, "lossless": encoder.decode(ids) == t.encode()} for ids, t in rows], kind)
        encoder.forget()

    kind = pa.struct([("token_ids", pa.binary()), ("lossless", pa.bool_())])
    # Not deterministic in name only: else Spark encodes once for each field.
    both = F.arrow_udf(encode, "token_ids binary, lossless boolean").asNondeterministic()
    docs = docs.withColumn("token_ids", both(F.col("text")))
    return docs.withColumns({"lossless": F.col("token_ids.lossless"), "token_ids": F.col("token_ids.token_ids")})


def encode_and_decode(text: Column, rank_file: bytes) -> Column:
    """Struct of a text's packed ``token_ids`` and the bytes ``decoded`` from them, both made in one worker; null counts as empty."""
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(rank_file)
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                ids = [encoder.encode(t.as_py() or "") for t in texts.slice(at, TEXTS_AT_ONCE)]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())], ["token_ids", "decoded"])
        encoder.forget()

    # Not deterministic in name only: else Spark encodes once for each field.
    return F.arrow_udf(convert, "token_ids binary, decoded binary").asNondeterministic()(text)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: token count, hash of its ids, and hash of what the ids decode to.

    Equal ``decoded_sha256`` and text hash prove that nothing was lost. Null and
    empty texts have no tokens and the hashes of no bytes.
    """
    ship_package(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select("doc_id", encode_and_decode(F.col("text"), read_vocabulary()).alias("_t")).select("doc_id", "_t.*")
    return docs.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
