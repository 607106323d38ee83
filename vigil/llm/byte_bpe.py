"""Byte-level BPE encoding and decoding in linear time.

A merge-based encoding is the one sequence of tokens in which every two neighbours are
compatible, that is, merging their joined bytes gives back these two tokens. So a piece is
encoded without merging it: take the longest token at each position, found by an automaton
over the bytes as Latin-1 characters; where it does not fit its left neighbour, try its
shorter prefixes, then step back. Positions that led nowhere are not tried again, and the
compatibility of each pair of tokens is worked out once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.workers import worker_state
from vigil.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words, and pairs of tokens, that a Python worker remembers.
CACHED_WORDS = 700_000
CACHED_PAIRS = 700_000
# A space that another white space or the end follows belongs to no word.
_LOOSE_SPACE = regex.compile(r" (?:\s|\Z)")
_WORD_SPACE = regex.compile(r" (?=\S)")


class BytePairCoder:
    """Encodes and decodes texts by a table of byte strings and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        import ahocorasick

        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.token = {rank: raw for raw, rank in ranks.items()}
        self.longest = ahocorasick.Automaton()
        for raw, rank in ranks.items():
            self.longest.add_word(raw.decode("latin-1"), rank)
        self.longest.make_automaton()
        self.shorter: dict[int, int | None] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def merge(self, raw: bytes) -> list[int]:
        """Encode by merging the pair of lowest rank, leftmost first, until none is left."""
        parts = [raw[i:i + 1] for i in range(len(raw))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 62:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _compatible(self, left: int, right: int) -> bool:
        pair = (left, right)
        if pair not in self.fits:
            if len(self.fits) >= CACHED_PAIRS:
                self.fits.clear()
            self.fits[pair] = self.merge(self.token[left] + self.token[right]) == [left, right]
        return self.fits[pair]

    def _prefix(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token``."""
        if token not in self.shorter:
            raw = self.token[token]
            self.shorter[token] = next((self.ranks[raw[:n]] for n in range(len(raw) - 1, 0, -1)
                                        if raw[:n] in self.ranks), None)
        return self.shorter[token]

    def encode_piece(self, raw: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if (whole := self.ranks.get(raw)) is not None:
            return [whole]
        text, end = raw.decode("latin-1"), len(raw)
        found: list[int] = []
        dead = bytearray(end + 1)
        at = 0
        candidate = next(self.longest.iter_long(text))[1]
        while at < end:
            stop = at + len(self.token[candidate]) if candidate is not None else at
            if candidate is None:  # nothing fits here: give up this position and shorten the token before it
                dead[at] = 1
                candidate = found.pop()
                at -= len(self.token[candidate])
                candidate = self._prefix(candidate)
            elif dead[stop] or found and not self._compatible(found[-1], candidate):
                candidate = self._prefix(candidate)
            else:
                found.append(candidate)
                at = stop
                candidate = next(self.longest.iter_long(text, at))[1] if at < end else None
        return found

    def _learn(self, word: str) -> bytes:
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        ids = [i for piece in self.split(word) for i in self.encode_piece(piece.encode("utf-8"))]
        raw = self.known[word] = np.array(ids, "<u4").tobytes()
        return raw

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian unsigned 32-bit integers.

        The pattern never joins a space to what stands before it, so words with their leading
        space are encoded apart and remembered.
        """
        if not text:
            return b""
        first, *rest = _WORD_SPACE.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
        words = [first, *(" " + w for w in rest)]
        get, learn = self.known.get, self._learn
        return b"".join([raw if (raw := get(w)) is not None else learn(w) for w in words])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by byte string from a file of base64 tokens and ranks."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def _coder(docs: DataFrame, path: str):
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))  # a vocabulary: about 1 MB
    return lambda: worker_state(f"byte pairs {path}", lambda: BytePairCoder(ranks.value))


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of every whole text.

    A null or empty text has no tokens. Repeated rows are encoded each; other columns are ignored.
    """
    coder = _coder(docs, ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = coder().encode
        for batch in batches:
            ids = [encode(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to the columns of ``encode_texts``."""
    coder = _coder(encoded, ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = coder().decode
        for batch in batches:
            raw = pa.array([None if x is None else decode(x) for x in batch.column(2).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, raw], names=["doc_id", "n_tokens", "ids", "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded binary")


def byte_pair_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode the ids again; ids and decoded bytes as digests."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, base_dir, "documents")
    return decode_ids(encode_texts(docs, path), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
