"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Packing is planned over the histogram of piece lengths, not over documents: the plan
places whole runs of equally long pieces at once, longest first, each into the fullest
sequences that still have room. Pieces then take their planned places by joining on
their length and their rank among pieces of that length.
"""

from __future__ import annotations

import json
import os
import unicodedata
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.storage import numbered, stored
from vigil.llm.workers import worker_state
from vigil.sources.tables import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 1
#: Distinct words whose ids a Python worker remembers.
CACHED_WORDS = 400_000


class WordTokenizer:
    """Token ids of texts, as little-endian unsigned 32-bit bytes, by a ``tokenizers`` file.

    For lower-casing byte-level BPE with word ends: white space is dropped and no token reaches
    over it, so the ids of each space-separated word are computed once and remembered. New words
    are encoded many at a time by the same merges in ``tiktoken``, where a zero byte stands for
    the end of a word; words that hold such a byte go to ``tokenizers`` itself.
    """

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        parts = json.loads(definition)
        self.split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        # Vocabularies write printable bytes as themselves and the others as characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in printable}
        byte |= {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(printable)))}

        def raw(token: str) -> bytes:
            return bytes(byte[c] for c in token.removesuffix("</w>")) + b"\0" * token.endswith("</w>")

        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in parts["model"]["merges"]]
        ends = [bytes([b, 0]) for b in range(1, 256)]  # a last byte joins its end before all merges
        ranks = {t: i for i, t in enumerate([*(bytes([b]) for b in range(256)), *ends, *map(raw, merged)])}
        self.coder = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.ids, self.last = np.zeros(len(ranks), "<u4"), np.zeros(len(ranks), bool)
        for token, number in parts["model"]["vocab"].items():
            if not token.startswith("<|") and (rank := ranks.get(raw(token))) is not None:
                self.ids[rank], self.last[rank] = number, token.endswith("</w>")
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        if odd := [w for w in words if "\0" in w]:
            for word, found in zip(odd, self.tokenizer.encode_batch_fast(odd, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, "<u4").tobytes()
            words = [w for w in words if "\0" not in w]
        # A capital sigma is lower-cased alike wherever it stands.
        pieces = [self.split(unicodedata.normalize("NFC", w).replace("Σ", "σ").lower()) for w in words]
        ranks = np.array(self.coder.encode_ordinary("".join([p + "\0" for ps in pieces for p in ps])), int)
        ends = np.concatenate([[0], np.flatnonzero(self.last[ranks]) + 1])[np.cumsum([0, *map(len, pieces)])] * 4
        raw, cuts = self.ids[ranks].tobytes(), ends.tolist()
        self.known.update(zip(words, (raw[a:b] for a, b in zip(cuts, cuts[1:]))))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            if new := {w for w in words if w not in self.known}:
                self._learn(list(new))
            yield b"".join(map(self.known.__getitem__, words))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 end: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Each document ends with the
    id ``end``; a null or empty text is that id alone. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary: a few MB
    closing, step = np.array([end], "<u4").tobytes(), 4 * capacity

    def cut(batches):
        coder = worker_state(f"words {tokenizer_file}", lambda: WordTokenizer(definition.value))
        for batch in batches:
            ids, rows = [], ([], [], [], [])
            texts = ["" if t is None else t for t in batch.column(1).to_pylist()]
            for doc, raw in zip(batch.column(0).to_pylist(), coder.encode(texts)):
                raw += closing
                for piece, at in enumerate(range(0, len(raw), step)):
                    ids.append(raw[at:at + step])
                    for column, value in zip(rows, (doc, piece, at // 4, len(ids[-1]) // 4)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int32()), pa.array(rows[2], pa.int64()),
                 pa.array(rows[3], pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where runs of equally long pieces go: best fit, longest first, over a length histogram.

    Each row (length, first, count, sequence, each, offset) places the pieces of that length
    with ranks ``first`` to ``first + count - 1``: ``each`` of them side by side in every
    sequence from ``sequence`` on, beginning at ``offset``.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, sequences)
    frees: list[int] = []
    plan, opened = [], 0

    def put(free: int, run: tuple[int, int]) -> None:
        if free and run[1]:
            if free not in room:
                room[free] = []
                insort(frees, free)
            room[free].append(run)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(frees, length)
            free = frees[at] if at < len(frees) else capacity
            each = min(left, free // length)
            if at < len(frees):
                first, n = room[free].pop()
                if not room[free]:
                    del room[free], frees[at]
                used = min(n, left // each)
                put(free, (first + used, n - used))
            else:
                first, used = opened, left // each
                opened += used
            plan.append((length, rank, used * each, first, each, capacity - free))
            put(free - each * length, (first, used))
            rank, left = rank + used * each, left - used * each
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` (``doc_id``, ``piece``, ``length``).

    Sequences are filled from 0 without gaps. Equal pieces, also of repeated documents,
    get places of their own. Lengths are 1 to ``capacity``. Other columns are carried along.
    """
    spark = pieces.sparkSession
    counts = dict(pieces.groupBy("length").count().collect())  # at most ``capacity`` rows
    plan = spark.createDataFrame(
        best_fit_plan(counts, capacity),
        "_length long, _first long, _count long, _sequence long, _each long, _offset long")
    nth = F.col("_rank") - F.col("_first")
    # The plan's size depends on the capacity, not on the number of pieces.
    return (numbered(pieces, "length", ["doc_id", "piece"], "_rank")
            .join(F.broadcast(plan), (F.col("length") == F.col("_length")) & (nth >= 0) & (nth < F.col("_count")))
            .withColumn("sequence_id", F.col("_sequence") + F.floor(nth / F.col("_each")))
            .withColumn("offset", F.col("_offset") + nth % F.col("_each") * F.col("length"))
            .drop("_rank", *plan.columns))


def word_tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place every document's pieces in sequences of 4096 tokens; ids as checksums."""
    docs = read_table(spark, base_dir, "documents")
    pieces = token_pieces(docs, word_tokenizer_file(tokenizer_dir)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(pieces, "token-pieces"))
