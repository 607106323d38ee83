"""Token counts of texts by finite-state transducers compiled from a byte-level BPE tokenizer.

Two deterministic transducers count tokens without producing them. The first reads classes of
characters and marks where the tokenizer's split pattern begins a new piece. Its states are few, so
a text is cut into chunks that are read at the same time: each gives a map from the state before it
to the state behind it, and these maps compose through a parallel prefix scan, which tells every
chunk the state it really starts in. The second reads the bytes of a piece; each of its transitions
carries the number of tokens that no later byte can undo. Its states are made when first reached.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.workers import worker_state
from vigil.sources.tables import read_table

#: Tokens that a text may have before it counts as over the limit.
LIMIT = 512
#: Characters split at a time, and in each chunk.
SECTION = 1 << 21
CHUNK = 64
#: States of the counting transducer, and pieces with their counts, that a Python worker remembers.
CACHED_STATES = 250_000
CACHED_PIECES = 1_000_000

# Classes of characters. The letters that follow an apostrophe in a contraction have their own.
LETTER, NUMBER, SYMBOL, SPACE, BLANK, APOSTROPHE, STMD, RV, L, E, END = range(11)
_OWN_CLASS = {" ": BLANK, "'": APOSTROPHE, **dict.fromkeys("stmd", STMD), **dict.fromkeys("rv", RV), "l": L, "e": E}
_LETTERS = {LETTER, STMD, RV, L, E}
# States, named for what was read: nothing of a piece yet; letters, numbers or symbols; one white space or
# several, the last a blank or not; an apostrophe that began a piece, and then r or v, or l.
(NEW, IN_LETTERS, IN_NUMBERS, IN_SYMBOLS, ONE_SPACE, ONE_BLANK, SPACES, SPACES_BLANK,
 QUOTE, QUOTE_RV, QUOTE_L) = range(11)
HERE, BEFORE = 1, 2  # a piece begins at this character; at the one before it


def split_step(state: int, read: int) -> tuple[int, int]:
    """The state after a character of class ``read``, and where pieces are now known to begin."""
    if state == QUOTE and read in (STMD, RV, L):
        return {STMD: NEW, RV: QUOTE_RV, L: QUOTE_L}[read], 0
    if (state, read) in ((QUOTE_RV, E), (QUOTE_L, L)):
        return NEW, 0
    begins = 0
    if state in (QUOTE_RV, QUOTE_L):  # no contraction: the letter began a word
        state, begins = IN_LETTERS, BEFORE
    if read == END:
        return NEW, begins | HERE
    if read in (SPACE, BLANK):
        if state in (ONE_SPACE, ONE_BLANK, SPACES, SPACES_BLANK):
            return (SPACES_BLANK if read == BLANK else SPACES), begins
        return (ONE_BLANK if read == BLANK else ONE_SPACE), begins | HERE
    if state in (SPACES, SPACES_BLANK):  # the last of several white spaces stands apart
        begins |= BEFORE
    after = IN_LETTERS if read in _LETTERS else IN_NUMBERS if read == NUMBER else IN_SYMBOLS
    if state in (ONE_BLANK, SPACES_BLANK) or state == after or (state, after) == (QUOTE, IN_SYMBOLS):
        return after, begins
    return (QUOTE if read == APOSTROPHE else after), begins | HERE


_STATES = QUOTE_L + 1
_STEPS = np.array([[split_step(s, c) for s in range(_STATES)] for c in range(END + 1)], np.uint8)
# Tables over class * _STATES + state, as bytes.translate takes them: its lookup is the fastest there is.
_NEXT, _BEGINS = (_STEPS[..., i].tobytes().ljust(256, b"\0") for i in (0, 1))


def _look_up(table: bytes, at: np.ndarray) -> np.ndarray:
    return np.frombuffer(at.tobytes().translate(table), np.uint8).reshape(at.shape)


def piece_starts(classes: np.ndarray) -> np.ndarray:
    """Positions at which pieces begin in characters of these classes."""
    n = len(classes)
    padded = np.full(-(-n // CHUNK) * CHUNK, END, np.uint8)
    padded[:n] = classes
    steps = np.ascontiguousarray(padded.reshape(-1, CHUNK).T) * np.uint8(_STATES)
    maps = np.tile(np.arange(_STATES, dtype=np.uint8), (steps.shape[1], 1))
    for step in steps:
        maps = _look_up(_NEXT, step[:, None] + maps)
    reach = 1
    while reach < len(maps):  # afterwards each map leads from the start of the text
        maps = np.concatenate([maps[:reach], np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), 1)])
        reach *= 2
    state = np.append(np.uint8(NEW), maps[:-1, NEW])
    begins = np.empty(steps.shape, np.uint8)
    for i, step in enumerate(steps):
        at = step + state
        begins[i], state = _look_up(_BEGINS, at), _look_up(_NEXT, at)
    begins = begins.T.ravel()[:n]
    here = begins & HERE > 0
    here[:-1] |= begins[1:] & BEFORE > 0
    return np.flatnonzero(here)


class CountingTransducer:
    """Counts the tokens of a piece while reading its bytes once.

    Merging leaves the one sequence of tokens in which all neighbours are compatible, so the last
    token of each prefix follows from earlier prefixes. A state holds, for every end of the input
    that may still grow into a token, its place in the tree of tokens, the token before it and
    how many tokens that makes beyond those already emitted.
    """

    def __init__(self, tokens: dict[bytes, int], merges: dict[tuple[int, int], int]):
        """``merges`` has the token that each pair makes, in order of priority."""
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.parts = {made: pair for pair, made in merges.items()}
        self.made = {made: i for i, made in enumerate(merges.values())}
        self.fits: dict[tuple[int, int], bool] = {}
        self.child: dict[int, int] = {}
        self.token: list[int] = [-1]
        self.grows = [True]
        for raw, token in tokens.items():
            if token in self.parts and not self.apart(*self.parts[token], self.made[token]):
                continue  # merging its bytes never gives this token
            node = 0
            for byte in raw:
                self.grows[node] = True
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = len(self.token)
                    self.token.append(-1)
                    self.grows.append(False)
                node = self.child[key]
            self.token[node] = token
        self.restart()

    def restart(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.numbers, self.rest, self.moves = [start], {start: 0}, [0], {}
        self.fits.clear()

    def apart(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether no merge of higher priority than ``before`` reaches over the border of two tokens.

        Goes back through the merges that made both, latest first: a pair that met at the border
        must not have had its turn before the merge that parted it.
        """
        while True:
            if self.rank.get((left, right), before) < before:
                return False
            a, b = self.made.get(left, -1), self.made.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                before, left = a, self.parts[left][1]
            else:  # of equal merges the left one comes first
                before, right = b + 1, self.parts[right][0]

    def _compatible(self, left: int, right: int) -> bool:
        pair = (left, right)
        if (known := self.fits.get(pair)) is None:
            known = self.fits[pair] = left < 0 or self.apart(left, right)
        return known

    def _move(self, state: int, byte: int) -> int:
        """Compile one transition: the next state and the tokens emitted, in one number."""
        ends, last, sure = [], None, 4095
        for node, before, ahead in self.states[state]:
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            if last is None and (token := self.token[node]) >= 0 and self._compatible(before, token):
                last = (0, token, ahead + 1)
            if self.grows[node]:
                ends.append((node, before, ahead))
                sure = min(sure, ahead)
        ends.append(last)
        sure = min(sure, last[2])
        after = tuple([(node, before, ahead - sure) for node, before, ahead in ends] if sure else ends)
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
            self.rest.append(last[2] - sure)
        move = self.moves[state << 8 | byte] = number << 12 | sure
        return move

    def count(self, piece: bytes) -> int:
        if len(self.states) > CACHED_STATES:
            self.restart()
        state = n = 0
        get = self.moves.get
        for byte in piece:
            move = get(state << 8 | byte)
            if move is None:
                move = self._move(state, byte)
            state = move >> 12
            n += move & 4095
        return n + self.rest[state]


class _Counts(dict):
    """Counts of pieces, worked out when first asked for."""

    def __init__(self, transducer: CountingTransducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHED_PIECES:
            self.clear()
        n = self[piece] = self.transducer.count(piece.encode("utf-8"))
        return n


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library would for the same definition."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        added, split = parts["added_tokens"], parts["pre_tokenizer"]
        if (parts["normalizer"] or parts["model"]["type"] != "BPE" or split["type"] != "ByteLevel"
                or split["add_prefix_space"] or not split["use_regex"] or len(added) > 1
                or any(t[k] for t in added for k in ("lstrip", "rstrip", "single_word"))):
            raise ValueError("not a plain byte-level BPE tokenizer with at most one plain added token")
        self.special = added[0]["content"] if added else None
        self.pre_tokenize = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        # Vocabularies write printable bytes as themselves and the others as characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in printable}
        byte |= {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(printable)))}
        vocabulary = parts["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"]]
        self.counts = _Counts(CountingTransducer(
            {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items()},
            {(vocabulary[a], vocabulary[b]): vocabulary[a + b] for a, b in pairs}))
        self.classes = np.full(0x110000, 255, np.uint8)

    def _class(self, character: str) -> int:
        """The class that the tokenizer itself gives a character: what it makes one piece with."""
        alike = {"a": LETTER, "1": NUMBER, "!": SYMBOL}
        return _OWN_CLASS.get(character, next(
            (c for start, c in alike.items() if len(self.pre_tokenize(start + character)) == 1), SPACE))

    def _pieces(self, text: str, ends: np.ndarray) -> np.ndarray:
        """Where pieces begin in ``text``, if a text ends before each of the characters ``ends``."""
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        classes = self.classes[points]
        if (new := classes == 255).any():
            for point in np.unique(points[new]).tolist():
                self.classes[point] = self._class(chr(point))
            classes = self.classes[points]
        classes[ends] = END
        return piece_starts(classes)

    def _counted(self, text: str, starts: np.ndarray) -> np.ndarray:
        """Token counts of the pieces of ``text`` from each start to the next."""
        at, counts = starts.tolist(), self.counts
        return np.array([counts[text[a:b]] for a, b in zip(at, at[1:])], np.int64)

    def _beginning(self, text: str) -> tuple[int, str]:
        """Tokens in the beginning of a very long text, and what is left of it."""
        n, at, size = 0, 0, SECTION
        while len(text) - at > size:
            section = text[at:at + size]
            starts = self._pieces(section, np.zeros(0, np.intp))
            if starts[-1] == 0:  # one piece fills the section
                size *= 2
                continue
            n += int(self._counted(section, starts).sum())  # all but the last piece, which may go on
            at, size = at + int(starts[-1]), SECTION
        return n, text[at:]

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of every whole text."""
        total, owners, waiting, size = np.zeros(len(texts), np.int64), [], [], 0

        def settle() -> None:
            joined = "\n".join(waiting) + "\n"
            ends = np.cumsum([len(t) + 1 for t in waiting]) - 1
            starts = self._pieces(joined, ends)
            sums = np.append(0, np.cumsum(self._counted(joined, np.append(starts, len(joined)))))
            upto = sums[np.searchsorted(starts, ends)]  # what stands between texts counts as a piece of one token
            between = sums[np.searchsorted(starts, ends) + 1]
            np.add.at(total, owners, upto - np.append(0, between[:-1]))

        for i, text in enumerate(texts):
            parts = (text or "").split(self.special) if self.special else [text or ""]
            total[i] = len(parts) - 1
            for part in parts:
                if len(part) > SECTION:
                    n, part = self._beginning(part)
                    total[i] += n
                owners.append(i)
                waiting.append(part)
                size += len(part) + 1
                if size >= SECTION:
                    settle()
                    owners, waiting, size = [], [], 0
        if waiting:
            settle()
        return total


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``definition`` is the content of a ``tokenizers`` file. The name of the special token inside a
    text counts as one token, as in the library. A null or empty text has none. Repeated rows are
    counted each; null ids stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # a vocabulary: 1.5 MB
    name = f"token counts {hash(definition)}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_state(name, lambda: TokenCounter(shared.value))
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            n = pa.array(counter.count(batch.column(1).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, n], names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def count_document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Sizes and token counts of all documents, and which exceed ``LIMIT`` tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    return count_tokens(read_table(spark, base_dir, "documents"), definition).withColumn(
        "over_limit", F.col("n_tokens") > LIMIT)
