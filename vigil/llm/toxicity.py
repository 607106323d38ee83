"""Toxicity scores from a small recurrent network over words and their characters.

A word enters as the embedding of its hash plus the mean embedding of its character n-grams,
so spellings never seen before still resemble known ones. A bidirectional gated recurrent layer
reads overlapping windows of words, attention pools each window, and a text's score is
that of its worst window. The network is trained here in numpy on a bounded sample of labelled
texts; scoring covers all windows of every text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.language_id import is_held_out, learning_rows
from vigil.llm.storage import stored
from vigil.sources.tables import read_table

WINDOW = 32
OVERLAP = 8
STRIDE = WINDOW - OVERLAP
STATE = 8
EMBEDDING = 16
BUCKETS = 1 << 14
CHAR_NGRAMS = (3, 4, 5)
THRESHOLD = 0.3
#: Labelled texts of each class that the network learns from, and their length in characters.
LEARN_TOXIC = 2000
LEARN_CLEAN = 4000
LEARN_CHARS = 20_000
EPOCHS = 9
#: Characters split into words, and words scored, at a time.
_SECTION = 1 << 20
_BLOCK = 1 << 18
_PUNCTUATION = ".,;:!?\"'()[]{}#*$%&|<>-_=+/\\"

Weights = dict[str, np.ndarray]


def sections(text: str | None) -> Iterator[list[str]]:
    """The words of a whole text in lists that overlap as windows do."""
    text, at, kept = text or "", 0, []
    while at < len(text):
        end = min(len(text), at + _SECTION)
        while end < len(text) and not text[end].isspace():
            end += 1
        words = kept + text[at:end].split()
        if len(words) > len(kept):
            yield words
        kept, at = words[-OVERLAP:], end


def windows(words: np.ndarray) -> np.ndarray:
    """Overlapping windows of word numbers, one per row; 0 fills the last."""
    n = max(1, -(-(len(words) - OVERLAP) // STRIDE))
    padded = np.zeros(n * STRIDE + OVERLAP, np.int32)
    padded[:len(words)] = words
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of words, of the n-grams at each of their characters, and where each word starts."""
    plain = [w.lower().strip(_PUNCTUATION) for w in words]
    whole = np.array([zlib.crc32(w.encode("utf-8", "surrogatepass")) % BUCKETS for w in plain], np.int64)
    sizes = np.array([len(w) + 2 for w in plain])
    chars = np.frombuffer("".join(f"<{w}>" for w in plain).encode("utf-32-le", "surrogatepass"), "<u4")
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes, sizes) - np.arange(len(chars))
    hashed, grams = np.zeros(len(chars), np.uint32), np.full((len(chars), len(CHAR_NGRAMS)), BUCKETS)
    padded = np.concatenate([chars, np.zeros(max(CHAR_NGRAMS), np.uint32)]).astype(np.uint32)
    for n in range(1, max(CHAR_NGRAMS) + 1):
        hashed = (hashed + padded[n - 1:n - 1 + len(chars)]) * np.uint32(2654435761)
        hashed ^= hashed >> np.uint32(15)
        if n in CHAR_NGRAMS:
            fits = left >= n
            grams[fits, CHAR_NGRAMS.index(n)] = hashed[fits] % BUCKETS
    return whole, grams, starts


def embed(w: Weights, features) -> tuple[np.ndarray, np.ndarray]:
    """Embeddings of words and the number of n-grams behind each."""
    whole, grams, starts = features
    if not len(whole):
        return np.zeros((0, EMBEDDING), np.float32), np.zeros(0)
    sums = np.add.reduceat(sum(w["chars"][grams[:, i]] for i in range(grams.shape[1])), starts)
    n = np.maximum(1, np.add.reduceat((grams < BUCKETS).sum(axis=1), starts))
    return w["words"][whole] + sums / n[:, None].astype(np.float32), n


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(w: Weights, inputs: np.ndarray, rows: np.ndarray, keep: bool = False):
    """Logits of windows; ``inputs`` has a row of gate inputs for each word number and direction."""
    h = np.zeros((2, len(rows), STATE), np.float32)
    states, steps = np.empty((WINDOW, 2, len(rows), STATE), np.float32), []
    for t in range(WINDOW):
        x = np.stack([inputs[0][rows[:, t]], inputs[1][rows[:, WINDOW - 1 - t]]])
        own = h @ w["recur"]
        gates = _sigmoid(x[..., :2 * STATE] + own[..., :2 * STATE])
        update, reset = gates[..., :STATE], gates[..., STATE:]
        fresh = np.tanh(x[..., 2 * STATE:] + reset * own[..., 2 * STATE:])
        if keep:
            steps.append((h, own[..., 2 * STATE:], update, reset, fresh))
        h = fresh + update * (h - fresh)
        states[t, 0], states[WINDOW - 1 - t, 1] = h[0], h[1]
    read = np.concatenate([states[:, 0], states[:, 1]], axis=-1)  # WINDOW x windows x 2 STATE
    weight = np.where(rows.T > 0, read @ w["attend"], -1e9)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", weight, read)
    logits = pooled @ w["out"] + w["bias"][0]
    return (logits, (steps, read, weight, pooled)) if keep else logits


def gate_inputs(w: Weights, embedded: np.ndarray) -> np.ndarray:
    """Inputs of both directions' gates by word number; number 0 is no word."""
    x = np.concatenate([np.zeros((1, EMBEDDING), np.float32), embedded])
    return np.stack([x @ w["enter"][d] + w["gates"][d] for d in (0, 1)])


def gradients(w: Weights, features, rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Weights:
    """Gradients of the weighted log loss by back-propagation through time."""
    x, n = embed(w, features)
    inputs = gate_inputs(w, x)
    logits, (steps, read, weight, pooled) = forward(w, inputs, rows, keep=True)
    d = ((_sigmoid(logits) - labels) * weights / weights.sum()).astype(np.float32)
    g = {"out": pooled.T @ d, "bias": d.sum(keepdims=True)}
    d_pooled = d[:, None] * w["out"]
    through = np.einsum("bh,tbh->tb", d_pooled, read)
    d_weight = weight * (through - (weight * through).sum(axis=0))
    g["attend"] = np.einsum("tb,tbh->h", d_weight, read)
    d_read = weight[..., None] * d_pooled + d_weight[..., None] * w["attend"]
    g["recur"], d_inputs = np.zeros_like(w["recur"]), np.zeros_like(inputs)
    d_h = np.zeros_like(steps[0][0])
    d_x = np.empty((WINDOW, 2, len(rows), 3 * STATE), np.float32)
    for t in reversed(range(WINDOW)):
        h, own, update, reset, fresh = steps[t]
        d_h = d_h + np.stack([d_read[t, :, :STATE], d_read[WINDOW - 1 - t, :, STATE:]])
        d_fresh = d_h * (1 - update) * (1 - fresh * fresh)
        d_update = d_h * (h - fresh) * update * (1 - update)
        d_reset = d_fresh * own * reset * (1 - reset)
        d_own = np.concatenate([d_update, d_reset, d_fresh * reset], axis=-1)
        d_x[t] = np.concatenate([d_update, d_reset, d_fresh], axis=-1)
        g["recur"] += h.transpose(0, 2, 1) @ d_own
        d_h = d_h * update + d_own @ w["recur"].transpose(0, 2, 1)
    for direction, at in ((0, rows.T), (1, rows.T[::-1])):
        for c in range(3 * STATE):
            d_inputs[direction][:, c] = np.bincount(at.ravel(), d_x[:, direction, :, c].ravel(), inputs.shape[1])
    g["gates"] = d_inputs.sum(axis=1)
    g["enter"] = np.stack([x.T @ d_inputs[i, 1:] for i in (0, 1)])
    d_word = sum(d_inputs[i, 1:] @ w["enter"][i].T for i in (0, 1))
    whole, grams, starts = features
    share = np.repeat(d_word / n[:, None], np.diff(np.append(starts, len(grams))), axis=0)
    g["words"], g["chars"] = np.zeros_like(w["words"]), np.zeros_like(w["chars"])
    for c in range(EMBEDDING):
        g["words"][:, c] = np.bincount(whole, d_word[:, c], BUCKETS)
        for i in range(grams.shape[1]):
            g["chars"][:, c] += np.bincount(grams[:, i], share[:, c], BUCKETS + 1)
    g["chars"][BUCKETS] = 0
    return g


def new_weights(rng: np.random.Generator) -> Weights:
    shapes = {"words": (BUCKETS, EMBEDDING), "chars": (BUCKETS + 1, EMBEDDING), "enter": (2, EMBEDDING, 3 * STATE),
              "gates": (2, 3 * STATE), "recur": (2, STATE, 3 * STATE), "attend": (2 * STATE,), "out": (2 * STATE,),
              "bias": (1,)}
    w = {k: rng.normal(0, 0.05 if k in ("words", "chars") else 0.3, s).astype(np.float32) for k, s in shapes.items()}
    w["chars"][BUCKETS] = 0
    return w


def _numbered_windows(texts: Iterable[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, all windows by word number (from 1), and each window's text.

    Only distinct words stay in memory as strings.
    """
    numbers: dict[str, int] = {}
    rows, owner = [np.zeros((0, WINDOW), np.int32)], []
    for i, text in enumerate(texts):
        for words in sections(text):
            rows.append(np.array(windows(np.array([numbers.setdefault(w, len(numbers) + 1) for w in words]))))
            owner += [i] * len(rows[-1])
    return list(numbers), np.concatenate(rows), np.array(owner, np.int64)


def window_logits(w: Weights, distinct: list[str], rows: np.ndarray) -> np.ndarray:
    parts = [embed(w, word_features(distinct[i:i + 20_000]))[0] for i in range(0, len(distinct), 20_000)]
    inputs = gate_inputs(w, np.concatenate(parts))
    return np.concatenate([forward(w, inputs, rows[i:i + 4096]) for i in range(0, len(rows), 4096)])


def fit(texts: Iterable[str], labels: list[int], seed: int = 5) -> Weights | None:
    """Train on labelled texts; None if they don't hold both labels.

    At first any windows of a text are shown under its label, later its two worst ones only. A
    fifth of the texts is held back to centre the scores: they average to the share of toxic texts.
    """
    labels = np.array(labels)
    if len(set(labels.tolist())) < 2:
        return None
    rng = np.random.default_rng(seed)
    w = new_weights(rng)
    distinct, rows, owner = _numbered_windows(texts)
    first = {k: np.zeros_like(v) for k, v in w.items()}
    second = {k: np.zeros_like(v) for k, v in w.items()}
    scale = rng.random(len(labels)) < 0.2
    learn = np.flatnonzero(~scale[owner])
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(learn)
        if epoch in (EPOCHS // 3, 2 * EPOCHS // 3):
            worst = window_logits(w, distinct, rows)
        if epoch >= EPOCHS // 3:
            order = order[np.argsort(-worst[order], kind="stable")]
        nth = pd.Series(owner[order]).groupby(owner[order]).cumcount().to_numpy()
        shown = rng.permutation(order[nth < (2 if epoch >= EPOCHS // 3 else 4)])
        balance = max(1.0, (labels[owner[shown]] == 0).sum() / max(1, labels[owner[shown]].sum()) / 2)
        for at in range(0, len(shown), 256):
            part = shown[at:at + 256]
            numbers, rows_part = np.unique(np.append(0, rows[part]), return_inverse=True)
            rows_part = rows_part.ravel()[1:].reshape(-1, WINDOW)
            y = labels[owner[part]].astype(np.float32)
            g = gradients(w, word_features([distinct[i - 1] for i in numbers[1:]]), rows_part, y,
                          np.where(y > 0, balance, 1).astype(np.float32))
            step += 1
            for k in g:  # Adam
                first[k] += 0.1 * (g[k] - first[k])
                second[k] += 0.01 * (g[k] * g[k] - second[k])
                w[k] -= 0.01 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
    tops = pd.Series(window_logits(w, distinct, rows)).groupby(owner).max()
    tops = tops[scale[tops.index]] if len(set(labels[scale].tolist())) == 2 else tops
    low, high = -40.0, 40.0
    for _ in range(50):
        w["offset"] = np.array((low + high) / 2)
        over = _sigmoid(tops.to_numpy() + w["offset"]).mean() > labels[tops.index].mean()
        low, high = (low, float(w["offset"])) if over else (float(w["offset"]), high)
    return w


def score_texts(w: Weights | None, texts: list[str | None]) -> np.ndarray:
    """Scores from 0 to 1 of whole texts; 0 for texts without words."""
    tops, waiting, size = np.full(len(texts), -np.inf), [], 0
    if w is None:
        return np.zeros(len(texts))

    def settle() -> None:
        numbers, distinct = pd.factorize(np.array([x for _, words in waiting for x in words], object))
        cuts = np.cumsum([0, *(len(words) for _, words in waiting)])
        rows = [windows(numbers[a:b] + 1) for a, b in zip(cuts, cuts[1:])]
        owner = np.repeat([i for i, _ in waiting], [len(r) for r in rows])
        np.maximum.at(tops, owner, window_logits(w, list(distinct), np.concatenate(rows)))

    for i, text in enumerate(texts):
        for words in sections(text):
            waiting.append((i, words))
            size += len(words)
            if size >= _BLOCK:
                settle()
                waiting, size = [], 0
    if waiting:
        settle()
    return np.where(np.isinf(tops), 0.0, _sigmoid(tops + w["offset"]))


def learning_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of a bounded, repeatable sample of each class.

    Ids are drawn first, so only the texts drawn leave their partitions. Of texts that share an
    id one counts.
    """
    usable = F.length("text").between(1, LEARN_CHARS)
    ids = docs.where(usable).select("doc_id").join(labels.select("doc_id", "toxic"), "doc_id").distinct()
    pick = lambda toxic, n: ids.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    drawn = stored(pick(1, LEARN_TOXIC).unionAll(pick(0, LEARN_CLEAN)), "drawn-ids")
    # At most LEARN_TOXIC + LEARN_CLEAN ids.
    return docs.select("doc_id", "text").where(usable).join(F.broadcast(drawn), "doc_id").groupBy("doc_id", "toxic").agg(
        F.min("text").alias("text")).select("text", "toxic")


def score(docs: DataFrame, model: Weights | None) -> DataFrame:
    """``doc_id`` and ``score`` of every row from its whole text alone; null texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # some hundred thousand weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score_texts(shared.value, batch.column(1).to_pylist()), pa.float64())],
                names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def learn(docs: DataFrame, labels: DataFrame) -> Weights | None:
    sample = learning_sample(docs, labels).orderBy(F.xxhash64("text"), "text").toArrow()  # a bounded number of texts
    return fit((text.as_py() for text in sample["text"]), sample["toxic"].to_pylist())


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, by a model of labelled documents that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    model = learn(docs.where(learning_rows()), read_table(spark, base_dir, "labels"))
    return score(docs, model).select("doc_id", is_held_out().alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
