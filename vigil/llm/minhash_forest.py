"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents with equal shingle sets count as one. The signature of each set is sorted in several
orders, each beginning at another of its hashes. Next to a document then stand those that share
the longest prefix with it: one hash in sparse regions, many in regions where a passage is common
to many documents, so the depth adapts to the region. Neighbours whose signatures agree enough are
candidates, and full shingle sets confirm them.

Where many documents resemble each other, two similar ones can be parted by others in every order.
A chain of candidates still leads from one to the other, so all documents that candidates connect
form a region, and within it every pair is compared that links haven't joined yet.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.components import components
from vigil.llm.storage import stored
from vigil.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
ORDERS = 12
HASHES = 36
#: Documents after each one in an order that are compared with it.
NEIGHBOURS = 3
#: Agreeing hashes of a candidate pair. At a similarity of 0.75, 27 are expected and fewer
#: than 13 come up once in some million pairs.
LEAST_AGREEING = 13
#: Documents of a large region that are compared with as many others in one task.
BLOCK = 512
#: Bits of the filter that spares most uninvolved texts the shuffle: at most 2 ** 18 rows of 64.
FILTER_BITS = 1 << 24


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a whole text.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. Fewer
    words than a shingle has are one shingle; no words are none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    mixed = np.zeros(n if words else 0, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        mixed = (mixed ^ hashed[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(found: np.ndarray) -> bytes:
    """MinHash signature of a non-empty set, as big-endian unsigned 32-bit integers."""
    draws = np.random.default_rng(7).integers(1, 1 << 63, (2, HASHES, 1), np.uint64)
    least = np.full(HASHES, np.iinfo(np.uint64).max)
    for at in range(0, len(found), 1 << 14):
        least = np.minimum(least, (found[at:at + (1 << 14)] * (draws[0] | np.uint64(1)) + draws[1]).min(axis=1))
    return (least >> np.uint64(32)).astype(">u4").tobytes()


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (equal for equal sets) and ``signature`` of every text.

    Without words, ``same`` and ``signature`` are null. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                          pa.binary()),
                 pa.array([signature(s) if len(s) else None for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "same", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, same binary, signature binary")


def candidates(signed: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` that stand close in some order, with the number of agreeing hashes.

    Pairs without ``joins`` connect nothing new: candidates lead from one document to the other over those
    that stand between them. So a document has at most one pair that joins for each order and side, but
    where neighbours differ too much.
    The few neighbours that a partition's end parts in one order meet in the others.
    """
    step = 4 * HASHES // ORDERS
    turned = F.expr(f"concat(substring(signature, {step} * turn + 1), substring(signature, 1, {step} * turn))")
    rows = signed.select(F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("turn"), "doc_id", "signature")
    order = ["turn", "key", "doc_id"]
    parts = int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.select("turn", turned.alias("key"), "doc_id").repartitionByRange(parts, *order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            turn, doc = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2))
            key = np.frombuffer(b"".join(batch.column(1).to_pylist()), ">u4").reshape(-1, HASHES)
            if before:
                turn, key, doc = (np.concatenate(x) for x in zip(before, (turn, key, doc)))
            alike = (turn[1:] == turn[:-1]) & (key[1:, 0] == key[:-1, 0]) & ((key[1:] == key[:-1]).sum(axis=1) >= LEAST_AGREEING)
            chain = np.concatenate([[0], np.cumsum(~alike)])
            out = []
            fresh = len(before[0]) if before else 0
            for gap in range(1, NEIGHBOURS + 1):
                at = np.arange(max(0, fresh - gap), len(doc) - gap)
                at = at[(turn[at] == turn[at + gap]) & (key[at, 0] == key[at + gap, 0])]
                agree = (key[at] == key[at + gap]).sum(axis=1)
                near = agree >= LEAST_AGREEING
                joins = (chain[at] != chain[at + gap]) | (gap == 1)
                out.append((doc[at][near], doc[at + gap][near], agree[near], joins[near]))
            x, y, agree, joins = (np.concatenate(c) for c in zip(*out))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y)), pa.array(agree.astype(np.int32)),
                 pa.array(joins)], names=["a", "b", "agree", "joins"])
            before = tuple(c[-NEIGHBOURS:] for c in (turn, key, doc))

    return (rows.sortWithinPartitions(*order).mapInArrow(run, "a long, b long, agree int, joins boolean")
            .where("a < b").groupBy("a", "b").agg(F.max("agree").alias("agree"), F.bool_or("joins").alias("joins")))


def perhaps_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and few others.

    Ids set bits by their hash. The bits have a fixed size and can be broadcast whatever the
    number of ids; the fuller they are, the more other rows stay.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {FILTER_BITS}) % 64 as int))")
    bits = ids.groupBy(F.shiftright(place, 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return (docs.join(F.broadcast(bits), F.shiftright(place, 6) == F.col("_word"))
            .where(F.col("_bits").bitwiseAND(bit) != 0).drop("_word", "_bits"))


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and the compressed ``text`` of the documents in ``ids``, once each."""
    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [zlib.compress((t or "").encode("utf-8", "surrogatepass")) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(raw, pa.binary())], names=["doc_id", "text"])

    return (perhaps_in(docs.select(F.col("doc_id").cast("long"), "text"), ids).join(ids, "doc_id", "left_semi")
            .dropDuplicates(["doc_id"]).mapInArrow(shrink, "doc_id long, text binary"))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = (shingles(zlib.decompress(t).decode("utf-8", "surrogatepass")) for t in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both > 0 and 100 * both >= SIMILAR_PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return (pairs.select("a", "b").join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(run, "a long, b long"))


def links_within(tile: pa.Table) -> pa.Table:
    """Links (``a``, ``b``) that join all groups of similar documents in a tile of one region.

    Tiles of two blocks compare documents of different blocks only. Documents near the middle of
    the tile come first: they have the most links, and documents that these join are spared.
    """
    doc, block = (tile.column(c).to_numpy() for c in ("doc_id", "block"))
    group = np.unique(tile.column("group").to_numpy(), return_inverse=True)[1]
    key = np.frombuffer(b"".join(tile.column("signature").to_pylist()), ">u4").reshape(-1, HASHES).astype(np.uint32)
    sets = [shingles(zlib.decompress(t).decode("utf-8", "surrogatepass")) for t in tile.column("text").to_pylist()]
    size = np.array([len(s) for s in sets])
    known, places = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(places, np.cumsum(size)[:-1])
    usual = [values[np.argmax(n)] for values, n in (np.unique(c, return_counts=True) for c in key.T)]
    across = block.min() != block.max()
    waiting, holds, links = np.ones(len(doc), bool), np.zeros(len(known), bool), []
    for x in np.argsort(-(key == usual).sum(axis=1), kind="stable"):
        waiting[x] = False
        others = np.flatnonzero(waiting & (group != group[x]) & ((block != block[x]) | (not across)))
        others = others[(key[others] == key[x]).sum(axis=1) >= LEAST_AGREEING]
        holds[sets[x]] = True
        for y in others:
            if group[y] != group[x]:
                both = np.count_nonzero(holds[sets[y]])
                if both and 100 * both >= SIMILAR_PERCENT * (size[x] + size[y] - both):
                    links.append((doc[x], doc[y]))
                    group[group == group[y]] = group[x]
        holds[sets[x]] = False
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def links_in_regions(pairs: DataFrame, joined: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that are missing in ``joined`` between documents connected by candidate ``pairs``.

    Regions that are one group already are left out. Large ones are cut into blocks, and each two
    blocks meet in a tile of their own, so no task holds more than about two blocks.
    """
    members = stored(components(pairs.where("joins")).select(F.col("node").alias("doc_id"), F.col("component").alias("region")).join(
        joined.select(F.col("node").alias("doc_id"), F.col("component").alias("group")), "doc_id", "left").withColumn(
        "group", F.coalesce("group", "doc_id")), "regions")
    open_regions = members.groupBy("region").agg(
        F.ceil(F.count("*") / BLOCK).alias("blocks"), (F.min("group") != F.max("group")).alias("apart")).where("apart")
    tiles = (members.join(open_regions.drop("apart"), "region")
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
             .join(signed.select("doc_id", "signature").dropDuplicates(["doc_id"]), "doc_id").join(texts, "doc_id")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("region", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                     "block", "doc_id", "group", "signature", "text"))
    return tiles.groupBy("region", "one", "two").applyInArrow(links_within, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of similar documents. Texts without
    words link to nothing. Rows that repeat an id are one document if their texts are alike. Rows
    without an id join the group of a document with the same shingles; lacking one, they have no
    component and stay.
    """
    signed = stored(signatures(docs), "signatures")
    # One document for each set; copies cost no more than this aggregate.
    first = stored(signed.where("same is not null and doc_id is not null").groupBy("same").agg(
        F.min(F.struct("doc_id", "signature")).alias("one")).select("same", "one.*"), "distinct-sets")
    pairs = stored(candidates(first), "candidates")

    involved = stored(pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select("b")).distinct(), "involved")
    texts = stored(texts_of(docs, involved), "candidate-texts")
    # First each document's closest neighbour, then all pairs of a region that this hasn't joined.
    closest = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("agree"), "b"))
    links = stored(confirmed(pairs.withColumn("nth", closest).where("nth = 1"), texts), "links")
    more = stored(links_in_regions(pairs, components(links), first, texts), "links-in-regions")
    joined = components(links.unionAll(more))

    of = first.select("same", F.col("doc_id").alias("node")).join(joined, "node", "left").select(
        "same", F.coalesce("component", "node").alias("group"))
    component = F.coalesce("group", "doc_id")
    return signed.join(of, "same", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), component.isNull()).alias("kept"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near duplicates and whether it stays as the one of its group."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
