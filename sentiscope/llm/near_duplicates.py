"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

Two documents are linked when the Jaccard similarity of their sets of word shingles reaches a
threshold. Every document gets a signature of 2048 MinHash slots, kept as 2 bits each. Two slots
are equal with the similarity as probability, so linked documents differ in few slots.

The first 40 slots, in 16 bits each, make the match keys: they are cut into 8 chunks of 5. By
the pigeonhole principle, documents that differ in at most 15 of these slots have a chunk with
at most one differing slot, so enumerating the five ways to leave one slot of a chunk out
gives 40 keys of which such a pair shares at least one. (At a similarity of 0.8, a pair shares
no key in about 2 of 100,000 cases, whatever its distance.) Pairs that share a key and whose
signatures differ in few slots are confirmed on their full shingle sets.

Groups of copies stay cheap without leaving links out:

* documents with equal shingle sets form one class, and only its smallest id is compared;
* each key's documents are first compared with one hub, the document that shares most keys;
  those unlike their hubs also with the next one in an order by signature, which puts similar
  ones side by side;
* afterwards only documents of different components are compared, and of a key's largest
  component no two members with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiscope.llm.shingles import U64, mix, shingle_sets, slices
from sentiscope.llm.stages import stored

SLOTS, BITS = 2048, 2
KEYED, CHUNK = 40, 5
WORDS = SLOTS * BITS // 64
#: Differing slots of the signature. At the similarity of 0.8, 307 of them differ in their 2 bits on
#: average, and more than 377 in one of 100,000 pairs.
MAX_DISTANCE = 377
#: Differing bits in the first quarter of the signature: 102 on average, more than 157 in one of a million pairs.
MAX_QUARTER_DISTANCE = 157

_FACTORS = (mix(np.arange(1, SLOTS + 1, dtype=U64) * U64(0xA24BAED4963EE407)) | U64(1)).astype(np.uint32)


def _lists(values: np.ndarray, width: int) -> pa.Array:
    flat = pa.array(values.reshape(-1).view(np.int64))
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, width, dtype=np.int32)), flat)


def _signatures(sets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signatures and match keys of the non-empty sets."""
    small = (sets >> U64(32)).astype(np.uint32)
    packed = np.zeros((len(offsets) - 1, WORDS), U64)
    slots = np.empty((len(packed), KEYED), U64)
    for k in range(SLOTS):
        slot = mix(np.minimum.reduceat(small * _FACTORS[k], offsets[:-1]).astype(U64))
        packed[:, k % WORDS] |= (slot & U64(2**BITS - 1)) << U64(k // WORDS * BITS)
        if k < KEYED:
            slots[:, k] = slot >> U64(48)
    keys = np.empty((len(slots), KEYED), U64)
    for left_out in range(KEYED):
        chunk = left_out // CHUNK * CHUNK
        key = np.zeros(len(slots), U64)
        for k in range(chunk, chunk + CHUNK):
            if k != left_out:
                key = key << U64(16) | slots[:, k]
        keys[:, left_out] = mix(key ^ mix(np.full(1, left_out + 1, U64)))
    return packed, keys


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document: number of shingles, a 128-bit hash of its set, signature and match keys.

    Expects ``doc_id`` and ``text``; a document without words has 0 shingles and null lists.
    """

    def run(batches):
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                sets, offsets = shingle_sets(texts, size)
                counts = np.diff(offsets)
                some = np.flatnonzero(counts)
                edges = np.append(offsets[:-1][some], len(sets))
                hashes = np.zeros((2, len(counts)), U64)
                packed, keys = np.zeros((0, WORDS), U64), np.zeros((0, KEYED), U64)
                if len(some):
                    hashes[0, some] = np.add.reduceat(mix(sets), edges[:-1])
                    hashes[1, some] = np.add.reduceat(mix(sets ^ U64(0x5851F42D4C957F2D)), edges[:-1])
                    packed, keys = _signatures(sets, edges)
                take = np.full(len(counts), -1)
                take[some] = np.arange(len(some))
                take = pa.array(take, mask=take < 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, len(texts)),
                        pa.array(counts),
                        pa.array(hashes[0].view(np.int64)),
                        pa.array(hashes[1].view(np.int64)),
                        _lists(packed, WORDS).take(take),
                        _lists(keys, KEYED).take(take),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "signature", "keys"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>, keys array<long>"
    )


def _alike(a: str, b: str):
    """Whether two signatures differ in few slots.

    The first quarter rules out most pairs, in an expression short enough to be compiled.
    """
    quarter = sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(WORDS // 4)), F.lit(0))
    lower_bits = F.lit(0x5555555555555555)

    def slots(x, y):
        bits = x.bitwiseXOR(y)
        return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(lower_bits))

    distance = F.aggregate(F.zip_with(a, b, slots), F.lit(0), lambda total, n: total + n)
    return (quarter <= MAX_QUARTER_DISTANCE) & (distance <= MAX_DISTANCE)


def confirmed(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity ``percent`` / 100."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def run(batches):
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                sets, offsets = shingle_sets(texts, size)
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(sets.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(texts)), lists], ["doc_id", "shingles"])

    sets = stored(
        docs.select("doc_id", "text")
        .join(wanted.hint("shuffle_hash"), "doc_id", "left_semi")
        .mapInArrow(run, "doc_id long, shingles array<long>"),
        "shingle-sets",
    )
    one, other = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"set_{k}")) for k in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(one, "a").join(other, "b").where(100 * common >= percent * union).select("a", "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links (a, b): ``node`` and the smallest node it reaches.

    Alternates two aggregations that re-link each node's neighbours to its smallest one, until
    every component is a star; the number of rounds grows with the logarithm of its size.
    """

    def summary(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := summary(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        larger = stored(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents, over shingles of ``size`` words.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct ones), ``class_id`` (the
    smallest id with the same shingle set), ``component_id`` (the smallest id reachable over
    links) and ``kept`` (whether this document represents its component).

    A text of fewer words is one shingle. Null, empty and blank texts have none and are linked
    with nothing; so is a row whose id is null, which is kept. Rows that repeat an id share its
    component. Other columns are ignored. The result doesn't depend on partitioning.
    """
    found = stored(signatures(docs, size), "signatures")
    full = found.where("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id"))
    members = stored(
        full.select("doc_id", "set_a", "set_b").join(classes, ["set_a", "set_b"]).groupBy("doc_id").agg(F.min("class_id").alias("class_id")),
        "classes",
    )
    first = full.join(members.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")

    keyed = first.select("doc_id", F.explode("keys").alias("key"), "signature")
    keyed = keyed.select("doc_id", "key", F.get("signature", F.pmod("key", F.lit(WORDS)).cast("int")).alias("place"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes, "key"), "shared-keys")
    weight = shared.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    hubs = shared.join(weight, "doc_id").groupBy("key").agg(F.max(F.struct("weight", "doc_id")).alias("hub"))
    marks = first.select("doc_id", "signature")
    one, other = (marks.select(F.col("doc_id").alias(k), F.col("signature").alias(f"sig_{k}")) for k in "ab")

    def near(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("a != b").distinct().join(one, "a").join(other, "b")
        return stored(pairs.where(_alike("sig_a", "sig_b")).select("a", "b"), "pairs")

    spokes = near(shared.join(hubs, "key").select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b")))
    beside = shared.select(F.col("doc_id").alias("a"), F.lag("doc_id").over(Window.partitionBy("key").orderBy("place", "doc_id")).alias("b"))
    chains = near(beside.join(spokes.select("a").union(spokes.select("b")).distinct(), "a", "left_anti"))
    links = stored(confirmed(docs, spokes.union(chains).distinct(), size, percent), "confirmed")
    groups = components(links)

    placed = shared.select("key", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    shares = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = shares.groupBy("key").agg(F.count("*").alias("k"), F.max(F.struct("n", "component")).alias("most")).where("k > 1")
    own_keys = shared.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
    open_ = stored(
        placed.join(mixed, "key").join(marks, "doc_id").join(own_keys, "doc_id").select("key", "doc_id", "component", "signature", "keys", (F.col("component") == F.col("most.component")).alias("largest")),
        "open-keys",
    )
    a, b = (open_.select("key", *(F.col(c).alias(f"{c}_{k}") for c in ("doc_id", "component", "signature", "keys", "largest"))) for k in "ab")
    rest = (
        a.where("not largest_a")
        .join(b, "key")
        .where("component_a != component_b and (largest_b or doc_id_a < doc_id_b)")
        .where(_alike("signature_a", "signature_b"))
        .where(F.col("key") == F.array_min(F.array_intersect("keys_a", "keys_b")))  # each pair once
        .select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b"))
        .distinct()
    )
    more = confirmed(docs, stored(rest, "pairs"), size, percent)
    groups = components(links.union(more))

    ids = members.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
    ids = ids.select("doc_id", "class_id", F.coalesce("component", "class_id").alias("component_id"))
    return (
        found.select("doc_id", "n_shingles")
        .join(ids, "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
            (F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
        )
    )
