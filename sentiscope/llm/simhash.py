"""Near-duplicate texts by SimHash: fingerprints that differ in few of their 64 bits are linked.

A text's shingles of a few words are hashed with XXH64, repeats included; a bit of the fingerprint is
set if it is set in more than half of the hashes.

Equal fingerprints are one node. To find the links between different ones, the 64 bits are split
into more blocks than bits may differ. By the pigeonhole principle, two linked fingerprints agree
on at least ``blocks - distance`` whole blocks. Each choice of that many blocks is a key:
fingerprints meet on their keys and are compared there bit by bit. The more fingerprints there are,
the more blocks are used, so that few unlike ones share a key.

Very many different fingerprints may still share a key, if a text has very many near copies.
Comparing all of them in pairs would take time with the square of their number. Instead, each one
lists all values within half the distance. Two fingerprints are linked exactly if they have such a
value in common, and a value has a bounded number of fingerprints around it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiscope.llm.near_duplicates import components
from sentiscope.llm.stages import looked_up, stored

_CHUNK = 65_536
#: Keys with more different fingerprints than this are not compared in pairs.
CROWDED = 2_000


def _bit_counts(words: list[bytes], size: int) -> tuple[np.ndarray, int]:
    """How many shingles have each bit of their hash set, highest bit first, and their number."""
    counts, total = np.zeros(64, np.int64), max(len(words) - size + 1, min(len(words), 1))
    for start in range(0, total, _CHUNK):
        part = b" ".join(words[start : min(start + _CHUNK, total) + size - 1])
        spaces = np.flatnonzero(np.frombuffer(part, np.uint8) == 0x20)
        begins = [0, *(spaces + 1).tolist()]
        ends = [*spaces.tolist(), len(part)][min(size, len(begins)) - 1 :]
        hashes = b"".join([xxhash.xxh64_digest(part[a:b], 42) for a, b in zip(begins, ends)])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return counts, total


def fingerprint(text: str | None, size: int = 4) -> int:
    """The SimHash of a text's shingles of ``size`` words, as a signed 64-bit integer.

    Words are separated by spaces and the control characters 0x09 to 0x0D, and A-Z count as a-z. A text
    with fewer words is one shingle; one without words has the fingerprint 0.
    """
    counts, total = _bit_counts((text or "").encode().lower().split(), size)
    return int(np.packbits(2 * counts > total).view(">i8")[0])


def fingerprints(docs: DataFrame, size: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row of ``docs``."""

    def run(batches):
        for batch in batches:
            marks = [fingerprint(text.as_py(), size) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(distance: int, rows: int) -> list[int]:
    """Masks of which two values with at most ``distance`` differing bits agree on at least one.

    Each mask covers about as many bits as ``rows`` has, if that is possible with few hundred masks.
    """
    blocks = distance + 1
    while 64 * (blocks - distance) // blocks < rows.bit_length() and blocks < distance + 6:
        blocks += 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links with the same connected components: each node with the smallest one it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while (least[one] != least[other]).any():
        lower = np.minimum(least[one], least[other])
        for end in (one, other):
            np.minimum.at(least, least[end], lower)
            np.minimum.at(least, end, lower)
        least = least[least]
    linked = least != np.arange(len(nodes))
    return nodes[linked], nodes[least[linked]]


def _near(keys: np.ndarray, marks: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints with equal keys, which stand next to each other."""
    found = [(marks[:0], marks[:0])]
    at, step = np.arange(len(keys)), 1
    while len(at):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        near = at[np.bitwise_count((marks[at] ^ marks[at + step]).view(np.uint64)) <= distance]
        found.append((marks[near], marks[near + step]))
        step += 1
    return _spanning(*map(np.concatenate, zip(*found)))


def _met_on_keys(keyed: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the fingerprints of each key; at most one row for each of ``keyed``."""

    def run(batches):
        keys = marks = np.zeros(0, np.int64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            marks = np.concatenate([marks, batch.column("fingerprint").to_numpy()])
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # its key may go on in the next batch
            yield pa.RecordBatch.from_arrays(list(map(pa.array, _near(keys[:last], marks[:last], distance))), ["a", "b"])
            keys, marks = keys[last:], marks[last:]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, _near(keys, marks, distance))), ["a", "b"])

    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long")


def _met_halfway(marks: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between fingerprints with a common value within half of ``distance`` from both."""
    flips = [sum(1 << bit for bit in bits) for n in range(distance // 2 + 1) for bits in combinations(range(64), n)]
    flips = F.array(*(F.lit(flip - (1 << 64) if flip >> 63 else flip).cast("long") for flip in flips))
    around = marks.select("fingerprint", F.explode(flips).alias("flip"))
    around = around.select(F.col("fingerprint").alias("a"), F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value"))
    return around.select("a", F.min("a").over(Window.partitionBy("value")).alias("b")).where("a != b").distinct()


def linked_fingerprints(marks: DataFrame, distance: int = 4, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect the different values of ``fingerprint`` as all links would.

    Two values are linked if at most ``distance`` bits differ, an even number. Not every link is
    listed, but linked values are always connected.
    """
    if distance % 2:
        raise ValueError("the distance must be even")
    masks = F.array(*(F.lit(mask).cast("long") for mask in block_masks(distance, marks.count())))
    keyed = marks.select("fingerprint", F.posexplode(masks).alias("choice", "mask"))
    keyed = keyed.select("fingerprint", F.xxhash64("choice", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"))
    full = stored(keyed.groupBy("key").count().where(F.col("count") > crowded).select("key"), "crowded-keys")
    links = _met_on_keys(keyed.join(full, "key", "left_anti"), distance)
    if full.isEmpty():
        return links
    return links.union(_met_halfway(keyed.join(full, "key", "left_semi").select("fingerprint").distinct(), distance))


def simhash_groups(docs: DataFrame, size: int = 5, distance: int = 4) -> DataFrame:
    """Groups of texts whose fingerprints are linked, directly or over others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable over links, itself included. Null, empty and blank
    texts have the fingerprint 0, which is linked like any other. A row without id belongs to its
    group too, and a group of such rows only has a null ``component_id``. Other columns are ignored.
    An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, size), "fingerprints")
    marks = stored(marked.groupBy("fingerprint").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")), "marks")
    groups = components(linked_fingerprints(marks.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    placed = marks.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    placed = stored(placed, "placed-marks")
    firsts = placed.groupBy("component").agg(F.sum(F.lit(1)).alias("n"), F.min("first").alias("component_id"))
    named = looked_up(placed.withColumnRenamed("n", "copies"), stored(firsts, "components"), "component")
    named = stored(named.select("fingerprint", F.col("copies").alias("n"), "component_id"), "named-marks")
    found = looked_up(marked, named, "fingerprint")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
