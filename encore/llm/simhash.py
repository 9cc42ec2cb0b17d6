"""Near-duplicate texts by SimHash fingerprints and anchor-point covering.

A fingerprint has one bit per position that is set in over half of the hashes
of a text's word shingles. Fingerprints link when at most ``distance`` of their
64 bits differ. To find all such pairs, the bits are cut into segments so that
two linked fingerprints differ in at most two bits of some segment. Within a
segment, 15 bits are covered by the codewords of the perfect Hamming code, the
anchors: every value lies within one bit of exactly one anchor. A fingerprint
is sent to every anchor within that radius plus one bit, and fingerprints are
compared per anchor. Of two differing bits each side covers one, so the two
meet at an anchor and no linked pair can be missed. Up to five bits, two
segments do: a quarter of a billion anchors each, so that groups of unlike
texts stay small in tables of billions.

A null text counts as empty; texts without words have fingerprint zero and link
like any other. Exact copies share a fingerprint and are compared once. Links
inside an anchor's group are returned as one link per fingerprint to the first
of its group, so large groups of near copies never become lists of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import read_table, sent_to_texts, stored
from encore.llm.components import connected_components, local_components
from encore.llm.words import chunks

SHINGLE_WORDS = 4
HASH_SEED = 42
DISTANCE = 4
COVERED_BITS = 15
#: About as many fingerprints, each counted once per anchor, are compared in a task.
TASK_ROWS = 2_000_000
#: Groups up to this size are compared all at once, larger ones one fingerprint at a time.
SMALL_GROUP = 128
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """64-bit SimHash of a text's lower-cased word shingles, repeats included."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[shingle - 1 :].tolist() or [len(joined)]
    hash_of, set_bits, step = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64), 1 << 16
    for k in range(0, len(stops), step):
        hashes = np.array([hash_of(joined[a:b], seed) for a, b in zip(starts[k : k + step], stops[k : k + step])], dtype=">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(stops)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every document of (doc_id, text)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            values = np.array([fingerprint(x.as_py(), shingle, seed) for x in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "bits"])

    return documents.select("doc_id", "text").mapInArrow(hashed, "doc_id long, bits long")


def _anchor_tables() -> tuple[np.ndarray, np.ndarray]:
    """For each 15-bit value its anchor, and the anchors of the values one bit away."""
    values = np.arange(1 << COVERED_BITS)
    syndrome = np.zeros_like(values)
    for bit in range(COVERED_BITS):
        syndrome ^= np.where(values >> bit & 1, bit + 1, 0)
    anchor = np.where(syndrome > 0, values ^ (1 << np.maximum(syndrome - 1, 0)), values)
    return anchor, np.stack([anchor[values ^ (1 << bit)] for bit in range(COVERED_BITS)], axis=1)


def anchors_of(bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Position in ``bits`` and anchor key, for all anchors in reach."""
    anchor, near = _anchor_tables()
    segments = max(2, distance // 3 + 1)
    edges = np.linspace(0, 64, segments + 1).astype(int)
    position, key = [], []
    for number, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        part = (bits >> np.uint64(low) & np.uint64((1 << int(high - low)) - 1)).astype(np.int64)
        plain, covered = part >> COVERED_BITS, part & ((1 << COVERED_BITS) - 1)
        own = plain << COVERED_BITS | anchor[covered]
        reach = [plain << COVERED_BITS | near[covered, bit] for bit in range(COVERED_BITS)]
        reach += [own ^ (1 << bit) for bit in range(COVERED_BITS, int(high - low))]
        reach = np.sort(np.stack([own, *reach], axis=1), axis=1)
        fresh = np.ones(reach.shape, dtype=bool)
        fresh[:, 1:] = reach[:, 1:] != reach[:, :-1]
        position.append(np.nonzero(fresh)[0])
        key.append(reach[fresh] * segments + number)
    return np.concatenate(position), np.concatenate(key)


def _spread_out(group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect a large group as all its links would: each fingerprint looks only at those not reached yet."""
    left, a, b = np.arange(len(group)), [], []
    while len(left):
        waiting, left = [int(left[0])], left[1:]
        while waiting and len(left):
            one = waiting.pop()
            close = np.bitwise_count(group[left] ^ group[one]) <= distance
            reached = left[close]
            left = left[~close]
            waiting += reached.tolist()
            a.append(np.full(len(reached), one))
            b.append(reached)
    return np.concatenate(a or [np.zeros(0, int)]), np.concatenate(b or [np.zeros(0, int)])


def links_within(key: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions that link, found by comparing rows of equal key; rows must be sorted by key."""
    start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, int)
    size = np.diff(np.r_[start, len(key)])
    last = np.repeat(start + size, size)
    a, b = [], []
    rows = np.flatnonzero(np.repeat(size <= SMALL_GROUP, size))
    for offset in range(1, SMALL_GROUP):
        rows = rows[rows + offset < last[rows]]
        if not len(rows):
            break
        other = rows + offset
        close = np.bitwise_count(bits[rows] ^ bits[other]) <= distance
        a.append(rows[close])
        b.append(other[close])
    for k in np.flatnonzero(size > SMALL_GROUP):
        one, other = _spread_out(bits[start[k] : start[k] + size[k]], distance)
        a.append(one + start[k])
        b.append(other + start[k])
    return np.concatenate(a or [np.zeros(0, int)]), np.concatenate(b or [np.zeros(0, int)])


def fingerprint_links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) between ids of (id, bits) that connect all fingerprints within ``distance`` bits of each other."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bits = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "bits"))
            for k in range(0, len(ids), 20_000):
                position, key = anchors_of(bits[k : k + 20_000].view(np.uint64), distance)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(ids[k + position]), pa.array(bits[k + position])], ["anchor", "id", "bits"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema=pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("bits", pa.int64())]))
        key, ids, bits = (rows[c].to_numpy() for c in rows.column_names)
        order = np.argsort(key, kind="stable")
        ids = ids[order]
        a, b = links_within(key[order], bits[order].view(np.uint64), distance)
        nodes, place = np.unique(np.concatenate([ids[a], ids[b]]), return_inverse=True)
        first = local_components(len(nodes), place[: len(a)], place[len(a) :])
        linked = np.flatnonzero(first != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[first[linked]])], ["a", "b"])

    copies = len(anchors_of(np.ones(1, dtype=np.uint64), distance)[0])
    tasks = max(distinct.sparkSession.sparkContext.defaultParallelism, -(-distinct.count() * copies // TASK_ROWS))
    anchored = distinct.select("id", "bits").mapInArrow(replicate, "anchor long, id long, bits long")
    return anchored.repartition(tasks, "anchor").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE, seed: int = HASH_SEED) -> DataFrame:
    """doc_id, fingerprint (hexadecimal) and component_id (smallest linked doc_id) of every document."""
    hashed = stored(fingerprints(documents, shingle, seed))
    distinct = stored(hashed.groupBy("bits").agg(F.min("doc_id").alias("id")))
    components = connected_components(fingerprint_links(distinct.where("id is not null"), distance))
    grouped = distinct.join(components, F.col("id") == F.col("node"), "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return hashed.join(grouped, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_groups(hashed: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """For every fingerprint of (doc_id, bits), the ``first`` (doc_id, bits) of its near-duplicate group.

    Groups are formed by fingerprint, so unlike texts under one id do not join their groups.
    """
    distinct = stored(hashed.groupBy("bits").agg(F.min("doc_id").alias("doc_id")))
    components = connected_components(fingerprint_links(distinct.select(F.col("bits").alias("id"), "bits"), distance))
    grouped = stored(distinct.join(components, F.col("bits") == F.col("node"), "left").select("doc_id", "bits", F.coalesce("component", "bits").alias("group")))
    firsts = grouped.groupBy("group").agg(F.min(F.struct("doc_id", "bits")).alias("first"))
    return grouped.join(firsts, "group").select("bits", "first")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; documents without an id all stay.

    Unlike texts under one id are documents of their own. All columns are kept as they are.
    """
    hashed = stored(fingerprints(documents).where("doc_id is not null"))
    judged = stored(hashed.join(first_of_groups(hashed), "bits").select("doc_id", "bits", (F.struct("doc_id", "bits") == F.col("first")).alias("kept")))
    repeated = stored(judged.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    copies = judged.where("not kept").select("doc_id")
    if repeated.isEmpty():
        return documents.join(sent_to_texts(copies), "doc_id", "left_anti").select(documents.columns)
    single = documents.join(sent_to_texts(copies.unionByName(repeated).distinct()), "doc_id", "left_anti")
    # Rows that share an id are told apart by their texts.
    shared = documents.join(sent_to_texts(repeated), "doc_id", "left_semi")
    several = stored(shared.select(F.struct(*documents.columns).alias("row"), F.xxhash64("doc_id", "text").alias("key")))
    bits = fingerprints(several.select(F.col("key").alias("doc_id"), "row.text")).toDF("key", "bits").distinct()
    first = several.join(bits, "key").select("row", "row.doc_id", "bits").join(judged.where("kept").distinct(), ["doc_id", "bits"], "left_semi")
    unpacked = [F.col("row")[c].alias(c) for c in documents.columns]
    return single.select(documents.columns).unionByName(first.dropDuplicates(["doc_id", "bits"]).select(unpacked))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, root, "documents"))
