"""Group near-duplicate documents by SimHash fingerprints and a Golay code.

Fingerprints of 64 bits are linked if at most four bits differ. The perfect Golay code
of 23 bits gives every bit string the codewords at most four bits away: one or six of
them, and two strings at most two bits apart always share one. A fingerprint is cut in
three segments. Four differing bits either leave one segment equal and another at most
two bits apart, or touch all three at most twice. So a pair that must be found has equal
keys: an equal segment with a shared codeword, or three shared codewords. Candidates
under a key are then compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.blocks import trimmed, trimmed_batches
from tickframe.llm.components import components
from tickframe.llm.prefix import scatter
from tickframe.llm.stored import stored

MOST_BITS = 4
_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
_GENERATOR = 0b101011100011  # of the Golay code
_KEYS_EACH = 181  # keys of a fingerprint, on average
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial; 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (_GENERATOR << (bit - 11))
    return words


def _errors() -> np.ndarray:
    """For each syndrome the error patterns of at most four bits that lead to it; -1 fills up to six."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(MOST_BITS + 1) for bits in combinations(range(23), n)])
    out = np.full((2048, 6), -1)
    used = np.zeros(2048, int)
    for pattern, syndrome in zip(patterns, _syndromes(patterns)):
        out[syndrome, used[syndrome]] = pattern
        used[syndrome] += 1
    return out


def codeword_indices(words: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords near each word, -1 where there is only one."""
    near = errors[_syndromes(words)]
    return np.where(near < 0, -1, (words[:, None] ^ near) >> 11)


def fingerprint_keys(prints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fingerprints, and the number of the fingerprint that each is of."""
    parts = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in _SEGMENTS]
    near = [codeword_indices(p, errors) for p in parts]
    keys, owners = [], []

    def add(kind: int, values: np.ndarray, real: np.ndarray) -> None:
        at = np.nonzero(real)
        keys.append(values[at].astype(np.uint64) | np.uint64(kind << 56))
        owners.append(at[0])

    for kind, (same, other) in enumerate(permutations(range(3), 2)):
        add(kind, parts[same][:, None] << 12 | near[other], near[other] >= 0)
    a, b, c = near[0][:, :, None, None], near[1][:, None, :, None], near[2][:, None, None, :]
    add(6, a << 24 | b << 12 | c, (a >= 0) & (b >= 0) & (c >= 0))
    return np.concatenate(keys), np.concatenate(owners)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the runs of ``shingle`` words, A-Z in lower case; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.r_[0, ends[:-1] + 1][: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, ends[size - 1 :].tolist())], np.uint64)
    # Count the values of each of the eight bytes, then the bits in these values.
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256).ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, print) of every document."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py() or b"", shingle) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "print"])

    return rows.mapInArrow(trimmed_batches(hashed), f"id {rows.schema['id'].dataType.simpleString()}, print bigint")


def _close(prints: np.ndarray, most: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among ``prints``: each found one hangs on the one that found it."""
    links, rest = [], prints
    while len(rest):
        front, rest = rest[:1], rest[1:]
        while len(front) and len(rest):
            take, front = front[:64], front[64:]
            near = np.bitwise_count(take[:, None] ^ rest) <= most
            found = near.any(0)
            links.append((rest[found], take[near[:, found].argmax(0)]))
            front, rest = np.r_[front, rest[found]], rest[~found]
    return links


def _links(keys: np.ndarray, prints: np.ndarray, most: int, pairwise: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints with equal keys."""
    order = np.argsort(keys, kind="stable")
    keys, prints = keys[order], prints[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[first, len(keys)])
    small = np.repeat(sizes <= pairwise, sizes)
    links = []
    for step in range(1, min(pairwise, sizes.max(initial=1))):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= most]
        links.append((prints[at], prints[at + step]))
    for at in np.flatnonzero(sizes > pairwise):
        links += _close(np.sort(prints[first[at] : first[at] + sizes[at]]), most)
    a, b = (np.concatenate([x[i] for x in links] or [np.empty(0, np.uint64)]) for i in (0, 1))
    return _stars(a, b)


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with one link per node, to the smallest."""
    nodes, place = np.unique(np.r_[a, b], return_inverse=True)
    x, y, top = place[: len(a)], place[len(a) :], np.arange(len(nodes))
    while True:
        low = np.minimum(top[x], top[y])
        new = top.copy()
        np.minimum.at(new, top[x], low)
        np.minimum.at(new, top[y], low)
        new = new[new]
        if (new == top).all():
            break
        top = new
    leaf = np.flatnonzero(top != np.arange(len(nodes)))
    return nodes[leaf], nodes[top[leaf]]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, bits: int = MOST_BITS, bucket_bytes: int = 16 << 20) -> DataFrame:
    """(id, ``fingerprint``, ``component_id``) of every document.

    ``component_id`` is the smallest id that links of at most ``bits`` differing bits reach.
    Texts without words, null included, have fingerprint zero and are linked like others.
    Repeated rows fall in one component; ids may be of any type that has an order, and a component
    in which no row has an id has none.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"at most {MOST_BITS} differing bits can be found")
    rows = stored(fingerprints(docs, id_col, text_col, shingle))
    groups = stored(rows.groupBy("print").agg(F.min("id").alias("first")))
    buckets = max(1, math.ceil(groups.count() * _KEYS_EACH * 16 / bucket_bytes))
    errors = _errors()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column(0).to_numpy().view(np.uint64)
            for prints in np.array_split(every, len(every) // 5000 + 1):
                keys, owner = fingerprint_keys(prints, errors)
                keys = scatter(keys)
                bucket = (keys >> np.uint64(33)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                cut = np.flatnonzero(np.r_[True, np.diff(bucket[order]) > 0, True]) if len(order) else [0]
                parts = [order[a:b] for a, b in zip(cut[:-1], cut[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([int(bucket[p[0]]) for p in parts], pa.int32()),
                        pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                        pa.array([prints[owner[p]].tobytes() for p in parts], pa.binary()),
                    ],
                    names=["bucket", "keys", "prints"],
                )

    def link(table: pa.Table) -> pa.Table:
        keys, prints = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint64) for c in ("keys", "prints"))
        a, b = _links(keys, prints, bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    spread_out = groups.select("print").mapInArrow(trimmed_batches(spread), "bucket int, keys binary, prints binary")
    links = spread_out.groupBy("bucket").applyInArrow(trimmed(link), "a bigint, b bigint")
    of_print = groups.join(components(links).withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    least = of_print.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(of_print.join(least, "component").select("print", "component_id"))
    return rows.join(named, "print").select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint over four-word shingles, and its group of near-duplicates."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
