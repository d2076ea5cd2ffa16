"""Remove passages of bytes that an earlier document already holds.

Every string of ``length`` bytes has one *anchor*: the place in it where the hash of
the next ``anchor`` bytes is smallest. Equal strings have equal anchors, so only
strings around anchors that other documents hold as well can repeat. The text around
each such anchor goes to a bucket chosen by the anchor's hash, where the suffixes that
start the strings are sorted (see ``suffixes``); equal ones then lie side by side, and
the smallest document id among them keeps its copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import blocks as B
from tickframe.llm.prefix import Prefixes, scatter
from tickframe.llm.suffixes import equal_pieces

RESULTS = "kept_bytes binary, removed array<struct<start:bigint,end:bigint>>, n_bytes bigint, n_removed bigint"
_ASKED = "bucket int, block int, items binary, cuts binary, text binary"
_TOLD = "block int, keys binary, crowded binary, verdicts binary"
#: A piece of text around an anchor: what picks its group, its own hash, its smallest document id.
_ITEM = np.dtype([("route", "u8"), ("hash", "u8"), ("owner", "i8")])
#: Bytes before the anchor, and strings that start in the piece.
_CUT = np.dtype([("lead", "u1"), ("count", "u1")])
_VERDICT = np.dtype([("hash", "u8"), ("gone", "u8")])


class _Block:
    """One block's texts in a row, and the anchors of all strings of ``length`` bytes."""

    def __init__(self, rows: pa.Table, id_col: str, text_col: str, length: int, anchor: int):
        texts = B.texts_of(rows, text_col)
        self.ids, self.length = B.ids_of(rows, id_col), length
        self.ends = np.cumsum([0] + [len(t) for t in texts])
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        size = len(self.text)
        self.prefixes = Prefixes(self.text)
        bits = np.uint64(max(1, size.bit_length()))
        low = (self.prefixes.windows(anchor) >> bits << bits) | np.arange(max(0, size - anchor + 1), dtype=np.uint64)
        span, places = 1, length - anchor + 1
        while 2 * span <= places:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        if places > span:
            low = np.minimum(low[: span - places], low[places - span :])
        sizes = np.diff(self.ends)
        inside = np.ones(size, bool)
        short = np.minimum(sizes, length - 1)  # places too close to the end of their text
        inside[np.repeat(self.ends[1:] - short, short) + np.arange(short.sum()) - np.repeat(np.cumsum(short) - short, short)] = False
        starts = np.flatnonzero(inside)
        at = (low[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]]) if len(at) else np.empty(0, np.int64)
        self.first, self.count, self.at = starts[first], np.diff(np.r_[first, len(at)]), at[first]
        self.keys = self.prefixes.piece(self.at, self.at + anchor)
        self.owner = self.ids[np.searchsorted(self.ends, self.first, side="right") - 1]

    def shared_with(self, keys: np.ndarray, crowded: np.ndarray) -> dict[str, np.ndarray]:
        """Pieces of text around the anchors that others hold; a crowded anchor gives a piece for each string."""
        near, many = (np.flatnonzero(B.among(self.keys, k)) for k in (keys, crowded))
        n = self.count[many]
        single = np.repeat(self.first[many], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        first = np.r_[self.first[near], single]
        count = np.r_[self.count[near], np.ones(len(single), np.int64)]
        hashes = scatter(self.prefixes.piece(first, first + count + self.length - 1) + count.astype(np.uint64))
        return {
            "first": first,
            "count": count,
            "lead": np.r_[self.at[near], np.repeat(self.at[many], n)] - first,
            "route": np.r_[self.keys[near], hashes[len(near) :]],
            "hash": hashes,
            "owner": np.r_[self.owner[near], np.repeat(self.owner[many], n)],
        }


def _one_each(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For equal hashes: the place of one with the smallest owner; and for each row, its group."""
    order = np.lexsort((owner, hashes))
    new = np.r_[True, hashes[order[1:]] != hashes[order[:-1]]] if len(order) else np.empty(0, bool)
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return order[new], group, order


def _spread(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """first, first + 1, ... for each range; and how far each is into its range."""
    into = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(first, count) + into, into


def remove_repeated_bytes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 50,
    anchor: int = 20,
    crowd: int = 512,
    block_bytes: int = B.BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with each byte removed that lies in a string of ``length`` bytes which also
    starts in a document with a smaller id.

    Texts are UTF-8 bytes and strings never cross texts; they are judged on the texts as
    given. Adds ``kept_bytes``, ``removed`` (maximal runs, end exclusive), ``n_bytes`` and
    ``n_removed``; an input column of such a name is replaced. A null text is empty. Rows
    with equal ids leave each other alone; a row without an id gives way to all that have one.
    An anchor found in more than ``crowd`` blocks spreads its strings over many buckets.
    """
    if not 0 < anchor <= length or length - anchor >= 64 or length > 255:
        raise ValueError("length must be under 256 and exceed anchor by less than 64")
    n = B.block_count(docs, text_col, block_bytes)
    packed = B.pack_blocks(docs, [id_col, text_col], n)

    def load(rows: pa.Table) -> _Block:
        return _Block(rows, id_col, text_col, length, anchor)

    def number(table: pa.Table) -> int:
        return table["block"][0].as_py()

    def ask_anchors(table: pa.Table) -> pa.Table:
        block = load(B.rows_of(table))
        order = np.lexsort((block.owner, block.keys))
        keys, owner = block.keys[order], block.owner[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
        last = np.r_[first[1:], len(keys)] - 1 if len(keys) else first
        return B.questions(number(table), keys[first], owner[first] != owner[last], (keys[first] >> np.uint64(33)) % np.uint64(n))

    def ask_pieces(asked: pa.Table, shared: pa.Table) -> pa.Table:
        rows = []
        if asked.num_rows and shared.num_rows:
            block = load(B.rows_of(asked))
            x = block.shared_with(B.answered(shared), B.answered(shared, "crowded"))
            one, _, _ = _one_each(x["hash"], x["owner"])
            bucket = (x["route"][one] >> np.uint64(33)) % np.uint64(n)
            one, bucket = (v[np.argsort(bucket, kind="stable")] for v in (one, bucket))
            items, cuts = np.empty(len(one), _ITEM), np.empty(len(one), _CUT)
            for name in _ITEM.names:
                items[name] = x[name][one]
            cuts["lead"], cuts["count"] = x["lead"][one], x["count"][one]
            first, size = x["first"][one], x["count"][one] + length - 1
            text, at = block.text[_spread(first, size)[0]], np.r_[0, np.cumsum(size)]
            edge = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(one) else []
            rows = [
                {"bucket": int(bucket[a]), "block": number(asked), "items": items[a:b].tobytes(), "cuts": cuts[a:b].tobytes(), "text": pa.compress(text[at[a] : at[b]].tobytes(), "zstd", asbytes=True)}
                for a, b in zip(edge[:-1], edge[1:])
            ]
        kinds = [("bucket", pa.int32()), ("block", pa.int32()), ("items", pa.binary()), ("cuts", pa.binary()), ("text", pa.binary())]
        return pa.Table.from_pylist(rows, schema=pa.schema(kinds))

    def judge(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, _ITEM) for x in table["items"].to_pylist()]
        items, cuts = np.concatenate(parts), np.frombuffer(b"".join(table["cuts"].to_pylist()), _CUT)
        count = cuts["count"].astype(np.int64)
        size = count + length - 1
        packed_sizes = np.add.reduceat(size, np.cumsum([0] + [len(p) for p in parts[:-1]])).tolist()
        text = np.frombuffer(b"".join(pa.decompress(t, n, "zstd", asbytes=True) for t, n in zip(table["text"].to_pylist(), packed_sizes)), np.uint8)
        first = np.cumsum(size) - size
        # Pieces that are equal in full need one sorted copy; first and last string cover all of a piece.
        one, group, order = _one_each(items["hash"], items["owner"])
        view, last = np.lib.stride_tricks.sliding_window_view(text, length), first + count - 1
        other = np.flatnonzero(one[group] != np.arange(len(group)))
        true = np.concatenate([np.zeros(0, bool)] + [(view[first[c]] == view[first[one[group[c]]]]).all(1) & (view[last[c]] == view[last[one[group[c]]]]).all(1) for c in np.array_split(other, len(other) // 100_000 + 1)])
        apart = other[~true]  # the hash was equal, the text wasn't
        group = group.copy()
        group[apart] = len(one) + np.arange(len(apart))
        one = np.r_[one, apart]
        # Strings can only be equal at the same distance from equal anchors.
        route, n_route = np.unique(items["route"][one], return_inverse=True)
        alone = np.bincount(n_route, minlength=len(route))[n_route] == 1
        begin = np.cumsum(count[one]) - count[one]
        least = np.repeat(items["owner"][one], count[one])
        use = np.flatnonzero(~alone)
        at, into = _spread(first[one[use]], count[one[use]])
        place = _spread(begin[use], count[one[use]])[0]
        distance = np.repeat(cuts["lead"][one[use]].astype(np.int64), count[one[use]]) - into
        same = equal_pieces(text, at, np.repeat(n_route[use], count[one[use]]) * 256 + distance, length)
        if len(same):
            smallest = np.full(same.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(smallest, same, least[place])
            least[place] = smallest[same]
        mine, into = _spread(begin[group], count)
        gone = (least[mine] < np.repeat(items["owner"], count)).astype(np.uint64) << into.astype(np.uint64)
        verdicts = np.empty(len(items), _VERDICT)
        verdicts["hash"], verdicts["gone"] = items["hash"], np.add.reduceat(gone, np.cumsum(count) - count)
        told = np.split(verdicts, np.cumsum([len(p) for p in parts])[:-1])
        return pa.table({"block": table["block"], "keys": pa.nulls(len(told), pa.binary()), "crowded": pa.nulls(len(told), pa.binary()), "verdicts": pa.array([v[v["gone"] > 0].tobytes() for v in told], pa.binary())})

    schema = B.result_schema(docs, RESULTS)

    def remove(asked: pa.Table, told: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pa.table({f.name: pa.array([], pa.null()) for f in schema})
        rows = B.rows_of(asked)
        block = load(rows)
        told = told.set_column(1, "keys", told["keys"].fill_null(b"")).set_column(2, "crowded", told["crowded"].fill_null(b""))
        x = block.shared_with(B.answered(told), B.answered(told, "crowded"))
        verdicts = np.frombuffer(b"".join(v for v in told["verdicts"].to_pylist() if v), _VERDICT)
        verdicts = verdicts[np.argsort(verdicts["hash"], kind="stable")]
        gone = np.zeros(len(x["hash"]), np.uint64)
        if len(gone):
            one, group, _ = _one_each(x["hash"], x["owner"])
            known = B.among(x["hash"], np.ascontiguousarray(verdicts["hash"]))
            gone[known] = verdicts["gone"][np.searchsorted(verdicts["hash"], x["hash"][known])]
            gone[x["owner"] > x["owner"][one][group]] = np.iinfo(np.uint64).max  # an earlier text of this block holds the whole piece
        use = np.flatnonzero(gone)
        at, into = _spread(x["first"][use], x["count"][use])
        starts = np.zeros(len(block.text), bool)
        starts[at[(np.repeat(gone[use], x["count"][use]) >> into.astype(np.uint64)) & np.uint64(1) > 0]] = True
        out = B.covered(starts, length, len(block.text))
        kept, spans, lost = [], [], []
        for a, b in zip(block.ends[:-1], block.ends[1:]):
            own = out[a:b]
            lost.append(int(own.sum()))
            kept.append(block.text[a:b][~own].tobytes() if lost[-1] else block.text[a:b].tobytes())
            spans.append([{"start": int(s), "end": int(e)} for s, e in zip(*B.runs(own))] if lost[-1] else [])
        return B.with_results(
            rows,
            {
                "kept_bytes": pa.array(kept, pa.binary()),
                "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "n_bytes": pa.array(np.diff(block.ends)),
                "n_removed": pa.array(lost, pa.int64()),
            },
            schema,
        )

    group = packed.groupBy("block")
    shared = B.repeated_keys(group.applyInArrow(B.trimmed(ask_anchors), B.QUESTIONS), crowd)
    pieces = group.cogroup(shared.groupBy("block")).applyInArrow(B.trimmed(ask_pieces), _ASKED)
    told = pieces.groupBy("bucket").applyInArrow(B.trimmed(judge), _TOLD).unionByName(shared.withColumn("verdicts", F.lit(None).cast("binary")))
    return group.cogroup(told.groupBy("block")).applyInArrow(B.trimmed(remove), schema)


def repeated_byte_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed because an earlier document holds them, and a hash of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256")
    )
