"""Remove passages of words that occur anywhere else in the corpus.

A passage of ``window`` words that occurs twice would need every window hashed to be
found by brute force. A *difference cover* D of the numbers modulo v needs fewer:
for any two places i and j some shift below v takes both to positions whose
remainders lie in D. So if only windows of ``window - v + 1`` words at cover
positions are hashed, two equal long windows always share one such *anchor*. Only
around anchors that repeat are whole windows then compared, by 64-bit hashes within
buckets chosen by a second, independent hash.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import blocks as B
from tickframe.llm.prefix import Prefixes

#: Perfect difference covers: period, and remainders whose differences give every number below it.
COVERS = {7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

RESULTS = "kept_text string, removed array<struct<start:bigint,end:bigint>>, n_words bigint, n_removed bigint"


_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in a row, and where each text starts in it."""
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[joined]
    first = np.flatnonzero(~space & np.r_[True, space[:-1]])
    after = np.flatnonzero(space & np.r_[False, ~space[:-1]])
    ends = np.cumsum([0] + [len(t) + 1 for t in texts])
    return Prefixes(joined).piece(first, after), np.searchsorted(first, ends)


def _inside(starts: np.ndarray, length: int, count: int) -> np.ndarray:
    """Of ``count`` window starts, those whose window ends in the text it starts in."""
    ends = np.repeat(starts[1:], np.diff(starts))[:count]
    return np.arange(count) + length <= ends


def remove_repeated_windows(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, period: int | None = None, block_bytes: int = B.BLOCK_BYTES
) -> DataFrame:
    """``docs`` with every word removed that a repeated window of ``window`` words covers.

    Words are what ASCII white space separates. A window repeats if its word sequence
    starts anywhere else, also in the same text or overlapping itself; all copies go.
    Windows are judged on the texts as given. Adds ``kept_text`` (words left, joined by
    one space), ``removed`` (runs of removed word positions, end exclusive), ``n_words``
    and ``n_removed``; an input column of such a name is replaced. A null text has no
    words; a text shorter than the window is kept; rows repeated in full, ids included,
    count as two texts.
    """
    period = period or max((p for p in COVERS if p <= max(7, window * 2 // 3)), default=7)
    cover = np.isin(np.arange(period), COVERS[period])
    anchor = window - period + 1
    if anchor < 1:
        raise ValueError(f"a window of {window} words is too short for a cover of period {period}")
    n = B.block_count(docs, text_col, block_bytes)
    packed = B.pack_blocks(docs, [id_col, text_col], n)

    def hashed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _words(B.texts_of(B.rows_of(table), text_col))

    def anchors_of(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchor positions and keys; remainders count from the start of each text."""
        keys = B.window_hashes(hashes, anchor)
        at = np.arange(len(keys)) - np.repeat(starts[:-1], np.diff(starts))[: len(keys)]
        use = np.flatnonzero(cover[at % period] & _inside(starts, anchor, len(keys)))
        return use, keys[use]

    def ask_anchors(table: pa.Table) -> pa.Table:
        hashes, starts = hashed(table)
        keys, many = B.distinct(anchors_of(hashes, starts)[1])
        return B.questions(table["block"][0].as_py(), keys, many, (keys >> np.uint64(33)) % np.uint64(n))

    def windows_of(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = B.window_hashes(hashes, window)
        second = B.window_hashes(hashes ^ np.uint64(0x5851F42D4C957F2D), window)
        return keys, (second >> np.uint64(33)) % np.uint64(n), _inside(starts, window, len(keys))

    def ask_windows(asked: pa.Table, shared: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pa.table({"bucket": pa.array([], pa.int32()), "block": pa.array([], pa.int32()), "keys": pa.array([], pa.binary()), "many": pa.array([], pa.binary())})
        hashes, starts = hashed(asked)
        keys, route, inside = windows_of(hashes, starts)
        at, found = anchors_of(hashes, starts)
        at = at[B.among(found, B.answered(shared))]
        near = np.zeros(len(hashes) + 1, np.int32)  # windows that hold a shared anchor start at most window - anchor before it
        np.add.at(near, np.maximum(at - (window - anchor), 0), 1)
        np.add.at(near, at + 1, -1)
        use = np.flatnonzero(inside & (np.cumsum(near)[: len(keys)] > 0))
        order = use[np.lexsort((keys[use], route[use]))]
        k, r = keys[order], route[order]
        first = np.flatnonzero(np.r_[True, (k[1:] != k[:-1]) | (r[1:] != r[:-1])]) if len(k) else order
        return B.questions(asked["block"][0].as_py(), k[first], np.diff(np.r_[first, len(k)]) > 1, r[first])

    schema = B.result_schema(docs, RESULTS)

    def remove(asked: pa.Table, repeated: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pa.table({f.name: pa.array([], pa.null()) for f in schema})
        rows = B.rows_of(asked)
        own = B.texts_of(rows, text_col)
        hashes, starts = _words(own)
        keys, _, inside = windows_of(hashes, starts)
        gone = B.covered(inside & B.among(keys, B.answered(repeated)), window, len(hashes))
        texts, spans, lost = [], [], []
        for text, a, b in zip(own, starts[:-1], starts[1:]):
            out = gone[a:b]
            lost.append(int(out.sum()))
            texts.append(b" ".join(compress(text.split(), (~out).tolist()) if lost[-1] else text.split()))
            spans.append([{"start": int(s), "end": int(e)} for s, e in zip(*B.runs(out))] if lost[-1] else [])
        return B.with_results(
            rows,
            {
                "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
                "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                "n_words": pa.array(np.diff(starts)),
                "n_removed": pa.array(lost, pa.int64()),
            },
            schema,
        )

    group = packed.groupBy("block")
    shared = B.repeated_keys(group.applyInArrow(ask_anchors, B.QUESTIONS))
    wide = B.repeated_keys(group.cogroup(shared.groupBy("block")).applyInArrow(ask_windows, B.QUESTIONS))
    return group.cogroup(wide.groupBy("block")).applyInArrow(remove, schema)


def repeated_window_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed as repeated passages of 35, and a hash of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_windows(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
