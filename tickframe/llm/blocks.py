"""Documents in blocks, and the question which keys of a block occur elsewhere.

Finding repeated passages needs the same texts more than once: first to ask which
of their keys (hashes of short pieces) other texts hold as well, then to act on the
answer. A *block* is a set of whole rows of about ``block_bytes`` of text, chosen by
a hash of the row, packed into a few compressed binary values. Spark shuffles
blocks; numpy works inside one block at a time, so memory follows the block size
and not the table. Keys travel once per block, however often a block holds them:
a passage that a third of all documents share costs each block one key.
"""

from __future__ import annotations

import ctypes
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 4 << 20
QUESTIONS = "bucket int, block int, keys binary, many binary"
ANSWERS = "block int, keys binary, crowded binary"

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def block_count(docs: DataFrame, text: str, block_bytes: int = BLOCK_BYTES) -> int:
    """Blocks needed to hold all texts at about ``block_bytes`` each, at least one."""
    total = docs.agg(F.sum(F.octet_length(F.col(text)) + F.lit(64))).first()[0]
    return max(1, math.ceil((total or 0) / block_bytes))


def block_of(keys: list[str | Column], blocks: int) -> Column:
    """The block that a row with these keys belongs to."""
    return F.pmod(F.xxhash64(*keys), F.lit(blocks)).cast("int").alias("block")


def pack_blocks(docs: DataFrame, keys: list[str | Column], blocks: int) -> DataFrame:
    """``docs`` as rows (block, data): whole rows in compressed Arrow streams.

    ``keys`` are the columns whose hash picks a row's block.
    """
    return pack_rows(docs.select(block_of(keys, blocks), F.struct(*[F.col(c) for c in docs.columns]).alias("row")))


def pack_rows(rows: DataFrame) -> DataFrame:
    """``rows`` (block, row) as rows (block, data), as ``pack_blocks`` gives them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            block = batch.column(0).to_numpy(zero_copy_only=False)
            order = np.argsort(block, kind="stable")
            cuts = np.flatnonzero(np.diff(block[order])) + 1
            parts = np.split(order, cuts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([block[p[0]] for p in parts], pa.int32()),
                    pa.array([_to_stream(batch.select([1]).take(pa.array(p))) for p in parts], pa.binary()),
                ],
                names=["block", "data"],
            )

    return rows.mapInArrow(trimmed_batches(pack), "block int, data binary")


def _to_stream(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def give_back() -> None:
    """Return freed memory to the system: that which Arrow keeps for later and that of the C library."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)


def trimmed_batches(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``function`` of the batches of a task, after which the worker gives freed memory back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        give_back()

    return run


def _run_and_trim(function: Callable[..., pa.Table], *tables: pa.Table) -> pa.Table:
    out = function(*tables)
    give_back()
    return out


def trimmed(function: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """``function`` of one or two tables, after which the worker gives freed memory back to the system.

    Spark keeps idle Python workers; what they hold is missing to the JVM beside them.
    """
    if function.__code__.co_argcount == 1:
        return lambda table: _run_and_trim(function, table)
    return lambda left, right: _run_and_trim(function, left, right)


def rows_of(table: pa.Table) -> pa.Table:
    """The packed rows of one block, as one table with the columns they came with."""
    parts = [pa.ipc.open_stream(data.as_buffer()).read_all() for data in table.column("data")]
    rows = pa.concat_tables(parts).combine_chunks().column("row")
    rows = rows.chunk(0) if isinstance(rows, pa.ChunkedArray) else rows
    return pa.Table.from_arrays(rows.flatten(), names=[f.name for f in rows.type])


def texts_of(rows: pa.Table, column: str) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return [x or b"" for x in rows.column(column).cast(pa.binary()).to_pylist()]


def ids_of(rows: pa.Table, column: str) -> np.ndarray:
    """Ids as int64; a row without one comes after every other."""
    return rows.column(column).cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()


def with_results(rows: pa.Table, results: dict[str, pa.Array], schema: T.StructType) -> pa.Table:
    """``rows`` with ``results`` put in the places that ``schema`` gives them."""
    return pa.Table.from_arrays([results[f.name] if f.name in results else rows.column(f.name) for f in schema], names=schema.names)


def result_schema(docs: DataFrame, results: str) -> T.StructType:
    """Columns of ``docs`` and of ``results``; of two alike the result's stays."""
    new = T.StructType.fromDDL(results)
    taken = {f.name.lower() for f in new}
    return T.StructType([f for f in docs.schema if f.name.lower() not in taken] + list(new))


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of pairs; the order of a pair matters."""
    x = a * _ODD
    x += b
    x ^= x >> np.uint64(32)
    x *= _MIX
    x ^= x >> np.uint64(29)
    return x


def window_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` units, by joining runs of half the length."""
    if len(units) < length:
        return np.empty(0, np.uint64)
    span, have = 1, units
    while 2 * span <= length:
        have = mix(have[:-span], have[span:])
        span *= 2
    rest = length - span
    return mix(have[:-rest], have[rest:]) if rest else have


def questions(block: int, keys: np.ndarray, many: np.ndarray, route: np.ndarray) -> pa.Table:
    """Rows that ask for distinct ``keys``; ``many`` marks those which repeat in the block itself."""
    order = np.lexsort((keys, route))
    keys, many, route = keys[order], many[order], route[order]
    starts = np.flatnonzero(np.r_[True, route[1:] != route[:-1]]) if len(keys) else np.empty(0, int)
    ends = np.r_[starts[1:], len(keys)]
    return pa.table(
        {
            "bucket": pa.array(route[starts].astype(np.int32)),
            "block": pa.array(np.full(len(starts), block, np.int32)),
            "keys": pa.array([keys[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            "many": pa.array([np.packbits(many[a:b]).tobytes() for a, b in zip(starts, ends)], pa.binary()),
        }
    )


def answer(crowd: int) -> Callable[[pa.Table], pa.Table]:
    """For the questions of one bucket: to each block, its keys that repeat anywhere.

    Keys held by more than ``crowd`` blocks are given apart, in ``crowded``.
    """

    def of(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("keys")]
        sizes = np.array([len(x) for x in keys])
        many = np.concatenate([np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=n) for x, n in zip(table.column("many"), sizes)])
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        found = every[order]
        starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        blocks = np.diff(np.r_[starts, len(found)])
        repeated = (blocks > 1) | (np.maximum.reduceat(many[order], starts) > 0)
        level = np.empty(len(every), np.uint8)
        level[order] = np.repeat(repeated * 1 + (blocks > crowd), blocks)
        parts = np.split(level, np.cumsum(sizes)[:-1])
        return pa.table(
            {
                "block": table.column("block"),
                "keys": pa.array([k[p == 1].tobytes() for k, p in zip(keys, parts)], pa.binary()),
                "crowded": pa.array([k[p == 2].tobytes() for k, p in zip(keys, parts)], pa.binary()),
            }
        )

    return of


def repeated_keys(asked: DataFrame, crowd: int = 1 << 30) -> DataFrame:
    """Answers to all ``asked`` rows: (block, keys, crowded)."""
    return asked.groupBy("bucket").applyInArrow(trimmed(answer(crowd)), ANSWERS)


def answered(table: pa.Table, column: str = "keys") -> np.ndarray:
    """All keys that came back to one block, sorted."""
    return np.sort(np.frombuffer(b"".join(table.column(column).to_pylist()), np.uint64))


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    at = np.searchsorted(known, values)
    at[at == len(known)] = 0
    return known[at] == values


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and which of them occur more than once."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
    return keys[starts], np.diff(np.r_[starts, len(keys)]) > 1


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edge = np.diff(np.r_[0, mask.astype(np.int8), 0])
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Positions of ``size`` that lie in a window of ``length`` at one of ``starts`` (a mask)."""
    count = np.zeros(size + 1, np.int32)
    at = np.flatnonzero(starts)
    count[at] += 1
    count[at + length] -= 1
    return np.cumsum(count[:size]) > 0
