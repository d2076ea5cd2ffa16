"""Pack tokenized documents into training sequences of a fixed length.

Each task packs its documents as they come, with a fixed number of open windows. The
end of a document goes to the open window that it fills best; where none has room, the
fullest one is topped up with the first part and emitted. Windows left at the end are
merged, and what remains leaves in sequences whose lengths are powers of two. So no
sequence needs padding, and memory is the open windows and one batch of texts.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.blocks import trimmed_batches
from tickframe.llm.prefix import Prefixes

SCHEMA = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary"
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_MARK = np.array([chr(b).isprintable() and not chr(b).isalnum() and b > 32 if b < 128 else False for b in range(256)])
_LETTER = np.array([b < 128 and chr(b).isalnum() for b in range(256)])


class WordTokenizer:
    """Token ids of whole texts, found word by word, each distinct word once.

    For tokenizers that drop white space and ignore ASCII case, and whose tokens don't
    span white space or the place between a letter and the marks that end a word. Texts
    that may spell special tokens are encoded as a whole.
    """

    def __init__(self, definition: str, most_words: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer, self.most_words = Tokenizer.from_str(definition), most_words
        self.forget()

    def forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids, self.first, self.used = np.empty(1 << 16, np.uint32), np.zeros(1, np.int64), 0

    def _learn(self, keys: np.ndarray, words: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        ids = [e.ids for e in encoded]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        total = int(sizes.sum())
        if self.used + total > len(self.ids):
            self.ids = np.r_[self.ids, np.empty(max(len(self.ids), total), np.uint32)]
        self.ids[self.used : self.used + total] = np.fromiter((i for x in ids for i in x), np.uint32, total)
        self.slots.update(zip(keys.tolist(), range(len(self.first) - 1, len(self.first) - 1 + len(ids))))
        self.first = np.r_[self.first, self.used + np.cumsum(sizes)]
        self.used += total

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text."""
        special = [i for i, t in enumerate(texts) if b"<|" in t]
        text = np.frombuffer(b"\n".join(b"" if b"<|" in t else t for t in texts) + b"\n", np.uint8)
        text = text + (((text >= 65) & (text <= 90)) * np.uint8(32))
        ends = np.cumsum([len(t) + 1 if b"<|" not in t else 1 for t in texts])
        space, here = _SPACE[text], np.arange(len(text), dtype=np.int64)
        first = np.flatnonzero(~space & np.r_[True, space[:-1]])
        after = np.flatnonzero(space & np.r_[False, ~space[:-1]])
        # Marks at the end of a word are a piece of their own, if a letter stands before them.
        cut = np.maximum.accumulate(np.where(_MARK[text], -1, here))[after - 1] + 1
        last = text[cut - 1]
        latin = (text[cut - 2] == 0xC3) & (last != 0x97) & (last != 0xB7)
        cut = np.where((cut > first) & (_LETTER[last] | latin), cut, after)
        starts, stops = np.stack([first, cut], 1).ravel(), np.stack([cut, after], 1).ravel()
        full = stops > starts
        starts, stops = starts[full], stops[full]
        keys, where, piece = np.unique(Prefixes(text).piece(starts, stops), return_index=True, return_inverse=True)
        if len(self.slots) > self.most_words:
            self.forget()
        new = np.flatnonzero([k not in self.slots for k in keys.tolist()])
        if len(new):
            raw = text.tobytes()
            self._learn(keys[new], [raw[a:b] for a, b in zip(starts[where[new]].tolist(), stops[where[new]].tolist())])
        slot = np.fromiter(map(self.slots.__getitem__, keys.tolist()), np.int64, len(keys))[piece]
        begin, size = self.first[slot], self.first[slot + 1] - self.first[slot]
        done = np.r_[0, np.cumsum(size)]
        ids = self.ids[np.repeat(begin - done[:-1], size) + np.arange(done[-1])]
        out = np.split(ids, done[np.searchsorted(starts, ends)][:-1])
        for i in special:
            out[i] = np.array(self.tokenizer.encode(texts[i].decode(), add_special_tokens=False).ids, np.uint32)
        return out


class Packer:
    """Windows that are open at one time; ``add`` and ``close`` return the pieces of finished ones."""

    def __init__(self, size: int, open_windows: int, first_id: int):
        self.size, self.most, self.next_id = size, open_windows, first_id
        self.room: list[tuple[int, int]] = []  # free tokens and number of each open window, in order
        self.held: dict[int, list[tuple]] = {}
        self.opened = 0

    def _emit(self, parts: list[tuple]) -> list[tuple]:
        """(document, start, ids) parts of one sequence, with its id and their offsets."""
        out, offset = [], 0
        for doc, start, ids in parts:
            out.append((doc, start, ids, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1
        return out

    def add(self, doc: tuple, ids: np.ndarray) -> list[tuple]:
        done, start = [], 0
        while len(ids) - start >= self.size:
            done += self._emit([(doc, start, ids[start : start + self.size])])
            start += self.size
        rest = len(ids) - start
        if not rest:
            return done
        best = bisect_left(self.room, (rest, -1))
        if best == len(self.room) and len(self.room) == self.most:  # full house: top up the fullest
            free, window = self.room.pop(0)
            done += self._emit(self.held.pop(window) + [(doc, start, ids[start : start + free])])
            start, rest = start + free, rest - free
            best = len(self.room)
        if best < len(self.room):
            free, window = self.room.pop(best)
        else:
            free, window = self.size, self.opened
            self.held[window] = []
            self.opened += 1
        self.held[window].append((doc, start, ids[start:]))
        if free == rest:
            done += self._emit(self.held.pop(window))
        else:
            insort(self.room, (free - rest, window))
        return done

    def close(self) -> list[tuple]:
        """Merge what is open; the last tokens leave at lengths that are powers of two."""
        parts = [p for _, window in self.room for p in self.held[window]]
        left, done = sum(len(ids) for _, _, ids in parts), []
        while left:
            size = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            taken, need = [], size
            while need:
                doc, start, ids = parts.pop(0)
                taken.append((doc, start, ids[:need]))
                if len(ids) > need:
                    parts.insert(0, (doc, start + need, ids[need:]))
                need -= len(taken[-1][2])
            done += self._emit(taken)
            left -= size
        self.room, self.held = [], {}
        return done


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, end_id: int = 1, open_windows: int = 64
) -> DataFrame:
    """Pieces of documents and their places in sequences of ``size`` tokens.

    A document is its token ids and ``end_id``; a null or empty text is ``end_id`` alone.
    Columns: the id, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and ``tokens`` (ids as
    little-endian unsigned 32-bit numbers). Every id lies in exactly one piece; offsets of
    a sequence leave no gap. Repeated rows are packed each. ``tokenizer_file`` is read by the
    driver; see ``WordTokenizer`` for the kind of tokenizer.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").cast("binary").alias("text"))
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {SCHEMA}"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        packer = Packer(size, open_windows, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], np.uint32)

        def table(pieces: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*pieces))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([d[0] for d in columns[0]], kind),
                    pa.array(columns[1], pa.int64()),
                    pa.array([len(x) for x in columns[2]], pa.int64()),
                    pa.array([d[1] for d in columns[0]], pa.int64()),
                    pa.array(columns[3], pa.int64()),
                    pa.array(columns[4], pa.int64()),
                    pa.array([x.astype("<u4").tobytes() for x in columns[2]], pa.binary()),
                ],
                names=[id_col, *(c.split()[0] for c in SCHEMA.split(", "))],
            )

        kind = pa.int64()
        for batch in batches:
            kind = batch.schema.types[0]
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            at = 0
            while at < len(ids):  # about 1 MB of text at a time
                group, held = [], 0
                while at + len(group) < len(ids) and held < 1 << 20:
                    group.append(texts[at + len(group)].as_py() or b"")
                    held += len(group[-1])
                done = []
                for doc, tokens in zip(ids[at : at + len(group)], tokenizer.encode(group)):
                    tokens = np.r_[tokens, end]
                    done += packer.add((doc, len(tokens)), tokens)
                at += len(group)
                if done:
                    yield table(done, kind)
        if done := packer.close():
            yield table(done, kind)

    return rows.mapInArrow(trimmed_batches(pack), schema)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece lies, and a checksum of its ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
