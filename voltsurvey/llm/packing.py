"""Packing of tokenised documents into training sequences of one length.

Documents are packed best fit decreasing: the longest first, each into the
open sequence with the least room that still holds it.  A segment tree over
the amounts of room finds that sequence.  Documents longer than a sequence are
cut into whole sequences and a rest, so no token is lost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from voltsurvey.llm.bpe import TextEncoder, parts, special_id, tokenizer_json
from voltsurvey.llm.staging import read

SEQUENCE_TOKENS = 2048
GROUP_TOKENS = 4_000_000  # documents that a task packs together

PACKED = ("ids array<int>, positions array<int>, segment_ends array<int>, "
          "doc_ids array<long>, doc_starts array<int>")


class OpenSequences:
    """Sequences by the room they have left, with the tightest fit in O(log room)."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)  # a node holds the number of sequences below it
        self.by_room: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._change(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the sequence with the least room of at least ``size``."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.by_room[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(sizes: np.ndarray, length: int) -> np.ndarray:
    """The sequence, from 0, that each piece of 1 to ``length`` tokens goes to."""
    opened, sequences = OpenSequences(length), np.empty(len(sizes), np.int64)
    n = 0
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        sequence, room = opened.take(size) or (n, length)
        n += sequence == n
        sequences[piece] = sequence
        if room > size:
            opened.add(sequence, room - size)
    return sequences


def pieces_of(counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start in the document, and size of pieces of at most ``length`` tokens."""
    pieces = -(-counts // length)
    doc = np.repeat(np.arange(len(counts)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
    return doc, start, np.minimum(counts[doc] - start, length)


def pack_group(doc_ids: pa.Array, ids: pa.ListArray, length: int, pad_id: int) -> pa.RecordBatch:
    """One row for each sequence of a group of documents."""
    offsets = ids.offsets.to_numpy().astype(np.int64)
    tokens, offsets = ids.flatten().to_numpy(), offsets - offsets[0]
    doc, start, size = pieces_of(np.diff(offsets), length)
    sequence = best_fit_decreasing(size, length)
    order = np.argsort(sequence, kind="stable")
    doc, start, size, sequence = doc[order], start[order], size[order], sequence[order]
    n = int(sequence[-1]) + 1 if len(sequence) else 0
    first = np.searchsorted(sequence, np.arange(n + 1))  # each sequence's first piece
    end = np.cumsum(size)
    end -= np.concatenate([[0], end])[first[sequence]]
    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    to = np.repeat(sequence * length + end - size, size) + inside
    packed, positions = np.full(n * length, pad_id, np.int32), np.zeros(n * length, np.int32)
    packed[to] = tokens[np.repeat(offsets[doc] + start, size) + inside]
    positions[to] = inside
    rows, pieces = pa.array(np.arange(n + 1) * length, pa.int32()), pa.array(first, pa.int32())
    return pa.RecordBatch.from_arrays([
        pa.ListArray.from_arrays(rows, pa.array(packed)), pa.ListArray.from_arrays(rows, pa.array(positions)),
        pa.ListArray.from_arrays(pieces, pa.array(end, pa.int32())), pa.ListArray.from_arrays(pieces, doc_ids.take(pa.array(doc))),
        pa.ListArray.from_arrays(pieces, pa.array(start, pa.int32())),
    ], ["ids", "positions", "segment_ends", "doc_ids", "doc_starts"])


def packed_groups(batches: Iterator[pa.RecordBatch], end_id: int, length: int) -> Iterator[pa.RecordBatch]:
    """Pack (doc_id, ids) in groups of about GROUP_TOKENS tokens."""
    def whole(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = pa.concat_arrays([b["ids"] for b in waiting]).fill_null([])
        offsets = ids.offsets.to_numpy().astype(np.int64)
        closed = pa.array(np.insert(ids.flatten().to_numpy(), offsets[1:] - offsets[0], end_id))
        bounds = pa.array(offsets - offsets[0] + np.arange(len(offsets)), pa.int32())
        return pack_group(pa.concat_arrays([b["doc_id"] for b in waiting]), pa.ListArray.from_arrays(bounds, closed), length, end_id)

    waiting, tokens = [], 0
    for batch in batches:
        for k in range(0, batch.num_rows, 1000):
            waiting.append(batch.slice(k, 1000))
            tokens += len(waiting[-1]["ids"].flatten())
            if tokens >= GROUP_TOKENS:
                yield whole(waiting)
                waiting, tokens = [], 0
    if waiting:
        yield whole(waiting)


def pack(coded: DataFrame, end_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack (doc_id, ids) into sequences of ``length`` tokens.

    ``end_id`` closes each document, also one without tokens, and fills what a
    sequence has left.  Returns, for each sequence, its ids; their positions,
    which start again at 0 with each segment; the cumulative segment lengths;
    and each segment's document and start therein.  Tasks pack groups of
    documents on their own, so nothing is shuffled.  Ids of documents are whole
    numbers or null.
    """
    return coded.select("doc_id", "ids").mapInArrow(lambda batches: packed_groups(batches, end_id, length), PACKED)


def pack_texts(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode (doc_id, text) and pack the ids, as ``pack`` does, in one step.

    ``tokenizer`` is the content of its file; its special token ends documents.
    """
    end_id = special_id(tokenizer)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        coded = (pa.RecordBatch.from_arrays([part["doc_id"], encoder.ids(part["text"])], ["doc_id", "ids"]) for batch in batches for part in parts([batch]))
        return packed_groups(coded, end_id, length)

    return docs.select("doc_id", "text").mapInArrow(packed, PACKED)


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents as packed training sequences of 2,048 tokens."""
    return pack_texts(read(spark, folder, "documents"), tokenizer_json(tokenizer_path))
