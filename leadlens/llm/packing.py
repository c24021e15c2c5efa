"""Best-fit decreasing packing of tokenised documents into sequences of one length.

The outcome of best-fit decreasing depends only on how many pieces there are of each
length, and there are no more lengths than a sequence has tokens.  Spark counts the
pieces per length, the packing is worked out on these counts, and each piece finds its
sequence by its rank among the pieces of its length.  So the packing is that of one
global run, yet no task or driver ever holds the pieces.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.llm.bpe import KnownPieces, by_piece, encoder
from leadlens.session import cut_lineage

_ids: dict[int, KnownPieces] = {}  # by tokenizer, words this task has encoded


def token_pieces(text: Column | str, definition: str, capacity: int, end_id: int = 0) -> Column:
    """Array of (start, length, ids_crc32): a text's ids and ``end_id``, cut only where longer than ``capacity``.

    Null and empty texts have one piece, which holds ``end_id`` alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("array<struct<start: bigint, length: bigint, ids_crc32: bigint>>")
    def cut(texts: pa.Array) -> pa.Array:
        bpe = encoder(definition)
        known = _ids.setdefault(hash(definition), KnownPieces())

        def encode(words: list[str]) -> list[bytes]:
            ids, bounds = bpe.encode(words)
            data, at = ids.astype("<u4").tobytes(), (bounds * 4).tolist()
            return [data[a:b] for a, b in zip(at, at[1:])]

        starts, lengths, sums, ends = [], [], [], [0]
        for found in by_piece((t.as_py() for t in texts), bpe, known, encode):
            ids = b"".join(found) + end
            for start in range(0, len(ids), 4 * capacity):
                part = ids[start : start + 4 * capacity]
                starts.append(start // 4)
                lengths.append(len(part) // 4)
                sums.append(zlib.crc32(part))
            ends.append(len(starts))
        rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (starts, lengths, sums)], ["start", "length", "ids_crc32"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return cut(text)


class OpenCapacities:
    """Segment tree over remaining capacities that knows which ones have open sequences."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.full = [False] * (2 * self.size)

    def mark(self, capacity: int, is_open: bool) -> None:
        node = capacity + self.size
        self.full[node] = is_open
        while node > 1:
            node //= 2
            self.full[node] = self.full[2 * node] or self.full[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest capacity of at least ``length`` with an open sequence."""
        node = length + self.size
        while not self.full[node]:
            while node % 2:  # a right child: go up until there is a subtree to the right
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.size:
            node = 2 * node if self.full[2 * node] else 2 * node + 1
        return node - self.size


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over ``counts`` pieces of each length.

    Returns rows (length, first rank, pieces, first sequence, offset): piece ``first rank + i``
    of that length goes to sequence ``first sequence + i`` at ``offset``.  Best fit keeps
    filling the sequence it has just put a piece in while pieces of that length still
    fit, so equal pieces are dealt out to equal sequences in one step.
    """
    groups: dict[int, list[tuple[int, int]]] = {}  # by remaining capacity: runs (first sequence, how many)
    tree, runs, opened = OpenCapacities(capacity), [], 0

    def release(left: int, first: int, n: int) -> None:
        if n and left:
            groups.setdefault(left, []).append((first, n))
            tree.mark(left, True)

    for length in sorted(counts, reverse=True):
        rank, todo = 0, counts[length]
        while todo:
            left = tree.tightest(length)
            if left is None:
                left, each = capacity, capacity // length
                first, n = opened, -(-todo // each)
                opened += n
            else:
                each = left // length
                first, n = groups[left].pop()
                used = min(n, -(-todo // each))
                if used < n:
                    groups[left].append((first + used, n - used))
                elif not groups[left]:
                    tree.mark(left, False)
                n = used
            full, rest = divmod(min(todo, n * each), each)
            for layer in range(each):
                if here := full + (layer < rest):
                    runs.append((length, rank, here, first, capacity - left + layer * length))
                    rank, todo = rank + here, todo - here
            release(left - each * length, first, full)
            release(left - rest * length, first + full, int(rest > 0))
    return np.array(runs, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, definition: str, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every piece of every document; one row per piece.

    ``piece`` numbers a document's pieces from 0, ``start`` counts the ids before it,
    ``sequence_id`` and ``offset`` say where it lies.  Repeated and null ids are packed
    like any others; an empty table gives an empty one.
    """
    cut = docs.select(F.col(id_column).alias("doc_id"), token_pieces(F.col(text_column), definition, capacity).alias("pieces"))
    # every document has a piece; the outer form spares a filter that would encode all texts twice
    pieces = cut_lineage(cut.select("doc_id", F.posexplode_outer("pieces").alias("piece", "p")).select("doc_id", "piece", "p.*"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    runs = plan_sequences(counts, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]

    # The rank within a length is counted in slots, so that no task gets all pieces of one length.
    slots = 64 + sum(counts.values()) // 1_000_000
    return _placed(pieces.withColumn("slot", F.monotonically_increasing_id() % slots), runs)


def _placed(pieces: DataFrame, runs: np.ndarray) -> DataFrame:
    before = (
        pieces.groupBy("length", "slot")
        .agg(F.count("*").alias("n"))
        .select("length", "slot", (F.sum("n").over(Window.partitionBy("length").orderBy("slot")) - F.col("n")).alias("before"))
    )
    within = F.row_number().over(Window.partitionBy("length", "slot").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("within", within).join(before, ["length", "slot"])
    rank_bits = 44
    firsts = runs[:, 0] << rank_bits | runs[:, 1]

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = np.asarray(length), np.asarray(rank)
        run = runs[np.searchsorted(firsts, length << rank_bits | rank, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])], ["sequence_id", "offset"])

    placed = ranked.withColumn("at", place("length", F.col("within") + F.col("before")))
    return placed.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
