"""Packing tokenised documents into sequences of a fixed length, by best fit in a tree of tasks.

Pieces are dealt into groups of bounded size. Each group packs its pieces by best fit, largest first, and
emits the sequences that are nearly full. What is left goes on as items of their own: the groups are merged, a
few at a time, and pack their underfull sequences by best fit again, until one group remains. After a round no
two sequences of a group fit together, so at most one of them is half empty. Later rounds can only place such
small ones, each into one other, and a group therefore hands on its emptiest sequences, as many as the tree has
groups, and is done with the others.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagescope.llm.batches import text_slices
from usagescope.llm.tokens import SPECIAL, encoder
from usagescope.sources.storage import checkpoint_root

LENGTH = 1024
#: Token that ends every document.
END = 2
#: Pieces that one task packs at once.
GROUP = 100_000
#: Groups that are merged into one in each round.
FAN_IN = 8
#: A sequence with no more free places than this is done.
NEARLY_FULL = LENGTH // 128

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(ids: bytes, length: int = LENGTH) -> list[tuple[int, int, int, int]]:
    """Pieces (number, start, length, checksum) of at most `length` ids of 4 bytes; only the first may be shorter."""
    n = len(ids) // 4
    ends = range(n % length or length, n + 1, length)
    return [(k, i, j - i, crc32(ids[4 * i : 4 * j])) for k, (i, j) in enumerate(zip([0, *ends[:-1]], ends, strict=True))]


def cut_documents(docs: DataFrame, ranks: bytes, length: int = LENGTH) -> DataFrame:
    """The token pieces of each row of `docs` (doc_id, text): doc_id, piece, start, length and ids_crc32.

    `ranks` is the content of the vocabulary's rank file. Names of special tokens in a text count as these tokens.
    A null text is empty and has the end token alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(shared.value).encode, END.to_bytes(4, "little")
        for batch in batches:
            for part in text_slices(batch, "text"):
                pieces = [cut(encode(t or "", SPECIAL) + end, length) for t in part.column("text").to_pylist()]
                rows = pa.array(np.repeat(np.arange(len(pieces)), [len(p) for p in pieces]))
                number, start, size, crc = zip(*(x for p in pieces for x in p), strict=True)
                columns = [part.column("doc_id").take(rows), pa.array(number, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, size, crc))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _PIECES)


def best_fit(sizes: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put items, largest first, each where it leaves the least room. Returns each item's bin and place, and the bins' sizes."""
    into, place, filled = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    rooms: list[int] = []  # free places that some open bin has, sorted
    bins: dict[int, list[int]] = {}
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            k = bins[room].pop()
            if not bins[room]:
                del bins[room], rooms[at]
        else:
            k, room = len(filled), length
            filled.append(0)
        into[i], place[i] = k, filled[k]
        filled[k] += size
        if left := room - size:
            if left not in bins:
                insort(rooms, left)
                bins[left] = []
            bins[left].append(k)
    return into, place, np.array(filled, np.int64)


def _pack_pieces(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if batches:
            table = pa.Table.from_batches(batches)
            into, place, filled = best_fit(table["length"].to_numpy(), length)
            group = table["part"].to_numpy() << 32
            table = table.drop_columns(["part"])
            for name, column in (("bin", group + into), ("offset", place), ("filled", filled[into])):
                table = table.append_column(name, pa.array(column))
            yield from table.to_batches()

    return run


def _merge_bins(length: int, keep: int, last: bool):
    """Pack underfull bins as items; `members` lists the first round's bins with their places in the merged one."""

    def run(table: pa.Table) -> pa.Table:
        into, place, filled = best_fit(table["filled"].to_numpy(), length)
        members: list[list[dict]] = [[] for _ in filled]
        for k, shift, inside in zip(into.tolist(), place.tolist(), table["members"].to_pylist(), strict=True):
            members[k] += [{"bin": m["bin"], "shift": m["shift"] + shift} for m in inside]
        done = (filled >= length - NEARLY_FULL) | last
        waiting = np.flatnonzero(~done)
        done[waiting[np.argsort(filled[waiting], kind="stable")][keep:]] = True
        group = pa.array(np.full(len(filled), table["group"][0].as_py() // FAN_IN))
        kind = table.schema.field("members").type
        return pa.table({"group": group, "filled": filled, "members": pa.array(members, kind), "done": done})

    return run


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """`pieces` (length, and other columns) with `sequence_id` and `offset`, in as few sequences as best fit finds.

    Pieces are at most `length` long; the places of a sequence are filled from 0 without gaps.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = max(1, -(-pieces.count() // GROUP))
    dealt = pieces.repartition(groups).withColumn("part", F.spark_partition_id().cast("long"))
    schema = T.StructType([*pieces.schema.fields, *(T.StructField(c, T.LongType()) for c in ("bin", "offset", "filled"))])
    packed = dealt.mapInArrow(_pack_pieces(length), schema).checkpoint()

    # Of each group's bins that are not nearly full, the emptiest go on.
    part = F.shiftright("bin", 32)
    open_bins = packed.where(F.col("filled") < length - NEARLY_FULL).groupBy("bin").agg(F.first("filled").alias("filled"))
    rank = F.row_number().over(Window.partitionBy(part).orderBy("filled", "bin"))
    waiting = open_bins.withColumn("rank", rank).where(F.col("rank") <= groups).select(
        part.alias("group"), "filled", F.array(F.struct("bin", F.lit(0).cast("long").alias("shift"))).alias("members"), F.lit(False).alias("done")
    )
    merged = []
    while groups > 1:
        last = groups <= FAN_IN
        merge = _merge_bins(length, groups, last)
        waiting = waiting.groupBy(F.floor(F.col("group") / FAN_IN).alias("_to")).applyInArrow(merge, waiting.schema).checkpoint()
        merged.append(waiting.where("done"))
        waiting, groups = waiting.where("not done"), -(-groups // FAN_IN)
    if not merged:
        return packed.withColumnRenamed("bin", "sequence_id").drop("filled")
    moved = merged[0]
    for more in merged[1:]:
        moved = moved.unionByName(more)
    # A merged sequence takes the number of the first bin in it.
    moved = moved.select(F.col("members")[0]["bin"].alias("sequence_id"), F.explode("members").alias("m")).select("sequence_id", "m.bin", "m.shift")
    found = packed.join(moved, "bin", "left")
    return found.select(
        *pieces.columns,
        F.coalesce("sequence_id", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )
