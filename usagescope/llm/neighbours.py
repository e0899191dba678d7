"""Nearest neighbours by a permutation index.

A vector is represented by the order in which it sees a set of pivots, nearest first. It is posted in the
inverted files of its first few pivots. A query reads the files of many more of its own first pivots, ranks what
each file holds by footrule distance (how far the pivots stand from their places in the query's order) and
compares the nearest share of it by true inner products. Queries are few and vectors many, so reading widely
costs less than posting widely.

Pivots are a sample of the vectors whose size follows the square root of their number, so files and pivots
grow alike. Files of pivots that lie near each other stand on one shelf, which a task searches as a whole: a
vector is sent there once, and so is a query. A file that is too large for a shelf is cut into blocks for
several tasks, as are the queries that read it. Equal vectors are posted once with their smallest ids, since no
more of them can be in a result. A query whose files hold too few vectors for a full result is compared with all.

How many files are written and read, and what share of a file is compared, follow from the table itself: some
queries are compared with all vectors, and the index is widened until it would find enough of their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagescope.sources.storage import checkpoint_root

#: Pivots for each root of the number of vectors, and their largest number: what is sent to all executors stays bounded.
PIVOTS_PER_ROOT = 1
MOST_PIVOTS = 16_384
#: Nearest pivots whose order represents a vector.
ORDERED = 64
#: Files that a vector is posted in and files that a query reads, narrowest first.
WIDTHS = ((3, 16), (3, 64), (8, 64), (64, 64))
#: Shares of a file that are compared exactly with a query, least first, and the number that is compared at least.
RERANKED = (0.2, 0.3, 0.4, 0.6, 0.8, 1.0)
RERANKED_LEAST = 100
#: Share of the true neighbours that the index has to find for so many trial queries; a little above the promised 0.9.
RECALL = 0.92
TRIALS = 100
#: Components of all vectors on a shelf, and of all queries that a task compares with them.
SHELF = 3_200_000
#: Places of pivots in orders that are held in memory at once.
_PLACES = 32_000_000


def permutations(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The `prefix` pivots with the largest inner products, largest first; ties to the smaller pivot."""
    products = vectors @ pivots.T
    prefix = min(prefix, len(pivots))
    near = np.sort(np.argpartition(-products, prefix - 1, axis=1)[:, :prefix], axis=1)
    order = np.argsort(-np.take_along_axis(products, near, axis=1), axis=1, kind="stable")
    return np.take_along_axis(near, order, axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _orders(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int16).reshape(len(column), -1)


def footrule(orders: np.ndarray, queries: np.ndarray, pivots: int) -> np.ndarray:
    """Distance of each query's order from each of `orders`; a pivot outside an order stands right behind it."""
    size = orders.shape[1]
    out = np.full((len(queries), len(orders)), size * (size + 1) // 2, np.int32)
    step = max(1, _PLACES // pivots)
    for at in range(0, len(orders), step):
        part = orders[at : at + step]
        places = np.full((pivots, len(part)), size, np.int16)
        np.put_along_axis(places, part.T, np.arange(size, dtype=np.int16)[:, None], axis=0)
        for k, column in enumerate(queries.T):
            # What the pivot adds by its place in both, less what it would add if the query lacked it.
            seen = places[column]
            out[:, at : at + step] += np.abs(seen - k) - (size - seen)
    return out


def _shelves(pivots: np.ndarray, sizes: np.ndarray, most: int) -> np.ndarray:
    """The shelf of each pivot's file: near pivots together, at most `most` postings on each unless one file has more."""
    shelf, shelves = np.zeros(len(pivots), np.int32), 0
    waiting = [np.arange(len(pivots))]
    while waiting:
        group = waiting.pop()
        if len(group) == 1 or sizes[group].sum() <= most:
            shelf[group] = shelves
            shelves += 1
            continue
        # Cut between two pivots that are far apart, so that both sides hold about half of the postings.
        one = pivots[group[np.argmin(pivots[group] @ pivots[group[0]])]]
        other = pivots[group[np.argmin(pivots[group] @ one)]]
        group = group[np.argsort(pivots[group] @ (one - other), kind="stable")]
        upto = np.cumsum(sizes[group])
        cut = min(max(1, int(np.searchsorted(upto, upto[-1] / 2))), len(group) - 1)
        waiting += [group[:cut], group[cut:]]
    return shelf


def _search(k: int, share: float, posted: int, read: int, shelf_of: Broadcast | None):
    """Searches a shelf for the k nearest vectors of each query; with a share of 1 all of its vectors are compared."""

    def run(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy(zero_copy_only=False).astype(bool)
        stored, queries = table.filter(pa.array(~asks)), table.filter(pa.array(asks))
        ids, asked = stored["id"].to_numpy(), queries["id"].to_numpy()
        found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
        if len(ids) and len(asked):
            vectors, wanted = _matrix(stored["vector"], np.float64), _matrix(queries["vector"], np.float64)
            orders, wanted_orders = _orders(stored["order"]), _orders(queries["order"])
            known, numbered = np.unique(np.concatenate([orders, wanted_orders]), return_inverse=True)
            numbered = numbered.reshape(-1, orders.shape[1]).astype(np.int32)
            orders, wanted_orders = numbered[: len(ids)], numbered[len(ids) :]
            files = np.flatnonzero(shelf_of.value == table["shelf"][0].as_py()) if share < 1 else ()
            numbers = np.searchsorted(known, np.intersect1d(files, known))
            on_file = [np.flatnonzero((orders[:, :posted] == f).any(axis=1)) for f in numbers]
            step = max(1, 16_000_000 // len(ids))
            for at in range(0, len(asked), step):
                part = wanted_orders[at : at + step]
                near: list[list[np.ndarray]] = [[] for _ in part]
                for f, rows in zip(numbers, on_file, strict=True):
                    readers = np.flatnonzero((part[:, :read] == f).any(axis=1))
                    reranked = max(RERANKED_LEAST, int(share * len(rows)))
                    if len(rows) <= reranked:
                        for q in readers:
                            near[q].append(rows)
                    elif len(readers):
                        away = footrule(orders[rows], part[readers], len(known))
                        for q, best in zip(readers, np.argpartition(away, reranked, axis=1)[:, :reranked], strict=True):
                            near[q].append(rows[best])
                for q, lists in enumerate(near, at):
                    if share < 1 and not lists:
                        continue
                    rows = np.unique(np.concatenate(lists)) if share < 1 else np.arange(len(ids))
                    scores = vectors[rows] @ wanted[q]
                    best = np.lexsort((ids[rows], -scores))[:k]
                    found.append((np.full(len(best), asked[q]), ids[rows][best], scores[best]))
        query, vector, score = map(np.concatenate, zip(*found, strict=True))
        return pa.table({"query": query, "id": vector, "score": score})

    return run


def _true_neighbours(ordered: DataFrame, trials: pa.Table, k: int) -> pa.Table:
    """The k nearest vectors of each trial query besides itself: number of the query, and the vector's order."""
    shared = ordered.sparkSession.sparkContext.broadcast((trials["id"].to_numpy(), _matrix(trials["vector"], np.float64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, wanted = shared.value
        for batch in batches:
            if batch.num_rows:
                own = batch.column("id").to_numpy()
                scores = np.where(own == ids[:, None], -np.inf, wanted @ _matrix(batch.column("vector"), np.float64).T)
                near = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                rows = pa.array(near.ravel())
                number, score = np.repeat(np.arange(len(ids)), near.shape[1]), np.take_along_axis(scores, near, axis=1).ravel()
                yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(score), batch.column("id").take(rows), batch.column("order").take(rows)], names=["trial", "score", "id", "order"])

    found = ordered.select("id", "vector", "order").mapInArrow(run, "trial long, score double, id long, order binary")
    nth = F.row_number().over(Window.partitionBy("trial").orderBy(F.desc("score"), "id"))
    return found.where("score > double('-inf')").withColumn("nth", nth).where(F.col("nth") <= k).select("trial", "order").toArrow()


def _width(ordered: DataFrame, pivots: int, k: int) -> tuple[int, int, float] | None:
    """The least files written and read, and share of them, that find enough neighbours of the trial queries, if any do."""
    trials = ordered.where("asks = 1").orderBy(F.xxhash64("id", F.lit("trial")), "id").limit(TRIALS).select("id", "vector", "order").toArrow()
    true = _true_neighbours(ordered, trials, k) if len(trials) else trials
    if not len(true):
        return *WIDTHS[0], RERANKED[0]
    asked, near, trial = _orders(trials["order"]), _orders(true["order"]), true["trial"].to_numpy()
    away = np.array([footrule(near[i : i + 1], asked[t : t + 1], pivots)[0, 0] for i, t in enumerate(trial)])
    shared = ordered.sparkSession.sparkContext.broadcast((asked, trial, away))
    for posted, read in WIDTHS:
        # For each neighbour and file of its query: vectors of the file that are ranked before it, and all of them.
        def ranks(batches: Iterator[pa.RecordBatch], posted: int = posted, read: int = read) -> Iterator[pa.RecordBatch]:
            asked, trial, away = shared.value
            files = min(read, asked.shape[1])
            farthest = asked.shape[1] * (asked.shape[1] + 1)
            counts = np.zeros((2, len(trial), files), np.int64)
            for batch in batches:
                if batch.num_rows:
                    orders = _orders(batch.column("order"))
                    distances = footrule(orders, asked, pivots)
                    for t, query in enumerate(asked):
                        number = np.full(pivots, files)
                        number[query[:files]] = np.arange(files)
                        file = number[orders[:, :posted]]
                        cell = file * (farthest + 1) + distances[t][:, None]
                        upto = np.bincount(cell.ravel(), minlength=(files + 1) * (farthest + 1)).reshape(files + 1, -1)[:files].cumsum(axis=1)
                        at = np.flatnonzero(trial == t)
                        counts[0, at] += upto[:, away[at]].T
                        counts[1, at] += upto[:, -1]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(counts.size)), pa.array(counts.ravel())], names=["cell", "n"])

        summed = ordered.select("order").mapInArrow(ranks, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toArrow()
        rank, size = summed["n"].to_numpy().reshape(2, len(trial), -1)
        files = rank.shape[1]
        common = (asked[trial][:, :files, None] == near[:, None, :posted]).any(axis=2)
        for share in RERANKED:
            if (common & (rank <= np.maximum(RERANKED_LEAST, share * size))).any(axis=1).mean() >= RECALL:
                return posted, read, share
    return None


def _usable(vectors: DataFrame) -> DataFrame:
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0))


def _postings(ordered: DataFrame, pivots: int, posted: int, read: int) -> np.ndarray:
    """For each pivot the number of vectors that are posted in its file, and of queries that read it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, pivots), np.int64)
        for batch in batches:
            if batch.num_rows:
                orders = _orders(batch.column("order"))
                counts[0] += np.bincount(orders[:, :posted].ravel(), minlength=pivots)
                counts[1] += np.bincount(orders[batch.column("asks").to_numpy() == 1, :read].ravel(), minlength=pivots)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(counts.size)), pa.array(counts.ravel())], names=["cell", "n"])

    summed = ordered.select("order", "asks").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    return summed.orderBy("cell").toArrow()["n"].to_numpy().reshape(2, -1)


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 20) -> DataFrame:
    """For each row of `vectors` (vec_id, embedding) that `is_query` picks, the k nearest of the other rows.

    Columns: query_id, rank from 1, vec_id and score, the inner product in double precision; ties go to the
    smaller vec_id. Rows without an id, zero vectors and vectors with null or non-finite components take no
    part, nor do vectors of another length than most have. Of repeated ids one row counts.
    """
    session = vectors.sparkSession
    checkpoint_root(session)
    usable = _usable(vectors)
    usual = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if not usual:
        return session.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = usable.where(F.size("embedding") == usual["length"]).select("vec_id", F.col("embedding").alias("vector"), is_query.cast("int").alias("asks"))
    pivots = min(MOST_PIVOTS, max(16, PIVOTS_PER_ROOT * isqrt(usual["count"])))
    sample = rows.orderBy(F.xxhash64("vec_id", F.lit("pivot")), "vec_id", "vector").select("vector").limit(pivots).toArrow()
    if not vectors.groupBy("vec_id").count().where("vec_id is not null and count > 1").isEmpty():
        rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))

    # One row for each distinct vector: its smallest ids, and whether any row searches for its neighbours.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = rows.withColumn("nth", first).where(F.col("nth") <= k + 1)
    members = few.groupBy("vector").agg(F.min("vec_id").alias("id"), F.array_sort(F.collect_list("vec_id")).alias("ids"))
    asked = rows.where("asks = 1").select("vector", F.lit(1).cast("long").alias("asks")).distinct()
    distinct = members.join(asked, "vector", "left").select("id", "ids", "vector", F.coalesce("asks", F.lit(0)).alias("asks"))

    centres = np.unique(_matrix(sample["vector"], np.float32), axis=0)
    shared = session.sparkContext.broadcast(centres)
    schema = T.StructType([*distinct.schema.fields, T.StructField("order", T.BinaryType())])

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = permutations(_matrix(batch.column("vector"), np.float32), shared.value, ORDERED).astype(np.int16)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([o.tobytes() for o in near])], names=schema.names)

    ordered = distinct.mapInArrow(order, schema).checkpoint()
    count, queries = ordered.agg(F.count("*"), F.sum("asks")).first()
    block = max(1, SHELF // usual["length"])

    def search(dealt: DataFrame, share: float, posted: int = 0, read: int = 0, shelf_of: Broadcast | None = None) -> DataFrame:
        """`dealt` has a row for each vector and query of a shelf, with the numbers of blocks that both are cut into."""
        own, other = F.col("vector_blocks"), F.col("query_blocks")
        mine = F.pmod(F.xxhash64("id"), F.when(F.col("asks"), other).otherwise(own))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("asks"), own).otherwise(other) - 1))
        cut = dealt.withColumns({"mine": mine, "every": every}).withColumns(
            {"vector_block": F.when(F.col("asks"), F.col("every")).otherwise(F.col("mine")), "query_block": F.when(F.col("asks"), F.col("mine")).otherwise(F.col("every"))}
        )
        kept = cut.select("shelf", "vector_block", "query_block", "id", "vector", "order", "asks")
        return kept.groupBy("shelf", "vector_block", "query_block").applyInArrow(_search(k + 1, share, posted, read, shelf_of), "query long, id long, score double")

    def search_shelves(posted: int, read: int, share: float) -> DataFrame:
        sizes = _postings(ordered, len(centres), posted, read)
        shelf_of = _shelves(centres, sizes[0], block)
        shelves = []
        for shelf in range(shelf_of.max() + 1):
            stored, asking = sizes[:, shelf_of == shelf].sum(axis=1).tolist()
            shelves.append((shelf, max(1, -(-stored // block)), max(1, -(-min(asking, queries) // block))))
        where = session.sparkContext.broadcast(shelf_of)

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, 1000):
                    batch = whole.slice(at, 1000)
                    on = where.value[_orders(batch.column("order"))]
                    asking = np.flatnonzero(batch.column("asks").to_numpy() == 1)
                    for rows, shelf, asks in ((np.arange(len(on)), on[:, :posted], False), (asking, on[asking, :read], True)):
                        once = np.unique(np.repeat(rows, shelf.shape[1]) * len(shelves) + shelf.ravel())
                        taken = batch.select(["id", "vector", "order"]).take(pa.array(once // len(shelves)))
                        number = pa.array((once % len(shelves)).astype(np.int32))
                        yield pa.RecordBatch.from_arrays([number, pa.array(np.full(len(once), asks)), *taken.columns], names=["shelf", "asks", "id", "vector", "order"])

        fields = [T.StructField("shelf", T.IntegerType()), T.StructField("asks", T.BooleanType()), *(schema[c] for c in ("id", "vector", "order"))]
        dealt = ordered.select("id", "vector", "asks", "order").mapInArrow(deal, T.StructType(fields))
        blocks = session.createDataFrame(shelves, "shelf int, vector_blocks long, query_blocks long")
        return search(dealt.join(F.broadcast(blocks), "shelf"), share, posted, read, where)

    def best_of(found: DataFrame) -> DataFrame:
        # Several shelves may hold the same vector; it counts once.
        once = found.groupBy("query", "id").agg(F.max("score").alias("score"))
        nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        return once.withColumn("nth", nth).where(F.col("nth") <= k + 1).drop("nth")

    def search_all(asking: DataFrame) -> DataFrame:
        """The queries `asking` (id, vector, order), compared with all vectors."""
        both = ordered.select("id", "vector", "order", F.lit(False).alias("asks")).unionByName(asking.withColumn("asks", F.lit(True)))
        blocks = {"vector_blocks": F.lit(-(-count // block)).cast("long"), "query_blocks": F.lit(-(-asking.count() // block)).cast("long")}
        return search(both.withColumns({"shelf": F.lit(0), **blocks}), 1.0)

    asking = ordered.where("asks = 1").select("id", "vector", "order")
    if not queries:
        best = session.createDataFrame([], "query long, id long, score double")
    elif width := _width(ordered, len(centres), k):
        best = best_of(search_shelves(*width)).checkpoint()
        sizes = best.join(ordered.select("id", F.size("ids").alias("rows")), "id").groupBy("query").agg(F.sum("rows").alias("rows"), F.count("*").alias("n"))
        full = sizes.where((F.col("rows") > k) | (F.col("n") == count)).select(F.col("query").alias("id"))
        short = asking.join(full, "id", "left_anti")
        if not short.isEmpty():
            best = best_of(best.unionByName(search_all(short)))
    else:
        best = best_of(search_all(asking))
    members = best.join(ordered.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("vec_id"))
    listed = members.groupBy("query").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("away"), "vec_id"))).alias("near"))
    near = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    askers = rows.where("asks = 1").select("vector", F.col("vec_id").alias("query_id")).join(asking.select("vector", F.col("id").alias("query")), "vector")
    return (
        askers.select("query_id", "query")
        .join(listed, "query")
        .select("query_id", F.posexplode(near).alias("at", "found"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "found.vec_id", (-F.col("found.away")).alias("score"))
    )
