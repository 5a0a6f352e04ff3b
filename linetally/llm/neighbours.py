"""Approximate nearest neighbours by a hierarchical k-means tree, searched best bin first.

The tree is fitted on a bounded sample and sent to all tasks; every vector is
then filed under a leaf. A query walks the tree with a priority queue: the most
promising branch is opened next, wherever it lies, and leaves are visited until
enough. How many are enough is measured, not guessed: for some queries the true
neighbours are found by comparing all vectors, and visits widen until the wanted
share of them lies in visited leaves.

The sample also tells how near a query's neighbours are at least, so that leaves
return only what can be among them. Equal vectors are filed once, with their
smallest ids. Full leaves are split into blocks, and queries into parts that meet
each block separately, so that no task holds more of either than a set number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.session import materialize


#: Rows of a query and a block to visit that one task makes.
ASKED_ROWS = 50_000


@dataclass(frozen=True)
class TreeSettings:
    """``sample_values`` bounds the fitting sample, in numbers; ``recall`` is what calibration must reach.

    About ``block_rows`` vectors of a leaf and as many queries at most are compared in one group.
    """

    sample_values: int = 1_500_000
    branches: int = 8
    leaf_sample: int = 256
    rounds: int = 8
    calibration_queries: int = 200
    recall: float = 0.97
    block_rows: int = 20_000
    seed: int = 5


@dataclass
class Tree:
    """Node 0 is the root. A node without children is a leaf."""

    centres: np.ndarray
    children: list[list[int]] = field(default_factory=list)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf reached by taking the closest centre at every level."""
        leaf = np.zeros(len(vectors), dtype=np.int64)
        level = [0]
        while level:
            below = []
            for node in level:
                if self.children[node]:
                    rows = np.flatnonzero(leaf == node)
                    own = np.array(self.children[node])
                    leaf[rows] = own[closest(vectors[rows], self.centres[own])]
                    below += self.children[node]
            level = below
        return leaf

    def visits(self, products: np.ndarray) -> Iterator[int]:
        """Leaves, best bin first; ``products`` are the query's inner products with all centres."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heappush(queue, (-products[child], child))


def closest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)


def grow_tree(sample: np.ndarray, settings: TreeSettings) -> Tree:
    """Splits the sample by k-means until no leaf holds more than ``leaf_sample`` rows."""
    random = np.random.default_rng(settings.seed)
    centres, children, open_nodes = [sample.mean(axis=0)], [[]], [(0, sample)]
    while open_nodes:
        node, rows = open_nodes.pop()
        if len(rows) <= settings.leaf_sample:
            continue
        own = rows[random.choice(len(rows), settings.branches, replace=False)]
        for _ in range(settings.rounds):
            nearest = closest(rows, own)
            own = np.stack([rows[nearest == i].mean(axis=0) if (nearest == i).any() else own[i] for i in range(len(own))])
        nearest = closest(rows, own)
        used = np.unique(nearest)
        if len(used) < 2:
            continue
        for i in used:
            children[node].append(len(centres))
            open_nodes.append((len(centres), rows[nearest == i]))
            centres.append(own[i])
            children.append([])
    return Tree(np.stack(centres), children)


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def score_floor(scores: np.ndarray, count: int) -> float:
    """What ``count`` of these scores reach at least, were one of them the query's own, and less a little for rounding."""
    if len(scores) <= count:
        return -np.inf
    least = np.partition(scores, -count - 1)[-count - 1]
    return least - 1e-9 * abs(least)


def nearest_in(queries: pa.Table | pa.RecordBatch, vectors: pa.Table | pa.RecordBatch, count: int) -> list[np.ndarray]:
    """Query id, vector id and inner product of each query's best ``count`` among ``vectors``, itself excluded.

    What stays below the query's ``floor`` is left out.
    """
    query_ids, sought, floor = queries.column("query_id").to_numpy(), as_matrix(queries.column("vector")), queries.column("floor").to_numpy()
    filed, ids = as_matrix(vectors.column("vector")), vectors.column("ids").to_pylist()
    sizes = np.array(list(map(len, ids)))
    starts, ids = np.cumsum(sizes) - sizes, np.concatenate(ids)
    found: list[tuple[np.ndarray, ...]] = []
    for start in range(0, len(sought), 256):
        scores = sought[start : start + 256] @ filed.T
        least = floor[start : start + 256]
        if len(filed) > count:
            least = np.maximum(least, np.partition(scores, -count - 1, axis=1)[:, -count - 1])
        row, hit = np.nonzero(scores >= least[:, None])
        score, copies = scores[row, hit], sizes[hit]
        # Every id that a filed vector stands for is a neighbour of its own.
        place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        own, query, score = ids[np.repeat(starts[hit], copies) + place], query_ids[start + np.repeat(row, copies)], np.repeat(score, copies)
        other = own != query
        found.append((query[other], own[other], score[other]))
    query, own, score = map(np.concatenate, zip(*found))
    order = np.lexsort((own, -score, query))
    query, own, score = query[order], own[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < count
    return [query[kept], own[kept], score[kept]]


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0)


def search_neighbours(
    vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", count: int = 20, settings: TreeSettings | None = None
) -> DataFrame:
    """The ``count`` largest inner products of each query with all other rows, approximately.

    Returns ``query_id``, ``rank`` from 1, the neighbour's ``key`` and ``score``, ties to the
    smaller key. Keys are integers; rows that share the query's key are not its
    neighbours. Repeated rows count once, and a key with several vectors asks with
    the smallest of them. Vectors that are null, zero, of another length than most,
    or with null or non-finite components take no part; rows with a null key
    neither. Other columns are ignored. No usable rows give no rows.
    """
    settings = settings or TreeSettings()
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")).where("id is not null")
    lengths = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows"))
    common = lengths.orderBy(F.desc("rows"), "length").first()
    size = common["length"] if common else 0
    rows = rows.where(usable(F.col("vector"), size))

    equal = Window.partitionBy("vector").orderBy("id")
    smallest = rows.select("id", "vector").distinct().withColumn("place", F.row_number().over(equal)).where(F.col("place") <= count + 1)
    filed = materialize(smallest.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    present = filed.count()
    if not present:
        return vectors.sparkSession.createDataFrame([], f"query_id bigint, rank int, `{key}` bigint, score double")

    wanted = settings.sample_values // size
    chosen = F.pmod(F.xxhash64("ids", F.lit(settings.seed)), F.lit(1 << 30)) < int(min(1.0, wanted / present) * (1 << 30))
    sample = as_matrix(filed.where(chosen | (F.lit(present) <= wanted)).select("vector").limit(2 * wanted).toArrow().column("vector"))
    tree = grow_tree(sample, settings)
    sample_leaf = tree.leaf_of(sample)

    def file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.leaf_of(as_matrix(batch.column("vector")))))

    element = rows.schema["vector"].dataType.simpleString()
    filed = materialize(filed.mapInArrow(file, f"vector {element}, ids array<bigint>, leaf bigint"))
    queries = materialize(rows.where("asks").groupBy(F.col("id").alias("query_id")).agg(F.min("vector").alias("vector")))
    n_queries = queries.count()
    parts = max(1, -(-n_queries // settings.block_rows))
    leaves = {row["leaf"]: (row["rows"], row["ids"]) for row in filed.groupBy("leaf").agg(F.count("*").alias("rows"), F.sum(F.size("ids")).alias("ids")).collect()}
    enough = calibrated_visits(queries, filed, tree, sample, count, settings)
    blocks = {leaf: -(-held // settings.block_rows) for leaf, (held, _) in leaves.items()}

    # Queries handled at once, so that their copies for all blocks stay few.
    step = max(1, min(256, settings.block_rows // sum(blocks.values())))

    def visit(asking: pa.RecordBatch) -> pa.RecordBatch:
        """Each query once for every block of the leaves that it visits."""
        asked: list[tuple[int, int, int]] = []
        floor = np.empty(asking.num_rows)
        vectors = as_matrix(asking.column("vector"))
        for row, (products, known) in enumerate(zip(vectors @ tree.centres.T, vectors @ sample.T)):
            seen, visited = 0, np.zeros(len(tree.centres), dtype=bool)
            for visits, leaf in enumerate(tree.visits(products)):
                if visits >= enough and seen > count:
                    break
                seen += leaves.get(leaf, (0, 0))[1]
                visited[leaf] = True
                asked += [(row, leaf, block) for block in range(blocks.get(leaf, 0))]
            # Only vectors that the visited leaves hold, so that enough are found above it.
            floor[row] = score_floor(known[visited[sample_leaf]], count)
        place, leaf, block = (np.array(column, dtype=np.int64) for column in zip(*asked))
        names = ("part", "query_id", "vector")
        return pa.RecordBatch.from_arrays(
            [pa.array(leaf), pa.array(block), *(asking.column(name).take(pa.array(place)) for name in names), pa.array(floor[place])],
            names=["leaf", "block", *names, "floor"],
        )

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                yield visit(batch.slice(start, step))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        columns = nearest_in(asked, held, count) if asked.num_rows and held.num_rows else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    per_leaf = F.create_map(*(F.lit(int(x)) for pair in blocks.items() if pair[1] > 1 for x in pair)) if max(blocks.values()) > 1 else None
    of_leaf = F.coalesce(F.try_element_at(per_leaf, F.col("leaf").cast("int")), F.lit(1)) if per_leaf is not None else F.lit(1)
    held = filed.withColumn("block", F.pmod(F.xxhash64("ids"), of_leaf).cast("bigint"))
    held = held.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(parts - 1).cast("bigint"))))
    # A few queries become many rows here, so tasks are numbered by those.
    tasks = max(1, -(-n_queries * sum(blocks.values()) // ASKED_ROWS))
    asking = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("bigint")).repartition(tasks, "query_id")
    asked = asking.mapInArrow(ask, f"leaf bigint, block bigint, part bigint, query_id bigint, vector {element}, floor double")
    group = ("leaf", "block", "part")
    pairs = asked.groupBy(*group).cogroup(held.groupBy(*group)).applyInArrow(compare, "query_id bigint, id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def calibrated_visits(queries: DataFrame, filed: DataFrame, tree: Tree, known: np.ndarray, count: int, settings: TreeSettings) -> int:
    """Fewest leaves to visit so that the sampled queries' true neighbours are found at the wanted recall."""
    sample = queries.orderBy(F.xxhash64("query_id", F.lit(settings.seed))).limit(settings.calibration_queries).toArrow()
    if not sample.num_rows:
        return 1
    sample = sample.append_column("floor", pa.array([score_floor(known @ vector, count) for vector in as_matrix(sample.column("vector"))]))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                query, found, score = nearest_in(sample, batch, count)
                leaf_of = {own: leaf for ids, leaf in zip(batch.column("ids").to_pylist(), batch.column("leaf").to_pylist()) for own in ids}
                leaf = np.array([leaf_of[own] for own in found.tolist()], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (query, found, score, leaf))), names=["query_id", "id", "score", "leaf"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    pairs = filed.mapInArrow(compare, "query_id bigint, id bigint, score double, leaf bigint")
    truth = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "leaf").collect()
    products = as_matrix(sample.column("vector")) @ tree.centres.T
    order_of = {query: {leaf: place for place, leaf in enumerate(tree.visits(own), 1)} for query, own in zip(sample.column("query_id").to_pylist(), products)}
    needed = sorted(order_of[row["query_id"]][row["leaf"]] for row in truth)
    return needed[min(len(needed) - 1, int(settings.recall * len(needed)))] if needed else 1
