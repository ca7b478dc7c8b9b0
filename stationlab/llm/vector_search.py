"""Exact nearest vectors by inner product over paged metric trees.

Each task bulk-loads metric trees over its own rows: leaf pages hold the
vectors nearest to a routing vector with their distance to it, and a page
stores its covering radius and its distance to the parent. Blocks of queries
then visit every tree best page first. For a query ``q``, a routing vector
``p`` and anything within distance ``r`` of it, the triangle inequality gives
``q.x <= q.p + |q| r``; a page, or a single vector by its stored distance, is
skipped without computing its product when that bound stays below the score
already reached. The bound never loses a result, so the search is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, table_path
from .common import sample_rows

TREE_ROWS = 8192
PAGE_ROWS = 128
QUERY_ROWS = 1024
FLOOR_ROWS = 2048

TREE_SCHEMA = ("width int, ids binary, vectors binary, parent_distances binary, "
               "page_ends binary, page_vectors binary, page_radii binary, page_parent_distances binary, "
               "node_ends binary, node_vectors binary, node_radii binary")
HITS_SCHEMA = "query_id long, vec_id long, score long"


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer inner products of the rows of two integer matrices.

    Floating-point multiplication is exact, and much faster, while all sums stay below 2**53.
    """
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[-1]
    if largest < 2 ** 53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(((left.astype(np.float64) - right) ** 2).sum(-1))


def top_k(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to smaller ids."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def nearest_groups(vectors: np.ndarray, size: int) -> list[np.ndarray]:
    """Rows grouped by their nearest routing row, in groups of at most ``size`` rows.

    Routing rows are spread evenly over the input. Equal vectors can exceed a
    group; such groups are cut into several.
    """
    routes = vectors[np.linspace(0, len(vectors) - 1, max(1, 2 * len(vectors) // size)).astype(int)].astype(np.float64)
    lengths = (routes ** 2).sum(1)
    nearest = np.concatenate([np.argmin(lengths - 2 * (part @ routes.T), axis=1)
                              for part in np.array_split(vectors.astype(np.float64), -(-len(vectors) // 1024))])
    order = np.argsort(nearest, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(nearest[order])) + 1)
    return [part for g in groups for part in np.array_split(g, -(-len(g) // size))]


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> tuple:
    """A metric tree of two levels above the vectors, as one row of ``TREE_SCHEMA``.

    The routing vector of a page is the rounded mean of its members.
    """
    def routing(groups, members):
        return np.stack([np.rint(members[g].mean(0)) for g in groups]).astype(np.int64)

    def spread(groups, centres, members):
        return np.concatenate([distances(members[g], centre) for g, centre in zip(groups, centres)])

    pages = nearest_groups(vectors, PAGE_ROWS)
    page_vectors = routing(pages, vectors)
    nodes = nearest_groups(page_vectors, PAGE_ROWS // 8)
    order = np.concatenate(nodes)
    pages, page_vectors = [pages[i] for i in order], page_vectors[order]
    node_ends = np.cumsum([len(n) for n in nodes])
    nodes = np.split(np.arange(len(pages)), node_ends[:-1])
    node_vectors = routing(nodes, page_vectors)

    parent_distances = spread(pages, page_vectors, vectors)
    page_ends = np.cumsum([len(p) for p in pages])
    page_radii = np.maximum.reduceat(parent_distances, np.r_[0, page_ends[:-1]])
    page_parent = spread(nodes, node_vectors, page_vectors)
    node_radii = np.maximum.reduceat(page_parent + page_radii, np.r_[0, node_ends[:-1]])
    rows = np.concatenate(pages)
    return (vectors.shape[1], ids[rows].tobytes(), vectors[rows].tobytes(), parent_distances.tobytes(),
            page_ends.astype(np.int64).tobytes(), page_vectors.tobytes(), page_radii.tobytes(), page_parent.tobytes(),
            node_ends.astype(np.int64).tobytes(), node_vectors.tobytes(), node_radii.tobytes())


class Tree:
    def __init__(self, row: dict):
        def matrix(name):
            return np.frombuffer(row[name], np.int64).reshape(-1, row["width"])

        self.ids, self.vectors = np.frombuffer(row["ids"], np.int64), matrix("vectors")
        self.page_vectors, self.node_vectors = matrix("page_vectors"), matrix("node_vectors")
        self.parent_distances, self.page_radii, self.page_parent, self.node_radii = (
            np.frombuffer(row[n], np.float64)
            for n in ("parent_distances", "page_radii", "page_parent_distances", "node_radii"))
        self.page_ends, self.node_ends = (
            np.r_[0, np.frombuffer(row[n], np.int64)] for n in ("page_ends", "node_ends"))

    def search(self, query_id: int, query: np.ndarray, node_products: np.ndarray, floor: int, k: int):
        """The query's ``k`` best vectors here that score at least ``floor``, best node first."""
        length = float(np.sqrt((query.astype(np.float64) ** 2).sum())) * (1 + 1e-9)
        slack = 1e-6 * (1 + length)
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        bounds = node_products + length * self.node_radii + slack
        heap = [(-bound, 0, node, int(node_products[node])) for node, bound in enumerate(bounds) if bound >= floor]
        heapq.heapify(heap)
        while heap:
            bound, is_page, at, product = heapq.heappop(heap)
            if -bound < floor:
                break
            if is_page:
                members = slice(self.page_ends[at], self.page_ends[at + 1])
                near = np.flatnonzero(product + length * self.parent_distances[members] + slack >= floor)
                if not len(near):
                    continue
                near += members.start
                near = near[self.ids[near] != query_id]
                scores = products(query[None], self.vectors[near])[0]
                good = scores >= floor
                best_ids, best = top_k(np.r_[best_ids, self.ids[near][good]], np.r_[best, scores[good]], k)
                if len(best) == k:
                    floor = max(floor, int(best[-1]))
                continue
            children = np.arange(self.node_ends[at], self.node_ends[at + 1])
            reach = self.page_parent[children] + self.page_radii[children]
            children = children[product + length * reach + slack >= floor]
            if len(children):
                exact = products(query[None], self.page_vectors[children])[0]
                for page, p, b in zip(children, exact, exact + length * self.page_radii[children] + slack):
                    if b >= floor:
                        heapq.heappush(heap, (-b, 1, int(page), int(p)))
        return best_ids, best


def integer_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``floor(scale * x)`` of each component; vectors with a null or non-finite component go."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query its ``k`` highest inner products among ``vectors``, other rows with its id excepted.

    Both tables hold ``vec_id`` and an integer array ``vector``. Shorter
    vectors count as padded with zeros. Ranks start at 1, ties go to the
    smaller ``vec_id``; a query with fewer than ``k`` candidates gets them all.
    Repeated candidate rows count each. Without vectors or queries the result
    is empty.
    """
    width = max(1, vectors.agg(F.max(F.size("vector"))).first()[0] or 0)

    def matrix(rows):
        flat = np.zeros((len(rows), width), np.int64)
        for i, row in enumerate(rows):
            flat[i, :len(row)] = row
        return flat

    def grouped(size, finish, schema):
        fields = pa.schema(schema)

        def run(batches):
            ids, rows = [], []
            for batch in batches:
                for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    ids.append(vec_id)
                    rows.append(vector)
                    if len(rows) == size:
                        yield pa.RecordBatch.from_pylist([finish(ids, rows)], fields)
                        ids, rows = [], []
            if rows:
                yield pa.RecordBatch.from_pylist([finish(ids, rows)], fields)

        return run

    # A bounded sample of the vectors gives every query a score it certainly reaches.
    sample = sample_rows(vectors, "vec_id", FLOOR_ROWS).collect()
    sample_ids, sample_vectors = np.array([r[0] for r in sample], np.int64), matrix([r[1] for r in sample])
    lowest = np.iinfo(np.int64).min // 2

    def query_block(ids, rows):
        ids, rows = np.array(ids, np.int64), matrix(rows)
        floors = np.full(len(ids), lowest)
        if len(sample_ids) > k:
            scores = np.where(ids[:, None] == sample_ids, lowest, products(rows, sample_vectors))
            floors = np.partition(scores, -k, axis=1)[:, -k]
        return {"query_ids": ids.tobytes(), "queries": rows.tobytes(), "floors": floors.tobytes()}

    names = [part.split()[0] for part in TREE_SCHEMA.split(", ")]
    tree_fields = [(n, pa.int32() if n == "width" else pa.binary()) for n in names]
    trees = materialize(vectors.mapInArrow(
        grouped(TREE_ROWS, lambda ids, rows: dict(zip(names, build_tree(np.array(ids, np.int64), matrix(rows)))),
                tree_fields), TREE_SCHEMA), "metric-trees")
    blocks = materialize(queries.mapInArrow(
        grouped(QUERY_ROWS, query_block, [(n, pa.binary()) for n in ("query_ids", "queries", "floors")]),
        "query_ids binary, queries binary, floors binary"), "query-blocks")

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                tree, hits = Tree(row), []
                ids, floors = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["floors"], np.int64)
                rows = np.frombuffer(row["queries"], np.int64).reshape(-1, row["width"])
                for query_id, query, near, floor in zip(ids, rows, products(rows, tree.node_vectors), floors):
                    found, scores = tree.search(int(query_id), query, near, int(floor), k)
                    hits.append((np.full(len(found), query_id), found, scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*hits)],
                                                 names=["query_id", "vec_id", "score"])

    # The stated queries meet all vectors here, a block of queries and a tree at a time.
    hits = trees.crossJoin(blocks).mapInArrow(search, HITS_SCHEMA)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth embedding, in 1/1024 units."""
    vectors = integer_vectors(spark.read.parquet(table_path(root, "embeddings")), 1024)
    return exact_top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0), 10)
