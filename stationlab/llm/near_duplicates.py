"""Near-duplicate documents by a chosen-path join on word shingles.

A text is the set of its runs of five words; two texts are linked when their
sets have a Jaccard similarity of at least 0.8. Equal texts are folded into one
representative first. Every representative gets a MinHash signature: its
positions are tokens that two sets share with a probability equal to their
similarity. The join splits the sets recursively: each group draws a few random
positions and passes a set on to the group of its token at each of them. Groups
of one are dropped, small groups are compared directly, large ones are split
again, and what is still large after the last split is a cluster as it stands.
Independent runs are repeated until a linked pair is missed with a probability
below the target, even if it meets in large groups only.

What comes out of the groups are clusters of likely duplicates. Within a
cluster, every pair of sets is compared exactly, in blocks of bounded size, so
large clusters spread over many tasks and no table of pairs is ever written.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import materialize, table_path
from .common import mix, segment_reduce, text_blocks, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
POSITIONS = 64
GROUP_ROWS = 256
MAX_DEPTH = 4
# A signature estimates similarity with a deviation of 0.05 at most; four of
# them below the threshold still make a candidate.
CANDIDATE = SIMILARITY - 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / POSITIONS)

SEEDS = mix(np.arange(1, POSITIONS + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)


def runs_needed(similarity: float = SIMILARITY, recall: float = RECALL, splits: int = MAX_DEPTH) -> int:
    """Runs after which a pair at the threshold has stayed together through all ``splits`` with probability ``recall``.

    A group draws each position with probability ``1 / (similarity * POSITIONS)``
    and passes the pair on where its signatures agree. In how many positions they
    do is the same in every run, so the miss rate is averaged over that number.
    """
    agreeing = np.arange(POSITIONS + 1)
    share = np.array([math.comb(POSITIONS, m) * similarity ** m * (1 - similarity) ** (POSITIONS - m) for m in agreeing])
    together = np.ones(POSITIONS + 1)
    for _ in range(splits):
        together = 1 - (1 - together / (similarity * POSITIONS)) ** agreeing
    runs = 1
    while share @ (1 - together) ** runs > 1 - recall:
        runs += 1
    return runs


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed shingles of a block of texts, in order, and the offsets of each text's own.

    A text of fewer than five words is a single shingle, one without words none.
    """
    words, first = word_hashes(data, offsets)
    if not len(words):
        return words, first
    padded = np.r_[words, np.zeros(SHINGLE - 1, np.uint64)]
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))
    code = np.zeros(len(words), np.uint64)
    for shift in range(SHINGLE):
        code = code * np.uint64(0x9E3779B97F4A7C15) + np.where(left > shift, padded[shift:shift + len(words)], np.uint64(0))
    whole = (left >= SHINGLE) | (np.arange(len(words)) == np.repeat(first[:-1], np.diff(first)))
    return mix(code[whole]), np.r_[0, np.cumsum(whole)][first]


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, two hashes of the text's words in order, and its signature; texts without words go."""
    def run(batches):
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                codes, ends = shingles(data, offsets)
                filled = np.flatnonzero(np.diff(ends))
                if not len(filled):
                    continue
                place = np.arange(len(codes), dtype=np.uint64) - np.repeat(ends[:-1], np.diff(ends)).astype(np.uint64)
                placed = mix(codes + place * np.uint64(0xA24BAED4963EE407))
                keys = [segment_reduce(np.add, k, ends, np.uint64(0))[filled].view(np.int64)
                        for k in (placed, mix(placed ^ np.uint64(0x9FB21C651E98DF25)))]
                lowest = np.empty((len(filled), POSITIONS), np.uint32)
                for i, seed in enumerate(SEEDS):
                    lowest[:, i] = np.minimum.reduceat(((codes * seed) >> np.uint64(32)).astype(np.uint32), ends[filled])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + filled)), *map(pa.array, keys),
                     pa.array([row.tobytes() for row in lowest], pa.binary())],
                    names=["doc_id", "key1", "key2", "signature"])

    return (docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, key1 long, key2 long, signature binary"))


def split_groups(members: DataFrame) -> DataFrame:
    """Pass each ``(doc_id, path, signature)`` on to the groups of its tokens at the positions its group draws."""
    limit = np.uint64(int(2 ** 64 / (SIMILARITY * POSITIONS)))

    def run(batches):
        for batch in batches:
            path = batch.column(1).to_numpy().view(np.uint64)
            tokens = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, POSITIONS)
            rows, positions = np.nonzero(mix(path[:, None] ^ SEEDS) < limit)
            child = mix(mix(path[rows] + SEEDS[positions]) ^ tokens[rows, positions].astype(np.uint64))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(child.view(np.int64))],
                                             names=["doc_id", "path"])

    return members.select("doc_id", "path", "signature").mapInArrow(run, "doc_id long, path long")


def by_group(batches: Iterator[pa.RecordBatch], keys: list[str], work: Callable) -> Iterator[pa.RecordBatch]:
    """Call ``work`` on the rows of each group of a sorted partition, wherever Arrow cut it into batches."""
    def groups():
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            codes = np.stack([table.column(k).to_numpy() for k in keys])
            cuts = np.flatnonzero((codes[:, 1:] != codes[:, :-1]).any(0)) + 1
            for a, b in zip(np.r_[0, cuts[:-1]] if len(cuts) else [], cuts):
                yield table.slice(a, b - a)
            rest = table.slice(cuts[-1] if len(cuts) else 0)
        if rest is not None and len(rest):
            yield rest

    out, rows = [], 0
    for group in groups():
        found = work(group)
        if found is not None:
            out.append(found)
            rows += len(found)
        if rows > 20_000:
            yield from pa.concat_tables(out).combine_chunks().to_batches()
            out, rows = [], 0
    if out:
        yield from pa.concat_tables(out).combine_chunks().to_batches()


def roots(linked: np.ndarray) -> np.ndarray:
    """The smallest row that each row of a symmetric link matrix is connected with."""
    label = np.arange(len(linked))
    while True:
        lower = np.where(linked, label, len(label)).min(1, initial=len(label))
        lower = np.minimum(label, lower)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            return label
        label = lower


def likely_links(groups: DataFrame) -> DataFrame:
    """Links ``(hi, lo)`` that join the members of each group whose signatures look similar."""
    def work(group):
        ids = group.column("doc_id").to_numpy()
        if len(ids) < 2:
            return None
        tokens = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint32).reshape(-1, POSITIONS)
        if len(ids) == 2:
            lower = np.array([0, 0 if (tokens[0] == tokens[1]).mean() >= CANDIDATE else 1])
        else:
            shared = np.zeros((len(ids), len(ids)), np.uint8)
            for column in tokens.T:
                shared += column[:, None] == column
            lower = roots(shared >= CANDIDATE * POSITIONS)
        moved = np.flatnonzero(lower != np.arange(len(ids)))
        if not len(moved):
            return None
        return pa.table({"hi": ids[moved], "lo": ids[lower[moved]]})

    return (groups.repartition("path").sortWithinPartitions("path").select("path", "doc_id", "signature")
            .mapInArrow(lambda batches: by_group(batches, ["path"], work), "hi long, lo long"))


def candidate_clusters(found: DataFrame) -> DataFrame:
    """``(id, group_id)`` of documents that the chosen-path join finds likely to have a duplicate.

    ``found`` holds one ``doc_id`` and ``signature`` per different text.
    """
    runs = F.array(*[F.lit(int(r)) for r in mix(np.arange(runs_needed(), dtype=np.uint64) + np.uint64(77)).view(np.int64)])
    members = found.withColumn("path", F.explode(runs))
    links = []
    for depth in range(1, MAX_DEPTH + 1):
        passed = materialize(split_groups(members), "paths")
        sizes = passed.groupBy("path").agg(
            F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("lowest")).filter(F.col("size") > 1)
        split = materialize(passed.join(sizes, "path").join(found, "doc_id"), "groups")
        links.append(materialize(likely_links(split.filter(F.col("size") <= GROUP_ROWS)).distinct(), "likely-links"))
        members = split.filter(F.col("size") > GROUP_ROWS)
        if members.isEmpty():
            break
    else:
        # What is still large shares many tokens. Its members form one cluster, in
        # which every pair is compared, once for all runs.
        links.append(members.select(F.col("doc_id").alias("hi"), F.col("lowest").alias("lo")).distinct())
    edges = links[0]
    for more in links[1:]:
        edges = edges.union(more)
    return connected_components(edges, "hi", "lo")


def compare_clusters(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Exact links within clusters: ``doc_id``, ``linked`` copies of other texts, and a smaller linked ``doc_id``.

    ``members`` has ``doc_id``, ``group_id``, ``copies`` and ``size`` (members of
    the group). A group larger than a block meets itself block by block.
    """
    def sets(batches):
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(4)):
                codes, ends = shingles(data, offsets)
                found = [np.unique(codes[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, len(found)) for c in batch.columns[:4]), pa.array(found, pa.binary())],
                    names=["doc_id", "group_id", "copies", "blocks", "shingles"])

    blocks = F.ceil(F.col("size") / GROUP_ROWS).cast("long")
    with_sets = (docs.select("doc_id", "text").join(members, "doc_id")
                 .select(F.col("doc_id").cast("long"), "group_id", "copies", blocks.alias("blocks"), "text")
                 .mapInArrow(sets, "doc_id long, group_id long, copies long, blocks long, shingles binary"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    paired = (with_sets.withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def work(group):
        # Rows that repeat a document carry its number of copies already.
        group = group.take(np.unique(group.column("doc_id").to_numpy(), return_index=True)[1])
        ids, copies, own = (group.column(c).to_numpy() for c in ("doc_id", "copies", "own"))
        if len(ids) < 2:
            return None
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(ids)), sizes)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        kept = count[column] > 1
        row, column = row[kept], (np.cumsum(count > 1) - 1)[column[kept]]
        shared = np.zeros((len(ids), len(ids)), np.float32)
        step = max(1, (1 << 22) // len(ids))
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            a, b = np.searchsorted(column, (start, start + step))
            has = np.zeros((len(ids), min(step, int(column[-1]) + 1 - start)), np.float32)
            has[row[a:b], column[a:b] - start] = 1
            shared += has @ has.T
        linked = shared >= SIMILARITY * (sizes[:, None] + sizes - shared) - 1e-3
        np.fill_diagonal(linked, False)
        if group.column("low")[0].as_py() != group.column("high")[0].as_py():
            linked &= own[:, None] != own
        some = np.flatnonzero(linked.any(1))
        if not len(some):
            return None
        return pa.table({"doc_id": ids[some], "linked": (linked @ copies)[some], "near": ids[roots(linked)[some]]})

    keys = ["group_id", "low", "high"]
    return (paired.repartition(*keys).sortWithinPartitions(*keys)
            .select(*keys, "doc_id", "copies", "own", "shingles")
            .mapInArrow(lambda batches: by_group(batches, keys, work), "doc_id long, linked long, near long"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """For every ``doc_id`` its class and its number of links.

    ``class_id`` is the smallest id among the documents it is connected with
    through links; ``n_links`` counts the other documents whose text is equal or
    at least 0.8 similar. Nulls, empty texts and unlinked texts are classes of
    their own. Rows without ``doc_id`` are left out; rows that repeat one are
    copies of each other. Other columns are ignored.
    """
    signed = materialize(signatures(docs), "signatures")
    texts = materialize(signed.groupBy("key1", "key2").agg(
        F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies")), "texts")
    found = materialize(signed.join(texts.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi")
                        .select("doc_id", "signature").dropDuplicates(["doc_id"]), "different-texts")

    clusters = materialize(candidate_clusters(found), "clusters")
    sizes = clusters.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    members = (clusters.join(sizes, "group_id").withColumnRenamed("id", "doc_id")
               .join(texts.select(F.col("text_id").alias("doc_id"), "copies"), "doc_id"))
    links = materialize(compare_clusters(docs, members), "links")
    classes = connected_components(links.filter(F.col("near") != F.col("doc_id")), "doc_id", "near")

    of_texts = (texts.join(links.groupBy(F.col("doc_id").alias("text_id")).agg(F.sum("linked").alias("linked")),
                           "text_id", "left")
                .join(classes.withColumnRenamed("id", "text_id"), "text_id", "left")
                .select("key1", "key2", F.coalesce("group_id", "text_id").alias("class_id"),
                        (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    classed = signed.select("doc_id", "key1", "key2").join(of_texts, ["key1", "key2"])
    return (docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"))
            .join(classed.select("doc_id", "class_id", "n_links").dropDuplicates(["doc_id"]), "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links")))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document and how many near duplicates it has."""
    return near_duplicate_classes(spark.read.parquet(table_path(root, "documents")))
