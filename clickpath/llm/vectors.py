"""Near-duplicate vectors through a neighbour graph refined by NN-descent.

1. Equal vectors are merged.
2. Random hyperplanes sort the rest into buckets; comparing neighbours in that
   order gives every vector a first list of near ones.  The more planes a bucket
   takes, the more often this is repeated with others.
3. NN-descent compares the neighbours of each vector with each other, as
   neighbours of neighbours tend to be near, and keeps the best few per vector.
4. Pairs of at least the threshold become links, linked vectors components.
   Links that join components are kept whatever their place in a list.  A list
   that is full of links is saturated: more may exist than it can hold.  So it is
   enlarged by as many places for vectors outside the component, and members of a
   component are compared in blocks that spread over tasks.  Every link within a
   component is found.
5. An audit compares a random sample with all vectors.  Until vectors have nearly
   all their links within their component, the work goes on with new hyperplanes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm.batches import runs
from clickpath.llm.nearest import matrix, usable
from clickpath.operators.components import connected_components
from clickpath.session import scratch_path

NEIGHBOURS = 8
#: Hash tables of one round; more of them follow with the next.
LEAST_TABLES, MOST_TABLES = 4, 64
BUCKET = 256
BLOCK = 2048
AUDITED = 1000
LEAST_RECALL = 0.99
#: Cosines this near to the threshold are decided in double precision.
CLOSE = 1e-6
#: ``outside``: not known to be in one component.  ``joins``: a link between components.
PAIR = "id long, other long, cosine double, outside boolean, joins boolean"


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Cut lineage by writing to the shared folder."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _pairs(ids: np.ndarray, others: np.ndarray, cosines: np.ndarray, outside: np.ndarray, joins: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(others), pa.array(cosines.astype(np.float64)), pa.array(outside), pa.array(joins)],
        ["id", "other", "cosine", "outside", "joins"])


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (two arrays of places) that hold together all that ``linked`` joins, and the group of each place."""
    group, ends = np.arange(len(linked)), [np.zeros((2, 0), np.int64)]
    while True:
        across = linked & (group[:, None] != group)
        a = np.flatnonzero(across.any(axis=1))
        if not len(a):
            return *np.concatenate(ends, axis=1), group
        b = across[a].argmax(axis=1)
        ends.append(np.stack([a, b]))
        while (group[a] != group[b]).any():
            low = np.minimum(group[a], group[b])
            np.minimum.at(group, group[a], low)
            np.minimum.at(group, group[b], low)
            while (group != group[group]).any():
                group = group[group]


def _best(ids: np.ndarray, unit: np.ndarray, k: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest of a small group for each of its members, both among those it
    is linked with, directly or not, and among the others; and links that join them."""
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    a, b, group = _forest(near >= threshold + CLOSE)
    apart = group[:, None] != group
    unsure = np.nonzero((np.abs(near - threshold) < CLOSE) & apart)
    a, b = np.concatenate([a, unsure[0]]), np.concatenate([b, unsure[1]])
    yield _pairs(ids[a], ids[b], near[a, b], apart[a, b], np.full(len(a), True))
    k = min(k, len(ids) - 1)
    for outside in (True, False) if len(a) else (True,):
        part = np.where(apart == outside, near, -2)
        top = np.argpartition(-part, k - 1, axis=1)[:, :k]
        a, i = np.nonzero(np.take_along_axis(part, top, 1) > -2)
        b = top[a, i]
        yield _pairs(ids[a], ids[b], near[a, b], np.full(len(a), outside), np.full(len(a), False))


def _keep_best(pairs: DataFrame, k: int) -> DataFrame:
    """Lists of the ``k`` best inside and outside the component, and all pairs that join components."""
    once = pairs.groupBy("id", "other").agg(
        F.max("cosine").alias("cosine"), F.min("outside").alias("outside"), F.max("joins").alias("joins"))
    place = F.row_number().over(Window.partitionBy("id", "outside").orderBy(F.desc("cosine"), "other"))
    return once.withColumn("place", place).filter((F.col("place") <= k) | F.col("joins")).drop("place")


def tables_for(bits: int, threshold: float, chance: float = LEAST_RECALL) -> int:
    """Hash tables after which a pair at the threshold has shared a bucket with the given ``chance``."""
    together = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** bits
    if together >= chance:
        return LEAST_TABLES
    if together <= 0:
        return MOST_TABLES
    return min(MOST_TABLES, max(LEAST_TABLES, math.ceil(math.log1p(-chance) / math.log1p(-together))))


def hashed(nodes: DataFrame, size: int, threshold: float, seed: int = 0, k: int = NEIGHBOURS) -> DataFrame:
    """Neighbour lists from comparing vectors that fall on the same side of random planes.

    Large buckets are cut along one more random direction, so that each table cuts them elsewhere.
    """
    bits = max(1, (size // BUCKET).bit_length())
    tables = tables_for(bits, threshold)

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = matrix(batch.column("v"))
                planes = np.random.default_rng([7, seed]).standard_normal((unit.shape[1], tables * (bits + 1))).astype(np.float32)
                along = (unit @ planes).reshape(len(unit), tables, bits + 1)
                sides = (along[:, :, :bits] > 0) @ (1 << np.arange(bits))
                for t in range(tables):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(unit), t)), pa.array(sides[:, t]), pa.array(along[:, t, bits]),
                         batch.column("id"), batch.column("v")], ["t", "code", "along", "id", "v"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                place = np.stack([batch.column(c).to_numpy() for c in ("t", "code")])
                ids, unit = batch.column("id").to_numpy(), matrix(batch.column("v"))
                edges = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1), len(ids)]
                for start, end in zip(edges, edges[1:]):
                    for s in range(start, end, 4 * BUCKET):
                        e = min(end, s + 4 * BUCKET)
                        if e - s > 1:
                            yield from _best(ids[s:e], unit[s:e], k, threshold)

    order = ["t", "code", "along", "id"]
    pairs = nodes.mapInArrow(codes, "t long, code long, along float, id long, v array<float>").repartitionByRange(*order) \
        .sortWithinPartitions(*order).mapInArrow(compare, PAIR)
    return _stored(_keep_best(pairs, k), "neighbours")


def refined(graph: DataFrame, nodes: DataFrame, threshold: float, k: int = NEIGHBOURS) -> DataFrame:
    """One round of NN-descent: compare the neighbours of each vector with each other.

    ``nodes`` has the ``label`` of each vector's component.
    """
    own, theirs = nodes.select("id", "label"), nodes.select(F.col("id").alias("other"), F.col("label").alias("theirs"))
    graph = _stored(_keep_best(graph.join(own, "id").join(theirs, "other").select(
        "id", "other", "cosine", (F.col("label") != F.col("theirs")).alias("outside"), F.lit(False).alias("joins")), k), "neighbours")
    back = Window.partitionBy("other", "outside").orderBy(F.xxhash64("id", "other"))
    reverse = graph.withColumn("n", F.row_number().over(back)).filter(F.col("n") <= k).select(
        F.col("other").alias("centre"), F.col("id").alias("id"))
    members = graph.select(F.col("id").alias("centre"), F.col("other").alias("id")).unionByName(reverse) \
        .unionByName(graph.select(F.col("id").alias("centre"), "id")).distinct()

    def worst(of: Column) -> Column:
        return F.when(F.count_if(of) >= k, F.min(F.when(of, F.col("cosine")))).otherwise(F.lit(-1.0))

    bars = graph.groupBy("id").agg(worst(~F.col("outside")).alias("inner"), worst(F.col("outside")).alias("outer"))
    known = nodes.join(bars, "id", "left").select(
        "id", "v", "label", F.coalesce("inner", F.lit(-1.0)).alias("inner"), F.coalesce("outer", F.lit(-1.0)).alias("outer"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["centre"]):
            centre, ids, label, inner, outer = (table.column(c).to_numpy() for c in ("centre", "id", "label", "inner", "outer"))
            unit = matrix(table.column("v"))
            edges = [0, *(np.flatnonzero(centre[1:] != centre[:-1]) + 1), len(ids)]
            found = []
            for s, e in zip(edges, edges[1:]):
                near = unit[s:e] @ unit[s:e].T
                np.fill_diagonal(near, -2)
                outside = label[s:e, None] != label[s:e]
                joins = outside & (near >= threshold - CLOSE)
                a, b = np.nonzero(joins | (near > np.where(outside, outer[s:e, None], inner[s:e, None])))
                found.append((ids[s + a], ids[s + b], near[a, b], outside[a, b], joins[a, b]))
            yield _pairs(*(np.concatenate(c) for c in zip(*found)))

    pairs = members.join(known, "id").repartition("centre").sortWithinPartitions("centre").mapInArrow(compare, PAIR)
    return _stored(_keep_best(pairs.unionByName(graph), k), "neighbours")


def _audit(nodes: DataFrame, threshold: float, sample: int, seed: int) -> tuple[float, DataFrame]:
    """Share of a vector's links that lie within its component, averaged over a random sample
    of vectors with links; and the nearest link of each to each other component.

    The sample is compared with all vectors.  Each vector counts the same, so a large
    group with its many links can't hide what others lack.
    """
    asked = nodes.orderBy(F.xxhash64("id", F.lit(f"audit {seed}"))).limit(sample).toArrow()
    held = nodes.sparkSession.sparkContext.broadcast(
        (asked.column("id").to_numpy(), asked.column("label").to_numpy(), matrix(asked.column("v")) if asked.num_rows else None))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked_ids, asked_label, asked_unit = held.value
        for batch in batches:
            if batch.num_rows:
                ids, label = batch.column("id").to_numpy(), batch.column("label").to_numpy()
                near = asked_unit @ matrix(batch.column("v")).T
                near[asked_ids[:, None] == ids] = -2
                sure, same = near >= threshold + CLOSE, asked_label[:, None] == label
                a, b = np.nonzero(~same & (near >= threshold - CLOSE))
                order = np.lexsort((-near[a, b], label[b], a))
                a, b = a[order], b[order]
                first = np.ones(len(a), bool)
                first[1:] = (a[1:] != a[:-1]) | (label[b[1:]] != label[b[:-1]])
                a, b = a[first], b[first]
                links, within = sure.sum(axis=1), (sure & same).sum(axis=1)
                none = np.zeros(len(a), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in (
                        (asked_ids, asked_ids[a]), (asked_ids, ids[b]), (np.ones(len(asked_ids)), near[a, b].astype(np.float64)),
                        (links, none), (within, none))], ["id", "other", "cosine", "links", "within"])

    seen = _stored(nodes.mapInArrow(compare, "id long, other long, cosine double, links long, within long"), "audit")
    share = seen.groupBy("id").agg((F.sum("within") / F.nullif(F.sum("links"), F.lit(0))).alias("share"))
    recall = share.agg(F.avg("share")).first()[0]
    return 1.0 if recall is None else recall, seen.filter("id != other").select("id", "other", "cosine")


def _links_within(members: DataFrame, threshold: float, block: int) -> DataFrame:
    """(``id``, ``links``): rows at least ``threshold`` near in the same component, each
    weighed by its ``copies``.  ``members`` has ``label``, ``id``, ``raw`` and ``copies``."""
    sizes = members.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks").cast("long")).cast("int")
    tiles = members.join(sizes, "label").select(
        "label", "id", "raw", "copies", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("o")
    ).select("label", F.least("own", "o").alias("a"), F.greatest("own", "o").alias("b"), "own", "id", "raw", "copies")
    keys = ["label", "a", "b"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, keys):
            label, a, b, own, ids, copies = (table.column(c).to_numpy() for c in ("label", "a", "b", "own", "id", "copies"))
            x = matrix(table.column("raw"))
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            edges = np.flatnonzero((label[1:] != label[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
            counts = np.zeros(len(ids), np.int64)
            for s, e in zip([0, *edges], [*edges, len(ids)]):
                near = x[s:e] @ x[s:e].T >= threshold
                np.fill_diagonal(near, False)
                if a[s] != b[s]:  # rows of one block meet in that block's own tile
                    near &= own[s:e, None] != own[s:e]
                counts[s:e] = near @ copies[s:e]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts)], ["id", "links"])

    found = tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(count, "id long, links long")
    return found.groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicates(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding",
                    neighbours: int = NEIGHBOURS, least_recall: float = LEAST_RECALL, block: int = BLOCK) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold``.

    One row per row of ``vectors``: its id, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether that is its
    own).  Vectors that are NULL, zero or hold NULL or non-finite components link
    with nothing.  Ids are taken to be unique and not NULL; vectors must have one length.
    """
    spark = vectors.sparkSession
    known = vectors.select(F.col(id_col).cast("long").alias("row"),
                           F.when(usable(vector_col), F.col(vector_col).cast("array<double>")).alias("raw"))
    # +0 and -0 count as equal, so copies are recognised whatever their zeros.
    known = _stored(known.withColumn("raw", F.transform("raw", lambda x: F.when(x == 0, 0.0).otherwise(x))), "vectors")
    norm = F.sqrt(F.aggregate("raw", F.lit(0.0), lambda s, x: s + x * x))
    groups = _stored(known.filter("raw is not null").groupBy("raw").agg(
        F.min("row").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    nodes = _stored(groups.withColumn("norm", norm).select(
        "id", F.transform("raw", lambda x: (x / F.col("norm")).cast("float")).alias("v")), "unit-vectors")
    size = groups.count()
    labels = nodes.select(F.col("id").alias("node"), F.col("id").alias("label"))
    graph, recall, turn = None, 0.0, 0

    def joined(pairs: DataFrame) -> DataFrame:
        """Components after adding the links among ``pairs``."""
        links = pairs.filter(F.col("cosine") >= threshold + CLOSE).select(F.col("id").alias("src"), F.col("other").alias("dst"))
        known = labels.select(F.col("node").alias("src"), F.col("label").alias("dst"))
        return _stored(connected_components(known.unionByName(links).unionByName(_sure(pairs, groups, threshold))), "components")

    def labelled() -> DataFrame:
        return nodes.join(labels.withColumnRenamed("node", "id"), "id")

    while size and recall < least_recall:
        found = hashed(nodes, size, threshold, turn, neighbours)
        graph = graph.unionByName(found) if graph else found
        labels = joined(graph)
        graph = refined(graph, labelled(), threshold, neighbours)
        labels = joined(graph)
        recall, missed = _audit(labelled(), threshold, AUDITED, turn)
        if missed.take(1):
            labels = joined(missed)
        if size <= AUDITED:  # every vector was in the sample
            break
        turn += 1
    members = groups.join(labels, groups["id"] == labels["node"]).select("label", "id", "raw", "copies")
    counts = _links_within(members, threshold, block)
    found = groups.join(labels, groups["id"] == labels["node"], "left").join(counts, "id", "left").select(
        "raw", F.coalesce("label", "id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = known.join(found, "raw", "left").select(
        F.col("row").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "row").alias("component_id"))
    return out.withColumn("kept", F.col(id_col) == F.col("component_id"))


def _sure(graph: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Pairs too close to the threshold for single precision, decided in double."""
    close = graph.filter(F.abs(F.col("cosine") - threshold) <= CLOSE)
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    a, b = groups.select("id", F.col("raw").alias("a")), groups.select(F.col("id").alias("other"), F.col("raw").alias("b"))
    pairs = close.join(a, "id").join(b, "other")
    cosine = dot("a", "b") / F.sqrt(dot("a", "a") * dot("b", "b"))
    return pairs.filter(cosine >= threshold).select(F.col("id").alias("src"), F.col("other").alias("dst"))
