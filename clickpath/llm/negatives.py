"""Hard negatives: rows of another label that score nearly as high as an anchor's true matches.

An anchor's positives are its highest-scoring rows of the same label.  Each positive opens
a window of scores, and the negatives are the best rows of other labels inside it.
Both searches are threshold joins over an inverted index:

* Dimensions are taken in order of falling weight.  What a row can still add from one
  dimension on is bounded by the norm of its remaining components.  Once that can't reach
  the threshold of any anchor, the row's further dimensions are left out of the index.
* Partial scores are accumulated dimension by dimension over the rows listed there.  Pairs whose
  partial score and remaining norms stay below the threshold are pruned, the others scored in full.
* Thresholds start high and are lowered, down to the window's end, until the window is full.

Anchors and rows are dealt into blocks by a hash, and a task compares two blocks.  It passes on
the best few rows of each window only, so no group of copies or common label gathers anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.llm.batches import runs
from clickpath.session import scratch_path

#: Rows and anchors that one task compares at most, and rows that make a task worth starting.
LARGEST_BLOCK = 1 << 19
SMALLEST_BLOCK = 1 << 11
#: Pairs whose partial scores are held at a time: anchors by rows.
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 256, 4096
#: Dimensions accumulated between two rounds of pruning.
STRETCH = 16
#: How far a first threshold lies between a window's end and the best possible score; then lower.
STARTS = (0.5, 0.2, 0.0)
ROUNDING = 1e-9


def matrix(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    """Vectors in whole units of 1/``scale``, rounded down; shorter ones end in zeros."""
    column = column.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), max(int(lengths.max()), 1)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(
        scale * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    return out


def remaining_norms(x: np.ndarray) -> np.ndarray:
    """Norm of each row's components from every dimension on; 0 after the last."""
    squares = np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([squares, np.zeros((len(x), 1))]))


def reaching(anchors: np.ndarray, rows: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (anchor, row) whose inner product is at least the anchor's threshold, and that product."""
    order = np.argsort(-(rows * rows).sum(axis=0), kind="stable")
    q, v = anchors[:, order], rows[:, order]
    q_rest, v_rest = remaining_norms(q), remaining_norms(v)
    needed = (least / np.maximum(q_rest[:, 0], ROUNDING)).min() * (1 - ROUNDING)
    scores, done = np.zeros((len(q), len(v))), np.zeros(len(v), int)
    for start in range(0, q.shape[1], STRETCH):
        end = min(start + STRETCH, q.shape[1])
        listed = np.flatnonzero(v_rest[:, start] >= needed)
        scores[:, listed] += q[:, start:end] @ v[listed, start:end].T
        done[listed] = end
        bound = scores + q_rest[:, done] * v_rest[np.arange(len(v)), done] * (1 + ROUNDING) + ROUNDING
        alive = bound >= least[:, None]
        if alive.sum() * STRETCH < alive.size:
            break
    a, b = np.nonzero(alive)
    full = np.concatenate([np.einsum("ij,ij->i", q[a[s:s + ROWS_AT_ONCE]], v[b[s:s + ROWS_AT_ONCE]])
                           for s in range(0, max(len(a), 1), ROWS_AT_ONCE)])
    hit = full >= least[a]
    return a[hit], b[hit], full[hit]


def best(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` entries (window, score, id) of each window with the highest scores, then the smallest ids."""
    found = found[np.lexsort((found["id"], -found["score"], found["window"]))]
    first = np.searchsorted(found["window"], found["window"])
    return found[np.arange(len(found)) - first < k]


ENTRY = np.dtype([("window", np.int64), ("score", np.float64), ("id", np.int64)])


def fill(anchors: dict, rows: dict, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> np.ndarray:
    """The best ``k`` rows in each window of each anchor.

    ``anchors`` and ``rows`` hold ``id``, ``label`` and ``v``; ``low`` and ``high`` have a line per anchor and a
    column per window, both ends included.  Rows must have the anchor's label if ``same``,
    else another.  Returns entries whose window counts on from anchor to anchor.
    """
    width = low.shape[1]
    norms = np.sqrt((anchors["v"] ** 2).sum(axis=1))[:, None]
    held = np.empty(0, ENTRY)
    for s in range(0, len(rows["id"]), ROWS_AT_ONCE):
        part = {name: column[s:s + ROWS_AT_ONCE] for name, column in rows.items()}
        reach = np.minimum(high, norms * np.sqrt((part["v"] ** 2).sum(axis=1).max()) * (1 + ROUNDING))
        # A full window only needs rows that beat, or tie with, its last entry.
        count = np.bincount(held["window"], minlength=low.size).reshape(low.shape)
        worst = np.full(low.size, np.inf)
        np.minimum.at(worst, held["window"], held["score"])
        end = np.where(count >= k, worst.reshape(low.shape), low)
        todo = np.flatnonzero((end <= reach).any(axis=1))
        for lowering in STARTS:
            if not len(todo):
                break
            open_ = end[todo] <= reach[todo]
            start = np.where(count[todo] >= k, end[todo], end[todo] + lowering * (reach[todo] - end[todo]))
            least = np.where(open_, start, np.inf).min(axis=1)
            a, b, score = reaching(anchors["v"][todo], part["v"], least)
            a = todo[a]
            fits = ((anchors["label"][a] == part["label"][b]) == same) & (anchors["id"][a] != part["id"][b])
            a, b, score = a[fits], b[fits], score[fits]
            inside = (score[:, None] >= low[a]) & (score[:, None] <= high[a])
            pair, window = np.nonzero(inside)
            new = np.empty(len(pair), ENTRY)
            new["window"], new["score"], new["id"] = a[pair] * width + window, score[pair], part["id"][b[pair]]
            # Windows without enough rows above the threshold may have more below it.
            enough = np.bincount(new["window"], minlength=low.size).reshape(low.shape)[todo] >= k
            ready = (~open_ | enough | (end[todo] >= least[:, None])).all(axis=1)
            held = best(np.concatenate([held, new[np.isin(new["window"] // width, todo[ready])]]), k)
            todo = todo[~ready]
    return held


def compare(tile: pa.Table, scale: int, k: int, same: bool) -> Iterator[np.ndarray]:
    """Entries of all windows of a tile's anchors, with the anchor's id and the window's number."""
    ids, labels, v = tile.column("id").to_numpy(), tile.column("label").to_numpy(), matrix(tile.column("v"), scale)
    asks = tile.column("asks").to_numpy()
    # Repeated ids stand side by side; the first of them counts.
    first = np.r_[True, (ids[1:] != ids[:-1]) | (asks[1:] != asks[:-1])]
    windows = tile.column("windows").to_pylist()
    rows = {"id": ids[~asks & first], "label": labels[~asks & first], "v": v[~asks & first]}
    places = np.flatnonzero(asks & first)
    groups = [places]
    if same:  # only rows of one label can meet
        groups = [places[labels[places] == label] for label in np.unique(labels[places])]
    for group in groups:
        fitting = {n: c[rows["label"] == labels[group[0]]] for n, c in rows.items()} if same and len(group) else rows
        for s in range(0, len(group), ANCHORS_AT_ONCE):
            at = group[s:s + ANCHORS_AT_ONCE]
            width = max(len(windows[i]) for i in at)
            low, high = np.full((len(at), width), np.inf), np.full((len(at), width), -np.inf)
            for line, i in enumerate(at):
                for column, window in enumerate(windows[i]):
                    low[line, column], high[line, column] = window["low"], window["high"]
            entries = fill({"id": ids[at], "label": labels[at], "v": v[at]}, fitting, low, high, same, k)
            if len(entries):
                yield ids[at][entries["window"] // width], entries["window"] % width, entries["id"], entries["score"]


def search(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], same: bool, k: int, scale: int) -> DataFrame:
    """The best ``k`` rows per anchor and window: ``anchor_id``, ``window`` (from 0), ``id`` and ``score``."""
    def block(of: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(of)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    down, across = blocks
    tiles = anchors.select(block(down).alias("a"), every(across).alias("b"), F.lit(True).alias("asks"), "id", "label", "v", "windows") \
        .unionByName(rows.select(every(down).alias("a"), block(across).alias("b"), F.lit(False).alias("asks"), "id", "label", "v"),
                     allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["a", "b"]):
            place = np.stack([table.column(c).to_numpy() for c in ("a", "b")])
            edges = np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *edges], [*edges, table.num_rows]):
                for anchor, window, i, score in compare(table.slice(start, end - start), scale, k, same):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor), pa.array(window, pa.int32()), pa.array(i), pa.array(score.astype(np.int64))],
                        ["anchor_id", "window", "id", "score"])

    found = tiles.repartition("a", "b").sortWithinPartitions("a", "b", "asks", "id", "label", "v").mapInArrow(
        run, "anchor_id long, window int, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor and positive, the hardest negatives that are still no better than the positive.

    Components are taken in whole units of 1/``scale``, rounded down, and scores are inner products of these
    integers (exact below 2**53).  An anchor's positives are its ``positives`` highest-scoring other
    rows of the same label; a positive's negatives are the ``negatives`` highest-scoring rows of other labels
    with a score from ``least_percent`` of the positive's up to the positive's.  Ties go to the
    smaller id; if there are fewer rows, all are taken.  A positive with a negative score has no negatives.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows with a NULL id, label or vector, or a NULL or non-finite component, take no part.
    Labels are whole numbers.  Of rows that repeat an id, one counts: that of the smallest label, then
    vector.  Shorter vectors count as if they ended in zeros.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), v.alias("v"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    total, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    # Anchors go to every block of rows, so there are no more blocks than keep their copies below the rows' number.
    across = max(-(-total // LARGEST_BLOCK), min(-(-total // SMALLEST_BLOCK), total // max(asking, 1)), 1)
    blocks = (-(-asking // LARGEST_BLOCK) or 1, across)
    anchors, rows = rows.filter("asks").drop("asks"), rows.drop("asks")

    def window(low: Column, high: Column) -> Column:
        return F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))

    # Below zero a positive's window is empty, so such positives aren't looked for.
    whole = anchors.withColumn("windows", F.array(window(F.lit(0), F.lit(float("inf")))))
    matches = search(whole, rows, blocks, True, positives, scale).groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))).alias("matches"))
    matches = matches.withColumnRenamed("anchor_id", "id").withColumn("windows", F.transform(
        "matches", lambda m: window(m["positive_score"] * least_percent / 100, m["positive_score"])))
    path = scratch_path(vectors.sparkSession, "positives")
    matches.write.parquet(path)
    matches = vectors.sparkSession.read.schema(matches.schema).parquet(path)
    found = search(anchors.join(matches.select("id", "windows"), "id"), rows, blocks, False, negatives, scale)
    match = F.expr("matches[window]")
    return found.join(matches.select(F.col("id").alias("anchor_id"), "matches"), "anchor_id").select(
        "anchor_id", match["positive_id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        match["positive_score"].alias("positive_score"), F.col("score").alias("negative_score"))
