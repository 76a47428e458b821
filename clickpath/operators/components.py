"""Connected components of a graph held as a DataFrame of edges.

Each round, every node takes as its representative the neighbour (or itself)
that comes first in a random order drawn for the round, and each edge is
rewritten between representatives.  The graph shrinks by a constant factor
per round in expectation whatever its shape, so a chain of links needs
rounds in the logarithm of its length and a hub collapses at once.  The
representatives of each round are then followed back from the last round to
the first.  Every round is checkpointed to the shared folder, and edges that
become equal are merged before the next shuffle, so a giant component thins
out instead of gathering in one task.  What is left once the graph is small is
worked off without shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.session import checkpoint_root

#: Edges up to which a round runs in one task, as starting more would take longer.
SMALL = 200_000


def _in_round(col: str, seed: int):
    return F.struct(F.xxhash64(F.col(col), F.lit(seed)).alias("h"), F.col(col).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node per node of the undirected graph ``edges``.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type.  Loops and
    repeated edges are fine; edges with a NULL end are ignored.  Returns
    ``node`` and ``label``, one row per node that appears in an edge; a node
    with only a loop is its own label.  No edges give no rows.
    """
    checkpoint_root(edges.sparkSession)
    live = edges.select("src", "dst").dropna().distinct().checkpoint()
    loops = live.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("node"), F.col("src").alias("rep"))
    live = live.filter(F.col("src") != F.col("dst"))
    steps = []
    while size := live.count():
        if size <= SMALL:
            live = live.coalesce(1)
        seed = len(steps)
        ends = live.unionByName(live.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        step = (
            ends.groupBy(F.col("src").alias("node")).agg(F.min(_in_round("dst", seed)).alias("first"))
            .select("node", F.least("first", _in_round("node", seed))["node"].alias("rep")).checkpoint()
        )
        steps.append(step)
        a = step.select(F.col("node").alias("src"), F.col("rep").alias("a"))
        b = step.select(F.col("node").alias("dst"), F.col("rep").alias("b"))
        live = (
            live.join(a, "src").join(b, "dst").filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct().checkpoint()
        )
    found = steps.pop() if steps else loops
    while steps:
        later = found.select(F.col("node").alias("rep"), F.col("rep").alias("last"))
        found = steps.pop().join(later, "rep", "left").select("node", F.coalesce("last", "rep").alias("rep")).checkpoint()
    found = found.unionByName(loops.join(found, "node", "left_anti"))
    labels = found.groupBy("rep").agg(F.min("node").alias("label"))
    return found.join(labels, "rep").select("node", "label")
