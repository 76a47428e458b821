"""Mixing sources to target weights by Poisson replication.

Every document is repeated a Poisson-distributed number of times whose mean is
its source's repetition rate: the rows the mixture wants from the source,
divided by the rows there are.  The draw inverts the Poisson distribution at a
uniform number hashed from the document's id and a seed, so a rerun, or a task
repeated after a lost executor, makes the same copies.  All copies are then
dealt over the cluster and ordered by a second hash: a global shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest mean drawn in one step.  Larger means are sums of several draws.
STEP = 16.0
#: Sources up to which the small table of rates is broadcast.
BROADCAST_SOURCES = 100_000


def uniform(*parts) -> Column:
    """A number in [0, 1) hashed from the given columns and constants."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def poisson_thresholds(rate: float | Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... for a mean up to ``STEP``,
    as far as double precision tells them from 1."""
    rate = F.lit(rate) if isinstance(rate, float) else rate
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(80)), start,
        lambda acc, k: F.struct(
            (acc["p"] * rate / k).alias("p"),
            F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + acc["p"] * rate / k)).alias("sums")),
    )["sums"]


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, source_col: str = "source",
                 total: int | None = None, temperature: float = 0.5) -> DataFrame:
    """(``source``, ``rows``, ``rate``): the mean number of copies per document of each source.

    ``weights`` are the shares the mixture should have (any positive scale);
    sources it leaves out get weight 0.  Without weights, a source weighs its row
    count to the power ``temperature``: 1 keeps the proportions, 0 makes all
    sources equal.  The mixture has ``total`` rows in expectation, by default
    as many as ``docs``.  NULL is a source of its own.
    """
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        weighed = counts.withColumn("weight", F.pow(F.col("rows").cast("double"), F.lit(temperature)))
    else:
        given = [(s, float(w)) for s, w in weights.items()]
        table = docs.sparkSession.createDataFrame(given, "source string, weight double")
        weighed = counts.join(table, counts["source"].eqNullSafe(table["source"]), "left").select(
            counts["source"], "rows", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    sums = weighed.agg(F.sum("weight").alias("weights"), F.sum("rows").alias("all")).first()
    if not sums["weights"]:
        return weighed.select("source", "rows", F.lit(0.0).alias("rate"))
    wanted = float(total if total is not None else sums["all"])
    return weighed.select("source", "rows", (F.col("weight") / sums["weights"] * wanted / F.col("rows")).alias("rate"))


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, id_col: str = "doc_id",
        source_col: str = "source", total: int | None = None, temperature: float = 0.5, seed: int = 0) -> DataFrame:
    """Repeat documents so that sources reach their target shares, in random order.

    Returns the columns of ``docs`` plus ``copy``, which counts a document's
    copies from 0 and takes the place of a column of that name; documents that draw 0
    copies are absent.  Draws depend on the
    id, the source and the seed, so rows that repeat an id in one source repeat
    its count too.  No documents, or no weight on any source present, give no
    rows.  See :func:`source_rates` for the weights.
    """
    rates = source_rates(docs, weights, source_col, total, temperature)
    # A mean above STEP is drawn as a sum of equal smaller Poisson draws.
    draws = F.greatest(F.ceil(F.col("rate") / STEP).cast("int"), F.lit(1))
    rates = rates.select(F.col("source").alias("_source"), draws.alias("_draws"),
                         poisson_thresholds(F.col("rate") / draws).alias("_sums"))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    picked = docs.join(rates, docs[source_col].eqNullSafe(rates["_source"]))

    def drawn(i: Column) -> Column:
        u = uniform(F.col(id_col), F.col(source_col), F.lit(seed), i)
        return F.size(F.filter("_sums", lambda s: s <= u))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), lambda n, i: n + drawn(i))
    numbers = F.when(copies > 0, F.sequence(F.lit(0), copies - 1))
    dealt = picked.select(*(docs[c] for c in docs.columns if c != "copy"), F.explode(numbers).alias("copy"))
    place = F.xxhash64(F.col(id_col), F.col("copy"), F.lit(seed), F.lit("place"))
    return dealt.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")
