"""Temperature mixing of document sources into blocks of a fixed token budget.

A source's weight is its share of all tokens raised to an exponent: 1 keeps the shares, 0 makes
them equal. The exponent is found by bisection. Sources then run at different speeds: all
documents are used at least once, those of small sources repeatedly, each time in a new order,
and every block of the mixture holds each source at its weight.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.tables import column_name, written
from claimlens.sources.tables import read_table

HALVINGS, STEPS = 5, 6  # halvings of the exponent's range in one pass, and passes
MOST_REPEATS = 1.5
MAX_BROADCAST_SOURCES = 10_000


def count_tokens(text: Column) -> Column:
    """Runs of characters other than white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"\S+")), F.lit(0)).cast("long")


def find_exponent(sources: DataFrame, most_repeats: float | None = None, entropy: float | None = None) -> float:
    """The exponent at which ``sources`` (tokens) meet a repetition limit or a target entropy.

    Flattening raises both the entropy of the weights (in nats) and how often the smallest
    source repeats while the largest is used once. The result is the smallest exponent from 0 to
    1 that stays within every limit given. Each pass over the table tries all midpoints of the
    next HALVINGS halvings at once. Sources without tokens don't count.
    """
    known = sources.where("tokens > 0")
    total, largest, smallest = known.agg(F.sum("tokens"), F.max("tokens"), F.min("tokens")).first()
    if not total:
        return 1.0
    share = F.col("tokens") / F.lit(float(total))
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        points = [low + (high - low) * i / 2**HALVINGS for i in range(2**HALVINGS + 1)]
        sums = [F.struct(F.sum(F.pow(share, F.lit(a))).alias("z"), F.sum(F.pow(share, F.lit(a)) * F.log(share)).alias("d")) for a in points]
        found = known.agg(F.array(*sums)).first()[0]

        def within(i: int) -> bool:
            spread = a * -found[i].d / found[i].z if (a := points[i]) else 0.0
            return (most_repeats is None or (largest / smallest) ** (1 - a) <= most_repeats + 1e-12) and (
                entropy is None or spread + log(found[i].z) <= entropy + 1e-12
            )

        at, to = -1, 2**HALVINGS  # bisection: ``at`` exceeds a limit, ``to`` is taken
        while to - at > 1:
            middle = (at + to) // 2
            at, to = (at, middle) if within(middle) else (middle, to)
        if to == 0:
            return points[0]
        low, high = points[at], points[to]
    return high


def source_weights(rows: DataFrame, most_repeats: float | None, entropy: float | None) -> DataFrame:
    """For each source of ``rows`` (source, tokens): tokens, docs, weight, repeats and budget.

    ``repeats`` is how often its documents are used, once for the largest source; ``budget`` is
    the tokens that makes. A source without tokens is used once.
    """
    sources = written(rows.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs")), "sources")
    exponent = find_exponent(sources, most_repeats, entropy)
    largest = sources.agg(F.max("tokens")).first()[0] or 0
    power = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / F.lit(float(max(largest, 1))), F.lit(exponent))).otherwise(0.0)
    total = sources.agg(F.sum(power)).first()[0] or 1.0
    repeats = F.when(F.col("tokens") > 0, power * F.lit(float(max(largest, 1))) / F.col("tokens")).otherwise(1.0)
    # Rounding must not turn one full use into slightly less.
    repeats = F.greatest(F.lit(1.0), F.round(repeats, 9))
    return written(sources.select("source", "tokens", "docs", (power / total).alias("weight"), repeats.alias("repeats"), F.floor(repeats * F.col("tokens")).alias("budget")), "source-weights")


def _order(doc_id: Column, use: Column) -> Column:
    """A row's place among its source's, from 0 to 1, another one for each use."""
    return F.xxhash64(doc_id, use.cast("int")) / F.lit(2.0**64) + 0.5


def schedule(rows: DataFrame, weights: DataFrame, block_tokens: int = 1_000_000, cell: int = 2_000) -> DataFrame:
    """Every use of every row of ``rows`` (doc_id, source, tokens) with its block and place there.

    A source's documents run through in a random order as often as its budget lasts; the last
    run ends before the budget would be exceeded. A use's block follows from how much of the
    source's budget is spent, so all blocks have the same mixture. ``cell`` is the number of rows
    that one task sums up in order.
    """
    uses = F.explode(F.sequence(F.lit(0), F.ceil("repeats").cast("int") - 1))
    plan = weights.select(F.col("source").alias("of"), F.col("tokens").alias("source_tokens"), "repeats", "budget", "weight", (1 + F.floor(F.col("docs") / cell)).alias("cells"), uses.alias("use"))
    plan = F.broadcast(plan) if weights.count() <= MAX_BROADCAST_SOURCES else plan
    dealt = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("order", _order(F.col("doc_id"), F.col("use")))
    dealt = written(dealt.withColumn("cell", F.floor(F.col("order") * F.col("cells"))), "mixed-uses")
    keys = ["source", "use", "cell"]
    sums = dealt.groupBy(*keys).agg(F.sum("tokens").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source", "use").orderBy("cell")) - F.col("n")
    starts = sums.select(*[F.col(k).alias(f"of_{k}") for k in keys], before.alias("before"))
    within = F.sum("tokens").over(Window.partitionBy(*keys).orderBy("order"))
    same = (F.col("source").eqNullSafe(F.col("of_source"))) & (F.col("use") == F.col("of_use")) & (F.col("cell") == F.col("of_cell"))
    spent = F.col("use") * F.col("source_tokens") + F.col("before") + F.col("within")
    total = weights.agg(F.sum("budget")).first()[0] or 0
    blocks = max(1, -(-int(total) // block_tokens))
    block = F.least(F.lit(blocks - 1), F.floor(F.greatest(F.lit(0), F.col("spent") - 1) / F.greatest(F.lit(1), F.col("budget")) * blocks))
    placed = (
        dealt.withColumn("within", within).join(starts, same).withColumn("spent", spent)
        .where((F.col("use") + 1 <= F.col("repeats")) | (F.col("spent") <= F.col("budget")))
        .withColumn("block", block.cast("long"))
    )
    place = F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64("doc_id", "use", "block"), "doc_id", "use"))
    return placed.select("doc_id", "source", "tokens", "use", "weight", "repeats", "order", "block", (place - 1).alias("place"))


def mix(docs: DataFrame, most_repeats: float | None = MOST_REPEATS, entropy: float | None = None) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, source and any others), each as often as the mixture uses it.

    These are the uses that :func:`schedule` places, made without shuffling texts: of a source's
    last, partial run it takes the rows up to the last place that the schedule reached.
    """
    rows = written(docs.select("doc_id", "source", count_tokens(F.col("text")).alias("tokens")), "counted-rows")
    weights = source_weights(rows, most_repeats, entropy)
    partial = schedule(rows, weights).where("use + 1 > repeats").groupBy(F.col("source").alias("of")).agg(F.max("order").alias("reached"))
    plan = weights.join(partial, F.col("source").eqNullSafe(F.col("of")), "left")
    plan = written(plan.select("source", F.floor("repeats").cast("int").alias("whole"), F.coalesce("reached", F.lit(-1.0)).alias("reached")), "source-plan")
    name = column_name(docs.columns, "plan")
    plan = plan.select(F.struct("source", "whole", "reached").alias(name))
    plan = F.broadcast(plan) if plan.count() <= MAX_BROADCAST_SOURCES else plan
    whole = F.col(f"{name}.whole")
    uses = whole + (_order(F.col("doc_id"), whole) <= F.col(f"{name}.reached")).cast("int")
    joined = docs.join(plan, docs["source"].eqNullSafe(F.col(f"{name}.source")))
    return joined.withColumn(name, F.explode(F.sequence(F.lit(1), uses))).select(*docs.columns)


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks of a training mixture of all documents, no source repeated beyond the usual limit."""
    docs = read_table(spark, data_dir, "documents")
    rows = written(docs.select("doc_id", "source", count_tokens(F.col("text")).alias("tokens")), "counted-rows")
    return schedule(rows, source_weights(rows, MOST_REPEATS, None)).drop("order", "repeats")
