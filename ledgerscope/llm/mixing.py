"""Interleaving the documents of several sources by target weights.

Sources give their documents in blocks. A source of weight ``w`` out of a total
``W`` may release its ``k``-th block (from 0) at step ``floor(k W / w)`` and has
to by ``ceil((k + 1) W / w)``; of the released blocks, the one with the earliest
deadline goes next. So at every step each source is less than one block from
its share (Pfair scheduling). The order repeats after ``W`` steps, so one cycle
is scheduled for each set of sources that still have blocks, and a join gives
every block its step.

No document is dropped or repeated. When a source runs out, the others share
its part by their weights.

All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sum of the weights at most: the steps of one cycle.
LONGEST_CYCLE = 10_000
BLOCK_DOCUMENTS = 16
OTHERS = ""


def cycle_order(quotas: DataFrame) -> DataFrame:
    """``(cycle, source, nth, step)`` from ``quotas(cycle, sources)``.

    ``sources`` is an array of ``struct<source, quota>``; ``nth`` counts the
    blocks that a source has in the cycle from 0.
    """
    # A block's release and deadline, in steps of a cycle of `total` steps.
    def release(nth: Column, quota: Column) -> Column:
        return F.floor(nth * F.col("total") / quota)

    def deadline(nth: Column, quota: Column) -> Column:
        return F.ceil((nth + 1) * F.col("total") / quota)

    def choose(state: Column, step: Column) -> Column:
        waiting = F.transform("sources", lambda source, i: F.when(
            (F.get(state["given"], i) < source["quota"])
            & (release(F.get(state["given"], i), source["quota"]) <= step),
            F.struct(deadline(F.get(state["given"], i), source["quota"]).alias("deadline"), i.alias("i"))))
        first = F.array_min(waiting)["i"]
        return F.struct(
            F.transform(state["given"], lambda n, i: n + F.when(i == first, 1).otherwise(0)).alias("given"),
            F.array_append(state["order"], first).alias("order"))

    nothing = F.struct(F.transform("sources", lambda _: F.lit(0)).alias("given"),
                       F.array().cast("array<int>").alias("order"))
    total = F.aggregate("sources", F.lit(0), lambda n, source: n + source["quota"])
    steps = quotas.withColumn("total", total).where("total > 0").select(
        "cycle", "sources", F.posexplode(F.aggregate(
            F.sequence(F.lit(0), F.col("total") - 1), nothing, choose, lambda state: state["order"]))
        .alias("step", "i"))
    in_turn = Window.partitionBy("cycle", "i").orderBy("step")
    return steps.select("cycle", F.get("sources", F.col("i"))["source"].alias("source"),
                        (F.row_number().over(in_turn) - 1).alias("nth"), "step")


def mix_sources(docs: DataFrame, weights: dict[str, int], other_weight: int = 1, id_column: str = "doc_id",
                source_column: str = "source", block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """``docs`` with two more columns: ``mixed_block`` and ``mixed_place``.

    Sorted by both, the documents are in mixed order. Sources without a weight,
    and null, count together as one source of ``other_weight``. Within a source
    the order is that of a hash of the id. If ``docs`` has columns of these
    names, they are replaced.
    """
    weights = {**weights, OTHERS: other_weight}
    if min(weights.values()) < 1 or sum(weights.values()) > LONGEST_CYCLE:
        raise ValueError(f"weights must be positive and sum to {LONGEST_CYCLE} at most")
    source = F.when(F.col(source_column).isin(*(name for name in weights if name != OTHERS)),
                    F.col(source_column)).otherwise(OTHERS)
    n = docs.count()
    # Documents are numbered in parts, as many as each part has documents, so
    # that no task holds a whole source.
    parts = max(1, round(n ** 0.5))
    names = {name: f"_mix_{name}" for name in ("source", "part", "number", "before", "block")}
    keyed = docs.drop("mixed_block", "mixed_place").withColumns({
        names["source"]: source, names["part"]: F.pmod(F.xxhash64(id_column), F.lit(parts))})
    key = [names["source"], names["part"]]
    sizes = keyed.groupBy(*key).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(names["source"]).orderBy(names["part"]).rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*key, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(names["before"]))
    number = F.row_number().over(Window.partitionBy(*key).orderBy(id_column)) - 1
    numbered = (keyed.withColumn(names["number"], number).join(before, key)
                .withColumn(names["number"], F.col(names["number"]) + F.col(names["before"]))
                .withColumn(names["block"], F.expr(f"{names['number']} div {block_documents}")))

    # One row for each weight, so the driver may hold them.
    counts = {row[0]: row[1] for row in sizes.groupBy(names["source"]).agg(F.sum("n")).toLocalIterator()}
    blocks = {name: -(-counts[name] // block_documents) for name in weights if counts.get(name)}
    if not blocks:
        return docs.withColumns({"mixed_block": F.lit(0).cast("long"), "mixed_place": F.lit(0)})
    order = _block_order(docs, blocks, weights)
    weight = F.create_map(*(F.lit(x) for name in blocks for x in (name, weights[name])))[F.col(names["source"])]
    cycle = F.expr(f"{names['block']}") - F.col(names["block"]) % weight
    cycle = (cycle / weight).cast("long")
    # All blocks that the sources gave in earlier cycles.
    given = sum((F.least(F.lit(n), cycle * weights[name]) for name, n in blocks.items()), F.lit(0))
    at = numbered.withColumns({"_mix_cycle": cycle, "_mix_nth": F.col(names["block"]) % weight, "_mix_given": given,
                               "_mix_place": (F.col(names["number"]) % block_documents).cast("int")})
    order = order.select(F.col("source").alias(names["source"]), F.col("nth").alias("_mix_nth"), "first", "last", "step")
    mixed = at.join(F.broadcast(order), [names["source"], "_mix_nth"]).where("_mix_cycle between first and last")
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in ("mixed_block", "mixed_place")]
    return mixed.select(*kept, (F.col("_mix_given") + F.col("step")).alias("mixed_block"),
                        F.col("_mix_place").alias("mixed_place"))


def _block_order(docs: DataFrame, blocks: dict[str, int], weights: dict[str, int]) -> DataFrame:
    """``(first, last, source, nth, step)``: the order in cycles ``first`` to ``last``.

    The blocks on offer change only where a source runs out, so there are at
    most two sorts of cycle for each source, of ``LONGEST_CYCLE`` steps or fewer.
    """
    changes = sorted({0} | {blocks[name] // weights[name] + i for name in blocks for i in (0, 1)})
    rows = [(first, last - 1, [(name, min(weights[name], max(0, n - first * weights[name])))
                               for name, n in blocks.items() if n > first * weights[name]])
            for first, last in zip(changes, [*changes[1:], changes[-1] + 1])]
    quotas = docs.sparkSession.createDataFrame(
        [row for row in rows if row[2]], "first long, last long, sources array<struct<source: string, quota: int>>")
    order = cycle_order(quotas.select(F.col("first").alias("cycle"), "sources"))
    return order.join(F.broadcast(quotas.select(F.col("first").alias("cycle"), "first", "last")), "cycle")


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The documents without the two columns, so placed that files written from
    them hold the mixed order: by file number, then by row."""
    ordered = mixed.repartitionByRange("mixed_block").sortWithinPartitions("mixed_block", "mixed_place")
    return ordered.drop("mixed_block", "mixed_place")
