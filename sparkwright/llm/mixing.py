"""Mixing documents so that each source takes a target share of the words.

Targets come from capped water-filling: the words are shared by weight, no
source may repeat its words more than ``max_epochs`` times, and what capped
sources cannot take is shared again by weight among the others until every
target is feasible.

Each source then takes its documents a whole number of times, and a seeded
choice of them once more, so that the taken words meet the target. Documents
that hold more than a thousandth of their source are chosen one by one,
largest first, carrying the difference along; the many small ones follow by a
hash threshold that makes up what is left. All a document needs to know is its
source's row in the plan, so texts are not shuffled by source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwright.llm.tables import WORD
from sparkwright.operators.layout import stored

#: A document with more than one part in so many of its source's words is
#: chosen on its own; a source has fewer of them than this.
LARGE_PART = 1000
#: Bits of the hash that find the range in which the threshold lies.
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rotating_weights(sources: DataFrame, source_col: str = "source", top: int = 3) -> DataFrame:
    """Weights 1 to ``top``, repeating, for sources in code point order, null
    last. One narrow row per distinct source is ranked."""
    names = sources.select(F.col(source_col).alias("source")).distinct()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return names.withColumn("weight", (F.row_number().over(order) - 1) % top + 1)


def water_fill(sources: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """Targets for ``source``, ``source_size``, ``weight`` rows.

    Each pass clamps the sources whose share exceeds their cap and shares the
    rest again; only three totals reach the caller per pass. Sources without
    weight or words get 0."""
    cap = F.col("source_size") * max_epochs
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * level > cap
        clamped, taken, weight = sources.agg(
            F.count_if(full),
            F.sum(F.when(full, cap).otherwise(0.0)),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))).cast("double"),
        ).first()
        if clamped == capped or not weight:
            break
        capped, level = clamped, max(total - taken, 0.0) / weight
    return sources.withColumn("target", F.least(cap, F.col("weight") * level).cast("double"))


def draw(seed: int, *columns: str) -> Column:
    """A seeded hash of a row's columns, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def mixing_plan(
    docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 42
) -> DataFrame:
    """One row per source: its ``source_size``, ``target``, whole ``epochs``
    and which documents are taken once more (``large_taken`` by their draw,
    the others where their draw is below ``threshold``).

    ``docs``: a stored table of ``id``, ``source``, ``size`` and ``place``,
    which tells rows apart that are alike in the others."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = weights.select(F.col("source").alias("of"), "weight")
    sources = stored(
        sizes.join(known, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")
        ),
        "source-sizes",
    )
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
    targets = stored(
        water_fill(sources, max_epochs)
        .withColumn("share", F.coalesce(share, F.lit(0.0)))
        .withColumn("epochs", F.floor("share"))
        .withColumn("part", F.col("share") - F.col("epochs"))
        .drop("share"),
        "source-targets",
    )
    of = targets.select(F.col("source").alias("of"), "source_size", "part")
    rows = docs.join(of, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "size", "source_size", "part", draw(seed, "id", "size", "place").alias("draw")
    )
    is_large = F.col("size") * LARGE_PART > F.col("source_size")
    large = choose_large(
        rows.where(is_large).groupBy("source").agg(F.collect_list(F.struct("size", "draw", "part")).alias("docs"))
    )
    ranges = stored(
        rows.where(~is_large)
        .groupBy("source", F.shiftright("draw", 63 - RANGE_BITS).alias("range"))
        .agg(F.sum("size").alias("words"), F.first("part").alias("part")),
        "draw-ranges",
    )
    before = Window.partitionBy("source").orderBy("range")
    whole = Window.partitionBy("source")
    owed = stored(
        targets.join(large.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
        .select(
            "source",
            F.coalesce("owed", F.lit(0.0)).alias("owed"),
            F.coalesce("taken", F.array().cast("array<bigint>")).alias("large_taken"),
        ),
        "large-chosen",
    )
    debts = owed.select(F.col("source").alias("of"), "owed")
    edge = stored(
        ranges.withColumn("upto", F.sum("words").over(before))
        .withColumn("all", F.sum("words").over(whole))
        .join(debts, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("need", F.col("owed") + F.col("part") * F.col("all"))
        .where((F.col("need") <= F.col("upto")) & (F.col("need") > F.col("upto") - F.col("words"))
               | (F.col("need") > F.col("all")) & (F.col("upto") == F.col("all")))
        .select("source", "range", (F.col("need") - F.col("upto") + F.col("words")).alias("need")),
        "edge-ranges",
    )
    at = edge.select(F.col("source").alias("of"), F.col("range").alias("edge"), "need")
    within = Window.partitionBy("source").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)
    last = (
        rows.where(~is_large)
        .join(at, F.col("source").eqNullSafe(F.col("of"))
              & (F.shiftright("draw", 63 - RANGE_BITS) == F.col("edge")))
        .withColumn("upto", F.sum("size").over(within))
        .groupBy("source")
        .agg(
            F.max(F.shiftleft(F.col("edge").cast("long"), 63 - RANGE_BITS)).alias("floor"),
            F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("need"), F.col("draw") + 1)).alias("found"),
        )
        .select(F.col("source").alias("of"), F.coalesce("found", "floor").alias("threshold"))
    )
    lists = owed.select(F.col("source").alias("for"), "large_taken")
    return stored(
        targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
        .join(lists, F.col("source").eqNullSafe(F.col("for")))
        .select(
            "source", "source_size", "target", "epochs", "large_taken",
            F.coalesce("threshold", F.lit(0)).alias("threshold"),
        ),
        "mixing-plan",
    )


def choose_large(sources: DataFrame) -> DataFrame:
    """Choose among each source's large documents ``docs``, largest first.

    Every document adds its part to what is owed and is taken where that
    exceeds a seeded fraction of its size. A second pass takes documents in or
    leaves them out after all where that brings what is owed closer to nothing,
    and at last the best pair of a taken and another document changes places.
    Returns each ``source`` with the draws ``taken`` and the words still ``owed``."""
    ordered = F.sort_array("docs", asc=False)
    start = F.struct(
        F.lit(0.0).alias("owed"),
        F.array().cast("array<struct<size: bigint, draw: bigint, take: boolean>>").alias("docs"),
    )

    def with_doc(state: Column, doc: Column, take: Column, owed: Column) -> Column:
        chosen = F.struct(doc["size"].alias("size"), doc["draw"].alias("draw"), take.alias("take"))
        return F.struct(owed.alias("owed"), F.concat(state["docs"], F.array(chosen)).alias("docs"))

    def first_choice(state: Column, doc: Column) -> Column:
        owed = state["owed"] + doc["part"] * doc["size"]
        take = owed > doc["size"] * (doc["draw"] / F.lit(2.0**63))
        return with_doc(state, doc, take, F.when(take, owed - doc["size"]).otherwise(owed))

    def second_choice(state: Column, doc: Column) -> Column:
        other = state["owed"] + F.when(doc["take"], doc["size"]).otherwise(-doc["size"])
        better = F.abs(other) < F.abs(state["owed"])
        return with_doc(
            state, doc, F.when(better, ~doc["take"]).otherwise(doc["take"]), F.when(better, other).otherwise(state["owed"])
        )

    def after_swap(out: Column, into: Column) -> Column:
        owed = F.col("owed") + out["size"] - into["size"]
        return F.struct(F.abs(owed).alias("off"), owed.alias("owed"), out["draw"].alias("out"), into["draw"].alias("into"))

    best_swap = F.array_min(
        F.transform("taken", lambda out: F.array_min(F.transform("others", lambda into: after_swap(out, into))))
    )
    draws = F.transform("taken", lambda doc: doc["draw"])
    swapped = F.concat(F.array_remove(draws, F.col("swap.out")), F.array("swap.into"))
    better = F.coalesce(F.col("swap.off") < F.abs("owed"), F.lit(False))
    return (
        sources.select("source", F.aggregate(ordered, start, first_choice).alias("first"))
        .select("source", F.struct("first.owed", start["docs"].alias("docs")).alias("again"), "first.docs")
        .select("source", F.aggregate("docs", F.col("again"), second_choice).alias("settled"))
        .select(
            "source",
            "settled.owed",
            F.filter("settled.docs", lambda doc: doc["take"]).alias("taken"),
            F.filter("settled.docs", lambda doc: ~doc["take"]).alias("others"),
        )
        .withColumn("swap", best_swap)
        .select(
            "source",
            F.when(better, F.col("swap.owed")).otherwise(F.col("owed")).alias("owed"),
            F.when(better, swapped).otherwise(draws).alias("taken"),
        )
    )


def copies(seed: int = 42) -> Column:
    """How often a document is taken, from ``id``, ``size``, ``place`` and
    its source's row of the plan."""
    own = draw(seed, "id", "size", "place")
    once_more = F.when(
        F.col("size") * LARGE_PART > F.col("source_size"), F.array_contains("large_taken", own)
    ).otherwise(own < F.col("threshold"))
    return (F.col("epochs") + once_more.cast("int")).cast("int")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    max_epochs: float = 3.0,
    seed: int = 42,
) -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with its ``size`` in words, its
    source's ``source_size`` and ``target``, and the ``copies`` the mix takes.

    ``weights`` has a ``source`` and a ``weight`` column and defaults to
    ``rotating_weights``. Null sources are one source; null texts have size 0;
    repeated rows are chosen one by one. An empty table gives an empty mix."""
    key = ["id", "source", "size"]
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.lit(0).cast("long").alias("place"),
    )
    narrow = stored(rows.drop("row"), "document-sizes")
    if not narrow.groupBy(*key).count().where("count > 1").isEmpty():
        # Rows that are alike need a place of their own, which only holds once stored.
        rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "documents-by-place")
        narrow = rows.drop("row")
    weights = rotating_weights(narrow) if weights is None else weights
    plan = mixing_plan(narrow, weights, max_epochs, seed)
    return rows.withColumnRenamed("source", "of").join(plan, F.col("of").eqNullSafe(F.col("source"))).select(
        "row", "size", "source_size", "target", copies(seed).alias("copies")
    )
