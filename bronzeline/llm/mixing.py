"""Mix sources to target weights along a curriculum that changes over training.

Each source has a weight schedule over training time 0 to 1, linear from
``start`` to ``end``. Its integral is the source's weight in the whole mix and
so sets its target size in words. A target stops at ``MAX_EPOCHS`` times the
source's own size; the excess is shared among the others by weight.

A source is read in one fixed shuffled order, again from the start when its
target is larger than the source. A copy that begins after ``q`` of the
source's target is trained at the time when the schedule has asked for ``q``
of its words: the cumulative demand, inverted in closed form.

Scale: texts are only counted during the scan. Running totals per source come
from sums over ``BUCKETS`` slices of the shuffled order plus a window inside
one slice, so a source with a third of all rows is spread over as many groups
as any other. Only the table with one row per source meets in one task.

Null texts have size 0, null sources form a source of their own that comes
last. Repeated rows are documents of their own. An empty table gives an empty
mix. Other columns are ignored; rerunning gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bronzeline.llm.storage import BLANKS, stored

BUCKETS = 4096
MAX_EPOCHS = 2
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Slopes of their schedules, repeating: rising, falling, flat. The integral stays the weight.
SLOPES = (0.5, -0.5, 0.0)


def schedules(sources: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` weights to one row per source, from the repeating weights and slopes."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.get(F.array(*[F.lit(v) for v in values]), F.pmod(F.col("turn"), F.lit(len(values))))
    return (
        sources.withColumn("turn", turn)
        .withColumn("start", pick(WEIGHTS) * (1 - pick(SLOPES)))
        .withColumn("end", pick(WEIGHTS) * (1 + pick(SLOPES)))
        .drop("turn")
    )


def source_targets(sources: DataFrame, epochs: float) -> DataFrame:
    """Add ``target``: shares of ``epochs`` times all words by weight, none above ``MAX_EPOCHS`` of its source.

    Sources reach their ceiling in the order of size per weight. With the
    first k at their ceilings, the rest share what is left by weight; the right
    k is the first at which the next source stays below its own.
    """
    weight = (F.col("start") + F.col("end")) / 2
    ceiling = MAX_EPOCHS * F.col("source_size")
    order = Window.orderBy(F.col("source_size") / weight, F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    level = (epochs * F.sum("source_size").over(everyone) - F.coalesce(F.sum(ceiling).over(before), F.lit(0))) / (
        F.sum(weight).over(everyone) - F.coalesce(F.sum(weight).over(before), F.lit(0.0))
    )
    ranked = sources.withColumn("level", level).withColumn("free", F.col("level") * weight <= ceiling)
    shared = F.min(F.when(F.col("free"), F.struct(F.col("source_size") / weight, F.col("level")))).over(everyone)
    return ranked.withColumn(
        "target", F.least(ceiling.cast("double"), F.coalesce(shared["level"] * weight, ceiling.cast("double")))
    ).drop("level", "free")


def training_time(q: Column, start: Column, end: Column) -> Column:
    """The time by which a linear schedule has asked for the share ``q`` of its words."""
    return q * (start + end) / (start + F.sqrt(start * start + (end - start) * (start + end) * q))


def mix_sources(df: DataFrame, epochs: float = 1.5) -> DataFrame:
    """One row per document: sizes, its source's ``target``, words ``taken`` and the ``times`` of its copies."""
    columns = [c for c in ("doc_id", "text", "source") if c in df.columns]
    rows = df.select(*columns)
    place = F.xxhash64("doc_id", "text")
    rows = stored(
        rows.select(
            "doc_id", "source",
            F.coalesce(F.regexp_count("text", F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("long").alias("size"),
            place.alias("place"), F.pmod(place, F.lit(BUCKETS)).alias("bucket"),
        ),
        "mix-sizes",
    )
    slices = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("offset", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    sources = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = source_targets(schedules(sources), epochs).withColumnRenamed("source", "of")
    offsets = slices.select(F.col("source").alias("in"), F.col("bucket").alias("slice"), "offset")
    within = (
        Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    )
    ordered = (
        rows.withColumn("upto", F.sum("size").over(within))
        .join(offsets, F.col("source").eqNullSafe(F.col("in")) & (F.col("bucket") == F.col("slice")))
        .join(sources, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("begin", F.col("offset") + F.col("upto") - F.col("size"))
    )
    # A copy is taken when its middle lies before the target, so a source misses its target by half a document at most.
    laps = F.transform(F.array(*[F.lit(k) for k in range(MAX_EPOCHS)]), lambda k: F.col("begin") + k * F.col("source_size"))
    laps = F.filter(laps, lambda b: b + F.col("size") / 2 <= F.col("target"))
    share = lambda b: F.when(F.col("target") > 0, F.least(b / F.col("target"), F.lit(1.0))).otherwise(F.lit(0.0))
    times = F.transform(laps, lambda b: training_time(share(b), F.col("start"), F.col("end")))
    return ordered.withColumn("times", times).select(
        "doc_id", "place", "size", "source_size", "target", (F.size("times") * F.col("size")).cast("long").alias("taken"), "times"
    )


def mixed_documents(df: DataFrame, epochs: float = 1.5) -> DataFrame:
    """The mix itself: every taken copy with the document's columns, range-sorted by training time."""
    keyed = df.withColumn("__place", F.xxhash64("doc_id", "text"))
    plan = mix_sources(df, epochs).where(F.size("times") > 0).groupBy("doc_id", "place").agg(F.first("times").alias("__times"))
    plan = plan.select(F.col("doc_id").alias("__id"), F.col("place").alias("__at"), "__times")
    joined = keyed.join(plan, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__place") == F.col("__at")))
    copies = joined.select(*[keyed[f"`{c}`"] for c in df.columns], F.explode("__times").alias("__time"))
    return copies.repartitionByRange("__time", "doc_id").sortWithinPartitions("__time", "doc_id").drop("__time")


def mix_report(df: DataFrame) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    mixed = mix_sources(df)
    first = F.get("times", F.lit(0)).alias("first_time")
    return mixed.select("doc_id", "size", "source_size", "target", "taken", first).orderBy(F.col("first_time").asc_nulls_last(), "doc_id")
