"""Mixing of sources to target weights, along a curriculum in which the weights change over time.

The sources share a budget of words by weight, but none gives more than twice its size; what one source
cannot give is shared out again among the others by weight.

Each source also has a schedule: its weight moves in a line from a first to a last factor while training
runs from 0 to 1.  The integral of that line is the source's demand up to a time.  A source's documents
are laid end to end in a fixed random order, again and again until its target is met, and each use of a
document is due when the demand reaches its place: the integral is inverted, which for a line is the root
of a quadratic.  Sorting by that position gives the training order.

All steps are SQL expressions.  Running sums are taken within 4,096 slices of each source and then over
the slices, so a source that holds most of the rows is not summed in one task.

Null texts have size 0.  Rows without a source form a source of their own, the last one.  Rows with equal
or null ids keep their own place.  With equal input, every run gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeflow.llm.words import WORDS
from intakeflow.sources.tables import read_table

WEIGHTS = (5, 2, 1)  # of the sources in order of their names, repeating
BUDGET = 1.5  # words to take, in sizes of the whole input
MAX_USES = 2
SLICES = 4096

# Weight factors at the start and at the end of training, for the sources in order, repeating.
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))


def repeating(values: tuple, number: Column) -> Column:
    """The entry of ``values`` for a number from 0 on, starting over at the end."""
    return F.array(*map(F.lit, values))[(number % len(values)).cast("int")]


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """Per source of ``sized`` (source, size): its number, size and target.

    The sources that give all they can are those with the least size per weight, so in that order the
    first split that leaves no other source above its limit is the one that repeated sharing ends with.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weighed = sizes.withColumn("source_no", number).withColumn("weight", repeating(weights, F.col("source_no")))
    ratio = F.col("source_size") / F.col("weight")
    everything = Window.partitionBy(F.lit(0))
    fuller = Window.partitionBy(F.lit(0)).orderBy(ratio, "source_no").rowsBetween(Window.unboundedPreceding, -1)
    given = F.coalesce(F.sum("source_size").over(fuller), F.lit(0)) * MAX_USES
    used = F.coalesce(F.sum("weight").over(fuller), F.lit(0))
    level = (F.sum("source_size").over(everything) * budget - given) / (F.sum("weight").over(everything) - used)
    levels = weighed.withColumns({"ratio": ratio, "level": level})
    open_level = F.when(F.col("level") <= F.col("ratio") * MAX_USES, F.struct("ratio", "source_no", "level"))
    limit = (F.col("source_size") * MAX_USES).cast("double")
    shared = F.coalesce(F.min(open_level).over(everything)["level"] * F.col("weight"), limit)
    return levels.select("source", "source_no", "source_size", F.least(limit, shared).alias("target"))


def due_time(share: Column, first: Column, last: Column) -> Column:
    """When a source's demand reaches ``share`` of its total, with a weight that moves from ``first`` to ``last``."""
    slope = last - first
    root = F.sqrt(first * first + slope * (first + last) * share)
    return F.when(slope == 0, share).otherwise((root - first) / slope)


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """``docs`` with size, source_size, target, taken and ``uses``; columns of those names are replaced.

    ``uses`` has an entry per pass over the source that takes the document: its position in training, from
    0 to 1, and the words taken.  Only the document at which a target is met is taken in part.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    order = F.xxhash64(id_column, text_column)
    sized = docs.withColumns(
        {
            "size": F.regexp_count(text, F.lit(WORDS)).cast("long"),
            "_mix_order": order,
            "_mix_slice": F.pmod(order, F.lit(SLICES)),
        }
    )
    source = F.col(source_column).alias("source")
    slices = sized.groupBy(source, "_mix_slice").agg(F.sum("size").alias("size")).checkpoint()
    before = Window.partitionBy("source").orderBy("_mix_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("slice_start", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size")
    targets = source_targets(slices).withColumnRenamed("source", "name")
    starts = starts.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        F.struct("source", "slice_start", "source_no", "source_size", "target").alias("_mix"), F.col("_mix_slice").alias("_mix_at")
    )
    placed = sized.join(
        starts, (sized["_mix_slice"] == F.col("_mix_at")) & sized[source_column].eqNullSafe(F.col("_mix.source"))
    )
    within = Window.partitionBy(source_column, "_mix_slice").orderBy("_mix_order").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_mix.slice_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    first, last = (repeating(side, F.col("_mix.source_no")) for side in zip(*SCHEDULES))

    def use(number: int) -> Column:
        place = F.col("_mix_start") + number * F.col("_mix.source_size")
        words = F.least(F.col("size"), F.round(F.col("_mix.target")).cast("long") - place)
        position = due_time(place / F.col("_mix.target"), first, last)
        return F.when(words > 0, F.struct(position.alias("position"), words.alias("words")))

    uses = F.array_compact(F.array(*map(use, range(MAX_USES))))
    return (
        placed.withColumn("_mix_start", start)
        .withColumn("uses", uses)
        .withColumns(
            {
                "source_size": F.col("_mix.source_size"),
                "target": F.col("_mix.target"),
                "taken": F.aggregate("uses", F.lit(0).cast("long"), lambda total, one: total + one["words"]),
            }
        )
        .drop("_mix", "_mix_at", "_mix_slice", "_mix_order", "_mix_start")
    )


def training_order(mixed: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per use of a document, range-sorted by its position; the text is cut to the words taken."""
    used = mixed.withColumn("use", F.explode("uses"))
    words = F.split(F.trim(F.regexp_replace(text_column, r"[ \t-\r]+", " ")), " ")
    cut = F.array_join(F.slice(words, 1, F.col("use.words").cast("int")), " ")
    text = F.when(F.col("use.words") < F.col("size"), cut).otherwise(F.col(text_column))
    return used.withColumn(text_column, text).orderBy("use.position")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document, its source's size and target, the words taken and their positions in training.

    Documents are in the order of their first use; those that are not used come last, by id.
    """
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    rows = mixed.select("doc_id", "size", "source_size", "target", "taken", F.col("uses.position").alias("positions"))
    return rows.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
