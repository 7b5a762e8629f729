"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots of about equal length.  Slot k takes the golden-ratio point
frac(k * 0.618...), and the source whose part of the cumulative weights holds that
point.  Such points spread so evenly that every stretch of the mix is close to the
target weights.  The n-th slot of a source holds the n-th block of its words, its
documents being laid end to end in an order shuffled by hash, and again from the
start where the target asks for more words than there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from washboard.llm.storage import stored

GOLDEN = 0.6180339887498949
ROWS_PER_BUCKET = 65_536
SPANS = 1024  # equal parts of the unit interval, to find a point's source by equality
WORD = r"[^\x20\x09-\x0D]+"
WORD_START = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def running_total(rows: DataFrame, group: str, bucket: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of each group, however large a group is.

    Rows are ordered by ``bucket`` and then ``order``.  Only buckets are sorted in one
    task; what came before a bucket follows from the buckets' sums.
    """
    rows = rows.withColumn("_value", value)
    sums = rows.groupBy(group, bucket).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(F.col(group).alias("_group"), F.col(bucket).alias("_bucket"),
                         F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(before, F.col(group).eqNullSafe(F.col("_group")) & (F.col(bucket) == F.col("_bucket")))
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_value", "_inside", "_before", "_group", "_bucket"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """source, source_size and target: how many words the mix takes from each source.

    ``sizes`` has source and size.  Sources in code point order, null last, have the
    given weights in turn.  Together they give ``share`` of all words.  No target
    exceeds ``most`` times its source's size; what is over goes to the others by weight.
    There is one row per source, so these windows are small.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place + 1))
    # A source is full once the others' level, in words per weight, has passed its own limit.
    totals = totals.withColumn("limit", most * F.col("source_size")).withColumn("full_at", F.col("limit") / F.col("weight"))
    ascending = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier, onwards = (ascending.rowsBetween(*r) for r in ((Window.unboundedPreceding, -1),
                                                            (0, Window.unboundedFollowing)))
    everything = ascending.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    totals = totals.withColumn("level", level)
    level = F.first(F.when(F.col("level") <= F.col("full_at"), F.col("level")), ignorenulls=True).over(everything)
    return totals.select("source", "source_size", "weight",
                         F.least("limit", F.coalesce(level, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def slot_sources(targets: DataFrame, block_words: int) -> DataFrame:
    """slot, source and rank: the schedule of the mix, and each slot's number within its source.

    A source that is due for words but met no point gets one slot at the end.
    """
    spark = targets.sparkSession
    total = targets.agg(F.sum("target")).first()[0] or 0
    slots = int(total // block_words) + 1
    earlier = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    parts = targets.where("target > 0").withColumn("low", F.coalesce(F.sum("target").over(earlier), F.lit(0.0)) / total)
    parts = parts.withColumn("high", F.lead("low", 1, 1.0).over(Window.orderBy("low")))
    parts = parts.select("source", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * SPANS), F.floor(F.col("high") * SPANS))).alias("span"))
    # frac(k * GOLDEN) from the two halves of k, so that large k lose no digits.
    half = 1 << 20
    point = (F.floor(F.col("slot") / half) * (half * GOLDEN % 1) % 1 + F.col("slot") % half * GOLDEN) % 1
    points = spark.range(slots).toDF("slot").withColumn("point", point).withColumn("span", F.floor(F.col("point") * SPANS))
    met = (points.join(parts, "span").where("low <= point and point < high")
           .select("slot", "source", F.floor(F.col("slot") / ROWS_PER_BUCKET).alias("bucket")))
    met = running_total(met, "source", "bucket", ["slot"], F.lit(1), "rank").select("slot", "source", "rank")
    left = targets.where("target > 0").join(met.select(F.col("source").alias("met")).distinct(),
                                            F.col("source").eqNullSafe(F.col("met")), "left_anti")
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return met.union(left.select(slots - 1 + F.row_number().over(order), "source", F.lit(0)))


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
        block_words: int = 4096, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (doc_id, text, source; other columns are ignored).

    Returns two tables:

    - documents: doc_id, source, size in words, source_size and target, one row per
      document.  Rows alike in doc_id, source and size are one document.
    - parts: slot, place (the number of words before it in the slot), doc_id, source,
      size, repeat (0 or more), from_word and to_word.  Read in the order of slot and
      place, they are the mix.

    A source's words in the mix add up to its target, rounded.  A null text has no words.
    The same input gives the same mix.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).distinct(), "sizes")
    targets = stored(source_targets(sizes, weights, share, most), "targets")
    slots = stored(slot_sources(targets, block_words), "slots")
    blocks = (slots.groupBy(F.col("source").alias("_s")).agg(F.max("rank").alias("last"))
              .join(targets, F.col("_s").eqNullSafe(F.col("source")))
              .select("source", "source_size", F.round("target").cast("bigint").alias("wanted"),
                      F.greatest(F.ceil(F.round("target") / (F.col("last") + 1)), F.lit(1)).alias("block_size")))

    shuffled = sizes.withColumn("hash", F.xxhash64(F.lit(seed), "doc_id"))
    buckets = sizes.count() // ROWS_PER_BUCKET + 1
    line = running_total(shuffled.withColumn("bucket", F.pmod("hash", F.lit(buckets))), "source", "bucket",
                         ["hash", "doc_id", "size"], F.col("size"), "start")
    blocks = blocks.withColumnRenamed("source", "_s")
    repeats = F.explode(F.sequence(F.lit(0), F.lit(int(most + 0.999) - 1)))
    laid = (line.where("size > 0").join(blocks, F.col("source").eqNullSafe(F.col("_s")))
            .withColumn("repeat", repeats).withColumn("begin", F.col("start") + F.col("repeat") * F.col("source_size"))
            .withColumn("end", F.least(F.col("begin") + F.col("size"), "wanted")).where("begin < end")
            .withColumn("rank", F.explode(F.sequence(F.floor(F.col("begin") / F.col("block_size")),
                                                     F.floor((F.col("end") - 1) / F.col("block_size"))))))
    slots = slots.toDF("slot", "_slot_source", "_rank")
    at = F.col("rank") * F.col("block_size")
    parts = (laid.join(slots, F.col("source").eqNullSafe(F.col("_slot_source")) & (F.col("rank") == F.col("_rank")))
             .select("slot", (F.greatest("begin", at) - at).alias("place"), "doc_id", "source", "size", "repeat",
                     (F.greatest("begin", at) - F.col("begin")).alias("from_word"),
                     (F.least("end", at + F.col("block_size")) - F.col("begin")).alias("to_word")))
    targets = targets.withColumnRenamed("source", "_s")
    documents = (sizes.join(targets, F.col("source").eqNullSafe(F.col("_s")))
                 .select("doc_id", "source", "size", "source_size", "target"))
    return documents, parts


def words_taken(documents: DataFrame, parts: DataFrame) -> DataFrame:
    """``documents`` with the number of words that the mix takes from each, repeats counted,
    and the first and last slot that hold any of them."""
    taken = (parts.groupBy("doc_id", "source", "size")
             .agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"), F.min("slot"), F.max("slot"))
             .toDF("_d", "_s", "_n", "taken", "first_slot", "last_slot"))
    same = F.col("doc_id").eqNullSafe(F.col("_d")) & F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_n"))
    return (documents.join(taken, same, "left").drop("_d", "_s", "_n")
            .withColumn("taken", F.coalesce("taken", F.lit(0))))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word's trailing space."""
    pieces = F.split(text, WORD_START)
    return F.array_join(F.slice(pieces, 1, (n + text.rlike(r"^[\x20\x09-\x0D]").cast("int")).cast("int")), "")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of a mix, with the columns of ``docs``, in the order in which they begin in it.

    Each partition is one stretch of the mix, so every written file has the sources
    evenly interleaved, and the files in the order of their names are the whole mix.

    A document that is taken more than once has a row for each time, one that isn't
    taken has none.  One that is taken in part ends after its last word in the mix,
    and ``n_chars``, if there is such a column, is set to its new length.
    """
    _, parts = mix(docs, **settings)
    taken = stored(parts.groupBy("doc_id", "source", "size", "repeat").agg(
        F.max("to_word").alias("upto"), F.min(F.struct("slot", "place")).alias("begins")), "taken")
    slots = (taken.agg(F.max("begins.slot")).first()[0] or 0) + 1
    stretches = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = F.col("row")
    rows = docs.select(F.struct("*").alias("row")).withColumn("words", word_count(row["text"]))
    same = (row["doc_id"].eqNullSafe(F.col("doc_id")) & row["source"].eqNullSafe(F.col("source"))
            & (F.col("words") == F.col("size")))
    cut = F.col("upto") < F.col("words")
    changed = {"text": F.when(cut, first_words(row["text"], F.col("upto"))).otherwise(row["text"])}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.char_length(changed["text"]).cast(docs.schema["n_chars"].dataType)).otherwise(
            row["n_chars"])
    stretch = F.floor(F.col("begins.slot") * stretches / slots).cast("int")
    return (rows.join(taken, same).repartitionById(stretches, stretch).sortWithinPartitions("begins")
            .select(*(changed.get(c, row[c]).alias(c) for c in docs.columns)))
