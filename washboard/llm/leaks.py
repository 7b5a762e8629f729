"""Find passages of benchmark items in documents, with DataFrame functions alone.

An item is cut into windows of a few words.  A document holds a window only if it holds the
window's rarest word, so each window is looked up by that one word: the prefix that a set
join for full containment needs once words are ordered by rarity.  Where the word occurs, its
place tells where the window would begin, and only windows that fit there are compared word
by word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washboard.llm.storage import stored

# All of ASCII but digits and lower-case letters.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
FILTER_BITS = 1 << 20


def cut_words(text: Column) -> Column:
    """The words of a text with A-Z lowered: runs of digits, letters and non-ASCII characters."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, BREAKS), "")


def _bit(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FILTER_BITS))


def filter_of(words: DataFrame) -> Column:
    """One array of ``FILTER_BITS`` bits, set at the hashes of the column ``word``.

    Its size doesn't depend on the number of words, so every task can have it.  With very
    many words more bits are set and more words pass; none that was given is ever missed.
    """
    size = FILTER_BITS // 64
    slots = words.select(F.floor(_bit(F.col("word")) / 64).alias("slot"),
                         F.expr("shiftleft(1L, cast(pmod(xxhash64(word), 64) as int))").alias("bits"))
    every = words.sparkSession.range(size).select(F.col("id").alias("slot"), F.lit(0).cast("long").alias("bits"))
    joined = slots.union(every).groupBy("slot").agg(F.bit_or("bits").alias("bits"))
    return joined.agg(F.transform(F.sort_array(F.collect_list(F.struct("slot", "bits"))), lambda s: s["bits"])).scalar()


def passes(word: Column, bits: Column) -> Column:
    """Whether ``filter_of`` may have been given the word."""
    slot = F.get(bits, F.floor(_bit(word) / 64).cast("int"))
    return F.getbit(slot, F.pmod(F.xxhash64(word), F.lit(64)).cast("int")) == 1


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """The different windows of all items, each with the ids of the items that hold it.

    An item with fewer words is one window; one without words has none.  Rows with a null
    item_id have windows too, but no id to name.
    """
    cut = items.select("item_id", cut_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    return (cut.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window_words))).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("item_ids")))


def by_rarest_word(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each window with its word that is rarest in the documents, and that word's place in it.

    Windows with a word that no document holds are left out: they occur nowhere.
    """
    placed = windows.select("window", F.posexplode("window").alias("place", "word"))
    vocabulary = filter_of(placed.select("word").distinct())
    counts = (docs.select(F.explode(cut_words(F.col("text"))).alias("word")).where(passes(F.col("word"), vocabulary))
              .groupBy("word").agg(F.count("*").alias("times")))
    rarest = (placed.join(counts, "word", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "word", "place")).alias("rarest")))
    return windows.join(rarest.where("rarest.times > 0"), "window").select("window", "item_ids", "rarest.word", "rarest.place")


def find_passages(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, ``hits`` and ``item_ids``.

    ``hits`` holds the first word's number and the number after the last word of every place
    at which a window of an item stands, ``item_ids`` the different items of these windows.
    Null and empty texts have no words.  Repeated rows of ``docs`` each give a row; items may
    repeat.  Other columns of either table are ignored.
    """
    windows = stored(by_rarest_word(item_windows(items, window_words), docs), "item-windows")
    rare = filter_of(windows.select("word").distinct())
    reach = window_words - 1
    near = F.filter(F.transform("words", lambda word, i: F.when(passes(word, F.col("rare")), F.struct(
        word.alias("word"), i.alias("at"), F.least(i, F.lit(reach)).alias("before"),
        F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, 2 * reach + 1).alias("around")))), lambda x: x.isNotNull())
    scanned = stored(docs.select("doc_id", cut_words(F.col("text")).alias("words"), rare.alias("rare"))
                     .select(F.monotonically_increasing_id().alias("row"), "doc_id",
                             F.size("words").cast("long").alias("n_words"), near.alias("near")), "scanned-documents")
    start, length = F.col("at") - F.col("place"), F.size("window")
    found = (scanned.select("row", "n_words", F.inline("near")).join(windows, "word")
             .where((start >= 0) & (start + length <= F.col("n_words"))
                    & (F.slice("around", F.greatest(F.col("before") - F.col("place"), F.lit(0)) + 1, length) == F.col("window")))
             .groupBy("row").agg(F.sort_array(F.collect_set(F.struct(start.alias("start"), (start + length).alias("end")))).alias("hits"),
                                 F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids")))
    none = lambda name: F.coalesce(name, F.array().cast(found.schema[name].dataType)).alias(name)
    return scanned.select("row", "doc_id", "n_words").join(found, "row", "left").select("doc_id", "n_words", none("hits"), none("item_ids"))


def words_hit(hits: Column) -> Column:
    """How many different words the sorted ``hits`` of a document cover."""
    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto"))
    return F.aggregate(hits, zero, lambda a, h: F.struct(
        (a["words"] + F.greatest(h["end"] - F.greatest(a["upto"], h["start"]), F.lit(0))).alias("words"),
        F.greatest(a["upto"], h["end"]).alias("upto")), lambda a: a["words"].cast("long"))
