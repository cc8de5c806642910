"""Finding benchmark items in documents, also when their numbers, names or units were changed.

Texts become templates in which numbers, capitalised names and units are typed
placeholders. Windows of template words are joined by hash, and what fills the
placeholders must then agree: one filler of the item always stands for the
same filler in the document. Windows of the plain words in lower case are joined
too, as names cannot be told in a copy without capitals. Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.sizes import broadcast_if_small

WINDOW = 8
LEAST_LITERALS = 4
LEAST_SHARE = 0.3
#: So many words in a row are a leak, whatever their share of the item; letters that count as words count half.
LONG_RUN = 13

#: A letter of a script that puts no spaces between words. The first of them is at 0E00; other letters need no look at their script.
UNSPACED = r"[\x{E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]"

NUMBER, NAME, UNIT = "#", "@", "~"
#: Words that count as a unit after a number.
UNITS = ("km", "m", "cm", "mm", "kg", "g", "mg", "l", "ml", "s", "ms", "min", "h", "km/h", "mph", "mi", "ft", "in", "lb", "lbs", "oz",
         "seconds", "minutes", "hours", "days", "weeks", "months", "years", "miles", "metres", "meters", "degrees",
         "percent", "cents", "dollars", "euros", "pounds", "usd", "eur", "gbp")


def bare(text: Column) -> Column:
    """The text without punctuation; its words keep their places. Letters of scripts without spaces are words."""
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\s]+", "")
    return F.trim(F.regexp_replace(text, f"({UNSPACED})", " $1 "))


def words(text: Column) -> Column:
    return F.split(F.lower(text), r"\s+")


def template(text: Column) -> Column:
    """The words of a bare text, with placeholders for numbers, names and units."""
    units = "|".join(sorted({u.replace("/", "") for u in UNITS}, key=len, reverse=True))
    text = F.regexp_replace(text, r"\p{N}+", NUMBER)
    text = F.regexp_replace(text, rf"(?<=# ?)(?:{units})\b", UNIT)
    return words(F.regexp_replace(text, r"\b\p{Lu}\p{Ll}+", NAME))


def hashed(words: Column) -> Column:
    """Every word as a number, so that windows, which share their words, need not hash the letters again."""
    return F.transform(words, lambda w: F.xxhash64(w))


def windows(of: str, plain: bool, size: int = WINDOW) -> Column:
    """Place and hash of every run of ``size`` hashed words of a column; those of plain words differ from those of templates."""
    starts = F.when(F.size(of) >= size, F.sequence(F.lit(0), F.size(of) - size)).otherwise(F.array().cast("array<int>"))
    run = lambda i: F.xxhash64(*(F.get(of, i + k) for k in range(size)), F.lit(plain))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), run(i).alias("window")))


def item_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of every item's template and plain words, with the item's words and the starts that its share counts.

    Template windows with fewer than ``LEAST_LITERALS`` real words are left
    out, as unrelated texts share them. The share counts the starts of the
    others, or all starts where there are none. An item shorter than a window
    has one window of all its plain words, so only its exact words match.
    """
    items = benchmark.filter("item_id IS NOT NULL").select("item_id", bare("text").alias("text")).filter("text != ''").distinct()
    items = items.select("item_id", words(F.col("text")).alias("item_words"), template(F.col("text")).alias("template"))
    literal = lambda w: ~F.regexp_replace(w, f"[{NUMBER}{NAME}{UNIT}]", "").isin("")
    items = items.withColumns({"hashed_words": hashed(F.col("item_words")), "hashed_template": hashed(F.col("template"))})
    telling = F.filter(windows("hashed_template", False), lambda w: F.size(F.filter(F.slice("template", w["at"] + 1, WINDOW), literal)) >= LEAST_LITERALS)
    every = F.coalesce(*(F.when(F.size("item_words") == n, windows("hashed_words", True, n)) for n in range(1, WINDOW)), windows("hashed_words", True))
    items = items.withColumns({"telling": telling, "every": every})
    items = items.withColumn("counted", F.when(F.size("telling") > 0, F.col("telling.at")).otherwise(F.col("every.at")))
    rows = [items.select("item_id", "item_words", "template", "counted", F.lit(plain).alias("plain"), F.inline(of))
            for plain, of in ((False, "telling"), (True, "every"))]
    return rows[0].unionByName(rows[1]).withColumnRenamed("at", "item_at")


def leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """One row for each benchmark item of which a document has ``least_share``, or ``LONG_RUN`` words in a row.

    ``share`` is the part of the item's windows found with agreeing fillers,
    ``exact`` says whether all fillers are the item's own. Null texts and
    rows without an id match nothing. Documents that repeat an id count as one.
    ``item_size`` is the item's number of words: an item of one or two words is
    found in every text that has them.
    """
    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    known = broadcast_if_small(item_windows(benchmark), "item-windows")
    short = [r[0] for r in known.select(F.size("item_words")).distinct().collect() if r[0] < WINDOW]
    found = docs.select("doc_id", bare(F.col("text")).alias("text"))
    found = found.select("doc_id", hashed(template(F.col("text"))).alias("template"), hashed(words(F.col("text"))).alias("words"))
    found = found.select("doc_id", F.inline(F.concat(
        windows("template", False), *(windows("words", True, n) for n in (WINDOW, *short)))))
    found = found.join(known.select("window", "item_id", "item_at", "plain"), "window")
    met = found.groupBy("doc_id", "item_id", "plain", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("starts"))
    met = broadcast_if_small(met, "template-matches")
    items = known.select("item_id", "item_words", "template", "counted").distinct()
    texts = docs.join(met, "doc_id").select("doc_id", "item_id", "shift", "starts", words(bare(F.col("text"))).alias("doc_words"))
    texts = texts.join(items, "item_id")

    covered = F.array_distinct(F.flatten(F.transform("starts", lambda s: F.sequence(s, F.least(s + WINDOW, F.size("item_words")) - 1))))
    texts = texts.withColumn("covered", covered)
    slots = F.filter("covered", lambda i: F.get("template", i).rlike(f"[{NUMBER}{NAME}{UNIT}]"))
    pairs = F.array_distinct(F.transform(slots, lambda i: F.struct(
        F.get("item_words", i).alias("item"), F.get("doc_words", i + F.col("shift")).alias("doc"))))
    checked = texts.withColumn("slots", pairs).filter(F.size("slots") == F.size(F.array_distinct("slots.item")))
    weight = lambda i: F.when(F.get("template", i).rlike(UNSPACED), 1).otherwise(2)
    run = lambda i: F.aggregate(F.sequence(i, i + (2 * LONG_RUN - 1)), F.lit(0), lambda n, k: F.when(
        (n < 0) | (n >= 2 * LONG_RUN), n).when(F.array_contains("covered", k), n + weight(k)).otherwise(-1))
    long = F.exists("covered", lambda i: run(i) >= 2 * LONG_RUN)
    exact = F.forall("slots", lambda s: s["item"].eqNullSafe(s["doc"]))
    share = F.size(F.array_intersect(F.flatten(F.collect_list("starts")), F.first("counted"))) / F.size(F.first("counted"))
    return (checked.groupBy("doc_id", "item_id")
            .agg(share.alias("share"), F.bool_and(exact).alias("exact"), F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"),
                 F.bool_or(long).alias("long"), F.first(F.size("item_words")).alias("item_size"))
            .filter((F.col("share") >= least_share) | F.col("long")).drop("long"))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
