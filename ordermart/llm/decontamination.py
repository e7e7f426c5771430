"""Benchmark passages in training texts, found by spaced seeds.

A seed is a hash of some words of a span of eleven, chosen by a fixed mask; the
words it skips may differ. The seeds of all benchmark items are joined with the
seeds at every position of every text. Around each hit, the item's words are
compared with the text's words at the same offset. An item counts as found where
enough words agree within a window. The two masks are chosen so that any window
of fifteen words with up to two substituted ones holds a seed without them. Items
of up to eleven words have seeds of their own: each half of the item, so that one
word may differ, or the whole item where none may.

Words are runs of letters and digits, in lower case. Defined results: null and
empty texts and items match nothing; items shorter than the window must agree in the same share of their words. Repeated
rows are reported like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tables import from_files, locator, stored, without_rows

#: Word positions that each seed reads.
MASKS = ((0, 1, 2, 5, 7, 8, 10), (0, 2, 4, 5, 6, 9, 10))
SPAN = 11
WINDOW, AGREEING = 15, 13
#: Seeds of a benchmark up to this number are sent to every executor; more are joined by shuffling.
BROADCAST_SEEDS = 2_000_000


def word_hashes(text: Column) -> Column:
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def run_seed(at: Column, length: Column) -> Column:
    return F.xxhash64(F.lit(-1), F.slice("words", at + 1, length))


def with_seeds(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """A row for every position and mask, and for every run of one of the lengths: at and seed are added to the columns, which hold words.

    Seeds that reach beyond the last word are those of fewer words.
    """
    least = min([SPAN, *lengths])
    places = F.when(F.size("words") >= least, F.sequence(F.lit(0), F.size("words") - least))
    placed = rows.withColumn("at", F.explode_outer(places)).where("at is not null")  # a test of the size would compute the words twice
    seed = lambda number, mask: F.xxhash64(F.lit(number), *(F.get("words", F.col("at") + i) for i in mask))
    runs = (run_seed(F.col("at"), F.lit(length)) for length in lengths)
    return placed.withColumn("seed", F.explode(F.array(*(seed(i, mask) for i, mask in enumerate(MASKS)), *runs)))


def with_short_seeds(items: DataFrame) -> DataFrame:
    """A row for every seed of items of up to SPAN words: at, length and seed are added to the columns, which hold words."""
    n = F.size("words")
    half = F.floor(n / 2).cast("int")
    run = lambda at, length: F.struct(at.alias("at"), length.alias("length"))
    one_may_differ = (n - 1) * WINDOW >= n * AGREEING
    runs = F.when(one_may_differ, F.array(run(F.lit(0), half), run(half, n - half))).otherwise(F.array(run(F.lit(0), n)))
    placed = items.where(n.between(1, SPAN)).withColumn("run", F.explode(runs)).select("*", "run.*").drop("run")
    return placed.withColumn("seed", run_seed(F.col("at"), F.col("length")))


def most_agreeing(item: Column, words: Column, start: Column) -> Column:
    """The most words of the item, within any window, that agree with words from start on."""
    agrees = lambda i: F.coalesce((F.get(item, i) == F.get(words, start + i)).cast("int"), F.lit(0))
    empty = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))

    def step(state: Column, i: Column) -> Column:
        now = state["now"] + agrees(i) - F.when(i >= WINDOW, agrees(i - WINDOW)).otherwise(0)
        return F.struct(now.alias("now"), F.greatest(state["most"], now).alias("most"))

    return F.aggregate(F.sequence(F.lit(0), F.size(item) - 1), empty, step, lambda state: state["most"])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, locator, item_id and agreeing_words for every benchmark item found in a row of docs.

    docs has doc_id and text, benchmark has item_id and text; other columns are not read.
    """
    items = benchmark.select("item_id", F.monotonically_increasing_id().alias("item_row"), word_hashes(F.col("text")).alias("words"))
    items = stored(items, "items")
    short = with_short_seeds(items)
    lengths = sorted(row.length for row in short.select("length").distinct().collect())  # at most SPAN numbers
    seeds = with_seeds(items.where(F.size("words") > SPAN), []).drop("words").unionByName(short.drop("words", "length"))
    seeds = stored(seeds.select("seed", "item_id", "item_row", F.col("at").alias("item_at")), "seeds")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    docs = from_files(docs, "documents")
    texts = docs.select("doc_id", locator().alias("locator"), word_hashes(F.col("text")).alias("words"))
    start = (F.col("at") - F.col("item_at")).alias("start")
    hits = with_seeds(texts, lengths).join(seeds, "seed").select(F.col("locator").alias("hit"), "item_id", "item_row", start)  # without the words, which are long
    hits = stored(hits.distinct(), "hits")
    items = items.select("item_row", F.col("words").alias("item"))
    agreeing = most_agreeing(F.col("item"), F.col("words"), F.col("start"))
    compared = texts.join(hits, F.col("locator") == F.col("hit")).join(items, "item_row")
    compared = compared.select("doc_id", "locator", "item_id", agreeing.alias("agreeing"), F.least(F.size("item"), F.lit(WINDOW)).alias("window"))
    found = compared.where(F.col("agreeing") * WINDOW >= F.col("window") * AGREEING)
    return found.groupBy("doc_id", "locator", "item_id").agg(F.max("agreeing").cast("long").alias("agreeing_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs in which no benchmark item is found, with all their columns."""
    docs = from_files(docs, "documents")
    return without_rows(docs, stored(find_passages(docs, benchmark).select("locator").distinct(), "contaminated"))
