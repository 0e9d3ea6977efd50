"""Documents that hold passages of benchmark items, found by a positional inverted index.

A window is a run of consecutive words of an item. The words of all windows are
counted in the corpus; a window with a word that the corpus lacks occurs nowhere.
For each other window the two rarest words are looked up: the index stores where
each such word stands. Both lists, moved by the words' offsets in the window, meet
where the window may start; the words around the place then confirm it. Places
where the two words stand a little apart from that are counted as near matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortrank.llm.stored import passing_tables, stored

BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
Store = Callable[[DataFrame, str], DataFrame]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Lower-case (A-Z) runs of letters and digits, joined by one space; every letter beyond ASCII counts."""
    return F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BREAKS, " "))


def _split(words: Column) -> Column:
    return F.when(words == "", F.array().cast("array<string>")).otherwise(F.split(words, " "))


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """`item_id`, `window` (its words joined by a space) and `n` of each window; a shorter item is one window."""
    words = benchmark.select("item_id", _split(plain_words(F.col("text"))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (words.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, size))).alias("words"))
            .select("item_id", F.array_join("words", " ").alias("window"), F.size("words").alias("n")).distinct())


def rarest_words(windows: DataFrame, texts: DataFrame, store: Store) -> DataFrame:
    """`window`, `n` and the word and offset of its rarest (`a`) and second rarest (`b`) place in the corpus.

    Windows with a word that no text has are left out. A window of one word has it in both places.
    """
    places = windows.select("window", "n").distinct().select("window", "n", F.posexplode(F.split("window", " ")).alias("at", "word"))
    terms = store(places.select("word").distinct(), "terms")
    counts = store(texts.select(F.explode(F.split("words", " ")).alias("word")).join(terms, "word")
                    .groupBy("word").agg(F.count("*").alias("count")), "counts")
    order = Window.partitionBy("window").orderBy("count", "at")
    ranked = (places.join(counts, "word").withColumn("found", F.count("*").over(Window.partitionBy("window")))
              .where("found = n").withColumn("rank", F.row_number().over(order)).where("rank <= 2"))
    place = F.struct("word", "at")
    return (ranked.groupBy("window", "n").agg(F.max(F.when(F.col("rank") == 1, place)).alias("a"),
                                              F.max(F.when(F.col("rank") == 2, place)).alias("b"))
            .select("window", "n", "a.*", F.coalesce("b", "a").alias("b"))
            .select("window", "n", F.col("word").alias("word_a"), F.col("at").alias("at_a"),
                    F.col("b.word").alias("word_b"), F.col("b.at").alias("at_b")))


def positional_index(texts: DataFrame, terms: DataFrame, size: int) -> DataFrame:
    """Postings of `terms.word`: `word`, `row`, `at` and the words within reach of a window, from `near_from` on."""
    words = texts.select("row", F.split("words", " ").alias("words"))
    near = F.greatest(F.col("at") - size + 1, F.lit(0))
    return (words.select("row", "words", F.posexplode("words").alias("at", "word")).join(terms, "word")
            .select("word", "row", "at", near.alias("near_from"),
                    F.array_join(F.slice("words", near + 1, 2 * size - 1), " ").alias("near")))


def find_windows(texts: DataFrame, windows: DataFrame, size: int, slack: int, store: Store) -> DataFrame:
    """`row`, `window`, `start`, `n` and `exact` for each place of a window, or of its two rarest words near it.

    `store` keeps the tables that the result reads.
    """
    chosen = store(rarest_words(windows, texts, store), "windows")
    terms = store(chosen.select(F.col("word_a").alias("word")).union(chosen.select("word_b")).distinct(), "terms")
    index = store(positional_index(texts, terms, size), "postings")
    first = (index.withColumnRenamed("word", "word_a").join(chosen, "word_a")
             .withColumn("start", F.col("at") - F.col("at_a")))
    whole = F.array_join(F.slice(F.split("near", " "), F.col("start") - F.col("near_from") + 1, F.col("n")), " ")
    first = first.where("start >= 0").select(
        "row", "window", "n", "start", "word_b", "at_b", (whole == F.col("window")).alias("exact"),
        F.explode(F.sequence(F.lit(-slack), F.lit(slack))).alias("shift"))
    # the second list must meet the first one exactly, or near by for a near match
    second = index.select(F.col("word").alias("word_b"), "row", F.col("at").alias("at_second"))
    return (first.withColumn("at_second", F.expr("start + at_b + shift")).join(second, ["word_b", "row", "at_second"])
            .groupBy("row", "window", "n", "start").agg(F.max(F.col("exact") & (F.col("shift") == 0)).alias("exact")))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 10, slack: int = 2,
                   keep: Sequence[str] | None = None) -> DataFrame:
    """`docs` with `row`, `n_words`, `n_hit`, `n_near` and `item_ids`; `keep` names the columns to return besides.

    All other columns stay by default; one with the name of a new one gives way to it.

    `n_hit` counts the words inside any occurrence of a window of `size` words of
    `benchmark` (`item_id`, `text`); `item_ids` names the items it belongs to, sorted as
    strings. `n_near` counts places where only a window's two rarest words stand within
    `slack` words of their distance. Null text has no words; an item without words
    has no window; a null `item_id` marks words but is not named.
    """
    added = ("row", "n_words", "n_hit", "n_near", "item_ids")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added]
    docs = stored(docs.select(*keep, F.monotonically_increasing_id().alias("row"),
                              plain_words(docs["text"]).alias("_words")), "documents")
    texts = docs.where("_words != ''").select("row", F.col("_words").alias("words"))
    windows = stored(benchmark_windows(benchmark, size), "benchmark")
    with passing_tables(docs.sparkSession) as store:
        found = stored(find_windows(texts, windows, size, slack, store), "matches")
    exact = found.where("exact")
    before = Window.partitionBy("row").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max(F.expr("start + n")).over(before), F.lit(0))
    hit = (exact.select("row", "start", "n").distinct()
           .withColumn("new", F.greatest(F.expr("start + n") - F.greatest("start", reached), F.lit(0)))
           .groupBy("row").agg(F.sum("new").alias("n_hit")))
    items = (exact.select("row", "window").distinct().join(windows.select("window", "item_id"), "window")
             .groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    near = found.where("not exact").groupBy("row").agg(F.count("*").alias("n_near"))
    n_words = F.when(F.col("_words") == "", 0).otherwise(
        F.length("_words") - F.length(F.replace("_words", F.lit(" "), F.lit(""))) + 1)
    return (docs.withColumn("n_words", n_words.cast("long")).drop("_words")
            .join(hit.join(items, "row").join(near, "row", "full"), "row", "left")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
            .withColumn("n_near", F.coalesce("n_near", F.lit(0)).cast("long"))
            .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>"))))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each text of `documents` stands in `benchmark`; the items' ids as a SHA-256."""
    found = find_benchmark(spark.read.parquet(f"{data_dir}/documents.parquet"),
                           spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near")
