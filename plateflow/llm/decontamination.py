"""Benchmark questions inside documents, also with other numbers and names.

Texts are turned into templates: numbers, names and units of measure become
typed placeholders.  Runs of template words are joined with those of the
benchmark, and what stands in the placeholders is compared: a re-used
question replaces each value of the original by one other value throughout,
a chance likeness does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
SIMILARITY = 0.8
# Template windows of the benchmark that may be broadcast (16 bytes of key and
# a few short words each); a larger benchmark is joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

# Words, and windows around them, that documents are searched for before all
# their windows are made; a larger benchmark goes without that step.
MOST_SEEDS = 20_000

WORD_BREAK = "[^\\p{L}\\p{N}\x01\x02\x03]+"
SLOT = "[\x01\x02]|\\p{N}"

# Marks in front of a word that fills a placeholder, or may.
_NAME, _UNIT, _OPENER = "\x01", "\x02", "\x03"
UNITS = ("km|m|cm|mm|miles?|feet|inch(?:es)?|kg|g|mg|tons?|pounds?|litres?|liters?|l|ml|hours?|h|minutes?|min|seconds?|s|"
         "days?|weeks?|months?|years?|percent|dollars?|euros?|cents?|usd|eur|mph|kmh|degrees?")


def marked_text(text: Column) -> Column:
    """A text in lower case with a mark before every name, unit and opener.

    A name is a capitalised word that does not begin a sentence or line; one
    that does is an opener, a name or not.  A unit follows a number."""
    text = F.translate(F.coalesce(text, F.lit("")), _NAME + _UNIT + _OPENER, "   ")
    units = F.regexp_replace(text, rf"(?<=\p{{N}})\s?(?i:({UNITS}))(?![\p{{L}}\p{{N}}])", f" {_UNIT}$1")
    text = F.when(text.rlike(r"\p{N}"), units).otherwise(text)
    text = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;:] )(?=\p{Lu}\p{Ll})", _NAME)
    return F.lower(F.regexp_replace(text, rf"(?<![\p{{L}}\p{{N}}{_NAME}{_UNIT}])(?=\p{{Lu}}\p{{Ll}})", _OPENER))


def _is_slot(word: Column) -> Column:
    return word.rlike(SLOT)


def template(word: Column) -> Column:
    """A marked word, or the placeholder it fills; an opener stays a word."""
    return F.when(word.startswith(_OPENER), F.substring(word, 2, 1 << 30)).when(word.startswith(_NAME), F.lit("<name>")).when(word.startswith(_UNIT), F.lit("<unit>")).otherwise(
        F.regexp_replace(word, r"\p{N}+", "<number>"))


def windows(texts: DataFrame, key: str, seeds: list[str] | None = None, wanted: list[int] | None = None) -> DataFrame:
    """One row (key, words, position, window hash) for each run of ``WINDOW``
    template words; a shorter text is one run, a text without words has none.
    ``as_names`` is the hash with openers taken for names, NULL without openers.
    With ``seeds``, only of texts in which a run that holds one of these words
    has a hash in ``wanted``."""
    words = texts.select(key, marked_text(F.col("text")).alias("_text"))
    words = words.select(key, F.array_remove(F.split("_text", WORD_BREAK), "").alias("_words"), "_text")
    t = F.when(F.col("_text").rlike(f"{SLOT}|{_OPENER}"), F.transform("_words", template)).otherwise(F.col("_words"))
    words = words.where(F.size("_words") > 0).select(key, "_words", t.alias("_template"))
    words = words.withColumn("_named", F.transform("_words", lambda w, i: F.when(w.startswith(_OPENER), F.lit("<name>"))
                                                   .otherwise(F.get("_template", i))))
    t, last = F.col("_template"), F.greatest(F.size("_template") - WINDOW, F.lit(0))
    run = lambda of, i: F.xxhash64(*[F.get(of, i + k) for k in range(WINDOW)])
    every = F.sequence(F.lit(0), last)
    if seeds is not None:
        marked = seeds + [_OPENER + seed for seed in seeds]
        near = F.filter(F.transform("_words", lambda w, i: F.when(w.isin(marked), i)), lambda i: i.isNotNull())
        starts = F.array_distinct(F.flatten(F.transform(near, lambda i: F.sequence(
            F.least(F.greatest(i - WINDOW + 1, F.lit(0)), last), F.least(i, last)))))
        hashes = F.flatten(F.transform(starts, lambda i: F.array(run(t, i), run(F.col("_named"), i))))
        listed = ",".join(f"{h}L" for h in wanted) or "NULL"
        # No filter: it would be moved below the columns it needs and repeat their work for every word.
        words = words.withColumn("_near", hashes)
        every = F.when(F.expr(f"exists(_near, h -> h IN ({listed}))"), every)
    runs = F.transform(every, lambda i: F.struct(
        i.alias("position"), run(t, i).alias("window"), F.nullif(run(F.col("_named"), i), run(t, i)).alias("as_names")))
    return words.select(key, "_words", F.inline(runs))


def either_way(runs: DataFrame) -> DataFrame:
    """Runs under their hash and, with an opener, also under that of a name."""
    both = F.array_compact(F.array("window", "as_names"))
    return runs.withColumn("window", F.explode(both)).drop("as_names")


def seed_words(items: DataFrame, similarity: float) -> list[str] | None:
    """Words of which every document that holds an item has at least one, in
    one of the item's windows.

    Too few windows of an item may be missing from such a document to miss all
    windows around its longest words.  So each item gives as many of its
    longest words as it takes for their windows to outnumber those that may be
    missing.  None if an item has too few plain words or the list is too long.
    """
    plain = F.filter("item.words", lambda w: w.rlike(r"^\p{L}+$"))
    longest = F.array_max(F.transform(plain, lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))
    may_miss = F.floor(F.lit(1 - similarity) * F.count("*") + F.lit(1e-9)).cast("int")
    by_length = F.reverse(F.array_sort(F.collect_list(longest)))
    seeds = (items.groupBy("item_id").agg(F.get(by_length, may_miss).alias("least"), by_length.alias("longest"))
             .select("least", F.explode_outer(F.filter("longest", lambda w: w >= F.col("least"))).alias("seed"))
             .select(F.when(F.col("least").isNotNull(), F.col("seed.word")).alias("seed")).distinct())
    found = [r.seed for r in seeds.limit(MOST_SEEDS + 1).collect()]
    return None if None in found or len(found) > MOST_SEEDS else found


def alignments(similarity: float) -> Column:
    """Ways to lay an item over a document, each with the item's windows found.

    A window may occur in several places, so each way starts from one of them
    and takes the place of every other window that fits it best: only those
    that fit exactly, those up to an item's length off, or all.  As a match
    misses few windows, it has one of the few that occur least often."""
    may_miss = F.floor(F.lit(1 - similarity) * F.col("total") + F.lit(1e-9)).cast("int")
    shifts = F.transform("windows", lambda w: F.transform(w["places"], lambda p: p["position"] - w["position"]))
    rarest = F.slice(F.array_sort(F.transform(shifts, lambda s: F.struct(F.size(s).alias("n"), s.alias("shifts")))), 1, may_miss + 1)
    starts = F.array_distinct(F.flatten(F.transform(rarest, lambda r: r["shifts"])))

    def nearest(start: Column) -> Column:
        return F.transform("windows", lambda w: F.struct(w["words"].alias("theirs"), F.array_min(F.transform(
            w["places"], lambda p: F.struct(F.abs(p["position"] - w["position"] - start).alias("off"), p["words"].alias("ours")))).alias("at")))

    laid = F.transform(starts, nearest)
    within = lambda most: F.transform(laid, lambda way: F.filter(way, lambda w: w["at"]["off"] <= most))
    return F.array_distinct(F.concat(within(F.lit(0)), within(F.col("total") + WINDOW), laid))


def _slots(window: Column) -> Column:
    """What stands in the placeholders of a window, in the item and the document.
    An item's openers are left out: most are no names and may change freely."""
    plain = lambda words: F.transform(words, lambda w: F.ltrim(w, F.lit(_NAME + _UNIT + _OPENER)))
    pairs = F.arrays_zip(window["theirs"].alias("marked"), plain(window["theirs"]).alias("theirs"),
                         plain(window["at"]["ours"]).alias("ours"))
    return F.transform(F.filter(pairs, lambda p: _is_slot(p["marked"])),
                       lambda p: F.struct(p["theirs"].alias("theirs"), p["ours"].alias("ours")))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, ``share`` of the
    item's windows found, ``n_slots`` distinct placeholder values compared and
    ``reworded`` (some of them differ).

    An item is found if at least ``similarity`` of its windows occur in the
    document and its placeholder values map to the document's one to one, for
    some choice of places (see ``alignments``); the fullest one is reported.
    An item under ``WINDOW`` words is found only in a document of just these
    words.  NULL and empty texts match nothing; rows with the same doc_id
    count as one document; repeated benchmark rows count once.
    """
    items = windows(benchmark.select("item_id", "text").distinct(), "item_id")
    items = items.groupBy("item_id", "window").agg(F.min(F.struct("position", F.slice("_words", F.col("position") + 1, WINDOW)
                                                                 .alias("words"), "as_names")).alias("item"))
    totals = items.groupBy("item_id").agg(F.count("*").alias("total"))
    wanted = either_way(items.withColumn("as_names", F.col("item.as_names"))).groupBy("window").agg(F.collect_list(F.struct("item_id", "item.position", "item.words")).alias("items"))
    n_windows = wanted.count()
    if n_windows <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)
    seeds = seed_words(items, similarity)
    if seeds is not None:
        words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
        docs = docs.where(F.exists(words, lambda w: w.isin(seeds)))
    hashes = [r.window for r in wanted.select("window").limit(MOST_SEEDS + 1).collect()] if seeds is not None else []
    if len(hashes) > MOST_SEEDS:
        seeds = None
    found = (either_way(windows(docs, "doc_id", seeds, hashes)).join(wanted, "window")
             .select("doc_id", "window", "position", F.slice("_words", F.col("position") + 1, WINDOW).alias("words"), "items"))
    found = found.groupBy("doc_id", "window").agg(F.collect_list(F.struct("position", "words")).alias("places"),
                                                  F.first("items").alias("items"))
    pairs = (found.select("doc_id", F.explode("items").alias("item"), "places")
             .groupBy("doc_id", "item").agg(F.flatten(F.collect_list("places")).alias("places"))
             .groupBy("doc_id", F.col("item.item_id").alias("item_id"))
             .agg(F.collect_list(F.struct("item.position", "item.words", "places")).alias("windows"))
             .join(F.broadcast(totals) if n_windows <= BROADCAST_WINDOWS else totals, "item_id")
             .where(F.size("windows") / F.col("total") >= similarity))
    theirs = F.size(F.array_distinct(F.transform("slots", lambda p: p["theirs"])))
    ours = F.size(F.array_distinct(F.transform("slots", lambda p: p["ours"])))
    passed = (pairs.select("doc_id", "item_id", "total", F.explode(alignments(similarity)).alias("matched"))
              .withColumn("share", F.size("matched") / F.col("total")).where(F.col("share") >= similarity)
              .withColumn("slots", F.array_distinct(F.flatten(F.transform("matched", _slots))))
              .where((F.size("slots") == theirs) & (theirs == ours)))
    best = F.max(F.struct("share", F.size("slots").alias("n_slots"),
                          (~F.exists("slots", lambda p: p["theirs"] != p["ours"])).alias("verbatim")))
    return (passed.groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.share", "best.n_slots", (~F.col("best.verbatim")).alias("reworded")))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    leaks = benchmark_leaks(docs, benchmark, similarity).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("_leak")), "left_anti")
