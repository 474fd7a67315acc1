"""Find benchmark questions in training texts, also when their names, numbers or units were changed.

Every word becomes its template form: capitalised words, numbers and units after numbers turn into typed
placeholders, other words lose trailing punctuation. Texts are cut into non-overlapping blocks of template
words, and the hashes of the blocks are joined with those of all rolling windows of the benchmark; a block
has about half the length of the shortest run that counts, so every such run contains a whole block. Blocks
that are mostly placeholders are common; in their place stand all windows around them that are as long as the
shortest run. Where even these hold nothing but placeholders, their own words are compared: names and numbers
alone, without one word in common, are no sign of a leak unless they are the same. Each
hit names an alignment of text and item. There the template words are compared one by one, and the slots are
checked: one value of the item must always stand for one value in the text. A run ends at a slot that
contradicts an earlier one, and the next run starts there. Word-for-word runs always count.

A second search treats neighbouring names as one name, and a number with its unit as one word, so that a
value may be replaced by one of more or fewer words ("Anna" by "Mary Ann", "5 km" by "5km").

Only DataFrame functions are used. Null and empty texts or items match nothing. The templates of items of fewer
than ``MIN_ITEM_WORDS`` words are too general; such items count where they stand whole and word for word.
Repeated items are reported each. Ids must be unique and not null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlens.session import materialize

MIN_ITEM_WORDS = 7
UNITS = "km|cm|mm|m|miles?|feet|ft|inch(?:es)?|kg|g|mg|lbs?|pounds?|tons?|l|ml|litres?|liters?|hours?|hrs?|minutes?|min|seconds?|s|days?|weeks?|months?|years?|dollars?|cents?|euros?|%"
NAME, NUMBER, UNIT = "N", "0", "U"
#: Stands for the white space inside a value of several words.
JOINT = "\x01"


def joined_values(text: Column) -> Column:
    """``text`` with neighbouring names, and numbers and their units, joined to one word each."""
    text = F.regexp_replace(text, r"(?<![\p{L}\p{M}])(\p{Lu}[\p{L}\p{M}]*)\s+(?=\p{Lu})", f"$1{JOINT}")
    return F.regexp_replace(text, rf"(\d)\s*(?=(?:{UNITS})(?![\p{{L}}\d]))", f"$1{JOINT}")


def template_text(text: Column) -> Column:
    """``text`` with placeholders for names, numbers and units; the number of words stays the same."""
    # possessive, since a repeated group that may go back takes stack for each repetition
    text = F.regexp_replace(text, rf"\p{{Lu}}[\p{{L}}\p{{M}}]*+(?:[{JOINT}'’-]\p{{Lu}}[\p{{L}}\p{{M}}]*+)*+", NAME)
    text = F.regexp_replace(text, r"\d++(?:[.,:/]\d++)*+", NUMBER)
    text = F.regexp_replace(text, rf"(?:0{JOINT}|(?<=0 ?))(?:{UNITS})(?![\p{{L}}\d])", UNIT)
    return without_stops(text)


def without_stops(text: Column) -> Column:
    """``text`` without the punctuation that ends words."""
    return F.regexp_replace(text, r"(?<=[\p{L}\p{M}\d%])[.,;:!?]+(?=\s|$)", "")


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _is_slot(word: Column) -> Column:
    return word.rlike(r"[N0U]")


def _is_bare(word: Column) -> Column:
    return word.isin(NAME, NUMBER, UNIT)


def _window_hash(words: str, raw: str, place: Column, size: int) -> Column:
    """Hash of the template words of a window, or of its own words if the template is all placeholders."""
    window = F.slice(words, place + 1, size)
    return F.when(F.forall(window, _is_bare), F.xxhash64(F.slice(raw, place + 1, size))).otherwise(F.xxhash64(window))


def _block_hashes(run: int, block: int) -> Column:
    """(place, hash) of each block of ``words``, or of the windows of ``run`` words around it if most of it is placeholders."""
    last = F.size("words") - run

    def around(place: Column) -> Column:
        first = F.greatest(place - (run - block), F.lit(0))
        return F.sequence(first, F.least(place, last))

    def hashes(place: Column) -> Column:
        window = F.slice("words", place + 1, block)
        wide = F.transform(around(place), lambda p: F.struct(p.alias("place"), _window_hash("words", "raw", p, run).alias("hash")))
        return F.when(F.length(F.array_join(window, "")) < 2 * block, wide).otherwise(F.array(F.struct(place.alias("place"), F.xxhash64(window).alias("hash"))))

    # a condition here and not a filter, which would build the words twice
    return F.when(F.size("words") >= run, F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - block, F.lit(0)), F.lit(block)), hashes)))


def _longest_runs() -> Column:
    """Lengths of the longest run with consistent slots (``matched``) and of the longest word-for-word run (``exact``)."""
    places = F.sequence(F.lit(0), F.size("item_words") - 1)
    # words that both values start with, such as the first word of a sentence, are not part of the names
    values = F.zip_with("item_raw", "raw", lambda old, new: F.regexp_replace(F.concat_ws(" ", old, new), rf"^([^ ]+{JOINT})([^ ]+) \1", "$2 "))
    old, new = F.transform(values, lambda v: F.substring_index(v, " ", 1)), F.transform(values, lambda v: F.substring_index(v, " ", -1))
    cells = F.arrays_zip(places.alias("at"), F.col("item_words").alias("kind"), F.col("words").alias("word"), old.alias("old"), new.alias("new"))
    slots = F.filter(cells, lambda c: _is_slot(c["kind"]) & (c["kind"] == c["word"]))

    def differ(s: Column, c: Column) -> Column:
        # names of the text around the item may be joined to its first and last word
        before = (s["at"] == 0) & s["new"].endswith(F.concat(F.lit(JOINT), c["new"]))
        after = (c["at"] == F.size("item_words") - 1) & c["new"].startswith(F.concat(s["new"], F.lit(JOINT)))
        return (s["new"] != c["new"]) & ~before & ~after

    def step(got: Column, c: Column) -> Column:
        same = c["kind"].eqNullSafe(c["word"])
        clash = F.exists(slots, lambda s: (s["at"] >= got["start"]) & (s["at"] < c["at"]) & (s["kind"] == c["kind"]) & (s["old"] == c["old"]) & differ(s, c))
        start = F.when(~same, c["at"] + 1).when(_is_slot(c["kind"]) & clash, c["at"]).otherwise(got["start"])
        run = F.when(same & c["old"].eqNullSafe(c["new"]), got["run"] + 1).otherwise(0)
        return F.struct(
            start.alias("start"), run.alias("run"), F.greatest(got["matched"], c["at"] + 1 - start).alias("matched"), F.greatest(got["exact"], run).alias("exact")
        )

    return F.aggregate(cells, F.struct(*(F.lit(0).alias(n) for n in ("start", "run", "matched", "exact"))), step)


def _leaks(texts: DataFrame, items: DataFrame, work_dir: str, min_run: int) -> DataFrame:
    """Leaks (id, item, matched_words, verbatim) of ``items`` (item, t) in ``texts`` (id, t)."""
    items = items.select("item", words_of(without_stops(F.col("t"))).alias("item_raw"), words_of(template_text("t")).alias("item_words")).filter(F.size("item_words") >= MIN_ITEM_WORDS)
    items = materialize(items, f"{work_dir}/items")
    shortest = items.agg(F.min(F.size("item_words"))).first()[0] or min_run
    run = min(min_run, shortest)
    block = (run + 1) // 2

    def item_windows(size: int, key: Column) -> DataFrame:
        places = items.select("item", "item_words", "item_raw", F.explode(F.sequence(F.lit(0), F.size("item_words") - size)).alias("place"))
        return places.select("item", "place", key.alias("hash"))

    place = F.col("place")
    windows = item_windows(block, F.xxhash64(F.slice("item_words", place + 1, block))).union(item_windows(run, _window_hash("item_words", "item_raw", place, run)))
    windows = materialize(windows, f"{work_dir}/windows")

    bare = rf"(?:^|\s)(?:[{NAME}{NUMBER}{UNIT}]\s+){{{run - 1}}}[{NAME}{NUMBER}{UNIT}](?:\s|$)"
    words = texts.select("id", "t", template_text("t").alias("template"))
    words = words.select("id", F.when(F.col("template").rlike(bare), words_of(without_stops(F.col("t")))).alias("raw"), words_of("template").alias("words"))
    blocks = words.select("id", F.inline(_block_hashes(run, block)).alias("start", "hash"))
    hits = blocks.join(windows, "hash").select("id", "item", (F.col("start") - F.col("place")).alias("shift")).distinct()
    hits = materialize(hits, f"{work_dir}/hits")

    found = texts.join(hits.select("id").distinct(), "id").select("id", words_of(without_stops(F.col("t"))).alias("raw"), words_of(template_text("t")).alias("words"))
    pairs = found.join(hits, "id").join(items, "item")

    def aligned(column: str) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size("item_words") - 1), lambda i: F.get(F.col(column), i + F.col("shift")))

    pairs = pairs.select("id", "item", "item_raw", "item_words", aligned("raw").alias("raw"), aligned("words").alias("words"))
    pairs = pairs.withColumn("runs", _longest_runs()).select("id", "item", "runs.*", F.least(F.lit(min_run), F.size("item_words")).alias("needed"))
    verbatim = F.col("exact") >= F.col("needed")
    pairs = pairs.filter(verbatim | (F.col("matched") >= F.col("needed")))
    return pairs.groupBy("id", "item").agg(F.max(F.greatest("matched", "exact")).alias("matched_words"), F.bool_or(verbatim).alias("verbatim"))


def _short_leaks(texts: DataFrame, items: DataFrame, work_dir: str) -> DataFrame:
    """Leaks of the items that are too short for a template: all their words, one after the other."""
    words = words_of(without_stops(F.col("t")))
    short = items.select("item", words.alias("words")).filter(F.size("words").between(1, MIN_ITEM_WORDS - 1))
    short = materialize(short.select("item", F.size("words").alias("n"), F.xxhash64("words").alias("hash")), f"{work_dir}/items")
    sizes = [r[0] for r in short.select("n").distinct().collect()]

    def windows(n: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size("raw") - n + 1), lambda p: F.xxhash64(F.slice("raw", p, n)))

    # without short items no text is read
    raw = texts.select("id", words.alias("raw")) if sizes else texts.select("id", F.array().cast("array<string>").alias("raw")).limit(0)
    lists = [F.when(F.size("raw") >= n, windows(n)).otherwise(F.array().cast("array<bigint>")) for n in sizes]
    hashes = F.array_distinct(F.flatten(F.array(*lists))) if lists else F.array().cast("array<bigint>")
    hits = raw.select("id", F.explode(hashes).alias("hash")).join(short, "hash")
    return hits.select("id", "item", F.col("n").alias("matched_words"), F.lit(True).alias("verbatim"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, work_dir: str, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", min_run: int = 13
) -> DataFrame:
    """One row per text and leaked item: ``matched_words`` in the longest common run, and whether it is ``verbatim``.

    A run counts from ``min_run`` words on, or when it covers a shorter item whole. A value of several words
    counts as one word where only the search for joined values finds the item.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("t")).filter(F.col("t").isNotNull())
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("t"))
    plain = _leaks(texts, items, f"{work_dir}/plain", min_run)
    joined = _leaks(*(rows.withColumn("t", joined_values(F.col("t"))) for rows in (texts, items)), f"{work_dir}/joined", min_run)
    leaks = plain.union(joined.withColumn("verbatim", F.lit(False))).union(_short_leaks(texts, items, f"{work_dir}/short"))
    leaks = leaks.groupBy("id", "item").agg(F.max("matched_words").alias("matched_words"), F.bool_or("verbatim").alias("verbatim"))
    return leaks.withColumnsRenamed({"id": id_col, "item": item_col})
