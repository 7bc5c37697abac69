"""Find and drop documents that contain passages of a benchmark.

Every run of ``window`` consecutive words of a benchmark item is hashed, and the
set of hashes is broadcast. Training documents are scanned once: each of their
own word windows is looked up in the set, and a hit is verified word by word.
A small bitmap of the hashes sorts out most windows before they become rows.
All of it is DataFrame expressions.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case. An item of fewer words than a window is one window of its own length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Benchmark windows that one broadcast may hold. More are looked up in several
#: scans, each with its share of the hashes.
BROADCAST_WINDOWS = 200_000

#: The bitmap has 2 ** SLOT_BITS numbers of 64 bits, whatever the benchmark's size.
SLOT_BITS = 16

_UPPER = "".join(map(chr, range(65, 91)))
_BREAKS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words_of(text: str) -> Column:
    """Column: the array of a text's words; empty for null."""
    plain = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), _UPPER + _BREAKS, _UPPER.lower() + " " * len(_BREAKS))
    return F.array_remove(F.split(plain, " "), "")


def _windows(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """Adds (length, hashes): per length the hash of the window at each word.

    Runs of words grow up to fourfold per step, each hashed from shorter runs that
    touch or overlap, which takes less than hashing every word of every window.
    Runs that pass the end of the text get a hash too; verification sorts them out.
    """
    columns, known = rows.columns, {1: "_run1"}
    rows = rows.withColumn("_run1", F.transform("words", lambda word: F.xxhash64(word)))
    for length in lengths:
        n = 1
        while n < length:
            offsets = sorted({min(k * n, length - n) for k in range(4)})
            total = n + offsets[-1]
            if total not in known:
                # A column of its own per step: inside the lambda it would be computed anew for each word.
                runs = F.transform(known[n], lambda _, at: F.xxhash64(*[F.get(known[n], at + o) for o in offsets]))
                known[total] = f"_run{total}"
                rows = rows.withColumn(known[total], runs)
            n = total
    by_length = F.array(*[F.struct(F.lit(n).alias("length"), F.col(known[n]).alias("hashes")) for n in lengths])
    return rows.select(*columns, F.inline(by_length))


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """(hash, gram, item): the windows of every item, each once per item."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words_of(text_col).alias("words"))
    lengths = list(range(1, window + 1))
    own = F.col("length") == F.least(F.lit(window), F.size("words"))
    at = _windows(items, lengths).where(own).select("item", "words", "length", F.posexplode("hashes").alias("at", "hash"))
    grams = at.select("hash", F.slice("words", F.col("at") + 1, F.col("length")).alias("gram"), "item", "length")
    return grams.where(F.size("gram") == F.col("length")).drop("length").distinct()


def _slot(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - SLOT_BITS).cast("int")


def _bitmap(grams: DataFrame) -> Column:
    """Column: a constant array of numbers with one bit set for each window's hash."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("hash").bitwiseAND(63).cast("int"))
    bits = dict(map(tuple, grams.groupBy(_slot(F.col("hash"))).agg(F.bit_or(bit)).collect()))
    return F.split(F.lit(",".join(str(bits.get(i, 0)) for i in range(1 << SLOT_BITS))), ",").cast("array<bigint>")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """(id, n_words, hit_words, items): one row per row of ``docs``.

    ``hit_words`` numbers the words, from 0, that lie in an occurrence of a
    benchmark window; ``items`` are the ids of the items whose windows occur, in
    string order. Null and empty texts have no words and no hits; an empty
    benchmark hits nothing. Repeated rows each get their row. Other columns are
    not read.
    """
    grams = benchmark_windows(benchmark, item_col, item_text_col, window).persist()
    lengths = [r[0] for r in grams.select(F.size("gram")).distinct().collect()] or [window]
    parts = max(1, math.ceil(grams.count() / BROADCAST_WINDOWS))
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), words_of(text_col).alias("words"))
    windows = _windows(rows, lengths)
    found = None
    for part in range(parts):
        share = grams.where(F.pmod("hash", F.lit(parts)) == part)
        bits = _bitmap(share)

        def known(at: Column) -> Column:
            value = F.get("hashes", at)
            return F.getbit(F.get(bits, _slot(value)), value.bitwiseAND(63).cast("int")) == 1

        everywhere = F.when(F.size("hashes") > 0, F.sequence(F.lit(0), F.size("hashes") - 1))
        # A document without any such place keeps one row, and so does one whose places fail the check.
        places = windows.withColumn("places", F.filter(everywhere, known)).select(
            "id", "row", "words", "length", "hashes", F.explode_outer("places").alias("at")
        )
        at = places.select("id", "row", "words", "length", "at", F.get("hashes", F.col("at")).alias("hash"))
        same = F.slice("words", F.col("at") + 1, F.col("length")) == F.col("gram")
        hits = at.join(F.broadcast(share.withColumnRenamed("hash", "known")), (F.col("hash") == F.col("known")) & same, "left")
        hits = hits.select("id", "row", F.size("words").alias("n_words"), "at", F.size("gram").alias("length"), "item")
        found = hits if found is None else found.unionByName(hits)
    spans = F.collect_set(F.when(F.col("length") > 0, F.struct(F.col("at").alias("first"), (F.col("at") + F.col("length") - 1).alias("last"))))
    by_doc = found.groupBy("id", "row").agg(
        F.first("n_words").cast("long").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"]))))).alias("hit_words"),
        F.array_sort(F.collect_set("item")).alias("items"),
    )
    return by_doc.select(F.col("id").alias(id_col), "n_words", "hit_words", "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **how) -> DataFrame:
    """``docs`` without those that contain a benchmark window.

    Each row is judged by its own text, so ids may be missing or repeated.
    """
    keyed = docs.withColumn("_text_hash", F.sha2(F.col(text_col).cast("string"), 256))
    hit = find_contamination(keyed, benchmark, "_text_hash", text_col, **how).where(F.size("hit_words") > 0)
    return keyed.join(hit.select("_text_hash"), "_text_hash", "left_anti").select(docs.columns)
