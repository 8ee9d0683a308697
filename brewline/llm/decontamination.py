"""Find benchmark items inside documents, with Spark's own functions only.

1. A document that holds an item shares 5-word shingles with it.  Each shared
   shingle says where a window as long as the item would have to start.
2. Every such window gets a SimHash fingerprint.  Items are indexed by blocks of
   theirs, with all values that differ in a few bits: of two fingerprints within
   ``RADIUS`` bits, at least one block must agree with an indexed value.
3. For the pairs within the radius, the shingles themselves are compared, each
   weighted by how often it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.llm.components import saved
from brewline.operators.once import add_columns_once

SHINGLE_WORDS = 5
BITS = 64
BLOCK_BITS = 13
RADIUS = 19
BROADCAST_ROWS = 1_000_000

_BLOCKS = -(-BITS // BLOCK_BITS)


def _with_grams(rows: DataFrame, text: str) -> DataFrame:
    """Add ``grams``: a hash for the shingle at each word; none for fewer than five words."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")
    rows = add_columns_once(rows, {"hashes": F.transform(words, lambda w: F.xxhash64(w))})
    last = F.size("hashes") - SHINGLE_WORDS
    gram = lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(SHINGLE_WORDS)))
    grams = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), gram)).otherwise(F.array().cast("array<long>"))
    return add_columns_once(rows, {"grams": grams}).drop("hashes")


def _fingerprint(grams: Column) -> Column:
    """SimHash: each bit is what most of the shingles' hashes have there."""

    def bit(found: Column, k: Column) -> Column:
        ones = F.aggregate(grams, F.lit(0).cast("long"), lambda n, g: n + F.call_function("shiftrightunsigned", g, k).bitwiseAND(F.lit(1).cast("long")))
        return found.bitwiseOR(F.when(2 * ones > F.size(grams), F.call_function("shiftleft", F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("long"), bit)


def _blocks(fingerprint: str) -> Column:
    """The fingerprint's blocks as (block, value)."""
    mask = (1 << BLOCK_BITS) - 1
    return F.array(*(F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, k * BLOCK_BITS).bitwiseAND(F.lit(mask)).alias("value")) for k in range(_BLOCKS)))


def _numbered(grams: Column) -> Column:
    """Shingles told apart from their repeats, so that common ones count as often as both sides have them."""
    return F.transform(grams, lambda g, i: F.xxhash64(g, F.size(F.filter(F.slice(grams, 1, i), lambda x: x == g))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``start``, ``words`` and ``similarity`` of each item found in a document.

    ``start`` is the number of the first word of the window most like the item, of
    ``words`` words; similarity is the weighted Jaccard similarity of their 5-word
    shingles, in lower case.  Items of fewer than five words are too short to tell and
    aren't searched; null and short texts hold none; rows without a doc_id or
    item_id are left out.  Repeated rows give one result.
    """
    items = _with_grams(benchmark.where("item_id IS NOT NULL").select("item_id", F.col("text").alias("item_text")), "item_text").where("size(grams) > 0")
    items = saved(items.select("item_id", "grams").distinct().withColumn("item_print", _fingerprint(F.col("grams"))), "items")
    anchors = items.select(F.size("grams").alias("length"), F.posexplode("grams").alias("offset", "gram")).distinct()
    few = anchors.count() <= BROADCAST_ROWS

    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("content"), "text")
    places = _with_grams(rows, "text").select("doc_id", "content", F.posexplode("grams").alias("place", "gram"))
    starts = places.join(F.broadcast(anchors) if few else anchors, "gram").select("doc_id", "content", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("start"), "length").distinct()
    starts = saved(starts.groupBy("doc_id", "content").agg(F.collect_set(F.struct("start", "length")).alias("starts")), "window-starts")

    near = F.broadcast(starts) if starts.count() <= BROADCAST_ROWS else starts
    windows = (
        _with_grams(rows.join(near, ["doc_id", "content"]).dropDuplicates(["doc_id", "content"]), "text")
        .select("doc_id", F.explode(F.transform("starts", lambda s: F.struct(s["start"].alias("start"), F.slice("grams", s["start"] + 1, s["length"]).alias("grams")))).alias("window"))
        .select("doc_id", "window.start", F.col("window.grams").alias("window_grams"))
    )
    windows = saved(windows.withColumn("print", _fingerprint(F.col("window_grams"))), "windows")

    flips = docs.sparkSession.range(1 << BLOCK_BITS).where(F.bit_count("id") <= RADIUS // _BLOCKS).select(F.col("id").alias("flip"))
    index = items.select("item_id", "item_print", F.explode(_blocks("item_print")).alias("b")).join(flips).select("item_id", "item_print", "b.block", F.col("b.value").bitwiseXOR(F.col("flip")).alias("value"))
    probes = windows.select("print", F.explode(_blocks("print")).alias("b")).select("print", "b.*").distinct()
    pairs = probes.join(index, ["block", "value"]).where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select("print", "item_id").distinct()

    compared = windows.join(pairs, "print").join(items.select("item_id", "grams"), "item_id")
    common = F.size(F.array_intersect(_numbered(F.col("window_grams")), _numbered(F.col("grams"))))
    scored = compared.select("doc_id", "item_id", "start", (F.size("window_grams") + SHINGLE_WORDS - 1).alias("words"), (common / (F.size("window_grams") + F.size("grams") - common)).alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "words")).alias("best")
    return (
        scored.where(F.col("similarity") >= similarity).groupBy("doc_id", "item_id").agg(best)
        .select("doc_id", "item_id", (-F.col("best.before")).alias("start"), "best.words", "best.similarity")
    )
