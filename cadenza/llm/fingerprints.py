"""SimHash fingerprints of documents, and the search for near ones.

Every pair of neighbouring words is a term. The 64 bits of its hash vote for or
against the bits of the fingerprint, as often as the term occurs. Texts that
share many terms have fingerprints that differ in few bits. Fingerprints within
a chosen distance are found with tables over permuted blocks of bits: few
differing bits leave some blocks untouched, so near fingerprints agree on the
untouched blocks in at least one table.

All of this is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import read_table
from cadenza.session import work_dir

_PAIRED = 0x100000001
_FIRST = -(1 << 63)


def fingerprint_rows(texts: DataFrame, keys: list[str], text: str = "_text") -> DataFrame:
    """One row per distinct ``keys`` with the fingerprint (a long) of column ``text``.

    A bit is set if more than half of the terms' hashes have it. The last word
    counts as a term of its own; a null text or one without words gives 0.
    ``keys`` must tell the rows apart. Two bits are counted in one sum, 32 bits
    apart, which holds for texts of up to four thousand million words.
    """
    words = F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")), " +")
    terms = (texts.select(*keys, words.alias("_words"))
             .select(*keys, F.inline(F.arrays_zip(F.col("_words").alias("a"),
                                                  F.slice("_words", 2, 2147483647).alias("b")))))
    hashed = terms.select(*keys, F.when(F.col("a") != "", F.xxhash64("a", "b")).alias("_hash"))
    votes = hashed.groupBy(*keys).agg(F.count("_hash").alias("_terms"), *[
        F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(_PAIRED))).alias(f"_{i}") for i in range(32)])

    def bit(i: int, ones: Column) -> Column:
        return F.when(ones * 2 > F.col("_terms"), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))

    bits = [bit(i, F.col(f"_{i}").bitwiseAND(F.lit(0xFFFFFFFF))) for i in range(32)]
    bits += [bit(i + 32, F.shiftrightunsigned(f"_{i}", 32)) for i in range(32)]
    return votes.select(*keys, reduce(Column.bitwiseOR, bits).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / 64


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, spare: int = 2) -> DataFrame:
    """All pairs (query, fingerprint, distance) that differ in at most ``radius`` bits.

    Both tables have a column ``fingerprint``; equal values count once. The bits
    are cut into ``radius + spare`` blocks. There is a table for each choice of
    ``spare`` blocks, whose bits are its key. More spare blocks make longer keys
    with fewer candidates, but more tables.
    """
    count = radius + spare
    cuts = [64 * i // count for i in range(count + 1)]
    masks = [sum((1 << cuts[b + 1]) - (1 << cuts[b]) for b in chosen) for chosen in combinations(range(count), spare)]

    def table(rows: DataFrame, name: str) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("table"), F.col(name).bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m))
                         .alias("bits")) for i, m in enumerate(masks)]
        return (rows.filter("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
                .select(name, F.inline(F.array(*keys))))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return (table(queries, "query").join(table(fingerprints, "fingerprint"), ["table", "bits"])
            .select("query", "fingerprint", distance.alias("distance")).filter(F.col("distance") <= radius).distinct())


def with_near_counts(rows: DataFrame, column: str, searched: Column, radius: int = 3) -> DataFrame:
    """Add ``n_near``: how many other fingerprints in ``column`` differ in at most ``radius`` bits.

    Equal fingerprints count once. Rows that aren't ``searched`` get null. The
    rows are written to the session's shared folder, as they are read again.
    """
    folder = work_dir(rows.sparkSession, "fingerprints")
    rows.write.parquet(folder)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    queries, table = stored.filter(searched), stored.select(F.col(column).alias("fingerprint"))
    near = near_fingerprints(queries.select(F.col(column).alias("fingerprint")), table, radius)
    counts = near.groupBy(F.col("query").alias(column)).agg((F.count("*") - 1).alias("n_near"))
    return (queries.join(counts, column, "left").select(*rows.columns, "n_near")
            .union(stored.filter(~searched).withColumn("n_near", F.lit(None).cast("long"))))


def with_next_text(documents: DataFrame, rows_per_range: int = 250, most_ranges: int = 100_000) -> DataFrame:
    """Each document with the text of the next one by ``doc_id``; the first follows the last.

    Documents are dealt into ranges of ids, and the first document of a range
    also visits the range before (``_visits``), so that one shuffle of the texts
    brings neighbours together. Returns _range, _place (position in it),
    _visits, doc_id, text and _next. Null ids come first; rows with the same id
    are ordered by a hash of their text.
    """
    order = F.coalesce(F.col("doc_id"), F.lit(_FIRST))
    ranges = min(max(1, documents.count() // rows_per_range), most_ranges)
    found = documents.agg(F.min(order).alias("first"), F.percentile_approx(
        order, [i / ranges for i in range(1, ranges)] or [0.5], max(10_000, 20 * ranges)).alias("cuts")).first()
    cuts = sorted({c for c in found["cuts"] or [] if c > found["first"]})
    bounds = F.lit(cuts).cast("array<long>") if cuts else F.array().cast("array<long>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))] or [F.lit(0)])
    at = F.aggregate(steps, F.lit(0), lambda reached, step: F.when(
        F.get(bounds, reached + step - 1) <= F.col("_order"), reached + step).otherwise(reached))
    first = F.when(F.col("_order") == found["first"], F.lit(len(cuts))).when(
        F.col("_order") == F.get(bounds, F.col("_at") - 1), F.col("_at") - 1)
    placed = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), order.alias("_order"))
              .withColumn("_at", at)
              .select("doc_id", "text", "_order", F.inline(F.filter(F.array(
                  F.struct(F.col("_at").alias("_range"), F.lit(False).alias("_visits")),
                  F.struct(first.alias("_range"), F.lit(True).alias("_visits"))),
                  lambda place: place["_range"].isNotNull()))))
    line = Window.partitionBy("_range").orderBy("_visits", "_order", F.xxhash64("text"))
    return placed.select("_range", F.row_number().over(line).alias("_place"), "_visits", "doc_id", "text",
                         F.lead("text").over(line).alias("_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    In the copy the last half of the characters gives way to the first as many
    of the next document. For documents whose id is divisible by 50, ``n_near``
    is the number of other fingerprints in the table within three bits.
    """
    rows = with_next_text(read_table(spark, folder, "documents"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("_next", F.lit(1), half))
    keys = ["_range", "_visits", "_place", "doc_id", "n_chars", "edited_sha256"]
    versions = (rows.withColumn("_edited", F.when(~F.col("_visits"), edited))
                .select("_range", "_visits", "_place", "doc_id", F.length("text").cast("long").alias("n_chars"),
                        F.sha2("_edited", 256).alias("edited_sha256"),
                        F.posexplode(F.array("text", "_edited")).alias("_version", "_text"))
                .filter("_text is not null"))
    prints = fingerprint_rows(versions, [*keys, "_version"])
    line = Window.partitionBy("_range").orderBy("_visits", "_place", "_version")
    own, copy, following = (F.col("fingerprint"), F.lead("fingerprint", 1).over(line), F.lead("fingerprint", 2).over(line))

    def digits(value: Column) -> Column:
        return F.lpad(F.lower(F.hex(value)), 16, "0")

    found = (prints.select("*", copy.alias("_copy"), following.alias("_following"))
            .filter("_version = 0 and not _visits")
            .select("doc_id", "n_chars", "edited_sha256", digits(own).alias("fingerprint"),
                    digits(F.col("_copy")).alias("edited_fingerprint"),
                    likeness(own, F.col("_copy")).alias("near_edited"),
                    likeness(own, F.col("_following")).alias("near_next"), own.alias("_own")))
    return with_near_counts(found, "_own", F.coalesce(F.col("doc_id") % 50 == 0, F.lit(False))).drop("_own")
