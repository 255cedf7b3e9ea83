"""Lines repeated across documents, as keep bitmaps per document.

Every line long enough to matter is reduced to a 128-bit hash of its key. The hashes are
range-partitioned and sorted by hash, document and position, so the first document that
holds a line streams by before the others. What comes out is small: for each document the
64-line words of its bitmap in which some line is dropped.

A line that a large part of the corpus repeats would fill one partition, so the few lines
above a fixed share of all lines are set apart first. Only their smallest document matters,
which a partial aggregate finds without moving the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atlasweave.llm.storage import stored

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Lines that each make up more than one in COMMON_LINES of all lines: so many at most. The
# sketch that finds them only decides which way a line takes, not whether it is dropped.
COMMON_LINES = 1000
TRACKED_LINES = 16_384
ALL_KEPT = -1


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z lower-cased and other letters as they are."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``id, text`` to one row per long enough line: ``h1, h2, id, position``."""
    lines = docs.where("id IS NOT NULL").select("id", F.posexplode(text_lines(F.col("text"))).alias("position", "line"))
    keys = lines.select("id", "position", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    return keys.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "id", "position")


def repeated_line_positions(lines: DataFrame) -> DataFrame:
    """``id, position`` of the lines that also stand in a document with a smaller id."""
    tops = lines.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(h1, {COMMON_LINES}, {TRACKED_LINES})").alias("top"))
    hashes = tops.select("n", F.explode("top").alias("t")).where(F.col("t.count") * COMMON_LINES > F.col("n")).select(F.col("t.item").alias("h1"))
    common = F.broadcast(stored(hashes))  # COMMON_LINES rows at most
    first = lines.join(common, "h1").groupBy("h1", "h2").agg(F.min("id").alias("first_id"))

    in_order = lines.join(common, "h1", "left_anti").repartitionByRange("h1", "h2").sortWithinPartitions("h1", "h2", "id", "position")
    same_line = Window.partitionBy("h1", "h2").orderBy("id", "position")
    later = in_order.withColumn("first_id", F.first("id").over(same_line))
    everywhere = lines.join(F.broadcast(first), ["h1", "h2"])
    return later.unionByName(everywhere).where("id > first_id").select("id", "position")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """Bitmaps of the lines to keep when every repeated line stays in one document only.

    A line is known by its key (blanks stripped at both ends, A-Z lower-cased). Keys of at
    least ``min_chars`` characters found in several documents keep their lines in the
    smallest id alone. Returns a row for each document that loses a line: the id column,
    ``n_dropped`` and ``bitmap``, an array of (``word``, ``keep``) in which bit ``p % 64``
    of word ``p / 64`` tells whether line ``p`` stays; words with nothing dropped are left
    out. Documents without an id keep all lines. Rows that repeat an id count as one
    document. Other columns are ignored.
    """
    lines = stored(line_hashes(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), min_chars))
    dropped = repeated_line_positions(lines).select("id", F.floor(F.col("position") / 64).cast("int").alias("word"), F.expr("1L << (position % 64)").alias("bit"))
    words = dropped.groupBy("id", "word").agg(F.bit_or("bit").alias("bits"))
    entry = F.struct("word", F.bitwise_not("bits").alias("keep"))
    return words.groupBy(F.col("id").alias(id_col)).agg(
        F.sum(F.bit_count("bits")).cast("long").alias("n_dropped"), F.sort_array(F.collect_list(entry)).alias("bitmap")
    )


def kept_text(text: Column, bitmap: Column) -> Column:
    """The text without the lines that its bitmap drops; a NULL bitmap keeps all."""
    words = F.map_from_entries(bitmap)

    def stays(_line: Column, position: Column) -> Column:
        keep = F.coalesce(F.try_element_at(words, F.floor(position / 64).cast("int")), F.lit(ALL_KEPT).cast("long"))
        return F.getbit(keep, F.pmod(position, F.lit(64))) == 1

    return F.when(bitmap.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.filter(text_lines(text), stays), "\n"))
