"""Removal of lines that resemble an earlier line, by an exact set-similarity join.

Two lines match when their distinct words have a Jaccard similarity of 0.8 or more.  The words of
each line are put in one order, long ones first, as these are rare.  Lines that match have two
neighbouring words in common near the start of that order: a word that only one line has spoils
at most two pairs of neighbours there and one pair of the other line, which leaves a whole pair
among the first 0.4n + 1 of a line of n words.  (The last word's neighbour is the line's end.)
So only lines that share such a pair meet, and two words are hardly ever shared by chance.

Each line is compared with the earliest one that has the same pair.  Only the existence of an
earlier match counts, so the lines that have found one are done, and only the others meet all
earlier lines with that pair.  Most pairs of lines are ruled out by lengths and signatures, the
rest are verified on all their words.  Lines equal in text form a class first, so one with very
many copies is compared once.

Every word flips one bit of its line's signature.  Words that two lines share cancel out, so
signatures never differ in more bits than the lines differ in words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.expressions import let
from creditlens.llm.runs import stage
from creditlens.session import broadcast_if_small

PART_BITS = 40  # of a pair's hash; lines that meet by chance are told apart later, and the shuffle is smaller
PLACES = 1 << 20  # places of lines, two numbers each, that may be broadcast so that no texts are shuffled
KEY_BITS = 48  # of a line's key where lines meet; another line with the same bits is only compared in vain


def _line_table(texts: DataFrame) -> DataFrame:
    """Rows (_row, id, line, content, key), one for each line with words."""
    lines = texts.select("_row", "id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    return lines.where(F.col("content").rlike(r"[^\x20\x09-\x0D]")).withColumn("key", F.xxhash64("content"))


def _number(word: Column) -> Column:
    """A word's hash below its negative length, so that longer words have lower numbers."""
    return F.shiftleft((-F.length(word)).cast("long"), 56).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 8))


def _words(line: Column) -> Column:
    """The distinct words of a line as numbers: the longest words first, those of one length by hash."""
    # Spark splits at a single character several times faster than at a pattern.
    spaced = F.when(line.rlike(r"[\x09-\x0D]"), F.translate(line, "\t\n\x0b\f\r", " " * 5)).otherwise(line)
    return F.sort_array(F.array_remove(F.array_distinct(F.transform(F.split(spaced, " "), _number)), _number(F.lit(""))))


def _parts(lines: DataFrame) -> DataFrame:
    """Rows (part, short, mark): the pairs of neighbouring words by which each line can meet others.

    `short` has the lower bits of the line's key.  The upper byte of `mark` is its number of words,
    255 if there are more, and the other bits are its signature.  Pairs fill the upper bytes and
    keys the lower ones of neighbouring columns: changing bytes that stand side by side take less
    room in a compressed shuffle.
    """
    words = lines.select(F.col("key").bitwiseAND((1 << KEY_BITS) - 1).alias("short"), _words(F.col("content")).alias("words"))
    signature = F.expr("aggregate(words, 0L, (s, w) -> s ^ shiftleft(1L, cast(w & 63 as int)))").bitwiseAND((1 << 56) - 1)
    size = F.shiftleft(F.least(F.size("words"), F.lit(255)).cast("long"), 56)
    # The outer form never adds a filter on the words, for which they would be taken apart twice.
    starts = words.select("short", "words", size.bitwiseOR(signature).alias("mark")).select(
        "short", "words", "mark", F.explode_outer(F.sequence(F.lit(0), F.expr("least(2 * size(words) div 5, size(words) - 1)").cast("int"))).alias("i"))
    pair = F.xxhash64(F.get("words", F.col("i")), F.get("words", F.col("i") + 1))
    return starts.select(pair.bitwiseAND(-1 << (64 - PART_BITS)).alias("part"), "short", "mark")


def _alike(a: Column, b: Column) -> Column:
    """Whether two lines can be similar, by the lengths and signatures in their marks."""
    sizes = [F.shiftrightunsigned(x, 56) for x in (a, b)]
    differing = F.bit_count(a.bitwiseXOR(b).bitwiseAND((1 << 56) - 1))
    return (5 * F.least(*sizes) >= 4 * F.greatest(*sizes)) & (4 * differing <= F.least(*sizes))


def _shared_parts(lines: DataFrame) -> DataFrame:
    """The rows of `_parts` whose part several different lines have, each once."""
    parts = _parts(lines).repartition("part")
    several = parts.groupBy("part").agg(
        F.count("*").alias("n"), *(f(c).alias(f"{c}{i}") for c in ("short", "mark") for i, f in enumerate((F.min, F.max)))).where(
        (F.col("short0") < F.col("short1")) & ((F.col("n") > 2) | _alike(F.col("mark0"), F.col("mark1")))).select("part")
    return parts.join(several.hint("shuffle_hash"), "part").distinct()


def _place() -> Column:
    return F.struct("id", "line", "_row")


def _classes(lines: DataFrame) -> DataFrame:
    """Rows (key, first, copied, number): the different lines, where each comes first, numbered in that order."""
    return (lines.groupBy("key").agg(F.min(_place()).alias("first"), (F.count("*") > 1).alias("copied"))
            .orderBy("first").withColumn("number", F.monotonically_increasing_id()))


def _meetings(shared: DataFrame, first: DataFrame) -> DataFrame:
    """Rows (part, number, mark, other, large): the lines that share a part.

    `other` is the earliest of them, if it comes before this line and can be similar.  Only lines
    with such a partner and those of parts with more than two lines are kept.
    """
    short = F.col("key").bitwiseAND((1 << KEY_BITS) - 1).alias("short")
    together, earliest = Window.partitionBy("part"), F.col("earliest")
    other = F.when((earliest["number"] < F.col("number")) & _alike(F.col("mark"), earliest["mark"]), earliest["number"])
    return (shared.join(first.select(short, "number"), "short")
            .select("part", "number", "mark", F.min(F.struct("number", "mark")).over(together).alias("earliest"),
                    (F.count("*").over(together) > 2).alias("large"))
            .select("part", "number", "mark", other.alias("other"), "large").where("large or other is not null"))


def _other_pairs(meetings: DataFrame, settled: DataFrame) -> DataFrame:
    """Pairs (number, other) of the lines that are not settled and the earlier lines of their parts that can be similar."""
    large = meetings.where("large").select("part", "number", "mark")
    a, b = large.join(broadcast_if_small(settled), "number", "left_anti").alias("a"), large.alias("b")
    return a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("b.number") < F.col("a.number"))
                  & _alike(F.col("a.mark"), F.col("b.mark"))).select("a.number", F.col("b.number").alias("other"))


def _with_near_signatures(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs (number, other) that signatures of 256 bits don't rule out, which tells long lines apart, too."""
    quarters = [F.expr(f"aggregate(words, 0L, (s, w) -> if((w & 192) = {64 * i}, s ^ shiftleft(1L, cast(w & 63 as int)), s))") for i in range(4)]
    signed = stage(words.select("number", F.struct(F.size("words").alias("n"), *(q.alias(f"s{i}") for i, q in enumerate(quarters))).alias("a")))
    a, b = F.col("a"), F.col("b")
    differing = sum((F.bit_count(a[f"s{i}"].bitwiseXOR(b[f"s{i}"])) for i in range(4)), F.lit(0))
    return (pairs.join(signed, "number").join(signed.select(F.col("number").alias("other"), a.alias("b")), "other")
            .where(9 * differing <= a["n"] + b["n"]).select("number", "other"))


def _later_of_similar(pairs: DataFrame, first: DataFrame, texts: DataFrame) -> DataFrame:
    """Numbers of the lines that are similar to the `other` one of a pair (number, other), judged on all words.

    The words are read again from the first text that has the line.
    """
    pairs = stage(pairs.distinct())
    asked = pairs.select(F.explode(F.array("number", "other")).alias("number")).distinct().join(first, "number")
    asked = broadcast_if_small(stage(asked.select("number", F.xxhash64("first._row", "first.line").alias("place"))), PLACES)
    words = stage(_line_table(texts).join(asked, F.xxhash64("_row", "line") == F.col("place")).select("number", _words(F.col("content")).alias("words"))
                  .dropDuplicates(["number"]))
    others = words.select(F.col("number").alias("other"), F.col("words").alias("other_words"))
    common = F.size(F.array_intersect("words", "other_words"))
    return (_with_near_signatures(pairs, words).join(words, "number").join(others, "other")
            .where(5 * common >= 4 * (F.size("words") + F.size("other_words") - common)).select("number").distinct())


def remove_similar_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows and columns of `docs`, the text without its later matches, plus `n_lines_removed`.

    A line goes if an equal or similar line comes earlier, ordered by id and line number;
    matches are judged on the input.  Lines without words always stay.  A null text stays null.
    Rows equal in id and text are one document delivered twice and keep the same lines; a null
    id comes first, and different texts with one id are taken line by line.  An existing column `n_lines_removed` is replaced; an empty table gives an
    empty result.
    """
    # Other columns travel in a struct, so that none clashes with a name used here.
    text = F.col(text_col).cast("string")
    rows = docs.select(F.struct(*(c for c in docs.columns if c != text_col)).alias("own"), F.xxhash64(F.col(id_col), text).alias("_row"), text.alias("text"))
    texts = rows.select("_row", F.col("own")[id_col].alias("id"), "text").where("text is not null")
    lines = _line_table(texts)
    shared = stage(_shared_parts(lines))  # the largest shuffle comes while no other table is on disk
    lines = stage(lines.drop("content"))
    first = stage(_classes(lines))
    meetings = stage(_meetings(shared, first))
    settled = stage(_later_of_similar(meetings.where("other is not null").select("number", "other"), first, texts))
    late = stage(_later_of_similar(_other_pairs(meetings, settled), first, texts))
    copies = first.join(settled.union(late).withColumn("late", F.lit(True)), "number", "left").where("late or copied")
    copies = stage(copies.select("key", "first", "late"))  # a plain table, so that Spark can split a line with very many copies
    gone = (lines.join(copies, "key").where(F.col("late") | (_place() > F.col("first")))
            .groupBy("_row").agg(F.collect_set("line").alias("_gone")))
    kept = F.array_join(let(F.map_from_arrays("_gone", F.transform("_gone", lambda i: F.lit(True))), lambda gone: F.filter(
        F.split("text", "\n"), lambda x, i: gone[i].isNull())), "\n")
    new = {text_col: F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept),
           "n_lines_removed": F.coalesce(F.size("_gone"), F.lit(0)).cast("long")}
    columns = [*docs.columns, *(c for c in new if c not in docs.columns)]
    return rows.join(gone, "_row", "left").select(*((new[c] if c in new else F.col("own")[c]).alias(c) for c in columns))
