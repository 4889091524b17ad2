"""Passages that a file shares with other files, whatever their line breaks.

Comparing every stretch of words with every other would shuffle one row per word.
Instead, each stretch is first reduced to its mark: the smallest hash of the short
word runs in it. Neighbouring stretches mostly have the same mark and equal
stretches always do, so only stretches whose mark also occurs in another file
are compared in full.

A notice that many files end with would give a row for every pair of them. So
files are never paired: a stretch is described by the set of its files, and the
files of a passage are counted once for all passages with the same sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textledger.operators import ranking, sequence
from textledger.operators.joins import spread_join
from textledger.sources.tables import kept_table

SHORTEST_PASSAGE = 20
#: Words in the runs that marks are drawn from.
MARK_WORDS = 10
#: From so many files on, a set of files is united with others once, not for every passage.
COMMON_FILES = 32


def _hash(*values: Column) -> Column:
    """128 bits, enough for all stretches of a large corpus to differ."""
    return F.struct(F.xxhash64(*values).alias("h1"), F.xxhash64(F.lit(1), *values).alias("h2"))


def _set_of(column: str) -> Column:
    """The number of the group's values, which must differ, and 128 bits that stand for them in any order."""
    return F.struct(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(column)).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), column)).alias("y")
    )


def _marks(words: Column, length: int) -> Column:
    """The mark of the stretch that begins at each word."""
    runs = F.transform(
        F.sequence(F.lit(1), F.size(words) - MARK_WORDS + 1), lambda i: F.xxhash64(F.slice(words, i, MARK_WORDS))
    )

    def smallest(runs: Column) -> Column:
        stretches = F.sequence(F.lit(1), F.size(words) - length + 1)
        return F.transform(stretches, lambda i: F.array_min(F.slice(runs, i, length - MARK_WORDS + 1)))

    return F.transform(F.array(runs), smallest)[0]


def repeated_passages(lines: DataFrame, length: int = SHORTEST_PASSAGE) -> DataFrame:
    """``(path, start, words, files, other_path)``: runs of words that all lie in stretches shared with other files.

    A stretch is ``length`` consecutive words of a file. ``start`` is the run's place among the file's words, ``files``
    the number of other files that hold a stretch of it and ``other_path`` the first of them.
    """
    blocks = sequence.word_blocks(lines, overlap=length - 1).where(F.size("words") >= length)
    blocks = kept_table(blocks.withColumn("marks", _marks(F.col("words"), length)), "word-blocks")
    places = kept_table(_stretches_to_compare(blocks, length), "stretches")
    holders = kept_table(places.select("stretch", "path").distinct(), "stretch-files")
    shared = kept_table(_file_sets(holders), "shared-stretches")

    found = spread_join(places, shared, "stretch", "at").select(
        "path", "block", "at", "files", F.when(F.col("first") == F.col("path"), F.col("second")).otherwise(F.col("first")).alias("other")
    )
    runs = kept_table(_runs(found, length), "passages")
    sets = runs.select("path", "start", F.explode("sets").alias("files")).distinct()
    # Runs with the same sets have the same files: those are counted once.
    same = sets.groupBy("path", "start").agg(_set_of("files").alias("union"))
    same = kept_table(same, "passage-unions")
    counted = _union_sizes(sets, same, holders, shared)
    whole = runs.groupBy("path", "start").agg(F.max("end").alias("end"), F.min("other").alias("other_path"))
    return whole.join(same, ["path", "start"]).join(counted, "union").select(
        "path", "start", (F.col("end") - F.col("start")).alias("words"), (F.col("n_files") - 1).alias("files"), "other_path"
    )


def _stretches_to_compare(blocks: DataFrame, length: int) -> DataFrame:
    """``(path, block, at, stretch)`` for the stretches whose mark occurs in two files or more."""
    marks = blocks.select("path", "block", F.explode(F.array_distinct("marks")).alias("mark"))
    file = F.xxhash64("path")
    common = marks.groupBy("mark").agg(F.min(file).alias("a"), F.max(file).alias("b")).where("a != b").select("mark")
    found = spread_join(marks, common, "mark", "path").groupBy("path", "block").agg(F.collect_set("mark").alias("found"))

    def stretch(mark: Column, i: Column) -> Column:
        at = F.col("block") * sequence.BLOCK_WORDS + i
        words = F.slice("words", i + 1, length)
        return F.when(F.array_contains("found", mark), F.struct(at.alias("at"), _hash(words).alias("stretch")))

    compared = F.array_compact(F.transform("marks", stretch))
    return blocks.join(found, ["path", "block"]).select("path", "block", F.inline(compared))


def _file_sets(holders: DataFrame) -> DataFrame:
    """``(stretch, files, first, second)`` for stretches of several files: their set and its two smallest paths."""
    sets = holders.groupBy("stretch").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "path")).alias("y")
    )
    smallest = ranking.top_per_group(holders, ["stretch"], [F.col("path").asc()], 2)
    smallest = smallest.groupBy("stretch").agg(F.min("path").alias("first"), F.max("path").alias("second"))
    several = sets.where("n > 1").select("stretch", F.struct("n", "x", "y").alias("files"))
    return several.join(smallest, "stretch")


def _runs(found: DataFrame, length: int) -> DataFrame:
    """``(path, start, end, other, sets)``: shared stretches joined to runs, one row per block and run.

    Stretches are joined within their block first, so that a file's own window has few rows.
    """
    in_block = Window.partitionBy("path", "block").orderBy("at")
    gap = F.coalesce(F.col("at") - F.lag("at").over(in_block) > length, F.lit(True))
    parts = found.withColumn("_gap", gap.cast("int")).withColumn("_part", F.sum("_gap").over(in_block))
    parts = parts.groupBy("path", "block", "_part").agg(
        F.min("at").alias("_start"), (F.max("at") + length).alias("end"), F.min("other").alias("other"), F.collect_set("files").alias("sets")
    )
    in_file = Window.partitionBy("path").orderBy("_start")
    begins = F.coalesce(F.col("_start") > F.lag("end").over(in_file), F.lit(True))
    begun = parts.withColumn("_begun", F.when(begins, F.col("_start")))
    return begun.select("path", F.max("_begun").over(in_file).alias("start"), "end", "other", "sets")


def _union_sizes(sets: DataFrame, same: DataFrame, holders: DataFrame, shared: DataFrame) -> DataFrame:
    """``(union, n_files)``: the number of different files in all sets of a union.

    The files of a common notice are in the unions of most files that hold it. So the common sets of a union are united
    apart, once for all unions with the same ones, and each union only adds the files of its other sets.
    """
    of_union = kept_table(sets.join(same, ["path", "start"]).select("union", "files").distinct(), "union-sets")
    single = of_union.where("union.n = 1").select("union", F.col("files.n").alias("n_files"))
    several = of_union.where("union.n > 1")
    # Any stretch of a set tells its files.
    told_by = shared.groupBy("files").agg(F.min("stretch").alias("stretch")).join(several.select("files").distinct(), "files")
    members = kept_table(spread_join(holders, told_by, "stretch", "path").select("files", "path"), "set-files")

    common = several.where(F.col("files.n") >= COMMON_FILES)
    cores = kept_table(common.groupBy("union").agg(_set_of("files").alias("core")), "union-cores")
    core_sets = common.join(cores, "union").select("core", "files").distinct()
    in_core = kept_table(spread_join(members, core_sets, "files", "path").select("core", "path").distinct(), "core-files")
    core_sizes = in_core.groupBy("core").agg(F.count(F.lit(1)).alias("n_core"))

    others = several.where(F.col("files.n") < COMMON_FILES).join(members, "files").select("union", "path").distinct()
    added = others.join(cores, "union", "left").join(in_core, ["core", "path"], "left_anti")
    added = added.groupBy("union").agg(F.count(F.lit(1)).alias("n_added"))
    sizes = several.select("union").distinct().join(cores, "union", "left").join(core_sizes, "core", "left").join(added, "union", "left")
    united = sizes.select("union", (F.coalesce("n_core", F.lit(0)) + F.coalesce("n_added", F.lit(0))).alias("n_files"))
    return single.unionByName(united)
