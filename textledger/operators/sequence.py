"""Order-aware operators over the lines of each file.

A file's lines are ordered by ``line_no``. Computing anything in file order
with a window over the whole file would send a large file to one task, so lines
are grouped into chunks of ``chunk_lines`` consecutive ``line_no`` values:

1. The deduplicating shuffle is keyed by ``(path, chunk)``. Every later window
   is partitioned by ``(path, chunk)`` and reuses that partitioning, so it adds
   no exchange, and no task holds more than one chunk per group.
2. What crosses a chunk boundary (the last word of the previous non-empty
   chunk, the number of lines before a chunk, the file's first line with two
   or more words) comes from a chunk table with one small row per chunk. Only
   that table is ever windowed per file.
3. The chunk table is joined back on ``(path, chunk)``; the big side is already
   partitioned that way, so only the small side moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textledger.functions.words import canonical_pair, line_words, plain_words
from textledger.session import shuffle_partitions

# Lines per chunk: a chunk's window group holds at most this many lines.
DEFAULT_CHUNK_LINES = 4096

# Chunks per group in the two-level chunk table: a file of n lines needs
# n / (4096 * 4096) rows in its only per-file window, e.g. 18,000 rows for
# a file of 3e11 lines.
CHUNKS_PER_GROUP = 4096

# Words per block where runs of words are compared across line breaks.
BLOCK_WORDS = 1024

_WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)


def _chunk(chunk_lines: int) -> Column:
    return F.expr(f"line_no div {int(chunk_lines)}").alias("chunk")


def _chunk_group(chunks_per_group: int) -> Column:
    """Group number of a chunk, declared non-nullable.

    Joins on the group make Spark infer a not-null condition on it; since the
    expression cannot be null, that condition folds away instead of reaching
    the scan of one branch, which would stop the text shuffle being reused.
    """
    return F.coalesce(F.call_function("div", F.col("chunk"), F.lit(chunks_per_group)), F.lit(-1).cast("long"))


def chunked_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Distinct lines ``(path, chunk, line_no, line)`` hash-partitioned by ``(path, chunk)``.

    Lines without a path or position cannot be placed in a file and are left
    out. Stating that here also keeps every consumer's plan below the shuffle
    identical (joins would otherwise push such conditions into some branches
    only), so Spark computes the shuffle once and reuses it.
    """
    tagged = lines.select("path", _chunk(chunk_lines), "line_no", "line")
    placed = tagged.filter(F.col("path").isNotNull() & F.col("line_no").isNotNull() & F.col("chunk").isNotNull())
    return placed.repartition(shuffle_partitions(lines.sparkSession), "path", "chunk").distinct()


def chunked_line_words(
    lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, keep_line: bool = False
) -> DataFrame:
    """Distinct lines with their word arrays, partitioned by ``(path, chunk)``.

    The shuffle carries the raw line text, the most compact form (an array of
    words with token indexes is several times larger); words are computed
    after it. Columns: ``path, chunk, line_no, words, n_words`` and ``line``
    when ``keep_line``.
    """
    distinct = chunked_lines(lines, chunk_lines)
    cols = ["path", "chunk", "line_no", "line", line_words(F.col("line")).alias("words")]
    with_words = distinct.select(*cols).withColumn("n_words", F.size("words"))
    return with_words if keep_line else with_words.drop("line")


def dense_line_index(chunked: DataFrame, name: str = "idx", chunks_per_group: int = CHUNKS_PER_GROUP) -> DataFrame:
    """``(path, line_no, idx, line)`` where ``idx`` is the 0-based rank of ``line_no`` in its file.

    A line's rank is its rank in its chunk plus the lines of earlier chunks;
    that running sum is taken within groups of ``chunks_per_group`` chunks and
    then over one row per group, so no window orders a whole large file.
    """
    in_chunk = Window.partitionBy("path", "chunk").orderBy("line_no")
    local = chunked.withColumn("_local", F.row_number().over(in_chunk) - 1)
    sizes = chunked.groupBy("path", "chunk").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = _chunk_offsets(sizes, chunks_per_group)
    return local.join(offsets, ["path", "chunk"]).select(
        "path", "line_no", (F.col("_offset") + F.col("_local")).alias(name), "line"
    )


def _chunk_offsets(sizes: DataFrame, chunks_per_group: int) -> DataFrame:
    """``(path, chunk, _offset)``: the sum of ``_rows`` over the file's earlier chunks."""
    grouped = sizes.withColumn("_group", _chunk_group(chunks_per_group))
    in_group = Window.partitionBy("path", "_group").orderBy("chunk")
    chunk_offsets = grouped.withColumn("_in_group", F.sum("_rows").over(in_group) - F.col("_rows"))
    group_sizes = grouped.groupBy("path", "_group").agg(F.sum("_rows").alias("_group_rows"))
    by_group = Window.partitionBy("path").orderBy("_group")
    group_offsets = group_sizes.select(
        "path", "_group", (F.sum("_group_rows").over(by_group) - F.col("_group_rows")).alias("_before_group")
    )
    return chunk_offsets.join(group_offsets, ["path", "_group"]).select(
        "path", "chunk", (F.col("_before_group") + F.col("_in_group")).alias("_offset")
    )


def placed_line_words(lines: DataFrame) -> DataFrame:
    """``(path, line_no, words, n_words, first)`` per line with words; ``first`` is its first word's place in the file, from 0."""
    worded = chunked_line_words(lines)
    earlier = Window.partitionBy("path", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    local = worded.withColumn("_before", F.coalesce(F.sum("n_words").over(earlier), F.lit(0)))
    sizes = worded.groupBy("path", "chunk").agg(F.sum("n_words").alias("_rows"))
    placed = local.join(_chunk_offsets(sizes, CHUNKS_PER_GROUP), ["path", "chunk"]).where("n_words > 0")
    return placed.select("path", "line_no", "words", "n_words", (F.col("_offset") + F.col("_before")).alias("first"))


def word_blocks(lines: DataFrame, overlap: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(path, block, words)``: each file's words in order, cut into blocks of ``block_words``.

    A block also holds the ``overlap`` words that follow it, so that every run of up to ``overlap + 1`` words lies
    whole in the block of its first word. A word's place in its file is its block's number times ``block_words`` plus
    its place in the block. No block outgrows ``block_words + overlap`` words, however long a line or a file is.
    """
    placed = placed_line_words(lines)
    first = F.col("first")
    placed = placed.select("path", F.col("words.word").alias("words"), first.alias("_first"), (first + F.col("n_words")).alias("_end"))
    size = F.lit(block_words).cast("long")
    div = lambda position: F.call_function("div", position, size)
    blocks = F.sequence(div(F.greatest(F.col("_first") - overlap, F.lit(0))), div(F.col("_end") - 1))
    dealt = placed.select("*", F.explode(blocks).alias("block"))
    start = F.greatest("_first", F.col("block") * size)
    stop = F.least("_end", (F.col("block") + 1) * size + overlap)
    part = F.slice("words", (start - F.col("_first") + 1).cast("int"), (stop - start).cast("int"))
    parts = dealt.where(stop > start).select("path", "block", F.struct(start.alias("at"), part.alias("words")).alias("_part"))
    joined = parts.groupBy("path", "block").agg(F.sort_array(F.collect_list("_part")).alias("_parts"))
    return joined.select("path", "block", F.flatten("_parts.words").alias("words"))


def _window_links(line_words_df: DataFrame, last_word: Column | None = None) -> DataFrame:
    """Per line, facts from its own chunk, computed by one window partitioned by ``(path, chunk)``.

    Adds ``_prev_in_chunk`` (last word of the previous non-empty line in the
    chunk), ``_chunk_last``, ``_chunk_multi`` (first line with two or more
    words) and ``_chunk_head`` (first non-empty line). Empty lines stay in the
    window input: a filter on the word count placed before the shuffle would be
    pushed into the scan with the word expression copied into it.
    """
    n = F.col("n_words")
    if last_word is None:
        last_word = F.when(n > 0, F.element_at("words", -1)["word"])
    in_chunk = Window.partitionBy("path", "chunk").orderBy("line_no")
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    whole_chunk = in_chunk.rowsBetween(*_WHOLE)
    return line_words_df.select(
        "*",
        F.last(last_word, ignorenulls=True).over(before).alias("_prev_in_chunk"),
        F.last(last_word, ignorenulls=True).over(whole_chunk).alias("_chunk_last"),
        F.min(F.when(n >= 2, F.col("line_no"))).over(whole_chunk).alias("_chunk_multi"),
        F.min(F.when(n > 0, F.col("line_no"))).over(whole_chunk).alias("_chunk_head"),
    )


def chunk_summaries(linked: DataFrame) -> DataFrame:
    """``(path, chunk, head_line, last_word, multi_line)``: one row per chunk with words."""
    heads = linked.filter(F.col("line_no") == F.col("_chunk_head"))
    return heads.select(
        "path",
        "chunk",
        F.col("_chunk_head").alias("head_line"),
        F.col("_chunk_last").alias("last_word"),
        F.col("_chunk_multi").alias("multi_line"),
    )


def chunk_context(summaries: DataFrame, chunks_per_group: int = CHUNKS_PER_GROUP) -> DataFrame:
    """``(path, chunk, prev_chunk_last, first_multi)`` from the chunk summaries of whole files.

    ``prev_chunk_last`` is the last word of the nearest earlier chunk with
    words; ``first_multi`` is the file's first line of two or more words.
    Chunks are windowed within groups of ``chunks_per_group``; only one row per
    group is windowed per file, so no task orders a whole large file's chunks.
    """
    # Both uses below read this one shuffle, so the summaries are computed once. For that they must need the same columns.
    grouped = summaries.select("path", "chunk", "last_word", "multi_line", _chunk_group(chunks_per_group).alias("_group"))
    grouped = grouped.repartition("path", "_group")
    in_group = Window.partitionBy("path", "_group").orderBy("chunk")
    linked = grouped.withColumn("_prev_in_group", F.lag("last_word").over(in_group))
    groups = grouped.groupBy("path", "_group").agg(
        F.max_by("last_word", "chunk").alias("_group_last"),
        F.min("multi_line").alias("_group_multi"),
    )
    by_group = Window.partitionBy("path").orderBy("_group")
    group_context = groups.select(
        "path",
        "_group",
        F.lag("_group_last").over(by_group).alias("_prev_group_last"),
        F.min("_group_multi").over(Window.partitionBy("path")).alias("first_multi"),
    )
    joined = linked.join(group_context, ["path", "_group"])
    return joined.select(
        "path",
        "chunk",
        F.coalesce("_prev_in_group", "_prev_group_last").alias("prev_chunk_last"),
        # Never less than the file's first: it only keeps the column in use.
        F.least("first_multi", "multi_line").alias("first_multi"),
    )


def _with_context(linked: DataFrame, context: DataFrame) -> DataFrame:
    # A line with words always has a chunk head. Naming that window column
    # keeps the window in every plan, and a filter on a non-partition column
    # cannot pass a window, so the word-count test stays above the shuffle
    # instead of being pushed into one branch's scan, which would stop Spark
    # reusing the text shuffle across branches.
    nonempty = linked.filter((F.col("n_words") > 0) & F.col("_chunk_head").isNotNull())
    joined = nonempty.join(context, ["path", "chunk"])
    return joined.withColumn("prev_last", F.coalesce("_prev_in_chunk", "prev_chunk_last")).drop(
        "_prev_in_chunk", "_chunk_last", "_chunk_multi", "_chunk_head", "prev_chunk_last"
    )


def chunk_summaries_from_text(chunked: DataFrame) -> DataFrame:
    """Chunk summaries straight from line text.

    Same result as :func:`chunk_summaries`; ``chunked`` is partitioned by
    ``(path, chunk)``, so the grouping adds no exchange.
    """
    worded = chunked.select("path", "chunk", "line_no", plain_words(F.col("line")).alias("_words"))
    tails = worded.select("path", "chunk", "line_no", F.size("_words").alias("_n"), F.try_element_at("_words", F.lit(-1)).alias("_last"))
    # Conditions live inside the aggregates and the filter comes after them: a
    # filter on the tail before grouping would be pushed into the scan, copying
    # the expression there and making this branch's shuffle differ from the
    # main branch's, so Spark could no longer reuse it.
    has_words = F.col("_n") > 0
    grouped = tails.groupBy("path", "chunk").agg(
        F.min(F.when(has_words, F.col("line_no"))).alias("head_line"),
        F.max_by(F.when(has_words, F.col("_last")), F.when(has_words, F.col("line_no"))).alias("last_word"),
        F.min(F.when(F.col("_n") >= 2, F.col("line_no"))).alias("multi_line"),
    )
    return grouped.filter(F.col("head_line").isNotNull())


def _linked_lines(line_words_df: DataFrame) -> DataFrame:
    """Non-empty lines with the previous non-empty line's last word and file facts.

    Adds ``prev_last`` (last word of the previous non-empty line of the file,
    null at the file's first non-empty line) and ``first_multi`` (line_no of
    the file's first line with two or more words, null if none). When the
    input still holds the line text, the chunk facts come from the text
    directly, so the full word arrays are computed once, not twice.
    """
    linked = _window_links(line_words_df)
    if "line" in line_words_df.columns:
        summaries = chunk_summaries_from_text(line_words_df.select("path", "chunk", "line_no", "line"))
    else:
        summaries = chunk_summaries(linked)
    return _with_context(linked, chunk_context(summaries))


def _emit_pairs(linked: DataFrame, skip_leading: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    n = F.col("n_words")
    first = F.col("words")[0]
    within = F.zip_with(
        F.slice("words", 1, n - 1),
        F.slice("words", 2, n - 1),
        lambda a, b: F.struct(
            b["tok"].alias("tok"), a["word"].alias("prev"), b["word"].alias("word"), F.lit(False).alias("across")
        ),
    )
    keep_cross = F.col("prev_last").isNotNull()
    if skip_leading:
        # The previous non-empty line is at or after the first multi-word line
        # exactly when this line comes after it.
        keep_cross = keep_cross & (F.col("line_no") > F.col("first_multi"))
    cross = F.struct(
        first["tok"].alias("tok"), F.col("prev_last").alias("prev"), first["word"].alias("word"), F.lit(True).alias("across")
    )
    occurrences = F.concat(F.filter(F.array(cross), lambda _: keep_cross), within)
    exploded = linked.select("path", *keep, "line_no", F.explode(occurrences).alias("p"))
    return exploded.select(
        "path",
        *keep,
        "line_no",
        F.col("p.tok").alias("tok"),
        F.col("p.prev").alias("prev"),
        F.col("p.word").alias("word"),
        canonical_pair(F.col("p.prev"), F.col("p.word")).alias("pair"),
        F.col("p.across").alias("across"),
    )


def adjacent_pairs(line_words_df: DataFrame, skip_leading: bool = True) -> DataFrame:
    """Every adjacent word pair occurrence of each file's word sequence.

    A file's words are ordered by ``line_no`` then token index; pairs link
    consecutive words across blank and one-word lines but never across files.
    With ``skip_leading`` the words on lines before the file's first line of two
    or more words are ignored (files without such a line give no pairs).

    Returns ``(path, line_no, tok, prev, word, pair, across)`` located at the
    second word; ``across`` marks pairs whose words lie on different lines.
    """
    return _emit_pairs(_linked_lines(line_words_df), skip_leading)


def adjacent_pair_texts(lines: DataFrame, skip_leading: bool = True, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """``(path, pair)`` for the pairs of :func:`adjacent_pairs`, at a fraction of the cost: for counting, not for locating them."""
    chunked = chunked_lines(lines, chunk_lines)
    worded = chunked.select("path", "chunk", "line_no", plain_words(F.col("line")).alias("words")).withColumn("n_words", F.size("words"))
    linked = _window_links(worded, F.try_element_at("words", F.lit(-1)))
    linked = _with_context(linked, chunk_context(chunk_summaries_from_text(chunked)))
    linked_before = F.col("prev_last").isNotNull()
    if skip_leading:
        linked_before = linked_before & (F.col("line_no") > F.col("first_multi"))
    before = F.when(linked_before, F.array("prev_last")).otherwise(F.array().cast("array<string>"))
    run = linked.select("path", F.concat(before, "words").alias("run"))
    others = F.size("run") - 1
    both = F.arrays_zip(F.slice("run", 1, others).alias("prev"), F.slice("run", 2, others).alias("word"))
    return run.select("path", F.inline(both).alias("prev", "word")).select("path", canonical_pair(F.col("prev"), F.col("word")).alias("pair"))


def pairs_of_chunks(line_words_df: DataFrame, context: DataFrame, skip_leading: bool = True) -> DataFrame:
    """Pair occurrences located in the given chunks, with their context supplied from outside.

    ``line_words_df`` holds every line of some chunks; ``context`` gives each
    of those chunks' ``prev_chunk_last`` and its file's ``first_multi``. Returns
    ``(path, chunk, line_no, tok, prev, word, pair, across)``.
    """
    linked = _with_context(_window_links(line_words_df), context)
    return _emit_pairs(linked, skip_leading, keep=("chunk",))


def within_line_pairs(line_words_df: DataFrame) -> DataFrame:
    """Pairs of consecutive words on the same line: ``(path, line_no, pair)``."""
    # slice() rejects a negative length, which a line without words would give.
    span = F.greatest(F.col("n_words") - 1, F.lit(0))
    within = F.zip_with(
        F.slice("words", 1, span),
        F.slice("words", 2, span),
        lambda a, b: canonical_pair(a["word"], b["word"]),
    )
    return line_words_df.select("path", "line_no", F.explode(within).alias("pair"))


def leading_lines(line_words_df: DataFrame) -> DataFrame:
    """Lines with words that come before their file's first line of two or more words.

    These are the lines the pair count ignores. Needs ``line`` kept in the input.
    Returns ``(path, line_no, words, line)``.
    """
    linked = _linked_lines(line_words_df)
    before = F.col("first_multi").isNull() | (F.col("line_no") < F.col("first_multi"))
    return linked.filter(before).select("path", "line_no", F.col("n_words").alias("words"), "line")
