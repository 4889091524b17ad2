"""Word and word-pair reports over a corpus of prose lines.

Every function takes the raw line table ``(path string, line_no bigint, line
string)``, possibly with repeated copies of a line, and returns a DataFrame.
Nothing is collected: the caller runs one action.

Shape of the plans:

* Counting reports deduplicate lines (one shuffle of the text), explode words
  inside the same stage, and count with a partial (map-side) aggregate, so a
  frequent word or a large file sends one row per task, not one per occurrence.
* Pair reports co-locate lines by ``(path, chunk)`` (see
  :mod:`textledger.operators.sequence`); no file is ever handled by one task.
* Ranked outputs get their ``pos`` from a parallel range sort
  (:func:`textledger.operators.ranking.with_position`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textledger.operators import ranking, sequence, words as word_ops
from textledger.operators.joins import spread_join
from textledger.sources.tables import distinct_lines, kept_table

# ---------------------------------------------------------------- words


def normalised_tokens(lines: DataFrame) -> DataFrame:
    """One row per surviving word: ``(path, line_no, tok, word)``."""
    return word_ops.normalised_words(distinct_lines(lines))


def _by_count(key: str) -> list[Column]:
    return [F.col("cnt").desc(), F.col(key).asc()]


def word_counts(lines: DataFrame) -> DataFrame:
    """``(word, cnt)`` over the whole corpus, without ranking."""
    return word_ops.word_counts(normalised_tokens(lines))


def word_frequency(lines: DataFrame) -> DataFrame:
    """``(word, cnt, pos)``: occurrences per word, ``pos`` by count desc then word."""
    return ranking.sort_by_count(word_counts(lines), "cnt", ["word"])


def word_frequency_per_file(lines: DataFrame) -> DataFrame:
    """``(path, word, cnt)``: the term-frequency table of every file."""
    return word_ops.word_counts(normalised_tokens(lines), keys=("path", "word"))


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """``(word, files, cnt)``: number of files holding each word and its occurrences."""
    per_file = word_frequency_per_file(lines)
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("cnt").alias("cnt"))


def top_words_per_file(lines: DataFrame, n: int = 10) -> DataFrame:
    """``(path, rank, word, cnt)``: the ``n`` most frequent words of each file."""
    per_file = word_frequency_per_file(lines)
    top = ranking.top_per_group(per_file, ["path"], _by_count("word"), n)
    return top.select("path", "rank", "word", "cnt")


def file_statistics(lines: DataFrame) -> DataFrame:
    """``(path, lines, wordless_lines, words, distinct_words, longest_line)`` per file."""
    lists = word_ops.line_word_lists(distinct_lines(lines))
    per_line = lists.select(
        "path",
        "n_words",
        F.char_length("line").alias("chars"),
        F.array_distinct(F.transform("words", lambda w: w["word"])).alias("vocab"),
    )
    line_facts = per_line.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("n_words") == 0, True)).alias("wordless_lines"),
        F.sum("n_words").cast("long").alias("words"),
        F.max("chars").alias("longest_line"),
        F.lit(0).cast("long").alias("distinct_words"),
    )
    # explode() would make Spark infer a "non-empty array" filter and push it,
    # word work included, into a second scan and shuffle of the text;
    # explode_outer() infers nothing, and count() skips its null words.
    vocab = (
        per_line.select("path", F.explode_outer("vocab").alias("word"))
        .distinct()
        .groupBy("path")
        .agg(F.count("word").alias("distinct_words"))
    )
    # Both sides have one row per path. A union and a regroup join them
    # without a join's inferred not-null filter, which would likewise reach
    # one branch's scan and stop the text shuffle being reused.
    facts = line_facts.unionByName(vocab, allowMissingColumns=True)
    merged = facts.groupBy("path").agg(
        F.max("lines").alias("lines"),
        F.max("wordless_lines").alias("wordless_lines"),
        F.max("words").alias("words"),
        F.max("distinct_words").cast("long").alias("distinct_words"),
        F.max("longest_line").alias("longest_line"),
    )
    return merged


def corpus_statistics(lines: DataFrame, chunk_lines: int = sequence.DEFAULT_CHUNK_LINES) -> DataFrame:
    """One row: files, lines, wordless_lines, words, distinct_words, singletons, pairs, distinct_pairs."""
    lists = word_ops.line_word_lists(distinct_lines(lines))
    line_facts = lists.agg(
        F.count_distinct("path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("n_words") == 0, True)).alias("wordless_lines"),
        F.coalesce(F.sum("n_words").cast("long"), F.lit(0)).alias("words"),
    )
    counts = word_counts(lines)
    vocab = counts.agg(
        F.count(F.lit(1)).alias("distinct_words"),
        F.count(F.when(F.col("cnt") == 1, True)).alias("singletons"),
    )
    pairs = pair_counts(lines, chunk_lines=chunk_lines)
    pair_facts = pairs.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("pairs"),
        F.count(F.lit(1)).alias("distinct_pairs"),
    )
    return line_facts.select(
        "files",
        "lines",
        "wordless_lines",
        "words",
        vocab.select("distinct_words").scalar().alias("distinct_words"),
        vocab.select("singletons").scalar().alias("singletons"),
        pair_facts.select("pairs").scalar().alias("pairs"),
        pair_facts.select("distinct_pairs").scalar().alias("distinct_pairs"),
    )


# ---------------------------------------------------------------- pairs


def pair_occurrences(
    lines: DataFrame, skip_leading: bool = True, chunk_lines: int = sequence.DEFAULT_CHUNK_LINES
) -> DataFrame:
    """Every adjacent pair occurrence ``(path, line_no, tok, prev, word, pair, across)``."""
    chunked = sequence.chunked_line_words(lines, chunk_lines, keep_line=True)
    return sequence.adjacent_pairs(chunked, skip_leading=skip_leading)


def pair_counts(
    lines: DataFrame, skip_leading: bool = True, chunk_lines: int = sequence.DEFAULT_CHUNK_LINES
) -> DataFrame:
    """``(pair, cnt)`` without ranking."""
    occurrences = sequence.adjacent_pair_texts(lines, skip_leading, chunk_lines)
    return occurrences.groupBy("pair").agg(F.count(F.lit(1)).alias("cnt"))


def word_pair_frequency(
    lines: DataFrame, skip_leading: bool = True, chunk_lines: int = sequence.DEFAULT_CHUNK_LINES
) -> DataFrame:
    """``(pair, cnt, pos)`` for unordered adjacent pairs within each file."""
    return ranking.sort_by_count(pair_counts(lines, skip_leading, chunk_lines), "cnt", ["pair"])


def word_pair_frequency_within_lines(lines: DataFrame) -> DataFrame:
    """``(pair, cnt)`` for adjacent words on the same line only."""
    lists = word_ops.line_word_lists(distinct_lines(lines))
    pairs = sequence.within_line_pairs(lists)
    return pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("cnt"))


def word_pair_frequency_per_file(
    lines: DataFrame, chunk_lines: int = sequence.DEFAULT_CHUNK_LINES
) -> DataFrame:
    """``(path, pair, cnt)`` with leading one-word lines skipped."""
    occurrences = sequence.adjacent_pair_texts(lines, True, chunk_lines)
    return occurrences.groupBy("path", "pair").agg(F.count(F.lit(1)).alias("cnt"))


def adjacent_word_pairs(lines: DataFrame, chunk_lines: int = sequence.DEFAULT_CHUNK_LINES) -> DataFrame:
    """Pair occurrences located at their second word, leading one-word lines skipped."""
    return pair_occurrences(lines, True, chunk_lines)


def skipped_leading_lines(lines: DataFrame, chunk_lines: int = sequence.DEFAULT_CHUNK_LINES) -> DataFrame:
    """``(path, line_no, words, line)`` for lines the pair count ignores."""
    chunked = sequence.chunked_line_words(lines, chunk_lines, keep_line=True)
    return sequence.leading_lines(chunked)


def corpus_ordered_lines(lines: DataFrame, chunk_lines: int = sequence.DEFAULT_CHUNK_LINES) -> DataFrame:
    """``(path, line_no, idx, line)`` with a dense 0-based ``idx`` per file."""
    return sequence.dense_line_index(sequence.chunked_lines(lines, chunk_lines))


def word_pair_association(lines: DataFrame, chunk_lines: int = sequence.DEFAULT_CHUNK_LINES) -> DataFrame:
    """``(pair, cnt, pmi)``: pointwise mutual information of each adjacent pair.

    ``pmi = ln((c / P) / ((n(a) / W) * (n(b) / W)))`` with pair count ``c``,
    total pair occurrences ``P``, word counts ``n`` and total words ``W``. The
    totals are scalar subqueries, so no row of the big tables is replicated. Both
    counts are used several times and stored, so that the text is counted once.
    """
    pairs = kept_table(pair_counts(lines, True, chunk_lines), "pair-counts")
    counts = kept_table(word_counts(lines), "word-counts")
    total_words = counts.select(F.sum("cnt")).scalar()
    total_pairs = pairs.select(F.sum("cnt")).scalar()
    split = pairs.select(
        "pair",
        "cnt",
        F.substring_index("pair", " ", 1).alias("a"),
        F.substring_index("pair", " ", -1).alias("b"),
    )
    left = counts.select(F.col("word").alias("a"), F.col("cnt").alias("n_a"))
    right = counts.select(F.col("word").alias("b"), F.col("cnt").alias("n_b"))
    # A common word is part of many pairs.
    scored = spread_join(spread_join(split, left, "a", "b", salts=8), right, "b", "a", salts=8)
    p_pair = F.col("cnt").cast("double") / total_pairs
    p_a = F.col("n_a").cast("double") / total_words
    p_b = F.col("n_b").cast("double") / total_words
    return scored.select("pair", "cnt", F.log(p_pair / (p_a * p_b)).alias("pmi"))


# ---------------------------------------------------------------- landing days


def _utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def corpus_first_landing(manifest: DataFrame) -> DataFrame:
    """``(path, landed_at)``: when each corpus file was first delivered."""
    corpus = manifest.filter(F.col("dataset") == F.lit("corpus"))
    return corpus.groupBy("path").agg(F.min("landed_at").alias("landed_at"))


def corpus_landing_days(manifest: DataFrame) -> DataFrame:
    """``(path, day)``: UTC date of each corpus file's first delivery."""
    first = corpus_first_landing(manifest)
    return first.select("path", _utc_date(F.col("landed_at")).alias("day"))


def word_frequency_by_landing_day(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``(day, word, cnt)``: word counts by the day each file first landed (null day if never)."""
    per_file = word_frequency_per_file(lines)
    days = corpus_landing_days(manifest)
    dated = spread_join(per_file, days, "path", "word", "left")
    return dated.groupBy("day", "word").agg(F.sum("cnt").alias("cnt"))


def word_pair_frequency_by_landing_day(
    lines: DataFrame, manifest: DataFrame, chunk_lines: int = sequence.DEFAULT_CHUNK_LINES
) -> DataFrame:
    """``(day, pair, cnt)``: adjacent-pair counts by the day each file first landed (null day if never)."""
    per_file = word_pair_frequency_per_file(lines, chunk_lines)
    dated = spread_join(per_file, corpus_landing_days(manifest), "path", "pair", "left")
    return dated.groupBy("day", "pair").agg(F.sum("cnt").alias("cnt"))


def new_words_by_landing_day(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``(day, new_words, vocabulary)``: words first seen on each landing day and running total."""
    per_file = word_frequency_per_file(lines).select("path", "word")
    days = corpus_landing_days(manifest)
    dated = spread_join(per_file, days, "path", "word").filter(F.col("day").isNotNull())
    first_seen = dated.groupBy("word").agg(F.min("day").alias("day"))
    per_day = first_seen.groupBy("day").agg(F.count(F.lit(1)).alias("new_words"))
    # One row per calendar day: the running total is a window over a few hundred rows.
    running = F.sum("new_words").over(Window.orderBy("day"))
    return per_day.select("day", "new_words", running.cast("long").alias("vocabulary"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Words of the distinct lines, for DuckDB over the same tables. DuckDB's lower()
# uses the simple case mapping, so the one unconditional full mapping that
# differs (capital I with dot above) is applied first.
WORDS_SQL_PRELUDE = r"""
WITH lines AS (SELECT DISTINCT path, line_no, line FROM text_lines),
tokens AS (
  SELECT path, line_no, generate_subscripts(t, 1) - 1 AS tok, unnest(t) AS token
  FROM (SELECT path, line_no, string_split(line, ' ') AS t FROM lines)
),
words AS (
  SELECT path, line_no, tok, word FROM (
    SELECT path, line_no, tok,
      regexp_replace(
        regexp_replace(lower(replace(token, chr(304), 'i' || chr(775))),
          '(?:ing|ness|ed|''s|ly|''|--|-|\)|_|;|\?|!|,|:)$', ''),
        '^[''"(_]', '') AS word
    FROM tokens)
  WHERE word <> ''
),
multi AS (
  SELECT path, min(line_no) AS first_multi
  FROM (SELECT path, line_no FROM words GROUP BY path, line_no HAVING count(*) > 1)
  GROUP BY path
),
pair_rows AS (
  SELECT path, line_no, tok, prev, word,
         least(prev, word) || ' ' || greatest(prev, word) AS pair
  FROM (
    SELECT w.path, w.line_no, w.tok, w.word,
           lag(w.word) OVER (PARTITION BY w.path ORDER BY w.line_no, w.tok) AS prev
    FROM words w JOIN multi m ON w.path = m.path AND w.line_no >= m.first_multi)
  WHERE prev IS NOT NULL
)
"""

WORD_FREQUENCY_SQL = WORDS_SQL_PRELUDE + """
SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) - 1 AS pos
FROM (SELECT word, count(*) AS cnt FROM words GROUP BY word)
"""

NORMALISED_TOKENS_SQL = WORDS_SQL_PRELUDE + """
SELECT path, line_no, CAST(tok AS INTEGER) AS tok, word FROM words
"""

WORD_FREQUENCY_PER_FILE_SQL = WORDS_SQL_PRELUDE + """
SELECT path, word, count(*) AS cnt FROM words GROUP BY path, word
"""

WORD_DOCUMENT_FREQUENCY_SQL = WORDS_SQL_PRELUDE + """
SELECT word, count(DISTINCT path) AS files, count(*) AS cnt FROM words GROUP BY word
"""

TOP_WORDS_PER_FILE_SQL = WORDS_SQL_PRELUDE + """
SELECT path, CAST(rank AS INTEGER) AS rank, word, cnt FROM (
  SELECT path, word, cnt, row_number() OVER (PARTITION BY path ORDER BY cnt DESC, word) AS rank
  FROM (SELECT path, word, count(*) AS cnt FROM words GROUP BY path, word))
WHERE rank <= 10
"""

FILE_STATISTICS_SQL = WORDS_SQL_PRELUDE + """
SELECT l.path, count(*) AS lines,
       count(*) FILTER (WHERE coalesce(n.n, 0) = 0) AS wordless_lines,
       CAST(coalesce(sum(n.n), 0) AS BIGINT) AS words,
       CAST(coalesce(max(v.d), 0) AS BIGINT) AS distinct_words,
       CAST(max(length(l.line)) AS INTEGER) AS longest_line
FROM lines l
LEFT JOIN (SELECT path, line_no, count(*) AS n FROM words GROUP BY 1, 2) n
  ON l.path = n.path AND l.line_no = n.line_no
LEFT JOIN (SELECT path, count(DISTINCT word) AS d FROM words GROUP BY 1) v ON l.path = v.path
GROUP BY l.path
"""

CORPUS_STATISTICS_SQL = WORDS_SQL_PRELUDE + """
SELECT (SELECT count(DISTINCT path) FROM lines) AS files,
       (SELECT count(*) FROM lines) AS lines,
       (SELECT count(*) FROM lines l WHERE NOT EXISTS
          (SELECT 1 FROM words w WHERE w.path = l.path AND w.line_no = l.line_no)) AS wordless_lines,
       (SELECT count(*) FROM words) AS words,
       (SELECT count(DISTINCT word) FROM words) AS distinct_words,
       (SELECT count(*) FROM (SELECT word FROM words GROUP BY word HAVING count(*) = 1)) AS singletons,
       (SELECT count(*) FROM pair_rows) AS pairs,
       (SELECT count(DISTINCT pair) FROM pair_rows) AS distinct_pairs
"""

WORD_PAIR_FREQUENCY_SQL = WORDS_SQL_PRELUDE + """
SELECT pair, cnt, row_number() OVER (ORDER BY cnt DESC, pair) - 1 AS pos
FROM (SELECT pair, count(*) AS cnt FROM pair_rows GROUP BY pair)
"""

WORD_PAIR_FREQUENCY_ALL_LINES_SQL = WORDS_SQL_PRELUDE + """
SELECT pair, cnt, row_number() OVER (ORDER BY cnt DESC, pair) - 1 AS pos
FROM (
  SELECT least(prev, word) || ' ' || greatest(prev, word) AS pair, count(*) AS cnt
  FROM (SELECT word, lag(word) OVER (PARTITION BY path ORDER BY line_no, tok) AS prev FROM words)
  WHERE prev IS NOT NULL GROUP BY 1)
"""

WORD_PAIR_FREQUENCY_WITHIN_LINES_SQL = WORDS_SQL_PRELUDE + """
SELECT least(prev, word) || ' ' || greatest(prev, word) AS pair, count(*) AS cnt
FROM (SELECT word, lag(word) OVER (PARTITION BY path, line_no ORDER BY tok) AS prev FROM words)
WHERE prev IS NOT NULL GROUP BY 1
"""

WORD_PAIR_FREQUENCY_PER_FILE_SQL = WORDS_SQL_PRELUDE + """
SELECT path, pair, count(*) AS cnt FROM pair_rows GROUP BY path, pair
"""

ADJACENT_WORD_PAIRS_SQL = WORDS_SQL_PRELUDE + """
SELECT p.path, p.line_no, CAST(p.tok AS INTEGER) AS tok, p.prev, p.word, p.pair,
       NOT EXISTS (SELECT 1 FROM words w WHERE w.path = p.path AND w.line_no = p.line_no AND w.tok < p.tok) AS across
FROM pair_rows p
"""

SKIPPED_LEADING_LINES_SQL = WORDS_SQL_PRELUDE + """
SELECT l.path, l.line_no, CAST(n.n AS INTEGER) AS words, l.line
FROM lines l
JOIN (SELECT path, line_no, count(*) AS n FROM words GROUP BY 1, 2) n
  ON l.path = n.path AND l.line_no = n.line_no
LEFT JOIN multi m ON l.path = m.path
WHERE m.first_multi IS NULL OR l.line_no < m.first_multi
"""

CORPUS_ORDERED_LINES_SQL = """
SELECT path, line_no, row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS idx, line
FROM (SELECT DISTINCT path, line_no, line FROM text_lines)
"""

WORD_PAIR_ASSOCIATION_SQL = WORDS_SQL_PRELUDE + """,
pc AS (SELECT pair, count(*) AS cnt FROM pair_rows GROUP BY pair),
wc AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT pc.pair, pc.cnt,
       ln((pc.cnt::DOUBLE / (SELECT sum(cnt) FROM pc)) /
          ((a.n::DOUBLE / (SELECT sum(n) FROM wc)) * (b.n::DOUBLE / (SELECT sum(n) FROM wc)))) AS pmi
FROM pc
JOIN wc a ON a.word = split_part(pc.pair, ' ', 1)
JOIN wc b ON b.word = split_part(pc.pair, ' ', 2)
"""

LANDING_DAYS_SQL = """,
days AS (
  SELECT path, CAST(min(landed_at) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM source_files WHERE dataset = 'corpus' GROUP BY path
)
"""

WORD_FREQUENCY_BY_LANDING_DAY_SQL = WORDS_SQL_PRELUDE + LANDING_DAYS_SQL + """
SELECT d.day, w.word, count(*) AS cnt
FROM words w LEFT JOIN days d ON w.path = d.path
GROUP BY d.day, w.word
"""

WORD_PAIR_FREQUENCY_BY_LANDING_DAY_SQL = WORDS_SQL_PRELUDE + LANDING_DAYS_SQL + """
SELECT d.day, p.pair, count(*) AS cnt
FROM pair_rows p LEFT JOIN days d ON p.path = d.path
GROUP BY d.day, p.pair
"""

NEW_WORDS_BY_LANDING_DAY_SQL = WORDS_SQL_PRELUDE + LANDING_DAYS_SQL + """
SELECT day, new_words, CAST(sum(new_words) OVER (ORDER BY day) AS BIGINT) AS vocabulary
FROM (
  SELECT day, count(*) AS new_words FROM (
    SELECT w.word, min(d.day) AS day FROM words w JOIN days d ON w.path = d.path GROUP BY w.word)
  GROUP BY day)
"""
