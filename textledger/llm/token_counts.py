"""Exact token counts of whole texts with a whole-token shortcut.

Most words of a text are vocabulary entries of their own. For each entry the
tokenizer is asked once, before the job, whether the entry's plain text alone
gives exactly one token; those that do form the proven set, which tasks share.
Words in the set count one without any merging. Only the rest are split further
and merged by the ``tokenizers`` library, once for each distinct word.

Cutting at spaces must be safe for the tokenizer, which its configuration
shows; for any other tokenizer every text is merged whole.

Null and empty texts have no tokens. Rows come back as they are, one for one,
so null or repeated keys do no harm.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textledger.llm.batches import small_steps, texts_of
from textledger.llm.memo import PieceMemo
from textledger.llm.text_encoder import DROPS_SPACES, TextEncoder, space_rule


@lru_cache(maxsize=4)
def whole_tokens(path: str) -> frozenset[str]:
    """Vocabulary strings that the tokenizer, given nothing else, encodes as exactly one token."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    if space_rule(config) != DROPS_SPACES:
        return frozenset()
    suffix = config["model"].get("end_of_word_suffix") or ""
    entries = [t.removesuffix(suffix) for t in config["model"]["vocab"] if t.endswith(suffix)]
    # Entries that aren't plain text stand for bytes; they fail the proof or are left to the library.
    plain = [t for t in entries if t and t.isascii()]
    library = Tokenizer.from_str(json.dumps(config))
    proofs = library.encode_batch_fast(plain, add_special_tokens=False)
    return frozenset(t for t, e in zip(plain, proofs, strict=True) if len(e.ids) == 1)


class TokenCounter:
    """Counts tokens with one tokenizer file and its proven whole tokens."""

    def __init__(self, path: str, proven: frozenset[str]) -> None:
        self._encoder = TextEncoder(path)
        self._proven = dict.fromkeys(proven, 1)
        self._words = PieceMemo(self._count_word, self._proven)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if not self._proven:
            return [len(ids) // 4 for ids in self._encoder.whole(texts)]
        return [sum(self._words.results(t.split(" "))) for t in texts]

    def _count_word(self, word: str) -> int:
        """Whole tokens among a word's parts count directly; other parts are merged."""
        parts, proven = self._encoder.split(word), self._proven
        if parts is None:
            return len(self._encoder.whole([word])[0]) // 4
        return sum([proven.get(p) or len(self._encoder.merge(p)) // 4 for p in parts])


_counters: dict[str, TokenCounter] = {}


def count_tokens(documents: DataFrame, tokenizer: str, *, key: str, text: str, limit: int) -> DataFrame:
    """``(key, n_bytes, n_tokens, over_limit)`` per row: UTF-8 bytes, tokens, and whether these exceed ``limit``."""
    proven = documents.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(tokenizer) or _counters.setdefault(tokenizer, TokenCounter(tokenizer, proven.value))
        for batch in small_steps(batches, "text"):
            counts = pa.array(counter.count(texts_of(batch)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("n_bytes"), counts], ["key", "n_bytes", "n_tokens"])

    rows = documents.select(
        F.col(key).cast("long").alias("key"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text).alias("text"),
    )
    return rows.mapInArrow(count, "key long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
