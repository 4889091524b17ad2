"""Every report as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the line tables and the manifest as Parquet:
``text_lines.parquet``, ``voter_lines.parquet``, ``tax_lines.parquet`` and
``source_files.parquet``. Each function reads only the tables it needs and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textledger import jobs
from textledger.operators.records import header_casualties
from textledger.plans import (
    approximate,
    audits,
    centrality,
    corpus,
    deliveries,
    distinctive_words,
    incremental,
    loading,
    passages,
    phrase_index,
    phrases,
    precincts,
    publishing,
    rendering,
    spelling,
    tax,
    topics,
    vocabulary,
    voters,
)
from textledger.session import scratch_path
from textledger.sources.tables import distinct_lines, read_lines, read_table
from textledger.streaming import running, silence
from textledger.streaming.keyed_table import KeyedTable
from textledger.streaming.pairs import StreamingPairCounts

TEXT_LINES = "text_lines"
VOTER_LINES = "voter_lines"
TAX_LINES = "tax_lines"
SOURCE_FILES = "source_files"
ESSAY_LINES = "essay_lines"

#: Common and rare phrases, with capitals, marks and a repeated word.
SAMPLE_PHRASES = ("of the", "It was not", "she, and he", "from this", "the the", "smørbrød")


def _text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, TEXT_LINES)


def _essays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, ESSAY_LINES)


def _voters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, VOTER_LINES)


def _tax(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, TAX_LINES)


def _manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SOURCE_FILES)


# ---------------------------------------------------------------- corpus


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.word_frequency(_text(spark, data_dir))


def word_frequency_tab_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return rendering.count_first_lines(corpus.word_frequency(_text(spark, data_dir)), "word")


def word_frequency_tuple_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return rendering.key_count_tuples(corpus.word_frequency(_text(spark, data_dir)), "word")


def normalised_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.normalised_tokens(_text(spark, data_dir))


def word_frequency_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.word_frequency_per_file(_text(spark, data_dir))


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.word_document_frequency(_text(spark, data_dir))


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.top_words_per_file(_text(spark, data_dir))


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.corpus_statistics(_text(spark, data_dir))


def file_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.file_statistics(_text(spark, data_dir))


def word_pair_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.word_pair_frequency(_text(spark, data_dir))


def word_pair_frequency_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.word_pair_frequency(_text(spark, data_dir), skip_leading=False)


def word_pair_frequency_within_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.word_pair_frequency_within_lines(_text(spark, data_dir))


def word_pair_frequency_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.word_pair_frequency_per_file(_text(spark, data_dir))


def word_pair_tab_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return rendering.count_first_lines(corpus.word_pair_frequency(_text(spark, data_dir)), "pair")


def word_pair_tuple_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return rendering.key_count_tuples(corpus.word_pair_frequency(_text(spark, data_dir)), "pair")


def adjacent_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.adjacent_word_pairs(_text(spark, data_dir))


def skipped_leading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.skipped_leading_lines(_text(spark, data_dir))


def corpus_ordered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.corpus_ordered_lines(_text(spark, data_dir))


def word_pair_association(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.word_pair_association(_text(spark, data_dir))


def word_frequency_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.word_frequency_by_landing_day(_text(spark, data_dir), _manifest(spark, data_dir))


def word_pair_frequency_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.word_pair_frequency_by_landing_day(_text(spark, data_dir), _manifest(spark, data_dir))


def new_words_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.new_words_by_landing_day(_text(spark, data_dir), _manifest(spark, data_dir))


# ---------------------------------------------------------------- voters


def voter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return voters.voter_records(_voters(spark, data_dir))


def voter_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return voters.voter_line_rejects(_voters(spark, data_dir))


def district_voter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return voters.district_voter_totals(_voters(spark, data_dir))


def district_voter_totals_code_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return voters.district_voter_totals_code_filter(_voters(spark, data_dir))


def district_totals_tab_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return rendering.district_tab_lines(voters.district_voter_totals(_voters(spark, data_dir)))


def district_totals_tuple_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return rendering.district_tuples(voters.district_voter_totals_code_filter(_voters(spark, data_dir)))


def mean_voters_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return voters.mean_voters_per_record(_voters(spark, data_dir))


def mean_voters_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return voters.mean_voters_per_district(_voters(spark, data_dir))


def mean_per_record_tab_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return rendering.labelled_mean_line(voters.mean_voters_per_record(_voters(spark, data_dir)))


def mean_per_district_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return rendering.bare_value_line(voters.mean_voters_per_district(_voters(spark, data_dir)))


def voter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return voters.voter_summary(_voters(spark, data_dir))


def district_voter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return voters.district_voter_stats(_voters(spark, data_dir))


def district_share_of_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    return voters.district_share_of_voters(_voters(spark, data_dir))


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return voters.top_districts(_voters(spark, data_dir))


def voter_totals_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return voters.voter_totals_by_file(_voters(spark, data_dir))


def district_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return voters.district_code_variants(_voters(spark, data_dir))


# ---------------------------------------------------------------- tax


def tax_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.tax_records(_tax(spark, data_dir))


def tax_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.tax_line_rejects(_tax(spark, data_dir))


def state_bracket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.state_bracket_totals(_tax(spark, data_dir))


def state_bracket_totals_field_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.state_bracket_totals_field_header(_tax(spark, data_dir))


def state_bracket_tab_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return rendering.state_bracket_tab_lines(tax.state_bracket_totals_field_header(_tax(spark, data_dir)))


def state_bracket_tuple_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return rendering.state_bracket_tuples(tax.state_bracket_totals(_tax(spark, data_dir)))


def state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.state_totals(_tax(spark, data_dir))


def state_bracket_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.state_bracket_rollup(_tax(spark, data_dir))


def bracket_share_within_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.bracket_share_within_state(_tax(spark, data_dir))


def n1_truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.n1_truncation_loss(_tax(spark, data_dir))


def header_filter_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_casualties(distinct_lines(_voters(spark, data_dir)), distinct_lines(_tax(spark, data_dir)))


# ---------------------------------------------------------------- manifest


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.manifest_reconciliation(
        _text(spark, data_dir).select("path"),
        _voters(spark, data_dir).select("path"),
        _tax(spark, data_dir).select("path"),
        _manifest(spark, data_dir),
    )


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.repeated_deliveries(_manifest(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.late_deliveries(_manifest(spark, data_dir))


def landing_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.landing_counts_by_hour(_manifest(spark, data_dir))


# ---------------------------------------------------------------- estimates


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_words(_text(spark, data_dir))


def approx_distinct_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_words_per_file(_text(spark, data_dir))


def approx_distinct_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_word_pairs(_text(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_top_words(_text(spark, data_dir))


def approx_top_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_top_word_pairs(_text(spark, data_dir))


def approx_distinct_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_districts(_voters(spark, data_dir))


def approx_voter_quantiles_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_voter_quantiles_per_district(_voters(spark, data_dir))


def approx_n1_quantiles_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_n1_quantiles_per_state(_tax(spark, data_dir))


# ---------------------------------------------------------------- files


def text_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as one text file per path under the checkpoint folder and read it back."""
    folder = scratch_path(spark, "text-round-trip")
    return jobs.text_file_round_trip(spark, _text(spark, data_dir), folder)


# Batch ids per merge step of the incremental word count: 13 weeks of 15-minute slots.
INCREMENTAL_STEP_BATCHES = 13 * 7 * 96


def incremental_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge delivery batches into a running word-count table under the checkpoint folder."""
    root = scratch_path(spark, "incremental-word-counts")
    return incremental.incremental_word_frequency(
        spark, _text(spark, data_dir), _manifest(spark, data_dir), root, INCREMENTAL_STEP_BATCHES
    )


# ---------------------------------------------------------------- streams
#
# Each streaming report runs its query over the table's Parquet file as a file
# stream until everything available is processed, keeping checkpoint and
# output under a fresh folder in the checkpoint folder, and returns the
# persisted result.


def _line_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return running.stream_files(spark, data_dir, running.LINE_SCHEMA, f"{table}.parquet")


def streaming_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming-word-frequency")
    table = KeyedTable(spark, root + "/counts", ["word"])
    changes = running.word_count_changes(_line_stream(spark, data_dir, TEXT_LINES))
    running.upsert_changes(changes, table, root + "/checkpoint").awaitTermination()
    return table.read("word string, cnt bigint")


def streaming_word_pair_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming-word-pairs")
    job = StreamingPairCounts(spark, root + "/state")
    job.start(_line_stream(spark, data_dir, TEXT_LINES), root + "/checkpoint").awaitTermination()
    return job.result()


def streaming_district_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming-district-totals")
    table = KeyedTable(spark, root + "/totals", ["district"])
    lines = _line_stream(spark, data_dir, VOTER_LINES)
    rejects = running.append_files(running.voter_reject_stream(lines), root + "/rejects", root + "/checkpoint-rejects")
    totals = running.upsert_changes(running.district_total_changes(lines), table, root + "/checkpoint")
    rejects.awaitTermination()
    totals.awaitTermination()
    return table.read("district string, voters bigint")


def streaming_state_bracket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming-state-bracket-totals")
    table = KeyedTable(spark, root + "/totals", ["state", "bracket"])
    lines = _line_stream(spark, data_dir, TAX_LINES)
    rejects = running.append_files(running.tax_reject_stream(lines), root + "/rejects", root + "/checkpoint-rejects")
    totals = running.upsert_changes(running.state_bracket_total_changes(lines), table, root + "/checkpoint")
    rejects.awaitTermination()
    totals.awaitTermination()
    return table.read("state string, bracket string, total bigint")


def streaming_mean_voters_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming-mean-per-district")
    totals = KeyedTable(spark, root + "/totals", ["district"])
    means = KeyedTable(spark, root + "/means", ["scope"])
    lines = _line_stream(spark, data_dir, VOTER_LINES)
    running.start_mean_per_district(lines, totals, means, root + "/checkpoint").awaitTermination()
    return means.read("scope string, mean_voters bigint").select("mean_voters")


def streaming_late_delivery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming-late-alerts")
    manifest = running.stream_files(spark, data_dir, running.MANIFEST_SCHEMA, f"{SOURCE_FILES}.parquet")
    alerts = running.late_alert_stream(manifest)
    running.append_files(alerts, root + "/alerts", root + "/checkpoint").awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(root + "/alerts")


def streaming_silent_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming-silent-senders")
    senders = KeyedTable(spark, root + "/senders", ["sender"])
    alerts = KeyedTable(spark, root + "/alerts", ["sender", "last_landed"])
    manifest = running.stream_files(spark, data_dir, running.MANIFEST_SCHEMA, f"{SOURCE_FILES}.parquet")
    silence.start_silence_alerts(manifest, senders, alerts, root + "/checkpoint").awaitTermination()
    return alerts.read(silence.ALERT_SCHEMA)


ALERT_SCHEMA = "delivery_id bigint, dataset string, path string, delay_hours double"
WINDOW_COUNT_SCHEMA = "window_start timestamp, window_end timestamp, word string, cnt bigint"


def streaming_windowed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "streaming-windowed-words")
    first_landing = corpus.corpus_first_landing(_manifest(spark, data_dir))
    counts = running.windowed_word_count_stream(_line_stream(spark, data_dir, TEXT_LINES), first_landing)
    running.append_files(counts, root + "/counts", root + "/checkpoint").awaitTermination()
    return spark.read.schema(WINDOW_COUNT_SCHEMA).parquet(root + "/counts")


# ---------------------------------------------------------------- audits


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.repeated_lines(_text(spark, data_dir), _voters(spark, data_dir), _tax(spark, data_dir))


def copied_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.copied_files(_text(spark, data_dir))


def copied_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.copied_file_groups(_text(spark, data_dir), _manifest(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    return passages.repeated_passages(_essays(spark, data_dir))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return phrases.frequent_phrases(_essays(spark, data_dir))


def delivery_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.delivery_bursts(_manifest(spark, data_dir))


# ---------------------------------------------------------------- distinctive words and topics


def vocabulary_between_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily vocabulary sketches under the checkpoint folder and compare all months with them."""
    path = scratch_path(spark, "vocabulary-sketches")
    return vocabulary.vocabulary_between_months(spark, _text(spark, data_dir), _manifest(spark, data_dir), path)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return spelling.spelling_variants(_text(spark, data_dir))


def central_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return centrality.central_words(_text(spark, data_dir))


def phrase_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the corpus under the checkpoint folder and find all places of the sample phrases with the index."""
    index = phrase_index.PhraseIndex(spark, scratch_path(spark, "phrase-index"))
    index.take_in(_text(spark, data_dir))
    return index.find(SAMPLE_PHRASES)


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinctive_words.file_keywords(_text(spark, data_dir))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinctive_words.trending_words(_text(spark, data_dir), _manifest(spark, data_dir))


def file_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.file_topics(_text(spark, data_dir))


# ---------------------------------------------------------------- record reviews


def suspect_voter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return voters.suspect_voter_counts(_voters(spark, data_dir))


def zipcode_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.zipcode_amounts(_tax(spark, data_dir))


# ---------------------------------------------------------------- intake and publication


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files into tables under the checkpoint folder and return the delivery log."""
    loader = loading.DeliveryLoader(spark, scratch_path(spark, "loaded-deliveries"))
    lines = {
        loading.CORPUS: _text(spark, data_dir),
        loading.VOTERS: _voters(spark, data_dir),
        loading.TAX: _tax(spark, data_dir),
    }
    loader.run(lines, _manifest(spark, data_dir))
    return loader.log()


def precinct_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the precinct history under the checkpoint folder and return it."""
    root = scratch_path(spark, "precinct-history")
    return precincts.precinct_history(spark, _voters(spark, data_dir), _manifest(spark, data_dir), root)


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten text reports under the checkpoint folder and return their control figures."""
    folder = scratch_path(spark, "published-reports")
    return publishing.publish_reports(
        spark, _text(spark, data_dir), _voters(spark, data_dir), _tax(spark, data_dir), folder
    )
