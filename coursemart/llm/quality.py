"""Quality filtering: per-document text statistics and per-host boilerplate line removal.

Uses only built-in Spark functions. Line counting shuffles hashes rather than the text itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemart.functions import ColumnOrName
from coursemart.llm.frames import (
    document_key,
    join_document_results,
    evaluate_once,
    materialize_and_cleanup,
    expand_struct,
)
from coursemart.llm.words import WORD
from coursemart.operators.joins import salted_lookup

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3

# Compare lines by their letters only, ignoring differences in dates, counters and whitespace.
_IGNORED_CHARS_PATTERN = r"[^\p{L}\p{M}\n]+"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    """Maximum percentage of a document's words covered by repeated n-grams."""
    max_line_documents: int = 3
    max_line_share: float = 0.005
    """A line is boilerplate if its per-host document frequency exceeds both the count and share."""
    max_boilerplate_share: float = 0.5
    """A document is flagged `depleted` if a larger fraction of its letters is boilerplate."""
    max_spared_documents: int = 10
    """Document frequency above which `max_line_share` no longer exempts a line."""


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to make duplicates adjacent."""

    def ngram_with_position(start: Column) -> Column:
        ngram_words = (words[start + offset] for offset in range(REPEAT_WINDOW))
        return F.concat_ws(" ", *ngram_words, start.cast("string"))

    def find_duplicates(entries: Column, ngrams: Column) -> Column:
        return F.filter(
            entries,
            lambda _, i: ngrams[i].isin(F.get(ngrams, i - 1), F.get(ngrams, i + 1)),
        )

    def get_word_positions(entry: Column) -> Column:
        start = F.substring_index(entry, " ", -1).cast("int")
        return F.sequence(start, start + REPEAT_WINDOW - 1)

    def count_covered_words(entries: Column) -> Column:
        ngrams = F.transform(
            entries, lambda entry: F.substring_index(entry, " ", REPEAT_WINDOW)
        )
        positions = F.transform(
            evaluate_once(ngrams, lambda arr: find_duplicates(entries, arr)),
            get_word_positions,
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    last_start = F.size(words) - REPEAT_WINDOW
    entries = F.sort_array(
        F.transform(F.sequence(F.lit(0), last_start), ngram_with_position)
    )
    return F.when(
        last_start > 0, evaluate_once(entries, count_covered_words)
    ).otherwise(0)


def text_statistics(text: Column) -> Column:
    """Return a struct of text statistics, all zero for null. Words are split on ASCII whitespace.

    Fields: `n_words`, `word_chars` (code points in all words), `n_symbols`, `n_dup_lines`
    (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words covered by a
    trigram that occurs more than once).
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_stats(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(WORD), 0), compute_stats)


def _hash_lines(docs: DataFrame, host: ColumnOrName) -> DataFrame:
    """Hash each line with letters, returning `document`, `host`, `number`, `line` and `letters`."""
    normalised = F.regexp_replace(
        F.lower(F.col("text").cast("string")), _IGNORED_CHARS_PATTERN, ""
    )
    return (
        docs.select(
            document_key(), F.xxhash64(host).alias("host"), normalised.alias("text")
        )
        .select(
            "document",
            "host",
            F.posexplode(F.split("text", "\n")).alias("number", "line"),
        )
        .filter("line != ''")
        .withColumns({"line": F.xxhash64("host", "line"), "letters": F.length("line")})
    )


def _find_boilerplate_lines(
    lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Find lines above the thresholds. Distinct counts shuffle by text first, avoiding skew."""
    distinct_text_count = F.count_distinct("document.version")
    line_counts = lines.groupBy("host", "line").agg(
        distinct_text_count.alias("holders")
    )
    frequent_lines = materialize_and_cleanup(
        line_counts.filter(F.col("holders") > thresholds.max_line_documents)
    )
    host_counts = materialize_and_cleanup(
        lines.groupBy("host").agg(distinct_text_count.alias("hosted"))
    )
    max_frequency = F.least(
        thresholds.max_line_share * F.col("hosted"),
        F.lit(thresholds.max_spared_documents),
    )
    return (
        salted_lookup(frequent_lines, host_counts, "host", "line")
        .filter(F.col("holders") > max_frequency)
        .select("line", F.lit(True).alias("boilerplate"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.concat_ws("\n", F.transform(remaining_indices, lambda i: lines[i]))

    return F.when(line_numbers.isNull(), text).otherwise(
        evaluate_once(F.split(text, "\n"), join_remaining_lines)
    )


def apply_quality_rules(
    docs: DataFrame,
    host: ColumnOrName = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from `text` and add quality flags to each document.

    Adds the `text_statistics` of the original text, `base_failed` (too short or repetitive),
    `removed_lines` (zero-based), `boilerplate_share`, `depleted` (too much boilerplate) and `kept`
    (neither `base_failed` nor `depleted`). A count or share equal to its threshold passes.

    Identical texts and duplicate rows count as one document, so a widely copied article is not
    mistaken for boilerplate. Lines without letters are never removed. Documents with a null host
    are grouped together, and ids may be null. Null and empty texts are unchanged and fail; long
    texts are not truncated. Other columns pass through unless they collide with an output column.
    Empty input returns no rows.
    """
    lines = materialize_and_cleanup(_hash_lines(docs, host))
    flagged_lines = salted_lookup(
        lines,
        materialize_and_cleanup(_find_boilerplate_lines(lines, thresholds)),
        "line",
        "document",
        "left",
    )
    is_boilerplate = F.col("boilerplate")
    boilerplate_stats = flagged_lines.groupBy("document").agg(
        F.sort_array(F.collect_set(F.when(is_boilerplate, F.col("number")))).alias(
            "numbers"
        ),
        (F.sum(F.when(is_boilerplate, F.col("letters"))) / F.sum("letters")).alias(
            "share"
        ),
    )
    docs_with_stats = expand_struct(docs, text_statistics(F.col("text")))
    joined, result_col = join_document_results(
        docs_with_stats,
        materialize_and_cleanup(boilerplate_stats.filter("share IS NOT NULL")),
    )
    line_numbers = F.col(result_col)["numbers"]
    share = F.coalesce(F.col(result_col)["share"], F.lit(0.0))
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    base_failed = (F.col("n_words") < thresholds.min_words) | is_repetitive
    boilerplate_failed = share > thresholds.max_boilerplate_share
    output_columns = {
        "text": _remove_lines(F.col("text").cast("string"), line_numbers),
        "base_failed": base_failed,
        "removed_lines": F.coalesce(line_numbers, F.array()),
        "boilerplate_share": share,
        "depleted": boilerplate_failed,
        "kept": ~base_failed & ~boilerplate_failed,
    }
    return joined.withColumns(output_columns).drop(result_col)
