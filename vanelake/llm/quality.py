"""Line-level quality filtering: remove bad lines, then reject documents that lose too much text.

All rules run as a single projection of built-in functions, so no shuffle is needed at any scale.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanelake.llm.columns import (
    WORD_PATTERN,
    array_sum,
    let,
    text_or_empty,
    with_fields,
    extract_words,
)

REPEAT_WINDOW = 5

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NOISE_PATTERN = r"[#*$%&|<>]+|[!?]{2,}"
_SENTENCE_PUNCTUATION_PATTERN = r"[.!?:;…。！？؟।]"
_MENU_SEPARATOR_PATTERN = r"[|»›•·>]"

# Lines that consist only of a link or button label.
_MENU_LINE_PATTERN = (
    r"(?i)^\W*(home|menu|search|log ?(in|out)|sign (in|up|out)|register|next( page)?|"
    r"previous( page)?|back to top|skip to (main )?content|read more|share( this)?|"
    r"contact( us)?|about( us)?|page \d+ of \d+)\W*$"
)

# Phrases common in legal footers, consent banners and placeholder text.
_BOILERPLATE_PATTERN = (
    r"(?i)©|\b(all rights reserved|copyright (\(c\)|\d{4})|privacy policy|cookie policy|"
    r"uses? cookies|accept (all )?cookies|terms (of use|of service|and conditions)|"
    r"enable javascript|subscribe to our|lorem ipsum|spdx-license-identifier|"
    r"(licensed|released|distributed) under (the|a)\b)"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level filters."""

    max_noise_share: float = 0.1
    max_menu_item_chars: int = 30
    max_boilerplate_chars: int = 200
    max_lost_share: float = 0.5
    min_words: int = 10
    max_repeat_percent: int = 20


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove low-quality lines from each ``text`` and flag which documents to keep.

    Adds metrics computed on the original text:

    - ``n_words``, ``word_chars`` and ``n_symbols``;
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text;
    - ``base_failed``: whether the text has too few words or too many repeated words.

    Also adds the line filter results: the removed line counts ``n_navigation_lines``,
    ``n_boilerplate_lines`` and ``n_punctuation_lines``, the remaining ``clean_text``, and
    ``lost_share``, the fraction of characters removed. ``kept`` is true unless the document fails
    the base rules or exceeds ``max_lost_share``.

    Null or empty text has zero counts and is not kept. Each row is evaluated independently and
    without truncation, regardless of its id or length.
    """
    text = text_or_empty()
    with_metrics = with_fields(
        docs, let(extract_words(text), lambda words: _compute_text_metrics(text, words))
    )
    classified_lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            line.alias("text"), get_line_violation(line, rules).alias("fault")
        ),
    )
    cleaned = with_fields(
        with_metrics, let(classified_lines, lambda lines: _clean_text(text, lines))
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    passes_rules = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return cleaned.withColumns({"base_failed": base_failed, "kept": passes_rules})


def get_line_violation(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule that a line violates, or null. Blank lines always pass.

    - ``navigation``: short items between separators, or a button label;
    - ``boilerplate``: a short line containing a boilerplate phrase;
    - ``punctuation``: no sentence punctuation, or too many symbols and repeated punctuation marks.
    """
    length = F.length(line)
    is_short = length <= rules.max_boilerplate_chars
    is_menu = let(
        F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN)),
        lambda n_separators: (n_separators >= 2)
        & (length / n_separators <= rules.max_menu_item_chars),
    )
    noise_chars = length - F.length(F.regexp_replace(line, _NOISE_PATTERN, ""))
    is_noisy = noise_chars > F.greatest(length * rules.max_noise_share, F.lit(2))
    return (
        F.when(~line.rlike(WORD_PATTERN), None)
        .when(is_menu | (is_short & line.rlike(_MENU_LINE_PATTERN)), "navigation")
        .when(is_short & line.rlike(_BOILERPLATE_PATTERN), "boilerplate")
        .when(~line.rlike(_SENTENCE_PUNCTUATION_PATTERN) | is_noisy, "punctuation")
    )


def _compute_text_metrics(text: Column, words: Column) -> Column:
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(lines_with_words, _count_duplicates),
        "n_repeat_words": _count_repeated_words(words),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _clean_text(text: Column, lines: Column) -> Column:
    def count_violations(rule: str) -> Column:
        removed = F.filter(lines, lambda line: line["fault"] == rule)
        return F.size(removed).cast("long").alias(f"n_{rule}_lines")

    def build_result(clean_text: Column) -> Column:
        lost_share = (F.length(text) - F.length(clean_text)) / F.greatest(
            F.length(text), F.lit(1)
        )
        return F.struct(
            *map(count_violations, ("navigation", "boilerplate", "punctuation")),
            clean_text.alias("clean_text"),
            lost_share.alias("lost_share"),
        )

    valid_lines = F.filter(lines, lambda line: line["fault"].isNull())
    return let(F.concat_ws("\n", valid_lines["text"]), build_result)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by duplicate n-grams. Sorting makes this O(n log n) in text length."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return array_sum(F.transform(starts, count_new_words))

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("words"), i.alias("start"))
        )
        starts = let(F.sort_array(indexed_ngrams), find_duplicate_starts)
        return F.when(_count_duplicates(ngrams) == 0, 0).otherwise(
            let(starts, count_covered_words)
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return let(
        F.transform(
            first_words,
            lambda _, i: F.concat_ws(" ", F.slice(words, i + 1, REPEAT_WINDOW)),
        ),
        count_from_ngrams,
    )
