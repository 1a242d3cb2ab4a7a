"""Line-level quality filtering: remove non-prose lines, then reject documents that lost too much text.

All rules are evaluated in one Spark expression per document, with no shuffle. Duplicates are detected by sorting,
so the running time is only slightly superlinear in the text length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.expressions import (
    WORD_PATTERN,
    array_sum,
    let,
    text_or_empty,
    with_column_no_pushdown,
)

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>^~]+|[!?]{2,}"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]{0,3}(?:\s|$)|[。！？]|[:;]\s*$"""
_OPEN_CLAUSE = r"(?:,|\b(?:a|and|at|by|de|der|die|for|from|in|of|the|to|with))\s*$"
_MENU_SEPARATOR = r" [|»›·•>/] "
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for the quality rules. Phrases are lowercase regular expressions."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    max_noise_share: float = 0.1
    # A line is a menu if it has separators and its entries are no longer than this on average.
    menu_entry_chars: int = 30
    # Longer lines are treated as prose even if they match one of the phrases.
    notice_chars: int = 200
    # Shorter lines are exempt from the repetition rule.
    min_repeated_line_chars: int = 20
    # Lines in this length range need no terminal punctuation if they wrap onto the next line.
    wrapped_chars: tuple[int, int] = (40, 120)
    navigation_phrases: tuple[str, ...] = (
        "skip to (?:main )?content",
        "back to (?:the )?top",
        "(?:next|previous) (?:page|post|article)",
        "(?:sign|log) (?:in|up|out)",
        "(?:read|learn|show) more",
        "click here",
        "share this(?: page| post| article)?",
        r"page \d+ of \d+",
    )
    boilerplate_phrases: tuple[str, ...] = (
        "all rights reserved",
        "alle rechte vorbehalten",
        "tous droits réservés",
        "todos los derechos reservados",
        r"(?:©|copyright) ?(?:\(c\) )?\d{4}",
        "licensed under",
        "released under the .* licen[cs]e",
        "privacy policy",
        "terms (?:of use|of service|and conditions)",
        "(?:uses?|accept) cookies",
        "cookie (?:policy|settings)",
        "enable javascript",
        "subscribe to our newsletter",
        "lorem ipsum",
    )


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), output: str = "quality"
) -> DataFrame:
    """Add a struct column ``output`` with quality metrics for each full ``text``. Words are whitespace-delimited.

    ``n_words``, ``word_chars``, ``n_symbols``
        Counts of words, code points in words, and characters from ``#*$%&|<>``.
    ``n_dup_lines``, ``n_repeat_words``
        Counts of non-blank lines that duplicate an earlier line, and of words covered by a repeated word trigram.
    ``base_failed``
        Whether the text has too few words or too many repeated words.
    ``clean_text``, ``n_removed_lines``, ``broken_rules``, ``lost_share``
        The text with failing lines removed, the number of removed lines, the sorted names of the rules they
        violated, and their fraction of the characters in all non-blank lines. Blank lines are preserved.
    ``kept``
        Whether the text passes the base check and lost no more than ``max_lost_share``.

    Null text is treated as empty and fails the minimum word count. Rows are evaluated independently, so duplicate
    rows get identical results and empty input gives empty output. All input columns are preserved, except that an
    existing column named ``output`` is replaced.
    """

    def assess_text(text: Column) -> Column:
        words = let(
            F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), _compute_word_stats
        )
        lines = let(_evaluate_lines(text, rules), _compute_line_stats)
        n_symbols = _count_matched_chars(text, f"{_SYMBOL}+").cast("long")
        metrics = F.struct(
            words.alias("words"), lines.alias("lines"), n_symbols.alias("n_symbols")
        )
        return let(
            metrics,
            lambda stats: _build_quality_struct(
                stats["words"], stats["lines"], stats["n_symbols"], rules
            ),
        )

    return with_column_no_pushdown(documents, output, let(text_or_empty(), assess_text))


def _build_quality_struct(
    words: Column, lines: Column, n_symbols: Column, rules: QualityRules
) -> Column:
    too_short = words["n_words"] < rules.min_words
    base_failed = too_short | (
        100 * words["n_repeat_words"] > rules.max_repeat_percent * words["n_words"]
    )
    return F.struct(
        words["n_words"].alias("n_words"),
        words["word_chars"].alias("word_chars"),
        n_symbols.alias("n_symbols"),
        lines["n_dup_lines"].alias("n_dup_lines"),
        words["n_repeat_words"].alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (lines["lost_share"] <= rules.max_lost_share)).alias("kept"),
        *[
            lines[name].alias(name)
            for name in ("n_removed_lines", "broken_rules", "lost_share", "clean_text")
        ],
    )


def _first_violated_rule(
    line: Column, next_line: Column, is_duplicate: Column, rules: QualityRules
) -> Column:
    """Return the name of the first rule that a non-blank line violates, or null if it passes all of them."""
    length = F.length(line)
    n_menu_entries = F.regexp_count(line, F.lit(_MENU_SEPARATOR)) + 1
    is_menu = n_menu_entries >= F.greatest(F.lit(3), length / rules.menu_entry_chars)
    is_noisy = _count_matched_chars(line, _NOISE) > F.greatest(
        F.lit(2), length * rules.max_noise_share
    )
    # A line is hard-wrapped if the next word would not have fit, using the next line's length as the wrap width.
    next_word_length = F.length(F.substring_index(next_line, " ", 1))
    is_wrapped = (
        length.between(*rules.wrapped_chars)
        & (next_word_length > 0)
        & (length + next_word_length >= F.length(next_line))
    )
    is_continued = is_wrapped & (next_line.rlike(r"^\p{Ll}") | line.rlike(_OPEN_CLAUSE))

    def matches_any(phrases: tuple[str, ...], template: str) -> Column:
        pattern = template.format("|".join(phrases) or "(?!)")
        return (length <= rules.notice_chars) & F.lower(line).rlike(pattern)

    return (
        F.when(
            is_menu | matches_any(rules.navigation_phrases, r"^\W*(?:{})\W*$"),
            "navigation",
        )
        .when(matches_any(rules.boilerplate_phrases, r"(?<!\w)(?:{})"), "boilerplate")
        .when(
            is_noisy | ~(line.rlike(_SENTENCE_END) | is_continued.eqNullSafe(True)),
            "punctuation",
        )
        .when(is_duplicate & (length >= rules.min_repeated_line_chars), "repetition")
    )


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    """Return the lines in order, each with non-blank and duplicate flags and the first rule it violates."""

    def evaluate_line(entry: Column, previous: Column) -> Column:
        line = entry["line"]
        has_words = line.rlike(WORD_PATTERN)
        is_duplicate = line.eqNullSafe(previous["line"])
        return F.struct(
            entry["place"].alias("place"),
            line.alias("line"),
            has_words.alias("worded"),
            is_duplicate.alias("repeated"),
            F.when(
                has_words,
                _first_violated_rule(line, entry["following"], is_duplicate, rules),
            ).alias("broken"),
        )

    def index_lines(lines: Column) -> Column:
        def build_entry(line: Column, position: Column) -> Column:
            return F.struct(
                line.alias("line"),
                position.alias("place"),
                F.get(lines, position + 1).alias("following"),
            )

        return F.transform(lines, build_entry)

    return let(
        F.sort_array(let(F.split(text, "\n"), index_lines)),
        lambda sorted_lines: F.sort_array(
            F.transform(
                sorted_lines,
                lambda entry, i: evaluate_line(entry, F.get(sorted_lines, i - 1)),
            )
        ),
    )


def _compute_line_stats(lines: Column) -> Column:
    def count_chars(entries: Column) -> Column:
        return array_sum(F.transform(entries["line"], lambda line: F.length(line)))

    non_blank = F.filter(lines, lambda line: line["worded"])
    removed = F.filter(lines, lambda line: line["broken"].isNotNull())
    return F.struct(
        F.size(F.filter(non_blank, lambda line: line["repeated"]))
        .cast("long")
        .alias("n_dup_lines"),
        F.size(removed).cast("long").alias("n_removed_lines"),
        F.sort_array(F.array_distinct(removed["broken"])).alias("broken_rules"),
        (count_chars(removed) / F.greatest(count_chars(non_blank), F.lit(1))).alias(
            "lost_share"
        ),
        F.array_join(
            F.filter(lines, lambda line: line["broken"].isNull())["line"], "\n"
        ).alias("clean_text"),
    )


def _compute_word_stats(words: Column) -> Column:
    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(_WINDOW_WORDS), F.get(starts, i + 1) - start
            ),
        )
        return array_sum(word_counts)

    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        let(_repeated_window_starts(words), count_covered_words).alias(
            "n_repeat_words"
        ),
    )


def _repeated_window_starts(words: Column) -> Column:
    """Return the sorted start positions of the word n-grams that occur more than once.

    Sorting integers is much cheaper than sorting strings, so each n-gram is first packed into a long with its hash
    in the high bits and its position in the low bits. Only the few that share a hash are compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - (_WINDOW_WORDS - 1), F.lit(0))
    )
    packed_ngrams = F.transform(
        start_words,
        lambda _, start: F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32)
        + start,
    )
    candidates = _filter_duplicate_keys(
        packed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    return F.sort_array(
        _filter_duplicate_keys(
            F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
        )["start"]
    )


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` occurs more than once. It must be the entries' primary sort key."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return let(F.sort_array(entries), keep_duplicates)


def _count_matched_chars(text: Column, pattern: str) -> Column:
    return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ""))
