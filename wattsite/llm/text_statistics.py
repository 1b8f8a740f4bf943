"""Statistics of a text that tell prose from junk, computed with built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wattsite.llm.corpus import WORD_PATTERN

REPEAT_WINDOW = 8
DIVERSITY_SEGMENT_WORDS = 50

# The statistics on which rules may set thresholds, as SQL over the counts of ``text_counts``.
# None may drift with a text's length, as the plain share of distinct words does, or long prose looks like junk.
FEATURES = {
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "word_variety": "n_varied_words / greatest(n_words, 1)",
    "echo_word_share": "n_echo_words / greatest(n_words, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_word_share": "n_capital_words / greatest(n_words, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def text_counts(text: Column) -> Column:
    """A struct of counts over a whole text, all 0 for a null one.

    * ``n_words`` and ``word_chars``, the code points in words
    * ``n_varied_words``: the distinct words of each consecutive stretch of fifty, added up
    * ``n_echo_words``: words equal to the word before them
    * ``n_repeat_words``: words in a window of eight that occurs twice or more, the first time included
    * ``n_capital_words``: runs of two or more capital letters
    * ``n_symbols`` (``#*$%&|<>``), ``n_marks`` (``!?``) and ``n_digits``
    * ``n_lines``: lines with a word, and ``n_dup_lines``: those equal to an earlier line
    """
    text = coalesce(text, lit(""))

    def matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "n_varied_words": _count_segment_distinct_words(words),
            "word_chars": length(array_join(words, "")),
            "n_echo_words": size(
                F.filter(words, lambda word, at: word == get(words, at - 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_capital_words": matches(r"\p{Lu}{2,}"),
            "n_symbols": matches(r"[#*$%&|<>]"),
            "n_marks": matches("[!?]"),
            "n_digits": matches("[0-9]"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _bind_once(
        all_words,
        lambda words: _bind_once(all_lines, lambda lines: count(words, lines)),
    )


def _bind_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Bind a value to a lambda variable, so that it is computed once however often ``use`` reads it."""
    return transform(array(value), use)[0]


def _count_segment_distinct_words(words: Column) -> Column:
    def add_stretch(total: Column, start: Column) -> Column:
        return total + size(
            array_distinct(F.slice(words, start, DIVERSITY_SEGMENT_WORDS))
        )

    return aggregate(
        sequence(lit(1), size(words) + 1, lit(DIVERSITY_SEGMENT_WORDS)),
        lit(0),
        add_stretch,
    )


def _count_repeated_words(words: Column) -> Column:
    starts = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    spelled = transform(
        starts,
        lambda _, at: concat_ws(" ", *(words[at + k] for k in range(REPEAT_WINDOW))),
    )

    def covered(windows: Column) -> Column:
        # Most texts repeat no window and are spared the sort.
        all_differ = size(array_distinct(windows)) == size(windows)
        numbered = transform(
            windows, lambda window, at: struct(window.alias("window"), at.alias("at"))
        )
        return when(all_differ, 0).otherwise(
            _bind_once(
                _bind_once(sort_array(numbered), _repeated_starts), _count_covered_words
            )
        )

    return _bind_once(spelled, covered)


def _repeated_starts(ordered: Column) -> Column:
    """The ascending starts of the sorted windows that equal a neighbour."""

    def is_repeated(entry: Column, at: Column) -> Column:
        before = get(ordered, at - 1)["window"]
        after = get(ordered, at + 1)["window"]
        return (entry["window"] == before) | (entry["window"] == after)

    return sort_array(F.filter(ordered, is_repeated)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Each window adds the words up to the start of the next, and at most its own length."""
    added = transform(
        starts, lambda start, at: least(get(starts, at + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(added, lit(0), lambda total, words: total + words)
