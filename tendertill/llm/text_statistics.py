"""Counts that tell prose from junk, computed inside each row with built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tendertill.llm.arrays import let, total
from tendertill.llm.corpus import WORD_PATTERN

REPEAT_WINDOW_WORDS = 3
SYMBOLS = r"#*$%&|<>"

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def text_counts(text: Column) -> Column:
    """A struct of the ``COUNTS`` of a non-null text.

    Words are runs of anything but ASCII white space, and ``word_chars`` counts their code points.
    Lines count if they have a word, and are duplicates if they equal an earlier one.
    ``n_repeat_words`` counts the words in three-word windows that the text has twice or more.
    """
    return let(text, _compute_counts)


def text_ratios(counts: Column) -> dict[str, Column]:
    """What rules may test: measures that do not grow with a text. A ratio to nothing is zero."""

    def ratio(part: str, whole: str) -> Column:
        return counts[part] / F.greatest(counts[whole], F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "capital_share": ratio("n_capitals", "n_letters"),
        "letter_share": ratio("n_letters", "word_chars"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "characters_per_word": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
    }


def _compute_counts(text: Column) -> Column:
    def characters(kind: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{kind}]+", ""))

    def count(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": characters(SYMBOLS),
            "n_letters": characters(r"\p{L}"),
            "n_capitals": characters(r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(_repeated_windows(words), _count_covered_words),
        }
        return F.struct(*(counts[name].cast("bigint").alias(name) for name in COUNTS))

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words, lambda words: let(all_lines, lambda lines: count(words, lines))
    )


def _repeated_windows(words: Column) -> Column:
    """The ascending starts of the windows that occur more than once.

    Sorting numbers is far cheaper than sorting strings, so windows are first sorted by a hash with
    their start in its low half. Only those with a twin there are then compared as text.
    """

    def window(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW_WORDS)]

    def spelled(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    openers = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW_WORDS - 1), F.lit(0))
    )
    keys = F.transform(
        openers, lambda _, i: F.shiftleft(F.xxhash64(*window(i)), 32) + i
    )
    suspects = F.transform(
        _keep_duplicates(keys, lambda key: F.shiftright(key, 32)), spelled
    )
    return F.sort_array(
        _keep_duplicates(suspects, lambda suspect: suspect["text"])["start"]
    )


def _keep_duplicates(items: Column, identity: Callable[[Column], Column]) -> Column:
    """The items that share their ``identity``, by which they sort, with another."""

    def twins(ordered: Column) -> Column:
        def has_twin(item: Column, i: Column) -> Column:
            before = identity(F.get(ordered, i - 1))
            after = identity(F.get(ordered, i + 1))
            return (identity(item) == before) | (identity(item) == after)

        return F.filter(ordered, has_twin)

    return let(F.sort_array(items), twins)


def _count_covered_words(starts: Column) -> Column:
    def fresh_words(start: Column, i: Column) -> Column:
        return F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW_WORDS))

    return total(F.transform(starts, fresh_words))
