"""Expressions that normalize, mask and tokenize notice text for tender matching."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of portal-specific tender numbers.
REFERENCE_PREFIXES = ("npas", "spc", "pwd", "mc", "tn", "ref")

# (pattern, placeholder) pairs, applied in order, for amounts and dates, whose formats vary by
# portal. They are deliberately loose: the end of 'contractors,' matches as an amount and
# '10 pipes 200' as a date. Changing one changes the shingles and invalidates every stored index.
VALUE_MASKS = (
    (r"(rs\.?|inr|rupees?)\s*[\d,]+(\.\d+)?\s*(/-)?", "MONEY"),
    (r"\b\d+(\.\d+)?\s*(cr|crores?|lakhs?)\b", "MONEY"),
    (r"\b\d{1,2}[-/.]\d{1,2}[-/.]\d{2,4}\b", "DATE"),
    (r"\b\d{4}[-/.]\d{1,2}[-/.]\d{1,2}\b", "DATE"),
    (r"\b\d{1,2}\s+[a-z]{3,9}\s+\d{2,4}\b", "DATE"),
    (r"\b[a-z]{3,9}\s+\d{1,2},?\s+\d{2,4}\b", "DATE"),
)

# Boilerplate names that aggregator portals add to every notice they publish.
PORTAL_PHRASES = ("national procurement aggregation service", "state procurement cell")

# Characters allowed in a word. Anything else, including the uppercase placeholders, is a delimiter.
WORD_CHARACTERS = "a-z0-9"

SHINGLE_WORDS = 5

# A letter or digit in any script. Java's lookbehind treats a surrogate pair as one character only
# if the pattern itself contains a supplementary character, hence the redundant last member.
_ALNUM = r"[a-z\p{L}\p{N}_" + "\N{GOTHIC LETTER AHSA}]"


def normalize_text(*columns: str) -> Column:
    """Join columns with spaces, treating null as empty, then NFKC-normalize and lowercase.

    Spark has no NFKC function but ships ICU, so calling that keeps the text in the JVM.
    """
    joined = F.concat_ws(" ", *(F.coalesce(column, F.lit("")) for column in columns))
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    compatibility = F.lit(True)
    return F.lower(F.java_method(normalizer, F.lit("compose"), joined, compatibility))


def build_masks(prefixes: Sequence[str] = REFERENCE_PREFIXES) -> list[tuple[str, str]]:
    """Return the tender number masks for ``prefixes``, followed by ``VALUE_MASKS``."""
    return [
        *((rf"\b{prefix}[-/][a-z0-9/-]+\b", "REFNUM") for prefix in prefixes),
        *VALUE_MASKS,
    ]


def mask_text(text: Column, prefixes: Sequence[str] = REFERENCE_PREFIXES) -> Column:
    """Replace tender numbers, monetary amounts and dates in normalized text with placeholders."""
    for pattern, placeholder in build_masks(prefixes):
        text = _replace_all(text, pattern, f" {placeholder} ")
    return text


def remove_phrases(text: Column, phrases: Sequence[str] = PORTAL_PHRASES) -> Column:
    """Replace each literal phrase in ``text`` with a space."""
    for phrase in phrases:
        text = F.replace(text, F.lit(phrase), F.lit(" "))
    return text


def clean_notice_text(
    prefixes: Sequence[str] = REFERENCE_PREFIXES,
    phrases: Sequence[str] = PORTAL_PHRASES,
) -> Column:
    """Normalize and mask a notice's title and body, then remove the portal phrases."""
    return remove_phrases(mask_text(normalize_text("title", "body"), prefixes), phrases)


def split_words(text: Column) -> Column:
    """Split cleaned text into words, preserving order."""
    return F.array_remove(F.split(text, f"[^{WORD_CHARACTERS}]++"), "")


def ngram_starts(words_col: str, length: int) -> Column:
    """Return the zero-based start index of each ``length``-word n-gram; null if there are none."""
    last_start = F.size(words_col) - length
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start))


def ngram_at(words_col: str, start: Column, length: int) -> list[Column]:
    """Return ``length`` words from index ``start``; indexing is much cheaper than slicing."""
    return [F.col(words_col)[start + offset] for offset in range(length)]


def shingle_texts(words_col: str, length: int = SHINGLE_WORDS) -> Column:
    """Return distinct ``length``-word shingles as space-joined strings; null if there are none."""
    return F.array_distinct(
        F.transform(
            ngram_starts(words_col, length),
            lambda start: F.concat_ws(" ", *ngram_at(words_col, start, length)),
        )
    )


def _replace_all(text: Column, pattern: str, replacement: str) -> Column:
    """Replace all matches, prefiltering on the numeric suffix if any word could start a match."""

    def replace(value: Column) -> Column:
        return F.regexp_replace(value, _to_java_pattern(pattern), replacement)

    word_then_digits = re.fullmatch(r"\\b\[a-z\]\{[0-9,]+\}\\s\+(\\d[^|]*)", pattern)
    if not word_then_digits:
        return replace(text)
    suffix = _to_java_pattern(rf"\b{word_then_digits[1]}")
    # Bind the text to a lambda variable so that earlier masks are not evaluated twice.
    return F.transform(
        F.array(text), lambda t: F.when(t.rlike(suffix), replace(t)).otherwise(t)
    )[0]


def _to_java_pattern(pattern: str) -> str:
    r"""Translate a mask to a Java regex, keeping Python semantics for ``\b``, ``\d`` and ``\s``.

    A leading ``\b`` would be tested at every character. Moving it after the first literal or digit
    tests it only where a match can begin, which halves the time spent on masking.
    """
    if pattern.endswith(r"\b"):
        pattern = (
            f"{pattern[:-2]}(?:(?<={_ALNUM})(?!{_ALNUM})|(?<!{_ALNUM})(?={_ALNUM}))"
        )
    if prefix := re.match(r"\\b([a-z]+)(?=\[)", pattern):
        pattern = f"{prefix[1]}(?<!{_ALNUM}{prefix[1]}){pattern[prefix.end() :]}"
    elif prefix := re.match(r"\\b(\\d|\[a-z\])(\+|\{[1-9][0-9,]*\})", pattern):
        char_class = prefix[1]
        quantifier = prefix[2].replace("+", "{1,}")
        decremented = re.sub("[0-9]+", lambda count: str(int(count[0]) - 1), quantifier)
        pattern = f"{char_class}(?<!{_ALNUM}.){char_class}{decremented}{pattern[prefix.end() :]}"
    return "(?U)" + pattern.replace(r"\s", r"[\x1c-\x20\s]")
