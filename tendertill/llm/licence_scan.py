"""Find licence texts and notices anywhere in a document, by Dice similarity over word bigrams.

Texts and templates are both normalised to lower-cased alphanumeric tokens with canonical
spellings. A passage with bigram set P matches a template T if ``2|P & T| / (|P| + |T|)``
reaches the threshold t. With ``r = t / (2 - t)``, that requires at least ``r|T|`` bigrams in common
and at most ``|T| / r`` in the passage. The first bound prunes nearly every template for a
document, and the second limits the candidate passages for the remaining templates.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertill.errors import InputError
from tendertill.llm.characters import (
    WordSpans,
    to_code_points,
    find_words,
    run_starts,
    splitmix64,
    iter_text_batches,
)
from tendertill.llm.corpus import sanitized_text
from tendertill.llm.licence_templates import COMMON_TEMPLATES, Template
from tendertill.runtime import register_module_by_value

register_module_by_value(__name__)

MIN_DICE = 0.85
# Templates are serialised with the job. The full SPDX list is about a third of this limit.
MAX_TEMPLATE_CHARACTERS = 16 * 2**20

# Maps variant spellings to their canonical form.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "authorised": "authorized",
    "organisation": "organization",
    "https": "http",
    "v": "version",
}

_MATCH_TYPE = pa.struct(
    [
        ("licence", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("dice", pa.float64()),
    ]
)
_TOLERANCE = 1e-9


class Passage(NamedTuple):
    """A bigram span ``[first, last]`` that shares ``common`` distinct bigrams with a template."""

    template: int
    first: int
    last: int
    common: int
    dice: float


def find_licences(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add ``licences``: an array of ``(licence, start, end, dice)`` ordered by position.

    Positions are zero-based code point offsets into the original text, with ``end`` exclusive.
    Overlapping matches are resolved by highest score (common bigrams times similarity), then by
    template order. Null and empty texts have no matches. Runs in a single pass with no shuffle.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise InputError(
            f"Templates may have {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    matcher = LicenceMatcher(templates, min_dice)

    @F.arrow_udf("array<struct<licence string, start bigint, end bigint, dice double>>")
    def match_licences(texts: pa.Array) -> pa.Array:
        matches = [
            result
            for batch in iter_text_batches(texts)
            for result in matcher.scan(batch)
        ]
        return pa.array(matches, pa.list_(_MATCH_TYPE))

    return docs.withColumn("licences", match_licences(sanitized_text()))


class LicenceMatcher:
    """An inverted index of template bigrams for scanning batches of texts."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_dice: float):
        if not templates or not 0 < min_dice <= 1:
            raise ValueError("Give at least one template and a threshold in (0, 1].")
        self._licences = [licence for licence, _ in templates]
        self._min_dice = min_dice - _TOLERANCE
        self._ratio = min_dice / (2 - min_dice) - _TOLERANCE
        self._spellings = [
            _tokenize(pa.array(pair))[0].hashes for pair in SPELLINGS.items()
        ]

        sequences = [
            self._bigrams(_tokenize(pa.array([text]))[0]) for _, text in templates
        ]
        if not all(map(len, sequences)):
            raise ValueError("Every template needs at least two words.")
        self._sets = [np.unique(sequence) for sequence in sequences]
        self._sizes = np.array([len(bigrams) for bigrams in self._sets])
        self._lengths = [len(sequence) for sequence in sequences]
        all_bigrams = np.concatenate(self._sets)
        order = np.argsort(all_bigrams)
        self._holders = np.repeat(np.arange(len(templates)), self._sizes)[order]
        self._firsts = run_starts(all_bigrams[order])
        self._known = all_bigrams[order][self._firsts]

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return a list of ``(licence, start, end, dice)`` matches for each text."""
        words, text_starts = _tokenize(texts)
        bounds = np.searchsorted(words.starts, text_starts)
        bigrams = self._bigrams(words)
        passages = [[] for _ in range(len(texts))]
        for i, template_id in self._candidates(bigrams, bounds):
            passages[i] += self._passages(
                bigrams[bounds[i] : bounds[i + 1] - 1], template_id
            )

        def to_match(text_id: int, passage: Passage) -> tuple:
            start = words.starts[bounds[text_id] + passage.first] - text_starts[text_id]
            end = words.ends[bounds[text_id] + passage.last + 1] - text_starts[text_id]
            return self._licences[passage.template], start, end, passage.dice

        return [
            [to_match(text_id, passage) for passage in _remove_overlaps(text_passages)]
            for text_id, text_passages in enumerate(passages)
        ]

    def _bigrams(self, words: WordSpans) -> np.ndarray:
        hashes = words.hashes.copy()
        for variant, canonical in self._spellings:
            hashes[hashes == variant] = canonical
        return splitmix64(hashes[:-1]) + hashes[1:]

    def _candidates(self, bigrams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the ``(text_id, template_id)`` pairs sharing enough bigrams to allow a match."""
        bigram_ids = (
            pc.index_in(bigrams, pa.array(self._known)).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(bigram_ids >= 0)
        text_ids = np.searchsorted(bounds, positions, "right") - 1
        hits = (text_ids * len(self._known) + bigram_ids[positions])[
            positions + 1 < bounds[text_ids + 1]
        ]
        text_ids, bigram_ids = np.divmod(np.unique(hits), len(self._known))

        fanout = np.diff(self._firsts, append=len(self._holders))[bigram_ids]
        posting_offsets = np.repeat(
            self._firsts[bigram_ids] - np.cumsum(fanout) + fanout, fanout
        )
        template_ids = self._holders[posting_offsets + np.arange(len(posting_offsets))]
        common_counts = np.zeros((len(bounds) - 1, len(self._sizes)), np.int64)
        np.add.at(common_counts, (np.repeat(text_ids, fanout), template_ids), 1)
        return np.argwhere(common_counts >= self._ratio * self._sizes)

    def _passages(self, bigrams: np.ndarray, template_id: int) -> Iterator[Passage]:
        """Yield the best matching passage for each possible start position.

        Passages extend over bigrams they already contain, so trailing repeats are not truncated.
        """
        size = self._sizes[template_id]
        is_common = np.isin(bigrams, self._sets[template_id])
        previous = _previous_occurrences(bigrams)
        max_distinct = int(size / self._ratio)
        min_span = int(self._lengths[template_id] / self._ratio)
        for first in np.flatnonzero(is_common):
            is_new = (
                previous[
                    first : _find_search_end(previous, first, max_distinct, min_span)
                ]
                < first
            )
            common_counts = np.cumsum(is_new & is_common[first : first + len(is_new)])
            distinct_counts = np.cumsum(is_new)
            dice = 2 * common_counts / (distinct_counts + size)
            best = dice.argmax()
            if dice[best] >= self._min_dice:
                last = (
                    first
                    + np.searchsorted(distinct_counts, distinct_counts[best], "right")
                    - 1
                )
                yield Passage(template_id, first, last, common_counts[best], dice[best])


def _tokenize(texts: pa.Array) -> tuple[WordSpans, np.ndarray]:
    """Return the normalised words and each text's start offset.

    Arrow lower-cases code points one-to-one, so offsets are preserved.
    """
    code_points, starts = to_code_points(pc.utf8_lower(texts))
    return find_words(code_points, np.strings.isalnum(code_points.view("U1"))), starts


def _previous_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    previous = np.full(len(values), -1)
    previous[order[1:]] = np.where(
        values[order[1:]] == values[order[:-1]], order[:-1], -1
    )
    return previous


def _find_search_end(
    previous: np.ndarray, first: int, max_distinct: int, min_span: int
) -> int:
    """Return an index by which passages from ``first`` exceed ``max_distinct`` distinct bigrams.

    The search also ends once the first bigram recurs, as a later start then gives the same set.
    It always covers ``min_span`` bigrams, enough for the template including its repeated bigrams.
    """
    end = first + min_span + 1
    while end < len(previous):
        window = previous[first:end]
        if np.count_nonzero(window < first) > max_distinct or first in window:
            break
        end += end - first
    return end


def _remove_overlaps(passages: list[Passage]) -> list[Passage]:
    selected, covered = [], set()
    for passage in sorted(passages, key=lambda passage: -passage.common * passage.dice):
        positions = range(passage.first, passage.last + 1)
        if covered.isdisjoint(positions):
            selected.append(passage)
            covered.update(positions)
    return sorted(selected, key=lambda passage: passage.first)
