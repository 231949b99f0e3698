"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram is encoded by binding its letters:
rotating each vector by its position and multiplying them. Trigram vectors are bundled (summed) into
text vectors, and text vectors into language prototypes. Each text is assigned the language whose
prototype has the highest cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertill.errors import InputError
from tendertill.llm.characters import (
    to_code_points,
    run_starts,
    splitmix64,
    iter_text_batches,
)
from tendertill.llm.corpus import row_struct, sanitized_text
from tendertill.runtime import register_module_by_value

register_module_by_value(__name__)

DIMENSIONS = 2048
MAX_LANGUAGES = 1000
UNDETERMINED = "und"

# A trigram and its text index pack into one 64-bit key because all letters are below U+40000.
_LETTER_BITS = 18
_TEXT_BITS = 10
_CHARACTERS_PER_BATCH = 2**21
_TRIGRAMS_PER_BATCH = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels and their prototype vectors, one row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def train_language_profiles(
    examples: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Build one prototype per ``lang`` from ``text``, ignoring rows that lack either.

    Each task emits one partial sum per language. Raises ``InputError`` if there are more than
    ``MAX_LANGUAGES`` labels.
    """
    labelled = examples.filter(F.col("lang").isNotNull()).select(
        "lang", sanitized_text().alias("text")
    )
    partial_sums = labelled.mapInArrow(
        lambda batches: _bundle_by_language(batches, dimensions),
        "lang string, sums array<bigint>",
    )
    components = partial_sums.select("lang", F.posexplode("sums")).groupBy(
        "lang", "pos"
    )
    totals = components.agg(F.sum("col").alias("sum"))
    vector = F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"]
    rows = sorted(totals.groupBy("lang").agg(vector).limit(MAX_LANGUAGES + 1).collect())
    if len(rows) > MAX_LANGUAGES:
        raise InputError(f"The examples name more than {MAX_LANGUAGES} languages.")
    prototypes = np.array([vector for _, vector in rows], np.int64).reshape(
        len(rows), dimensions
    )
    return LanguageProfiles(tuple(language for language, _ in rows), prototypes)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to that language clipped to [0, 1].

    Predictions use only the text. Ties resolve to the language that sorts first. Null texts and
    texts without letters get ``und`` with score 0, as do all texts if ``profiles`` is empty.
    """
    labels = np.array([*profiles.languages, UNDETERMINED], object)
    unit_prototypes = _normalize_rows(profiles.prototypes)

    def predict(texts: pa.Array) -> pa.Array:
        vectors = bundle_trigrams(
            texts, np.arange(len(texts)), unit_prototypes.shape[1]
        )
        similarities = (_normalize_rows(vectors) @ unit_prototypes.T).round(9)
        similarities[~vectors.any(axis=1)] = -np.inf
        label_scores = np.column_stack([similarities, np.full(len(texts), -2.0)])
        predicted = labels[label_scores.argmax(axis=1)]
        score = label_scores.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(predicted), score], ["lang_pred", "score"]
        )

    @F.arrow_udf("lang_pred string, score double")
    def nearest_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                predict(batch)
                for batch in iter_text_batches(texts, max_rows=2**_TEXT_BITS)
            ]
        )

    row = row_struct(docs, "lang_pred", "score")
    prediction = nearest_language(sanitized_text())
    return docs.select(row, prediction.alias("guess")).select("row.*", "guess.*")


def letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a +1/-1 vector per code point, derived by hashing so it is the same in every task."""
    lanes = np.arange(dimensions // 64 + 1, dtype=np.uint64)
    hashes = splitmix64(letters.astype(np.uint64)[:, None] << 32 | lanes)
    return (
        np.unpackbits(hashes.view(np.uint8), axis=1, count=dimensions).view(np.int8) * 2
        - 1
    )


def bundle_trigrams(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return one vector per group ID: the sum of the trigram vectors of that group's texts.

    Letters are lower-cased, and each run of other characters collapses to one space. Trigrams are
    counted first, so each distinct trigram is bound once and the sum becomes a matrix product.
    """
    code_points, starts = to_code_points(pc.utf8_lower(texts))
    is_letter = np.strings.isalpha(code_points.view("U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[0] = True
    symbols = np.where(is_letter, code_points, ord(" "))[keep_mask]
    # A trigram belongs to the text of its middle symbol, unless that symbol separates two texts.
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint16), np.diff(starts))[
        keep_mask[1:]
    ]

    vectors = np.zeros((group_ids.max() + 1, dimensions), np.int64)
    for offset in range(0, len(symbols) - 2, _CHARACTERS_PER_BATCH):
        batch = symbols[offset : offset + _CHARACTERS_PER_BATCH + 2].astype(np.uint64)
        batch_text_ids = text_ids[offset : offset + _CHARACTERS_PER_BATCH + 1]
        trigrams = (batch[:-2] << _LETTER_BITS | batch[1:-1]) << _LETTER_BITS | batch[
            2:
        ]
        keys = trigrams << _TEXT_BITS | group_ids.astype(np.uint64)[batch_text_ids[:-1]]
        vectors += _sum_trigrams(
            np.sort(keys[batch_text_ids[:-1] == batch_text_ids[1:]]), vectors.shape
        )
    return vectors


def _sum_trigrams(keys: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Sum vectors by group from sorted ``(trigram, group)`` keys.

    The float32 accumulation is exact for fewer than 2^24 keys.
    """
    key_starts = run_starts(keys)
    counts = np.diff(key_starts, append=len(keys))
    trigrams = keys[key_starts] >> _TEXT_BITS
    group_ids = keys[key_starts] % 2**_TEXT_BITS
    distinct = trigrams[run_starts(trigrams)]
    columns = np.searchsorted(distinct, trigrams)

    code_points = (
        np.stack([distinct >> (_LETTER_BITS * i) for i in range(3)]) % 2**_LETTER_BITS
    )
    alphabet, letter_ids = np.unique(code_points, return_inverse=True)
    base_vectors = letter_vectors(alphabet, shape[1])
    last, middle, first = (np.roll(base_vectors, shift, axis=1) for shift in range(3))

    sums = np.zeros(shape, np.float32)
    for offset in range(0, len(distinct), _TRIGRAMS_PER_BATCH):
        batch_ids = letter_ids[:, offset : offset + _TRIGRAMS_PER_BATCH]
        trigram_vectors = (
            last[batch_ids[0]] * middle[batch_ids[1]] * first[batch_ids[2]]
        )
        entries = slice(
            *np.searchsorted(columns, [offset, offset + len(trigram_vectors)])
        )
        count_matrix = np.zeros((shape[0], len(trigram_vectors)), np.float32)
        count_matrix[group_ids[entries], columns[entries] - offset] = counts[entries]
        sums += count_matrix @ trigram_vectors.astype(np.float32)
    return sums.astype(np.int64)


def _bundle_by_language(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        offset = 0
        for texts in iter_text_batches(batch["text"], max_rows=2**_TEXT_BITS):
            labels = batch["lang"][offset : offset + len(texts)].dictionary_encode()
            vectors = bundle_trigrams(texts, labels.indices.to_numpy(), dimensions)
            for language, vector in zip(labels.dictionary.to_pylist(), vectors):
                sums[language] = sums.get(language, 0) + vector
            offset += len(texts)
        if len(sums) > MAX_LANGUAGES:
            yield from _to_record_batches(sums)
            sums = {}
    yield from _to_record_batches(sums)


def _to_record_batches(sums: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for language, vector in sums.items():
        if vector.any():
            yield pa.record_batch({"lang": [language], "sums": [vector]})


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
