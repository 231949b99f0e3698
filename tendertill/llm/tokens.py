"""Encode batches of texts as token ids using a saved ``tokenizers`` vocabulary."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

from tendertill.llm.characters import iter_text_batches
from tendertill.runtime import register_module_by_value

register_module_by_value(__name__)

# Distinct words are looked up once per text batch of this size.
_BYTES_PER_LOOKUP = 4 * 2**20
# Each encoder caches the ids of the first words it sees, up to this size, covering common words.
_MAX_CACHE_BYTES = 32 * 2**20
# The tokenizer's per-call overhead exceeds its per-word cost, so words are batched into one string.
_WORDS_PER_CALL = 256

# Latin-1 text is already in NFC, and all Unicode versions agree on its letters and their case.
# Simple words exclude apostrophes and "<", which may start a contraction or a special token.
_LOWERCASE_LETTERS = "a-zß-öø-ÿ"
_SIMPLE_WORD_PATTERN = "^[!-&(-;=-~À-ÖØ-öø-ÿ]+$"
_LOWERCASE_WORD_PATTERN = f"^[{_LOWERCASE_LETTERS}]+$"
_DIGIT_OR_SYMBOLS_PATTERN = f"[0-9]|[^0-9{_LOWERCASE_LETTERS}]+"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and its end-of-document token id.

    Set ``ignores_spacing`` if the tokenizer splits on whitespace and discards it. A text's ids are
    then the concatenation of its words' ids, so each distinct word only needs encoding once.

    Also set ``clip_style`` for a CLIP-style byte-level BPE that lowercases, marks word endings, and
    encodes letter runs, single digits and punctuation runs separately.
    """

    definition: str
    end_id: int
    ignores_spacing: bool = False
    clip_style: bool = False

    @classmethod
    def load(
        cls,
        path: str,
        end_id: int,
        ignores_spacing: bool = False,
        clip_style: bool = False,
    ) -> "Vocabulary":
        """Load a tokenizer file. It is serialized with the job, so executors need no local copy."""
        return cls(
            Path(path).read_text(encoding="utf-8"), end_id, ignores_spacing, clip_style
        )

    def id_type(self) -> np.dtype:
        """Return the smallest dtype that can hold every token id."""
        ids = Tokenizer.from_str(self.definition).get_vocab().values()
        return np.min_scalar_type(max(self.end_id, *ids))


class Encoder:
    """A per-process text encoder built from a ``Vocabulary``."""

    def __init__(self, vocabulary: Vocabulary):
        # Spark allocates one core per task, so tokenizer threads would only contend for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._known = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.uint32())}
        ).empty_table()
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if vocabulary.ignores_spacing:
            # Words never contain a newline, so a newline token can delimit each word's ids.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._bare = (
            _LowercaseWordEncoder(self._tokenizer) if vocabulary.clip_style else None
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Encode each non-null text as token ids and append the end-of-document id."""
        if self._vocabulary.ignores_spacing:
            batches = iter_text_batches(texts, _BYTES_PER_LOOKUP, len(texts))
            encoded = (ids for batch in batches for ids in self._word_by_word(batch))
        else:
            encoded = (_encode_text(self._tokenizer, text.as_py()) for text in texts)
        return (np.append(ids, np.uint32(self._vocabulary.end_id)) for ids in encoded)

    def _word_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        ids = _encode_by_distinct_words(
            texts, self._part_by_part if self._bare else self._look_up
        )
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])

    def _part_by_part(self, words: pa.Array) -> pa.Array:
        """Encode distinct words, normalizing so "Word", "word," and "word" share a cache entry."""
        is_simple = pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN)
        to_normalize = pc.and_not(
            is_simple, pc.match_substring_regex(words, _LOWERCASE_WORD_PATTERN)
        )
        lowercased = pc.utf8_lower(words.filter(to_normalize))
        normalized = pc.replace_substring_regex(
            lowercased, _DIGIT_OR_SYMBOLS_PATTERN, r" \0 "
        )
        return _encode_by_distinct_words(
            pc.replace_with_mask(words, to_normalize, normalized), self._look_up
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only cache misses."""
        entries = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(
            pc.invert(pc.is_in(words, entries["word"].combine_chunks()))
        )
        if len(misses):
            encoded = pa.table(
                [misses, self._ids_of_words(misses)], schema=self._known.schema
            )
            entries = pa.concat_tables([entries, encoded])
            if self._known.nbytes + encoded.nbytes <= _MAX_CACHE_BYTES:
                self._known = pa.concat_tables([self._known, encoded])
        indices = pc.index_in(words, entries["word"].combine_chunks())
        return entries["ids"].combine_chunks().take(indices)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        if not self._bare:
            return self._ids_of_any_words(words)
        is_lowercase = np.asarray(
            pc.match_substring_regex(words, _LOWERCASE_WORD_PATTERN)
        )
        others = words.filter(~is_lowercase)
        lowercase = words.filter(is_lowercase)
        ids = pa.concat_arrays(
            [self._ids_of_any_words(others), self._bare.ids(lowercase)]
        )
        return ids.take(np.argsort(np.argsort(is_lowercase, stable=True)))

    def _ids_of_any_words(self, words: pa.Array) -> pa.Array:
        ids = _encode_as_lines(self._tokenizer, words)
        is_newline = ids == self._tokenizer.token_to_id("\n")
        end_offsets = np.flatnonzero(is_newline) - np.arange(len(words))
        return pa.ListArray.from_arrays(np.append(0, end_offsets), ids[~is_newline])


class _LowercaseWordEncoder:
    """Encodes lowercase words without the normalizer, which would leave them unchanged."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        line_splitter = pre_tokenizers.CharDelimiterSplit("\n")
        self._tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [line_splitter, byte_level]
        )
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [n for token, n in vocabulary.items() if token.endswith(suffix)]
        ] = True

    def ids(self, words: pa.Array) -> pa.Array:
        ids = _encode_as_lines(self._tokenizer, words)
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1), ids
        )


def _encode_by_distinct_words(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Apply ``encode`` to the distinct words, then reassemble each text's token ids."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten().dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(word_lists.offsets), ids.values)


def _encode_as_lines(tokenizer: Tokenizer, words: pa.Array) -> np.ndarray:
    """Encode words in newline-delimited batches and return the concatenated token ids."""
    lines = words.to_numpy(zero_copy_only=False)
    batches = (
        lines[i : i + _WORDS_PER_CALL]
        for i in range(0, len(lines) or 1, _WORDS_PER_CALL)
    )
    return np.concatenate(
        [_encode_text(tokenizer, "\n".join([*batch, ""])) for batch in batches]
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    [encoding] = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, np.uint32)
