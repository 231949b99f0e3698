"""Settings that determine how notices are assigned to LSH buckets."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from tendertill.errors import SettingsError
from tendertill.functions.sketches import BAND_ROWS, SEED, SIGNATURE_LENGTH
from tendertill.functions.text import PORTAL_PHRASES, REFERENCE_PREFIXES, SHINGLE_WORDS

# Settings are serialized with every task, so cap the total length of the passages to strip.
MAX_PASSAGE_CHARACTERS = 16 * 2**20


@dataclass(frozen=True)
class SketchSettings:
    """Configuration for notice cleaning, shingling, MinHash signatures and LSH banding.

    Tender numbers starting with any of the ``reference_prefixes`` are masked, then all occurrences
    of ``phrases`` are removed. Finally, words covered by a whole-word match of any of the
    ``passages`` are dropped, and the remaining words are treated as contiguous.
    """

    reference_prefixes: Sequence[str] = REFERENCE_PREFIXES
    phrases: Sequence[str] = PORTAL_PHRASES
    passages: Sequence[str] = ()
    shingle_words: int = SHINGLE_WORDS
    signature_length: int = SIGNATURE_LENGTH
    seed: int = SEED
    bands: int = SIGNATURE_LENGTH // BAND_ROWS

    def __post_init__(self) -> None:
        # Normalize so equivalent settings compare equal; notices are matched in lowercase.
        for name in ("reference_prefixes", "phrases", "passages"):
            texts = [text.lower() for text in getattr(self, name)]
            object.__setattr__(
                self, name, tuple(sorted({*texts}) if name == "passages" else texts)
            )
        if min(self.shingle_words, self.signature_length, self.bands) < 1:
            raise SettingsError(
                "Shingles, signatures and bands need a positive length."
            )
        if self.signature_length % self.bands:
            raise SettingsError(
                f"{self.signature_length} values do not make {self.bands} bands."
            )
        if not all(prefix.isalnum() for prefix in self.reference_prefixes):
            raise SettingsError("A reference prefix consists of letters and digits.")

    def as_json(self) -> dict:
        """Return a JSON-compatible dict that round-trips through ``SketchSettings(**stored)``."""
        return json.loads(json.dumps(asdict(self)))
