"""Find and redact credentials: three fixed patterns, plus tokens that look like random strings.

Scanning and redaction run in a single pass over the corpus in the JVM, with no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertill.llm.arrays import let, prefix_scan
from tendertill.llm.corpus import sanitized_text
from tendertill.llm.markov import RandomnessModel

PLACEHOLDER = "[REDACTED]"
# Flag a token if it is at least e^10 (about 22,000) times more likely under the random model.
MIN_LOG_RATIO = 10.0

_LONG_TOKEN_PATTERN = (
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}(?:={1,2}(?![A-Za-z0-9+/_=\x22'-]))?"
)


@dataclass(frozen=True)
class Detector:
    """A regex detector that reports capture ``group`` as a secret if ``passes`` accepts it.

    The group must end where the match ends. Matches are leftmost and non-overlapping, whether or
    not they pass. ``cue`` is a cheaper prefilter pattern that must occur in every passing match.
    """

    kind: str
    pattern: str
    group: int = 0
    passes: Callable[[Column], Column] = Column.isNotNull
    cue: str | None = None

    def values(self, text: Column) -> Column:
        """Extract the capture group from every match."""
        return F.regexp_extract_all(text, F.lit(self.pattern), self.group)


ASSIGNMENT = Detector(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    passes=lambda value: F.length(value) >= 6,
    cue=r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}""",
)
ACCESS_KEY = Detector("access", r"AKIA[A-Z0-9]{16,}")
HEX_STRING = Detector("hex", r"[0-9a-f]{24,}")
BASE_DETECTORS = (ASSIGNMENT, ACCESS_KEY, HEX_STRING)


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` spans.

    Offsets are zero-based code points, with ``end`` exclusive. Kinds are ``assign`` (a password,
    token or key assignment, from its name to the end of its value), ``access``, ``hex`` and
    ``random`` (a token of 16 or more characters that the model classifies as random). Detectors run
    independently, so spans may overlap. Spans are sorted by start, then by kind in the order above.
    Null or empty text has no spans.
    """
    spans = let(
        sanitized_text(), lambda text: _secret_spans(text, model, min_log_ratio)
    )
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace secrets in ``text`` with a placeholder, merging overlapping and adjacent spans.

    For assignments, only the value is redacted. Null text stays null.
    """

    def redact(text: Column) -> Column:
        return let(
            _secret_spans(text, model, min_log_ratio, values_only=True),
            lambda spans: F.when(
                F.size(spans) > 0, _redact_spans(text, spans, placeholder)
            ),
        )

    return docs.withColumn("text", F.coalesce(let(sanitized_text(), redact), "text"))


def _secret_spans(
    text: Column,
    model: RandomnessModel,
    min_log_ratio: float,
    values_only: bool = False,
) -> Column:
    def is_random(token: Column) -> Column:
        return model.log_likelihood_ratio(token) >= min_log_ratio

    detectors = (
        *BASE_DETECTORS,
        Detector("random", _LONG_TOKEN_PATTERN, passes=is_random),
    )
    spans = F.concat(
        *(
            _detect_spans(text, detector, i, values_only)
            for i, detector in enumerate(detectors)
        )
    )
    return F.transform(
        F.sort_array(spans),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _detect_spans(
    text: Column, detector: Detector, sort_order: int, values_only: bool
) -> Column:
    """Return one detector's spans, summing lengths because Spark does not expose match offsets."""

    def build_spans(values: Column, is_secret: Column, matches: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            span = F.struct(
                (end - F.length(F.get(values if values_only else matches, i))).alias(
                    "start"
                ),
                F.lit(sort_order).alias("turn"),
                end.alias("end"),
                F.lit(detector.kind).alias("kind"),
            )
            return F.when(F.get(is_secret, i), span)

        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.array_compact(F.transform(prefix_scan(lengths, add), build_span))

    def locate_secrets(values: Column, is_secret: Column) -> Column:
        full_matches = F.regexp_extract_all(text, F.lit(detector.pattern), 0)
        spans = let(
            full_matches, lambda matches: build_spans(values, is_secret, matches)
        )
        return F.when(F.array_contains(is_secret, True), spans).otherwise(F.array())

    def validate_and_locate(values: Column) -> Column:
        mask = F.transform(values, lambda value: detector.passes(value))
        return let(mask, lambda is_secret: locate_secrets(values, is_secret))

    passes_prefilter = text.rlike(detector.cue) if detector.cue else F.lit(True)
    return let(F.when(passes_prefilter, detector.values(text)), validate_and_locate)


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Redact sorted spans. Avoids ``substring``, which would rescan the text for every span."""

    def rebuild_text(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            selected = F.transform(
                F.sequence(start, end - 1), lambda i: F.get(chars, i)
            )
            return F.when(start < end, F.concat_ws("", selected)).otherwise("")

        def redact_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            is_new_run = (i == 0) | (span["start"] > prev_end)
            return F.when(
                is_new_run,
                F.concat(slice_text(prev_end, span["start"]), F.lit(placeholder)),
            )

        suffix = slice_text(F.array_max(max_ends), F.size(chars))
        return F.concat_ws("", F.transform(spans, redact_span), suffix)

    return let(
        F.split(text, ""),
        lambda chars: let(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: rebuild_text(chars, max_ends),
        ),
    )
