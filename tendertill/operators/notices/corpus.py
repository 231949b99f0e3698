"""Per-notice transformations from text to index entries. None shuffles a large corpus's text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertill.functions import sketches, text
from tendertill.functions.settings import SketchSettings
from tendertill.functions.text import SHINGLE_WORDS
from tendertill.operators.statistics import top_rows

# Number of a notice's band buckets packed into one row for the shuffle into the index.
_BANDS_PER_ROW = 6


def mask_notices(notices: DataFrame) -> DataFrame:
    """Normalize each notice's text and mask tender numbers, amounts and dates with placeholders."""
    masked_text = text.mask_text(text.normalize_text("title", "body"))
    return notices.select("notice_id", masked_text.alias("masked_text"))


def tokenize(notices: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split each notice into normalized ``words``, retaining its id and the ``keep`` columns."""
    return notices.select(
        "notice_id", *keep, text.split_words(text.clean_notice_text()).alias("words")
    )


def normalize(notices: DataFrame) -> DataFrame:
    """Return each notice's normalized text and word count."""
    return tokenize(notices).select(
        "notice_id",
        F.concat_ws(" ", "words").alias("text"),
        F.size("words").alias("word_count"),
    )


def shingle_rows(
    notices: DataFrame, keep: Sequence[str] = (), shingle_length: int = SHINGLE_WORDS
) -> DataFrame:
    """Explode each notice into one row per distinct ``shingle`` string."""
    shingle = F.explode(text.shingle_texts("words", shingle_length)).alias("shingle")
    return tokenize(notices, keep).select("notice_id", *keep, shingle)


def shingle_sets(
    notices: DataFrame,
    keep: Sequence[str] = (),
    settings: SketchSettings = SketchSettings(),
) -> DataFrame:
    """Return each notice's ``shingles`` as a sorted set of hashes, empty for very short notices."""
    shingles = sketches.shingle_hashes(
        "text", settings.shingle_words, settings.passages
    )
    return clean_notices(notices, keep, settings).select(
        "notice_id", *keep, shingles.alias("shingles")
    )


def compact_sets(notices: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Represent each notice's shingle set by its cleaned ``text`` and ``set_size``.

    Hashes do not compress, so this form takes less than half the space on disk and in a shuffle.
    """
    return clean_notices(notices, keep).withColumn(
        "set_size", F.size(sketches.shingle_hashes("text"))
    )


def shingler_for(df: DataFrame) -> sketches.Shingler | None:
    """Return the shingler tasks use to expand ``compact_sets``, or None if ``df`` has shingles."""
    return None if "shingles" in df.columns else sketches.make_shingler()


def clean_notices(
    notices: DataFrame,
    keep: Sequence[str] = (),
    settings: SketchSettings = SketchSettings(),
) -> DataFrame:
    """Return each notice's cleaned ``text``, from which shingles of any length can be hashed."""
    cleaned_text = text.clean_notice_text(settings.reference_prefixes, settings.phrases)
    return notices.select("notice_id", *keep, cleaned_text.alias("text"))


def signatures(notices: DataFrame) -> DataFrame:
    """Compute each notice's shingle count and MinHash signature (null if it has no shingles)."""
    return shingle_sets(notices).select(
        "notice_id",
        F.size("shingles").alias("shingle_count"),
        sketches.minhash("shingles").alias("signature"),
    )


def with_buckets(
    df: DataFrame, settings: SketchSettings = SketchSettings()
) -> DataFrame:
    """Add a ``buckets`` column to shingle sets, with one LSH bucket per band.

    Empty sets get null, because any default signature would make them collide in every bucket.
    """
    signature_length = settings.signature_length
    signature = sketches.minhash("shingles", signature_length, settings.seed)
    buckets = sketches.band_hashes(
        signature, signature_length // settings.bands, signature_length
    )
    return df.withColumn("buckets", buckets)


def sketch_notices(
    notices: DataFrame,
    keep: Sequence[str] = (),
    settings: SketchSettings = SketchSettings(),
) -> DataFrame:
    """Compute each notice's ``shingles`` and LSH ``buckets``."""
    return with_buckets(shingle_sets(notices, keep, settings), settings)


def bucket_memberships(sketched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode sketched notices into ``(notice_id, band, bucket_key)`` index rows."""
    return (
        sketched.select(
            "notice_id", *keep, F.posexplode_outer("buckets").alias("band", "bucket")
        )
        .filter(F.isnotnull("band"))
        .select(
            "notice_id",
            "band",
            sketches.bucket_key("bucket").alias("bucket_key"),
            *keep
        )
    )


def bucket_memberships_by_band(sketched: DataFrame) -> DataFrame:
    """Partition ``bucket_memberships`` by band, shuffling numeric hashes before formatting keys."""
    offsets = F.sequence(F.lit(0), F.array_size("buckets") - 1, F.lit(_BANDS_PER_ROW))
    slices = F.transform(
        offsets, lambda offset: F.slice("buckets", offset + 1, _BANDS_PER_ROW)
    )
    chunks = sketched.select(
        "notice_id", F.posexplode_outer(slices).alias("part", "buckets")
    )
    memberships = bucket_memberships(chunks.hint("rebalance", "part"), keep=["part"])
    return memberships.withColumn(
        "band", F.col("part") * _BANDS_PER_ROW + F.col("band")
    ).drop("part")


def top_portals(notices: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top portals by notice count, treating a null ``portal_id`` as its own group."""
    portal_counts = notices.groupBy("portal_id").agg(F.count("*").alias("notices"))
    return top_rows(
        portal_counts, limit, F.desc("notices"), F.asc_nulls_last("portal_id")
    )
