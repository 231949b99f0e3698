"""Corpus table schemas and shared helpers for reading, hashing and sampling documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tendertill.operators.joins import never_broadcast
from tendertill.runtime import get_parallelism, materialize
from tendertill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum copies of one row per task. Larger counts are split across several tasks.
REPEATS_PER_TASK = 500

# Spark's minimum split size for a file scan.
_MIN_SPLIT_BYTES = 4 * 2**20


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``tables_dir`` and conform it to its schema in ``SCHEMAS``."""
    return spark.read.parquet(table_path(tables_dir, name)).to(
        StructType.fromDDL(SCHEMAS[name])
    )


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the documents, repartitioning a small table to parallelize expensive per-row work."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    size_bytes = docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    is_small = size_bytes < get_parallelism(spark) * _MIN_SPLIT_BYTES
    return docs.repartition(get_parallelism(spark)) if is_small else docs


def sanitized_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def text_hash() -> Column:
    """Return a 128-bit hash of the text, so rows can be matched without shuffling the full text."""
    return F.unhex(F.substring(F.sha2(sanitized_text(), 256), 1, 32))


def row_struct(docs: DataFrame, *excluded: str) -> Column:
    """Pack all but ``excluded`` into a ``row`` struct to avoid clashes with temporary columns."""
    names = (name.replace("`", "``") for name in docs.drop(*excluded).columns)
    return F.struct(*(F.col(f"`{name}`") for name in names)).alias("row")


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one arbitrary ``(key, row)`` per key. Duplicates are also dropped pre-shuffle."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    keyed = docs.select(key.alias("key"), row_struct(docs))
    return keyed.withColumn("turn", row_number).filter("turn = 1").drop("turn")


def hash_sample(df: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest key hash; prefilter to about twice as many."""
    scaled_hash = F.xxhash64(F.lit("sample"), key) / 2.0**64 + 0.5
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(scaled_hash <= fraction)
        .orderBy(scaled_hash, *df.columns)
        .limit(max_rows)
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``(doc_id, label, text)`` for at most ``max_rows`` documents labelled 0 or 1.

    ``labels`` has ``doc_id`` and ``label`` columns. Null ids, other label values and ids with
    conflicting labels are ignored. If an id has multiple texts, the one that sorts last is used.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )
    matched_labels = materialize(
        valid_labels.join(never_broadcast(docs.select("doc_id")), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(hash_sample(matched_labels, max_rows, "doc_id"))
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return labelled_docs.groupBy("doc_id", "label").agg(
        F.max(sanitized_text()).alias("text")
    )
