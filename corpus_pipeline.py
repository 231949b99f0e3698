"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. All but
the last preserve their input columns. Each stage consumes the full output of the previous one, and
handles empty tables, nulls and duplicate rows as described in its docstring.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertill.llm.corpus import read_documents
from tendertill.llm.markov import train_randomness_model
from tendertill.llm.mixing import mix_sources
from tendertill.llm.near_duplicates import drop_near_duplicates
from tendertill.llm.packing import pack_documents
from tendertill.llm.quality_rules import drop_low_quality, learn_quality_rules
from tendertill.llm.secret_samples import build_labelled_strings
from tendertill.llm.secret_scan import redact_secrets
from tendertill.llm.settings import MIX, read_quality_labels, load_training_vocabulary
from tendertill.llm.stages import run_stages
from tendertill.runtime import new_scratch_path
from tendertill.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or learned rules, including null and empty texts."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_quality_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (threshold 0.8), keeping each group's lowest id."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = redact_secrets(
        docs, train_randomness_model(build_labelled_strings(docs))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target size."""
    return mix_sources(docs, MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the training sequence segments."""
    return pack_documents(docs, load_training_vocabulary())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each as Parquet to the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    output_dir = new_scratch_path(spark, "corpus-pipeline")
    *_, final_df = run_stages(docs, STAGES, sf_dir, output_dir).values()
    return final_df


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Store every stage in a chosen folder, going on from where an earlier run stopped."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--master", help="such as local[*]; leave out under spark-submit"
    )
    parser.add_argument("tables", help="the folder with documents and labels")
    parser.add_argument(
        "output", help="a new folder, or that of a stopped run on the same tables"
    )
    args = parser.parse_args(arguments)
    docs = read_documents(spark or build_session(args.master), args.tables)
    for name, result in run_stages(docs, STAGES, args.tables, args.output).items():
        print(f"{name}: {result.count()} rows")


if __name__ == "__main__":
    main()
