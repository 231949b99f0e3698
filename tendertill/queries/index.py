"""Queries that build and search the MinHash LSH index and measure its skew."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertill.functions.settings import SketchSettings
from tendertill.functions.text import REFERENCE_PREFIXES
from tendertill.operators.notices import (
    boilerplate,
    buckets,
    corpus,
    neighbours,
    retrieval,
)
from tendertill.plans import studies, tenders
from tendertill.queries.inputs import (
    read_all_notices,
    read_all_pairs,
    stage_corpus_folder,
    create_scratch_index,
)
from tendertill.runtime import (
    create_local_dataframe,
    materialize,
    run_concurrently,
    new_scratch_path,
    repartition_if_small,
)
from tendertill.sources.corpus import read_notices
from tendertill.sources.index import IndexLoadStats
from tendertill.sources.tables import read_table


def build_lsh_index(spark: SparkSession, tables: str) -> DataFrame:
    """Index the full corpus from its CSV shards and return the stored index."""
    index = create_scratch_index(spark)
    folder = stage_corpus_folder(spark, tables, with_pairs=False)
    tenders.build_index(repartition_if_small(read_notices(spark, folder)), index)
    return index.read()


def reindex_with_settings(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the stored index with new settings and return the near-duplicate pairs.

    The new settings also mask bid numbers, strip portal boilerplate and halve the band width.
    """
    notices = read_all_notices(spark, tables)
    index = create_scratch_index(spark)
    _, passages = run_concurrently(
        spark,
        lambda: index.insert(
            corpus.bucket_memberships_by_band(corpus.sketch_notices(notices)),
            by_band=True,
        ),
        lambda: boilerplate.collect_passages(
            boilerplate.find_portal_boilerplate(notices)
        ),
    )
    settings = SketchSettings((*REFERENCE_PREFIXES, "bid"), passages=passages, bands=96)
    tenders.rebuild_index(notices, index, settings)
    return tenders.search_index(notices, index)


def append_lsh_index(
    spark: SparkSession,
    tables: str,
    first_load_before: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Run three incremental loads into one index and return the row counts for each.

    The first loads notices published before ``first_load_before``; the other two load all notices.
    """
    sketches = corpus.sketch_notices(
        read_all_notices(spark, tables), keep=["published_at"]
    )
    full_batch = materialize(sketches.drop("shingles"))
    initial_batch = full_batch.filter(F.col("published_at") < F.lit(first_load_before))
    index = create_scratch_index(spark)
    load_stats = [
        (load_no, *index.load(corpus.bucket_memberships(batch)))
        for load_no, batch in enumerate((initial_batch, full_batch, full_batch), 1)
    ]
    stats_schema = ", ".join(f"{name} bigint" for name in IndexLoadStats._fields)
    return create_local_dataframe(spark, load_stats, f"load_no int, {stats_schema}")


def largest_bucket_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Look up the stored index's largest bucket by band and key and return its members."""
    index = create_scratch_index(spark)
    index.insert(_build_memberships(spark, tables))
    index_df = index.read()
    band, key, size = buckets.largest(buckets.bucket_sizes(index_df), 1).first() or (
        0,
        "",
        0,
    )
    counts = {"bucket_size": size, "index_rows": index_df.count()}
    return index.lookup(band, key).withColumns(
        {name: F.lit(count).cast("bigint") for name, count in counts.items()}
    )


def lsh_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the candidates that share a bucket with the first notice of each labelled pair."""
    grouped_entries = neighbours.group_entries_with_slots(_build_entries(spark, tables))
    return neighbours.find_candidate_pairs(
        grouped_entries, retrieval.probe_ids(read_all_pairs(spark, tables))
    )


def lsh_candidates_capped(
    spark: SparkSession, tables: str, cap: int = buckets.BUCKET_CAP
) -> DataFrame:
    """Return candidates for every notice, skipping buckets with more than ``cap`` notices."""
    return neighbours.find_candidate_pairs(
        neighbours.group_entries_with_slots(_build_entries(spark, tables), cap=cap)
    )


def lsh_retrieval_study(spark: SparkSession, tables: str) -> DataFrame:
    """Run the retrieval study and return each pair's retrieval status and candidate count."""
    results_folder = new_scratch_path(spark, "results")
    return studies.retrieval_study(
        spark, stage_corpus_folder(spark, tables), results_folder
    )["pair_results"]


def retrieval_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise recall on pairs labelled as duplicates and candidate counts per lookup."""
    return retrieval.retrieval_summary(_evaluate_pair_retrieval(spark, tables))


def retrieval_survival_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return retrieval probability as a function of exact pair similarity."""
    return retrieval.survival_curve(_evaluate_pair_retrieval(spark, tables))


def bucket_cap_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Measure comparisons and recall on the stored index, uncapped and capped at 25, 50 and 100."""
    index = create_scratch_index(spark)
    results_folder = new_scratch_path(spark, "results")
    index.insert(_build_memberships(spark, tables))
    return studies.run_bucket_cap_study(
        index, read_all_pairs(spark, tables), results_folder
    )["bucket_cap_sweep"]


def banding_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Measure recall and comparison counts for 4, 6, 8 and 12 signature values per band."""
    shingle_sets = corpus.shingle_sets(read_all_notices(spark, tables))
    return retrieval.banding_sweep(shingle_sets, read_all_pairs(spark, tables))


def bucket_size_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return size and skew statistics for the index."""
    return buckets.size_stats(buckets.bucket_sizes(_build_memberships(spark, tables)))


def bucket_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return each bucket's size and top portal by notice count."""
    return buckets.bucket_profile(_build_memberships(spark, tables, "portal_id"))


def hot_bucket_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run the hot-bucket study and return the 20 largest buckets, each with its top portal."""
    folder = stage_corpus_folder(spark, tables, with_pairs=False)
    return studies.run_hot_bucket_study(
        spark, folder, new_scratch_path(spark, "results")
    )["hot_buckets"]


def candidate_work(spark: SparkSession, tables: str) -> DataFrame:
    """Return the index's candidate comparison count against the all-pairs baseline."""
    sizes = buckets.bucket_sizes(_build_memberships(spark, tables))
    return buckets.candidate_work(sizes, read_table(spark, tables, "notices"))


def _build_memberships(spark: SparkSession, tables: str, *keep: str) -> DataFrame:
    return corpus.bucket_memberships(
        corpus.sketch_notices(read_all_notices(spark, tables), keep), keep
    )


def _build_entries(spark: SparkSession, tables: str) -> DataFrame:
    sketches = corpus.sketch_notices(read_all_notices(spark, tables))
    return neighbours.build_bucket_entries(materialize(sketches.drop("shingles")))


def _evaluate_pair_retrieval(spark: SparkSession, tables: str) -> DataFrame:
    sketches = materialize(corpus.sketch_notices(read_all_notices(spark, tables)))
    return retrieval.retrieval_study(sketches, read_all_pairs(spark, tables))
