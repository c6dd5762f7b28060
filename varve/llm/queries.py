"""Queries that run each operator on its full table with production parameters, as functions of (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm import (
    decontamination,
    jaccard,
    licenses,
    lm_scoring,
    packing,
    pii,
    quality,
    top_k,
    toxicity,
)
from varve.llm.secret_scan import scan_secrets
from varve.llm.tables import read_corpus_table
from varve.sources.storage import escape_glob


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mention positions, detected licenses and highest containment score."""
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        _join_sorted_distinct(F.col("mentions.label")).alias("base_labels"),
        _join_sorted_distinct(F.concat("mentions.label", "matches.label")).alias(
            "labels"
        ),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's validated PII, plus all spans including discovered ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.SEED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the 2048-token training sequences and a checksum of its token ids."""
    return packing.pack_documents(_read_documents(spark, data_dir), keep_ids=False)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark and a digest of the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        F.aggregate(
            "passages.words",
            F.lit(0).cast("bigint"),
            lambda acc, n_words: acc + n_words,
        ).alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's loss under a model of high-quality documents minus its loss under a full-corpus model."""
    high_quality_labels = read_corpus_table(spark, data_dir, "labels").filter(
        F.col("quality") == 1
    )
    return lm_scoring.cross_entropy_difference(
        _read_documents(spark, data_dir), high_quality_labels
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard.near_duplicate_groups(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability and keep flag, from a model trained only on heuristics."""
    documents = _read_documents(spark, data_dir)
    return quality.score_quality(documents, quality.train_quality_model(documents))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Labels in the 20% `held_out` split are excluded from training."""
    documents = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score_toxicity(
        documents, toxicity.train_toxicity_model(documents, labels.filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def secret_findings(
    spark: SparkSession, data_dir: str, reviewed: str, path_column: str | None = None
) -> DataFrame:
    """Return each candidate secret's location and the prediction of a random forest trained on reviewed findings."""
    return scan_secrets(
        _read_documents(spark, data_dir),
        spark.read.parquet(escape_glob(reviewed)),
        path_column,
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by integer inner product for each vector whose id is divisible by 50."""
    vectors = top_k.quantise_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return top_k.search(
        top_k.build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )
