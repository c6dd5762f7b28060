"""Corpus table access, and the derived document columns shared by all operators."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.operators.sizing import fits_broadcast, materialise_for_size_estimate
from varve.scratch import stage
from varve.sources.storage import escape_glob
from varve.sources.tables import table_path

COPIES_PER_TASK = 10_000
SAMPLED_SHARE = 0.001
# Any text outside the N most frequent accounts for at most 1/N of the rows.
MAX_SALTED_TEXTS = 100_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text) or
    `embeddings` (vec_id, embedding), including any extra columns in the table's files.
    """
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def whole_text(column: str = "text") -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("bigint"), whole_text().alias("text"))


def text_key(text: Column | str) -> Column:
    """Return a 128-bit content hash that identifies exact duplicates."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def temp_column_name() -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_by_text(
    rows: DataFrame, lookup_df: DataFrame, how: str = "left", key: str = "text_key"
) -> DataFrame:
    """Join `rows` to `lookup_df`, which has at most one row per text.

    The lookup table grows with the corpus, so both sides are shuffled once it is too large to broadcast. Hot keys
    are then detected from a sample of `rows`, and each is salted across as many tasks as it needs. Sampling only
    affects partitioning; all rows are joined.
    """
    lookup_df = materialise_for_size_estimate(lookup_df)
    salt = temp_column_name()
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), key, how)
    num_tasks = F.floor(F.count("*") / SAMPLED_SHARE / COPIES_PER_TASK).alias(salt)
    skewed_keys = (
        rows.sample(SAMPLED_SHARE, seed=0)
        .groupBy(key)
        .agg(num_tasks)
        .filter(F.col(salt) > 1)
    )
    hot_keys = F.broadcast(
        stage(skewed_keys.orderBy(F.desc(salt)).limit(MAX_SALTED_TEXTS))
    )
    num_salts = F.coalesce(salt, F.lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        salt, F.spark_partition_id() % num_salts
    )
    replicated = lookup_df.join(hot_keys, key, "left").withColumn(
        salt, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, salt], how).drop(salt)


def attach_by_text(documents: DataFrame, lookup_df: DataFrame) -> tuple[DataFrame, str]:
    """Left join `lookup_df` on `text_key` as one nullable struct column. Return the result and that column's name."""
    key, name = temp_column_name(), temp_column_name()
    nested = lookup_df.select(
        F.col("text_key").alias(key),
        F.struct(*lookup_df.drop("text_key").columns).alias(name),
    )
    return (
        join_by_text(
            documents.withColumn(key, text_key(whole_text())), nested, key=key
        ).drop(key),
        name,
    )
