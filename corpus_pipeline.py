"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir) and consumes the full output of the previous stage. All stages
except the last preserve the schema of `docs`. See the underlying operators for how nulls, duplicate rows and empty
tables are handled.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.errors import DestinationError
from varve.lake.versions import VersionedTable
from varve.llm import decontamination, jaccard, packing, pii, quality
from varve.llm.tables import read_corpus_table
from varve.scratch import stage, temporary_scratch, workspace
from varve.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts, using a classifier trained on weak labels derived from `docs`."""
    return quality.drop_low_quality(docs, quality.train_quality_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping one row with the lowest ID per group."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags without dropping rows, and recompute `n_chars` if the column exists."""
    redacted_df = pii.redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a 2048-token sequence.

    An empty text produces one token.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table and return the final output. Each stage is materialized as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage_fn) = STAGES
    with workspace(spark) as materialize:
        for _, stage_fn in upstream_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return stage(final_stage_fn(spark, docs, sf_dir))


def run_resumably(
    spark: SparkSession, data_dir: str, stages_dir: str
) -> tuple[DataFrame, dict[str, int]]:
    """Run the pipeline with checkpoints under `stages_dir`, and return the final output and per-stage row counts.

    A stage is committed only once fully written, and a restart resumes after the last committed stage. `stages_dir`
    is tied to a single `data_dir`, whose tables must not change between runs.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    row_counts = {}
    source = {"data_dir": data_dir}
    for name, stage_fn in STAGES:
        table = VersionedTable(spark, f"{stages_dir}/{name}")
        if not table.current():
            with temporary_scratch(spark):
                table.commit(table.draft(stage_fn(spark, docs, data_dir), name), source)
        if table.version().details != source:
            raise DestinationError(f"{stages_dir} holds the stages of another corpus.")
        docs, row_counts[name] = table.read(), table.version().rows_written
    return docs, row_counts


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Turn documents into training sequences, and print how many rows each stage gave."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--stages",
        required=True,
        help="folder for each stage's result; give it again to resume",
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args(argv)
    chunks_df, row_counts = run_resumably(
        spark or build_session(), args.data, args.stages
    )
    packing.assemble_sequences(chunks_df).write.parquet(args.output)
    print(json.dumps(row_counts))


if __name__ == "__main__":
    main()
