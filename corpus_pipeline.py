"""Pipeline that converts raw documents into token files in training order.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All but the last
preserve the input columns. Nulls, empty text and duplicate rows are handled as defined by the
operators in `repotide.llm`, and an empty input produces an empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from repotide.llm.corpus import materialize_to_storage
from repotide.llm.curriculum import Curriculum, build_ramp_schedule
from repotide.llm.decontamination import decontaminate
from repotide.llm.near_duplicates import drop_near_duplicates
from repotide.llm.quality_rules import drop_low_quality
from repotide.llm.token_files import (
    VOCABULARY_FILE,
    read_manifest,
    stored_order,
    compute_token_checksums,
    write_tokens,
)
from repotide.llm.tokenizing import get_tokenizer_path
from repotide.session import build_session, new_work_folder
from repotide.sources.folders import read_with_inferred_schema


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty documents."""
    return drop_low_quality(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark in `sf_dir`. Null and empty documents are kept."""
    return decontaminate(docs, read_with_inferred_schema(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times by source weight, in training order. Drop documents with no words."""
    return Curriculum(docs, build_ramp_schedule(docs)).documents()


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write token ids in input order, then read them back and return each row's position and checksum."""
    path = path or new_work_folder(spark, "tokens")
    write_tokens(docs, path, get_tokenizer_path(VOCABULARY_FILE), order=stored_order())
    return compute_token_checksums(spark, path)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("curriculum_mix", mix_sources),
    ("token_files", write_token_files),
]


def build_stage_inputs(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    """Return each stage's input: the raw documents, then each intermediate result materialized as Parquet."""
    stage_inputs = [read_with_inferred_schema(spark, sf_dir, "documents")]
    for _, stage in STAGES[:-1]:
        stage_inputs.append(
            materialize_to_storage(stage(spark, stage_inputs[-1], sf_dir))
        )
    return stage_inputs


def run(spark: SparkSession, sf_dir: str, token_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing intermediate results to shared storage as Parquet.

    Token files are written to `token_path`, a new directory that also defaults to shared storage.
    """
    _, write_stage = STAGES[-1]
    return write_stage(spark, build_stage_inputs(spark, sf_dir)[-1], sf_dir, token_path)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline from the command line, and print each stage's input row count and the total token count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files in training order."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("tokens", help="a new folder for the token files")
    args = parser.parse_args(argv)
    spark = spark or build_session()

    inputs = build_stage_inputs(spark, args.tables)
    write_token_files(spark, inputs[-1], args.tables, args.tokens)
    for (name, _), docs in zip(STAGES, inputs, strict=True):
        print(f"{name}: {docs.count()} rows in")
    n_tokens = read_manifest(spark, args.tokens).agg({"n_tokens": "sum"}).first()[0]
    print(f"{n_tokens or 0} ids written to {args.tokens}")


if __name__ == "__main__":
    main()
