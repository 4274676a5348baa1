"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve their input columns,
including any extra ones. Null, empty and duplicate values are handled as documented by each
operator, and empty input produces empty output.

``spark-submit corpus_pipeline.py TABLES OUTPUT`` runs the stages as a resumable job.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhours.llm import (
    boilerplate,
    decontamination,
    near_duplicates,
    packing,
    quality,
)
from deskhours.llm.queries import read_table
from deskhours.sources import folders
from deskhours.workspace import materialize, scratch


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or match no language in the corpus."""
    return quality.drop_low_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and drop any documents left empty.

    Exact duplicates count as one page, so a heavily duplicated text reaches the next stage, which
    keeps a single copy.
    """
    return boilerplate.strip_boilerplate(docs, site="source", count_copies=False)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% five-word shingle similarity)."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_test_material(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark word 10-gram or an entire shorter benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and its position."""
    return packing.pack(packing.split_into_pieces(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_test_material),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch(spark, "corpus") as checkpoint:
        for name, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def _table_fingerprint(table: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of the files containing a table's rows."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    file_hashes = table.select(F.xxhash64(*metadata_cols).alias("file")).distinct()
    return file_hashes.agg(F.bit_xor("file")).first()[0]


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Write each stage's result to a table in ``output`` and return the table paths by stage.

    The manifest ``output/_run.json`` records a table once it is complete, so rerunning after an
    interruption resumes from the first unrecorded stage. Partial output is never read. A non-empty
    ``output`` is rejected unless it contains a run over the same input files.
    """
    folders.require_non_overlapping_paths(spark, sf_dir, output)
    tables = {
        name: read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    }
    fingerprints = {name: _table_fingerprint(table) for name, table in tables.items()}
    manifest_path = f"{output}/_run.json"
    if not folders.list_folder(spark, output):
        folders.write_note(
            spark, manifest_path, {"inputs": fingerprints, "finished": {}}
        )
    manifest = folders.read_metadata(spark, manifest_path)
    if manifest.get("inputs") != fingerprints:
        raise FileExistsError(
            f"{output} holds no run over these tables; name a new folder"
        )

    docs = tables["documents"]
    completed_stages = manifest["finished"]
    for name, stage in STAGES:
        if name not in completed_stages:
            table = f"{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{table}")
            completed_stages[name] = table
            folders.write_note(spark, manifest_path, manifest)
        docs = spark.read.parquet(f"{output}/{completed_stages[name]}")
    return {name: f"{output}/{table}" for name, table in completed_stages.items()}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, or that of a stopped run to go on with"
    )
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", False
    )
    spark = builder.getOrCreate()
    for name, path in run_pipeline(spark, args.tables, args.output).items():
        print(f"{name}: {spark.read.parquet(path).count():,} rows in {path}")


if __name__ == "__main__":
    main()
