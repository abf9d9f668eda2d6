"""Pipeline that turns raw documents into packed training sequences using :mod:`marketlake.llm`.

Each stage takes the session, the previous stage's output and the corpus directory. All stages except the last
return the columns of the documents table and ignore extra columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from marketlake.llm import line_dedup, mixing, packing, simhash, toxicity
from marketlake.llm.batches import read_tokenizer
from marketlake.llm.frames import WORD
from marketlake.llm.queries import (
    PACKING_TOKENIZER,
    SHARDS,
    SOURCE_WEIGHTS,
    read_table,
    severity_model,
)
from marketlake.session import build_session
from marketlake.sources import files
from marketlake.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the corpus labels. Keep null or empty texts and duplicate rows."""
    scored = toxicity.with_severity(
        docs.select(*DOCUMENT_COLUMNS), severity_model(spark, sf_dir)
    )
    return scored.filter(~col("toxic")).select(*DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contain only such lines.

    Each line is kept in its first document so that widely copied articles aren't lost entirely. Texts that were
    already null or blank are kept, as are duplicate rows.
    """
    cleaned = line_dedup.remove_cross_site_lines(
        docs.select(*DOCUMENT_COLUMNS), spare_first=True
    )
    return _with_char_count(
        cleaned.filter((col("n_removed_lines") == 0) | col("text").rlike(WORD))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near or exact duplicates. All texts without words form a single group."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each source reaches its target share of the words.

    A document appears up to three times with the same id. Texts without words don't contribute and are dropped.
    A null source is treated as a separate source.
    """
    mix_plan = mixing.mix_sources(
        docs.select(*DOCUMENT_COLUMNS), SOURCE_WEIGHTS, shards=SHARDS
    )
    return _with_char_count(mixing.apply_mix_plan(mix_plan))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, sequence and offset of each chunk of each row. Null text is treated as empty."""
    return packing.pack(
        packing.tokenize_and_chunk(docs, read_tokenizer(spark, PACKING_TOKENIZER))
    )


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under ``work_dir`` and skip completed stages.

    A stage is complete once ``<stage>.json`` points to its output, so partial output from an interrupted run is
    never read. Nothing is deleted. A work directory belongs to one corpus, which must not change between runs.
    """
    corpus_path = files.qualify_path(spark, sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    input_path = corpus_path
    for name, stage in STAGES:
        marker_path = f"{work_dir}/{name}.json"
        checkpoint = json.loads(files.read_text(spark, marker_path) or "null")
        if checkpoint and checkpoint["corpus"] != corpus_path:
            raise ValueError(
                f"{work_dir} holds the stages of another corpus, {checkpoint['corpus']}"
            )
        # Recomputing a stage invalidates all downstream checkpoints.
        if not checkpoint or checkpoint["input"] != input_path:
            output_path = files.qualify_path(
                spark, f"{files.create_unique_folder(spark, work_dir, name)}/rows"
            )
            stage(spark, docs, sf_dir).write.parquet(output_path)
            checkpoint = {
                "corpus": corpus_path,
                "input": input_path,
                "output": output_path,
            }
            files.write_text(spark, marker_path, json.dumps(checkpoint))
        input_path = checkpoint["output"]
        docs = spark.read.parquet(checkpoint["output"])
    return docs


def main() -> None:
    """Run the pipeline from the command line and write one row of token ids per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder to write the sequences to")
    parser.add_argument(
        "--work",
        help="folder that keeps each stage's result, so that a stopped run can be resumed",
    )
    options = parser.parse_args()
    spark = build_session()
    chunks = (
        run_with_checkpoints(spark, options.corpus, options.work)
        if options.work
        else run(spark, options.corpus)
    )
    packing.assemble_sequences(chunks).write.parquet(options.output)


if __name__ == "__main__":
    main()
