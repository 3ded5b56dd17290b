"""From raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last return the `documents` schema. Every stage accepts nulls and duplicate
rows, ignores extra columns, and returns an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import decontamination, language, line_templates, packing, simhash
from blotter.llm.corpus import TABLES, load_table
from blotter.session import build_session
from blotter.sources.outputs import Output, resolve_output_folder
from blotter.sources.schemas import conform_to_schema


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters, or where no language accounts for at least half the words.

    The language model is fitted on the documents that have a `lang` label.
    """
    docs = _conform_documents(docs)
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_template_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring line templates from all but their first document and recompute `n_chars`.

    Exact duplicates of that document also keep the lines, so the next stage can drop them entirely.
    Documents that become blank are dropped; those that were already null or blank are kept.
    """
    deduplicated = line_templates.drop_recurring_lines(
        _conform_documents(docs), keep_first=True
    )
    should_keep = (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    return _conform_documents(
        deduplicated.filter(should_keep).withColumn("n_chars", F.length("text"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(
        _conform_documents(docs), shingle_words=3, max_distance=2
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item."""
    benchmark = load_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(_conform_documents(docs), benchmark)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, pack the chunks into 2,048-token sequences and checksum each chunk."""
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_template_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: Output = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to Parquet for the next stage to read."""
    out = resolve_output_folder(spark, output)
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = out.write(name, stage(spark, docs, sf_dir))
    return docs


def _conform_documents(docs: DataFrame) -> DataFrame:
    return conform_to_schema(docs, TABLES["documents"], "documents")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="the folder in which each stage publishes its result"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    args = parser.parse_args()
    spark = build_session(args.master)
    out = resolve_output_folder(spark, args.output)
    run(spark, args.tables, out)
    for name, _ in STAGES:
        print(f"{name}: {out.read(name).count():,} rows in {out.current(name).path}")


if __name__ == "__main__":
    main()
