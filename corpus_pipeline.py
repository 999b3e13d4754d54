"""From raw documents to token files: the corpus pipeline.

``STAGES`` names each step in order. A stage is a function of the session,
the documents its predecessor kept, and the folder of tables; each result is
written as Parquet and read again for the next one. All but the last return
documents with their columns unchanged.

``spark-submit corpus_pipeline.py FOLDER`` runs them all.
"""

from __future__ import annotations

import os
import sys

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from leaselake.llm import decontaminate, mixing, near_duplicates, quality, token_files
from leaselake.session import work_folder
from leaselake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the rules' votes find good."""
    return quality.keep_good(docs, work_folder(spark, "quality"))


def near_duplicate_join(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs, work_folder(spark, "near-duplicates"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share under a twentieth of their words with benchmark items."""
    return decontaminate.remove_contaminated(docs, read_table(spark, folder, "benchmark"), work_folder(spark, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents in the order that mixes their sources, which their files keep."""
    return mixing.in_mixed_order(docs)


def token_output(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files in the order of the documents' files, and their index."""
    order = ["_metadata.file_name", "_metadata.row_index"]
    try:
        docs.select(*order)
    except AnalysisException:  # not read from files: by id
        order = ["doc_id"]
    path = token_files.tokenizer_path(os.environ["TOKENIZER_DIR"])
    return token_files.write_tokens(docs, work_folder(spark, "tokens"), path, order)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_join),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the ``documents`` of ``folder``; the index of the token files."""
    docs, kept = read_table(spark, folder, "documents"), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{kept}/{number}")
        docs = spark.read.parquet(f"{kept}/{number}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
