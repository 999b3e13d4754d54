"""Ready-made jobs over a folder of corpus tables.

Each takes ``(spark, folder)``, reads the tables it names whole
(``documents``, ``pages``, ``benchmark``), applies one operator with
production settings and returns a row for each document or page.
Tokenizer files are found in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaselake.llm import (
    decontaminate,
    katz,
    manifest,
    mixing,
    near_duplicates,
    quality,
    repeats,
    sketches,
    token_counts,
    token_files,
    url_rules,
    warc,
    whitening,
)
from leaselake.session import work_folder
from leaselake.sources.tables import read_table


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids written to Arrow files in id order and read back:
    its place in the whole stream, its length and a checksum."""
    path = token_files.tokenizer_path(os.environ["TOKENIZER_DIR"])
    index = token_files.write_tokens(read_table(spark, folder, "documents"), work_folder(spark, "tokens"), path)
    return token_files.read_checksums(index)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload size and
    digest, and for repeated payloads the page that holds them."""
    return warc.read_archive(warc.write_archive(read_table(spark, folder, "pages"), work_folder(spark, "warc")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality traits of every document and whether the rules' votes keep it."""
    return quality.judge_quality(read_table(spark, folder, "documents"), work_folder(spark, "quality"))


#: Which sites may be used: a longer host or path overrules a shorter one.
SITE_RULES = (
    url_rules.UrlRule("net", "/", "block"),
    url_rules.UrlRule("example.net", "/en/", "allow"),
    url_rules.UrlRule("example.com", "/de/", "block"),
    url_rules.UrlRule("org", "/fr/", "allow"),
)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and deciding site rule of every page's URL."""
    return url_rules.judge_urls(read_table(spark, folder, "pages"), SITE_RULES)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that it shares verbatim with benchmark items."""
    tables = (read_table(spark, folder, t) for t in ("documents", "benchmark"))
    return decontaminate.report_contamination(*tables, work_folder(spark, "benchmark"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's slot in a mix where small sources weigh more than their size."""
    return mixing.mix_sources(read_table(spark, folder, "documents").select("doc_id", "source"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"), work_folder(spark, "near-duplicates"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model of four fifths of them."""
    return katz.score_documents(read_table(spark, folder, "documents"), work_folder(spark, "language-model"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when text of earlier documents is cut from it."""
    return repeats.remove_repeats(read_table(spark, folder, "documents"), work_folder(spark, "repeats")).drop("kept")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle tree by language, and whether the
    root still follows from its text. The texts of every third document, by
    checksum of the id, are lower-cased first, to show that the tree tells."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    upper, lower = string.ascii_uppercase, string.ascii_lowercase
    changed = manifest.record_hash([*columns[:-1], F.translate("text", upper, lower)])
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, changed)
    docs = read_table(spark, folder, "documents")
    proofs = manifest.prove_rows(docs, work_folder(spark, "manifest"), manifest.record_hash(columns), carry={"altered": altered})
    folded = proofs.withColumn("folded_root", manifest.fold(F.coalesce("altered", "leaf")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", manifest.siblings_hash().alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 32 strongest components, each of unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), work_folder(spark, "whitening"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of close copies that every document belongs to, and whether it is the one to keep."""
    return sketches.find_near_copies(read_table(spark, folder, "documents"), work_folder(spark, "near-copies"))
