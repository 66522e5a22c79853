"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch lists changed documents with their old and new text.  Its tokens count
positive for new text and negative for old text, so an insert, a delete and a
revision are all signed additions to the totals.  Each batch is stored as its
own small table of sums, once: committing a batch id again changes nothing.
The totals are the sums over all committed batches, and no document is read
again to update them.

Totals are kept by tokenizer version.  A change counts its new text with the
current tokenizer and takes its old text back from the version that had counted
it, so documents move from one version's totals to the other's as they change.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KEYS = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def default_tokenizer() -> str:
    """Rank file of the tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def signed_counts(spark: SparkSession, changes: DataFrame, ranks_file: str) -> DataFrame:
    """(source, lang, documents, tokens) of every change, as signed numbers."""
    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    shared = spark.sparkContext.broadcast(ranks)

    def count(batches):
        encoder = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            old, new = (np.array([len(encoder.encode_ordinary(t.as_py())) if t.is_valid else 0 for t in batch.column(k)],
                                 np.int64) for k in (2, 3))
            present = [batch.column(k).is_valid().to_numpy(zero_copy_only=False).astype(np.int64) for k in (2, 3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(present[1] - present[0]), pa.array(new - old)],
                ["source", "lang", "documents", "tokens"])

    return changes.select("source", "lang", "old_text", "new_text").mapInArrow(
        count, "source string, lang string, documents long, tokens long")


def _files(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def version_of(ranks_file: str) -> str:
    """Name of the tokenizer version that a rank file holds."""
    return os.path.basename(ranks_file).rsplit(".", 1)[0]


def batch_sums(spark: SparkSession, changes: DataFrame, ranks_file: str, earlier: Sequence[str] = ()) -> DataFrame:
    """Signed documents and tokens of a batch by source, lang and tokenizer.

    `old_tokenizer`, where `changes` has it, names the version that counted the old
    text (null: the current one); `earlier` lists the rank files of such versions."""
    current = version_of(ranks_file)
    files = {version_of(f): f for f in earlier} | {current: ranks_file}
    old = F.coalesce("old_tokenizer", F.lit(current)) if "old_tokenizer" in changes.columns else F.lit(current)
    known = F.when(old.isin(*files), old).otherwise(F.raise_error(F.concat(F.lit("no rank file for tokenizer "), old)))
    changes = changes.select("source", "lang", "old_text", "new_text", known.alias("old_tokenizer"))
    none, parts = F.lit(None).cast("string"), []
    for version, file in files.items():
        mine = F.col("old_tokenizer") == version
        part = changes if version == current else changes.where(mine)
        part = part.withColumns({"old_text": F.when(mine, F.col("old_text")),
                                 "new_text": F.col("new_text") if version == current else none})
        parts.append(signed_counts(spark, part, file).withColumn("tokenizer", F.lit(version)))
    return reduce(DataFrame.union, parts).groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def commit_batch(spark: SparkSession, table: str, batch_id: str, changes: DataFrame, ranks_file: str,
                 earlier: Sequence[str] = ()) -> bool:
    """Add a batch of changes to the totals under `table`; False if a batch of
    that id is there already.

    `changes` has source, lang, old_text (null for an insert) and new_text
    (null for a delete), and old_tokenizer where another version than that of
    `ranks_file` counted an old text (see `batch_sums`); a row with neither text
    changes nothing, and other columns are ignored.  The sums are written aside
    and become visible by one rename, so a failed attempt leaves no trace in the
    totals and can be repeated.  Keep `table` where a folder is renamed in one
    step, as on HDFS; object stores copy it file by file.  Commit one batch id
    from one place at a time.
    """
    files, committed = _files(spark, f"{table}/committed/batch={batch_id}")
    if files.exists(committed):
        return False
    attempt = f"{table}/attempts/{uuid.uuid4().hex}"
    batch_sums(spark, changes, ranks_file, earlier).write.parquet(attempt)
    files.mkdirs(committed.getParent())
    if not files.rename(_files(spark, attempt)[1], committed):
        raise OSError(f"batch {batch_id} could not be committed to {table}")
    return True


def totals(spark: SparkSession, table: str) -> DataFrame:
    """source, lang, tokenizer, documents and tokens over all committed
    batches; groups whose documents are all gone are left out."""
    files, committed = _files(spark, f"{table}/committed")
    if not files.exists(committed):
        return spark.createDataFrame([], TOTALS)
    sums = spark.read.schema(TOTALS).parquet(f"{table}/committed").groupBy(*KEYS)
    return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        "documents != 0 or tokens != 0")
