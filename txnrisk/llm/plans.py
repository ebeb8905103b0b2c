"""Entry points that run each corpus operator on a full table with its production settings.

The data directory contains ``documents``, ``pages`` and ``conversations``, each as ``NAME.parquet``.
Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
Plans write any output files to a new directory under ``spark.checkpoint.dir``.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from txnrisk.llm.licenses import scan_licenses
from txnrisk.llm.mixing import Mixture, cycling_weights, mixing_report
from txnrisk.llm.near_duplicates import near_duplicate_classes
from txnrisk.llm.packing import pack, unpack
from txnrisk.llm.repetition import repetition_report
from txnrisk.llm.token_counts import count_tokens
from txnrisk.llm.token_store import TokenStore
from txnrisk.llm.tokenizing import DocumentEncoder
from txnrisk.llm.warc import WebArchive, resolve_revisits
from txnrisk.storage.workspace import get_work_folder

MIXTURE = Mixture(cycling_weights(1, 2, 3))

_BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
_SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_file(file_name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a tokenizer file. The directory defaults to ``TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return per-record metadata."""
    archive = WebArchive(get_work_folder(spark, "web-archive"))
    archive.write(read_corpus_table(spark, data_dir, "pages"))
    return resolve_revisits(archive.records())


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return pack_and_list(read_corpus_table(spark, data_dir)).drop("ids")


def pack_and_list(docs: DataFrame) -> DataFrame:
    """Pack documents and return one row per piece, with its ``ids`` and their CRC32 checksum."""
    sequences_df = pack(
        docs, DocumentEncoder(tokenizer_file(_BYTE_LEVEL_TOKENIZER), end_id=1)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return unpack(sequences_df).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents exceeding a 4,096-token context."""
    return count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_file(_SENTENCEPIECE_MODEL)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license texts and license declarations in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back and return per-document metadata."""
    store = TokenStore(get_work_folder(spark, "token-store"))
    encoder = DocumentEncoder(tokenizer_file(_BYTE_LEVEL_TOKENIZER), end_id=0)
    store.write(read_corpus_table(spark, data_dir), encoder)
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return repetition_report(read_corpus_table(spark, data_dir)).drop("repeated_spans")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each document is sampled when source weights cycle through 1, 2 and 3."""
    return mixing_report(read_corpus_table(spark, data_dir), MIXTURE)
