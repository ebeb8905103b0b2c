"""Licence detection by hashing normalised text, using only built-in Spark SQL functions.

Copies of a licence differ in case, punctuation, line breaks, list numbers, copyright lines and a
few spellings (see the SPDX License List Matching Guidelines). They are identical after
normalisation, so a hash join against the digests of known texts finds them regardless of catalogue
size. Matching is otherwise exact, because a single different word may change the licence terms.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from txnrisk.functions.columns import collection_literal
from txnrisk.llm.known_licenses import iter_license_texts
from txnrisk.llm.texts import sanitize_text
from txnrisk.operators.skew import skew_safe_join
from txnrisk.storage.workspace import Snapshot

# Match a copyright statement or clause number at the start of a line, after any comment markers.
_COPYRIGHT = r"(?:copyright:? *(?:\(c\)|[©<\[]|\d{4})|\(c\) *\d{4}|©).*"
_CLAUSE_NUMBER = r"\(?\d{1,2}[.)] "
_IGNORED_TEXT_PATTERN = (
    rf"(?m)^[^\p{{L}}\p{{N}}\n\r(©]*+(?:{_COPYRIGHT}|{_CLAUSE_NUMBER})"
)
_NOT_LETTER_DIGIT_OR_LINE_FEED = r"[^\p{L}\p{N}\n]+"
_ALL_RIGHTS_RESERVED = "allrightsreserved"
# Variant spellings of word stems, mapped to their canonical form.
_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, with ``license`` and ``text`` columns."""
    rows = [
        {"license": license_id, "text": text}
        for license_id, text in iter_license_texts()
    ]
    catalogue = collection_literal(rows, "array<struct<license: string, text: string>>")
    return spark.range(1, numPartitions=1).select(inline(catalogue))


def read_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue from a directory of files named after their licence, such as ``MIT.txt``."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license")
    return spark.read.text(path, wholetext=True).select(
        license_id, col("value").alias("text")
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each document's normalised ``digest`` and its matched ``license`` and ``licenses``.

    ``license`` is null unless the full text matches a catalogue entry. ``licenses`` also includes
    matches on whole paragraphs and lines, such as a notice below an article; it is sorted and may
    be empty. Rows are deduplicated on ``doc_id`` (including null) and digest. If ``catalogue``
    lists the same text under several names, the one that sorts first is used. Only digests are
    shuffled.
    """
    if catalogue is None:
        catalogue = known_licenses(docs.sparkSession)
    lookup = Snapshot(
        _normalize_texts(catalogue, "license")
        .filter("wording != ''")
        .groupBy(col("digest").alias("passage_digest"))
        .agg(F.min("license").alias("found"))
    )
    passages = concat(split("lines", "\n"), split("lines", "\n\n"))
    digests = transform(passages, lambda passage: sha2(_remove_newlines(passage), 256))
    passage_digest = explode(array_append(digests, col("digest"))).alias(
        "passage_digest"
    )
    digests_df = _normalize_texts(docs, "doc_id").select(
        "doc_id", "digest", passage_digest
    )
    is_entire_text = col("passage_digest") == col("digest")
    return (
        skew_safe_join(
            digests_df, lookup.rows, ["passage_digest"], "left", lookup.is_small
        )
        .filter(is_entire_text | isnotnull("found"))
        .groupBy("doc_id", "digest")
        .agg(
            get(collect_set(when(is_entire_text, col("found"))), 0).alias("license"),
            sort_array(collect_set("found")).alias("licenses"),
        )
    )


def _normalize_texts(df: DataFrame, key_col: str) -> DataFrame:
    """Return each text's normalised ``lines``, ``wording`` (newlines removed) and ``digest``."""
    lowercased = replace(lower(sanitize_text()), lit("&"), lit("and"))
    cleaned = regexp_replace(
        regexp_replace(lowercased, _IGNORED_TEXT_PATTERN, ""),
        _NOT_LETTER_DIGIT_OR_LINE_FEED,
        "",
    )
    lines = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), _SPELLINGS.items(), cleaned
    )
    # Strip "all rights reserved" as part of the copyright line, unless it is a standalone notice.
    grant = when(
        col("wording") == _ALL_RIGHTS_RESERVED, _ALL_RIGHTS_RESERVED
    ).otherwise(replace("wording", lit(_ALL_RIGHTS_RESERVED)))
    return (
        df.select(key_col, lines.alias("lines"))
        .withColumn("wording", _remove_newlines(col("lines")))
        .withColumn("digest", sha2(grant, 256))
    )


def _remove_newlines(text: Column) -> Column:
    return replace(text, lit("\n"))
