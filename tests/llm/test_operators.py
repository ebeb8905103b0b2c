"""Test all corpus operators on empty input, extra columns and invalid UTF-8, and check query plans."""

from uuid import uuid4

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, create_map, lit, unhex

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    BYTE_LEVEL_TOKENIZER,
    SENTENCEPIECE_MODEL,
    documents,
    generate_text,
    add_dummy_columns,
)
from txnrisk.llm.chat import format_conversations
from txnrisk.llm.fingerprints import fingerprint_documents
from txnrisk.llm.licenses import scan_licenses
from txnrisk.llm.mixing import mix_sources, mixing_report
from txnrisk.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from txnrisk.llm.plans import MIXTURE, pack_and_list, tokenizer_file
from txnrisk.llm.repetition import drop_repetitive, repetition_report
from txnrisk.llm.token_counts import count_tokens
from txnrisk.llm.token_store import TokenStore
from txnrisk.llm.tokenizing import DocumentEncoder
from txnrisk.llm.warc import WebArchive, resolve_revisits
from txnrisk.storage.tables import write_once
from txnrisk.storage.workspace import get_work_folder

# Column names the operators use internally.
INTERNAL_COLUMN_NAMES = """attempt block class_id copies count digest ids key label leader lines n_tokens
    original part payload rate report row row_token size start target ticket weight""".split()


def stored(docs: DataFrame) -> DataFrame:
    store = TokenStore(get_work_folder(docs.sparkSession, uuid4().hex))
    store.write(docs, DocumentEncoder(tokenizer_file(BYTE_LEVEL_TOKENIZER), end_id=0))
    return store.documents()


def archived(pages: DataFrame) -> DataFrame:
    archive = WebArchive(get_work_folder(pages.sparkSession, uuid4().hex))
    archive.write(pages)
    return resolve_revisits(archive.records())


FILTERS = {
    "drop_near_duplicates": drop_near_duplicates,
    "drop_repetitive": drop_repetitive,
    "mix_sources": lambda docs: mix_sources(docs, MIXTURE),
}
OPERATORS = {
    **FILTERS,
    "near_duplicate_classes": near_duplicate_classes,
    "repetition_report": repetition_report,
    "mixing_report": lambda docs: mixing_report(docs, MIXTURE),
    "count_tokens": lambda docs: count_tokens(
        docs, tokenizer_file(SENTENCEPIECE_MODEL)
    ),
    "scan_licenses": scan_licenses,
    "fingerprint_documents": fingerprint_documents,
    "format_conversations": format_conversations,
    "pack": pack_and_list,
    "token_store": stored,
    "web_archive": archived,
}


@pytest.fixture(scope="module")
def table(spark) -> DataFrame:
    """Build rows usable as documents, pages and chat turns. Each text ends in an invalid byte."""
    docs = documents(spark, [(i, generate_text(i // 2, 60), "web") for i in range(5)])
    text = concat("text", unhex(lit("FF")).cast("string"))
    doc_id = col("doc_id")
    page_columns = {"page_id": doc_id, "url": lit("http://a.test/"), "html": text}
    turn_columns = {
        "conv_id": doc_id,
        "turn": doc_id,
        "role": lit("user"),
        "text": text,
    }
    return write_once(
        docs.withColumns(page_columns | turn_columns).coalesce(1),
        get_work_folder(spark, "corpus"),
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(side_by_side, table, name):
    assert (
        side_by_side(
            lambda op_name: collect_sorted_rows(
                OPERATORS[op_name](table.where("doc_id < 0"))
            )
        )
        == []
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results(side_by_side, table, name):
    wide_df = add_dummy_columns(table, [*INTERNAL_COLUMN_NAMES, "odd.name"])

    def check_operator(op_name: str) -> int:
        expected_df = OPERATORS[op_name](table)
        actual_df = OPERATORS[op_name](wide_df)
        if op_name in FILTERS:
            assert actual_df.dtypes == wide_df.dtypes
            # Compare as binary: filters pass invalid UTF-8 through, and Python cannot decode it.
            binary_columns = {
                name: col(name).cast("binary") for name in ("text", "html")
            }
            expected_df = add_dummy_columns(expected_df, wide_df.columns).withColumns(
                binary_columns
            )
            actual_df = actual_df.withColumns(binary_columns)
        assert_same_rows(actual_df, expected_df)
        return expected_df.count()

    assert side_by_side(check_operator)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", FILTERS)
def test_unhashable_column_passes_through_shuffles(side_by_side, table, name):
    tagged_df = table.withColumn("tags", create_map(lit("kind"), lit("prose")))
    kinds = side_by_side(
        lambda op_name: collect_sorted_rows(
            FILTERS[op_name](tagged_df).select("tags.kind")
        )
    )
    assert set(kinds) == {("prose",)}


def test_executor_loss_does_not_affect_results(table, request):
    operators = (near_duplicate_classes, pack_and_list, stored, archived)
    expected = [collect_sorted_rows(operator(table)) for operator in operators]
    request.getfixturevalue("losing_executors")
    assert [collect_sorted_rows(operator(table)) for operator in operators] == expected


@pytest.mark.parametrize(
    "name", ["scan_licenses", "format_conversations", "mix_sources"]
)
def test_native_operators_have_no_python_plan_nodes(table, name):
    plan = get_executed_plan(OPERATORS[name](table))
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


@pytest.mark.parametrize(
    "name",
    ["drop_repetitive", "repetition_report", "count_tokens", "fingerprint_documents"],
)
def test_document_metrics_use_single_scan_and_no_shuffle(table, name):
    plan = get_executed_plan(OPERATORS[name](table))
    assert [plan.count(node) for node in ("FileScan", "EvalPython", "Exchange")] == [
        1,
        1,
        0,
    ]
