"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input schema. Handling of nulls, duplicate rows and empty tables is
documented on the operator that each stage calls.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.mixing import mix_sources
from txnrisk.llm.near_duplicates import drop_near_duplicates
from txnrisk.llm.plans import MIXTURE, pack_and_list, read_corpus_table
from txnrisk.llm.repetition import drop_repetitive
from txnrisk.session import get_session
from txnrisk.storage.tables import write_once
from txnrisk.storage.workspace import temporary_snapshots, get_work_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive."""
    return drop_repetitive(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source's documents. Duplicated rows keep their ``doc_id``."""
    return mix_sources(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the sequence segments with their IDs."""
    return pack_and_list(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, writing each output under the checkpoint directory.

    With ``spark.txnrisk.runName`` set, an interrupted run resumes after its last completed stage.
    """
    work_dir = get_work_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for stage_name, stage in STAGES:
        if not (work_dir / stage_name).exists():
            with temporary_snapshots():
                write_once(stage(spark, docs, sf_dir), work_dir / stage_name)
        docs = spark.read.parquet(str(work_dir / stage_name))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds documents.parquet"
    )
    parser.add_argument("--target", required=True, metavar="FOLDER")
    args = parser.parse_args(argv)
    run(get_session("corpus pipeline"), args.data).write.parquet(args.target)


if __name__ == "__main__":
    main()
