"""From raw documents to packed training sequences.

Each stage reads the previous stage's full output and is written to Parquet before the next starts,
so losing an executor only reruns that executor's tasks. All stages except the last preserve their
input columns. See each operator for how it handles nulls, duplicate rows and empty tables.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py SOURCE OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from kerbwatch.llm.corpus import read_documents
from kerbwatch.llm.exact_duplicates import drop_exact_duplicates, fold_ascii_case
from kerbwatch.llm.jobs import PACKING_END_ID, language_pieces, word_tokenizer
from kerbwatch.llm.language import fit_language_model, filter_by_language_score
from kerbwatch.llm.near_duplicates import drop_near_duplicates
from kerbwatch.llm.packing import tokenize_and_split, pack
from kerbwatch.llm.pii.examples import generate_synthetic_examples
from kerbwatch.llm.pii.model import fit_span_model
from kerbwatch.llm.pii.redaction import redact_personal_data
from kerbwatch.session import build_session, generate_output_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    return filter_by_language_score(docs, fit_language_model(docs, language_pieces()))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping one row with the smallest ID."""
    return drop_exact_duplicates(docs, fold_ascii_case)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped."""
    redacted_df = redact_personal_data(
        docs, fit_span_model(generate_synthetic_examples(spark))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences; return chunks with positions and checksums."""
    chunks_df = tokenize_and_split(docs, word_tokenizer(PACKING_END_ID))
    return pack(chunks_df, expected_pieces=docs.count()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("pii", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to a new directory named after it, under ``output`` (default: shared storage).
    """
    output = output or generate_output_path(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the stages' tables")
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.output)
