"""Jobs that apply each operator to a full ``documents`` table with production settings.

Each job takes a SparkSession and the table's directory. It returns digests instead of large texts
and token ID arrays, so runs are cheap to compare; call the operators directly for the content.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from kerbwatch.llm import bpe
from kerbwatch.llm.corpus import read_documents, resolve_vocabulary_path
from kerbwatch.llm.exact_duplicates import (
    normalised_text,
    fold_ascii_case,
    mark_exact_duplicates,
)
from kerbwatch.llm.language import fit_language_model, identify_languages, read_pieces
from kerbwatch.llm.near_duplicates import cluster_near_duplicates
from kerbwatch.llm.packing import tokenize_and_split, pack
from kerbwatch.llm.passages import remove_repeated_passages
from kerbwatch.llm.pii.examples import generate_synthetic_examples
from kerbwatch.llm.pii.model import fit_span_model
from kerbwatch.llm.pii.redaction import find_personal_data
from kerbwatch.llm.pii.rules import CERTAIN_KINDS
from kerbwatch.llm.quality import fit_references, evaluate_quality
from kerbwatch.llm.token_store import read_token_store, write_token_store
from kerbwatch.llm.tokens import DocumentTokenizer
from kerbwatch.scale.sizing import repartition_if_small
from kerbwatch.session import generate_output_path

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY_FILE = "piece_bpe_32k.model"
PACKING_END_ID = 2
STORAGE_END_ID = 1


def word_tokenizer(eos_id: int, vocab_dir: str | None = None) -> DocumentTokenizer:
    """Load the tokenizer used for sequence packing and the token store."""
    return DocumentTokenizer.from_file(
        resolve_vocabulary_path(WORD_TOKENIZER_FILE, vocab_dir), eos_id
    )


def language_pieces(vocab_dir: str | None = None) -> tuple[bytes, ...]:
    """Load the subword vocabulary used for language identification."""
    return read_pieces(resolve_vocabulary_path(LANGUAGE_VOCABULARY_FILE, vocab_dir))


def packed_pieces(
    spark: SparkSession, source: str, vocab_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    tokenizer = word_tokenizer(PACKING_END_ID, vocab_dir)
    chunks_df = tokenize_and_split(_read_texts(spark, source), tokenizer).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack(chunks_df, expected_pieces=read_documents(spark, source).count())


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality metrics and whether it is close enough to the corpus norm."""
    references = fit_references(
        repartition_if_small(read_documents(spark, source), "doc_id")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    distance_cols = ("reference_lang", "class_distance", "word_distance")
    scored_df = evaluate_quality(_read_texts(spark, source), references)
    return scored_df.select(
        "doc_id", *count_cols, "base_failed", "kept", *distance_cols
    )


def predicted_languages(
    spark: SparkSession, source: str, vocab_dir: str | None = None
) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` third."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    train_df = read_documents(spark, source).filter(~is_held_out)
    model = fit_language_model(train_df, language_pieces(vocab_dir))
    return identify_languages(_read_texts(spark, source), model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "gain"
    )


def bpe_round_trip(
    spark: SparkSession, source: str, vocab_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its IDs and decoded text."""
    path = resolve_vocabulary_path(BYTE_TOKENIZER_FILE, vocab_dir)
    return bpe.encode(_read_texts(spark, source), path, and_decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(read_documents(spark, source))


def passage_removals(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document.

    Return each document's total and removed word counts and a digest of the remaining text.
    """
    return remove_repeated_passages(_read_texts(spark, source)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def stored_token_ids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    vocab_dir: str | None = None,
) -> DataFrame:
    """Write the token store to ``output``, read it back and return a summary of each document."""
    output = output or generate_output_path(spark)
    tokenizer = word_tokenizer(STORAGE_END_ID, vocab_dir)
    write_token_store(read_documents(spark, source), output, tokenizer)
    return read_token_store(spark, output).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return all PII spans for each document, with counts and a digest of the ``certain`` spans."""
    model = fit_span_model(generate_synthetic_examples(spark))
    pii_df = find_personal_data(_read_texts(spark, source), model)
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return pii_df.select(
        "doc_id",
        *(
            _count_spans(certain_spans, kind).alias(f"n_{kind}")
            for kind in CERTAIN_KINDS
        ),
        sha2(_listed(certain_spans), 256).alias("base_sha256"),
        _listed(col("spans")).alias("spans"),
    )


def exact_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's duplicate group, ignoring ASCII case. The largest ID is kept."""
    digest = sha2(normalised_text(fold_ascii_case), 256).alias("text_sha256")
    docs = read_documents(spark, source).select("doc_id", "text", digest)
    return mark_exact_duplicates(docs, fold_ascii_case, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return repartition_if_small(
        read_documents(spark, source).select("doc_id", "text"), "doc_id"
    )


def _count_spans(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    span_strings = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(span_strings, ",")
