"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import re
import struct
import zlib
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from kerbwatch.llm.corpus import resolve_vocabulary_path
from kerbwatch.llm.definitions import load_sql_query

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Syllables and stop words for two synthetic languages.
LANGUAGES = {
    "ka": ("ka ki ku ta to na ni mo ra shi yo ha".split(), "wa no ga ni to".split()),
    "ze": ("ze ör sch lin dem gru pf ein ung bel".split(), "der und zu im es".split()),
}
# Column names the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "row handle hash content count keep_id group_size kept class_id label bucket version shard"
    " number ids n_tokens n_words start length offset score lang_pred spans redacted rank kind"
).split() + ["odd.name", "two words"]


def generate_text(seed: int, n_words: int, lang: str = "ka") -> str:
    """Generate sentences in a synthetic language where word n-grams are unlikely to repeat."""
    rng, (syllables, stop_words) = Random(seed), LANGUAGES[lang]
    words = [
        rng.choice(stop_words) if i % 3 == 1 else "".join(rng.choices(syllables, k=3))
        for i in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, n_words, 11))
    return ". ".join(sentence.capitalize() for sentence in sentences)


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "ka"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": lang,
        "n_chars": n_chars,
    }


def make_edge_case_documents() -> list[dict]:
    """Build rows with nulls in each column, empty/long texts, ties, duplicates and rare Unicode."""
    passage = generate_text(1, 70)
    long_word = "x" * 100_000
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "12 + 34 = 46",
        passage,
        passage,
        passage.upper(),
        passage.replace(" ", "\t\n"),
        f"{generate_text(2, 30)}\n{passage}\n\n \n{passage}\n \n",
        generate_text(3, 40_000),
        f"{long_word} {passage}",
        f"{long_word} {passage} more",
        "la " * 3000,
        "la " * 60,
        "ÉCOLE İı ΣΑΣ é ́e a  b c 　\x1c\x85 \x00 🚌🚌 漢字 it's  \n\n  ",
        "école İı ΣΑΣ a <|endoftext|>b\n\n<|endoftext|> <|startoftext|> #*$%&|<>",
        *(generate_text(seed, 90) for seed in range(10, 22)),
    ]
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    rows += [
        make_document(100 + seed, generate_text(seed, 120, "ze"), "ze")
        for seed in range(12)
    ]
    return rows + [
        rows[5],
        rows[-1],
        make_document(3, generate_text(4, 80)),
        make_document(None, generate_text(5, 80), None),
        make_document(None, passage),
        make_document(-(2**63), generate_text(6, 80), None),
        make_document(2**63 - 1, generate_text(6, 80) + " end", None),
        make_document(None, None, None),
    ]


def create_corpus_df(rows: list[dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    )


def create_corpus_from_texts(*texts: str | None) -> DataFrame:
    return create_corpus_df(
        [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = {
        name: lit("theirs") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_cols | {"tags": create_map(lit("a"), lit(1))})


def write_corpus(folder: Path, rows: list[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    return str(folder)


def run_reference_sql(folder: str, job: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'"
        )
        return connection.sql(load_sql_query(job)).to_arrow_table()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_path(name)))


def get_reference_token_ids(name: str, rows: list[dict]) -> list[list[int]]:
    texts = [row["text"] or "" for row in rows]
    return [
        e.ids
        for e in load_reference_tokenizer(name).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def compute_crc32(ids: list[int]) -> int:
    return zlib.crc32(packed(ids))


def compute_sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
