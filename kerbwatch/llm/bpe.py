"""Encode and decode a corpus with a byte-level BPE vocabulary.

Both operations map over partitions without a shuffle. The algorithm is described in
:mod:`kerbwatch.llm.kernels.backtracking`.
"""

from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from kerbwatch.llm.kernels.arrays import lengths_to_offsets
from kerbwatch.llm.kernels.backtracking import Decoder, Encoder
from kerbwatch.llm.tasks import Columns, add_computed_columns, per_worker
from kerbwatch.llm.tokens import TOKEN_ID_DTYPE, ids_to_bytes

_ENCODED_SCHEMA = "n_tokens long, ids binary"
_DECODED_SCHEMA = "decoded string"


def encode(
    docs: DataFrame, tokenizer_file: str | Path, and_decode: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding or replacing ``n_tokens`` and ``ids`` (little-endian uint32).

    Each text is encoded in full, regardless of other columns. Null or empty text yields no token
    IDs, and empty input yields empty output. Special tokens written in the text are encoded as
    such, but none are added. ``and_decode`` also does :func:`decode` in the same Python worker.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    decoder = Decoder(tokenizer_json) if and_decode else None

    def encode_batch(texts: list[bytes]) -> Columns:
        ids, offsets = per_worker(Encoder, tokenizer_json).encode(texts)
        columns = {"n_tokens": np.diff(offsets), "ids": ids_to_bytes(ids, offsets)}
        return (
            columns | {"decoded": decoder.decode(ids, offsets)} if decoder else columns
        )

    return add_computed_columns(
        docs,
        encode_batch,
        f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}" if decoder else _ENCODED_SCHEMA,
    )


def decode(encoded_df: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Decode ``ids`` to text, including special tokens, and add or replace the ``decoded`` column.

    Null or empty ``ids`` decode to an empty string. Unknown IDs are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    decoder = Decoder(Path(tokenizer_file).read_text(encoding="utf-8"))

    def decode_batch(id_buffers: list[bytes]) -> Columns:
        ids = [np.frombuffer(buffer, TOKEN_ID_DTYPE) for buffer in id_buffers]
        return {
            "decoded": decoder.decode(
                np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))
            )
        }

    return add_computed_columns(
        encoded_df, decode_batch, _DECODED_SCHEMA, coalesce("ids", lit(b""))
    )
