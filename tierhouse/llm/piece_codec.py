"""Row-wise SentencePiece encoding and decoding of a corpus, with no shuffle."""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, arrow_udf, coalesce, col, lit

from tierhouse.llm import arrays
from tierhouse.llm.piece_model import PieceModel
from tierhouse.llm.rows import unwrap_columns, wrap_columns
from tierhouse.llm.runtime import configure_workers

DEFAULT_MODEL = "piece_bpe_32k.model"

_DECODE_BATCH_SIZE = 500


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each row's full ``text``, adding the token ``ids`` and their count ``n_tokens``.

    ``model_path`` is a local file on the driver and defaults to ``DEFAULT_MODEL`` under
    TOKENIZER_DIR. No BOS or EOS tokens are added, and their literal forms are encoded as plain
    text. Null text yields null ids and empty text an empty array, both with a count of 0. Existing
    columns with the same names are overwritten. Duplicate rows get the same ids, and empty input
    produces empty output.
    """
    model_broadcast = _broadcast_model(docs.sparkSession, model_path)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        model = _get_cached_model(model_broadcast.value)
        chunks = [
            _encode_slice(model, texts[batch])
            for batch in arrays.iter_text_slices(texts, 1 << 21)
        ]
        arrays.release_memory()
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each downstream use of ids.
    encoded_df = wrap_columns(
        docs, ids=encode.asNondeterministic()(col("text").cast("string").cast("binary"))
    )
    token_count = coalesce(array_size("ids"), lit(0)).cast("long")
    return unwrap_columns(encoded_df, ids=col("ids"), n_tokens=token_count)


def decode_documents(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column, overwriting it if it exists.

    Null ``ids`` yield null text. A null or out-of-vocabulary id decodes as the unknown token.
    """
    model_broadcast = _broadcast_model(df.sparkSession, model_path)

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        model = _get_cached_model(model_broadcast.value)
        batch_starts = range(0, len(id_lists), _DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [
                _decode_slice(model, id_lists.slice(start, _DECODE_BATCH_SIZE))
                for start in batch_starts
            ]
        )

    return unwrap_columns(wrap_columns(df), decoded=decode("row.ids"))


def _encode_slice(model: PieceModel, texts: pa.Array) -> pa.Array:
    ids, offsets = model.encode(
        (text or b"").decode(errors="replace") for text in texts.to_pylist()
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids, mask=texts.is_null())


def _decode_slice(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    offsets = arrays.sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    texts = model.decode(id_lists.flatten().fill_null(-1).to_numpy(), offsets)
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )


def _broadcast_model(spark: SparkSession, model_path: str | None) -> Broadcast:
    """Validate and broadcast the model file. Its size depends only on the vocabulary."""
    configure_workers(spark)
    model_file = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    _get_cached_model(model_file)
    return spark.sparkContext.broadcast(model_file)


@lru_cache(1)
def _get_cached_model(model_file: bytes) -> PieceModel:
    """Load the model once per Python worker, reusing it and its encoding cache across tasks."""
    return PieceModel(model_file)
