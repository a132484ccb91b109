"""SentencePiece encoding and decoding of whole columns. Model files are read where the application starts."""

import base64
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.batches import (
    WorkerSingleton,
    to_list_array,
    to_python_strings,
    apply_text_udf,
)
from txnrisk.llm.columns import sanitize_text
from txnrisk.llm.piece_model import PieceEncoder, PieceModel


def encode_pieces(docs: DataFrame, model_path: str, output: str = "ids") -> DataFrame:
    """Add the piece ids of each whole `text` as the column `output`, replacing one of that name.

    No start or end id is added, and a null or empty text has no ids. Characters that the model lacks become
    byte pieces, or the unknown id if it has none. Rows are handled one by one without a shuffle, so repeated
    rows agree, other columns pass through, and an empty table stays empty.
    """
    encoder = WorkerSingleton(
        docs.sparkSession, PieceEncoder, Path(model_path).read_bytes()
    )

    def encode(texts: pa.Array) -> pa.Array:
        packed = list(map(encoder.get().encode, to_python_strings(texts)))
        return to_list_array(
            np.frombuffer(b"".join(packed), np.int32), [len(ids) // 4 for ids in packed]
        )

    return docs.withColumn(
        output, apply_text_udf(encode, "array<int>", sanitize_text())
    )


def decode_pieces(
    rows: DataFrame, model_path: str, ids: str = "ids", output: str = "text"
) -> DataFrame:
    """Add the text that each list of `ids` spells as the column `output`, in built-in functions alone.

    This undoes `encode_pieces` up to the model's own normalisation, by which a literal U+2581 is a space. A null
    or empty list gives the empty text. Control ids, null ids and ids outside the vocabulary spell nothing, and
    byte pieces that are not UTF-8 spell U+FFFD.
    """
    model = PieceModel(Path(model_path).read_bytes())
    encoded = json.dumps(
        [
            base64.b64encode(model.surface(number)).decode()
            for number in range(len(model.pieces))
        ]
    )
    surfaces = F.from_json(F.lit(encoded), "array<binary>").cast("array<string>")

    def without_added_space(text: Column) -> Column:
        return F.when(
            text.startswith(" ") & F.lit(model.adds_space), F.substr(text, F.lit(2))
        ).otherwise(text)

    spelled = F.make_valid_utf8(
        F.concat_ws("", F.transform(ids, lambda number: F.get(surfaces, number)))
    )
    return rows.withColumn(
        output, F.transform(F.array(spelled), without_added_space)[0]
    )
