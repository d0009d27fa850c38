"""Fixed-length id sequences for sequence models: subword ids, padding, masks, batch scoring.

* Subword ids come from a ``tokenizers`` file. The file's JSON is broadcast once
  (so every executor has it without a shared file system) and each task builds
  the tokenizer once, then encodes whole Arrow batches.
* Truncating, adding start and end tokens, padding and the attention mask are
  JVM array expressions, so they stay in whole-stage code generation.
* Scoring hands Arrow batches of ids and masks to a caller-supplied model
  through ``predict_batch_udf``; the model is built once per Python worker.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

IDS_TYPE = T.ArrayType(T.IntegerType())
SPECIAL_TOKENS = ("[PAD]", "[CLS]", "[SEP]")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_and_mask(ids: Column | str, max_length: int = 64, start: int = 1, end: int = 2,
                 pad: int = 0) -> tuple[Column, Column]:
    """(input_ids, attention_mask) of exactly ``max_length`` entries.

    ``max_length`` counts the start and end tokens; content beyond
    ``max_length - 2`` ids is cut on the right, so the end token always
    survives. The mask is 1 on the start token, content and end token, and 0 on
    padding. A null id list is treated as empty.
    """
    if max_length < 2:
        raise ValueError("max_length must leave room for the start and end tokens")
    content = F.slice(F.coalesce(_col(ids), F.array().cast(IDS_TYPE)), 1, max_length - 2)
    body = F.concat(F.array(F.lit(int(start))), content, F.array(F.lit(int(end))))
    fill = F.lit(int(max_length)) - F.size(body)
    input_ids = F.concat(body, F.array_repeat(F.lit(int(pad)), fill))
    mask = F.concat(F.array_repeat(F.lit(1), F.size(body)), F.array_repeat(F.lit(0), fill))
    return input_ids, mask


def _load_tokenizer(tokenizer_json: str, special_tokens: Sequence[str]):
    from tokenizers import Tokenizer

    tok = Tokenizer.from_str(tokenizer_json)
    missing = [t for t in special_tokens if tok.token_to_id(t) is None]
    if missing:
        tok.add_special_tokens(missing)
    return tok


def special_ids(tokenizer_file: str, special_tokens: Sequence[str] = SPECIAL_TOKENS) -> dict[str, int]:
    """Ids of the special tokens, added after the vocabulary when the file lacks them."""
    with open(tokenizer_file, encoding="utf-8") as fh:
        tok = _load_tokenizer(fh.read(), special_tokens)
    return {t: tok.token_to_id(t) for t in special_tokens}


def subword_ids(df: DataFrame, text_col: str, tokenizer_file: str, out: str = "ids",
                special_tokens: Sequence[str] = SPECIAL_TOKENS) -> DataFrame:
    """Add ``out``: the subword ids of ``text_col`` (no special tokens), null for null text.

    Special tokens missing from the file (a pad token, start and end markers)
    are appended to the vocabulary, so their ids never collide with subwords.
    """
    import pyarrow as pa

    spark = df.sparkSession
    with open(tokenizer_file, encoding="utf-8") as fh:
        shipped = spark.sparkContext.broadcast(fh.read())
    specials = tuple(special_tokens)
    schema = T.StructType(df.schema.fields + [T.StructField(out, IDS_TYPE)])
    text_index = df.columns.index(text_col)

    def encode(batches):
        tok = _load_tokenizer(shipped.value, specials)
        for batch in batches:
            texts = batch.column(text_index).to_pylist()
            present = [t for t in texts if t is not None]
            encoded = iter(tok.encode_batch(present, add_special_tokens=False)) if present else iter(())
            ids = [None if t is None else next(encoded).ids for t in texts]
            arrays = list(batch.columns) + [pa.array(ids, type=pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, names=list(batch.schema.names) + [out])

    return df.mapInArrow(encode, schema)


def score_batches(df: DataFrame, make_model: Callable[[], Callable[[np.ndarray, np.ndarray],
                                                                   np.ndarray]],
                  num_classes: int, max_length: int, ids_col: str = "input_ids",
                  mask_col: str = "attention_mask", batch_size: int = 256,
                  out: str = "logits") -> DataFrame:
    """Add ``out``: one logit per class from ``make_model()`` applied to batches of rows.

    ``make_model`` returns a function from (ids, masks), two integer arrays of
    shape (rows, max_length), to logits of shape (rows, num_classes). It is
    called once per Python worker; batch size never changes the result.
    """
    from pyspark.ml.functions import predict_batch_udf

    def build():
        model = make_model()

        def predict(ids: np.ndarray, masks: np.ndarray) -> np.ndarray:
            logits = np.asarray(model(ids.astype(np.int64), masks.astype(np.int64)),
                                dtype=np.float64)
            if logits.shape != (ids.shape[0], num_classes):
                raise ValueError(f"model returned shape {logits.shape}")
            return logits

        return predict

    scorer = predict_batch_udf(build, return_type=T.ArrayType(T.DoubleType()),
                               batch_size=int(batch_size),
                               input_tensor_shapes=[[int(max_length)], [int(max_length)]])
    return df.withColumn(out, scorer(F.col(ids_col), F.col(mask_col)))
