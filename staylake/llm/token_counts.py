"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm import arrow_text


@lru_cache(maxsize=2)
def _sentencepiece(model_file: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def _piecewise(texts: pa.Array, tokenizer_file: str) -> np.ndarray:
    encoder = arrow_text.encoder(tokenizer_file, False)
    parts = encoder.parts(texts)
    counts = np.array(encoder.values(parts.vocab.to_pylist()), np.int64)
    return arrow_text.row_sums(parts.row, counts[parts.index] if len(counts) else parts.row, len(texts))


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """Number of tokens of each text, without added special tokens; null counts as empty.

    ``tokenizer_file`` is a ``.json`` file of byte-level or white-space BPE (texts
    are cut at boundaries that no token spans, and each distinct piece is encoded
    once) or a sentencepiece ``.model`` (texts are encoded whole, as its pieces can
    span white space). The file must lie at that path on every executor.
    """
    whole = tokenizer_file.endswith(".model")

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [np.empty(0, np.int64)]
            for _, part in arrow_text.slices(texts):
                if whole:
                    ids = _sentencepiece(tokenizer_file).encode(part.to_pylist(), num_threads=1)
                    found.append(np.array([len(x) for x in ids], np.int64))
                else:
                    found.append(_piecewise(part, tokenizer_file))
            yield pa.array(np.concatenate(found))

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text",
                      limit: int = 512) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Columns of these names are replaced; empty tables stay empty; repeated rows
    are counted row by row.
    """
    counted = docs.withColumns({
        "n_bytes": F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("long"),
        "n_tokens": token_count(F.col(text), tokenizer_file),
    })
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
