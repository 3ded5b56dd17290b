"""Detect and collapse consecutively repeated word sequences (periodic runs) in text."""

from __future__ import annotations

import itertools
import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.arrays import concat_ranges
from blotter.llm.batches import decode_utf8, apply_text_udf
from blotter.llm.synchronising import MIN_REPEATS, find_runs

_RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"

_WORD_PATTERN = re.compile(rb"\s*+\S+|\s+")


def collapse_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Find the periodic word runs in each document and collapse each to a single period.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span of words that
    repeats with smallest period `period`. It must cover at least `min_repeats` periods (four or
    more) and `min_words` words. Runs may overlap or nest.

    Returns one row per input row, without a shuffle: `doc_id`; `runs`, each with a zero-based
    `start` word index, `length` and `period`, sorted by start and then period; and `collapsed`, the
    text with each run's words after the first period removed, along with their leading whitespace.

    Null text is treated as empty and has no runs. A text of n words takes O(n log n) time,
    regardless of text or period length. Duplicate rows get the same result, and empty input returns
    no rows.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"runs of fewer than {MIN_REPEATS} periods can't all be found")
    collapse_fn = partial(collapse_texts, min_repeats=min_repeats, min_words=min_words)
    result_col = apply_text_udf(docs.sparkSession, collapse_fn, _RESULT_SCHEMA).alias(
        "found"
    )
    return docs.select("doc_id", result_col).select("doc_id", "found.*")


def collapse_texts(
    texts: list[bytes], min_repeats: int, min_words: int
) -> list[tuple[list, str]]:
    runs = find_runs([_dictionary_encode_words(text) for text in texts])
    runs = runs[runs[:, 2] >= np.maximum(min_repeats * runs[:, 3], min_words)]
    runs_by_text = np.split(runs[:, 1:], runs[:, 0].searchsorted(range(1, len(texts))))
    return [
        (
            list(map(tuple, text_runs.tolist())),
            decode_utf8(_collapse_text(text, text_runs) if len(text_runs) else text),
        )
        for text, text_runs in zip(texts, runs_by_text)
    ]


def _dictionary_encode_words(text: bytes) -> np.ndarray:
    return (
        pa.array(text.split(), pa.large_binary()).dictionary_encode().indices.to_numpy()
    )


def _collapse_text(text: bytes, runs: np.ndarray) -> bytes:
    words, (start, length, period) = _WORD_PATTERN.findall(text), runs.T
    keep_mask = np.ones(len(words), bool)
    keep_mask[concat_ranges(start + period, length - period)] = False
    return b"".join(itertools.compress(words, keep_mask.tolist()))
