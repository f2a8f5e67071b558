"""Remove long duplicate word sequences from a corpus using an FM-index per shard.

Each shard indexes the passages routed to it by :mod:`smeltery.llm.passages`, then queries the index
with those same passages. A passage always matches itself, so the matching statistics require two
occurrences. A duplicate span starts wherever the match length reaches the threshold.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rtrim

from smeltery.llm.arrays import segment_ids, concat_ranges
from smeltery.llm.fm_index import FmIndex
from smeltery.llm.passages import WindowSearch, WordTexts

# Long passages are split into overlapping chunks of this many windows, searched as one batch.
_PIECE_WINDOWS = 96


def remove_repeated_word_runs(
    documents: DataFrame, min_words: int = 35, batch_bytes: int = 8 * 2**20
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs more than once in the corpus.

    Returns each row's ``doc_id``, its ``size`` in words, the maximal removed word ``spans`` and the
    ``kept`` words joined by single spaces. All occurrences are removed, including the first.
    Sequences are matched against the original input and never cross document boundaries. Null or
    blank text has no words. Each row is a separate document regardless of its id, so duplicate rows
    match each other. Other columns are ignored.
    """
    search = WindowSearch(
        WordTexts, min_words, max(1, min_words // 2), _flag_repeated_windows
    )
    deduplicated = search.remove_from(documents, batch_bytes)
    return deduplicated.withColumn("kept", rtrim(col("kept").cast("string")))


def _flag_repeated_windows(
    texts: WordTexts, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    stream = np.insert(texts.symbols() + 1, texts.bounds[1:], 0)
    bounds = texts.bounds + np.arange(len(texts.bounds))
    chunk_counts = (np.diff(texts.bounds) - window) // _PIECE_WINDOWS + 1
    passage_ids = segment_ids(chunk_counts)
    starts = bounds[passage_ids] + concat_ranges(0, chunk_counts) * _PIECE_WINDOWS
    ends = np.minimum(starts + _PIECE_WINDOWS + window - 1, bounds[passage_ids + 1] - 1)
    match_lengths = FmIndex(stream, window).matching_statistics(
        stream, starts, ends, occurrences=2
    )
    return (match_lengths >= window)[stream != 0]
