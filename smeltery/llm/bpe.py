"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

A word starts as a doubly linked list of characters. A priority queue yields the adjacent pair of
lowest merge rank; entries that an earlier merge has overtaken stay in the queue and are skipped.
A word of n characters thus takes n log n steps, however long it is.

Documents are independent, so nothing is shuffled. Only the vocabulary file is broadcast.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from smeltery.llm.arrays import to_list_array, segment_ids, slice_by_size
from smeltery.llm.corpus import utf8
from smeltery.llm.word_splitting import BYTE_OF_CHARACTER, build_word_splitter

# A task caches up to 2 * CACHED_WORDS words and processes SLICE_SIZE bytes or ids at a time.
CACHED_WORDS = 250_000
SLICE_SIZE = 2**20

_MAX_CACHED_LENGTH = 64
_NO_SYMBOL = -1
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def encode_documents(
    documents: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document and return its ``doc_id`` and token ``ids``.

    Texts are not truncated, and no special tokens are added. A null or empty text has no ids. Each
    input row produces one output row regardless of its id, and other columns are ignored.

    Args:
        tokenizer_path: path to a BPE ``tokenizer.json`` on the driver.
        with_decoded: whether to add a ``decoded`` column with the text decoded from the ids.
    """
    get_tokenizer = _make_tokenizer_loader(documents.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_SIZE
            ):
                ids = get_tokenizer().encode(batch["text"][chunk].to_pylist())
                decoded = (
                    {"decoded": get_tokenizer().decode(ids)} if with_decoded else {}
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "ids": ids} | decoded
                )

    texts_df = documents.select(col("doc_id").cast("long"), utf8().alias("text"))
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return texts_df.mapInArrow(encode_batches, schema)


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's token ``ids`` and return its ``doc_id`` and ``decoded`` text.

    Special tokens are kept. Null and unknown ids are skipped; a row with no ids gives empty text.
    """
    get_tokenizer = _make_tokenizer_loader(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                batch["ids"].value_lengths().to_numpy(), SLICE_SIZE
            ):
                decoded = get_tokenizer().decode(batch["ids"][chunk])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][chunk], "decoded": decoded}
                )

    ids = coalesce("ids", F.array()).alias("ids")
    ids_df = encoded_df.select(col("doc_id").cast("long"), ids)
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded string")


class BytePairTokenizer:
    """The vocabulary and merges of a parsed ``tokenizer.json``."""

    def __init__(self, description: dict):
        model = description["model"]
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._decodes_bytes = description["decoder"] is not None

        added_ids = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        longest_first = map(re.escape, sorted(added_ids, key=len, reverse=True))
        self._added_ids = added_ids
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        id_to_token = {
            token_id: token for token, token_id in (self._ids | added_ids).items()
        }
        self._strings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )

        # Ranks are 1-based. The last entry stays empty because `_NO_SYMBOL` (-1) indexes it.
        self._ranks: list[dict[int, int]] = [{} for _ in range(len(self._strings) + 1)]
        self._merged = [_NO_SYMBOL]
        for rank, pair in enumerate(model["merges"], 1):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks[self._ids[left]][self._ids[right]] = rank
            self._merged.append(self._ids[left + right])

        self._split = build_word_splitter(description)
        # If whitespace is only a separator, whitespace-delimited chunks can be cached whole.
        self._ignores_spaces = not self._split(" \t\n\v\f\r")
        self._chunk_ids = _GenerationalCache(self._encode_chunk)
        self._word_ids = _GenerationalCache(self._encode_word)

    def encode(self, texts: list[bytes]) -> pa.Array:
        """Encode each UTF-8 text as a list of token ids."""
        if self._ignores_spaces:
            packed = [
                b"".join(map(self._chunk_ids.__getitem__, text.split()))
                for text in texts
            ]
        else:
            packed = [self._encode_chunk(text) for text in texts]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return to_list_array(
            ids, np.fromiter(map(len, packed), np.int64) // ids.itemsize
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text, joining the tokens according to the decoder config."""
        flat = pc.fill_null(ids.flatten(), _NO_SYMBOL).to_numpy()
        tokens = self._strings.take(
            pa.array(flat, mask=(flat < 0) | (flat >= len(self._strings)))
        )
        lengths = ids.value_lengths().to_numpy()
        if tokens.null_count:
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            lengths = np.bincount(segment_ids(lengths)[is_known], minlength=len(ids))
        token_lists = to_list_array(tokens.drop_null(), lengths)
        if not self._decodes_bytes:
            return pc.binary_join(token_lists, " ")
        joined = pc.binary_join(token_lists, "").to_pylist()
        byte_strings = (
            text.translate(BYTE_OF_CHARACTER).encode("latin-1") for text in joined
        )
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def merge(self, char_ids: list[int]) -> list[int]:
        """Apply merges in rank order, left to right within a rank, and return the resulting ids."""
        ranks, merged_ids = self._ranks, self._merged
        # One trailing sentinel is the neighbour of both ends, at index -1 and at the last index.
        symbols = [*char_ids, _NO_SYMBOL]
        prev_pos = list(range(-1, len(char_ids)))
        next_pos = list(range(1, len(symbols)))
        queue = [
            (rank, pos)
            for pos, symbol in enumerate(char_ids)
            if (rank := ranks[symbol].get(symbols[pos + 1]))
        ]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            second_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[second_pos]) != rank:
                continue
            symbols[pos] = symbol = merged_ids[rank]
            symbols[second_pos] = _NO_SYMBOL
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if rank := ranks[symbols[left]].get(symbol):
                heappush(queue, (rank, left))
            if rank := ranks[symbol].get(symbols[right]):
                heappush(queue, (rank, pos))
        return [symbol for symbol in symbols if symbol != _NO_SYMBOL]

    def _encode_chunk(self, chunk: bytes) -> bytes:
        packed = []
        for part in self._added_pattern.split(chunk.decode(errors="replace")):
            if part in self._added_ids:
                packed.append(array("i", [self._added_ids[part]]))
            else:
                packed += map(self._word_ids.__getitem__, self._split(part))
        return b"".join(packed)

    def _encode_word(self, word: str) -> bytes:
        ids = map(self._ids.get, [*word[:-1], word[-1] + self._word_end])
        return array(
            "i", self.merge([symbol for symbol in ids if symbol is not None])
        ).tobytes()


class _GenerationalCache(dict):
    """A memoization cache for short keys that evicts entries unused for two generations."""

    def __init__(self, compute: Callable):
        self._compute, self._older = compute, {}

    def __missing__(self, key):
        if len(key) > _MAX_CACHED_LENGTH:
            return self._compute(key)
        if len(self) >= CACHED_WORDS:
            self._older = dict(self)
            self.clear()
        self[key] = result = self._older.pop(key, None) or self._compute(key)
        return result


def _make_tokenizer_loader(
    spark: SparkSession, path: str
) -> Callable[[], BytePairTokenizer]:
    """Return a loader that builds the tokenizer once per worker, so tasks reuse its caches."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    _check_supported(json.loads(content), path)
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_tokenizer() -> BytePairTokenizer:
        if "built" not in broadcast.value:
            broadcast.value["built"] = BytePairTokenizer(
                json.loads(broadcast.value["content"])
            )
        return broadcast.value["built"]

    return get_tokenizer


def _check_supported(description: dict, path: str) -> None:
    model = description["model"]
    decoder = description["decoder"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    for token in description["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token[option]
        ]
        if token["normalized"] and description["normalizer"]:
            unsupported.append("normalized added tokens")
        if not re.fullmatch("[!-~]+", token["content"]):
            unsupported.append("added tokens beyond visible ASCII")
    if model["type"] != "BPE":
        unsupported.append(f"a {model['type']} model")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    if unsupported:
        raise ValueError(
            f"{path} is not supported: it has {', '.join(sorted(set(unsupported)))}"
        )
    build_word_splitter(description)
