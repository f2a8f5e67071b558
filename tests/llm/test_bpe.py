"""Test that BPE encoding and decoding match the reference ``tokenizers`` library."""

import hashlib
import json
import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from smeltery.llm import bpe, queries
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_multiset, read_dataset_rows, make_df

TRICKY_TEXTS = [
    "It's we'LL they'd've 'tis '' 'sx 12345 ½ ² a1b2",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|> <|endoftext",
    "a" * 5001,
    "abab" * 2000 + " " + "!" * 3000,
    "  two  spaces \n\n and a tail  ",
    "ẹ́ ́ Å 한 ﬁ ẞ \U00010d50 \U0001e6c0",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[bpe.BytePairTokenizer, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    with open(path, encoding="utf-8") as file:
        return bpe.BytePairTokenizer(json.load(file)), Tokenizer.from_file(path)


def assert_tokenizers_match(tokenizer_pair, texts: list[str]) -> None:
    tokenizer, reference = tokenizer_pair
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode([text.encode() for text in texts])
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_matches_reference_on_edge_cases_special_tokens_and_long_words(both):
    assert_tokenizers_match(both, [*filter(None, EDGE_CASE_TEXTS), "", *TRICKY_TEXTS])


def test_matches_reference_on_latin_and_sampled_unicode_characters(both):
    code_points = [
        *range(0x400),
        *range(0x400, 0xD800, 37),
        *range(0xE000, 0x110000, 311),
    ]
    assert_tokenizers_match(
        both, [f"a{chr(code)}B {chr(code)} 1{chr(code) * 2}'s!" for code in code_points]
    )


def test_matches_reference_on_random_strings_with_cache_overflow(both, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_WORDS", 7)
    rng = random.Random(1)
    alphabet = "aaeennttsrhi  '.\nÉß́ 7"
    assert_tokenizers_match(
        both, ["".join(rng.choices(alphabet, k=60)) for _ in range(500)]
    )


def test_token_digests_match_reference(spark, small):
    reference = Tokenizer.from_file(queries.tokenizer_path())

    def compute_digests(doc_id, text, *_):
        ids = reference.encode(text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    expected = [compute_digests(*row) for row in read_dataset_rows(small, "documents")]
    assert to_multiset(queries.token_digests(spark, small)) == to_multiset(expected)


def test_edge_case_rows_round_trip_exactly(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (9, generate_text(1, 250_000)),
    ]
    decoded = bpe.decode_documents(
        bpe.encode_documents(documents(spark, rows), path), path
    )
    assert to_multiset(decoded) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert bpe.encode_documents(documents(spark, []), path).isEmpty()


def test_null_and_unknown_ids_are_skipped(spark):
    rows = [(1, None), (2, []), (3, [320, None, -5, 10**6, 49407])]
    encoded = make_df(spark, rows, "doc_id long, ids array<int>")
    decoded = bpe.decode_documents(encoded, queries.tokenizer_path())
    assert to_multiset(decoded) == to_multiset(
        [(1, ""), (2, ""), (3, "a</w> <|endoftext|>")]
    )


def test_decodes_sliced_arrow_array(both):
    tokenizer, reference = both
    ids = pa.array([[500, 600], [700], [800, 900]], pa.list_(pa.int32()))
    assert tokenizer.decode(ids[1:]).to_pylist() == reference.decode_batch(
        [[700], [800, 900]]
    )


def test_rejects_tokenizer_file_with_unsupported_options(spark, tmp_path):
    with open(queries.tokenizer_path(), encoding="utf-8") as file:
        config = json.load(file)
    config["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode_documents(documents(spark, []), str(tmp_path / "tokenizer.json"))
