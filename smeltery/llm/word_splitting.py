"""Text normalization and pre-tokenization for byte-pair encoding (BPE)."""

import json
import unicodedata
from collections.abc import Callable
from functools import partial

import regex
import tokenizers

# Byte-level vocabularies map the space and unprintable bytes to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_OF_CHARACTER = dict(enumerate(_UNPRINTABLE, 256))
_CHARACTER_OF_BYTE = {byte: character for character, byte in BYTE_OF_CHARACTER.items()}

# Split pattern for byte-level tokenizers that do not define their own.
_DEFAULT_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Latin characters have the same category, lowercase form and composition in all Unicode versions.
_END_OF_LATIN = "ɐ"


def build_word_splitter(config: dict) -> Callable[[str], list[str]]:
    """The normalizer and pre-tokenizer of a parsed ``tokenizer.json``, as one function.

    Beyond Latin, their outcome depends on the Unicode tables of the library that defines the file,
    so such text is split by that library. It is ten times slower, and is given no vocabulary.
    """
    normalizers = list(
        map(_build_normalizer, _get_steps(config["normalizer"], "normalizers"))
    )
    pattern = _get_word_pattern(_get_steps(config["pre_tokenizer"], "pretokenizers"))
    find_words = regex.compile(pattern).findall
    empty_vocab_config = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    fallback_tokenizer = tokenizers.Tokenizer.from_str(
        json.dumps(config | empty_vocab_config)
    )

    def split(text: str) -> list[str]:
        if not text.isascii() and max(text) >= _END_OF_LATIN:
            text = (
                fallback_tokenizer.normalizer.normalize_str(text)
                if normalizers
                else text
            )
            return [
                word
                for word, _ in fallback_tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]
        for normalize in normalizers:
            text = normalize(text)
        if text.isascii() and text.isprintable() and " " not in text:
            return find_words(text)
        byte_level_words = (
            word.encode().decode("latin-1") for word in find_words(text)
        )
        return [word.translate(_CHARACTER_OF_BYTE) for word in byte_level_words]

    return split


def _get_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC"}:
            return partial(unicodedata.normalize, "NFC")
        case {"type": "Lowercase"}:
            return str.lower
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return partial(regex.compile(r"\s+").sub, " ")
    raise ValueError(f"unsupported normalizer: {step}")


def _get_word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _DEFAULT_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
