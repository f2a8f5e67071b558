"""Licence detection by sentence matching (German, Manabe and Inoue, ASE 2010).

Text is split into sentences. Those containing legal keywords are normalised and replaced with the
tag of the known licence sentence they match, then ordered rules map the tag sequence to licences.
The scan is a single projection of built-in expressions and needs no shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

from smeltery.llm.license_catalog import (
    CATEGORIES,
    EQUIVALENTS,
    LEGAL_CUES,
    RULES,
    SENTENCE_PATTERNS,
)

# Leading comment markers, stripped so that blank lines inside comments are detected.
_COMMENT_MARKS = r"(?m)^[ \t]*+[#*/;%!-]++"
# A copyright line or licence declaration is a separate sentence, with or without a full stop.
_STATEMENT_LINE = r"(?im)^[ \t]*+((?:(?:copyright|©)[ (c)©]*+\d|spdx-|licen[sc]e:).*+)"
# Other sentences may span lines. They end at a blank line, or at punctuation that is not part of an
# abbreviation or a licence declaration.
_SENTENCE_END = r"(?i)[.!?:](?<!\bv\.|\bver\.|identifier:|licen[sc]e:)\s|\n[ \t\r]*+\n"


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, detected ``licenses``, strictest ``category`` and ``evidence``.

    Licences are distinct SPDX identifiers in order of appearance. The evidence lists the tag of
    every sentence with a legal keyword, or ``unknown`` if it is not in the catalogue. Text with no
    licence, including null or empty text, gets an empty licence array and a null category. Each row
    is scanned independently and in full, regardless of its id. Other columns are ignored.
    """
    keyword_pattern = f"(?i){LEGAL_CUES}"
    text = when(col("text").rlike(keyword_pattern), col("text")).otherwise("")
    text = regexp_replace(
        regexp_replace(text, _COMMENT_MARKS, ""), _STATEMENT_LINE, "\n$1\n"
    )
    legal_sentences = F.filter(
        split(text, _SENTENCE_END), lambda sentence: sentence.rlike(keyword_pattern)
    )
    tags = transform(
        transform(legal_sentences, _normalize_sentence), _classify_sentence
    )
    tag_sequences = documents.select("doc_id", array_join(tags, "").alias("sequence"))

    replacements = {pattern: f"[{spdx_id}]" for pattern, spdx_id in RULES.items()}
    spdx_ids = regexp_extract_all(
        _apply_replacements(col("sequence"), replacements), lit(r"\[(.+?)\]")
    )
    with_licenses = tag_sequences.withColumn("licenses", array_distinct(spdx_ids))
    licenses_str = array_join("licenses", " ")
    categories = (
        when(licenses_str.rlike(pattern), name) for name, pattern in CATEGORIES.items()
    )
    return with_licenses.select(
        "doc_id",
        "licenses",
        coalesce(*categories).alias("category"),
        regexp_extract_all("sequence", lit("<(.+?)>")).alias("evidence"),
    )


def _normalize_sentence(sentence: Column) -> Column:
    punctuation_rules = {r"(?<!\d)\.|\.(?!\d)": " ", r"[^a-z0-9.+©]+": " "}
    spelling_rules = {
        rf"\b{variant}\b": canonical for variant, canonical in EQUIVALENTS.items()
    }
    return trim(
        _apply_replacements(lower(sentence), punctuation_rules | spelling_rules)
    )


def _classify_sentence(sentence: Column) -> Column:
    def match_pattern(pattern: str, template: str) -> Column:
        whole_word_pattern = f"(?<![^ ])(?:{pattern})(?![^ ])"
        tag = regexp_replace(sentence, f"^.*?{whole_word_pattern}.*", template)
        return when(sentence.rlike(whole_word_pattern), tag)

    return coalesce(
        *map(match_pattern, SENTENCE_PATTERNS, SENTENCE_PATTERNS.values()),
        lit("<unknown>"),
    )


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, rule: regexp_replace(acc, *rule), replacements.items(), text
    )
