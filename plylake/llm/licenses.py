"""Detect license notices in documents by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalized and mapped to the identifiers of the known
sentences they contain. Ordered rules are then matched against the identifier sequence. Everything
is built from column expressions, so it runs in a single scan with no shuffle and no Python UDFs.
"""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plylake.llm.frames import let
from plylake.llm.license_catalog import (
    CATEGORIES,
    KEYWORDS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from plylake.relational import with_pushdown_barrier

# Notices can wrap at any word, so a single newline does not end a sentence. Nor does the period in "v. 2".
_SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[ \t\r#*/;-]*+\n"
_OTHER, _UNKNOWN = "other", "unknown"
_GRANT_PATTERN = " (?:licensed under|spdx license identifier|is hereby granted|terms of this license) "
_SPDX_OPERATOR_PATTERN = r"[ \t]{}[ \t(](?<=spdx-license-identifier:.{{0,500}})"
# Allow up to two unrecognized sentences, such as clause numbers, between a rule's sentences.
_SENTENCE_GAP_PATTERN = f"(?: (?:{_OTHER}|{_UNKNOWN})){{0,2}} "


def _has_keyword(lower_text: Column) -> Column:
    return functools.reduce(operator.or_, map(lower_text.contains, KEYWORDS))


def _split_spdx_terms(lower_text: Column) -> Column:
    """Rewrite SPDX expressions so that each license and each OR operator is a separate sentence."""
    split_text = F.regexp_replace(
        lower_text, _SPDX_OPERATOR_PATTERN.format("and"), ". spdx-license-identifier: "
    )
    or_replacement = ". spdx license alternative. spdx-license-identifier: "
    split_text = F.regexp_replace(
        split_text, _SPDX_OPERATOR_PATTERN.format("or"), or_replacement
    )
    return F.when(lower_text.contains("spdx-"), split_text).otherwise(lower_text)


def _normalize_sentence(sentence: Column) -> Column:
    normalized = F.regexp_replace(
        F.regexp_replace(sentence, "licenc", "licens"), "©", " copyright "
    )
    normalized = F.regexp_replace(normalized, r"(gpl[^ ]{0,4}[0-9])\+", "$1 or later ")
    return F.regexp_replace(
        F.concat(F.lit(" "), normalized, F.lit(" ")), "[^a-z0-9]+", " "
    )


def _match_known_sentences(sentence: Column) -> Column:
    """Return the identifiers of the patterns that match a normalized sentence, ordered by position."""
    positions = [
        F.struct(
            F.regexp_instr(sentence, F.lit(f" (?:{pattern}) ")).alias("at"), F.lit(name)
        )
        for name, pattern in SENTENCE_PATTERNS.items()
    ]
    matched_ids = F.sort_array(
        F.filter(F.array(*positions), lambda position: position["at"] > 0)
    )["col2"]
    fallback = F.array(
        F.when(sentence.rlike(_GRANT_PATTERN), _UNKNOWN).otherwise(_OTHER)
    )
    return let(
        matched_ids, lambda ids: F.when(F.size(ids) > 0, ids).otherwise(fallback)
    )


def extract_sentence_identifiers(text: Column | str) -> Column:
    """Return the identifiers of a text's sentences, or an empty array if it has no license keyword.

    A sentence that is not in the catalog maps to "unknown" if it grants a license, otherwise "other".
    """

    def classify_sentence(sentence: Column) -> Column:
        matched_ids = let(_normalize_sentence(sentence), _match_known_sentences)
        return F.when(_has_keyword(sentence), matched_ids).otherwise(
            F.array(F.lit(_OTHER))
        )

    def classify_sentences(lower_text: Column) -> Column:
        ids = F.flatten(
            F.transform(
                F.split(_split_spdx_terms(lower_text), _SENTENCE_END_PATTERN),
                classify_sentence,
            )
        )
        return F.when(_has_keyword(lower_text), ids).otherwise(F.array())

    return let(F.lower(text), classify_sentences)


def match_licenses(
    identifiers: Column, rules: Sequence[LicenseRule] = LICENSE_RULES
) -> Column:
    """Return the licenses matched by the rules, in text order, as arrays of alternatives.

    "All rights reserved" immediately before a license is treated as part of its copyright line and
    is not reported.
    """
    sequence = F.concat(F.lit(" "), F.array_join(identifiers, " "), F.lit(" "))
    for rule in rules:
        pattern = f"(?: copyright{_SENTENCE_GAP_PATTERN}rights_reserved)? {_SENTENCE_GAP_PATTERN.join(rule.sentences)}(?= )"
        if rule.absorbs:
            pattern += f"(?: (?:{'|'.join((_OTHER, _UNKNOWN, *rule.absorbs))})(?= ))*+"
        sequence = F.regexp_replace(sequence, pattern, f" <{rule.license}>")
    sequence = F.regexp_replace(sequence, "> spdx_or <", " ")
    matches = F.transform(
        F.regexp_extract_all(sequence, F.lit("<(.+?)>")), lambda x: F.split(x, " ")
    )
    return F.when(F.size(identifiers) > 0, matches).otherwise(F.array())


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] = LICENSE_RULES
) -> DataFrame:
    """Detect licenses and return (doc_id, licenses, category, sentences) for every row.

    category is that of the most restrictive license; for licenses joined by an SPDX OR, the least
    restrictive alternative is used. It is "unknown" if the text grants a license that no rule
    matches, and "none" if there is no notice, including for null or empty text. sentences lists the
    recognized identifiers as evidence. Duplicate rows and rows with a null doc_id each get a result.
    """
    identifiers = F.col("identifiers")
    license_ranks = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    rank_map = F.map_from_arrays(
        F.lit(list(license_ranks)), F.lit(list(license_ranks.values()))
    )
    effective_ranks = F.transform(
        "choices", lambda xs: F.array_max(F.transform(xs, lambda x: rank_map[x]))
    )
    has_grant = F.exists(
        identifiers, lambda name: name.rlike(f"{_UNKNOWN}|_grant|_title")
    )
    category = F.coalesce(
        F.get(F.lit(list(CATEGORIES)), F.array_min(effective_ranks)),
        F.when(has_grant, _UNKNOWN).otherwise("none"),
    )
    matches = let(identifiers, lambda ids: match_licenses(ids, rules))
    return (
        docs.select(
            "doc_id",
            with_pushdown_barrier(extract_sentence_identifiers("text")).alias(
                "identifiers"
            ),
        )
        .withColumn("choices", with_pushdown_barrier(matches))
        .select(
            "doc_id",
            F.array_distinct(F.flatten("choices")).alias("licenses"),
            category.alias("category"),
            F.array_remove(identifiers, _OTHER).alias("sentences"),
        )
    )
