"""Recognise licence notices sentence by sentence (after German, Manabe and Inoue, 2010), in DataFrame functions.

Each sentence containing a licence keyword is normalised and mapped to the identifier of a known licence sentence. A
document's identifiers, in order, are then matched against a list of rules. Each rule consumes the sentences it
matches, so a longer licence that is listed first is not mistaken for a shorter one that it contains.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from towerlake.llm import frames

_LICENSED_UNDER_PATTERN = r"(licensed|released|distributed|available|published|provided) under (the terms of )?(the |an? )?"
_SPDX_PREFIX = "spdx license identifier "
_FREE_SOFTWARE_PREFIX = (
    "you can redistribute it and or modify it under the terms of the "
)


def _grant_pattern(name: str, spdx: str) -> str:
    return rf"({_LICENSED_UNDER_PATTERN}|{_FREE_SOFTWARE_PREFIX})({name})|{_SPDX_PREFIX}{spdx}"


def _gnu_pattern(name: str, abbrev: str, version: str) -> str:
    publisher = "( as published by the free software foundation)?( either)?"
    return _grant_pattern(
        rf"(gnu )?({name} public license{publisher}|{abbrev}) ?(version |v)?{version}",
        f"{abbrev} {version}",
    )


def _creative_commons_pattern(terms: str, abbrev: str) -> str:
    return _grant_pattern(
        f"creative commons attribution{terms}|cc by{abbrev}", f"cc by{abbrev}"
    )


# (identifier, pattern) for each known sentence, in normalised form. The first matching pattern takes precedence.
SENTENCE_PATTERNS = (
    ("denial", rf"(not|never|no longer) {_LICENSED_UNDER_PATTERN}\w+"),
    (
        "apache_2",
        _grant_pattern(r"apache (software )?(license )?(version |v)?2", "apache 2"),
    ),
    ("mit", _grant_pattern("(mit|expat) license|mit$", "mit$")),
    ("agpl_3", _gnu_pattern("affero general", "agpl", "3")),
    ("lgpl_3", _gnu_pattern("lesser general", "lgpl", "3")),
    ("lgpl_2_1", _gnu_pattern("lesser general", "lgpl", "2 1")),
    ("gpl_3", _gnu_pattern("general", "gpl", "3")),
    ("gpl_2", _gnu_pattern("general", "gpl", "2")),
    ("mpl_2", _grant_pattern("mozilla public license (version |v ?)?2", "mpl 2")),
    (
        "mpl_2_form",
        "source code form is subject to the terms of the mozilla public license v 2",
    ),
    (
        "bsd_3",
        _grant_pattern(
            "(bsd 3 clause|3 clause bsd|new bsd|modified bsd)", "bsd 3 clause"
        ),
    ),
    (
        "bsd_2",
        _grant_pattern("(bsd 2 clause|2 clause bsd|simplified bsd)", "bsd 2 clause"),
    ),
    ("isc", _grant_pattern("isc license", "isc")),
    (
        "cc_by_nc_sa",
        _creative_commons_pattern(" non ?commercial share ?alike", " nc sa"),
    ),
    (
        "cc_by_nc_nd",
        _creative_commons_pattern(r" non ?commercial no ?deriv\w+", " nc nd"),
    ),
    ("cc_by_nc", _creative_commons_pattern(" non ?commercial", " nc")),
    ("cc_by_nd", _creative_commons_pattern(r" no ?deriv\w+", " nd")),
    ("cc_by_sa", _creative_commons_pattern(" share ?alike", " sa")),
    ("cc_by", _creative_commons_pattern("", "")),
    ("cc_0", _grant_pattern("cc0|creative commons (cc0|zero)", "cc0")),
    ("unlicense", "free and unencumbered software released into the public domain"),
    ("public_domain", "(released|placed|dedicated) (in|into|to) the public domain"),
    (
        "mit_permission",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit_notice",
        "copyright notice and this permission notice shall be included in all copies",
    ),
    (
        "isc_permission",
        "permission to use copy modify and (or )?distribute this software for any purpose",
    ),
    (
        "bsd_permission",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd_source",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "bsd_binary",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd_advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd_endorsement",
        "be used to endorse or promote products derived from this software",
    ),
    ("as_is", r"software is provided (by (\w+ ){1,12})?as is"),
    ("rights_reserved", "all rights reserved"),
)

# (licence, usage category, sequence of sentence identifiers to match); "?" marks an optional sentence.
RULES = (
    (
        "BSD-4-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement as_is?",
    ),
    (
        "BSD-3-Clause",
        "permissive",
        "bsd_permission bsd_source bsd_binary bsd_endorsement as_is?",
    ),
    ("BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary as_is?"),
    ("MIT", "permissive", "mit_permission mit_notice as_is?"),
    ("MIT-0", "permissive", "mit_permission as_is"),
    ("ISC", "permissive", "isc_permission as_is"),
    ("Apache-2.0", "permissive", "apache_2"),
    ("BSD-3-Clause", "permissive", "bsd_3"),
    ("BSD-2-Clause", "permissive", "bsd_2"),
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc"),
    ("AGPL-3.0", "copyleft", "agpl_3"),
    ("LGPL-3.0", "copyleft", "lgpl_3"),
    ("LGPL-2.1", "copyleft", "lgpl_2_1"),
    ("GPL-3.0", "copyleft", "gpl_3"),
    ("GPL-2.0", "copyleft", "gpl_2"),
    ("MPL-2.0", "copyleft", "mpl_2"),
    ("MPL-2.0", "copyleft", "mpl_2_form"),
    ("CC-BY-NC-SA", "restricted", "cc_by_nc_sa"),
    ("CC-BY-NC-ND", "restricted", "cc_by_nc_nd"),
    ("CC-BY-NC", "restricted", "cc_by_nc"),
    ("CC-BY-ND", "restricted", "cc_by_nd"),
    ("CC-BY-SA", "copyleft", "cc_by_sa"),
    ("CC-BY", "permissive", "cc_by"),
    ("CC0-1.0", "permissive", "cc_0"),
    ("Unlicense", "permissive", "unlicense"),
    ("Public-Domain", "permissive", "public_domain"),
    ("All-Rights-Reserved", "reserved", "rights_reserved"),
)

# Strictest first. Open licences often begin with "all rights reserved", so that applies only if nothing else matches.
USAGE_CATEGORIES = ("restricted", "copyleft", "permissive", "reserved")
# Every known sentence contains one of these. They are matched before normalisation, so they must be letters only.
LICENCE_KEYWORDS = (
    "licen",
    "rights",
    "permission",
    "redistribution",
    "software",
    "domain",
    "under",
)

_UNKNOWN = "unknown"
# For lower-cased text. "v." abbreviates "version"; "are met:" opens a list of clauses; an SPDX tag ends at the newline.
_SENTENCE_END_PATTERN = (
    r"(?<! v\.)(?<=[.!?])\s|(?<=met:)\s|\n[\s#*/]*?\n|\n(?<=-identifier:.{1,80}\n)"
)


def find_licences(
    docs: DataFrame,
    sentence_patterns: Sequence[tuple[str, str]] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str, str]] = RULES,
    legal_words: Sequence[str] = LICENCE_KEYWORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, recognised ``sentences``, matched ``licences`` and strictest ``usage`` category.

    A sentence ends at a full stop, question mark or exclamation mark followed by whitespace, or at an empty line, so
    wrapped and commented notices match across lines. Sentences are normalised to lower-cased letters and digits.
    An unrecognised sentence that mentions a licence is labelled ``unknown`` and breaks a rule's sequence. If no licence
    matches, as in a null or empty text, the list is empty and the usage is ``unstated``. There is no shuffle:
    every row is processed independently, including duplicates and long texts. Other columns are ignored.
    """

    def has_keyword(text: Column) -> Column:
        return exists(lit(list(legal_words)), lambda word: text.contains(word))

    def classify_sentence(sentence: Column) -> Column:
        matches = (
            when(sentence.rlike(rf"\b({pattern})\b"), name)
            for name, pattern in sentence_patterns
        )
        return coalesce(*matches, when(sentence.contains("license"), _UNKNOWN))

    def extract_sentence_ids(text: Column) -> Column:
        candidates = F.filter(split(text, _SENTENCE_END_PATTERN), has_keyword)
        return array_compact(
            transform(transform(candidates, _normalise), classify_sentence)
        )

    # Filtering a one-element array skips texts without any licence keyword before they are split.
    sentence_ids = flatten(
        transform(F.filter(array(lower("text")), has_keyword), extract_sentence_ids)
    )
    classified = frames.select_texts(docs).select(
        "doc_id", sentence_ids.alias("sentences")
    )
    matched = classified.withColumn("rules", _match_rules(col("sentences"), rules))
    strictest_usage = coalesce(
        *(
            when(array_contains("rules.usage", usage), usage)
            for usage in USAGE_CATEGORIES
        )
    )
    return matched.select(
        "doc_id",
        "sentences",
        sort_array(array_distinct("rules.licence")).alias("licences"),
        coalesce(strictest_usage, lit("unstated")).alias("usage"),
    )


def _normalise(sentence: Column) -> Column:
    words = trim(regexp_replace(sentence, "[^a-z0-9]+", " "))
    return replace(words, lit("licence"), lit("license"))


def _match_rules(sentence_ids: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Return the matching rules, applying each in order to the sentences not consumed by earlier rules."""

    def compile_rule(licence: str, usage: str, id_sequence: str) -> Column:
        pattern = re.sub(r"(\w+)(\??) ?", r"(<\1>)\2", id_sequence)
        return struct(
            lit(licence).alias("licence"),
            lit(usage).alias("usage"),
            lit(pattern).alias("pattern"),
        )

    def make_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("rest"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        next_state = make_state(
            regexp_replace(acc.rest, rule.pattern, "<>"),
            array_append(acc.matched, rule),
        )
        return when(regexp_like(acc.rest, rule.pattern), next_state).otherwise(acc)

    no_matches = array().cast(
        "array<struct<licence:string,usage:string,pattern:string>>"
    )
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    compiled_rules = array(*(compile_rule(*fields) for fields in rules))
    matched = aggregate(
        compiled_rules,
        make_state(sequence, no_matches),
        apply_rule,
        lambda acc: acc.matched,
    )
    return when(size(sentence_ids) > 0, matched).otherwise(no_matches)
