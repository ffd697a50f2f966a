"""Test licence detection against hand-labelled notices."""

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from towerlake.llm import licences

BSD_CLAUSES = """\
 * Copyright (c) 2020 A. Author. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT_CLAUSE = " * 3. The author's name may not be used to endorse or promote products derived from this software.\n"
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be\nincluded in all copies. "
GPL_NOTICE = """# This program is free software: you can redistribute it and/or modify it under the terms of the
# GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License."""

EXPECTED_LICENCES = {
    BSD_CLAUSES: (["All-Rights-Reserved", "BSD-2-Clause"], "permissive"),
    BSD_CLAUSES
    + BSD_ENDORSEMENT_CLAUSE: (["All-Rights-Reserved", "BSD-3-Clause"], "permissive"),
    MIT_PERMISSION
    + MIT_NOTICE
    + 'THE SOFTWARE IS PROVIDED "AS IS".': (["MIT"], "permissive"),
    MIT_NOTICE + MIT_PERMISSION: ([], "unstated"),
    MIT_PERMISSION
    + "Military use needs another licence. "
    + MIT_NOTICE: ([], "unstated"),
    GPL_NOTICE: (["LGPL-3.0"], "copyleft"),
    "Some words\nThis work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "RELEASED UNDER THE MIT LICENCE! Licensed under CC BY-NC 4.0.": (
        ["CC-BY-NC", "MIT"],
        "restricted",
    ),
    "// SPDX-License-Identifier: MIT\nint main() {}": (["MIT"], "permissive"),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "This is not released under the MIT License. My driving licence expired.": (
        [],
        "unstated",
    ),
    "Filler. " * 30_000
    + "All rights reserved. " * 2: (["All-Rights-Reserved"], "reserved"),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], "unstated")),
}


def test_detects_licences_by_sentence_order_without_shuffle(spark, capsys):
    result = licences.find_licences(documents(spark, list(EXPECTED_LICENCES)))
    assert collect_by_doc_id(result, "licences", "usage") == dict(
        enumerate(EXPECTED_LICENCES.values())
    )
    assert collect_by_doc_id(result, "sentences")[4] == [
        "mit_permission",
        "unknown",
        "mit_notice",
    ]
    result.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_detects_short_notices_with_any_word_separator(spark):
    expected = {
        "Distributed\nunder the GNU GPL v3.": (["GPL-3.0"], "copyleft"),
        "Released\nunder CC BY-NC 4.0.": (["CC-BY-NC"], "restricted"),
        "#Released\r\n#under CC0.": (["CC0-1.0"], "permissive"),
        "Published\u00a0under CC BY-SA 4.0.": (["CC-BY-SA"], "copyleft"),
        "Not released\nunder CC0.": ([], "unstated"),
        "Released thunder CC0.": ([], "unstated"),
    }
    result = licences.find_licences(documents(spark, list(expected)))
    assert collect_by_doc_id(result, "licences", "usage") == dict(
        enumerate(expected.values())
    )


def test_supports_custom_sentences_and_rules(spark):
    sentences = [("ask", "ask first"), ("pay", "then pay")]
    rules = [("House", "restricted", "ask pay?")]
    docs = documents(
        spark, ["Ask first. Then pay.", "Then pay.", "Then pay."], [1, 2, 2]
    )
    result = licences.find_licences(docs, sentences, rules, legal_words=["ask", "pay"])
    assert (collect_by_doc_id(result, "licences"), result.count()) == (
        {1: ["House"], 2: []},
        3,
    )
