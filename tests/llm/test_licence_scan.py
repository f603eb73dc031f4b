import textwrap

from repotide.llm.licence_scan import run_licence_scan, scan_licences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    prose,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows

# Abridged standard clauses of the BSD and MIT licences. The copyright holder is fictitious.
BSD_GRANT = (
    "Copyright (c) 2020 Nobody. All rights reserved. Redistribution and use in source and binary forms, with or "
    "without modification, are permitted provided that the following conditions are met:"
)
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_ENDORSEMENT_CLAUSE = (
    "3. Neither the name of Nobody nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
AS_IS = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it. "
    "The above copyright notice and this permission notice shall be included in all copies of the Software."
)


def format_block_comment(*sentences):
    return textwrap.indent(textwrap.fill(" ".join(sentences), 37), " * ")


NOTICE_CASES = [
    (
        format_block_comment(
            BSD_GRANT,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            BSD_ENDORSEMENT_CLAUSE,
            AS_IS,
        ),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        format_block_comment(BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE, AS_IS),
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        format_block_comment(BSD_GRANT, BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE, AS_IS),
        ["Unrecognised"],
        "unrecognised",
    ),
    (
        format_block_comment(
            BSD_GRANT,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            "No redistribution for profit.",
            AS_IS,
        ),
        ["Unrecognised"],
        "unrecognised",
    ),
    (format_block_comment(MIT, AS_IS), ["MIT"], "permissive"),
    (
        format_block_comment(
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU",
            "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the",
            "License, or (at your option) any later version.",
        ),
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    ("Name: tool\nLicense: Apache-2.0", ["Apache-2.0"], "permissive"),
    (
        "RELEASED UNDER THE MIT LICENCE\nArt is licensed under CC BY-NC-SA 3.0",
        ["CC-BY-NC-SA-3.0", "MIT"],
        "restricted",
    ),
    ("Released under GPLv3. Released under GPLv3.", ["GPL-3.0"], "copyleft"),
    (
        f"{prose(1, 50_000)}\nAll rights\nreserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("Dedicated to the public domain.", ["Public-Domain"], "public_domain"),
    (
        "It is not licensed under the MIT License. She studied at MIT and lost her licence. <MIT>",
        [],
        "none",
    ),
]


def test_identifies_licence_from_sentence_sequence(spark):
    result = scan_licences(documents(spark, [text for text, *_ in NOTICE_CASES]))
    assert rows(result, "doc_id", "licences", "category") == [
        (i, *expected) for i, (_, *expected) in enumerate(NOTICE_CASES)
    ]
    expected_ids = [
        "COPYRIGHT",
        "RIGHTS_RESERVED",
        "BSD_GRANT",
        "BSD_SOURCE",
        "BSD_BINARY",
        "UNKNOWN",
        "AS_IS",
    ]
    assert rows(result.filter("doc_id = 3"), "sentence_ids") == [(expected_ids,)]


def test_detects_sample_licences_without_shuffle_or_python_udfs(spark, folder):
    notices = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "general public license, version 3",
        "MIT": "the mit license",
    }
    texts = load_sample_texts()
    result = run_licence_scan(spark, folder)
    expected = [
        (
            i,
            [
                licence
                for licence, notice in notices.items()
                if notice in texts[i].lower()
            ],
        )
        for i in sorted(texts)
    ]
    assert any(licences for _, licences in expected)
    assert rows(result, "doc_id", "licences") == expected
    assert_no_python_udfs(plan := get_executed_plan(result))
    assert "Exchange" not in plan


def test_supports_custom_rule_tables(spark):
    docs = documents(
        spark,
        [
            "House rule: share it. House rule: be kind!",
            "House rule: be kind, then share it.",
        ],
    )
    result = scan_licences(
        docs,
        [("SHARE", "share it"), ("KIND", "be kind")],
        [("House", "SHARE KIND")],
        ["house rule"],
    )
    assert rows(result, "doc_id", "licences", "category") == [
        (0, ["House"], "unrecognised"),
        (1, [], "none"),
    ]


def test_edge_case_rows_have_no_licence(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS))
    )
    assert rows(scan_licences(docs)) == [(None, [], [], "none")] * len(EDGE_CASE_TEXTS)
    assert rows(scan_licences(documents(spark, []))) == []
