"""Tests for license detection. The notices are synthetic test data and do not license anything."""

from pathlib import Path

import pytest

from plylake.llm import licenses, queries
from plylake.llm.license_catalog import LICENSE_RULES, SENTENCE_PATTERNS
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import rows, read_rows

BSD_GRANT = """ * Copyright (c) 2020 Example. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary\n *    form must reproduce the above copyright notice.\n"
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
GPL_HEADER = """# This program is free software; you can redistribute it and/or modify it under
# the terms of the GNU General Public License as published by the Free Software
# Foundation; either version 2 of the License, or (at your option) any later version."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of it.

The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS"."""
SPDX_PREFIX = "// SPDX-License-Identifier:"
LONG_TEXT = random_text(200_000, 1).replace("a ", ". ")

CASES = [
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ("BSD-3-Clause",),
        "permissive",
    ),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
        ("BSD-2-Clause",),
        "permissive",
    ),
    (
        BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        ("All-Rights-Reserved",),
        "reserved",
    ),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + "One. Two. Three. " + BSD_BINARY_CLAUSE,
        ("All-Rights-Reserved",),
        "reserved",
    ),
    (GPL_HEADER, ("GPL-2.0-or-later",), "copyleft"),
    (MIT, ("MIT",), "permissive"),
    (
        "// SPDX-License-Identifier: LGPL-2.1-or-later",
        ("LGPL-2.1-or-later",),
        "copyleft",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("MPL-2.0",),
        "copyleft",
    ),
    ("LICENCED UNDER THE APACHE LICENCE, VERSION 2.0", ("Apache-2.0",), "permissive"),
    (
        "Available under CC BY-SA 4.0. Licensed under CC BY.",
        ("CC-BY-SA", "CC-BY"),
        "copyleft",
    ),
    (
        "See https://creativecommons.org/licenses/by-nc-nd/4.0/",
        ("CC-BY-NC-ND",),
        "restricted",
    ),
    (
        "Released under CC0. Tous droits réservés.",
        ("CC0-1.0", "All-Rights-Reserved"),
        "reserved",
    ),
    ("This is not licensed under the MIT License.", (), "unknown"),
    ("Licensed under the Friendly Wombat Terms.", (), "unknown"),
    ("This was never released under the MIT License.", (), "none"),
    ("It hasn't been released into the public domain.", (), "none"),
    (
        f"{SPDX_PREFIX} Apache-2.0 AND GPL-2.0-only",
        ("Apache-2.0", "GPL-2.0-only"),
        "copyleft",
    ),
    (
        f"{SPDX_PREFIX} GPL-2.0+ OR MIT\nthis and BSD-2-Clause",
        ("GPL-2.0-or-later", "MIT"),
        "permissive",
    ),
    (
        f"{SPDX_PREFIX} (MIT OR ISC) AND (MPL-2.0)",
        ("MIT", "ISC", "MPL-2.0"),
        "copyleft",
    ),
    (f"{SPDX_PREFIX} Wombat-1.0", (), "unknown"),
    (MIT.partition("\n")[0], (), "unknown"),
    ("A licensed plumber went to MIT and read about the Apache.", (), "none"),
    (f"{LONG_TEXT}\nReleased under the MIT License", ("MIT",), "permissive"),
    (None, (), "none"),
    ("", (), "none"),
]


def test_classifies_notices_near_misses_and_edge_case_rows(spark):
    docs = [*enumerate(text for text, *_ in CASES), (5, MIT), (None, MIT)]
    actual = licenses.scan_licenses(
        with_conflicting_columns(documents(spark, docs))
    ).toArrow()
    expected = [(doc_id, *result) for doc_id, (_, *result) in enumerate(CASES)]
    expected += [(5, ("MIT",), "permissive"), (None, ("MIT",), "permissive")]
    assert rows(actual, "doc_id", "licenses", "category") == rows(expected)
    assert dict(rows(actual, "doc_id", "sentences"))[5] == (
        "mit_grant",
        "mit_notice",
        "as_is",
    )


def test_detects_full_license_texts(spark):
    license_dir = Path("/usr/share/common-licenses")
    spdx_ids = {"Artistic": "Artistic-1.0", "BSD": "BSD-3-Clause"}
    spdx_ids |= {x: x for x in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")}
    spdx_ids |= {x: f"{x}-only" for x in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")}
    spdx_ids |= {
        x: f"{x}.0-only" for x in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    if not all((license_dir / filename).exists() for filename in spdx_ids):
        pytest.skip("This system has no copies of the licences.")
    docs_df = documents(
        spark, [(license_dir / filename).read_text() for filename in spdx_ids]
    )
    actual = rows(licenses.scan_licenses(docs_df), "doc_id", "licenses")
    assert [detected for _, detected in actual] == [
        (spdx_id,) for spdx_id in spdx_ids.values()
    ]


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name for rule in LICENSE_RULES for name in rule.sentences + rule.absorbs
    } <= SENTENCE_PATTERNS.keys()


def test_query_detects_every_license_notice(spark, medium_dir):
    license_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "All rights reserved.": "All-Rights-Reserved",
    }
    licenses_by_id = dict(
        rows(queries.license_scan(spark, medium_dir), "doc_id", "licenses")
    )
    for row in read_rows(medium_dir, "documents"):
        expected = {
            name
            for notice, name in license_by_notice.items()
            if notice in " ".join(row["text"].split())
        }
        assert set(filter(None, licenses_by_id[row["doc_id"]].split(","))) == expected
    assert set(license_by_notice.values()) <= set(licenses_by_id.values())
