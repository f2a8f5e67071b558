"""Tests for license detection by phrase matching. All notices are synthetic."""

import textwrap

import pytest

from smeltery.llm import queries
from smeltery.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_multiset, read_dataset_rows, collect_rows

WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software,"
    " to deal in the Software without restriction, subject to the following conditions:"
)
MIT_CONDITION = (
    "The above copyright notice and this permission notice shall be included in all copies or"
    " substantial portions of the Software."
)
BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. All advertising materials mentioning features or use of this software must display the"
    " following acknowledgement: This product includes software developed by Example.",
    "4. Neither the name of Example nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission.",
]
APACHE = [
    "2. Grant of Copyright License. Each Contributor hereby grants to You a perpetual, worldwide"
    " copyright license to reproduce the Work.",
    "3. Grant of Patent License. Each Contributor hereby grants to You a perpetual, worldwide"
    " patent license to make the Work.",
    "You must give any other recipients of the Work or Derivative Works a copy of this License.",
]
PSF = [
    "1. This LICENSE AGREEMENT is between the Python Software Foundation and the Individual.",
    "2. PSF hereby grants Licensee a nonexclusive, royalty-free license.",
    "It can be combined with other software that is released under the GPL.",
    "Some material was previously distributed under the GNU General Public License.",
]


def make_license_header(*sentences: str, mark: str = " * ") -> str:
    wrapped = textwrap.wrap(" ".join(sentences), 60)
    lines = ["Copyright (c) 2020 Example Ltd", "All rights reserved.", "", *wrapped]
    return "\n".join(mark + line for line in lines) + "\n\nint main() {}"


def make_gnu_header(name: str, version: str) -> str:
    return make_license_header(
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        f" the GNU {name} Public License as published by the Free Software Foundation{version}.",
        mark="# ",
    )


CASES = {
    make_license_header(MIT_GRANT, MIT_CONDITION, WARRANTY_DISCLAIMER): (
        ["MIT"],
        "permissive",
    ),
    make_license_header(*BSD[:3], WARRANTY_DISCLAIMER, mark="// "): (
        ["BSD-2-Clause"],
        "permissive",
    ),
    make_license_header(*BSD[:3], BSD[4], WARRANTY_DISCLAIMER): (
        ["BSD-3-Clause"],
        "permissive",
    ),
    make_license_header(*BSD, WARRANTY_DISCLAIMER): (["BSD-4-Clause"], "permissive"),
    make_license_header(MIT_CONDITION, MIT_GRANT, WARRANTY_DISCLAIMER): (
        ["LicenseRef-Altered"],
        "review",
    ),
    make_license_header(
        MIT_GRANT, MIT_CONDITION, "This license ends in May.", WARRANTY_DISCLAIMER
    ): (
        ["LicenseRef-Altered"],
        "review",
    ),
    make_license_header(
        *BSD[:3], BSD[4], "5. Selling it needs written permission.", WARRANTY_DISCLAIMER
    ): (
        ["LicenseRef-Altered"],
        "review",
    ),
    make_license_header(*APACHE): (["Apache-2.0"], "permissive"),
    make_license_header(APACHE[0], APACHE[2]): (["LicenseRef-Altered"], "review"),
    make_license_header(*PSF): (["PSF-2.0"], "permissive"),
    make_gnu_header(
        "General",
        ", either version 3 of the License, or (at your option) any later version",
    ): (
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    make_gnu_header("Lesser General", "; version 2.1"): (["LGPL-2.1-only"], "copyleft"),
    make_gnu_header("Affero General", ""): (["LicenseRef-AGPL"], "copyleft"),
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
    " except in compliance with the License.": (["Apache-2.0"], "permissive"),
    "This form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: Apache-2.0 OR MIT\nfn main": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "# SPDX-License-Identifier: GPL-2.0+\n": (["GPL-2.0-or-later"], "copyleft"),
    "Name: thing\nLicense: BSD-3-Clause\nVersion: 4": (["BSD-3-Clause"], "permissive"),
    "RELEASED UNDER THE MIT LICENCE. Parts are distributed under GPLv2. Released under MIT.": (
        ["MIT", "GPL-2.0-only"],
        "copyleft",
    ),
    "It is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": (
        ["CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "This version of the GNU Lesser General Public License incorporates the terms and conditions"
    " of version 3 of the GNU General Public License.": (["LGPL-3.0-only"], "copyleft"),
    "Permission is granted to copy, distribute and/or modify this document under the terms of the"
    " GNU Free Documentation License, Version 1.3 or any later version.": (
        ["GFDL-1.3-or-later"],
        "copyleft",
    ),
    "Released under the Artistic License 2.0.": (["Artistic-2.0"], "copyleft"),
    "SPDX-License-Identifier: CDDL-1.1 OR EUPL-1.2": (
        ["CDDL-1.1", "EUPL-1.2"],
        "copyleft",
    ),
    "Dual MIT/BSD license": (["MIT", "LicenseRef-BSD"], "permissive"),
    "See https://creativecommons.org/licenses/by-sa/4.0/ for more.": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "https://creativecommons.org/publicdomain/zero/1.0/": (
        ["CC0-1.0"],
        "public domain",
    ),
    "Terms: http://opensource.org/licenses/MIT": (["MIT"], "permissive"),
    "All other files are licensed under the ISC license.": (["ISC"], "permissive"),
    "Text is available under CC BY 3.0 unless noted.": (["CC-BY-3.0"], "permissive"),
    "This is free and unencumbered software released into the public domain.": (
        ["Unlicense"],
        "public domain",
    ),
    "© 2021 Example. All Rights Reserved": (
        ["LicenseRef-AllRightsReserved"],
        "reserved",
    ),
    f"{generate_text(1, 100_000)}\nReleased under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "This file is not licensed under the MIT License.": ([], None),
    "They studied at MIT, and lost their driving license.": ([], None),
    "Bail was provided under mitigating circumstances, with all rights.": ([], None),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], None)),
}


@pytest.fixture(scope="module")
def scanned(spark) -> dict:
    rows = collect_rows(scan_licenses(documents(spark, list(enumerate(CASES)))))
    return {doc_id: rest for doc_id, *rest in rows}


@pytest.mark.parametrize("number, wanted", list(enumerate(CASES.values())))
def test_detects_licenses_and_category(scanned, number, wanted):
    assert tuple(scanned[number][:2]) == wanted, scanned[number]


def test_evidence_lists_matched_phrases_in_order(scanned):
    assert scanned[0][2] == [
        "copyright",
        "rights-reserved",
        "mit-grant",
        "mit-condition",
        "as-is",
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(None, "Released under the ISC license.")] * 2
    result_df = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "licenses[0]"
    )
    assert to_multiset(result_df) == {(None, "ISC"): 2}
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_query_detects_all_notices_without_false_positives(spark, medium):
    notices = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "LicenseRef-AllRightsReserved",
    }
    expected = {
        row[0]: [spdx_id for notice, spdx_id in notices.items() if notice in row[1]]
        for row in read_dataset_rows(medium, "documents")
    }
    assert any(expected.values())
    result_df = queries.document_licenses(spark, medium).select("doc_id", "licenses")
    assert dict(collect_rows(result_df)) == expected
