"""Tests for license template matching and directory-based inheritance. The files and notices are synthetic.

Only ``license_texts`` holds verbatim copies of real licenses.
"""

import math
import textwrap
from collections import Counter
from pathlib import Path

from offerlens.llm.license_templates import ALL_RIGHTS_RESERVED
from offerlens.llm.licenses import UNKNOWN_LICENSE, match_templates, scan_licenses
from tests.llm.samples import prose, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan

MIT = """Copyright (c) 2020 Some One

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software."""
APACHE = "Apache License\nVersion 2.0, January 2004"
GPL_LINE = "This work is licensed under the GNU General Public License, version 3."
GPL_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
print(1)"""
BSD_PARAGRAPHS = [
    "Copyright 2020, Example Inc. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:",
    "* Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "* Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT OWNER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING "
    "IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
]


def files(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "doc_id long, repo string, path string, text string"
        ).coalesce(2)
    )


def wrap_paragraphs(paragraphs, line_format="{}"):
    text = "\n\n".join(textwrap.fill(paragraph, 64) for paragraph in paragraphs)
    return "\n".join(map(line_format.format, text.split("\n")))


def assert_licenses(spark, cases, templates=None):
    rows = [
        (doc_id, str(doc_id), path, text)
        for doc_id, (path, text, _) in enumerate(cases)
    ]
    result = scan_licenses(files(spark, rows), templates).select("path", "license")
    assert dict(result.collect()) == {path: license_id for path, _, license_id in cases}


def test_matches_line_wrapped_notices_in_full(spark):
    code = prose(3, 2000)
    bsd_2_clause = BSD_PARAGRAPHS[:4] + BSD_PARAGRAPHS[5:]
    cases = [
        (
            "slashes",
            f"{wrap_paragraphs(BSD_PARAGRAPHS, '// {}')}\n{code}",
            "BSD-3-Clause",
        ),
        (
            "hashes",
            f"{code}\n{wrap_paragraphs(BSD_PARAGRAPHS, '# {}')}".replace("\n", "\r\n"),
            "BSD-3-Clause",
        ),
        (
            "stars",
            f"/*\n{wrap_paragraphs(BSD_PARAGRAPHS, ' * {}')}\n */\n{code}",
            "BSD-3-Clause",
        ),
        (
            "box",
            f"{wrap_paragraphs(BSD_PARAGRAPHS, '/* {:64} */')}\n{code}",
            "BSD-3-Clause",
        ),
        (
            "plain",
            f"{code}\n\n{wrap_paragraphs(BSD_PARAGRAPHS)}\n\n{code}",
            "BSD-3-Clause",
        ),
        ("two", f"{wrap_paragraphs(bsd_2_clause, '// {}')}\n{code}", "BSD-2-Clause"),
        (
            "sentence",
            f"{code}. Licensed under the GNU General Public License,\nversion 3. Then {code}",
            "GPL-3.0",
        ),
        (
            "long",
            "// x\n" * 30_000 + "// SPDX-License-Identifier: MIT\n" + "x\n" * 30_000,
            "MIT",
        ),
    ]
    assert_licenses(spark, cases)


def test_detects_version_of_full_license_files(spark):
    texts = {
        name: (Path(__file__).parent / "license_texts" / name).read_text()
        for name in ("GPL-2", "GPL-3")
    }
    cases = [(f"{name}/COPYING", text, f"{name}.0") for name, text in texts.items()]
    # Frequent mentions lower the IDF of the license name, so the date in its title outweighs the name.
    cases += [
        (str(seed), f"{prose(seed, 40)}\n{GPL_LINE}", "GPL-3.0") for seed in range(500)
    ]
    assert_licenses(spark, cases)


def test_locates_notices_using_custom_templates(spark):
    template = "Do whatever you like with this stuff, and if we meet some day, buy me a cup of tea in return."
    cases = [
        ("a", f"{wrap_paragraphs([template], '# {}')}\n{prose(3, 500)}", "Teaware"),
        ("b", prose(3, 500), None),
    ]
    assert_licenses(spark, cases, [("Teaware", template)])


def test_files_use_declared_license_or_inherit_nearest(spark):
    def make_header_case(path, text, license_id):
        return "r", path, text, license_id, "header", path

    cases = [
        ("r", "LICENSE", MIT, "MIT", "license_file", "LICENSE"),
        ("r", "a/b/c.py", "print(1)", "MIT", "inherited", "LICENSE"),
        ("r", "a/license.py", None, "MIT", "inherited", "LICENSE"),
        (
            "r",
            "lib/COPYING.txt",
            APACHE,
            "Apache-2.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        ("r", "lib/LICENSE", "", UNKNOWN_LICENSE, "license_file", "lib/LICENSE"),
        ("r", "./lib//deep/x.c", "", "Apache-2.0", "inherited", "lib/COPYING.txt"),
        (
            "r",
            "library/x.c",
            "She lost her driving licence and her rights.",
            "MIT",
            "inherited",
            "LICENSE",
        ),
        (
            "r",
            "own/Licence.md",
            prose(2, 30_000),
            UNKNOWN_LICENSE,
            "license_file",
            "own/Licence.md",
        ),
        ("r", "own/x", "x", UNKNOWN_LICENSE, "inherited", "own/Licence.md"),
        make_header_case("lib/gpl.py", GPL_HEADER, "GPL-2.0"),
        make_header_case("1", f"{prose(1, 30_000)}\n{GPL_LINE}", "GPL-3.0"),
        make_header_case(
            "2", "// SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"
        ),
        make_header_case(
            "3", "Text. Licensed under CC BY-NC 4.0. More text.", "CC-BY-NC-4.0"
        ),
        make_header_case(
            "4",
            "Copyright 2020 Us. All rights reserved.\nReleased under the MIT License.",
            "MIT",
        ),
        make_header_case("5", "All rights reserved.", ALL_RIGHTS_RESERVED),
        make_header_case(None, "Licensed under LGPLv2.1", "LGPL-2.1"),
        ("other", "a/x", "x", None, None, None),
        (None, "a/x", "x", None, None, None),
        ("r", None, "x", None, None, None),
    ]
    rows = [(i or None, *case) for i, case in enumerate(cases)]
    rows += rows[:2]
    result = scan_licenses(files(spark, [row[:4] for row in rows]))
    assert_same_rows(result.drop("similarity"), [(*row[:3], *row[4:]) for row in rows])
    assert "Python" not in get_physical_plan(result)


def test_similarity_matches_dense_tfidf_and_ties_break_by_license_id(spark):
    templates = [
        ("B", "red green red"),
        ("A", "red green red"),
        ("C", "blue green sky"),
    ]
    passages = ["green red", "blue blue sky high", "nothing shared"]
    texts = [text for _, text in templates] + passages
    term_freqs = [
        Counter([*text.split(), *zip(text.split(), text.split()[1:])]) for text in texts
    ]
    idf = {
        term: 1 + math.log(7 / (1 + n))
        for term, n in Counter(term for tf in term_freqs for term in tf).items()
    }
    vectors = [
        {term: (1 + math.log(n)) * idf[term] for term, n in tf.items()}
        for tf in term_freqs
    ]

    def cosine(i, j):
        a, b = vectors[i], vectors[j]
        return (
            sum(a[term] * b.get(term, 0) for term in a)
            / math.hypot(*a.values())
            / math.hypot(*b.values())
        )

    result = match_templates(
        spark.createDataFrame([(text,) for text in passages], "passage string"),
        templates,
    )
    assert_same_rows(
        result,
        [(passages[0], "A", cosine(3, 0)), (passages[1], "C", cosine(4, 2))],
        tolerance=1e-7,
    )


def test_handles_empty_input(spark):
    assert scan_licenses(files(spark, [])).collect() == []
