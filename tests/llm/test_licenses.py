"""Licence notices and their inheritance by directory."""

from tidepool.llm.licenses import Templates, find_notice, scan_licences


def test_notices():
    t = Templates()
    for text, name in (("x y.\nReleased under the MIT License.", "MIT"), ("Licensed under CC BY-NC 4.0 or by license.", "CC-BY-NC-4.0"),
                       ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0"),
                       ("# Licensed under the Apache License, Version 2.0", "Apache-2.0"),
                       ("He lost his driving license in the park last week, they said.", None), ("", None)):
        assert find_notice(text, t)[0] == name


def test_nearest_directory_wins(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("a/x.txt", "words"), ("a/b/COPYING", "SPDX-License-Identifier: MPL-2.0"),
            ("a/b/c/y.txt", None), ("a/b/z.txt", "Licensed under the Apache License, Version 2.0."), ("top.txt", ""), (None, "words"),
            ("a/bc/w.txt", "words"), ("a/x.txt", "words")]
    got = scan_licences(spark.createDataFrame([(*r, 1) for r in rows], "path string, text string, license int")).collect()
    assert len(got) == len(rows)
    assert {r.path: (r.license, r.found_in) for r in got} == {
        "LICENSE": ("MIT", "LICENSE"), "a/x.txt": ("MIT", ""), "a/b/COPYING": ("MPL-2.0", "a/b/COPYING"),
        "a/b/c/y.txt": ("MPL-2.0", "a/b"), "a/b/z.txt": ("Apache-2.0", "a/b/z.txt"), "top.txt": ("MIT", ""),
        "a/bc/w.txt": ("MIT", ""), None: (None, None)}
    assert scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0
