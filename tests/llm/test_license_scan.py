from spendlens.llm.license_scan import known_licenses, scan_licenses
from spendlens.llm.license_texts import LICENSES

SCHEMA = "doc_id long, text string, digest string, line int"


def test_canonical_copies_are_found(spark):
    mit = LICENSES[0][1]
    british = mit.replace("sublicense", "sublicence").replace("NONINFRINGEMENT", "non-infringement").upper()
    rows = [
        (1, mit, "x", 1),
        (2, "Copyright (c) 2020 Some One\n\n" + british.replace(", ", ",\n").replace('"', "“"), None, None),
        (3, "Some prose.\nreleased under the MIT  licence\nMore prose.", "x", 1),
        (4, mit + " and one more condition", "x", 1),
        (5, None, None, None), (5, "", "x", 1), (None, "Licensed under CC BY-NC 4.0", "x", 1),
        (6, "long " * 100_000, "x", 1),
    ]
    found = scan_licenses(spark.createDataFrame(rows, SCHEMA), known_licenses(spark))
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, 0, "MIT"), (2, 0, "MIT"), (3, 2, "MIT"), (None, 0, "CC-BY-NC-4.0"),
    ]


def test_known_texts_have_one_licence_each(spark):
    digests = [r.digest for r in known_licenses(spark).collect()]
    assert len(digests) == len(set(digests)) >= 14


def test_a_licence_in_the_line_of_a_copyright_statement_is_found(spark):
    mit = " ".join(LICENSES[0][1].split())
    rows = [
        (1, "Copyright (c) 2020 Foo " + mit, "x", 1), (2, "Copyright 2021 Foo. Licensed under the MIT License.", "x", 1),
        (3, "MIT License Copyright (c) 2019 Foo, (c) 2020 Bar Inc. All rights reserved. " + mit, "x", 1),
        (4, "Prose.\n© 2021 Foo. Released under the MIT licence.\nProse.", "x", 1),
        (5, "Copyright 2021 Foo. See AUTHORS.\n" + mit, "x", 1), (6, "Copyright 2021 Foo.", "x", 1),
        (7, "Copyright 2021 Foo. Licensed under the MIT License, see below.\n" + mit, "x", 1),
    ]
    found = scan_licenses(spark.createDataFrame(rows, SCHEMA), known_licenses(spark))
    assert sorted(map(tuple, found.where("line = 0 or doc_id = 4").collect())) == [
        (1, 0, "MIT"), (2, 0, "MIT"), (3, 0, "MIT"), (4, 2, "MIT"), (5, 0, "MIT"), (7, 0, "MIT"),
    ]


def test_long_licences_are_found_as_printed_and_in_one_line(spark):
    names = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC-BY-SA-4.0"]
    texts = [next(text for name, text in LICENSES if name == wanted and len(text) > 5000) for wanted in names]
    rows = [(k, text, None, None) for k, text in enumerate(texts)]
    rows += [(k + 100, " ".join(text.split()), None, None) for k, text in enumerate(texts)]
    found = scan_licenses(spark.createDataFrame(rows, SCHEMA), known_licenses(spark)).where("line = 0").collect()
    assert sorted(map(tuple, found)) == sorted((k + more, 0, name) for more in (0, 100) for k, name in enumerate(names))
