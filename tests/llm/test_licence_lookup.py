from pathlib import Path

import bookline.llm
from bookline.llm.licence_lookup import find_licences
from bookline.llm.licence_texts import APACHE_HEADER, ISC, MIT

from .samples import ODD_TEXTS, documents, texts


def test_copies_of_a_licence_are_found(spark):
    prose = texts(2)
    rows = [
        (0, MIT), (1, MIT.upper().replace(",", " ;").replace("COPYRIGHT (C) <YEAR> <COPYRIGHT HOLDERS>", "© 2021 Somebody")),
        (2, MIT.replace("sublicense", "sub-licence").replace("\n", "\n\n  ")), (3, MIT + "\nNo commercial use."),
        (4, f"{prose[0]}\n  RELEASED under the MIT Licence\nLicensed under CC BY-NC 4.0!"), (5, prose[1]),
        (6, "Licensed under the Apache License, Version 2.0."), (None, "Licensed under CC BY 4.0."), (None, None),
        *((10 + i, text) for i, text in enumerate(ODD_TEXTS)),
    ]
    found = {row.doc_id: (row.license_id, row.notices) for row in find_licences(documents(spark, rows)).collect()}
    assert len(found) == len(rows) - 1
    assert [found[i][0] for i in range(7)] == ["MIT", "MIT", "MIT", None, None, None, "Apache-2.0"]
    assert found[4][1] == ["CC-BY-NC-4.0", "MIT"] and found[None] == ("CC-BY-4.0", ["CC-BY-4.0"])
    assert all(found[10 + i] == (None, []) for i in range(len(ODD_TEXTS)))
    assert find_licences(documents(spark, [])).count() == 0


def test_long_texts_titles_headers_and_wrapping(spark):
    folder = Path(bookline.llm.__file__).parent / "licences"
    rows = [(path.stem, path.read_text()) for path in sorted(folder.glob("*.txt"))]
    assert len(rows) == 12
    apache = dict(rows)["Apache-2.0"]
    rows += [
        ("Apache-2.0", apache[apache.index("TERMS AND CONDITIONS"):]), ("Apache-2.0", "Copyright 2020 Somebody\n\n" + APACHE_HEADER),
        ("MIT", "The MIT License (MIT)\n\n" + MIT), ("MIT", "Copyright The Somebody Authors\n" + MIT.split("\n", 1)[1]),
        ("ISC", ISC.replace("above copyright", "above\ncopyright")), ("MIT", MIT.replace("OR COPYRIGHT", "OR\nCOPYRIGHT")),
        (None, MIT.replace("The above copyright notice", "The above\ncopyright text")),
    ]
    found = {row.doc_id: row.license_id for row in find_licences(documents(spark, [(i, text) for i, (_, text) in enumerate(rows)])).collect()}
    assert [found[i] for i in range(len(rows))] == [name for name, _ in rows]
