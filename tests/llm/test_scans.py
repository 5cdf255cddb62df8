"""Token counts and license scans, on small made-up inputs."""

import random

import numpy as np

from questlog.llm.licenses import NOTICES, aligned, find_licenses, license_texts, word_list
from questlog.llm.token_counts import document_lengths


def test_token_counts_across_blocks(spark):
    r = random.Random(2)
    rows, expected = [], set()
    for file in range(6):
        lengths = [r.choice([0, 0, 1, 5, 40]) for _ in range(file * 4)]
        tokens, start = [], 0
        for i, n in enumerate(lengths):
            tokens += [7] * n + [9]
            expected.add((file, i, start, n, True))
            start += n + 1
        if file % 2:
            tokens += [7, 7]
            expected.add((file, len(lengths), start, 2, False))
        cuts = sorted(r.choices(range(len(tokens) + 1), k=7))  # some blocks are empty
        rows += [(file, i, np.array(x, "<u2").tobytes()) for i, x in enumerate(np.split(np.array(tokens), cuts))]
    blocks = spark.createDataFrame([*rows, (99, 0, None)], "file long, block long, tokens binary")
    assert set(map(tuple, document_lengths(blocks, 9).collect())) == expected
    assert document_lengths(blocks.limit(0), 9).count() == 0


def test_alignment_is_ordered_and_equal():
    r = random.Random(4)
    for _ in range(300):
        a, b = ([r.choice("abcdefgh") for _ in range(r.randint(0, 12))] for _ in range(2))
        pairs = aligned(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(pairs, pairs[1:]))
    assert len(aligned(list("abcab"), list("abcab"))) == 5


def test_license_notices_are_found_where_they_stand(spark):
    filler = "the work of the version and this general thing is under a public house " * 30
    rows = [(i, f"{filler}\n{notice.upper()}\n{filler}") for i, (_, notice, _) in enumerate(NOTICES)]
    rows += [(10, filler), (11, None), (12, ""), (13, "\n".join(["Released under the MIT License."] * 3)), (14, "Released by us under the MIT license")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for i, (name, *_) in enumerate(NOTICES):
        (row,) = (x for x in found if x.doc_id == i)
        start = len(word_list(filler))
        assert (row.license, row.first_word, row.coverage) == (name, start, 1.0)
    assert sorted(x.doc_id for x in found if x.doc_id >= 10) == [13, 13, 13, 14]


def test_notices_of_similar_licenses_are_told_apart(spark):
    gpl = "This work is licensed under the GNU {}General Public License, version {}."
    notices = {
        "Released under the BSD License": [],
        "Released under the MIT No Attribution License": [],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "Licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "Licensed under CC BY-NC-SA 4.0": [],
        "Licensed under the Apache License, Version 1.1": [],
        gpl.format("", 2): ["GPL-2.0"],
        gpl.format("", 3): ["GPL-3.0"],
        gpl.format("Lesser ", 3): [],
    }
    found = find_licenses(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")).collect()
    assert [[x.license for x in found if x.doc_id == i] for i in range(len(notices))] == list(notices.values())


def test_license_texts_and_headers_are_found_once(spark):
    filler = "some words of the work stand before and after it " * 40
    texts = license_texts()
    rows = [(i, f"{filler}\n{text}\n{filler}") for i, (_, text, _) in enumerate(texts)]
    changed = {x.license: x.text for x in texts if x.license in ("MIT", "GPL-3.0", "BSD-2-Clause")}
    rows += [(100 + i, text.replace("software", "program")) for i, text in enumerate(changed.values())]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    start = len(word_list(filler))
    assert sorted((x.doc_id, x.license, x.first_word, x.last_word, x.coverage) for x in found if x.doc_id < 100) == [
        (i, name, start, start + len(word_list(text)), 1.0) for i, (name, text, _) in enumerate(texts)
    ]
    assert [x.license for x in sorted(found) if x.doc_id >= 100] == list(changed)
