"""Find license notices, file headers and full license texts by patience alignment.

Words that occur once in both the text and the template are anchors; the longest
run of anchors in the same order is kept, and the gaps between them are aligned in
the same way.  Coverage is the share of the template's words that are aligned.
Only stretches of text with enough of the template's words are aligned at all.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from importlib.resources import files as files_of
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


class Template(NamedTuple):
    """Words by which works name or state a license, and the phrases in them that tell it from others."""

    license: str
    text: str
    telling: tuple[str, ...] = ()


# Short notices by which works name their license.
NOTICES = [
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0.", ("Apache", "2.0")),
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.", ("Apache", "Version 2")),
    Template("CC-BY-4.0", "Licensed under CC BY 4.0.", ("CC BY 4.0",)),
    Template("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", ("BY-NC 4.0",)),
    Template("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.", ("BY-SA 4.0",)),
    Template("GPL-2.0", "This work is licensed under the GNU General Public License, version 2.", ("GNU General Public License", "version 2")),
    Template("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", ("GNU General Public License", "version 3")),
    Template("MIT", "Released under the MIT License.", ("MIT License",)),
]
# Phrases that tell the texts and file headers in ``license_texts`` from those of similar licenses.
TELLING = {
    "AGPL-3.0.header": ("GNU Affero General Public License", "version 3 of the License"),
    "Apache-2.0": ("Apache License Version 2.0",),
    "Apache-2.0.header": ("Apache License, Version 2.0",),
    "BSD-3-Clause": ("endorse or promote products",),
    "BSD-4-Clause": ("advertising materials mentioning features or use",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GFDL-1.2": ("GNU Free Documentation License Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License Version 1.3",),
    "GPL-1.0": ("GNU General Public License Version 1",),
    "GPL-2.0": ("GNU General Public License Version 2",),
    "GPL-2.0.header": ("GNU General Public License", "version 2 of the License"),
    "GPL-3.0": ("GNU General Public License Version 3",),
    "GPL-3.0.header": ("GNU General Public License", "version 3 of the License"),
    "ISC": ("this permission notice appear in all copies",),
    "LGPL-2.0": ("GNU Library General Public License Version 2",),
    "LGPL-2.1": ("GNU Lesser General Public License Version 2.1",),
    "LGPL-2.1.header": ("GNU Lesser General Public License", "version 2.1 of the License"),
    "LGPL-3.0": ("GNU Lesser General Public License Version 3",),
    "LGPL-3.0.header": ("GNU Lesser General Public License", "version 3 of the License"),
    "MIT": ("this permission notice shall be included",),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": ("Mozilla Public License Version 2.0",),
    "MPL-2.0.header": ("Mozilla Public License, v. 2.0",),
}
LEAST_COVERAGE = 0.8


def license_texts() -> list[Template]:
    """The full texts and usual file headers of common licenses."""
    files = sorted(files_of("questlog.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name)
    stems = [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files]
    return [Template(stem.removesuffix(".header"), text, TELLING.get(stem, ())) for stem, text in stems]


def word_list(text: str) -> list[str]:
    """Words in lower case, without punctuation."""
    return re.findall(r"\w+", text.lower())


def aligned(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Places of equal words in both, in order, by patience alignment."""
    head = 0
    while head < min(len(text), len(template)) and text[head] == template[head]:
        head += 1
    pairs = [(i, i) for i in range(head)]
    text, template = text[head:], template[head:]
    in_text, in_template = Counter(text), Counter(template)
    at = {word: i for i, word in enumerate(text) if in_text[word] == 1}
    anchors = [(at[word], j) for j, word in enumerate(template) if in_template[word] == 1 and word in at]
    ends: list[int] = []  # smallest last place in the text of an ordered run, by its length
    runs: list[list[tuple[int, int]]] = []
    for anchor in anchors:
        k = bisect_left(ends, anchor[0])
        ends[k : k + 1] = [anchor[0]]
        runs[k : k + 1] = [(runs[k - 1] if k else []) + [anchor]]
    if not runs:
        return pairs
    i = j = 0
    for a, b in [*runs[-1], (len(text), len(template))]:
        if i < a and j < b:
            pairs += [(head + i + x, head + j + y) for x, y in aligned(text[i:a], template[j:b])]
        if b < len(template):
            pairs.append((head + a, head + b))
        i, j = a + 1, b + 1
    return pairs


def places(template: list[str], phrase: list[str]) -> range:
    """Where ``phrase`` first stands in ``template``."""
    for start in range(len(template) - len(phrase) + 1):
        if template[start : start + len(phrase)] == phrase:
            return range(start, start + len(phrase))
    raise ValueError(f"the template lacks the words {' '.join(phrase)!r}")


def without_strays(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``pairs`` from the first three in a row to the last three; single words beyond them are chance."""
    rows = [x for x in range(len(pairs) - 2) if pairs[x + 2] == (pairs[x][0] + 2, pairs[x][1] + 2)]
    return pairs[rows[0] : rows[-1] + 3] if rows else []


def matches(text: list[str], template: list[str], telling: list[range], least: float) -> Iterator[tuple[int, int, int]]:
    """Aligned words, start and stop of stretches of ``text`` that cover ``least`` of ``template``; they may overlap.

    The places ``telling`` of the template must be aligned with words that follow each other.
    """
    known = set(template)
    hits = np.fromiter((word in known for word in text), bool, len(text))
    span = len(template) + len(template) // 4
    # One alignment serves all starts within a step; short templates are tried at every start.
    step = max(1, len(template) // 16)
    sums = np.concatenate([[0], np.cumsum(hits)])
    starts = np.flatnonzero(hits)
    enough = starts[sums[np.minimum(starts + span, len(text))] - sums[starts] >= least * len(template)]
    following = 0
    for start in enough.tolist():
        if start < following:
            continue
        following = start + step
        pairs = aligned(text[start : start + span + step - 1], template)
        if step > 1 and (pairs := without_strays(pairs)):
            start = max(0, start + pairs[0][0] - pairs[0][1])
            pairs = without_strays(aligned(text[start : start + span], template))
        if len(pairs) >= least * len(template):
            at = {j: i for i, j in pairs}
            if all(at.get(j, -1) == at.get(phrase[0], -2) + j - phrase[0] for phrase in telling for j in phrase):
                yield len(pairs), start + pairs[0][0], start + pairs[-1][0] + 1


def find_licenses(docs: DataFrame, templates: Sequence[Template] | None = None, least: float = LEAST_COVERAGE) -> DataFrame:
    """One row for each license notice or text found in each document (``doc_id``, ``text``).

    Returns ``doc_id``, ``license``, ``first_word`` and ``last_word`` (places in
    the text, the last one excluded) and ``coverage``.  Case and punctuation do
    not matter.  Where stretches overlap, the one with most aligned words counts.
    Texts without a notice, null ones among them, give no row; repeated rows give
    theirs again.  Without ``templates``, ``NOTICES`` and ``license_texts`` are sought.
    """
    sought = []
    for name, text, telling in [*NOTICES, *license_texts()] if templates is None else templates:
        template = word_list(text)
        sought.append((name, template, Counter(template), [places(template, word_list(phrase)) for phrase in telling]))
    names = ["doc_id", "license", "first_word", "last_word", "coverage"]
    kinds = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()

    def found_in(words: list[str]) -> Iterator[tuple[str, int, int, float]]:
        present = set(words)
        found = []
        for name, template, counts, telling in sought:
            enough = least * len(template)
            if len(words) >= enough and sum(n for word, n in counts.items() if word in present) >= enough:
                found += [(-n, -n / len(template), stop - start, start, name) for n, start, stop in matches(words, template, telling, least)]
        taken: list[tuple[int, int]] = []
        for _, coverage, length, start, name in sorted(found):
            if all(start + length <= a or b <= start for a, b in taken):
                taken.append((start, start + length))
                yield name, start, start + length, -coverage

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows += [(doc_id, *found) for found in found_in(word_list(text.as_py() or ""))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

    schema = "doc_id long, license string, first_word long, last_word long, coverage double"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, schema)
