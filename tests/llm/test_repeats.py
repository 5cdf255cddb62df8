"""Repeated passages, periodic runs and collocations against plain versions, on small made-up texts."""

import random
import re

import numpy as np
import pytest

from questlog.llm import grammars, periodic_runs, repeated_passages


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shared_texts(seed):
    """Made-up texts that share passages, some longer than a window and some shorter, with odd rows among them."""
    r = random.Random(seed)
    fresh = lambda n: [r.choice("abcdefghé") + str(r.randrange(400)) for _ in range(n)]
    passages = [fresh(n) for n in (5, 19, 20, 21, 45, 200)]
    texts = [None, "", " \t", "one", "x " * 200, "y z " * 70, " ".join(fresh(5_000))]
    for _ in range(40):
        own = []
        for _ in range(r.randint(1, 5)):
            own += r.choice([fresh(r.randint(0, 40)), r.choice(passages), r.choice(passages)[r.randint(0, 3) :]])
        texts.append(r.choice(["\n", "  ", " "]).join(own))
    return texts + texts[-3:]


def plain_removal(rows, width):
    first, kept = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        own, drop = words(text), set()
        for i in range(len(own) - width + 1):
            if first.setdefault(tuple(own[i : i + width]), (doc_id, i)) != (doc_id, i):
                drop.update(range(i, i + width))
        kept[doc_id] = (len(own), len(drop), " ".join(w for i, w in enumerate(own) if i not in drop))
    return kept


@pytest.mark.parametrize("width, block_bytes", [(20, 8 << 20), (20, 3_000), (7, 3_000)])
def test_repeats_match_a_list_of_all_windows(spark, width, block_bytes):
    rows = list(enumerate(shared_texts(3)))
    random.Random(5).shuffle(rows)
    docs = spark.createDataFrame([(i, text, "x", i) for i, text in rows], "doc_id long, text string, kept string, window long")
    found = repeated_passages.without_repeats(docs, width, block_bytes).collect()
    assert {row.doc_id: (row.n_words, row.n_repeated, row.kept) for row in found} == plain_removal(rows, width)
    assert all(x.length >= width for row in found for x in row.repeats)
    assert all(sum(x.length for x in row.repeats) == row.n_repeated for row in found)


def test_repeats_in_odd_tables(spark):
    passage = " ".join(map(str, range(30)))
    rows = [(1, passage), (1, passage), (None, passage + " end"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((row.doc_id or 99, row.n_words, row.kept) for row in repeated_passages.without_repeats(docs).collect())
    assert found == [(1, 30, passage), (1, 30, passage), (2, 0, ""), (99, 31, "end")]
    assert repeated_passages.without_repeats(docs.limit(0)).collect() == []


def plain_runs(own, least_length, least_repeats):
    found = {}
    for period in range(1, len(own) // least_repeats + 1):
        start = 0
        for i in range(period, len(own) + 1):
            if i == len(own) or own[i] != own[i - period]:
                if i - start >= max(least_length, least_repeats * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def periodic_texts(seed):
    """Made-up texts of few different words with repeated stretches, nested and overlapping ones among them."""
    r = random.Random(seed)
    texts = [None, "", "\n", "one", "a " * 23, "a " * 24, "a b " * 3000, "a a a b " * 40 + "c " + "a a a b " * 40]
    for _ in range(60):
        own = []
        for _ in range(r.randint(1, 6)):
            own += r.choices("abcde", k=r.randint(1, r.choice([3, 12, 60]))) * r.choice([1, 2, 3, 4, 9])
        texts.append(r.choice(["\n", " "]).join(own))
    return texts


@pytest.mark.parametrize("least_length, least_repeats", [(24, 3), (6, 2), (2, 2)])
def test_runs_match_a_scan_of_every_period(spark, least_length, least_repeats):
    rows = list(enumerate(periodic_texts(least_length)))
    docs = spark.createDataFrame([(text, i, "x") for i, text in rows], "text string, doc_id long, runs string")
    for row in periodic_runs.collapse_runs(docs, least_length, least_repeats).collect():
        own = words(dict(rows)[row.doc_id])
        runs = plain_runs(own, least_length, least_repeats)
        assert [tuple(run) for run in row.runs] == runs, row.doc_id
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.n_words == len(own) and row.kept == " ".join(w for i, w in enumerate(own) if i not in dropped)
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_grammar_tells_how_far_places_agree(seed):
    r = np.random.default_rng(seed)
    sequence = np.append(np.repeat(r.integers(0, 3, 3000), r.integers(1, 4, 3000)), 99).astype(np.uint64)
    sequence[2000:3500] = sequence[:1500]
    x = np.concatenate([r.integers(0, len(sequence), 500), np.arange(100)])
    y = np.concatenate([r.integers(0, len(sequence), 500), np.arange(100) + 2000])
    x, y = x[x != y], y[x != y]
    for i, j, n in zip(x, y, grammars.Grammar(sequence).common(x, y)):
        assert (sequence[i : i + n] == sequence[j : j + n]).all() and sequence[i + n] != sequence[j + n]
