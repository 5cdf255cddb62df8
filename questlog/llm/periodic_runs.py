"""Find stretches in which a text says the same few words over and over, and keep each only once.

A run is a stretch with a period: words that many places apart are equal.  For
each period, a grid of places just close enough to hit every run of that period is
probed with hashes of a few words.  Where a probe finds the words again one period
later, a run-length grammar of the texts tells exactly how far both places agree to
the right and, read backwards, to the left.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.llm.grammars import Grammar
from questlog.llm.hashing import mix
from questlog.llm.spans import grams, word_spans

LEAST_LENGTH = 24
LEAST_REPEATS = 3
PROBES = 1 << 17  # extended at a time

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept string"
RUN_KIND = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Columns start, stop and period of ``runs``, with the smallest period of each stretch."""
    runs = runs[:, np.lexsort(runs[::-1])]
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)
    return runs[:, new]


def find_runs(sequence: np.ndarray, longest: int, least_length: int = LEAST_LENGTH, least_repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Start, stop and smallest period of every run in ``sequence``, a row each.

    A run holds its period at least ``least_repeats`` times (2 or more) and
    ``least_length`` symbols.  The first and last symbol of ``sequence`` occur
    nowhere else in it.  No run is longer than ``longest``.
    """
    probe = max(1, min(8, least_length * (least_repeats - 1) // least_repeats // 2))
    hashes = grams(sequence, probe)
    ahead = back = None
    runs = np.empty((3, 0), np.int64)
    run_of = np.full(len(sequence), -1)  # a run that covers each place
    waiting, waiting_periods, total = [], [], 0
    longest_period = longest // least_repeats
    for period in range(1, longest_period + 1):
        # Both ends of so many neighbouring pairs one period apart are equal in a run.
        step = max(least_length, least_repeats * period) - period - probe + 1
        hits = np.flatnonzero(hashes[: len(hashes) - period : step] == hashes[period::step])
        if len(hits):
            waiting.append(hits * step)
            waiting_periods.append(np.full(len(hits), period))
            total += len(hits)
        if not total or (total < PROBES and period < longest_period):
            continue
        at, periods = np.concatenate(waiting), np.concatenate(waiting_periods)
        waiting, waiting_periods, total = [], [], 0
        # A run of period q is one of 2q, 3q and so on as well: such probes tell nothing new.
        run = run_of[at]
        known = (run >= 0) & (run == run_of[np.minimum(at + periods + probe - 1, len(sequence) - 1)])
        known[known] = periods[known] % runs[2, run[known]] == 0
        at, periods = at[~known], periods[~known]
        if not len(at):
            continue
        ahead, back = ahead or Grammar(sequence), back or Grammar(sequence[::-1])
        starts = at - back.common(len(sequence) - at, len(sequence) - at - periods)
        stops = at + periods + ahead.common(at, at + periods)
        kept = stops - starts >= np.maximum(least_length, least_repeats * periods)
        runs = _distinct(np.hstack([runs, np.stack([starts, stops, periods])[:, kept]]))
        for i, (start, stop) in enumerate(runs[:2].T.tolist()):
            run_of[start:stop] = i
    return runs


def _collapse(least_length: int, least_repeats: int):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for spans in word_spans(batch.column(1)):
                lengths = np.diff(spans.bounds)
                # A symbol of its own before each text and after the last one.
                edges = mix(np.arange(len(spans.bounds), dtype=np.uint64) + np.uint64(1 << 40))
                sequence = np.insert(spans.hashes, spans.bounds, edges)
                runs = find_runs(sequence, int(lengths.max()), least_length, least_repeats)
                text = np.searchsorted(spans.bounds + np.arange(len(spans.bounds)), runs[0]) - 1
                again = np.zeros(len(sequence) + 1, np.int64)
                np.add.at(again, runs[0] + runs[2], 1)
                np.subtract.at(again, runs[1], 1)
                kept = np.cumsum(again)[:-1] == 0
                first = spans.bounds[:-1] + np.arange(1, len(spans.bounds))
                own = np.stack([runs[0] - first[text], runs[1] - runs[0], runs[2]])
                found: dict[int, list] = {}
                for i, run in zip(text.tolist(), own[:, np.lexsort((own[2], own[0], text))].T.tolist()):
                    found.setdefault(i, []).append(dict(zip(("start", "length", "period"), run)))
                ids, texts = batch.column(0).slice(spans.first, len(lengths)), batch.column(1).slice(spans.first, len(lengths))
                collapsed = []
                for i, value in enumerate(texts):
                    words = (value.as_py() or "").encode().split()  # at ASCII white space
                    collapsed.append(b" ".join(compress(words, kept[first[i] : first[i] + lengths[i]]) if i in found else words).decode())
                columns = [
                    ids,
                    pa.array(lengths),
                    pa.array([found.get(i, []) for i in range(len(lengths))], pa.list_(RUN_KIND)),
                    pa.array(collapsed, pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "kept"])

    return collapse


def collapse_runs(docs: DataFrame, least_length: int = LEAST_LENGTH, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Each text's periodic runs, and the text with every run cut down to its first period.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  A run is a
    stretch of at least ``least_length`` words, ``least_repeats`` (2 or more) times
    its smallest period or longer, that no neighbouring word extends.  Returns
    ``doc_id``, ``n_words``, ``runs`` (first word, length and period, by start, then
    period) and ``kept`` (the words left, joined by one space).  A null or blank text
    has no words and no runs.  Each row stands for itself, whatever its ``doc_id``.
    """
    if least_repeats < 2 or least_length < 2:
        raise ValueError("a run repeats its period at least twice")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_collapse(least_length, least_repeats), RUNS)


def strongest_run(runs: str) -> F.Column:
    """The run of the array ``runs`` that repeats its period most often; the first of equal ones, or null."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
