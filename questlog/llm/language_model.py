"""Score texts with a backoff model of up to three words, learned from the corpus itself.

The model is a weighted automaton.  Its states are the single words and pairs of
words seen in training, with an arc for every word that followed them.  A failure
arc leads from a pair to its last word, and from a word to the empty state, which
has an arc for every word.  A text is read once from left to right.  The state
carried along is the longest seen history of up to two words, and each token adds
the logarithm of what its arc weighs:

* an arc of the state: ``(1 - g) * count(history and word) / count(history)``
* a failure arc: ``g``, times the weight of the word in the state it leads to
* an arc of the empty state: ``(count(word) - 0.5) / tokens``; an unknown word
  shares what the halves have left: ``0.5 * words / tokens``

``g`` is how often a state that has been seen about as often meets a new
successor, measured on the training texts with each occurrence left out in turn.
The weights of a state never sum to more than one.

The automaton grows with the corpus, so no task holds it.  Texts are dealt into
blocks.  A block asks for the counts of its distinct words, pairs and triples; the
requests for a range of hashes are summed and answered together; with the answers
the block has the part of the automaton that its texts can reach.  A request names
a key once for each block, so frequent ones weigh no more than rare ones.

With many blocks, requests are summed on the way: each step narrows the range of
hashes and passes on to ``fan_out`` places at most, so what a block sends does not
grow with the number of blocks.  Answers take the same way back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from questlog.llm.hashing import hashed_words, mix
from questlog.sources.workspace import materialise

BLOCK_BYTES = 8 << 20
FAN_OUT = 256
CLASSES = 48  # of states, by the power of two of their count
START, END = np.uint64(1), np.uint64(2)
# Pairs and triples are known by 56 bits; fewer bits to send, and a wrong match in 10**13 triples once in 10,000 lookups.
LONG_KEY = np.uint64(~0xFF & (1 << 64) - 1)

PACK = "block long, texts binary"
REQUEST = "node long, sender long, part int, width int, keys binary, counts binary"
ANSWER = "node long, part int, width int, totals binary, tokens long, words long"
BY_CLASS = "followed_pair", "failed_pair", "followed_word", "failed_word", "met_pair", "new_pair", "met_word", "new_word"
SCORED = (
    "doc_id long, training boolean, n_tokens long, n_known long, base_log double, arc_log double, "
    "empty_known long, empty_unknown long, tokens long, words long, " + ", ".join(f"{name} array<long>" for name in BY_CLASS)
)
KINDS = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def _table(schema: str, columns: dict[str, object]) -> pa.Table:
    """An Arrow table of a Spark ``schema``; columns that are not given are null."""
    fields = [field.split() for field in schema.split(", ")]
    n = len(next(iter(columns.values())))
    return pa.table({name: pa.array(columns.get(name, [None] * n), KINDS[kind]) for name, kind in fields})


def _rows(schema: str, rows: list[tuple]) -> pa.Table:
    names = [field.split()[0] for field in schema.split(", ")]
    return _table(schema, dict(zip(names, zip(*rows))) if rows else {names[0]: []})


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte, all first bytes first; bytes that are 0 in all of them are left out and named in front."""
    planes = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    used = planes.any(axis=1)
    used[0] |= not used.any()
    return np.packbits(used).tobytes() + planes[used].tobytes()


def _values(coded: bytes) -> np.ndarray:
    used = np.unpackbits(np.frombuffer(coded, np.uint8, 1)).astype(bool)
    planes = np.frombuffer(coded, np.uint8, offset=1).reshape(used.sum(), -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, used] = planes.T
    return values.view(np.uint64).ravel()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of each block in one compressed piece for each batch."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        batch = batch.sort_by("block")
        blocks = batch["block"].to_numpy()
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))
        rows = []
        for start, stop in zip(starts, [*starts[1:], len(blocks)]):
            sink = pa.BufferOutputStream()
            # Copied by take, since a slice would bring the whole batch's offsets along.
            own = batch.drop_columns("block").take(pa.array(np.arange(start, stop)))
            with pa.ipc.new_stream(sink, own.schema, options=options) as writer:
                writer.write_batch(own)
            rows.append((int(blocks[start]), sink.getvalue().to_pybytes()))
        yield from _rows(PACK, rows).to_batches()


class Block(NamedTuple):
    """The texts of a block as tokens: text i ends before ``ends[i]``."""

    doc_ids: list[int | None]
    training: np.ndarray
    tokens: np.ndarray
    states: np.ndarray  # the word before each token
    ends: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)

    @property
    def inner(self) -> np.ndarray:
        """Tokens that are not the first of their text, and so follow a pair."""
        return np.delete(np.arange(len(self.tokens)), self.ends - self.lengths)

    def keys(self) -> list[np.ndarray]:
        """Keys of the tokens, with one START for each text, of the pairs and of the triples."""
        pairs = mix(self.states ^ mix(self.tokens + np.uint64(3))) & LONG_KEY
        triples = mix(pairs[self.inner - 1] ^ mix(self.tokens[self.inner] + np.uint64(5))) & LONG_KEY
        return [np.concatenate([self.tokens, np.full(len(self.ends), START)]), pairs, triples]


def _read(packs: pa.Table) -> Block:
    rows = pa.concat_tables([pa.ipc.open_stream(pack.as_buffer()).read_all() for pack in packs["texts"]]).combine_chunks()
    tokens, states, ends, total = [], [], [], 0
    for words in hashed_words(pa.concat_arrays(rows["text"].chunks)):
        own = np.insert(words.hashes, words.bounds[1:], END)
        stops = words.bounds[1:] + np.arange(1, len(words.bounds))
        before = np.concatenate([[START], own[:-1]]).astype(np.uint64)
        before[stops[:-1]] = START
        tokens.append(own), states.append(before), ends.append(stops + total)
        total += len(own)
    training = rows["training"].to_numpy().astype(bool)
    return Block(rows["doc_id"].to_pylist(), training, *map(np.concatenate, (tokens, states, ends)))


class Route(NamedTuple):
    """How requests get from any of ``fan_out ** steps`` blocks to as many ranges of hashes.

    A place has a number of ``steps`` digits.  Each step replaces one digit of the
    block's number by one of the range's.
    """

    fan_out: int
    steps: int

    def send(self, step: int, node: int, width: int, keys: np.ndarray, counts: np.ndarray) -> list[tuple]:
        """Requests for sorted ``keys`` from ``node``, one for each place that the next step may lead to."""
        unit = self.fan_out ** (self.steps - 1 - step)
        digit, first = node // unit % self.fan_out, node // (unit * self.fan_out) * self.fan_out
        edges = [((first + i) << 64) // self.fan_out ** (step + 1) for i in range(1, self.fan_out)]
        cuts = np.searchsorted(keys, np.array(edges, np.uint64))
        parts = enumerate(zip(np.split(keys, cuts), np.split(counts, cuts)))
        return [(node + (i - digit) * unit, node, i, width, _planes(np.diff(own, prepend=np.uint64(0))), _planes(n)) for i, (own, n) in parts]


def _asker(route: Route):
    def ask(packs: pa.Table) -> pa.Table:
        block, rows = _read(packs), []
        learned = np.repeat(block.training, block.lengths)
        counted = np.concatenate([learned, block.training]), learned, learned[block.inner]
        for width, (keys, weights) in enumerate(zip(block.keys(), counted), 1):
            distinct, place = np.unique(keys, return_inverse=True)
            rows += route.send(0, packs["block"][0].as_py(), width, distinct, np.bincount(place, weights, len(distinct)))
        return _rows(REQUEST, rows)

    return ask


def _together(requests: pa.Table) -> Iterator[tuple[int, list[dict], np.ndarray, np.ndarray, list[np.ndarray]]]:
    """For each width: the requests, their distinct keys, the summed counts, and where each request's keys are among them."""
    asked = requests.to_pylist()
    for width in (1, 2, 3):
        own = [row for row in asked if row["width"] == width]
        keys = [np.cumsum(_values(row["keys"]), dtype=np.uint64) for row in own]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, np.concatenate([_values(row["counts"]) for row in own]), len(distinct))
        yield width, own, distinct, totals, np.split(place, np.cumsum([len(x) for x in keys])[:-1])


def _forwarder(route: Route, step: int):
    def forward(requests: pa.Table) -> pa.Table:
        node = requests["node"][0].as_py()
        return _rows(REQUEST, [row for width, _, keys, totals, _ in _together(requests) for row in route.send(step, node, width, keys, totals)])

    return forward


def _reply(width: int, requests: list[dict], totals: np.ndarray, places: list[np.ndarray]) -> list[tuple]:
    return [(row["sender"], row["part"], width, _planes(totals[place]), None, None) for row, place in zip(requests, places)]


def _answer(requests: pa.Table) -> pa.Table:
    """The counts of all blocks together, for each request in the order of its keys."""
    rows = []
    for width, own, keys, totals, places in _together(requests):
        rows += _reply(width, own, totals, places)
        if width == 1:
            real = totals[keys != START]
            rows.append((-1, 0, 0, b"", int(real.sum()), int((real > 0).sum())))
    return _rows(ANSWER, rows)


def _totals(answers: pa.Table) -> list[np.ndarray]:
    """The answers to all keys of a place, by width."""
    found = sorted(answers.to_pylist(), key=lambda row: (row["width"], row["part"]))
    return [np.concatenate([_values(row["totals"]) for row in found if row["width"] == width]) for width in (1, 2, 3)]


def _pass_back(requests: pa.Table, answers: pa.Table) -> pa.Table:
    if not len(requests):  # the size of the corpus, which is no answer to a request
        return answers
    totals = _totals(answers)
    return _rows(ANSWER, [row for width, own, _, _, places in _together(requests) for row in _reply(width, own, totals[width - 1], places)])


def _classes(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts, 1)).astype(int)


def _score(packs: pa.Table, answers: pa.Table) -> pa.Table:
    """What each text of a block adds up to, and how often the block's training texts met new successors."""
    if not len(packs):
        return _table(SCORED, {name: [sum(answers[name].to_pylist())] for name in ("tokens", "words")})
    block = _read(packs)
    starts, n = block.ends - block.lengths, len(block.ends)
    learned, text_of = np.repeat(block.training, block.lengths), np.repeat(np.arange(n), block.lengths)
    of_keys = []
    for keys, totals in zip(block.keys(), _totals(answers)):
        distinct, place = np.unique(keys, return_inverse=True)
        of_keys.append(totals[place].astype(float))
        if len(of_keys) == 1:
            of_word = totals[np.minimum(np.searchsorted(distinct, block.states), len(distinct) - 1)].astype(float)
    count, pair = of_keys[0][: len(text_of)], of_keys[1]
    triple, of_pair = np.zeros((2, len(text_of)))
    triple[block.inner], of_pair[block.inner] = of_keys[2], pair[block.inner - 1]

    # The state is the pair, if it has been seen, and fails to the word and then to the empty state.
    sums = lambda values: np.add.reduceat(values, starts)
    reached, log, columns = np.ones(len(text_of), bool), np.zeros(len(text_of)), {}
    for name, seen, of_state in (("pair", triple, of_pair), ("word", pair, of_word)):
        arc, group = reached & (seen > 0), _classes(of_state)
        log[arc] = np.log10(seen[arc] / of_state[arc])
        reached = reached & ~arc
        for kind, mask in (("followed", arc), ("failed", reached & (of_state > 0))):
            found = np.bincount(text_of[mask] * CLASSES + group[mask], minlength=n * CLASSES)
            columns[f"{kind}_{name}"] = pa.ListArray.from_arrays(np.arange(0, n * CLASSES + 1, CLASSES, np.int32), found)
        others = learned & (of_state > 1)  # with this occurrence left out, the state is still known
        for kind, mask in (("met", others), ("new", others & (seen == 1))):
            columns[f"{kind}_{name}"] = [np.bincount(_classes(of_state[mask] - 1), minlength=CLASSES)] + [None] * (n - 1)
    known = count > 0
    log[reached & known] = np.log10(count[reached & known] - 0.5)
    columns |= {"doc_id": block.doc_ids, "training": block.training, "n_tokens": block.lengths, "n_known": sums(known.astype(int))}
    columns |= {"base_log": sums(np.log10(count + 0.5)), "arc_log": sums(log)}
    columns |= {"empty_known": sums((reached & known).astype(int)), "empty_unknown": sums((reached & ~known).astype(int))}
    return _table(SCORED, columns)


def score_texts(docs: DataFrame, training: Column, block_bytes: int = BLOCK_BYTES, fan_out: int = FAN_OUT) -> DataFrame:
    """Each text's log10 probability under the model of the texts where ``training`` holds.

    ``docs`` has ``doc_id`` and ``text``.  A text's tokens are its words and one
    end; a null or empty text is just the end.  Returns ``doc_id``,
    ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words with half a count added) and
    ``score``.  Without training texts every token is unknown and both scores
    are 0.  Repeated rows are texts of their own.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil((size + 1) / block_bytes)
    steps = 1
    while fan_out**steps < blocks:
        steps += 1
    route = Route(next(n for n in range(1, fan_out + 1) if n**steps >= blocks), steps)
    # The document id and the text together, so that repeated ids spread as well.
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(training, F.lit(False)).alias("training"),
        "text",
    )
    packs = texts.mapInArrow(_pack, PACK)
    requests = [packs.groupBy("block").applyInArrow(_asker(route), REQUEST)]
    for step in range(1, steps):
        requests[-1] = materialise(spark, requests[-1], "count-requests")
        requests.append(requests[-1].groupBy("node").applyInArrow(_forwarder(route, step), REQUEST))
    answers = requests.pop().groupBy("node").applyInArrow(_answer, ANSWER)
    for asked in reversed(requests):
        answers = asked.groupBy("node").cogroup(answers.groupBy("node")).applyInArrow(_pass_back, ANSWER)
    read = packs.groupBy("block").cogroup(answers.groupBy("node")).applyInArrow(_score, SCORED)
    read = materialise(spark, read, "language-model")

    of_classes = [name for name in BY_CLASS if name.startswith(("met", "new"))]
    sums = [F.array(*(F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0)) for i in range(CLASSES))).alias(name) for name in of_classes]
    found = read.agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words"), *sums).first()
    tokens, words = found["tokens"] or 0, found["words"] or 0
    dot = lambda name, weights: sum((F.get(name, F.lit(i)) * w for i, w in enumerate(weights)), F.lit(0.0))
    score = F.col("arc_log") - (F.col("empty_known") + F.col("empty_unknown")) * math.log10(tokens or 1)
    score += F.col("empty_unknown") * math.log10(words / 2 if words else 1)
    for state in ("pair", "word"):
        new = [(new + 1) / (met + 2) for new, met in zip(found[f"new_{state}"], found[f"met_{state}"])]
        score += dot(f"followed_{state}", [math.log10(1 - x) for x in new]) + dot(f"failed_{state}", [math.log10(x) for x in new])
    base = F.col("base_log") - F.col("n_tokens") * math.log10(tokens + 0.5 * (words + 1))
    return read.where("n_tokens is not null").select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), score.alias("score")
    )
