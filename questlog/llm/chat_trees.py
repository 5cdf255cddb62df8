"""Format conversations for training, with shared first turns written once.

Conversations that begin alike form a tree.  Laid out depth first, every turn's
tokens appear once in a sequence; each segment (a turn) lists the intervals of
its ancestors, which are what its tokens may attend to besides themselves, and
positions count along the path from the root.

Conversations are sorted by their turns, so those with a common beginning are
neighbours, and a task lays them out in one pass.  A sequence is closed when it is
full; the next one repeats the shared turns it needs.  The work therefore splits
anywhere, even if most conversations begin alike.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from questlog.llm.tokens import encode as encode_text
from questlog.llm.tokens import load_ranks, tokenizer_file

SEQUENCE_TOKENS = 8192
SEQUENCE_CONVERSATIONS = 4096
CLOSE = "\n</turn>\n"

INTERVAL = "struct<start:int,stop:int>"
SEQUENCES = (
    f"ids array<int>, position_ids array<int>, segments array<struct<start:int,stop:int,attends:array<{INTERVAL}>,"
    f"loss:{INTERVAL}>>, conversations array<struct<conv_id:long,segment:int>>"
)


def escape(text: str) -> str:
    """``text`` with one more backslash before anything that looks like a turn marker."""
    return re.sub(r"(\\*</?turn)", r"\\\1", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(\\*</?turn)", r"\1", text)


def open_turn(role: str) -> str:
    return f"<turn {json.dumps(role, ensure_ascii=False)}>\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        start = formatted.index("\n", at) + 1
        stop = formatted.index(CLOSE, start)
        turns.append((json.loads(formatted[at + len("<turn ") : start - 2]), unescape(formatted[start:stop])))
        at = stop + len(CLOSE)
    return turns


class Sequence:
    """One sequence while it is laid out; ``path`` is the branch that the last conversation took."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.positions: list[np.ndarray] = []
        self.segments: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int, int]] = []  # turn, segment, position after it

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns the conversation shares with the one before it."""
        n = 0
        while n < min(len(turns), len(self.path)) and self.path[n][0] == turns[n]:
            n += 1
        return n

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], encoded: list[tuple[list[int], int, int]]) -> None:
        """Append a conversation; ``encoded`` has ids and text span of the turns that are not shared."""
        del self.path[len(turns) - len(encoded) :]
        for turn, (ids, text_start, text_stop) in zip(turns[len(turns) - len(encoded) :], encoded):
            attends, position = [], 0
            if self.path:
                _, parent, position = self.path[-1]
                above = self.segments[parent]
                attends = [dict(x) for x in above["attends"]]
                if attends and attends[-1]["stop"] == above["start"]:
                    attends[-1]["stop"] = above["stop"]
                else:
                    attends.append({"start": above["start"], "stop": above["stop"]})
            start = len(self.ids)
            loss = {"start": start + text_start, "stop": start + text_stop} if turn[0] == "assistant" else None
            self.path.append((turn, len(self.segments), position + len(ids)))
            self.segments.append({"start": start, "stop": start + len(ids), "attends": attends, "loss": loss})
            self.positions.append(np.arange(position, position + len(ids)))
            self.ids += ids
        self.conversations.append({"conv_id": conv_id, "segment": self.path[-1][1]})

    def row(self) -> dict:
        return {
            "ids": self.ids,
            "position_ids": np.concatenate(self.positions),
            "segments": self.segments,
            "conversations": self.conversations,
        }


def chat_sequences(conversations: DataFrame, max_tokens: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> DataFrame:
    """Training sequences of up to ``max_tokens`` from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation is the rows of one ``conv_id`` (null is one too) by ``turn``,
    null first; ties go by role, then text, and repeated rows are turns of
    their own.  A null role or text is empty.  One conversation longer than
    ``max_tokens`` gets a longer sequence.  Other columns are ignored, and an
    empty table gives no sequences.  Only assistant texts are under the loss.
    """
    path = vocabulary or tokenizer_file("byte_bpe_50k.tiktoken")
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    keyed = whole.select(
        F.transform("turns", lambda x: F.xxhash64(x["role"], x["text"])).alias("branch"),
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform("turns", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns"),
    )
    ordered = keyed.repartitionByRange("branch", "conv_id").sortWithinPartitions("branch", "conv_id").drop("branch")

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
        segment = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("attends", pa.list_(kind)), ("loss", kind)])
        member = pa.struct([("conv_id", pa.int64()), ("segment", pa.int32())])
        lists = pa.int32(), pa.int32(), segment, member
        schema = pa.schema([(name, pa.list_(x)) for name, x in zip(("ids", "position_ids", "segments", "conversations"), lists)])

        def encode(turn: tuple[str, str]) -> tuple[list[int], int, int]:
            head, text, tail = (encode_text(x, path, ordinary=True) for x in (open_turn(turn[0]), escape(turn[1]), CLOSE))
            return head + text + tail, len(head), len(head) + len(text)

        sequence = Sequence()
        for batch in batches:
            for conv_id, turns in zip(batch.column(0).to_pylist(), batch.column(1)):
                turns = [(x["role"], x["text"]) for x in turns.as_py()]
                encoded = [encode(x) for x in turns[sequence.shared(turns) :]]
                more = sum(len(ids) for ids, _, _ in encoded)
                if sequence.conversations and (
                    len(sequence.ids) + more > max_tokens or len(sequence.conversations) == SEQUENCE_CONVERSATIONS
                ):
                    yield pa.RecordBatch.from_pylist([sequence.row()], schema)
                    sequence = Sequence()
                    encoded = [encode(x) for x in turns]
                sequence.add(conv_id, turns, encoded)
        if sequence.conversations:
            yield pa.RecordBatch.from_pylist([sequence.row()], schema)

    return ordered.mapInArrow(lay_out, SEQUENCES)


def read_back(sequence: dict, decode) -> Iterator[tuple[int | None, str, list[str]]]:
    """From one sequence: each conversation's id, formatted text, and the texts under the loss."""
    ids = np.asarray(sequence["ids"], np.int64)
    text = lambda start, stop: decode(ids[start:stop].tolist()).decode("utf-8")
    segments = sequence["segments"]
    losses = [x["loss"] for x in segments if x["loss"]]
    starts = np.array([x["start"] for x in losses])
    for conversation in sequence["conversations"]:
        leaf = segments[conversation["segment"]]
        seen = [(x["start"], x["stop"]) for x in leaf["attends"]] + [(leaf["start"], leaf["stop"])]
        formatted = "".join(text(*x) for x in seen)
        under_loss = [
            unescape(text(x["start"], x["stop"]))
            for start, stop in seen
            for x in losses[slice(*np.searchsorted(starts, (start, stop)))]
        ]
        yield conversation["conv_id"], formatted, under_loss


def conversation_digests(sequences: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """What each conversation says when it is read back from the sequences, as counts and checksums."""
    path = vocabulary or tokenizer_file("byte_bpe_50k.tiktoken")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = load_ranks(path).decode_bytes
        sha256 = lambda text: hashlib.sha256(text.encode("utf-8")).hexdigest()
        for batch in batches:
            for i in range(batch.num_rows):
                rows = []
                for conv_id, formatted, under_loss in read_back({k: batch.column(k)[i].as_py() for k in batch.schema.names}, decode):
                    turns, loss = parse_turns(formatted), "".join(under_loss)
                    said = "".join(f"{role}\n{text}\n" for role, text in turns)
                    rows.append((conv_id, len(turns), sha256(said), len(loss), sha256(loss), len(formatted)))
                names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
                kinds = pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)

    return sequences.mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
