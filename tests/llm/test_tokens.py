"""Token ids of texts that are hard to cut into words."""

import numpy as np
import pyarrow as pa
import pytest

from questlog.llm import chat_trees, packing
from questlog.llm.tokens import END_OF_TEXT, encode, load_tokenizer, tokenizer_file

TEXTS = ["", "a b", " " * 2_000_000, "one" + "\n" * 2_000_000 + "two", f"a {END_OF_TEXT} b", "é" * 100_000]


@pytest.mark.parametrize("ordinary", [False, True])
def test_any_text_has_the_ids_of_the_json_tokenizer(ordinary):
    tokenizer = load_tokenizer(tokenizer_file(), ordinary)
    for text in TEXTS:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text, tokenizer_file("byte_bpe_50k.tiktoken"), ordinary) == expected, text[:10]


def test_pieces_are_passed_on_before_they_fill_memory():
    texts = pa.RecordBatch.from_pydict({"doc_id": range(9), "text": ["a b " * 100_000] * 9})
    batches = list(packing.cut_texts(iter([texts]), tokenizer_file("byte_bpe_50k.tiktoken"), packing.CAPACITY, 0))
    tokens = [sum(batch.column(3).to_pylist()) for batch in batches]
    assert sum(tokens) == 9 * len(encode(texts[1][0].as_py(), tokenizer_file("byte_bpe_50k.tiktoken"))) + 9
    assert len(batches) > 1 and max(tokens) < 2 * packing.BATCH_TOKENS


def test_long_white_space_is_packed_and_formatted(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    pieces = packing.token_pieces(docs).toPandas().sort_values(["doc_id", "piece"])
    for i, text in enumerate(TEXTS):
        ids = np.frombuffer(b"".join(map(bytes, pieces[pieces.doc_id == i].ids)), "<u4")
        assert len(ids) == len(encode(text, tokenizer_file("byte_bpe_50k.tiktoken"))) + 1
    said = spark.createDataFrame([(1, 0, "user", TEXTS[2]), (1, 1, "assistant", TEXTS[3])], "conv_id long, turn long, role string, text string")
    digests = chat_trees.conversation_digests(chat_trees.chat_sequences(said)).collect()
    assert [(row.n_turns, row.loss_chars) for row in digests] == [(2, len(TEXTS[3]))]
