"""Corpus operators against plain versions, on small made-up rows with odd ones among them."""

import collections
import itertools
import math
import random
import re

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from questlog.llm import chat_trees, language_model, languages, mixing, near_duplicates, packing, spot_signatures, vector_search
from questlog.llm.tokens import load_tokenizer, tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def corpus(seed=1, families=12, copies=5):
    """Made-up texts: families of near copies, plus null, blank, short, repeated and very long ones."""
    r = random.Random(seed)
    word = lambda: r.choice(["the", "of", "and"]) if r.random() < 0.4 else "".join(r.choices("abcdeé", k=r.randint(1, 5)))
    texts = [None, "", " \t\n", "one", "One", "two words", "the 123 of", "a b\u00a0c d e f", " ".join(word() for _ in range(30_000))]
    for _ in range(families):
        base = [word() for _ in range(r.choice([6, 9, 40, 200]))]
        for _ in range(copies):
            changed = list(base)
            for _ in range(r.randint(0, max(1, len(base) // 25))):
                changed[r.randrange(len(base))] = word()
            texts.append(" ".join(changed).replace("b", r.choice("bB")))
    texts += texts[-3:]
    return [(i * 3, text, r.choice(["en", "fr", None]), r.choice(["s1", "s2", "S", None]), len(text or "")) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS).cache()


def plain_components(rows, percent=75):
    sets = {}
    for doc_id, text, *_ in rows:
        own = words(text)
        sets[doc_id] = {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        shared, both = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if shared and 100 * shared >= percent * both and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("block_shingles, key_shingles", [(1_000_000, 48), (300, 48), (300, None), (300, 80)])
def test_near_duplicates_match_all_pairs(docs, block_shingles, key_shingles):
    found = near_duplicates.component_members(docs, block_shingles=block_shingles, key_shingles=key_shingles).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == plain_components(corpus())


@pytest.mark.parametrize("key_shingles, least", [(None, 1.0), (48, 1.0), (4, 0.5)])
def test_share_of_just_similar_pairs_with_a_common_key(key_shingles, least):
    r, found = random.Random(3), 0
    for i in range(200):
        # 9 of 12 parts are in both texts, the others in one or the other; one word after another is a set of its words.
        own = [f"w{i}x{j}" for j in range(12 * r.randint(1, 60))]
        r.shuffle(own)
        part = len(own) // 12
        pair = " ".join(own[: 10 * part]), " ".join(own[: 9 * part] + own[10 * part :])
        batch = pa.RecordBatch.from_arrays([pa.array([1, 2]), pa.array(pair)], names=["doc_id", "text"])
        (sketch,) = near_duplicates._sketches(1, key_shingles)(iter([batch]))
        first, second = sketch["keys"].to_pylist()
        found += not set(first).isdisjoint(second)
    assert least * 200 <= found <= 200


@pytest.mark.parametrize("own_words", [40, 400])
def test_a_line_in_many_texts_makes_no_block_of_them(spark, own_words):
    line = " ".join(f"common{i}" for i in range(own_words // 3))
    texts = [" ".join([line, *(f"w{i}x{j}" for j in range(own_words))]) for i in range(100)]
    texts.append(texts[0] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sketches = docs.mapInArrow(near_duplicates._sketches(5, near_duplicates.KEY_SHINGLES), near_duplicates.SKETCH)
    (largest,) = near_duplicates.block_routes(sketches).groupBy("leader").count().agg({"count": "max"}).first()
    assert largest == 2


def test_packing_keeps_every_token_once(docs):
    pieces = packing.token_pieces(docs, capacity=64).cache()
    packed = packing.pack(pieces, capacity=64).toPandas()
    tokenizer = load_tokenizer(tokenizer_file())
    by_doc = packed.sort_values("piece").groupby("doc_id")
    for doc_id, text, *_ in corpus():
        own = by_doc.get_group(doc_id)
        ids = np.frombuffer(b"".join(map(bytes, own.ids)), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (own.length.iloc[1:] == 64).all() and own.start.tolist() == [0, *own.length.cumsum()][:-1]
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()][:-1] and sequence.length.sum() <= 64
    assert packed.sequence_id.nunique() <= 1.03 * packed.length.sum() / 64 + 1
    rows = packing.sequences(packing.pack(pieces, capacity=64)).collect()
    assert all(len(row.ids) == 4 * row.length for row in rows) and len(rows) == packed.sequence_id.nunique()


@pytest.mark.parametrize("seed", range(20))
def test_packing_plan_is_gapless(seed):
    r = random.Random(seed)
    capacity = r.choice([3, 10, 64])
    counts = {r.randint(1, capacity): r.randint(1, 40) for _ in range(12)}
    used = collections.defaultdict(list)
    for run in packing.plan_runs(counts, capacity):
        for rank in range(run.first_rank, run.last_rank + 1):
            nth, place = divmod(rank - run.first_rank, run.per_sequence)
            used[run.first_sequence + nth].append((run.first_offset + place * run.length, run.length))
    assert collections.Counter(length for x in used.values() for _, length in x) == counts
    for parts in used.values():
        parts.sort()
        assert [start for start, _ in parts] == [0, *itertools.accumulate(n for _, n in parts)][:-1]
        assert sum(n for _, n in parts) <= capacity


def test_mixing_meets_targets_and_repeats_itself(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 9}", i % 50) for i in range(9000)] + [(9001, None, 7), (9002, "empty", 0), (9003, "none", None)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("Target", F.lit("old"))
    mixed = mixing.mix_sources(table, (3, 1, 2), 1.5).toPandas()
    again = mixing.mix_sources(table.repartition(7), (3, 1, 2), 1.5).toPandas()
    assert mixed.sort_values("doc_id").copies.tolist() == again.sort_values("doc_id").copies.tolist()
    assert mixed.copies.max() <= 2 and "Target" not in mixed
    totals = {key: sum(size or 0 for _, source, size in rows if source == key) for _, key, _ in rows}
    weight = dict(zip(sorted((x for x in totals if x), key=str) + [None], itertools.cycle((3, 1, 2))))
    target, left, free = {}, 1.5 * sum(totals.values()), set(totals)
    while free:  # the resharing, step by step
        share = {x: left * weight[x] / sum(weight[y] for y in free) for x in free}
        full = {x for x in free if share[x] > 2 * totals[x]} or free
        for x in full:
            target[x] = min(share[x], 2 * totals[x])
            left -= target[x]
        free -= full
    for source, own in mixed.groupby(mixed.source.fillna("?")):
        expected = target[None if source == "?" else source]
        assert own.target.iloc[0] == pytest.approx(expected)
        assert abs((own.copies * own["size"].fillna(0)).sum() - expected) <= 100


def test_vector_search_is_exact(spark):
    r = np.random.default_rng(3)
    vectors = [(i, r.normal(size=40).tolist()) for i in range(300)]
    vectors += [(300, vectors[0][1]), (301, None), (302, [1.0, None]), (303, [float("nan")] * 40), (304, [2.0]), (305, [1e12] * 40)]
    whole = vector_search.quantised(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), 256, "vec_id", "embedding")
    found = vector_search.top_k(whole.where("vec_id % 50 = 0"), whole, 5).collect()
    kept = {i: [math.floor(256 * x) for x in v] for i, v in vectors if i not in (301, 302, 303)}
    expected = set()
    for query in (i for i in kept if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(kept[query], v)), i) for i, v in kept.items() if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert set(map(tuple, found)) == expected
    assert vector_search.top_k(whole.limit(0), whole.limit(0), 5).count() == 0


@pytest.mark.parametrize("fan_out", [256, 3])
def test_language_model_matches_plain_counts(docs, fan_out):
    scored = language_model.score_texts(docs, F.col("doc_id") % 2 == 0, block_bytes=20_000, fan_out=fan_out).collect()
    tokens = {doc_id: [*words(text), None] for doc_id, text, *_ in corpus()}
    learned = [own for doc_id, own in tokens.items() if doc_id % 2 == 0]
    count = collections.Counter(token for own in learned for token in own)
    # Each token after the one or two words before it.
    read = [(tuple(["<start>", *own][max(0, i + 1 - n) : i + 1]), token) for own in learned for i, token in enumerate(own) for n in (1, 2) if i + 1 >= n]
    seen, state = collections.Counter(read), collections.Counter(a for a, _ in read)
    group = lambda a, n: (len(a), int(math.log2(n)))
    met = collections.Counter(group(a, state[a] - 1) for a, _ in read if state[a] > 1)
    new = collections.Counter(group(a, state[a] - 1) for a, b in read if state[a] > 1 and seen[a, b] == 1)
    total = sum(count.values())

    def weight(a, b):
        if not a:
            return (count[b] - 0.5 if b in count else 0.5 * len(count)) / total
        if not state[a]:
            return weight(a[1:], b)
        novelty = (new[group(a, state[a])] + 1) / (met[group(a, state[a])] + 2)
        return (1 - novelty) * seen[a, b] / state[a] if seen[a, b] else novelty * weight(a[1:], b)

    assert len(scored) == len(tokens)
    for row in scored:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(x in count for x in own), total)
        histories = [tuple(["<start>", *own][max(0, i - 1) : i + 1]) for i in range(len(own))]
        assert row.score == pytest.approx(sum(math.log10(weight(*x)) for x in zip(histories, own)))
    for a in [*list(state)[:50], *list(state)[-50:]]:  # no state gives away more than it has
        assert sum(weight(a, b) for b in count) + weight(a, "never seen") <= 1 + 1e-9


@pytest.mark.parametrize("steps", [1, 2, 3])
def test_requests_of_a_block_do_not_grow_with_the_number_of_blocks(steps):
    route, keys = language_model.Route(4, steps), np.sort(np.random.default_rng(1).integers(0, 2**64, 500, np.uint64))
    held = {block: keys[block % 4 :: 4] for block in range(4**steps)}
    for step in range(steps):
        sent = [row for node, own in held.items() for row in route.send(step, node, 1, own, np.ones(len(own)))]
        assert len(sent) == 4 * 4**steps
        held = collections.defaultdict(lambda: np.empty(0, np.uint64))
        for node, _, _, _, planes, _ in sent:
            held[node] = np.union1d(held[node], np.cumsum(language_model._values(planes), dtype=np.uint64))
    # Each key has ended up in one place.
    assert np.array_equal(np.sort(np.concatenate(list(held.values()))), keys)


def test_languages_are_told_apart(spark):
    texts = {"en": "the house and the garden with this thing", "de": "das haus und der garten nicht schön für", "fr": "la maison et le jardin avec une très"}
    r = random.Random(5)
    rows = [(i, " ".join(r.choices(texts[lang].split(), k=30)), lang, 0) for i, lang in enumerate(list(texts) * 30)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, score long")
    profiles = languages.language_profiles(table.where("doc_id < 60"))
    guessed = languages.identify(table.where("doc_id >= 60"), profiles)
    assert guessed.where("lang != lang_pred or score not between 0 and 1").isEmpty() and guessed.columns.count("score") == 1
    odd = languages.identify(spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string"), profiles)
    assert {row.lang_pred for row in odd.collect()} == {"und"}
    assert languages.language_profiles(table.limit(0)) == {}


def test_fingerprints(spark):
    a = "The cat sat on the mat and the dog of a neighbour was in the garden"
    rows = [(a, a.upper() + "!"), (a, a.replace("dog", "cow")), (a, "menu home login"), (None, ""), ("x", "y")]
    pairs = spark.createDataFrame(rows, "a string, b string").select(
        spot_signatures.signatures(F.col("a")).alias("a"), spot_signatures.signatures(F.col("b")).alias("b")
    )
    same, close, other, blank, short = (x[0] for x in pairs.select(spot_signatures.likeness(F.col("a"), F.col("b"))).collect())
    assert same == blank == 1 and 0.3 < close < 1 and other == short == 0
    prints = pairs.select(spot_signatures.fingerprint(F.col("a")), spot_signatures.fingerprint(F.col("b"))).collect()
    assert prints[0][0] == prints[0][1] != prints[1][1] and len(prints[0][0]) % 8 == 0


def test_conversations_share_first_turns_and_read_back(spark):
    # Made-up chats; some texts look like the turn markers themselves.
    odd = ["</turn>", "\\</turn>", "\n</turn>\n", '<turn "user">\n', "\\", "", None, "<|endoftext|>"]
    rows = [(i, 0, "system", "Shared instructions, the same for all") for i in range(40)]
    rows += [(i, 1, "user", f"Question {i // 4}") for i in range(40)]
    rows += [(i, 2, "assistant", odd[i % len(odd)]) for i in range(40)] + [(None, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    sequences = chat_trees.chat_sequences(table.coalesce(1), max_tokens=100_000).collect()
    decode = chat_trees.load_ranks(tokenizer_file("byte_bpe_50k.tiktoken")).decode_bytes
    read = {}
    for sequence in map(lambda row: row.asDict(recursive=True), sequences):
        assert decode(sequence["ids"]).count(b"Shared instructions") <= 1
        for segment in sequence["segments"]:
            before = sum(x["stop"] - x["start"] for x in segment["attends"])
            assert sequence["position_ids"][segment["start"]] == before
        for conv_id, formatted, loss in chat_trees.read_back(sequence, decode):
            read[conv_id] = chat_trees.parse_turns(formatted), loss
    for i in range(40):
        own = [(role, text or "") for conv_id, _, role, text in rows if conv_id == i]
        assert read[i] == (own, [own[2][1]])
    assert read[None] == ([("", "")], []) and len(read) == 41
    small = chat_trees.chat_sequences(table, max_tokens=60)
    assert small.select(F.explode("conversations")).count() == 41
    assert chat_trees.chat_sequences(table.limit(0)).count() == 0


def test_pipeline_stages_take_odd_and_empty_tables(spark, docs):
    added = {"size": F.lit(1), "score": F.col("doc_id") + 0.5, "lang_pred": F.lit("own"), "a.b": F.col("doc_id") * 2, "document": F.lit("d")}
    given = docs.withColumns(added)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        given = stage(spark, given, "")
        assert given.columns == [*docs.columns, *added]
        for row in given.collect():
            assert (row["size"], row["lang_pred"], row["document"]) == (1, "own", "d")
            assert (row["score"], row["a.b"]) == (row["doc_id"] + 0.5, row["doc_id"] * 2)
    assert corpus_pipeline.pack_sequences(spark, given, "").count() >= given.count()
    empty = docs.limit(0)
    assert [stage(spark, empty, "").count() for _, stage in corpus_pipeline.STAGES] == [0] * 4


def test_operators_take_empty_tables(docs):
    empty = docs.limit(0)
    assert near_duplicates.component_members(empty).count() == 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0
    assert mixing.mix_sources(empty.withColumn("size", F.lit(1)), (1,), 1.0).count() == 0


def test_pipeline_returns_the_tokens_of_every_sequence(spark, docs):
    given = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    packed = corpus_pipeline.pack_sequences(spark, given, "").cache()
    expected = {(x.doc_id, x.piece): bytes(x.ids) for x in packing.token_pieces(given).collect()}
    assert {(x.doc_id, x.piece): bytes(x.ids) for x in packed.collect()} == expected
    assert sum(len(x.ids) for x in packing.sequences(packed).collect()) == sum(map(len, expected.values()))


def test_copies_of_a_query_take_no_place_from_its_neighbours(spark):
    rows = [(1, [9, 0])] * 8 + [(2, [5, 0]), (3, [4, 0]), (3, [4, 0]), (4, [1, 0])]
    vectors = spark.createDataFrame(rows, "vec_id long, values array<long>")
    found = vector_search.top_k(vectors.where("vec_id = 1"), vectors, k=4).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 45), (1, 2, 3, 36), (1, 3, 3, 36), (1, 4, 4, 9)]
