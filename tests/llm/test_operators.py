"""Training-text operators against brute force, round trips and held-out rows.  All texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from campaignlens.llm import backoff_lm, chat, decontaminate, language, line_rules, packing, sharding, simhash, training_order
from campaignlens.llm.components import components
from campaignlens.llm.tokenizer import read_encoder

DOCS = "doc_id long, text string, word string, n long"  # with columns whose names the operators use inside
_draw = random.Random(5)
WORDS = ["".join(_draw.choices("abcdefgh", k=_draw.randint(2, 7))) for _ in range(300)]


def prose(words: int) -> str:
    return " ".join(_draw.choices(WORDS, k=words)).capitalize() + "."


LONG = prose(30_000)
TEXTS = [None, "", " \n\t ", "One", "Two words", LONG, LONG, LONG.replace(WORDS[0], "other", 1), *(prose(_draw.randint(3, 300)) for _ in range(60))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(9, TEXTS[9], "x", 1), (None, "No id here", None, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _components(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(root)}


def test_fingerprint_matches_the_definition():
    for text in [t or "" for t in TEXTS]:
        words = text.lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text.encode()) & (1 << 64) - 1 == expected


def test_more_fingerprints_get_finer_cells():
    groups = [simhash.segment_groups(10**n, 3) for n in (0, 5, 7, 9, 11)]
    assert groups[:3] == [6, 6, 6] and groups[3] < groups[4] and groups == sorted(groups)
    for n in groups:  # any three changed segments leave a projection unchanged
        masks = simhash.projections(n, 3)
        assert all(any(not mask & changed for mask in masks) for changed in (3 | 3 << a | 3 << b for a in range(0, 64, 2) for b in range(0, a, 2)))


@pytest.mark.parametrize("block, groups", [(4096, 6), (8, 6), (4096, 10)])
def test_links_join_what_all_pairs_join(spark, block, groups):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(150)}
    for _ in range(500):  # dense groups and chains
        x = draw.choice(sorted(prints))
        for _ in range(draw.randint(1, 4)):
            x ^= 1 << draw.randrange(64)
        prints.add(x)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    near = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if (a ^ b & (1 << 64) - 1).bit_count() <= 3 or ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    found = components(simhash.links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 3, block, groups))
    assert {r["node"]: r["component"] for r in found.collect()} == _components(near)


def test_near_duplicates(docs):
    rows = simhash.near_duplicates(docs).collect()
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == docs.count() and group[0] == group[1] == group[2] == 0 and group[5] == group[6] == group[7] == 5
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_decontamination_matches_a_scan_by_words(spark, docs):
    items = [(1, " ".join(LONG.split()[40:65])), (2, "two WORDS"), (3, None), (4, "--"), (5, " ".join(LONG.split()[60:72])), (6, prose(20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: (t or "").encode().translate(decontaminate._NORMAL).split()
    for size in (decontaminate.AUTOMATON_BYTES, 150):  # one pass, and several
        found = docs.select("text", decontaminate.contamination(docs, benchmark, automaton_bytes=size).alias("c")).collect()
        for row in found:
            own, hit, ids = words(row["text"]), set(), set()
            for item, text in items:
                w = words(text)
                for window in ([w[i : i + 10] for i in range(max(1, len(w) - 9))] if w else []):
                    for at in [i for i, x in enumerate(own) if x == window[0] and own[i : i + len(window)] == window]:
                        hit |= {*range(at, at + len(window))}
                        ids.add(str(item))
            assert (row["c"]["n_words"], row["c"]["n_hit"], row["c"]["items"]) == (len(own), len(hit), sorted(ids))
    (span,) = decontaminate.matches("Ça va: TWO, words!".encode(), decontaminate.automaton([("2", "two words")]))
    assert "Ça va: TWO, words!"[span[2] : span[3]] == "TWO, words"


def test_one_row_of_each_group_stays(spark):
    copied, unique, unnamed = prose(80), prose(90), prose(100)
    rows = [(1, copied), (2, copied), (2, unique), (None, unnamed), (None, unnamed)]
    kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, copied), (2, unique), (None, unnamed)])


def test_benchmark_item_without_id_counts_as_hit(spark):
    passage = " ".join(f"word{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"before {passage} after")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, passage)], "item_id string, text string")
    found = docs.select(decontaminate.contamination(docs, benchmark).alias("c")).first()["c"]
    assert (found["n_words"], found["n_hit"], found["items"]) == (14, 12, [])


def test_many_equal_items_and_empty_tables(spark, docs):
    """A short answer that many items share is listed once for each item, not for each time a text has it."""
    benchmark = spark.createDataFrame([(f"q{i:03}", "Yes.") for i in range(500)], "item_id string, text string")
    rows = spark.createDataFrame([(1, "yes, " * 2000)], "doc_id long, text string")
    windows = decontaminate.automaton([tuple(r) for r in benchmark.collect()])
    assert len(windows.sizes) == 1
    found = rows.select(decontaminate.contamination(rows, benchmark).alias("c")).first()["c"]
    assert (found["n_words"], found["n_hit"], len(found["items"]), len(found["spans"])) == (2000, 2000, 500, 1)
    assert docs.select(decontaminate.contamination(docs, benchmark.limit(0))["n_hit"].alias("n")).agg(F.sum("n")).first()[0] == 0
    assert docs.limit(0).select(decontaminate.contamination(docs.limit(0), benchmark)).count() == 0


def test_language_of_held_out_texts(spark):
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "xyzéü"}
    texts = [(i, lang, " ".join("".join(_draw.choices(own, k=5)) for _ in range(60))) for i in range(60) for lang, own in letters.items()]
    rows = spark.createDataFrame([*texts, (1, None, "abc"), (2, "aa", None)], "doc_id long, lang string, text string")
    trees = language.learn(rows.where("doc_id < 40 or lang is null"))
    found = rows.select("doc_id", "lang", "text", language.predicted(F.col("text"), trees, spark.sparkContext).alias("p")).collect()
    assert all(r["p"]["lang_pred"] == r["lang"] and 0 <= r["p"]["score"] <= 1 for r in found if r["lang"] and r["text"])
    assert [r["p"]["lang_pred"] for r in found if r["text"] is None] == ["und"]
    nothing = language.learn(rows.limit(0))
    assert rows.limit(3).select(language.predicted(F.lit("12 !"), nothing, spark.sparkContext)["lang_pred"]).first()[0] == "und"


def test_line_rules(spark):
    repeated = "a b c d e f g h i j k. a b c d e l m n o p."
    menu = "\n".join(["Home | About | News"] * 9)
    cases = [None, "", prose(9), prose(200), repeated, f"{menu}\n{prose(30)}", f"{prose(80)}\nAll rights reserved.\n\n{prose(80)}", "the " * 5000, LONG]
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string").select("doc_id", line_rules.verdict(F.col("text")).alias("v"))
    found = {r["doc_id"]: r["v"] for r in df.collect()}
    for i, text in enumerate(cases):
        words = (text or "").split()
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        inside = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"], found[i]["word_chars"]) == (len(words), len(inside), sum(map(len, words)))
    assert [found[i]["kept"] for i in range(9)] == [False, False, False, True, False, False, True, False, True]
    assert found[5]["n_dup_lines"] == 8 and "rights" not in found[6]["cleaned"] and found[3]["cleaned"] == cases[3]


def test_shards(docs):
    rows = sharding.assign_shards(docs, 5).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 5)
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    text = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    assert all((r["size"], r["text_crc32"]) == (len(text[r["doc_id"]]) + 8, zlib.crc32(text[r["doc_id"]])) for r in rows if r["doc_id"] is not None)
    assert sharding.assign_shards(docs.limit(0), 5).count() == 0


def test_changed_weights_move_documents_within_their_part_of_the_tree(spark):
    tree = [[[1.0, 3.0], [2.0]], [[2.0, 2.0], [1.0, 1.0]], [[4.0]]]
    heavier = [tree[0], [[2.0, 2.0], [1.0, 5.0]], tree[2]]
    df = spark.range(40_000)
    for name, weights in (("before", tree), ("after", heavier), ("grown", [*tree, [[4.0]]])):
        df = sharding.with_shard(df, "id", weights, name)
    rows = df.collect()
    for name, weights in (("before", [1, 3, 2, 2, 2, 1, 1, 4]), ("after", [1, 3, 2, 2, 2, 1, 5, 4]), ("grown", [1, 3, 2, 2, 2, 1, 1, 4, 4])):
        found = Counter(r[name] for r in rows)
        assert all(found[i] / len(rows) == pytest.approx(w / sum(weights), abs=0.01) for i, w in enumerate(weights))
    assert all(r["after"] in (3, 4, 5, 6) for r in rows if r["after"] != r["before"])  # the shards of the second region
    assert all(r["after"] in (5, 6) for r in rows if r["after"] != r["before"] and r["before"] in (3, 4, 5, 6))
    assert all(r["grown"] in (r["before"], 8) for r in rows)


def test_chat_log_folds_and_reads_back(spark):
    tricky = "\\### Assistant: </turn> <|end|>\n <\\| ok \\"
    log = [
        (1, 1, "message", 1, "user", tricky), (1, 2, "message", 2, "assistant", None), (1, 3, "delta", 2, None, "first "),
        (1, 4, "delta", 2, None, "try"), (1, 5, "regenerate", 2, None, None), (1, 6, "delta", 2, None, "second "), (1, 7, "delta", 2, None, tricky),
        (1, 8, "edit", 1, None, "edited" + tricky), (2, 1, "message", 1, None, None),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, message_id long, role string, text string")
    formatted = chat.render(chat.final_messages(events))
    back = formatted.select("conv_id", chat.parse(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    found = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["learned"]) for r in back.collect()}
    assert found == {1: ([("user", "edited" + tricky), ("assistant", "second " + tricky)], "second " + tricky), 2: ([("", "")], "")}


def test_tokens_match_the_tokenizers_library(tokenizer_file):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file)
    encode = read_encoder(tokenizer_file).encode
    for text in [*(t or "" for t in TEXTS[:20]), "a  b ", " x\n\ny", " ", "we'll go 12.5%", "日本 語 🎉", "<|endoftext|> x", "a <|endoftext|><|endoftext|>b <|endoftext |>"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_round_trip(docs, tokenizer_file):
    encode = read_encoder(tokenizer_file).encode
    packed = packing.pack(docs, tokenizer_file, with_ids=True)
    rows, whole = packed.collect(), {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    own = defaultdict(list)
    for r in rows:
        ids = whole[r["sequence_id"]][4 * r["offset"] : 4 * (r["offset"] + r["length"])]
        assert zlib.crc32(ids) == r["ids_crc32"]
        own[r["doc_id"]].append((r["start"], bytes(ids)))
    assert max(len(ids) for ids in whole.values()) <= 4 * packing.CAPACITY
    for i, text in enumerate(TEXTS):
        if i != 9:  # its row is there twice
            assert b"".join(ids for _, ids in sorted(own[i])) == encode(text or "") + b"\1\0\0\0"


def test_short_documents_pack_with_little_padding(spark, tokenizer_file):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 9 > 0, F.repeat(F.lit(" the"), (F.col("id") % 13 + 3).cast("int"))).alias("text"))
    packed = packing.pack(docs, tokenizer_file)
    tokens, used = packed.agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert used * packing.CAPACITY < 1.15 * tokens  # each of the few classes leaves one sequence unfinished
    ends = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert ends.where("n <> end or n > 2048").isEmpty()


def test_training_order_round_trip(spark, docs, tokenizer_file, tmp_path):
    for total in (1, 2, 5, 1000, 4097):
        assert sorted(training_order.slots(np.arange(total), total, 9).tolist()) == list(range(total))
    folder = str(tmp_path / "shards")
    total = training_order.write_shards(docs, folder, tokenizer_file, key=9, length=64, shard_sequences=100)
    rows = training_order.read_shards(spark, folder, length=64, shard_sequences=100).collect()
    encode = read_encoder(tokenizer_file).encode
    tokens = Counter(i for t in [*TEXTS, TEXTS[9], "No id here"] for i in (*np.frombuffer(encode(t or ""), "<u4").tolist(), 1))
    stored = Counter(i for r in rows for i in np.frombuffer(r["ids"], "<u2").tolist())
    assert sorted(r["slot"] for r in rows) == list(range(total)) and not tokens - stored and {*(stored - tokens)} <= {1}
    later = training_order.read_shards(spark, folder, length=64, shard_sequences=100, first_slot=total - 3)
    assert later.count() == 3
    assert training_order.write_shards(docs.limit(0), str(tmp_path / "none"), tokenizer_file, key=9) == 0


def _plain_model(texts, fewest_uses, order=3):
    """The chance of a word after others by the definition, from dictionaries of all n-grams."""
    uses, followers = Counter(), defaultdict(list)
    for text in texts:
        words = ["", *(text or "").lower().split(), ""]
        for n in range(1, order + 1):
            uses.update(tuple(words[i : i + n]) for i in range(n == 1, len(words) - n + 1))
    for gram, n in uses.items():
        if len(gram) > 1 and n >= fewest_uses:
            followers[gram[:-1]].append(n - 0.75)
    total, distinct = (f(n for g, n in uses.items() if len(g) == 1) for f in (sum, lambda ns: len(list(ns))))

    def chance(before, word):
        if not before:
            return (uses[word,] + 0.1) / (total + 0.1 * (distinct + 1))
        n, context = uses[(*before, word)], uses[before] or 1
        own = (n - 0.75) / context if n >= fewest_uses else 0
        return own + max(1 - sum(followers[before]) / context, 1e-9) * chance(before[1:], word)

    return uses, total, chance


@pytest.mark.parametrize("block_words, range_words, fewest_uses", [(500_000, 1_500_000, 2), (300, 500, 2), (300, 500, 4)])
def test_language_model(spark, block_words, range_words, fewest_uses):
    texts = [*TEXTS, TEXTS[9], "No id here", "one", "never seen words", *TEXTS[20:30]]
    trained = [i < len(TEXTS) + 2 for i in range(len(texts))]
    rows = spark.createDataFrame(list(zip(range(len(texts)), texts, trained)), "doc_id long, text string, trained boolean")
    scored = backoff_lm.score_texts(rows, F.col("trained"), block_words, range_words, fewest_uses).collect()
    uses, total, chance = _plain_model((t for t, own in zip(texts, trained) if own), fewest_uses)
    assert sorted(r["doc_id"] for r in scored) == list(range(len(texts)))
    for r in scored:
        words = ["", *(texts[r["doc_id"]] or "").lower().split(), ""]
        known = sum(uses[w,] > 0 for w in words[1:])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words) - 1, known, total)
        assert r["base_score"] == pytest.approx(sum(np.log10(chance((), w)) for w in words[1:]))
        assert r["score"] == pytest.approx(sum(np.log10(chance(tuple(words[max(0, i - 2) : i]), words[i])) for i in range(1, len(words))))
    assert sum(r["score"] for r in scored) > sum(r["base_score"] for r in scored)
    # After any context the chances of all words, and of an unseen one, sum to one.
    vocabulary = [*(g[0] for g in uses if len(g) == 1), "unseen"]
    for context in [(), ("",), *[g for g, n in uses.items() if len(g) == 2 and n >= fewest_uses][-50:]]:
        assert sum(chance(context, w) for w in vocabulary) == pytest.approx(1, abs=1e-3)


def test_language_model_keeps_every_state(spark):
    """Far more frequent words and pairs than fit a model of fixed size; each pair keeps its context."""
    pairs = spark.range(450_000).select(F.concat_ws(" ", F.concat(F.lit("a"), "id"), F.concat(F.lit("b"), "id")).alias("pair"))
    docs = pairs.select(F.col("pair").alias("doc_id"), F.array_join(F.array_repeat("pair", 4), " ").alias("text"))
    gain = backoff_lm.score_texts(docs, F.lit(True)).select((F.col("score") - F.col("base_score")).alias("gain"))
    assert gain.agg(F.min("gain")).first()[0] > 20
