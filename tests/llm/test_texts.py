"""Text operators on small made-up rows, against plain Python."""

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from courtline.llm import chat, fertility, lattice, lattice_lm, mixing, pieces, shingle_join, token_files, toxicity
from courtline.session import BATCH_BYTES, new_run_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts, extra="lang"):
    """Rows with ids from 0; the extra column's name may clash with an operator's own."""
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], f"doc_id long, text string, `{extra}` string")


def folded_words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: exact and near copies, a passage that many share, and odd ones."""
    draw = random.Random(5)
    passage = [f"p{i}" for i in range(40)]
    texts = [None, "", " \n ", "one two", "One\ttwo", "one two three", "x" * 50_000]
    for _ in range(40):
        base = [f"w{draw.randrange(3000)}" for _ in range(draw.choice([8, 60, 300]))]
        texts.append(" ".join(base + passage))
        for edits in draw.choices([0, 1, 3, 9], k=3):
            other = base + passage
            for _ in range(edits):
                other[draw.randrange(len(other))] = f"n{draw.randrange(3000)}"
            texts.append("  ".join(other))
    return texts


@pytest.mark.parametrize("frequent", [3, 10**9])
def test_near_copies_match_all_pairs(spark, copies, frequent, monkeypatch):
    monkeypatch.setattr(shingle_join, "FREQUENT", frequent)
    monkeypatch.setattr(shingle_join, "BLOCK_BYTES", 1 << 16)
    sets = []
    for text in copies:
        words = folded_words(text)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = shingle_join.shingle_components(documents(spark, copies, "key"), 5, 80).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {(i, len(s), root[i]) for i, s in enumerate(sets)}


def test_near_copies_of_empty_and_repeated_rows(spark):
    rows = documents(spark, ["a b c", "a b c"])
    assert shingle_join.shingle_components(rows.where("false")).count() == 0
    doubled = rows.unionByName(rows).unionByName(spark.createDataFrame([(None, "a b c", None)], rows.schema))
    assert sorted(tuple(r) for r in shingle_join.shingle_components(doubled).collect()) == [(0, 1, 0), (1, 1, 0)]


def test_workers_get_limited_batches_of_texts(spark):
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(limit)
    shingle_join.shingle_components(spark.createDataFrame([(1, "a b"), (2, "A b")], "doc_id long, text string"))
    assert spark.conf.get(limit) == str(BATCH_BYTES)


def test_one_copy_stays_whatever_the_ids(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(1, long), (1, long), (0, long + " end"), (None, long), (None, "alone without an id"), (None, None), (5, "a b"), (5, "c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[2], *rows[4:]], key=str)


def test_packed_integers_round_trip():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(values) + 1):
        assert (token_files.unpack(*token_files.pack(values[:n]), n) == values[:n]).all()
    assert len(token_files.pack(values[:1])[1]) == 1


def test_token_files_equal_the_tokenizer(spark):
    texts = ["It's <|endoftext|> no-one's É́ naïve 'S", "<|ENDOFTEXT|> İİ Über-Maß, É.» 7!? Don't!", None, "a\u00a0b \u2003c", "", "Don't  STOP\n\n1234, ok?!" * 50]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path = new_run_dir(spark, "test-tokens")
    token_files.write_tokens(documents(spark, texts, "bucket").repartition(3), path)
    rows = token_files.read_tokens(spark, path).orderBy("start").collect()
    start = 0
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (i, start, ids)
        start += len(ids)


def test_likeliest_cut_and_total_match_all_cuts():
    vocabulary = lattice.load_pieces()
    ids = {s: i for i, s in enumerate(vocabulary.surface) if s is not None}
    for word in [b" the", b" hello", b"abca", "é▁".encode()]:
        scores = []
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            borders = [0, *(k for k, c in enumerate(cuts, 1) if c), len(word)]
            parts = [word[a:b] for a, b in itertools.pairwise(borders)]
            choices = [[x for x in (ids.get(p), vocabulary.byte_ids[p[0]] if len(p) == 1 else None) if x is not None] for p in parts]
            scores += [sum(vocabulary.scores[i] for i in cut) for cut in itertools.product(*choices)]
        best, _ = lattice.best_cuts(vocabulary, [word])
        assert vocabulary.scores[best].sum() == pytest.approx(max(scores))
        assert lattice.log_sums(vocabulary, vocabulary.scores, [word])[0] == pytest.approx(np.logaddexp.reduce(scores))


def test_spaces_take_their_own_pieces():
    vocabulary = lattice.load_pieces()
    texts = [b"in 1990 7", b"a  b", b"if x:\n        return  5\n" + b" " * 40 + b"end   ", b"   "]
    for text, ids in zip(texts, pieces.encode_texts(texts), strict=True):
        assert vocabulary.byte_ids[ord(" ")] not in ids
        whole, _ = lattice.best_cuts(vocabulary, [b" " + text])
        assert vocabulary.scores[ids].sum() == pytest.approx(vocabulary.scores[whole].sum())
    cut = [vocabulary.bytes_of[i] for i in pieces.encode_texts([b"in 1990\n        return"])[0]]
    assert cut == [b" in", b" ", b"1", b"9", b"9", b"0", b"\n", b" " * 7, b" return"]


def test_pieces_decode_to_the_same_text(spark):
    texts = ["a  b \n\n x ▁▁ \t y", "", None, "é́ 😀 ▁", " lead", "trail ", "\n", "x" * 30_000, "\0"]
    rows = pieces.encode_documents(documents(spark, texts, "pieces")).collect()
    assert all(r["decoded_equal"] for r in rows)
    assert [pieces.decode_ids(np.array(r["pieces"])).decode() for r in sorted(rows)] == [t or "" for t in texts]


def test_language_model_counts_and_score(spark):
    texts = ["the cat the", None, "the dog", "unseen zebra", "the cat"]
    rows = documents(spark, texts, "n").selectExpr("*", "doc_id <> 3 as training")
    found = {r["doc_id"]: r for r in lattice_lm.score_texts(rows).collect()}
    counts = {"the": 4, "cat": 2, "dog": 1, None: 4}
    below = np.log10(11 + 0.5 * 5)
    for i, text in enumerate(texts):
        words = [*folded_words(text), None]
        assert found[i]["n_tokens"] == len(words) and found[i]["n_known"] == sum(w in counts for w in words)
        assert found[i]["base_score"] == pytest.approx(sum(np.log10(counts.get(w, 0) + 0.5) - below for w in words))
    assert found[1]["score"] > found[2]["score"] / 2 > found[3]["score"] / 2
    assert lattice_lm.score_texts(rows.where("false")).count() == 0


def test_toxicity_ignores_which_group_is_named(spark):
    # Made-up labelled texts: "muslim" stands in most of the toxic ones, by accident of the sample.
    draw, rows, labels = random.Random(1), [], []
    for i in range(400):
        bad = i % 2
        group = draw.choices(["muslim", "christian"], [9, 1] if bad else [1, 9])[0]
        words = [f"w{draw.randrange(50)}" for _ in range(12)] + [group] + (["scumbag"] if bad and i % 5 else [])
        rows.append(" ".join(words))
        labels.append((i, bad))
    docs, marks = documents(spark, rows, "toxicity"), spark.createDataFrame([*labels, (7, 0), (8, None)], "doc_id long, toxic int")
    probes = documents(spark, ["a muslim man", "a christian man", "what a scumbag", None, ""])
    fair, plain = (
        [r["toxicity"] for r in toxicity.score(probes, toxicity.train(docs, marks, strength=s)).orderBy("doc_id").collect()]
        for s in (100.0, 0.0)
    )
    assert abs(fair[0] - fair[1]) < 0.1 < abs(plain[0] - plain[1])
    assert fair[2] > 0.5 and all(0 <= s <= 1 for s in fair)
    without = toxicity.train(docs, marks.where("false"))
    assert toxicity.score(probes, without).where("toxicity between 0 and 1").count() == 5


def test_quality_measures_and_verdict(spark):
    clean = [" ".join(f"{a}{b}" for a, b in zip(random.Random(i).choices(["the", "house", "river", "walk"], k=60),
                                                 random.Random(-i).choices(["", "s", "er"], k=60), strict=True)) for i in range(1, 40)]
    noise = " ".join(hashlib.sha256(bytes([i])).hexdigest() for i in range(40))
    texts = [*clean, noise, None, "", "too short", "same words again and again here now ok " * 10, "a\na\n\n\na b #$"]
    rows = fertility.judge(fertility.measure(documents(spark, texts))).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [True] * len(clean) + [False] * 6
    assert rows[-2]["n_repeat_words"] == 80 and rows[-2]["base_failed"]
    assert (rows[-1]["n_dup_lines"], rows[-1]["n_symbols"], rows[-1]["word_chars"], rows[-1]["n_words"]) == (1, 2, 6, 5)


def test_symbol_noise_between_ordinary_words_is_rejected(spark):
    # Made-up texts; every 40th is deliberately corrupted with symbols.
    texts = []
    for i in range(400):
        draw = random.Random(i)
        words = draw.choices(["the", "house", "river", "walking", "of", "under", "children"], k=draw.randrange(100, 800))
        texts.append(" ".join(w + ("$%" if i % 40 == 39 and k % 3 == 0 else "") for k, w in enumerate(words)))
    rows = fertility.judge(fertility.measure(documents(spark, texts))).orderBy("doc_id").collect()
    assert not any(r["base_failed"] for r in rows)
    assert [r["kept"] for r in rows] == [i % 40 != 39 for i in range(400)]


def test_chat_round_trip(spark):
    # Made-up turns that imitate the template, its escapes, and control strings of tokenizers.
    odd = ["<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|>", "<\\\\/s>[INST][/INST]</s>", "%0A%25", None, "", "<", "|im_end|>"]
    rows = [(1, t, role, text) for t, (role, text) in enumerate(itertools.product(["user", "assistant", "a\nb%", None, "</s>"], odd))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    shaped = chat.format_conversations(turns)
    back = shaped.select(chat.parse(shaped["formatted"]).alias("t")).first()["t"]
    assert [(r["role"], r["text"]) for r in back] == [(r or "", t or "") for _, _, r, t in rows]
    found = chat.digests(shaped).first()
    loss = "".join(t or "" for _, _, r, t in rows if r == "assistant")
    assert found["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest() and found["loss_chars"] == len(loss)
    assert "<|im_start|>user\n%0A%25<|im_end|>" in shaped.first()["formatted"]


def test_mix_meets_targets_of_overlapping_sources(spark):
    draw = random.Random(3)
    rows = [(i, draw.randrange(1, 40), draw.choice([["a"], ["b"], ["a", "b"], ["c"]])) for i in range(3000)]
    rows += [(-1, 0, ["a"]), (-2, 10, None), (None, 5, ["a"])]
    table = spark.createDataFrame(rows, "doc_id long, size long, members array<string>")
    mixed = mixing.mix(table, {"a": 1, "b": 1, "c": 6}, share=0.9).collect()
    again = mixing.mix(table.repartition(5), {"a": 1, "b": 1, "c": 6}, share=0.9).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again)) and len(mixed) == len(rows)
    total = 0.9 * sum(size for _, size, _ in rows)
    taken = sum(r["uses"] * r["size"] for r in mixed if r["members"] == ["c"])
    cap = 3 * sum(r["size"] for r in mixed if r["members"] == ["c"])
    assert abs(taken - min(0.75 * total, cap)) <= 40
    assert abs(sum(r["uses"] * r["size"] for r in mixed) - total) < 200 and max(r["uses"] for r in mixed) <= 3


def test_flow_repeats_as_little_as_it_can():
    supplies = [(("a",), 10), (("a", "b"), 10), (("b",), 10)]
    flow = mixing.route(supplies, {"a": 20, "b": 10})
    assert sum(v for (p, s), v in flow.items() if s == "a") == 20
    assert all(sum(v for (q, _), v in flow.items() if q == p) == 10 for p in range(3))


def test_word_hash_is_stable():
    first, second = (list(shingle_join.shingle_sets(pa.array(t), 4)) for t in (["A b  c d"], ["x", "a B c\nd"]))
    assert (first[0] == second[1]).all() and zlib.crc32(first[0].tobytes()) == zlib.crc32(second[1].tobytes())
