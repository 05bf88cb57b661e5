"""The text operators on small rows that the tests make up."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratum.llm import chat, decontamination, fuzzy_hash, packing, quality, token_counts, token_files, toxicity
from stratum.llm.language_model import score_texts
from stratum.llm.storage import fresh_folder
from stratum.llm.tokenizer import load, read_tokenizer, tokenizer_file

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no tokenizers")
ODD = [None, "", " ", "\n\n", "a   b\n\n c\n", "don't 'S 12 …", "x<|endoftext|>y  Z", "á b", "İI ΣΑΣ.", "日本 語。", "\x1c\x85a\tB",
       "The cat, the CAT. " * 900, "½²x ١٢ ok!!", "same", "same"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with extra columns named like the operators' own."""
    return spark.createDataFrame([(t, i, "s", i) for i, t in enumerate(ODD)], "text string, doc_id int, score string, length int")


def ids(text, name="word_bpe_49k.json"):
    return load(read_tokenizer(tokenizer_file(name))).encode(text or "", add_special_tokens=False).ids


def test_token_counts_are_the_librarys(odd):
    for r in token_counts.count_tokens(odd, tokenizer_file("byte_bpe_50k.json")).collect():
        text, n = ODD[r["doc_id"]] or "", len(ids(ODD[r["doc_id"]], "byte_bpe_50k.json"))
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 512), text[:40]


def test_packed_pieces_hold_each_id_once_without_gaps(odd):
    rows = packing.pack_documents(odd, tokenizer_file("word_bpe_49k.json"), capacity=64).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(ODD):
        want, at = np.array([*ids(text), 1], "<u4"), 0
        for r in sorted(docs[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(want)
            assert r["ids_crc32"] == zlib.crc32(want[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(want)
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64


def test_histogram_packing_places_every_rank_once():
    rng = random.Random(5)
    histogram = {n: rng.randint(1, 300) for n in rng.sample(range(1, 101), 40)}
    used, seen = defaultdict(set), defaultdict(set)
    for length, rank, n, copies, first, offset in packing.pack_lengths(histogram, 100):
        for i in range(n * copies):
            assert rank + i not in seen[length]
            seen[length].add(rank + i)
            at = offset + i // n * length
            place = set(range(at, at + length))
            assert at + length <= 100 and not place & used[first + i % n]
            used[first + i % n] |= place
    assert {k: len(v) for k, v in seen.items()} == histogram
    # Half of these lengths leave no room for a second piece of their kind; packing stays near the bound.
    assert len(used) <= 1.1 * sum(map(len, used.values())) / 100


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_files_read_back_in_order(spark, odd, encoding):
    folder = fresh_folder(spark, "test-tokens")
    token_files.write_token_files(odd, folder, tokenizer_file("word_bpe_49k.json"), encoding=encoding)
    start = 0
    for r in token_files.token_checksums(token_files.read_token_files(spark, folder)).orderBy("doc_id").collect():
        want = np.array([*ids(ODD[r["doc_id"]]), 2], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


def test_fingerprints_follow_edits_and_not_other_texts(spark):
    rng = random.Random(2)
    texts = [" ".join(str(rng.random())[2:8] for _ in range(k)) for k in (3, 40, 900)]
    rows = [(t, t[:len(t) * 4 // 5] + "edited", texts[i - 1]) for i, t in enumerate(texts)]
    found = fuzzy_hash.fingerprint_texts(spark.createDataFrame(rows + [(None, "", "x")], "a string, b string, c string"), ["a", "b", "c"])
    near = found.select(fuzzy_hash.likeness(F.col("a"), F.col("a")), fuzzy_hash.likeness(F.col("a"), F.col("b")), fuzzy_hash.likeness(F.col("a"), F.col("c"))).collect()
    assert all(same == 1 and edited > 0.5 > other for same, edited, other in near[:3])
    assert tuple(near[3]) == (1, 1, 0)


def test_events_fold_into_final_messages(spark):
    # A made-up log: a streamed answer is edited, then an earlier one is generated again.
    log = [(1, 1, "message", None, "user", "hi </s><s>x"), (1, 2, "message", None, "assistant", "he"), (1, 3, "delta", 2, None, "llo"),
           (1, 3, "delta", 2, None, "llo"), (1, 4, "message", None, "user", "more"), (1, 5, "regenerate", 2, None, "new "),
           (1, 6, "delta", 2, None, "<\\s>answer"), (1, 7, "message", None, "user", "bye"), (1, 8, "edit", 7, None, "bye!"), (2, 1, "message", None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, action string, target long, role string, text string")
    found = {r["conv_id"]: r for r in chat.read_chats(chat.format_chats(events)).collect()}
    assert [tuple(t) for t in found[1]["turns"]] == [("user", "hi </s><s>x"), ("assistant", "new <\\s>answer"), ("user", "bye!")]
    assert found[1]["loss_text"] == "new <\\s>answer"
    assert [tuple(t) for t in found[2]["turns"]] == [("", "")] and found[2]["loss_text"] == ""


def test_benchmark_passages_are_found_whatever_their_place(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("aeiourstln") for _ in range(rng.randint(2, 7)))
    items = [[word() for _ in range(k)] for k in (3, 14, 30, 61, 200)]
    docs, want = [(None, -1), ("", -2), (" ".join(word() for _ in range(500)), -3)], set()
    for i, item in enumerate(items):
        for shift in range(5):
            text = [word() for _ in range(40 + shift)] + [w.upper() + "!" for w in item] + [word() for _ in range(9)]
            docs.append((" ".join(text), 10 * i + shift))
            want.add((10 * i + shift, i, 40 + shift))
    docs = spark.createDataFrame(docs, "text string, doc_id long")
    bench = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(9, ""), (8, None)], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in decontamination.find_leaks(docs, bench).collect()} == want
    assert {r["doc_id"] for r in decontamination.drop_leaks(docs, bench).collect()} == {-1, -2, -3}


def test_benchmark_passages_are_found_with_words_changed_added_or_missing():
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("aeiourstln") for _ in range(rng.randint(3, 8)))
    bags = lambda words: Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    items = [[word() for _ in range(k)] for k in range(15, 75)]
    texts, want = [], set()
    for i, item in enumerate(items):
        middle, few = len(item) // 2, len(item) // 6
        for passage in (item[:middle] + [word()] + item[middle + 1:], item[:middle] + [word()] + item[middle:],
                        item[:middle] + item[middle + 1:], item[:-few], item[few:], item[:-2 * few]):
            a, b = bags(item), bags(passage)
            if (a & b).total() / (a | b).total() >= decontamination.SIMILARITY:
                want.add((len(texts), i))
            texts.append(" ".join([word() for _ in range(30)] + passage + [word() for _ in range(30)]))
    found = decontamination.matches(decontamination.Items(list(range(60)), [" ".join(item) for item in items]), pa.array(texts))
    assert {(row, item) for row, item, *_ in found} == want and len(want) > 200


def test_best_passage_is_that_of_all_runs():
    rng = np.random.default_rng(8)
    for _ in range(300):
        own, text = (rng.integers(0, 6, rng.integers(1, n)).astype(np.uint64) for n in (9, 25))
        runs = [(Counter(text[i:j].tolist()), -i) for i in range(len(text)) for j in range(i + 1, len(text) + 1)]
        bag = Counter(own.tolist())
        alike = max((bag & run).total() / (bag | run).total() for run, _ in runs)
        found = decontamination.best_passage(own, text, 0.6)[0]
        assert found == (alike if alike >= 0.6 else 0)


def test_windows_within_the_radius_are_all_found():
    rng = np.random.default_rng(1)
    items = decontamination.Items([0], [" ".join(map(str, range(100, 140)))])
    key, (marks, _, _) = next(iter(items.groups.items()))
    flips = [sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for k in range(6) for _ in range(40)]
    found = {w for w, _, _ in items.near(key, marks[0] ^ np.array(flips, np.uint64))}
    close = {i for i, f in enumerate(flips) if min(int(m ^ marks[0] ^ np.uint64(f)).bit_count() for m in marks) <= decontamination.RADIUS}
    assert found == close


def test_toxicity_learns_from_examples_among_unlabelled_text(spark):
    rng = random.Random(6)
    word = lambda: rng.choice("bcdfg") + rng.choice("aeiou") + rng.choice("klmnp")
    rows = [(i, " ".join([word() for _ in range(30)] + ["nastyword!"] * (i % 5 == 0)), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(400, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", "toxic").where("doc_id < 300"))
    found = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(docs, model).where("doc_id >= 300").collect()}
    assert found == {**{i: int(i % 5 == 0) for i in range(300, 400)}, 400: 0}
    none = toxicity.learn_toxicity(docs, docs.select("doc_id", "toxic").where("false"))
    assert toxicity.drop_toxic(docs, none).count() == 401


def test_thresholds_order_more_than_two_grades():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 6)).astype(np.float32)
    y = np.digitize(x[:, 0] * 2 + rng.normal(size=900) * 0.3, [-1.5, 0, 1.5]) + 1
    model = quality.fit_grades(x[:700], y[:700])
    chance = model.at_least(x[700:])
    assert (np.diff(model.thresholds) > 0).all() and (np.diff(chance, axis=1) <= 0).all()
    assert np.mean(np.abs(1 + chance.sum(1) - y[700:])) < 0.4


def test_grades_can_follow_the_wording_alone():
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    plain, poor = [word() for _ in range(30)], [word() for _ in range(30)]
    grade = [rng.randrange(3) for _ in range(900)]
    texts = [" ".join(rng.choice(poor if rng.random() > g / 2 else plain) for _ in range(60)) for g in grade]
    x = quality.text_features(pa.array(texts))
    model = quality.fit_grades(x[:700], np.array(grade[:700]))
    assert np.mean(np.round(model.at_least(x[700:]).sum(1)) == grade[700:]) > 0.95


def test_quality_without_ratings_keeps_everything(spark, odd):
    model = quality.fit_quality(odd, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.keep_good(odd, model, wanted=0).count() == len(ODD)


def test_repeated_texts_are_likelier_than_noise(spark, odd):
    rows = [(i, "the old man and the sea " * 5) for i in range(20)] + [(90, "xq zkw vvj " * 10), (91, None)]
    found = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id != 90").collect()}
    assert found[91]["n_tokens"] == 1 and found[0]["train_tokens"] == 20 * 31 + 1
    assert found[0]["score"] / 31 > found[90]["score"] / 31 and found[90]["n_known"] == 1
    assert score_texts(odd).count() == len(ODD)


def test_shuffled_words_are_less_likely_than_the_text(spark):
    rng = random.Random(9)
    says = lambda: " ".join(f"{a} {b}" for a, b in rng.choices([("old", "man"), ("blue", "sea"), ("tall", "ship"), ("red", "kite")], k=12))
    rows = [(i, says()) for i in range(200)]
    for i in range(20):
        words = says().split()
        rows += [(1000 + i, " ".join(words)), (2000 + i, " ".join(rng.sample(words, len(words))))]
    found = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id < 1000").collect()}
    assert all(found[1000 + i] > found[2000 + i] + 1 for i in range(20))


def test_rare_spellings_count_however_large_the_corpus(spark):
    rows = [(0, "the sea " * 1_200_000), (1, "qvzxjw"), (2, "qvzxjk"), (3, "jxzvqk")]
    found = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id < 2").collect()}
    assert found[2] > found[3] + 3


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    file = tokenizer_file("word_bpe_49k.json")
    assert packing.pack_documents(docs, file).count() == 0
    assert score_texts(docs).count() == 0
    assert chat.format_chats(chat.turns_as_events(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
    folder = fresh_folder(spark, "test-empty")
    token_files.write_token_files(docs, folder, file)
    assert token_files.token_checksums(token_files.read_token_files(spark, folder)).count() == 0


def test_word_frequency_scores_are_plain_counts(spark):
    texts = ["The cat sat", "the CAT ran\n", None, "", "a new word", "the the end"]
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, doc_id int, learn string")
    found = {r["doc_id"]: r for r in score_texts(docs, "doc_id != 4").collect()}
    split = [[*(t or "").lower().split(), "</end>"] for t in texts]
    counts = Counter(w for i, words in enumerate(split) if i != 4 for w in words)
    n, kinds = sum(counts.values()), len(counts)
    for i, words in enumerate(split):
        base = sum(np.log10((counts[w] + 1) / (n + kinds + 1)) for w in words)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(words), sum(w in counts for w in words), n)
        assert found[i]["base_score"] == pytest.approx(base)
        assert found[i]["score"] < 0
