"""Text operators against brute-force versions on small made-up texts."""

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from reelflow.llm import boosting, convnet, golay, licenses, packing, toxicity, winnowing
from reelflow.llm.backoff import language_model_scores
from reelflow.llm.decontaminate import contamination
from reelflow.llm.repeats import remove_repeats, repeated_spans, spans_by_text
from reelflow.llm.simhash import simhash_groups

SCHEMA = "doc_id long, text string, id long, body string, component string"  # the last three clash with inner names
RANDOM = random.Random(5)
PIECES = ["".join(RANDOM.choice("abcd é ") for _ in range(300)) for _ in range(4)]


def sliced(pieces):
    at = RANDOM.randrange(200)
    return RANDOM.choice(pieces)[at:at + RANDOM.randrange(200)]


TEXTS = [None, "", " ", "A a", "aa" * 200, "xy " * 90, *("".join(sliced(PIECES) for _ in range(i % 4)) for i in range(30))]
TEXTS += TEXTS[-4:]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, None, "x") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_golay_keys_meet_within_two_bits():
    words = np.random.default_rng(0).integers(0, 1 << 23, 50)
    mine = golay.near_indices(words)
    for i, j in itertools.combinations_with_replacement(range(23), 2):
        other = golay.near_indices(words ^ (1 << i | 1 << j))
        assert all(set(a[a >= 0]) & set(b[b >= 0]) for a, b in zip(mine, other))


def test_simhash_groups(docs, no_docs):
    prints = []
    for text in TEXTS:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, j in itertools.combinations(group, 2):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group[i] = group[j] = min(group[i], group[j])
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash_groups(docs).collect()}
    for i, value in enumerate(prints):
        least = min(j for j, other in enumerate(prints) if group[j] == group[i])
        assert found[i] == (value, least)
    assert simhash_groups(no_docs).count() == 0


def test_contamination(spark, docs):
    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = [(1, TEXTS[20]), (1, "aa"), (2, PIECES[0]), (3, None), (4, "?!"), (5, "xy " * 12)]
    expected = {}
    for i, text in enumerate(TEXTS):
        mine, hit, names = words(text), set(), set()
        for name, item in items:
            item = words(item)
            size = min(10, len(item))
            windows = {tuple(item[a:a + size]) for a in range(len(item) - size + 1)} if item else set()
            for a in range(len(mine) - size + 1):
                if tuple(mine[a:a + size]) in windows:
                    hit |= set(range(a, a + size))
                    names.add(str(name))
        expected[i] = len(mine), len(hit), sorted(names), bool(hit)
    found = contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found} == expected


@pytest.mark.parametrize("anchor_texts", [10_000, 2])
def test_repeated_strings(docs, anchor_texts, length=48):
    bodies = [(t or "").encode() for t in TEXTS]
    seen = {}
    for body in bodies:
        for a in range(len(body) - length + 1):
            seen[body[a:a + length]] = seen.get(body[a:a + length], 0) + 1
    for row in remove_repeats(docs, length, anchor_texts).collect():
        body, gone = bodies[row.doc_id], set()
        for a in range(len(body) - length + 1):
            if seen[body[a:a + length]] > 1:
                gone |= set(range(a, a + length))
        assert row.kept == bytes(b for i, b in enumerate(body) if i not in gone)
        assert {i for r in row.removed for i in range(r.start, r.stop)} == gone


def test_repeated_strings_reach_a_text_as_one_span(spark):
    rng = random.Random(8)
    apart = ["".join(rng.choices("abcdefgh", k=60)) for _ in range(12)]
    rows = [(i, (apart[i] + PIECES[0] + apart[-1 - i]).encode()) for i in range(6)]
    for anchor_texts in (10_000, 1):
        found = repeated_spans(spark.createDataFrame(rows, "id long, body binary"), 48, anchor_texts).collect()
        assert {r.id for r in found} == set(range(6))
        assert all(len(r.spans) == 1 for r in found)


def test_spans_of_a_text_go_on_in_the_next_batch():
    rows = [(1, 0, 9), (1, 2, 5), (1, 9, 12), (1, 14, 15), (2, 0, 3), (2, 1, 8), (7, 3, 4)]
    for size in range(1, len(rows) + 1):
        parts = [rows[a:a + size] for a in range(0, len(rows), size)]
        batches = [pa.record_batch([pa.array(c, pa.int64()) for c in zip(*part)], ["id", "start", "stop"]) for part in parts]
        found = {r["id"]: [(s["start"], s["stop"]) for s in r["spans"]]
                 for b in spans_by_text(iter(batches)) for r in b.to_pylist()}
        assert found == {1: [(0, 12), (14, 15)], 2: [(0, 8)], 7: [(3, 4)]}


def test_fingerprints_compare_with_edited_and_next_text(docs):
    rows = {r.doc_id: r for r in winnowing.fingerprint_changes(docs).collect()}
    for i, text in enumerate(TEXTS):
        mine, following = text or "", TEXTS[i - 1] or ""
        cut = len(mine) // 3
        edited = mine[:len(mine) - cut] + following[:cut]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].fingerprint == winnowing.digest(winnowing.winnow(mine.encode())[1])


def test_selected_grams_locate_shared_text_and_give_the_fingerprint(docs):
    grams = {}
    for row in winnowing.selected_grams(docs).orderBy("doc_id", "position").collect():
        grams.setdefault(row.doc_id, []).append((row.position, row.hash))
    for row in winnowing.fingerprint_changes(docs).collect():
        hashes = np.array([h for _, h in grams.get(row.doc_id, [])], np.int64)
        assert winnowing.digest(hashes.view(np.uint64)) == row.fingerprint
    places = {}
    for i, found in grams.items():
        for at, value in found:
            body = (TEXTS[i] or "").encode()
            assert places.setdefault(value, body[at:at + winnowing.GRAM]) == body[at:at + winnowing.GRAM]


def made_up_words(rng, count):
    return [f"w{rng.randrange(20_000)}" for _ in range(count)]


def common_words(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b):
            before, row[j + 1] = row[j + 1], before + 1 if x == y else max(row[j + 1], row[j])
    return row[-1]


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 500])
def test_language_model(docs, no_docs, chunk_bytes):
    texts = [(t or "").encode().lower().split() for t in TEXTS]
    words = Counter(w for t in texts for w in [None, *t] if t)
    pairs = Counter(p for t in texts for p in zip([None, *t], t))
    found_in = Counter(p for t in texts for p in set(zip([None, *t], t)))
    corpus = sum(map(len, texts))
    rows = {r.doc_id: r for r in language_model_scores(docs, chunk_bytes).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(texts):
        steps = list(zip([None, *text], text))
        logs = [math.log(pairs[p] / words[p[0]] if found_in[p] > 1 else 0.4 * words[p[1]] / corpus) for p in steps]
        assert (rows[i].n_words, rows[i].n_backed_off) == (len(text), sum(found_in[p] == 1 for p in steps))
        assert rows[i].score == (pytest.approx(sum(logs) / len(logs)) if logs else None)
    assert language_model_scores(no_docs).count() == 0


def test_scores_depend_on_the_text_only():
    rng = np.random.default_rng(8)
    net = convnet.ConvNet(np.arange(40), rng.normal(size=(41, convnet.FILTERS)),
                          [rng.normal(size=(w, convnet.FILTERS, convnet.FILTERS)) for w in convnet.WIDTHS],
                          rng.normal(size=len(convnet.WIDTHS) * convnet.FILTERS) / 20, 0.1, {})
    texts = [rng.integers(0, 50, n) for n in [0, 1, 2, 5, 19, 20, 21, 60, 0, 77, 200, 0]]

    def plain(text):
        x = net.embedding[[w if w < 40 else 40 for w in text] + [40] * max(convnet.WIDTHS)]
        top = [max(sum(x[at + j] @ f[j] for j in range(len(f)))[k] for at in range(max(len(text), 1)))
               for f in net.filters for k in range(convnet.FILTERS)]
        return 1 / (1 + math.exp(-(np.maximum(top, 0) @ net.weights + net.bias)))

    expected = [plain(t.tolist()) for t in texts]
    for chunk in (20, 64, 10_000):
        assert np.allclose(net.score(texts, chunk), expected)


def test_packing_keeps_every_document(docs, no_docs):
    rows = packing.pack(docs, buckets=3, batch_tokens=100).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    assert len({(r.bucket, r.batch, r.slot) for r in rows}) == len(rows)
    assert all(r.n_tokens <= r.bucket and (r.slot + 1) * r.bucket <= max(100, r.bucket) for r in rows)
    assert packing.pack(no_docs).count() == 0
    lengths, counts = np.array([1, 2, 5, 9, 12]), np.array([4, 1, 3, 1, 2])

    def padded(bounds):
        return sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts))

    assert padded(packing.best_bounds(lengths, counts, 3)) == min(
        padded([*b, 12]) for b in itertools.combinations(lengths[:-1].tolist(), 2))


def test_license_notices(spark):
    text = "Some words.\nreleased under the MIT license\nReleased on Monday."
    rows = licenses.scan_licenses(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    assert [(r.license, r.line, r.licenses) for r in rows] == [("MIT", 1, ["MIT"]), (None, None, [])]


def test_license_texts_and_notices_across_lines(spark):
    texts = [text for _, text in licenses.known_templates()]
    rows = [(i, f"Some words\nbefore it. {text} Some words after it.") for i, text in enumerate(texts)]
    rows += [(100, "As a note, this is released under\nthe MIT License. Released under the MIT License. More of it."),
             (101, "We released under the old license of Monday.")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (name, _) in enumerate(licenses.known_templates()):
        assert found[i].license == name
    assert (found[100].license, found[100].line, found[100].n_notices) == ("MIT", 0, 2)
    assert found[101].license is None


def test_classifiers_learn_held_out_rows():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 5))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    assert ((boosting.fit_forest(x[:400], y[:400]).predict(x[400:]) > 0.5) == y[400:]).mean() > 0.9
    y = (np.arange(300) % 3 == 0).astype(float)
    texts = [convnet.word_ids(" ".join([f"w{k}" for k in rng.integers(0, 500, 40)] + ["marker"] * int(t)).encode()) for t in y]
    net = convnet.fit_convnet(texts[:200], y[:200], 1 / 3)
    assert ((net.score(texts[200:]) > 0.5) == y[200:]).mean() > 0.9
    assert len(net.score([np.zeros(0, np.int64)])) == 1


def test_toxicity_thresholds_keep_the_share_of_each_label(spark):
    ids = [i for i in range(30_000) if zlib.crc32(str(i).encode()) % 3 != 1]
    toxic = {i for i in ids if i % 20 == 0}
    rng = np.random.default_rng(2)
    score = {i: float(np.clip(rng.normal(0.65 if i in toxic else 0.35, 0.12), 0, 1)) for i in ids}
    fitted = [i for i in sorted(toxic) if i % 100] + [i for i in ids if i not in toxic][:800]  # most of the toxic ones
    found = toxicity.language_thresholds(
        spark.createDataFrame([(i, "en", score[i]) for i in ids], "doc_id long, lang string, score double"),
        spark.createDataFrame([(i, int(i in toxic)) for i in ids], "doc_id long, toxic int"),
        spark.createDataFrame([(i,) for i in fitted], "doc_id long"))

    def f1(threshold):
        flagged = {i for i in ids if score[i] >= threshold}
        return 2 * len(flagged & toxic) / (len(flagged) + len(toxic))

    assert f1(found["en"]) > max(f1(t / 100) for t in range(100)) - 0.02
    assert found["en"] == found[None]
