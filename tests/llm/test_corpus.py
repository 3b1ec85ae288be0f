"""The corpus operators on small made-up texts, against plain versions, round trips and held-out rows."""

import functools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from statuslake.llm import chat_tree, coded_ids, disclosure, hash_forest, leaks, maxent, near_copies, packing, piece_counts, toxicity
from statuslake.llm.tokens import ByteEncoder, WordEncoder, tokenizer_file

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"
ODD = [None, "", " ", "a", "  two  spaces \n\n", "日本語。 é̈ ß", "<|endoftext|> x", "a\x1cb", "don't I'LL 'S"]


def some_words(rng, n):
    return " ".join(rng.choice(["tree", "river", "stone", "cloud", "light", "north", "bread", "glass"]) + rng.choice(["", "s", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a very long one, repeated rows, a null id, and columns named like results."""
    rng = random.Random(1)
    rows = [*enumerate(ODD), (20, some_words(rng, 30_000)), *((30 + i, some_words(rng, rng.randint(1, 60))) for i in range(60)), (30, "repeated"), (30, "repeated"), (None, "no id")]
    return spark.createDataFrame([(i, t, "x", 0, 0.5, "y") for i, t in rows], "doc_id long, text string, ids string, start int, score double, key string")


def texts_of(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


@functools.cache
def library(name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def expected_ids(name, text):
    return np.array([*library(name).encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()


@pytest.mark.parametrize("name, encoder", [(BYTES, ByteEncoder), (WORDS, WordEncoder), (WORDS, lambda path: WordEncoder(path, keep=3))])
def test_encoders_equal_the_library(name, encoder):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice(" \n\tab'.é\x1cß日1Σİ—") for _ in range(rng.randint(0, 25))) for _ in range(500)]
    texts += [f"a{chr(c)}b {chr(c)}1" for c in range(0x3000)] + ["a" + " " * 1_000_000 + "b"]
    own = encoder(tokenizer_file(name))
    for text in texts:
        assert own.encode(text) + b"\1\0\0\0" == expected_ids(name, text), text[:50]


def test_packing_places_each_id_once(docs):
    rows = packing.pack_documents(docs, tokenizer_file(BYTES), length=256).collect()
    want = sorted((str(i), expected_ids(BYTES, t)) for i, t in texts_of(docs) if i != 30)
    parts = {}
    for r in sorted(rows, key=lambda r: r.start):
        if r.doc_id != 30:
            assert len(r.ids) == 4 * r.length and r.start == len(parts.get(str(r.doc_id), b"")) // 4
            parts[str(r.doc_id)] = parts.get(str(r.doc_id), b"") + r.ids
    assert sorted(parts.items()) == want
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    sizes = np.array(list(sequences.values()))
    assert sizes.max() <= 256
    padding = np.where(sizes & (sizes - 1), 256 - sizes, 0)
    assert padding.sum() < 0.05 * sizes.sum()


def test_best_cuts_are_the_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(50):
        points = np.concatenate([[0], np.cumsum(rng.integers(1, 6, 14))])
        charges = rng.integers(0, 5, len(points)).astype(float)

        def cost(cuts):
            size = np.diff(points[cuts])
            return sum(charges[cuts[1:]]) + len(size) + sum(0 if n & (n - 1) == 0 else 16 - n for n in size.tolist())

        best = {0: (0, [0])}
        for i in range(1, len(points)):
            best[i] = min((cost(c + [i]), c + [i]) for j in range(i) if points[i] - points[j] <= 16 for c in [best[j][1]])
        assert cost(packing.best_cuts(points, charges, 16)) == best[len(points) - 1][0]


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    items = [[word() for _ in range(rng.randint(12, 40))] for _ in range(30)] + [["too", "short"]]
    rows, want = [], set()
    for i, item in enumerate(items):
        around = [word() for _ in range(80)]
        rows.append((2 * i, " ".join(around)))
        changed = [*item[:-1], word()] if i % 2 and len(item) > 20 else item
        rows.append((2 * i + 1, " ".join(around[:40] + changed + around[40:]).upper()))
        if len(item) > 5:
            want.add((2 * i + 1, i))
    table = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(None, None)], "item_id long, text string")
    found = leaks.find_leaks(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert all(r.similarity == 1 for r in found if r.item_id % 2 == 0) and min(r.similarity for r in found) >= 0.8
    assert leaks.find_leaks(table, benchmark.limit(0)).count() == 0


def plain_leaks(texts, items, least=0.8):
    """The best similarity of each text and item, over all windows."""
    runs = lambda t: [tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)]
    bags = [Counter(runs(t)) for t in items]
    held = Counter(s for b in bags for s in b)
    weigh = lambda bag: sum(n / max(held[s], 1) for s, n in bag.items())
    found = {}
    for i, text in enumerate(texts):
        own = runs(text)
        for k, bag in enumerate(bags):
            n = min(bag.total(), len(own))
            best = max(weigh(w & bag) / weigh(w | bag) for w in (Counter(own[a : a + n]) for a in range(len(own) - n + 1)))
            if best >= least:
                found[i, k] = best
    return found


@pytest.fixture(scope="module")
def template_texts():
    """Made-up items that share a template, and texts with some words of an item changed."""
    rng = random.Random(10)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    template = [word() for _ in range(10)]
    items = [template + [word() for _ in range(70)] for _ in range(24)] + [["again"] * 20]
    texts = [["again"] * 30]
    for i in range(150):
        text = list(items[i % 24])
        for at in rng.sample(range(10), rng.choice([0, 10, 10])) + rng.sample(range(75, 80), rng.choice([0, 0, 1])):
            text[at] = word()
        texts.append([word() for _ in range(7)] + text + [word() for _ in range(7)])
    return [" ".join(t) for t in texts], [" ".join(t) for t in items]


@pytest.mark.parametrize("pass_chars", [leaks.PASS_CHARS, 2_000])
def test_leaks_equal_a_comparison_of_all(spark, template_texts, monkeypatch, pass_chars):
    monkeypatch.setattr(leaks, "PASS_CHARS", pass_chars)
    texts, items = template_texts
    found = leaks.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    want = plain_leaks(texts, items)
    assert 30 < len(want) < 150
    assert {(r.doc_id, r.item_id): r.similarity for r in found.collect()} == pytest.approx(want)


def test_toxicity_learns_a_pair_that_no_word_shows(spark):
    # Made-up texts: each of two words is harmless alone, and both together or neither differ.
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        words = [rng.choice(["tree", "river", "stone"]) for _ in range(4)] + ["grumbling"] * a + ["neighbours"] * b
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(a != b)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table, table.where("doc_id < 2400"))
    scored = table.where("doc_id >= 2400").withColumn("score", toxicity.toxicity(F.col("text"), model)).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scored]) > 0.95


def test_toxicity_of_odd_rows(docs, spark):
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    scores = docs.select(toxicity.toxicity(F.col("text"), toxicity.train_toxicity(docs, none)).alias("s")).collect()
    assert len(scores) == docs.count() and all(0 <= r.s < 0.5 for r in scores)


@pytest.mark.parametrize("compared", [24, 2])
def test_near_copies_equal_a_comparison_of_all(spark, docs, monkeypatch, compared):
    rng = random.Random(6)
    # made-up fingerprints: chains and dense groups of neighbours
    marks = [rng.getrandbits(64) for _ in range(40)]
    for m in marks[:20]:
        for _ in range(12):
            marks.append(m := m ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4]))))
    marks = np.unique(np.array(marks, np.uint64))
    monkeypatch.setattr(near_copies, "COMPARED", compared)
    table = spark.createDataFrame([(int(m),) for m in marks.view(np.int64)], "fingerprint long")
    links = [(r.a, r.b) for r in near_copies.close_fingerprints(table).collect()]

    def groups(pairs):
        root = {int(m): int(m) for m in marks.view(np.int64)}

        def top(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[max(top(a), top(b))] = min(top(a), top(b))
        return {x: top(x) for x in root}

    near = np.argwhere(np.bitwise_count(marks[:, None] ^ marks) <= 3)
    assert groups(links) == groups([(int(a), int(b)) for a, b in marks.view(np.int64)[near]])


def test_near_copies_of_odd_rows(docs):
    rows = near_copies.group_near_copies(docs).collect()
    assert len(rows) == docs.count()
    assert {r.doc_id: r.component_id for r in rows if r.doc_id in (0, 1, 2)} == {0: 0, 1: 0, 2: 0}
    assert near_copies.group_near_copies(docs.limit(0)).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns, some with control strings.
    start = [("user", "Hi <|end|> there"), ("assistant", "<|turn|>user<|text|><||")]
    talks = {1: start, 2: start + [("user", "more")], 3: start, 4: [("user", "other"), ("assistant", "")], 5: [(None, None)], 6: start[:1] + [("assistant", "second")], None: [("user", "x")]}
    rows = [(c, i, *t, "extra") for c, turns in talks.items() for i, t in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string")
    formatted = chat_tree.format_conversations(turns, tokenizer_file(BYTES))
    got = {r.conv_id: r for r in chat_tree.read_conversations(formatted, tokenizer_file(BYTES)).collect()}
    clean = {c: [(r or "", t or "") for r, t in turns] for c, turns in talks.items()}
    assert {c: [(t.role, t.text) for t in r.turns] for c, r in got.items()} == clean
    assert {c: r.learned for c, r in got.items()} == {c: "".join(t for r, t in turns if r == "assistant") for c, turns in clean.items()}
    one = chat_tree.format_conversations(turns.coalesce(1), tokenizer_file(BYTES)).where("conv_id in (1, 2, 3)").collect()
    shards = {r.shard for r in one}
    assert sum(len(r.segments) for r in one) <= 3 * len(shards)  # shared turns once in each


def test_language_model_is_a_distribution_and_beats_counts(spark):
    rng = random.Random(7)
    # made-up text in two "languages": a word's ending follows that of the word before
    rows = []
    for i in range(600):
        end = rng.choice(["on", "er"])
        rows.append((i, " ".join(rng.choice("bcdfgh") + rng.choice("aeiou") + rng.choice("lmn") + end for _ in range(40))))
    table = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string")
    texts = maxent.hash_words(table)
    model = maxent.train(texts.where("doc_id < 500"))
    scores = maxent.score(texts, model).collect()
    assert len(scores) == 602
    apart = [r for r in scores if 500 <= r.doc_id < 1000]
    assert sum(r.score for r in apart) > sum(r.base_score for r in apart) + 5 * len(apart)
    # every word, and one unseen word of each slot: after any words their shares sum to one
    keys = maxent.WordKeys()
    counts = {keys[w.encode()]: 0 for _, t in rows[:500] for w in t.split()}
    for _, t in rows[:500]:
        for w in t.split():
            counts[keys[w.encode()]] += 1
    shares = {}
    for before in ([], [b"bamon"], [b"bamon", b"camer"]):
        words = np.array([*map(keys.__getitem__, before), maxent.END])
        _, of_class, _ = maxent.features(words, np.array([len(words)]), model)
        chance = maxent._probabilities(model.weights, of_class[:, -1:])[0]
        total = chance[0]

        def slots_of(kind):
            words[-1] = kind - 1 - maxent.OWN  # an unseen word of this class
            return maxent._probabilities(model.weights, maxent.features(words, np.array([len(words)]), model)[2][:, -1:])[0]

        within = {k: slots_of(k) for k in range(1 + maxent.OWN, maxent.CLASSES)}
        for word, n in counts.items():
            kind, slot = model.classes(np.array([word]))[0], maxent.slots(word)
            share = 1 if kind <= maxent.OWN else within[kind][slot] * (n + 1) / model.slot_total[kind, slot]
            shares.setdefault(word, []).append(share)
            total += chance[kind] * share
        total += sum(chance[k] * within[k][s] / model.slot_total[k, s] for k in within for s in range(maxent.SLOTS))
        assert total == pytest.approx(1, abs=1e-4)
    # within its class, too, a word's share depends on the words before it
    assert any(max(s) > 1.01 * min(s) for s in shares.values())


@pytest.mark.parametrize("back", [1, 2, 3, 4])
def test_each_of_four_words_before_counts(spark, back):
    table = maxent.hash_words(spark.createDataFrame([(0, "seen stone river cloud north bread")], "doc_id long, text string"))
    model, words = maxent.train(table), np.array(table.first().words[:5])
    other = words.copy()
    other[-1 - back] = table.first().words[5]
    rows = [maxent.features(w, np.array([5]), model)[1][:, -1].tolist() for w in (words, other)]
    assert rows[0] != rows[1]


def test_id_files_round_trip(docs, tmp_dir):
    coded_ids.write_ids(docs, tokenizer_file(WORDS), tmp_dir)
    rows = sorted(coded_ids.read_ids(docs.sparkSession, tmp_dir).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *(len(r.ids) // 4 for r in rows)])[:-1].tolist()
    order = [r.doc_id for r in rows]
    assert order == sorted(order, key=lambda i: (i is not None, i))
    assert sorted(r.ids for r in rows) == sorted(expected_ids(WORDS, t) for _, t in texts_of(docs))


def test_code_lengths_are_limited_and_best():
    counts = np.array([2**i for i in range(24)])  # an unlimited code would need 23 bits
    lengths = coded_ids.code_lengths(counts)
    assert lengths.max() == 16 and (2.0**-lengths).sum() <= 1
    assert coded_ids.code_lengths(np.array([5, 9, 12, 13, 16, 45])).tolist() == [4, 4, 3, 3, 3, 1]
    assert coded_ids.code_lengths(np.array([3])).tolist() == [1]


def test_forest_recall_and_exact_scores(spark):
    rng = np.random.default_rng(8)
    own = rng.normal(size=(1500, 32))
    own[1::3] = own[0]  # a third are copies
    rows = [(i, v.tolist()) for i, v in enumerate(own)] + [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, [None] * 32), (None, [1.0] * 32)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    unit = own / np.linalg.norm(own, axis=1, keepdims=True)
    exact = lambda q: np.lexsort((np.arange(1500), -np.where(np.arange(1500) == q, -9, (unit @ unit[q]).round(12))))[:5].tolist()
    for share, least in ((1.0, 1.0), (0.5, 0.9)):
        found = {}
        for r in sorted(hash_forest.nearest(table, table.where("vec_id % 50 = 0"), share=share).collect(), key=lambda r: r["rank"]):
            found.setdefault(r.query_id, []).append(r.vec_id)
        assert set(found) == set(range(0, 1500, 50))
        assert np.mean([len(set(exact(q)) & set(v)) / 5 for q, v in found.items()]) >= least
    assert hash_forest.nearest(table.limit(0), table).count() == 0


def test_token_counts_equal_the_library(docs):
    import sentencepiece
    from tokenizers import Tokenizer, models

    path = tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    seen = np.bincount([i for _, t in texts_of(docs) for i in model.encode(t or "")], minlength=model.get_piece_size()) + 1
    pieces = [i for i in range(len(seen)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    shares = dict(zip(pieces, np.log(seen[pieces] / seen[pieces].sum()).tolist()))
    unigram = Tokenizer(models.Unigram([(model.id_to_piece(i), shares.get(i, 0.0)) for i in range(len(seen))], 0, True))
    got = [(r.doc_id, r.n_tokens) for r in piece_counts.count_tokens(docs, path).collect()]
    assert got == [(i, len(unigram.encode(model.normalize(t or "")).ids)) for i, t in texts_of(docs)]


def plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for kind, pattern in patterns.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m[0])]
            doubled = [d * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            passes = sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
            fits = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False, "card": 14 <= len(digits) <= 19 and passes, "phone": 10 <= len(digits) <= 15}
            if fits[kind]:
                found.append((m.start(), list(patterns).index(kind), m.end()))
    return sorted(found)


def test_personal_data_equals_a_plain_search(spark):
    # Made-up fragments of addresses and numbers.
    rng = random.Random(9)
    parts = ["1", "55", "@", ".", "a", "b-c", " ", "-", "+", "1.2.3.4", "(", "4111111111111111", "a@b.c", "é", "%", "+12 345 678 9012", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(1500)] + ["", "1" * 3_000, "a" * 3_000 + "@"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    got = {r.i: [(v.start, v.kind, v.end) for v in r.v] for r in rows.select("i", disclosure.personal_values(F.col("text")).alias("v")).collect()}
    assert got == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_words_that_reveal_an_address_are_masked(spark):
    # Made-up people and addresses.
    rows = [(i, f"Write to Zaphira at zaphira{'@'}mail.example about item {i} please.") for i in range(5)]
    rows += [(10 + i, "Please write about the item at once, or send it to them.") for i in range(40)] + [(99, None), (98, "")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    clean = {r.doc_id: r.text for r in disclosure.sanitize(table).collect()}
    assert clean[1] == "Write to  at [EMAIL] about item 1 please."
    assert clean[10] == rows[5][1] and clean[99] is None and clean[98] == ""
    assert disclosure.find_disclosures(table.limit(0)).count() == 0


def test_revealing_words_at_the_ends_of_a_text_are_masked(spark):
    # Made-up people and addresses.
    rows = [(i, t) for i, t in enumerate([f"Zaphira: z{'@'}mail.example", f"z{'@'}mail.example, Zaphira", f"so z{'@'}mail.example is Zaphira"])]
    clean = {r.doc_id: r.text for r in disclosure.sanitize(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean == {0: ": [EMAIL]", 1: "[EMAIL], ", 2: "so [EMAIL] is "}


def test_filters_reach_rows_with_repeated_and_null_ids(spark, tmp_dir):
    rng = random.Random(11)
    a, b, c, leak = (some_words(rng, 60) for _ in range(4))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    rows = spark.createDataFrame([(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (None, leak), (2, leak)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, rows, tmp_dir).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept if r.text != leak) == sorted([(1, a), (0, b), (2, c)])
    assert [r.doc_id for r in kept if r.text == leak] == [2]
    clean = corpus_pipeline.drop_leaks(spark, rows, tmp_dir).collect()
    assert sorted(r.text for r in clean) == sorted([a, a, a, b, b, c])


def test_revealing_words_are_masked_wherever_they_stand(spark):
    # Made-up people and addresses.
    far = "and so on " * 30
    rows = [(i, f"ZAPHIRA wrote {far} to z{'@'}mail.example") for i in range(4)] + [(4, "Ask Zaphira, not Zaphirasson.")]
    rows += [(10 + i, f"They wrote {far}") for i in range(40)]
    clean = {r.doc_id: r.text for r in disclosure.sanitize(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == f" wrote {far} to [EMAIL]" and clean[4] == "Ask , not Zaphirasson." and clean[10] == rows[5][1]


@pytest.mark.parametrize("copies", [1, 6])
def test_an_address_in_many_footers_masks_no_word(spark, copies):
    # Made-up people and addresses; a name stands beside an address of its own.
    rng = random.Random(12)
    rows = [(i, some_words(rng, 30) + (f" Contact: office{'@'}mail.example" if i % 4 == 0 else "")) for i in range(400)]
    rows += [(500 + i, f"{some_words(rng, 10)} Zaphira z{'@'}mail.example") for i in range(5)]
    table = spark.createDataFrame(rows * copies, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in disclosure.sanitize(table).collect()}
    assert all(clean[i] == re.sub(r"\S+@\S+", "[EMAIL]", t) for i, t in rows[:400])
    assert all(clean[i] == re.sub(r"Zaphira \S+@\S+", " [EMAIL]", t) for i, t in rows[400:])


@pytest.mark.parametrize("documents", [12, 47, 48, 200])
def test_small_and_large_corpora_follow_one_rule(spark, documents):
    # Made-up people and addresses; all documents have a footer, and three name a person.
    rows = [(i, f"Item {i}." + (f" Zaphira z{'@'}mail.example." if i < 3 else "") + f" Contact: office{'@'}mail.example") for i in range(documents)]
    clean = {r.doc_id: r.text for r in disclosure.sanitize(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean == {i: f"Item {i}." + ("  [EMAIL]." if i < 3 else "") + " Contact: [EMAIL]" for i in range(documents)}


def test_masked_corpora_of_any_size_keep_their_footers(spark, tmp_dir):
    # Made-up address in the footer of every document.
    for documents in (40, 60):
        rows = [(i, f"Item {i}. Contact: office{'@'}mail.example", 0) for i in range(documents)]
        clean = corpus_pipeline.mask_personal_data(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), tmp_dir)
        assert {(r.text, r.n_chars) for r in clean.collect()} == {(t := f"Item {i}. Contact: [EMAIL]", len(t)) for i in range(documents)}


def test_neighbours_of_a_tiny_table(spark):
    rng = np.random.default_rng(9)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(6, 16)))], "vec_id long, embedding array<double>")
    found = hash_forest.nearest(table, table).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == {i: 5 for i in range(6)}


def test_long_sequences(spark):
    docs = spark.createDataFrame([(i, "tree river stone. " * 9_000) for i in range(40)], "doc_id long, text string").coalesce(1)
    rows = packing.pack_documents(docs, tokenizer_file(BYTES), length=262_144).select("sequence_id", "length", "doc_tokens", "start").collect()
    sizes = Counter()
    for r in rows:
        sizes[r.sequence_id] += r.length
    assert sum(sizes.values()) == sum(r.doc_tokens for r in rows if not r.start) > 1_000_000 and max(sizes.values()) <= 262_144


def test_language_model_counts_equal_plain_ones(spark):
    rng = random.Random(13)
    rows = [(i, some_words(rng, rng.randint(0, 40)).replace("tree", "Tree")) for i in range(80)] + [(200, None), (201, "É é"), (3, "again"), (3, "again")]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, words string, row int")
    texts = maxent.hash_words(table)
    model = maxent.train(texts.where("doc_id < 60"))
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    seen = Counter(w for i, t in rows if i < 60 for w in tokens(t))
    assert model.tokens == seen.total()
    plain = lambda t: sum(np.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in tokens(t))
    got = sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in maxent.score(texts, model).collect())
    assert got == sorted((i, len(tokens(t)), sum(w in seen for w in tokens(t)), round(float(plain(t)), 6)) for i, t in rows)


def test_language_model_of_an_empty_table(spark):
    texts = maxent.hash_words(spark.createDataFrame([(1, "stone"), (1, "stone"), (None, None)], "doc_id long, text string"))
    model = maxent.train(texts.limit(0))
    assert model.tokens == 0 and maxent.score(texts.limit(0), model).count() == 0
    scores = sorted((r.n_tokens, r.n_known, r.score < 0) for r in maxent.score(texts, model).collect())
    assert scores == [(1, 0, True), (2, 0, True), (2, 0, True)]


def test_pipeline_keeps_clean_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, root)
        assert kept.columns == docs.columns, name
    n = kept.count()
    assert 0.8 * docs.count() < n < docs.count()
    assert corpus_pipeline.run(spark, root).select("doc_id").distinct().count() == n
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0
