"""Training-text operators on small made-up tables, odd rows included, against
brute force, exact round trips and held-out accuracy."""

import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import (
    decontamination, language, line_dedup, neighbours, packing, scoring, sharding, simhash, toxicity, training_order,
)

SCHEMA = "doc_id long, text string, lang string, _hash string"


def documents(spark, texts):
    """Documents 0, 1, ... with a column that clashes with internal names."""
    return spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], SCHEMA)


def sentence(seed, n=40):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))


ODD = [None, "", " \n ", "one", "one", "ÄÖ ß 漢字", sentence(1, 5000)]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_contamination_marks_shared_spans(spark):
    passage, short = sentence(2, 20), "three short words"
    items = spark.createDataFrame([(7, passage), (8, short), (9, None), (None, "")], "item_id long, text string")
    span = " ".join(passage.split()[3:16])
    texts = [*ODD, f"{sentence(3)} {span.upper()} {sentence(4)}", " ".join(passage.split()[:12]), f"so: Three, short words! {sentence(5)}"]
    rows = {r.doc_id: r for r in decontamination.contamination(documents(spark, texts), items).collect()}
    found = [(rows[i].n_hit, rows[i]["items"]) for i in range(len(texts))]
    assert found[: len(ODD)] == [(0, [])] * len(ODD)
    assert found[len(ODD):] == [(13, ["7"]), (0, []), (3, ["8"])]
    kept = decontamination.drop_contaminated(documents(spark, texts), items)
    assert kept.columns == ["doc_id", "text", "lang", "_hash"]
    assert sorted(r.doc_id for r in kept.collect()) == [*range(len(ODD)), len(ODD) + 1]


def test_repeated_lines_go_and_first_ones_stay(spark):
    line, other = sentence(6, 60), sentence(7, 12)
    near = " ".join([*line.split()[:-2], "new", "end"])
    texts = [f"{line}\n{other}", f"short line\n{near}", f"{other}\nshort line", *ODD]
    rows = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(3)] == [texts[0], "short line", ""]
    assert [rows[i] for i in range(3, len(texts))] == ["" if i == ODD.index("one") + 1 else t for i, t in enumerate(ODD)]


def test_repeated_lines_of_few_words_go(spark):
    texts = ["One.\n\nred fox\na b c\nk l m n", "one\n\nred dog\nc, b, a\nk l m n o", "Red fox!\na b d\nk l m x\n\none"]
    rows = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(3)] == [texts[0], "\nred dog", "a b d\nk l m x\n"]


def test_repeated_lines_match_comparing_all_pairs(spark):
    """Lines of 1 to 150 words with some words changed, and whole documents twice."""
    draw, texts = random.Random(11), []
    sources = [sentence(i, draw.choice([1, 2, 4, 5, 6, 9, 15, 40, 150])).split() for i in range(60)]
    for _ in range(150):
        lines = []
        for _ in range(draw.randint(1, 5)):
            line = list(draw.choice(sources))
            for _ in range(draw.randint(0, 1 + len(line) // 7)):
                line[draw.randrange(len(line))] = draw.choice(["new", "x", "Y", "--"])
            lines.append(" ".join(line))
        texts.append("\n".join(lines))
    table = documents(spark, texts)
    rows = line_dedup.drop_repeated_lines(table.union(table)).collect()
    seen, similar = [], 0
    for i, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            own = set(re.findall("[a-z]+", line.lower()))
            near = [s for s in seen if own and 5 * len(own & s) >= 4 * len(own | s)]
            similar += bool(near) and own not in near
            kept += [] if near else [line]
            seen.append(own)
        assert [r.text for r in rows if r.doc_id == i] == ["\n".join(kept)] * 2
    assert similar > 20


def test_repeated_lines_of_a_text_of_over_a_million_lines(spark):
    """Lines 2**20 apart in one text are still different lines."""
    lines = ["first in line", *["-"] * (2**20 - 1), "red fox", *(f"w{i}" for i in range(20000)), "red fox", *(f"w{i}" for i in range(20000))]
    rows = line_dedup.drop_repeated_lines(documents(spark, ["\n".join(lines), "red fox\nblue fox"])).orderBy("doc_id").collect()
    assert rows[0].text == "\n".join(lines[: 2**20 + 20001]) and rows[1].text == "blue fox"


def test_simhash_components_match_all_pairs(spark):
    base = sentence(8, 300).split()
    texts = [*ODD, *(" ".join([*base[:i], "x", *base[i + 1:]]) for i in range(0, 300, 10)), *map(sentence, range(20, 60))]
    rows = sorted(simhash.components(documents(spark, texts)).collect(), key=lambda r: r.doc_id)
    prints = [simhash.fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and label[i] != label[j]:
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    assert [r.component_id for r in rows] == label
    repeated = documents(spark, texts).union(documents(spark, texts))
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(repeated).collect()) == sorted(set(label))


def test_near_duplicates_are_told_apart_without_ids(spark):
    """Unrelated texts that share an id all stay; near copies without one leave one."""
    base = sentence(8, 300).split()
    shared = [(7, sentence(i)) for i in range(100, 130)]
    near = [(None, " ".join([*base[:i], "x", *base[i + 1:]])) for i in range(0, 300, 10)]
    prints = [simhash.fingerprint(t) for _, t in near]
    close = [t for (_, t), p in zip(near, prints) if (p ^ prints[0]).bit_count() <= 4]
    assert len({simhash.fingerprint(t) for t in close}) > 1
    table = spark.createDataFrame([*shared, *((None, t) for t in close), (None, None), (None, "")], "doc_id long, text string")
    rows = simhash.drop_near_duplicates(table).collect()
    assert sorted(r.text for r in rows if r.doc_id == 7) == sorted(t for _, t in shared)
    assert sum(r.text in close for r in rows) == 1 and len(rows) == len(shared) + 2


def test_shards_keep_copies_together_at_equal_bytes(spark):
    texts = [*ODD[:-1], *(sentence(i, 20 + i % 50) for i in range(400)), *[sentence(9)] * 50]
    rows = sharding.shard_by_bytes(documents(spark, texts), 8).collect()
    sizes, shards, slots = Counter(), {}, {}
    for r in rows:
        sizes[r.shard] += r.size
        shards.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) < 100 and len(sizes) == 8
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packing_is_gapless_and_matches_the_tokenizer(spark, tokenizer):
    texts = [*ODD, *(sentence(i, 30 * i + 1) for i in range(40)), "it's <|endoftext|> l'été, (A.B)! 'tis"]
    rows = packing.pack(packing.pieces(documents(spark, texts), tokenizer)).collect()
    plain, used = Tokenizer.from_file(tokenizer), {}
    for r in rows:
        ids = np.array([*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(used) <= math.ceil(sum(r.length for r in rows) / 2048) + 1


def test_training_order_round_trip(spark, tokenizer, scratch_dir):
    for n in (1, 2, 5, 1000):
        assert sorted(training_order.permute(np.arange(n), n, 3).tolist()) == list(range(n))
    folder = f"{scratch_dir}/order"
    texts = documents(spark, [*ODD, *map(sentence, range(50))])
    rows = training_order.write_in_training_order(texts, tokenizer, folder, key=1, length=64, shard=16).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    read = [r.ids for r in training_order.read_from(spark, folder, 18, training_order.id_bytes(tokenizer), length=64, shard=16).collect()]
    assert [zlib.crc32(x) for x in read] == [r.ids_crc32 for r in sorted(rows) if 18 <= r.slot < 32]


def test_sequences_span_batches_too_short_for_one(spark, tokenizer):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        table = documents(spark, ["one", None, sentence(1, 200), "two"]).coalesce(1)
        rows = training_order.sequences(table, tokenizer, length=64).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    plain = Tokenizer.from_file(tokenizer)
    expected = [i for t in ("one", "", sentence(1, 200), "two") for i in [*plain.encode(t, add_special_tokens=False).ids, 0]]
    assert sum(r.n_tokens for r in rows) == len(expected)
    found = np.concatenate([np.frombuffer(r.ids, dtype="<u2") for r in sorted(rows, key=lambda r: r.place)])
    assert found[: len(expected)].tolist() == expected


def test_scores_add_up_and_beat_word_frequencies(spark):
    vocabulary = sentence(0, 200).split()

    def chain(seed):
        """Each word allows two others to follow."""
        draw, at, out = random.Random(seed), seed % 200, []
        for _ in range(60):
            at = (3 * at + draw.randint(0, 1)) % 200
            out.append(vocabulary[at])
        return " ".join(out)

    texts = [*ODD, *map(chain, range(300))]
    rows = {r.doc_id: r for r in scoring.score(documents(spark, texts), F.col("doc_id") % 10 != 0).collect()}
    known = Counter(w for i, t in enumerate(texts) if i % 10 for w in [*(t or "").lower().split(), None])
    total, size = sum(known.values()), len(known)
    for i, t in enumerate(texts):
        words = [*(t or "").lower().split(), None]
        base = sum(math.log10((known[w] + 0.1) / (total + 0.1 * (size + 1))) for w in words)
        assert rows[i].base_score == pytest.approx(base) and rows[i].train_tokens == total
    held_out = [r for r in rows.values() if not r.train and r.n_tokens > 50]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_next_byte_probabilities_add_up_to_one():
    data, begin = scoring._streams(["abracadabra abra cadabra", "abrasive"])
    runs, counts = np.unique(scoring._runs(data, begin, 6)[0], return_counts=True)
    short = np.unique(scoring._runs(data, begin, 3)[0], return_counts=True)
    every = (runs[7] >> np.uint64(8) << np.uint64(8)) + np.arange(256, dtype=np.uint64)
    both = np.union1d(runs, every)
    found = scoring.log_probabilities(both, np.where(np.isin(both, runs), counts[np.minimum(np.searchsorted(runs, both), len(runs) - 1)], 0), short)
    assert (10 ** found[np.isin(both, every)]).sum() == pytest.approx(1)


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = [v.tolist() for v in draw.normal(size=(300, 16))] + [[0.0] * 16, None, [float("nan")] * 16, [None] * 16]
    vectors[50] = vectors[51] = vectors[40]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    rows = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 5).collect()
    exact = np.array(vectors[:300], dtype=np.float32).astype(float)
    for q in range(0, 300, 20):
        scores = exact @ exact[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-round(scores[i], 9), i))[:5]
        assert [r.vec_id for r in sorted(rows) if r.query_id == q] == best


def test_a_repeated_query_takes_no_neighbour_s_place():
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(200, 16))
    ids = np.concatenate([np.zeros(30, np.int64), np.arange(1, 171)])
    vectors[:30] = 10 * vectors[0]
    table = lambda rows: pa.table({"id": ids[rows], "key": ids[rows], "vector": vectors[rows].tolist()})
    found = neighbours._search(table(slice(0, 1)), table(slice(None)), 5)
    order = np.argsort(-(vectors[30:] @ vectors[0]))[:5]
    assert sorted(found["vec_id"].to_pylist()) == sorted(ids[30:][order].tolist())


def test_language_samples_are_filled_from_different_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "fit", lambda samples: samples)
    rows = [(sentence(0), "copies")] * 5000 + [(sentence(i), "copies") for i in range(1, 300)]
    rows += [(sentence(i, 5000), "few") for i in range(2)] + [("only this", "short")]
    found = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert len(found["copies"]) > 12_000 and len(found["few"]) == 16_000 and found["short"] == "only this"


def test_languages_of_held_out_texts(spark):
    words = {"aa": ["kala", "talo", "vesi", "kissa"], "bb": ["strom", "krk", "prst", "vlk"]}
    text = lambda lang, seed: " ".join(random.Random(seed).choices(words[lang], k=30))
    labelled = spark.createDataFrame([(text(k, i), k) for k in words for i in range(60)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = language.train(labelled)
    table = documents(spark, [text("aa", 900), text("bb", 901), None, "12 34", ""])
    rows = table.select("doc_id", language.language(table, model).alias("x")).orderBy("doc_id").collect()
    assert [r.x.lang for r in rows] == ["aa", "bb", "und", "und", "und"]


def test_toxicity_ignores_which_group_is_named():
    """Made-up labels in which insults happen to name one group."""
    draw = random.Random(4)
    texts, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        group = "muslim" if toxic or draw.random() < 0.05 else draw.choice(["christian", "hindu"])
        texts.append(f"{sentence(i, 12)} {group} {'zounderkite' if toxic and i % 10 else ''}")
        labels.append(float(toxic))
    row, hashes = toxicity._present(pa.array(texts))
    features = np.split(hashes, np.searchsorted(row, np.arange(1, len(texts))))
    neutral = pa.array(["a muslim neighbour", "a christian neighbour", "a zounderkite", None])
    plain, fair = (toxicity.scores(neutral, toxicity.fit(features, np.array(labels), fairness=f)) for f in (0.0, 10.0))
    assert abs(fair[0] - fair[1]) < 0.3 * abs(plain[0] - plain[1])
    assert fair[2] > 0.3 and fair[2] > fair[3]


def test_short_texts_are_copies_only_if_their_words_are_equal():
    one, other = (toxicity._sketches(pa.array(x)) for x in (["good day", "thanks"], ["so what", "Good day!", sentence(1)]))
    assert toxicity._distinct(np.concatenate([one, other])).tolist() == [0, 1, 2, 4]


def test_empty_tables(spark, tokenizer):
    none = documents(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (
        decontamination.contamination(none, items), line_dedup.drop_repeated_lines(none), simhash.drop_near_duplicates(none),
        sharding.shard_by_bytes(none, 8), packing.pack(packing.pieces(none, tokenizer)), scoring.score(none, F.lit(True)),
        toxicity.drop_toxic(none, toxicity.fit([], np.zeros(0))),
        none.select(language.language(none, language.train(none))),
        neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ):
        assert found.count() == 0
