"""Runs of words, tokenizer alignment and ordered packing on small made-up tables,
against brute force and exact round trips."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import alignment, ordered_packing, runs

SCHEMA = "doc_id long, text string, lang string, n_words string, groups string, runs string, length string"


def documents(spark, texts):
    """Documents 0, 1, ... with columns that clash with those of results."""
    return spark.createDataFrame([(i, t, "en", "x", "x", "x", "x") for i, t in enumerate(texts)], SCHEMA)


def sentence(seed, n=40):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


ODD = [None, "", " \n ", "one", "one", "ÄÖ ß 漢字 　 x", "a  b\r\n\tc", sentence(1, 5000), sentence(1, 5000)]


def runs_by_trial(s, least, periods):
    """Every maximal stretch with each period; of equal stretches, the shortest period."""
    found = {}
    for q in range(1, len(s)):
        i = 0
        while i + q < len(s):
            j = i
            while j + q < len(s) and s[j] == s[j + q]:
                j += 1
            if j - i >= q:
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items() if b - a >= max(least, periods * q))


def test_runs_match_trial_of_all_periods():
    draw = random.Random(1)
    for _ in range(500):
        s = [draw.randrange(draw.randint(1, 3)) for _ in range(draw.randint(0, 60))]
        if draw.random() < 0.3:
            s = (s[: draw.randint(1, 9)] * 20)[: len(s)]
        for least, periods in ((1, 2), (6, 3)):
            got = runs.runs(np.array(s, dtype=np.int64), least, periods)
            assert [tuple(r) for r in got.tolist()] == runs_by_trial(s, least, periods)


def test_runs_of_texts_and_what_is_left_without_them(spark):
    draw = random.Random(2)
    texts = [*ODD, " ".join(["again"] * 200_000), "x " * 23, "X " * 24]
    for _ in range(60):
        part = [draw.choice("ab") for _ in range(draw.randint(1, 12))]
        texts.append(sentence(draw.random(), 9) + " \t" + "\n".join(part * draw.randint(1, 9)) + " " + sentence(draw.random(), 3))
    rows = {r.doc_id: r for r in runs.periodic_runs(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").replace("　", "\0").split()
        expected = [(0, len(words), 1)] if len(words) == 200_000 else runs_by_trial(words, 24, 3) if len(words) < 1000 else []
        assert [tuple(r) for r in rows[i].runs] == expected
        gone = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone).replace("\0", "　")
        assert rows[i].n_words == len(words)
    best = runs.run_report(documents(spark, ["a b " * 30 + "c " * 40 + "d " * 40, "", None])).orderBy("doc_id").collect()
    assert (best[0].n_runs, best[0].start, best[0].length, best[0].period, best[0].exponent_milli) == (3, 60, 40, 1, 40000)
    assert best[1][2:6] == best[2][2:6] == (None,) * 4 and best[1].runs_sha256 == best[2].collapsed_sha256


def test_alignment_matches_encoding_whole_texts(spark, folder):
    byte_level, model = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    draw = random.Random(3)
    signs = ["a", "b", " ", "  ", "\n", " ", "　", " ", "é", "漢", "'s", "12", "<|endoftext|>", "<s>", "▁", ".", "\t", "😀", "\x85", "à", "\0"]
    texts = [*ODD, *("".join(draw.choices(signs, k=draw.randint(1, 25))) for _ in range(300))]
    with open(byte_level, encoding="utf-8") as a, open(model, "rb") as b:
        a, b = alignment.ByteLevel(a.read()), alignment.Pieces(b.read())

    def by_hand(text):
        if not text:
            return [], {}
        whole, groups, links = f" {text}".encode(), [], {}
        left = [list(zip(np.cumsum([len(t.spelled[i]) for i in ids]).tolist(), ids)) for t, ids in ((a, a.encode([f" {text}"])[0]), (b, b.model.encode(text)))]
        if any(b"".join(t.spelled[i] for _, i in ids) != whole for t, ids in zip((a, b), left)):
            return [], {}
        for end in sorted({e for e, _ in left[0]} & {e for e, _ in left[1]}):
            group = [[i for e, i in ids if e <= end] for ids in left]
            left = [[(e, i) for e, i in ids if e > end] for ids in left]
            groups.append("|".join(",".join(map(str, g)) for g in group))
            pair = (group[0][-1], group[1][-1])
            links[pair] = links.get(pair, 0) + 1
        return groups, links

    table = documents(spark, texts)
    expected = [by_hand(t if t is None or len(t) < 9999 else t[:0]) for t in texts]
    rows = {r.doc_id: r for r in alignment.align(table, byte_level, model).collect()}
    long = [i for i, t in enumerate(texts) if t and len(t) >= 9999]
    for i in range(len(texts)):
        linked = {(x.a, x.b): x.links for x in rows[i].linked}
        if i in long:  # its groups join to the whole encodings
            ids = [[int(x) for g in rows[i].groups.split(";") for x in g.split("|")[side].split(",")] for side in (0, 1)]
            assert ids == [a.encode([f" {texts[i]}"])[0], b.model.encode(texts[i])]
            expected[i] = rows[i].groups.split(";"), linked
        assert (rows[i].groups, linked) == (";".join(expected[i][0]), expected[i][1])
    total = {}
    for _, links in expected:
        for pair, n in links.items():
            total[pair] = total.get(pair, 0) + n
    best = {q: max(n for (_, b), n in total.items() if b == q) for _, q in total}
    for r in alignment.link_report(table, byte_level, model).collect():
        links = expected[r.doc_id][1]
        assert r.n_links == r.n_groups == sum(links.values())
        assert r.n_best == sum(n for p, n in links.items() if total[p] == best[p[1]])
        assert r.count_sum == sum(n * total[p] for p, n in links.items())
        assert (r.groups_sha256 == "") == (not links)


def test_alignment_of_known_words_only(folder):
    """Later texts may hold nothing new."""
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    text = np.frombuffer(b"one two one", dtype=np.uint8)
    first, again, none = (aligner.align(text[:n], np.array([0, n])) for n in (11, 11, 0))
    assert first[3].to_pylist() == again[3].to_pylist() != none[3].to_pylist() == [""]


def test_cheapest_windows_match_trial_of_all_cuts():
    draw = random.Random(4)

    def cost(size, capacity):
        return 0 if size & (size - 1) == 0 else capacity - size

    for _ in range(500):
        capacity = draw.choice([8, 12, 16])
        places = np.cumsum([draw.randint(1, capacity) for _ in range(draw.randint(1, 100))]).tolist()
        penalties = [draw.choice([0, 1, 4]) for _ in places]
        least = {0: 0}
        for place, penalty in zip(places, penalties):
            least[place] = penalty + min(c + cost(place - p, capacity) for p, c in least.items() if place - p <= capacity)
        cuts, ends, step = ordered_packing.Cuts(capacity), [0], draw.randint(1, 40)
        for i in range(0, len(places), step):
            cuts.extend(places[i : i + step], penalties[i : i + step])
            ends += cuts.settle()
        ends += cuts.settle(final=True)
        by_place = dict(zip(places, penalties))
        assert sum(by_place[b] + cost(b - a, capacity) for a, b in zip(ends, ends[1:])) == least[places[-1]]


@pytest.mark.parametrize("capacity", [64, 2048])
def test_ordered_packing_keeps_every_token_in_order(spark, folder, capacity):
    path = os.path.join(folder, "word_bpe_49k.json")
    texts = [*ODD, *(" ".join(sentence(i * 50 + k, 4 + k % 30) for k in range(i % 9)) for i in range(300)), "nostops " * 5000]
    rows = ordered_packing.pack_in_order(documents(spark, texts).coalesce(1), path, capacity, with_ids=True).collect()
    tokenizer, found, sequences = Tokenizer.from_file(path), {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert r.start == len(found.setdefault(r.doc_id, [])) and r.offset == sequences.get(r.sequence_id, 0)
        assert len(ids) == r.length and zlib.crc32(r.ids) == r.ids_crc32
        found[r.doc_id] += ids
        sequences[r.sequence_id] = r.offset + r.length
    for i, text in enumerate(texts):
        assert found[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
    assert max(sequences.values()) <= capacity
    padding = sum(capacity - n for n in sequences.values() if n & (n - 1))
    assert padding < 0.1 * sum(sequences.values())


def test_empty_tables(spark, folder):
    none = documents(spark, [""]).limit(0)
    byte_level, model, words = (os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"))
    assert runs.run_report(none).count() == alignment.link_report(none, byte_level, model).count() == 0
    assert ordered_packing.pack_in_order(none, words).count() == 0
