"""The corpus operators against brute-force versions, round trips and held-out accuracy.

All texts are made up for the tests.
"""

import base64
import gzip
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelpulse.llm import (
    decontamination,
    language_model,
    license_templates,
    near_dedup,
    packing,
    quality_ranking,
    quality_rules,
    substring_dedup,
    token_archive,
    web_archive,
)
from reelpulse.llm.reports import held_out, tokenizer_file

ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "one two three", "Tab\there  two  blanks\n\nlines ", "é É 日本 語\n", "a\x1cb \x1c c",
    "x  <|endoftext|> y", "word " * 3000, "no-break space 　 wide", "same text twice", "same text twice",
]
DOCS = "doc_id long, text string, n long, _task string, _part string, words string, block string, label string"


def docs_of(spark, texts):
    """Documents with further columns whose names operators also use inside."""
    return spark.createDataFrame([(i, t, 0, "x", None, "y", None, "z") for i, t in enumerate(texts)], DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed, count, vocabulary=60):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(count))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_tokenizer(name):
    from tokenizers import Tokenizer

    from reelpulse.llm.encoding import encoder

    texts = [*ODD_TEXTS, "İstanbul", "aİb İ, ǅ ŉ ẞ", "ΑΣ ΣΑΣ"]
    got = encoder(tokenizer_file(name)).encode(pa.array(texts))
    plain = Tokenizer.from_file(tokenizer_file(name))
    for i, text in enumerate(texts):
        assert got.ids[got.first[i] : got.first[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_id_once(spark):
    pieces = packing.token_pieces(docs_of(spark, ODD_TEXTS), tokenizer_file("word_bpe_49k.json"), capacity=64)
    packed = packing.pack(pieces, 64)
    rows = packed.orderBy("sequence_id", "offset").collect()
    ends = {}
    for r in rows:
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and {r.doc_id for r in rows} == set(range(len(ODD_TEXTS)))
    assert len(ends) == math.ceil(sum(r.length for r in rows) / 64)
    assert sum(len(r.ids) for r in packing.packed_sequences(packed).collect()) == 4 * sum(r.length for r in rows)
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_plan_fills_slots_without_overlap():
    draw = random.Random(3)
    histogram = {draw.randint(1, 100): draw.randint(1, 50) for _ in range(40)}
    taken = {}
    for s in packing.best_fit_plan(histogram, 100):
        for i in range(s.count):
            taken.setdefault(s.sequence_id + i // s.each, []).append((s.offset + i % s.each * s.length, s.length))
    assert Counter(n for parts in taken.values() for _, n in parts) == histogram
    for parts in taken.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100


def test_token_archive_round_trip(spark, scratch):
    path, name = f"{scratch}/tokens", tokenizer_file("byte_bpe_50k.json")
    token_archive.write_archive(docs_of(spark, ODD_TEXTS), path, name)
    from tokenizers import Tokenizer

    start = 0
    for r, text in zip(token_archive.read_archive(spark, path).orderBy("doc_id").collect(), ODD_TEXTS, strict=True):
        ids = Tokenizer.from_file(name).encode(text or "", add_special_tokens=False).ids + [0]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    token_archive.write_archive(docs_of(spark, ODD_TEXTS).limit(0), f"{path}-empty", name)
    assert token_archive.read_archive(spark, f"{path}-empty").count() == 0


def test_small_blocks_of_the_token_archive(spark, scratch, monkeypatch):
    """Blocks begin anew within a range of documents; one document is longer than a block."""
    monkeypatch.setattr(token_archive, "BLOCK_IDS", 100)
    docs = docs_of(spark, [prose(i, 5 + 7 * i) for i in range(40)])
    token_archive.write_archive(docs, f"{scratch}/small", tokenizer_file("byte_bpe_50k.json"))
    monkeypatch.undo()
    token_archive.write_archive(docs, f"{scratch}/large", tokenizer_file("byte_bpe_50k.json"))
    small, large = (token_archive.read_archive(spark, f"{scratch}/{x}").orderBy("doc_id").collect() for x in ("small", "large"))
    assert small == large and len(small) == 40
    assert spark.read.parquet(f"{scratch}/small/blocks").count() > 20


def test_coder_decodes_from_each_checkpoint():
    ids = np.random.default_rng(0).zipf(1.3, 600_000).astype(np.int64) % 5000
    coder = token_archive.Coder(token_archive.scaled_frequencies(np.bincount(ids)))
    stream, states, places = coder.encode(ids)
    assert len(states) == 3 and stream.nbytes < 2 * len(ids)
    for i in range(3):
        begin = i * token_archive.EVERY * token_archive.LANES
        assert (coder.decode(stream, len(ids), states, places, i) == ids[begin:]).all()


def passages_between_contexts():
    """Texts that hold a passage several times between differing words, where earlier ones hold a part of it."""
    for i in range(40):
        passage = prose(i, 30, 10_000).split()
        yield " ".join([*prose(100 + i, 5).split(), *passage[i % 10 : 16 + i % 14], *prose(200 + i, 5).split()])
        yield " ".join(w for again in range(4) for w in [*prose(300 + 4 * i + again, 9).split(), *passage])


@pytest.mark.parametrize(
    "made",
    [
        [" ".join(random.Random(i).choice("ab") for _ in range(i % 60)) for i in range(200)],
        [" ".join(draw.choice("ab") for _ in range(i % 60)) for i, draw in enumerate(map(random.Random, range(200)))],
        list(passages_between_contexts()),
    ],
    ids=["one word", "two words", "passages between contexts"],
)
def test_repeated_passages_equal_brute_force(spark, made):
    texts = [*ODD_TEXTS, *made]
    length, first = 12, {}
    for i, text in enumerate(texts):
        own = words(text)
        for j in range(len(own) - length + 1):
            first.setdefault(tuple(own[j : j + length]), i)
    for r in substring_dedup.without_repeats(docs_of(spark, texts), length, 4).collect():
        own, gone = words(texts[r.doc_id]), set()
        for j in range(len(own) - length + 1):
            if first[tuple(own[j : j + length])] < r.doc_id:
                gone.update(range(j, j + length))
        assert (r.n_words, r.n_removed, words(r.text)) == (len(own), len(gone), [w for j, w in enumerate(own) if j not in gone])
        assert gone or r.text == texts[r.doc_id]


def test_near_duplicates_equal_brute_force(spark):
    texts = list(ODD_TEXTS)
    for family in range(6):
        base = prose(family, 150, 5000).split()
        for copy in range(15):
            draw, own = random.Random(100 * family + copy), list(base)
            for _ in range(copy % 5):
                own[draw.randrange(len(own))] = f"new{draw.randrange(9)}"
            texts.append(" ".join(own))
    sets = []
    for text in texts:
        own = words(lowered(text))
        sets.append({tuple(own[i : i + 5]) for i in range(len(own) - 4)} if len(own) > 4 else {tuple(own)} - {()})
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and sets[i]:
                a, b = parent[i], parent[j]
                parent = [min(a, b) if p in (a, b) else p for p in parent]
    got = {r.doc_id: tuple(r)[1:] for r in near_dedup.near_duplicates(docs_of(spark, texts), 85).collect()}
    assert got == {i: (len(s), parent[i], parent[i] == i) for i, s in enumerate(sets)}
    assert near_dedup.near_duplicates(docs_of(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("held", [decontamination.HELD_SEEDS, 0])
def test_reordered_benchmark_passages_are_found(spark, held):
    item = prose(1, 40, 10_000).split()
    halves = " ".join([*item[20:], "and then", *item[:20]]).upper()
    texts = [*ODD_TEXTS, prose(2, 50, 10_000), f"start {' '.join(item)} end", halves, " ".join(item[:20])]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.contaminated(docs_of(spark, texts), items, held_seeds=held).collect()
    n = len(ODD_TEXTS)
    assert sorted(map(tuple, found)) == [(n + 1, 7, 40, 40, 1), (n + 2, 7, 40, 40, 2)]
    assert decontamination.without_leaks(docs_of(spark, texts), items).count() == len(texts) - 2
    assert decontamination.contaminated(docs_of(spark, texts), items.limit(0)).count() == 0


def test_web_archive_round_trip(spark, scratch):
    pages = [(i, None if i == 3 else f"http://host/{i}", t) for i, t in enumerate([*ODD_TEXTS, "WARC/1.1\r\n\r\nbody\r\n\r\n"])]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    archive = web_archive.read_archive(spark, f"{scratch}/warc")
    from pyspark.sql import functions as F

    got = {r.page_id: r for r in web_archive.resolved(archive, F.col("payload")).collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        same = max(j for j, _, other in pages if (other or "") == (html or ""))
        body = (html or "").encode()
        assert (bytes(got[i].payload), got[i].payload_digest) == (body, base64.b32encode(hashlib.sha1(body).digest()).decode())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == same else ("revisit", same))


def test_archives_keep_their_size_when_the_join_shuffles(spark, scratch, monkeypatch):
    """Half of the pages repeat others, and no side is small enough to be sent to all tasks."""
    monkeypatch.setattr(web_archive, "FILE_BYTES", 1 << 16)
    draw = random.Random(3)
    bodies = ["".join(draw.choices("abcdefgh <>", k=2000)) for _ in range(200)]
    pages = spark.createDataFrame([(i, f"http://x/{i}", bodies[i % 200]) for i in range(400)], "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        web_archive.write_archive(pages, f"{scratch}/warc")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    sizes = [len(gzip.open(f"{scratch}/warc/{f}").read()) for f in os.listdir(f"{scratch}/warc") if f.startswith("part-")]
    assert len(sizes) == 13 and max(sizes) < 2 * web_archive.FILE_BYTES
    assert web_archive.read_archive(spark, f"{scratch}/warc").where("record_type = 'revisit'").count() == 200


def test_language_model_beats_word_shares(spark):
    draw = random.Random(5)
    follow = {w: draw.sample(range(50), 3) for w in range(50)}
    texts = list(ODD_TEXTS)
    for _ in range(400):
        own = [draw.randrange(50)]
        while len(own) < 40:
            own.append(draw.choice(follow[own[-1]]))
        texts.append(" ".join(f"Tok{w}" for w in own))
    out = held_out(1)
    rows = language_model.score_texts(docs_of(spark, texts), ~out, block=3000).withColumn("out", out).collect()
    tokens = [[*words(lowered(t)), None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if zlib.crc32(str(i).encode()) % 5 != 1 for w in own)
    total = sum(counts.values())
    learned = [[None, *own] for i, own in enumerate(tokens) if zlib.crc32(str(i).encode()) % 5 != 1]
    pairs = Counter(p for own in learned for p in zip(own, own[1:]))
    triples = Counter(t for own in learned for t in zip(own, own[1:], own[2:]))
    share = lambda w: (counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))
    after = lambda a, w: (pairs[a, w] + 64 * share(w)) / (counts[a] + 64)
    after_two = lambda a, b, w: (triples[a, b, w] + 4 * after(b, w)) / (pairs[a, b] + 4)

    def score(own):
        first, *rest = own
        return sum(map(math.log10, [after(None, first), *(after_two(*t) for t in zip([None, *own], own, rest))]))

    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base)
        assert r.score == pytest.approx(score(own))
    # Three words may follow each of 50: log10(3) / log10(50) is 0.28.
    unseen = [r for r in rows if r.out and r.doc_id >= len(ODD_TEXTS)]
    assert sum(r.score for r in unseen) > 0.4 * sum(r.base_score for r in unseen)


def test_pairs_of_rare_words_are_learned(spark):
    """Of 3000 words, each always has the same next one; no word is frequent."""
    texts = [" ".join(f"w{(start + i) % 3000}" for i in range(60)) for start in range(0, 9000, 20)]
    rows = language_model.score_texts(docs_of(spark, texts), ~held_out(1), block=3000).where(held_out(1)).collect()
    assert rows and sum(r.score for r in rows) > 0.25 * sum(r.base_score for r in rows)


def test_weights_after_a_state_sum_to_one():
    """A state seen 10 times, with two of four words after it; and one that training lacks."""
    share = np.array([0.5, 0.2, 0.2, 0.1])
    for together, before in (([7, 3, 0, 0], 10), ([0] * 4, 0)):
        weights = language_model.with_backoff(np.array(together), np.full(4, before), share, 4.0)
        assert weights.sum() == pytest.approx(1)


def labelled(count):
    """Good texts are plain; bad ones are full of symbols or shouting."""
    draw = random.Random(8)
    for i in range(count):
        plain = [f"{random.Random(draw.random()).choice('abcdefgh')}{draw.randrange(900)}word" for _ in range(80)]
        yield (" ".join(plain), 1) if i % 3 else (" ".join(w + draw.choice(["###", "$$$", "***"]) for w in plain), 0)


def test_quality_ranking_on_held_out_documents(spark):
    rows = [*labelled(300), *((t, None) for t in ODD_TEXTS)]
    docs = docs_of(spark, [t for t, _ in rows])
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(rows)], "doc_id long, quality int")
    ranking = quality_ranking.learn_ranking(docs, labels.where(~held_out(0)))
    got = {r.doc_id: r.score for r in docs.select("doc_id", quality_ranking.score_column(docs["text"], ranking).alias("score")).collect()}
    tested = [i for i, (_, q) in enumerate(rows) if q is not None and zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(got[i] >= quality_ranking.BAR) == rows[i][1] for i in tested]) > 0.97
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == len(rows)
    assert quality_ranking.learn_ranking(docs, labels.where("quality = 1")) is quality_ranking.NEUTRAL


def test_quality_rules(spark):
    rows = [*labelled(300), *((t, None) for t in [*ODD_TEXTS, "a b c a b c\n\na b c a b c", "x x x x"])]
    got = quality_rules.text_statistics(docs_of(spark, [t for t, _ in rows])).collect()
    assert len(got) == len(rows)
    for r in got:
        text = rows[r.doc_id][0] or ""
        own, lines = words(text), [line for line in text.split("\n") if words(line)]
        runs = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        again = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        want = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(again))
        assert tuple(r)[1:7] == want, text[:50]
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(rows)], "doc_id long, quality int")
    statistics = spark.createDataFrame(got).join(labels, "doc_id")
    rules = quality_rules.learn_rules(statistics)
    wrong = statistics.where("quality IS NOT NULL").where(quality_rules.verdict(rules) != (statistics["quality"] == 1))
    assert rules and wrong.count() == 0
    assert quality_rules.learn_rules(statistics.where("quality = 1")) == []


def test_license_marks(spark):
    texts = [
        *ODD_TEXTS, "Released under the MIT License.", "the MIT-license and no more", "Apache License, then: CC BY",
        "This work is licensed under the GNU General Public License, version 3.", "GNU General Public",
    ]
    got = [tuple(r)[2:] for r in license_templates.license_marks(docs_of(spark, texts)).orderBy("doc_id").collect()]
    assert got[: len(ODD_TEXTS)] == [(0, None, None, "", "", 0.0)] * len(ODD_TEXTS)
    assert got[len(ODD_TEXTS) :] == [
        (1, 3, 3, "mit", "MIT,mit", 1.0), (1, 1, 1, "mit", "mit", 0.5), (2, 0, 3, "apache,cc-by", "apache,cc-by", 0.5),
        (1, 6, 6, "gpl", "GPL,gpl", 1.0), (0, None, None, "", "", 0.0),
    ]


def test_template_regions():
    automaton = license_templates.Automaton("by [[the]] {2} under terms a|b")
    accepted = ["by under terms a", "x by the one two under terms b y", "by one under terms a"]
    assert all(automaton.accepts(t.split()) for t in accepted)
    assert not any(automaton.accepts(t.split()) for t in ["by one two three four under terms a", "by under terms", "under terms a"])


def test_tokenizer_folder_is_set():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
