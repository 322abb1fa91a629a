"""The corpus operators on whole tables against plain Python over the same rows.  Texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelpulse.llm import license_templates as LT
from reelpulse.llm import reports as R


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_pieces_hold_the_ids_of_their_documents(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(R.tokenizer_file("word_bpe_49k.json"))
    want = []
    for r in rows(folder, "documents"):
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1]
        want += [(r["doc_id"], i // 4096, i, len(ids[i : i + 4096]), crc(ids[i : i + 4096])) for i in range(0, len(ids), 4096)]
    found = R.packed_documents(spark, folder).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(want)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_archived_tokens(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(R.tokenizer_file("byte_bpe_50k.json"))
    want, start = [], 0
    for r in sorted(rows(folder, "documents"), key=lambda r: r["doc_id"]):
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0]
        want.append((r["doc_id"], start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, R.archived_tokens(spark, folder).collect())) == want


def test_license_phrases(spark, folder):
    want = {}
    for r in rows(folder, "documents"):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or ""))
        places = [(i, label) for phrase, label in LT.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        want[r["doc_id"]] = (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places})))
    found = R.license_statements(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found} == want
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in found)


def test_every_row_gets_one_result(spark, folder):
    docs = {r["doc_id"] for r in rows(folder, "documents")}
    for report in (R.documents_without_repeats, R.near_duplicate_documents, R.quality_scores, R.rule_checked_documents, R.language_model_scores):
        assert sorted(r.doc_id for r in report(spark, folder).select("doc_id").collect()) == sorted(docs)
    pages = sorted(r["page_id"] for r in rows(folder, "pages"))
    for report in (R.archived_pages, R.judged_addresses):
        assert sorted(r.page_id for r in report(spark, folder).select("page_id").collect()) == pages


def _pattern(template):
    """The template as a regular expression over words with a space after each."""
    out = []
    for part in re.findall(r"\[\[|\]\]|\{\d+\}|[^\s\[\]{}]+", template):
        out.append({"[[": "(?:", "]]": ")?"}.get(part) or (rf"(?:\S+ ){{0,{part[1:-1]}}}" if part[0] == "{" else f"(?:{part}) "))
    return re.compile("(?:^| )" + "".join(out))


@pytest.mark.parametrize("label", sorted(LT.TEMPLATES))
def test_templates_equal_regular_expressions(label):
    draw = random.Random(label)
    pattern, automaton = _pattern(LT.TEMPLATES[label]), LT.Automaton(LT.TEMPLATES[label])
    results = []
    for _ in range(60):
        words = []
        for part in re.findall(r"\[\[|\]\]|\{\d+\}|[^\s\[\]{}]+", LT.TEMPLATES[label]):
            if part[0] == "{":
                words += ["filler"] * draw.randint(0, int(part[1:-1]) + draw.choice([0, 0, 0, 0, 1]))
            elif part[0] not in "[]":
                words.append(draw.choice(part.split("|")))
        if draw.random() < 0.5:
            at = draw.randrange(len(words))
            words[at : at + 1] = draw.choice([[], ["other"], [words[at]] * 2])
        words = ["before", *words, "after"]
        results.append(automaton.accepts(words))
        assert results[-1] == (pattern.search(" " + " ".join(words) + " ") is not None)
    assert any(results) and not all(results)


def test_licences_that_open_alike_are_told_apart(spark):
    fill = lambda template: re.sub(r"\{\d+\}", "the owner", template.replace("[[{1}]]", "1")).replace("|“as", "").replace("|is”", "").replace("|his|her|their", "")
    texts = [fill(LT.TEMPLATES[x]) for x in ("BSD-2-Clause", "BSD-3-Clause")]
    docs = spark.createDataFrame([(i, t.upper()) for i, t in enumerate([*texts, texts[0][:600]])], "doc_id int, text string")
    assert [r.labels for r in LT.license_marks(docs).orderBy("doc_id").collect()] == ["BSD-2-Clause", "BSD-3-Clause", ""]
