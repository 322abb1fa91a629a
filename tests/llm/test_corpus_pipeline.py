"""Every stage of the pipeline on documents with odd rows.  All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as CP

# n_words and _kept are further columns whose names stages use inside.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, _kept int"


def prose(seed, count):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(count))


PASSAGE, ITEM = prose(1, 70), prose(2, 30)
TEXTS = {
    1: prose(11, 200), 2: prose(11, 200) + " tail", 3: prose(13, 90) + " " + PASSAGE, 4: prose(14, 90) + " " + PASSAGE + " end",
    5: prose(15, 60) + " " + ITEM + " " + prose(16, 60), 6: "", 7: None, 8: "short text", 9: "$$$ ### " * 60, 10: PASSAGE,
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with the tables that stages read."""
    folder = str(tmp_path_factory.mktemp("tables"))
    labelled = [(100 + i, prose(100 + i, 5 * i) if i % 2 else "$$$ ### *** " * 2 * i + str(i), i % 2) for i in range(80)]
    rows = [*TEXTS.items(), *TEXTS.items(), *((i, t) for i, t, _ in labelled), (None, prose(11, 200)), (None, prose(50, 40))]
    docs = [(i, t, None, "s", len(t or ""), "kept", 5) for i, t in rows]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, q, 0) for i, _, q in labelled], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def stage(spark, tables, name, docs=None):
    docs = spark.read.parquet(f"{tables}/documents.parquet") if docs is None else docs
    out = dict(CP.STAGES)[name](spark, docs, tables)
    if name != "sequence packing":
        assert out.columns == docs.columns
        assert out.where("n_words <> 'kept' OR _kept <> 5").count() == 0
    return out


def ids(rows):
    return sorted((r.doc_id for r in rows if r.doc_id is None or r.doc_id < 100), key=lambda i: (i is None, i or 0))


def test_rejected_documents_go(spark, tables):
    found = ids(stage(spark, tables, "quality classifier").collect())
    assert 9 not in found
    assert [i for i in found if i in (1, 2, 3, 4, 5)] == sorted([1, 2, 3, 4, 5] * 2) and found.count(None) == 2


def test_one_document_of_each_group_stays(spark, tables):
    assert ids(stage(spark, tables, "near duplicates").collect()) == [1, 3, 4, 5, 6, 7, 8, 9, 10, None, None]


def test_repeated_passages_are_cut(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 100 OR doc_id IS NULL").dropDuplicates(["doc_id", "text"])
    found = {(r.doc_id, r.text): r for r in stage(spark, tables, "repeated passages", docs).collect()}
    assert {i for i, _ in found} == {1, 2, 3, 4, 5, 6, 7, 8, 9, None}  # document 10 is all repeated
    texts = {i: t for i, t in found if i}
    assert texts[3] == TEXTS[3] and texts[4] == prose(14, 90) + " end" and texts[2] == "tail"
    assert sum(i is None for i, _ in found) == 2
    assert all(r.n_chars == len(r.text) for r in found.values() if r.text)


def test_leaked_items_go(spark, tables):
    found = ids(stage(spark, tables, "benchmark decontamination").collect())
    assert found == [i for i in sorted([*TEXTS] * 2) if i != 5] + [None, None]


def test_all_documents_are_packed(spark, tables):
    packed = stage(spark, tables, "sequence packing")
    assert packed.count() > 0
    assert stage(spark, tables, "sequence packing", spark.read.parquet(f"{tables}/documents.parquet").limit(0)).count() == 0


def test_stages_take_an_empty_table(spark, tables):
    empty = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 0")
    for name, _ in CP.STAGES[:-1]:
        assert stage(spark, tables, name, empty).count() == 0


def test_the_whole_pipeline(spark, tables):
    assert CP.run(spark, tables).count() > 0
