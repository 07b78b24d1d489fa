"""The corpus pipeline and its stages on made-up documents with repeated rows, rows without an id and no rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(words)).capitalize() + "."


QUESTION = prose(99, 15)
TEXTS = {"good": prose(1), "twice": prose(2), "no id": prose(3), "leaked": prose(4) + " " + QUESTION, "leaked, no id": prose(5) + " " + QUESTION}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, TEXTS["good"]), (2, TEXTS["twice"]), (2, TEXTS["twice"]), (9, TEXTS["twice"]), (None, TEXTS["no id"]),
            (None, TEXTS["no id"]), (4, TEXTS["leaked"]), (None, TEXTS["leaked, no id"]), (5, None), (6, ""),
            (1, prose(6))]
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, docs):
    path = str(tmp_path_factory.mktemp("corpus"))
    good = [(i, prose(i), "en", "web", 0) for i in range(100, 140)]
    bad = [(i, "!!! ### $$$ " * 30, "en", "web", 0) for i in range(200, 240)]
    docs.union(spark.createDataFrame(good + bad, SCHEMA)).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 200), 0) for r in good + bad],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(7, QUESTION)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(rows):
    return sorted((r.doc_id or 0, r.text or "") for r in rows.collect())


def test_one_row_of_each_group_stays(spark, docs, folder):
    expected = [(0, TEXTS["no id"]), (0, TEXTS["leaked, no id"]), (1, TEXTS["good"]), (1, prose(6)), (2, TEXTS["twice"]),
                (4, TEXTS["leaked"]), (5, "")]
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert kept(found) == sorted(expected) and found.columns == docs.columns


def test_repeated_text_is_cut(spark, docs, folder):
    found = kept(corpus_pipeline.cut_repeated_text(spark, docs, folder))
    assert (0, TEXTS["leaked, no id"]) in found and (4, TEXTS["leaked"]) in found
    assert not any(text == TEXTS["twice"] for _, text in found)  # all copies of a repeated string go


def test_contaminated_rows_go_by_their_own_text(spark, docs, folder):
    found = kept(corpus_pipeline.drop_contaminated(spark, docs, folder))
    assert found == [r for r in kept(docs) if QUESTION not in r[1]]


def test_whole_pipeline(spark, folder):
    ids = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
    assert ids.count(1) == 2 and ids.count(2) == 1 and ids.count(None) == 1 and 9 not in ids and 4 not in ids
    assert set(range(100, 140)) <= set(ids) and not set(ids) & set(range(200, 240))


def test_stages_on_an_empty_table(spark, folder):
    nothing = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0
