"""Every stage of the corpus pipeline on odd tables. All rows are made up for the tests."""

import random

import pytest

import corpus_pipeline

WORDS = [a + b for a in ("ba", "ko", "lu", "mi", "ne") for b in ("n", "rt", "lak", "tim", "des")]
FOOTER = "\nall rights reserved by the kolak printing house"


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, i % 2, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q", prose(777, 12)), (None, None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def rows():
    texts = [prose(i) + FOOTER if i % 2 else "@@ ## 00 " * 30 + prose(i, 3) for i in range(40)]
    texts += [None, "", " \n", texts[1], f"{prose(90)} {prose(777, 12)} {prose(91)}"]
    found = list(enumerate(texts))
    return [*found, found[1], found[40], (None, prose(95))]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
@pytest.mark.parametrize("extra", [[], ["n_lines", "n_dropped", "dropped", "dropped_id", "others", "component_id", "n_chars"]])
def test_stages_take_odd_rows_and_any_columns(spark, folder, name, stage, extra):
    schema = ", ".join(["doc_id long", "text string", *(f"{c} int" for c in extra)])
    given = rows()
    docs = spark.createDataFrame([(*r, *[7] * len(extra)) for r in given], schema)
    found = stage(spark, docs, folder)
    kept = [r.doc_id for r in found.collect()]
    if name == "packing":
        assert set(kept) == {r[0] for r in given}
        return
    assert found.columns == docs.columns
    if name == "quality classifier":
        assert {i for i in range(40) if i % 2} <= set(kept) and not {0, 2, 4} & set(kept)
    elif name == "line dedup":
        assert len(kept) == len(given)
        assert not any(FOOTER in (r.text or "") for r in found.collect())
    elif name == "near-duplicate join":
        assert len(kept) == len(given) - 3 and 43 not in kept   # a copy and two repeated rows
    else:
        assert len(kept) == len(given) - 1 and 44 not in kept


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, folder, name, stage):
    assert stage(spark, spark.createDataFrame([], "doc_id long, text string"), folder).count() == 0
