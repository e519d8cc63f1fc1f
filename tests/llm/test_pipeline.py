"""The corpus pipeline over small made-up documents: every stage, with odd rows and clashing column names."""

import random

import pytest

import corpus_pipeline

COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars long, _content string, _own int, _copies int, _copy string, "
    "_id string, _doc int, place int"
)
INSULTS = ["blorgface", "snaggletwit", "crudnoodle"]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory, spark):
    """Clean, toxic, copied and secret-holding texts (all invented), with null, empty and repeated rows."""
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(500)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    texts = {i: prose(rng.randint(30, 80)) for i in range(1, 121)}
    toxic = set(range(5, 121, 5))
    for i in toxic:
        texts[i] = f"{texts[i]} you {rng.choice(INSULTS)} {rng.choice(INSULTS)}"
    texts |= {201: texts[1], 202: texts[1] + " end", 203: f"{prose(40)} password = 'Zq8rT71kLmv0' {prose(5)}", 204: None, 205: ""}
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "c", 1, 2, "y", "i", 3, 4) for i, t in texts.items()]
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([*rows, rows[1]], COLUMNS).repartition(3).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i in toxic)) for i in range(1, 121)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    return str(root), texts, toxic


def test_stages_keep_columns_and_do_their_work(spark, corpus):
    root, texts, toxic = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.columns == docs.columns, name
        held = {}
        for r in after.collect():
            held.setdefault(r["doc_id"], []).append(r)
        if name == "toxicity":
            assert len(toxic & held.keys()) <= 2 and len(held.keys() - toxic) >= len(texts) - len(toxic) - 2
        elif name == "near copies":
            assert {1, 201, 202} & held.keys() == {1} and {203, 204, 205} <= held.keys()
            assert all(len(rows) == 1 for rows in held.values())
        elif name == "secrets":
            assert "Zq8rT71kLmv0" not in held[203][0]["text"] and held[203][0]["n_chars"] == len(held[203][0]["text"])
            assert held[204][0]["text"] is None and all(held[i][0]["text"] == texts[i] for i in held if i != 203)
        else:
            assert max(map(len, held.values())) == 2, "small sources are repeated"
        docs = spark.createDataFrame(after.collect(), docs.schema)


def test_whole_run(spark, corpus):
    root, texts, toxic = corpus
    encoded = corpus_pipeline.run(spark, root).collect()
    kept = {r["doc_id"] for r in encoded}
    assert kept and not kept & {201, 202} and len(kept & toxic) <= 2


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
