"""Each stage keeps what it should and hands on whole documents."""

import os

import corpus_pipeline
from linewise.llm import jobs
from linewise.llm.contamination import find_items, is_contaminated


def test_stages_apply_their_decisions(spark, data_root):
    tables = os.path.join(data_root, "odd")
    docs = jobs.table(spark, tables, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, tables))
        assert docs.columns == columns, name
        counts.append(docs.count())
        if name == "benchmark contamination":
            assert find_items(docs, jobs.table(spark, tables, "benchmark")).filter(is_contaminated()).count() == 0
            with_words = docs.filter(r"text rlike '[^\\s]'")
            assert with_words.select("text").distinct().count() == with_words.count()  # no copies are left
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0.5 * counts[0]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, tables).count() == counts[-1]


def test_rows_without_a_unique_id_are_mixed_on_their_own(spark):
    rows = [(i, "one two three four", "en", "web", 18) for i in [None] * 3 + [7] * 3 + [8]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    assert sum(len(r.text.split()) for r in mixed) == 42  # 150% of 28 words
    assert {r.doc_id for r in mixed} == {None, 7, 8}


LONG = " ".join(f"w{k}" for k in range(60))
ODD_COLUMNS = "doc_id long, text string, source string, size long, taken long, words long, items string, n_words long, score double, row long, others long"


def test_stages_work_on_rows_whatever_their_ids_and_columns(spark, data_root):
    # made-up rows: two different texts share id 5, one of them a copy of document 3, and a copy has no id
    rows = [(3, LONG), (5, LONG), (5, LONG.replace("w", "v")), (None, LONG), (None, None), (9, ""), (9, "")]
    docs = spark.createDataFrame([(i, t, "web", *[k] * 3, "x", k, 0.5, k, k) for k, (i, t) in enumerate(rows)], ODD_COLUMNS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted(r.size for r in kept.collect()) == [0, 2, 4, 5, 6]
    tables = os.path.join(data_root, "odd")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns, name
        assert stage(spark, docs.limit(0), tables).count() == 0, name
    clean = corpus_pipeline.drop_contaminated(spark, docs, tables)
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.collect()))
