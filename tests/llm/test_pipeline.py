"""Every stage of the corpus pipeline on made-up documents, odd ones included."""

import random

import pytest
import sentencepiece

import corpus_pipeline as pipeline
from tests.llm.conftest import words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(i, int(i % 10 != 0), 0) for i in range(0, 300, 3)] + [(None, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, prose(900, 30)), (2, None)], "item_id bigint, text string").write.parquet(f"{out}/benchmark.parquet")
    return str(out)


def frame(spark, rows):
    return spark.createDataFrame([(i, text, "en", "a", None) for i, text in rows], SCHEMA)


def left(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_rules_reject_rows_with_and_without_an_id(spark, folder):
    good = [(1, prose(1)), (None, prose(2)), (3, prose(3)), (3, prose(3)), (4, prose(4))]
    bad = [(None, "too short"), (4, "too short"), (5, None), (6, ""), (7, "again and again " * 40)]
    assert left(pipeline.apply_quality_rules(spark, frame(spark, good + bad), folder)) == sorted(good, key=str)


def test_classifier_rejects_noise(spark, folder):
    noisy = lambda i: prose(i).replace(" ", "%$#& ")
    rows = [(i, noisy(i) if i % 10 == 0 else prose(i)) for i in range(300)]
    rows += [(None, noisy(500)), (None, prose(501)), (11, noisy(502)), (12, prose(12))]
    assert left(pipeline.apply_quality_classifier(spark, frame(spark, rows), folder)) == sorted((r for r in rows if "%" not in r[1]), key=str)


def test_one_of_each_group_of_copies_stays(spark, folder):
    base = prose(1)
    copies = [(1, base), (1, base), (None, base), (2, base + " end"), (3, "start " + base)]
    others = [(4, prose(4)), (None, prose(5)), (1, prose(6)), (7, None), (8, "")]
    got = left(pipeline.drop_near_duplicates(spark, frame(spark, copies + others), folder))
    assert len(got) == 1 + len(others) and set(others) < set(got)


def test_leaks_go_with_and_without_an_id(spark, folder):
    leak = lambda i: prose(i) + " " + prose(900, 30) + " " + prose(i + 1)
    clean = [(1, prose(1)), (None, prose(2)), (3, None), (4, prose(4)), (4, prose(4))]
    leaking = [(4, leak(10)), (None, leak(20)), (5, leak(30)), (5, leak(30))]
    assert left(pipeline.drop_benchmark_leaks(spark, frame(spark, clean + leaking), folder)) == sorted(clean, key=str)


def test_pieces_of_all_documents(spark, folder, tokenizers):
    rows = [(1, prose(1)), (1, prose(1)), (None, "Two words"), (3, None), (4, "")]
    library = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    got = pipeline.encode_pieces(spark, frame(spark, rows), folder).collect()
    assert sorted(((r.doc_id, list(r.ids)) for r in got), key=str) == sorted(((i, library.encode(t or "")) for i, t in rows), key=str)


def test_empty_tables_and_columns_of_documents(spark, folder, tokenizers):
    for name, stage in pipeline.STAGES:
        out = stage(spark, frame(spark, []), folder)
        assert out.collect() == [] and (out.columns == ["doc_id", "ids"] if name == pipeline.STAGES[-1][0] else out.dtypes == frame(spark, []).dtypes)


def test_all_stages_in_a_row(spark, folder, tokenizers):
    rows = [(i, prose(i)) for i in range(300)] + [(400, words(0, 10)), (401, prose(5)), (402, prose(600) + " " + prose(900, 30))]
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    assert sorted(r.doc_id for r in pipeline.run(spark, folder).collect())[-1] < 402
    assert pipeline.run(spark, folder).count() == 300
