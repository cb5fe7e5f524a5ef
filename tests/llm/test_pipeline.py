from collections import Counter

import pytest

import corpus_pipeline
from shoptrail.llm import kneser_ney, tasks
from shoptrail.llm.corpus import CORPUS_TABLES
from shoptrail.llm.token_files import read_tokens
from shoptrail.sources.scratch import materialize
from tests.llm.support import random_words, read_rows, table, write_corpus
from tests.support import overridden, rows


def test_each_stage_processes_previous_stage_output(
    spark, tmp_path, output_dir, encode
):
    texts = [" ".join(random_words(seed, 100, "abcdefg")) for seed in range(60)]
    passage = " ".join(random_words(99, 12, "abcdefg"))
    clean = [
        (doc_id, text, "made-up", f"source {doc_id % 3}")
        for doc_id, text in enumerate(texts)
    ]
    invalid = [
        (100, None),
        (101, "12345"),
        (102, "совсем другой язык " * 20),
        (None, texts[3]),
        clean[0],
    ]
    duplicates = [
        (200, texts[1].upper(), "made-up"),
        (201, texts[2] + " fade", "made-up"),
    ]
    contaminated = [(300, f"bad cafe {passage}", "made-up")]
    data_dir = write_corpus(tmp_path, benchmark=[(1, passage)])

    docs, ids_by_stage = (
        table(spark, "documents", clean + invalid + duplicates + contaminated),
        [],
    )
    with overridden(spark, {corpus_pipeline.TOKEN_FOLDER: output_dir}):
        for _, stage in corpus_pipeline.STAGES:
            assert not ids_by_stage or docs.columns == list(CORPUS_TABLES["documents"])
            docs = materialize(stage(spark, docs, data_dir))
            ids_by_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])

    assert ids_by_stage[:3] == [
        [*range(60), 200, 201, 300],
        [*range(60), 300],
        [*range(60)],
    ]
    # With a budget of 90 documents, weights 3, 1 and 2 give targets of 45, 15 and 30, but each source is capped at 40.
    assert Counter(doc_id % 3 for doc_id in ids_by_stage[3]) == {0: 40, 1: 17, 2: 33}
    assert rows(read_tokens(spark, output_dir), "doc_id", "ids") == [
        (n, [*encode(texts[n]), 0]) for n in ids_by_stage[3]
    ]


@pytest.mark.parametrize("junk_rows, broadcast", [(10, True), (30, True), (30, False)])
def test_drops_gibberish_despite_language_label(
    spark, medium_dir, monkeypatch, junk_rows, broadcast
):
    if not broadcast:
        monkeypatch.setattr(kneser_ney, "_BROADCAST_ENTRIES", 0)
    clean = [(row["doc_id"], row["text"], row["lang"]) for row in read_rows(medium_dir)]
    # Synthetic data: a language with a single document, plus gibberish in two scripts, some of it duplicated.
    clean.append((10**6, " ".join(random_words(0, 200, "αβγδεζ")), "rare"))
    scripts = ["abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшщыэюя"]
    gibberish = [
        (-1 - n, " ".join(random_words(n, 200, scripts[n % 5 == 0])), clean[n][2])
        for n in range(junk_rows)
    ]
    gibberish += [(-100 - n, gibberish[n % 2][1], clean[n][2]) for n in range(4)]
    accepted_df = corpus_pipeline.keep_known_languages(
        spark, table(spark, "documents", clean + gibberish), medium_dir
    )
    assert rows(accepted_df, "doc_id") == sorted((doc_id,) for doc_id, *_ in clean)


@pytest.mark.parametrize("own_limit, large_batches", [(None, 0), ("64m", 1)])
def test_uses_small_arrow_batches_unless_session_overrides_limit(
    spark, tmp_path, monkeypatch, own_limit, large_batches
):
    large_batch_count = spark.sparkContext.accumulator(0)
    limit_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def count_large_batches(batch, by):
        large_batch_count.add(int(batch.nbytes > 2 * 2**20))
        yield batch

    monkeypatch.setattr(tasks, "_slices", count_large_batches)
    docs = table(spark, "documents", [(doc_id, "tea " * 2500) for doc_id in range(400)])
    with overridden(
        spark,
        {
            "spark.sql.shuffle.partitions": "1",
            **({limit_key: own_limit} if own_limit else {}),
        },
    ):
        assert corpus_pipeline.write_tokens(spark, docs, str(tmp_path)).count() == 400
        assert spark.conf.get(limit_key, None) == own_limit
    assert large_batch_count.value == large_batches


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
