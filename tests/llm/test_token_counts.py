import pytest

from shoptrail.llm.token_counts import TokenLedger, count_tokens, build_tombstones
from shoptrail.sources.keyed import KeyedTable
from tests.llm.support import table
from tests.support import rows


def changes(spark, *entries):
    schema = (
        "doc_id bigint, tokenizer string, source string, lang string, n_tokens bigint"
    )
    return spark.createDataFrame(entries, schema)


def test_count_tokens_handles_edge_case_rows(spark, tokenizer, encode):
    docs = [
        (None, "no id"),
        (0, None),
        (1, "", "en"),
        (2, "tea time", None, "web"),
        (3, "long é " * 50_000),
    ]
    counts = count_tokens(table(spark, "documents", docs), tokenizer)
    assert rows(counts, "doc_id", "n_tokens") == [
        (doc_id, len(encode(text))) for doc_id, text, *_ in docs
    ]


def test_upserts_and_deletes_update_totals_idempotently(spark, output_dir):
    def commit(batch_id, changes_df):
        TokenLedger(spark, output_dir).commit(batch_id, changes_df)
        return rows(TokenLedger(spark, output_dir).totals())

    crawl = [
        (1, "v1", "web", "en", 10),
        (2, "v1", "web", "en", 5),
        (3, "v1", None, None, 0),
        (1, "v2", "web", "en", 8),
    ]
    crawl = changes(
        spark,
        *crawl,
        crawl[0],
        (2, "v1", "web", "en", 4),
        (None, "v1", "web", "en", 99),
    )
    assert commit("crawl", crawl) == [
        (None, None, "v1", 1, 0),
        ("web", "en", "v1", 2, 15),
        ("web", "en", "v2", 1, 8),
    ]

    updates = changes(
        spark,
        (1, "v1", "web", "en", 12),
        (2, "v1", "web", "de", 5),
        (3, "v1", "web", "de", 7),
    )
    tombstones = build_tombstones(table(spark, "documents", [(3,), (404,)]), "v1")
    expected = [
        ("web", "de", "v1", 1, 5),
        ("web", "en", "v1", 1, 12),
        ("web", "en", "v2", 1, 8),
    ]
    assert commit("cleanup", updates.unionByName(tombstones)) == expected
    assert commit("crawl", crawl) == commit("nothing", changes(spark)) == expected


def test_interrupted_commit_is_recovered_by_next_commit(spark, output_dir, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "replace", raise_interrupted)
        TokenLedger(spark, output_dir).commit(
            "first", changes(spark, (1, "v1", "web", "en", 10))
        )
    ledger = TokenLedger(spark, output_dir)
    assert rows(ledger.totals()) == []
    ledger.commit("second", changes(spark, (2, "v1", "web", "en", 1)))
    assert rows(ledger.totals()) == [("web", "en", "v1", 2, 11)]
