"""Token totals by source, language and tokenizer version, maintained incrementally with signed deltas."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.llm.corpus import doc_id, text_as_bytes
from shoptrail.llm.tasks import Columns, map_slices
from shoptrail.llm.tokenizing import SharedTokenizer
from shoptrail.sources.keyed import KeyedTable

_COUNTS_SCHEMA = (
    "doc_id bigint, tokenizer string, source string, lang string, n_tokens bigint"
)
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents bigint, n_tokens bigint"
)
_GROUP_KEYS = ["source", "lang", "tokenizer"]


def count_tokens(docs: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Return each row's `doc_id`, `tokenizer` version, `source`, `lang` and `n_tokens` for `TokenLedger.commit`.

    Null or empty text has 0 tokens, long texts are not truncated, and other columns are ignored.
    """

    def count_batch_tokens(batch: pa.RecordBatch) -> Columns:
        passthrough = {name: batch[name] for name in ("doc_id", "source", "lang")}
        _, offsets = tokenizer.encode(batch["text"])
        return {
            **passthrough,
            "tokenizer": [tokenizer.version] * len(batch),
            "n_tokens": np.diff(offsets),
        }

    dimensions = [F.col(name).cast("string") for name in ("source", "lang")]
    return map_slices(
        docs.select(doc_id(), *dimensions, text_as_bytes()),
        count_batch_tokens,
        _COUNTS_SCHEMA,
    )


def build_tombstones(docs: DataFrame, tokenizer_version: str) -> DataFrame:
    """Build tombstone rows that remove each `doc_id` from the totals of one tokenizer version."""
    null_columns = [
        F.expr(sql)
        for sql in (
            "string(null) as source",
            "string(null) as lang",
            "bigint(null) as n_tokens",
        )
    ]
    return docs.select(
        doc_id(), F.lit(tokenizer_version).alias("tokenizer"), *null_columns
    )


class TokenLedger:
    """Single-writer store of each document's latest token count and the aggregated totals.

    Each batch retracts its documents' previous counts and adds the new ones. Totals are updated
    from these signed deltas and never fully recomputed. Both tables record each batch by name,
    so commits are idempotent, and an interrupted commit is completed by the next one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._counts = KeyedTable(
            spark,
            f"{folder}/counts",
            ["doc_id", "tokenizer"],
            StructType.fromDDL(_COUNTS_SCHEMA),
        )
        self._totals = KeyedTable(
            spark, f"{folder}/totals", _GROUP_KEYS, StructType.fromDDL(_TOTALS_SCHEMA)
        )

    def commit(self, batch_id: str, changes: DataFrame) -> None:
        """Upsert rows from `count_tokens` and `build_tombstones`, and update the totals.

        A null count is a delete, which is a no-op for unknown documents. Rows with a null id or
        tokenizer version are dropped. Among duplicates for a document, a delete takes precedence,
        then the largest count. Null sources and languages form their own groups. A batch may be empty.
        """
        self._catch_up()
        winning_change = F.expr(
            "max(struct(n_tokens is null, bigint(n_tokens) as n_tokens, source, lang)) as change"
        )
        deduplicated = (
            changes.dropna(subset=["doc_id", "tokenizer"])
            .groupBy(doc_id(), "tokenizer")
            .agg(winning_change)
        )
        self._counts.upsert(
            batch_id, deduplicated.select("doc_id", "tokenizer", "change.*")
        )
        self._catch_up()

    def totals(self) -> DataFrame:
        """Return `n_documents` and `n_tokens` for each non-empty (`source`, `lang`, `tokenizer`) group."""
        return self._totals.read()

    def _catch_up(self) -> None:
        for batch_id in self._counts.loads[len(self._totals.loads) :]:
            after, before = self._counts.changes(batch_id)
            combined = (
                self.totals()
                .unionByName(_to_signed_deltas(after, 1))
                .unionByName(_to_signed_deltas(before, -1))
            )
            new_totals = combined.groupBy(*_GROUP_KEYS).agg(
                *[F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]
            )
            self._totals.replace(batch_id, new_totals.filter("n_documents > 0"))


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    active = counts.filter("n_tokens is not null")
    return active.selectExpr(
        *_GROUP_KEYS, f"{sign}L as n_documents", f"{sign} * n_tokens as n_tokens"
    )
