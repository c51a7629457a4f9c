"""Cache model replies to avoid paying for repeated calls on the same counterparty name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from billflow.operators.classify import Model
from billflow.schemas import Table
from billflow.sources.store import Store
from billflow.workspace import materialize

REPLY_CACHE = Table(
    "saved_replies",
    {"counterparty": "STRING", "reply": "STRING"},
    bucketed_by="counterparty",
)


def with_reply_cache(model: Model, location: str) -> Model:
    """Wrap `model` so it is only called for names not yet cached in the store at `location`.

    New replies are committed immediately, so they persist even if the load fails later. Failed
    calls are not cached and are retried on the next run.
    """

    def cached_model(names_df: DataFrame) -> DataFrame:
        store = Store(names_df.sparkSession, location)
        cached_replies_df = materialize(store.find(REPLY_CACHE, names_df))
        new_replies_df = materialize(
            model(names_df.join(cached_replies_df, "counterparty", "anti"))
        )
        txn = store.begin()
        txn.append(REPLY_CACHE, new_replies_df.where("reply IS NOT NULL"))
        txn.commit()
        return cached_replies_df.unionByName(new_replies_df)

    return cached_model
