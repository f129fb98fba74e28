"""Search-index sink: JSON documents sent in bulk, without document ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def data_document(text: Column) -> Column:
    """A JSON object with the single string member ``data``."""
    return F.to_json(F.struct(text.alias("data")))


def bulk_index(docs: DataFrame, doc: str, client_factory: Callable[[], object], index: str,
               *, batch_size: int = 500) -> None:
    """Send ``doc`` strings to ``index`` in batches from every partition. The
    client (from the caller's factory) needs ``bulk(index, list_of_docs)`` and
    ``close()``."""

    def send(rows):
        client = client_factory()
        try:
            batch = []
            for r in rows:
                batch.append(r[doc])
                if len(batch) >= batch_size:
                    client.bulk(index, batch)
                    batch = []
            if batch:
                client.bulk(index, batch)
        finally:
            client.close()

    docs.select(doc).foreachPartition(send)
