"""Tests for ledger retractions, replayed batches and compaction."""

from nightledger.sources.local import create_local_dataframe
from nightledger.sources.warehouse import SILVER
from nightledger.streaming import ledger
from tests.support import collect_sorted


def test_postings_are_idempotent_and_compaction_drops_retracted_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(ledger, "_POSTINGS_PER_COMPACTION", 2)
    price_ledger = ledger.Ledger(warehouse.table(SILVER, "prices"), ["area"])
    batches = [
        [("a", 10, 1), (None, 20, 1), ("b", 5, 1)],
        [("a", 10, -1), ("a", 11, 1)],
        [(None, 20, 1)],
    ]
    for batch_id in (0, 1, 1, 2, 2):
        price_ledger.post(
            create_local_dataframe(
                spark, batches[batch_id], "area string, price int, weight bigint"
            ),
            f"batch {batch_id}",
        )

    lookup_keys_df = create_local_dataframe(
        spark, [("a",), (None,), ("unknown",)], "area string"
    )
    assert collect_sorted(price_ledger.matching(lookup_keys_df)) == [
        ("a", 11, 1),
        (None, 20, 2),
    ]
    assert (len(price_ledger.table.folders()), price_ledger.table.read().count()) == (
        1,
        3,
    )
