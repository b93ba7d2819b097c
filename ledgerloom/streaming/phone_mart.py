"""The phone mart kept current from a stream of contacts.

Whether a contact is recent, a duplicate, or the main one of its number is
judged across customers.  So a batch touches every customer who carries one
of its numbers, and their contacts can only be judged next to all others with
the same numbers.  Each batch

1. keeps the contacts that are new, so a repeated delivery adds nothing;
2. finds the touched customers, and all numbers they carry;
3. judges the contacts with these numbers, and rebuilds the mart rows of the
   touched customers only.

Nothing is rewritten.  Rebuilt rows are added under the number of their batch,
next to a list of the touched customers, and readers take of each customer the
rows of the last batch that touched them.  Both are committed together, once
for each batch; a batch that runs again after a restart is skipped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators import contacts as steps
from ledgerloom.session import materialize
from ledgerloom.sources.store import TableStore
from ledgerloom.streaming.changes import start_stream

CUSTOMER = "mdm_customer_rk"


def rebuild_customers(contacts: DataFrame, arrived: DataFrame, owners: DataFrame, as_of: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The customers that the ``arrived`` contacts touch (``owner_rk``), and their
    mart rows; ``contacts`` are all so far, the arrived ones included."""
    same_number = F.col("contact_desc").eqNullSafe(F.col("number"))
    held = steps.owned_contacts(contacts, owners).select("owner_rk", "contact_desc")
    numbers = arrived.select(F.col("contact_desc").alias("number")).distinct()
    touched = materialize(held.join(numbers, same_number, "left_semi").select("owner_rk").distinct(), "touched-customers")
    carried = materialize(held.join(touched, "owner_rk", "left_semi").select(F.col("contact_desc").alias("number")).distinct(), "carried-numbers")
    judged = materialize(
        steps.attach_owners(steps.contact_features(contacts.join(carried, same_number, "left_semi")), owners), "judged-contacts"
    )
    flagged = steps.main_flags(steps.with_weight(steps.duplicate_phone_flag(judged), as_of))
    own = flagged.join(touched.withColumnRenamed("owner_rk", "counterparty_rk"), "counterparty_rk", "left_semi")
    kept = steps.mark_unchanged(own).where(F.col("keep") == 1)
    return touched, steps.rebuild_validity(kept).select(*steps.MART_COLUMNS)


def start_phone_mart(contacts: DataFrame, owners: DataFrame, store: TableStore, checkpoint: str, as_of: _dt.datetime,
                     once: bool = True) -> StreamingQuery:
    """Keep the phone mart in ``store`` current from the stream ``contacts``;
    ``owners`` come from :func:`ledgerloom.operators.contacts.contact_owners`."""
    owners = materialize(owners, "contact-owners")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id}"
        if tag in store.tags("mart"):
            return
        arrived = batch.where(F.col("src_cd").isin(*steps.KNOWN_SOURCES)).select(*steps.CONTACT_COLUMNS).distinct()
        if store.exists("contacts"):
            arrived = arrived.subtract(store.read("contacts").select(*steps.CONTACT_COLUMNS))
        number = F.lit(batch_id).cast("long").alias("batch")
        with store.load(tag):
            contacts = store.append("contacts", arrived.select("*", number))
            touched, rebuilt = rebuild_customers(contacts.drop("batch"), contacts.where(F.col("batch") == batch_id), owners, as_of)
            store.append("touched", touched.select(F.col("owner_rk").alias(CUSTOMER), number))
            store.append("mart", rebuilt.select("*", number))

    return start_stream(contacts.writeStream.foreachBatch(refresh), checkpoint, once, "phone_mart")


def current_mart(store: TableStore) -> DataFrame:
    """The phone mart as of the last batch."""
    last = store.read("touched").groupBy(CUSTOMER).agg(F.max("batch").alias("batch"))
    return store.read("mart").join(last, [CUSTOMER, "batch"]).select(*steps.MART_COLUMNS)
