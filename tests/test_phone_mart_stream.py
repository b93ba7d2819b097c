"""The phone mart kept from a stream equals the one built from all contacts,
however they are split, and leaves customers alone that a batch does not touch."""

from __future__ import annotations

import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import mart, streams
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import read_table
from tests.compare import as_multiset, diff

OTHERS = ("counterparty", "dict_counterparty_type_cd", "counterparty_x_uniq_counterparty")


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_and_restart(spark, tables, seed):
    """Contacts arrive in three shuffled deliveries that overlap; the job is called anew for each."""
    folder = tempfile.mkdtemp(prefix="contacts-")
    for name in OTHERS:
        shutil.copy(f"{tables['odd']}/{name}.parquet", f"{folder}/{name}.parquet")
    contacts = read_table(spark, tables["odd"], "counterparty_contact")
    rows = contacts.withColumn("part", F.floor(F.rand(seed) * 3)).collect()
    for part in range(3):
        delivered = [r for i, r in enumerate(rows) if r.part == part or (part == 2 and i % 10 == 0)]
        frame = spark.createDataFrame([tuple(r)[:-1] for r in delivered], contacts.schema)
        frame.coalesce(1).write.parquet(f"{folder}/counterparty_contact_{part}.parquet")
        result = streams.stream_phone_mart(spark, folder, f"{folder}/state")
    got, expected = result.collect(), mart.phone_mart(spark, tables["odd"]).collect()
    assert as_multiset(got) == as_multiset(expected), diff(got, expected)
    store = TableStore(spark, f"{folder}/state")
    assert len(store.tags("mart")) == 3
    again = streams.stream_phone_mart(spark, folder, f"{folder}/state")  # nothing new has arrived
    assert as_multiset(again.collect()) == as_multiset(expected)
    assert len(TableStore(spark, f"{folder}/state").tags("mart")) == 3


def test_only_touched_customers_are_rebuilt(spark, tables):
    folder = tempfile.mkdtemp(prefix="contacts-")
    for name in OTHERS:
        shutil.copy(f"{tables['odd']}/{name}.parquet", f"{folder}/{name}.parquet")
    contacts = read_table(spark, tables["odd"], "counterparty_contact")
    contacts.coalesce(1).write.parquet(f"{folder}/counterparty_contact_0.parquet")
    before = streams.stream_phone_mart(spark, folder, f"{folder}/state")
    holders = before.groupBy("phone_num").agg(F.countDistinct("mdm_customer_rk").alias("n")).where("n between 2 and 5").first()
    one = before.where(F.col("phone_num") == holders.phone_num).first()
    # a made-up contact of one customer, with a number that a few others carry too
    new = contacts.where("src_cd = 'MDMP'").limit(1).withColumns({
        "counterparty_rk": F.lit(one.mdm_customer_rk), "contact_desc": F.lit(holders.phone_num), "effective_from_date": F.to_date(F.lit("2024-03-30")),
    })
    new.coalesce(1).write.parquet(f"{folder}/counterparty_contact_1.parquet")
    streams.stream_phone_mart(spark, folder, f"{folder}/state")
    touched = TableStore(spark, f"{folder}/state").read("touched").where("batch = 1")
    assert holders.n <= touched.count() <= holders.n + 3
