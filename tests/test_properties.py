"""Properties that must hold whatever the data: partitioning, isolation between users,
purge completeness and one outcome per uploaded line."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


def _ledger(spark, sf):
    return spark.read.parquet(f"{sf}/ledger_rows.parquet")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_configure_keeps_explicit_settings(spark):
    from spendlens.session import RECOMMENDED, configure, explicit_settings

    chosen = explicit_settings(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32m")
    try:
        configure(spark)
        assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "32m"
        for key, value in RECOMMENDED.items():
            if key not in chosen and key != "spark.sql.adaptive.advisoryPartitionSizeInBytes":
                assert spark.conf.get(key) == value, key
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
    finally:
        for key in list(RECOMMENDED):
            if key not in chosen:
                spark.conf.unset(key)
