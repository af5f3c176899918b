"""The command line over CSV files written by the test itself."""

from __future__ import annotations

import os

import pytest

from cartlens.__main__ import main
from cartlens.sources.tables import BasketTables


def test_cli_exports_from_csv(spark, sf001, scratch_dir, capsys):
    t = BasketTables.from_parquet(spark, sf001)
    csv_root = os.path.join(scratch_dir, "csv")
    for name, df in [
        ("departments", t.departments),
        ("aisles", t.aisles),
        ("products", t.products),
        ("orders", t.orders.drop("placed_at")),
        ("order_products", t.order_products),
    ]:
        df.write.option("header", True).csv(os.path.join(csv_root, f"{name}.csv"))
    out = os.path.join(scratch_dir, "out")
    main(["all", out, "--csv", csv_root])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {
        "totalProductsPerDepartment",
        "totalOrdersPerWeekdayReport",
        "productsPerDepartmentOrderedOnceFromCustomers",
        "mostOrderedProductsPerDepartment",
        "firstOrderedProductsPercentagePerAisle",
    }
    from cartlens.plans import reports

    assert int(printed["totalOrdersPerWeekdayReport"]) == reports.orders_per_weekday(t.orders).count()


def test_cli_rejects_unknown_mode(scratch_dir):
    with pytest.raises(ValueError):
        main(["7", os.path.join(scratch_dir, "out"), "--csv", scratch_dir])
    assert not os.path.exists(os.path.join(scratch_dir, "out"))
