"""CSV exports read back exactly: leading zeros, commas, quotes, accents and arrows survive."""

from __future__ import annotations

import os
import tempfile

from panelkit.operators import filters, growth, reports
from panelkit.plans.growth import export_growth
from panelkit.sources import load_panel, read_csv, write_csv


def delivery(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="panelkit-export-")
    path = os.path.join(folder, "panel.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


# Made-up areas with a leading-zero code, a quoted comma, doubled quotes and accents.
TEXT = (
    "row_id,year,qtr,cbsa,low,high,NAME,LSAD,POPESTIMATE2020,POPESTIMATE2021,POPESTIMATE2022\n"
    '1,2020,1,00420,1,3,"São ""Velho"", Norte, AB",Metro,10,11,12\n'
    '2,2022,1,420,2,6,"São ""Velho"", Norte, AB",Metro,10,11,12\n'
    "3,2021,2,77,5,5,Ærøby,Micro,5,5,5\n"
)


def test_explorer_round_trip(spark):
    panel = load_panel(spark, delivery(TEXT), fmt="csv")
    rows = reports.explorer_rows(filters.default_view(panel))
    out = os.path.join(tempfile.mkdtemp(prefix="panelkit-out-"), "explorer")
    write_csv(rows, out, order_by=["row_id"], drop=["row_id"])
    back = read_csv(spark, out).collect()
    assert [r.cbsa for r in back] == ["00420", "00420", "00077"]
    assert back[0].COUNTY == 'São "Velho"' and back[0].STATE == "Norte, AB"
    assert back[2].COUNTY == "Ærøby" and back[2].STATE is None
    assert "row_id" not in read_csv(spark, out).columns


def test_growth_export_keeps_labels(spark):
    panel = load_panel(spark, delivery(TEXT), fmt="csv")
    table = growth.growth_table(filters.default_view(panel))
    out = os.path.join(tempfile.mkdtemp(prefix="panelkit-out-"), "growth")
    export_growth(table, out, single_file=True)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    back = read_csv(spark, out).collect()
    assert [r.cbsa for r in back] == ["00077", "00420"]
    assert back[1].bucket == "Debt ↑ | Pop ↑"
    assert back[1].CBSA_NAME == 'São "Velho", Norte, AB'
    assert read_csv(spark, out).columns == list(growth.GROWTH_COLUMNS)
