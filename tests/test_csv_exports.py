"""CSV exports land without losing or changing a value."""

import os

import pytest

from marketlens.plans import warehouse as wh
from marketlens.schemas import LAYER_NAMES, RAW_SCHEMAS
from marketlens.sources.raw import SchemaMismatch, read_raw_csv


def _export(folder, **files):
    """A header alone for every raw table, or the given content."""
    os.makedirs(folder)
    for raw, schema in RAW_SCHEMAS.items():
        with open(os.path.join(folder, f"{raw}.csv"), "w", encoding="utf-8", newline="") as file:
            file.write(files.get(raw, ",".join(schema.names) + "\n"))
    return folder


SELLERS = "seller_id,seller_zip_code_prefix,seller_city,seller_state\n"


def test_odd_fields_keep_their_values(spark, scratch_dir):
    # Made-up sellers whose fields hold everything that CSV readers like to change.
    text = SELLERS + 'a,1234," two\nlines, ""quoted"" ",\nb,,"",\\N\nc,7,"\r\n\t😀", x \n'
    folder = _export(os.path.join(scratch_dir, "csv"), raw_sellers=text)
    bronze = os.path.join(scratch_dir, "bronze")
    found = wh.land_csv_exports(spark, folder, bronze)
    rows = [tuple(r) for r in wh.read_layer(spark, bronze)[LAYER_NAMES["raw_sellers"]].orderBy("seller_id").collect()]
    assert rows == [("a", 1234, ' two\nlines, "quoted" ', None), ("b", None, "", "\\N"), ("c", 7, "\r\n\t😀", " x ")]
    city = found.where("table_name = 'raw_sellers' and column_name = 'seller_city'").first()
    assert tuple(city)[2:] == (3, 3, 3, sum(len(row[2]) for row in rows))


def test_wrong_header_fails_before_any_write(spark, scratch_dir):
    folder = _export(os.path.join(scratch_dir, "csv"), raw_sellers="seller_id,zip,seller_city,seller_state\n")
    with pytest.raises(SchemaMismatch):
        wh.land_csv_exports(spark, folder, os.path.join(scratch_dir, "bronze"))
    assert not os.path.exists(os.path.join(scratch_dir, "bronze"))


@pytest.mark.parametrize("raw,row", [
    ("raw_sellers", "a,12.5,x,y"),
    ("raw_sellers", "a,1,x"),
    ("raw_order_payments", "a,1,card,1,10.001"),
    ("raw_order_payments", "a,1,card,one,10.00"),
])
def test_value_that_does_not_fit_fails_the_load(spark, scratch_dir, raw, row):
    folder = _export(os.path.join(scratch_dir, "csv"), **{raw: ",".join(RAW_SCHEMAS[raw].names) + f"\n{row}\n"})
    with pytest.raises(Exception):
        read_raw_csv(spark, f"{folder}/{raw}.csv", raw).collect()
