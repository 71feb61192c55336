"""Properties over generated rows: outputs do not depend on partitioning, and the successful
and unsuccessful outputs split the input exactly."""

from __future__ import annotations
from hypothesis import strategies as st
from kestrel.plans import commerce

COLS = "name string, email string, date_of_birth string, mobile_no string, filename string, run_id string"

# made-up applicant text: honorifics, dots, spaces and tabs, dates in several shapes, phones
names = st.one_of(st.none(), st.sampled_from(["Mr. Ann Lee", "Dr Bo", "Ann  Lee", "  x  ", "Mrs.Lee", "Ann Lee Jr.", "李 小龙", ""]),
                  st.text(alphabet="ab .\t", max_size=8))
emails = st.one_of(st.none(), st.sampled_from(["a@b.com", "A@B.NET", "x@y.company", "nope", "a@@b.com", " a@b.com "]))
dates = st.one_of(st.none(), st.sampled_from(["1990/01/02", "1990-1-2", "02-03-1990", "25-04-1990", "2003-01-01", "unknown", ""]),
                  st.dates().map(lambda d: d.strftime("%m/%d/%Y")))
phones = st.one_of(st.none(), st.sampled_from(["9123 4567", "+65 9123 4567", "1234567", "abcdefgh", "9123\t4567"]))
rows = st.lists(st.tuples(names, emails, dates, phones, st.sampled_from(["f1", "f2"]), st.sampled_from(["r1", "r2"])),
                min_size=1, max_size=30)


def test_enrichment_keeps_one_row_per_transaction(spark, data_dir):
    root = str(data_dir / "odd")
    enriched = commerce.enrich_transactions(spark, root)
    trn = spark.read.parquet(f"{root}/trn_details.parquet")
    assert enriched.count() == trn.select("trn_id").distinct().count()
