"""Tables that fail their checks stop what reads them."""

import os

from gridlens.plans.gated import gated_build
from gridlens.schemas import CATALOG_SCHEMA
from gridlens.sources.tables import read_catalog, read_dimension_csv, read_observations, write_dimension_csv


def test_seed_keeps_every_text(spark, tmp_path):
    rows = [(1, None, "a,b", "x"), (2, "", 'say "hi"', "x"), (3, "  in  ", "two\nlines\r\nmore", "x"),
            (4, "back\\slash\\", '"', "x"), (5, "ä", "\\\"", "x")]
    write_dimension_csv(spark.createDataFrame(rows, CATALOG_SCHEMA), str(tmp_path / "seed"))
    assert sorted(map(tuple, read_dimension_csv(spark, str(tmp_path / "seed")).collect())) == rows


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names}


def test_a_failed_table_stops_its_readers_only(spark, tiny_dir, tmp_path):
    raw, catalog, target = read_observations(spark, tiny_dir), read_catalog(spark, tiny_dir), str(tmp_path / "marts")
    write_dimension_csv(catalog, str(tmp_path / "good"))
    # A seed with one series listed twice, made up for the test.
    write_dimension_csv(catalog.unionByName(catalog.limit(1)), str(tmp_path / "bad"))
    first = {r.table_name: r for r in gated_build(spark, raw, str(tmp_path / "good"), target).collect()}
    assert len(first) == 6 and first["series_catalog"].status == first["generation_facts"].status == "passed"
    before = files(f"{target}/generation_facts")
    second = {r.table_name: tuple(r)[1:] for r in gated_build(spark, raw, str(tmp_path / "bad"), target).collect()}
    assert second["series_catalog"] == ("failed", catalog.count() + 1, 1)
    assert second["clean_series"][0] == "passed"
    assert {second[t] for t in ("generation_facts", "price_facts", "generation_mix", "price_comparison")} == {
        ("skipped", None, None)}
    assert files(f"{target}/generation_facts") == before
