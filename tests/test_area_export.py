"""Tests for the CSV export of customers enriched with area indicators."""

from pathlib import Path

from quartier.plans import enrichment
from quartier.sources.csv_export import cast_numbers_to_strings, write_csv


def read_headers_and_lines(folder: Path) -> tuple[set[bytes], list[bytes]]:
    parts = [path.read_bytes().splitlines() for path in folder.glob("*.csv")]
    return {lines[0] for lines in parts}, sorted(
        line for lines in parts for line in lines[1:]
    )


def test_string_cast_matches_csv_number_formatting(spark, tmp_path):
    values_df = spark.sql(
        "SELECT explode(array(0.1D, -0D, 1e7, 1e-4, 2e23, double('-inf'), double('nan'), NULL)) AS x"
    )
    decimal_exprs = [
        f"try_cast(x AS decimal(20, {scale})) AS places_{scale}"
        for scale in (0, 2, 6, 7)
    ]
    numeric_df = values_df.selectExpr(
        "x AS `a.b`", "float(x) AS narrow", *decimal_exprs, "1 AS key"
    )
    string_df = cast_numbers_to_strings(numeric_df, but="key")
    assert [dtype for _, dtype in string_df.dtypes] == ["string"] * 5 + [
        "decimal(20,7)",
        "int",
    ]
    write_csv(numeric_df, str(tmp_path / "numbers"))
    write_csv(string_df, str(tmp_path / "text"))
    assert read_headers_and_lines(tmp_path / "text") == read_headers_and_lines(
        tmp_path / "numbers"
    )


def test_indicators_are_exported_as_strings_and_match_stored_table(
    spark, odd_dir, tmp_path, monkeypatch
):
    def write_csv_spy(df, folder):
        exported_dtypes.update(df.dtypes)
        write_csv(df, folder)

    exported_dtypes = {}
    monkeypatch.setattr(enrichment, "write_csv", write_csv_spy)
    write_csv(
        enrichment.attach_area_profile(spark, odd_dir, str(tmp_path)),
        str(tmp_path / "stored"),
    )
    assert exported_dtypes["rev"] == "string"
    assert read_headers_and_lines(
        tmp_path / "csv" / enrichment.AREA_PROFILE_TABLE
    ) == read_headers_and_lines(tmp_path / "stored")
