import pytest
from pyspark.sql import functions as F

from paddock.functions import clean_cell, extract_year, is_reversed, is_rotated, strip_tie_marker, to_number


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_numbers_read_whole_cells_only(spark):
    values = ["75", "75.0", "4.290", "-10.0", "2e1", "+3", ".5", "5.", "1E-2",
              "withdrawn", "Pres Only", "$12,480", "57H", "106F", "1d", "NaN", "inf",
              " 5", "5 ", "12\n", "", None, "1,5", "--1"]
    got = one_column(spark, values, to_number)
    assert got == [75.0, 75.0, 4.29, -10.0, 20.0, 3.0, 0.5, 5.0, 0.01,
                   None, None, None, None, None, None, None, None,
                   None, None, None, None, None, None, None]


def test_clean_cell_strips_unicode_space_and_placeholders(spark):
    values = [" DNF ", "-", "pres only", "  ", "\t\n", "\xa0N/A\xa0", "DNS", "DSQ", "RFP", "",
              "Pres Only", "DNA", "DQ", "----", " 65.8 ", "a  b", None]
    got = one_column(spark, values, clean_cell)
    assert got == [None] * 10 + ["Pres Only", "DNA", "DQ", "----", "65.8", "a  b", None]


def test_tie_marker(spark):
    values = ["106 T", "106T", "7T", "12", "12 t", "T", "1\xa0T", None]
    assert one_column(spark, values, strip_tie_marker) == ["106", "106", "7", "12", "12 t", "", "1", None]


@pytest.mark.parametrize(
    "path,year",
    [
        ("r_2024.pdf", 2024),
        ("x120245.pdf", None),
        ("a_2019_2020.pdf", 2019),
        ("final_standings.pdf", None),
        ("results/2024/standings.pdf", None),
        ("results/lakeshore/2013/lakeshore_2013_results_p00_00000.pdf", 2013),
        ("b_2017_2018.pdf", 2017),
        ("20201_2023.pdf", 2023),
    ],
)
def test_extract_year(spark, path, year):
    assert one_column(spark, [path], extract_year) == [year]


def test_header_style(spark):
    values = ["P\nl\na\nc\ne", "ecalP", "Place", "", None, "ecalP "]
    assert one_column(spark, values, is_rotated) == [True, False, False, False, False, False]
    assert one_column(spark, values, is_reversed) == [False, True, False, False, False, False]
