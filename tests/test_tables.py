"""Reading and copying stored tables without losing cells."""

from pathlib import Path

import pytest
from paddock.sources import read_table


def test_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(ValueError, match="no table 'overall'"):
        read_table(spark, scratch, "overall")


def test_wide_season_csv_files_keep_every_column_and_no_header(spark, scratch):
    laps = [f"Lap{i}" for i in range(70, 0, -1)]
    for year, names in ((2023, ["CarNum", "Lap1", "Team"]), (2024, [*laps, "Team"]), (2025, ["Team", "CarNum", "Lap2"])):
        folder = Path(scratch) / "competition=lake side" / f"year={year}"
        folder.mkdir(parents=True)
        rows = [",".join(names)] + [",".join(f"{n} {k}" for n in names) for k in range(3)]
        (folder / "enduranceLap.csv").write_text("\n".join(rows) + "\n")
    table = read_table(spark, scratch, "endurance_lap", "csv")
    # How files are packed into tasks may change between planning and running.
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        found = {(r.year, r.Team): r for r in table.collect()}
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert set(found) == {(year, f"Team {k}") for year in (2023, 2024, 2025) for k in range(3)}
    assert [found[2024, "Team 1"][f"Lap{i}"] for i in (1, 70)] == ["Lap1 1", "Lap70 1"]
    assert found[2023, "Team 0"].Lap2 is None and found[2025, "Team 2"].Lap2 == "Lap2 2"
    assert {r.competition for r in found.values()} == {"lake side"}
    assert read_table(spark, scratch, "endurance_lap", "csv", years=[2023]).count() == 3
    assert read_table(spark, scratch, "endurance_lap", "csv", years=[1999]).count() == 0
    with pytest.raises(ValueError, match="no table 'design'"):
        read_table(spark, scratch, "design", "csv")
