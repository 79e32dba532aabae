"""Reading the simulator's folder tree."""

from __future__ import annotations

from districtflow.sources.building_results import read_building_results, unpaired_results

HEADER = "plugLoadsProfile,emobProfile,spaceHeatProfile,dhwProfile,spaceCoolProfile,processCoolProfile"


def test_files_with_their_sidecars(spark, tmp_path):
    folder = tmp_path / "dst ü+1" / "2035_mean_rcp85_central"
    folder.mkdir(parents=True)
    (folder / "Büro_1 .csv").write_text(HEADER + "\n1,2,3,4,5,6\n,,-1.5,,,\n", encoding="utf-8")
    (folder / "Büro_1 .json").write_text('{"buildingType": "office"}')
    (folder / "Haus.v2.csv").write_text("extra,spaceHeatProfile,emobProfile\r\n9,1e3,x\r\n")
    (folder / "Haus.v2.json").write_text("{broken")
    (folder / "alone.csv").write_text(HEADER + "\n1,2,3,4,5,6\n")
    (folder / "lost.json").write_text("{}")
    key = ("dst ü+1", "2035_mean_rcp85_central")
    assert {tuple(r) for r in read_building_results(spark, str(tmp_path)).collect()} == {
        (*key, "Büro_1 ", "office", 0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0), (*key, "Büro_1 ", "office", 1, None, None, -1.5, None, None, None),
        (*key, "Haus.v2", None, 0, None, None, 1000.0, None, None, None)}
    assert {tuple(r) for r in unpaired_results(spark, str(tmp_path)).collect()} == {(*key, "alone", "json"), (*key, "lost", "csv")}
