"""Test that CSV exports stay fully readable under stable names, even if a later run fails."""

import pytest
from claimspark.plans.codes_sql import CLEAN_CODES
from claimspark.plans.preparation_sql import MERGE_CLAIMS
from claimspark.sources.outputs import follow, write_pointers, publish
from tests.comparing import assert_rows_equal, connect

TO_NUMERIC_SQL = {"VARCHAR": "nullif(length({}), 0)", "DATE": "{} - DATE '1970-01-01'"}


def test_pointer_tracks_latest_output_without_overwriting_other_files(spark, tmp_path):
    for version in ("v00000001", "v00000002"):
        with publish(spark, str(tmp_path)) as output:
            output.write_json("part", version)
        write_pointers(output, ["part.json"])
        assert (
            follow(spark, str(tmp_path), "part.json")
            == f"{tmp_path}/{version}/part.json"
        )
    (tmp_path / "own.csv").write_text("a,b\n")
    with pytest.raises(FileExistsError, match="not a pointer"):
        write_pointers(output, ["own.csv"])
    assert (tmp_path / "own.csv").read_text() == "a,b\n"
    names = {path.name for path in tmp_path.iterdir() if path.suffix != ".crc"}
    assert names == {"v00000001", "v00000002", "part.json", "own.csv"}
