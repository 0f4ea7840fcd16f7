import pytest

from quayside.frames import create_local_df
from quayside.sources.archive import unpack_to_stage

ARCHIVE_SCHEMA = "file_path string, line_no bigint, line_text string"


@pytest.mark.parametrize("gzip", [False, True])
def test_unpack_preserves_line_order(spark, workspace, gzip):
    path = "a/dt=20240205/ünï 50%+[1].csv"
    archive_df = create_local_df(
        spark, [(path, 3, "c"), (path, 1, "a"), (path, 2, "")], ARCHIVE_SCHEMA
    )
    stage = unpack_to_stage(archive_df, workspace, gzip)
    staged_path = path + (".gz" if gzip else "")
    lines = sorted(stage.lines(stage.files()).collect())
    assert lines == [(staged_path, 1, "a"), (staged_path, 2, ""), (staged_path, 3, "c")]


def test_unpack_rejects_path_traversal(spark, workspace):
    with pytest.raises(ValueError, match="leaves the stage"):
        unpack_to_stage(
            create_local_df(spark, [("../../escape", 1, "x")], ARCHIVE_SCHEMA),
            workspace,
        )
