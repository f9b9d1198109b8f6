"""Test that ranking users' favourite artists keeps partition sizes bounded."""

from unittest.mock import patch

from larkwood.operators.relational import spreading
from larkwood.plans import listening
from larkwood.sources.literals import create_dataframe
from larkwood.sources.tables import SCHEMAS
from tests.comparing import assert_rows_equal
from tests.stopping import calls_to


def test_ranking_partition_count_scales_with_input_size(spark, tmp_path, any_limits):
    rows = [
        (user, artist, 1 + artist // 2) for user in range(100) for artist in range(7)
    ]
    rows += [(500, artist % 30, 1) for artist in range(10, 43)] + [
        (None, 1, 1),
        (1, 9, 0),
    ]
    create_dataframe(spark, rows, SCHEMAS["plays"]).write.parquet(
        f"{tmp_path}/plays.parquet"
    )
    with patch.object(spreading, "_MOST_ROWS_PER_TASK", 35):
        with calls_to(listening, "export_lists") as calls:
            lines_df = listening.export_recommendation_lines(spark, str(tmp_path))
    expected = dict.fromkeys(range(100), "6.4.5.2.3") | {500: "10.11.12.0.1"}
    assert_rows_equal(
        lines_df,
        [
            (user, f"for {user} recommend {artists}")
            for user, artists in expected.items()
        ],
    )
    ((favourites_df, _),) = calls
    assert favourites_df.rdd.getNumPartitions() >= 20
