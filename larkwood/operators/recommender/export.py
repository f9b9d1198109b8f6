"""Export of ranked recommendations as text lines, such as `for 7 recommend 31.12.40`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, split

from larkwood.functions.text import concat_ordered
from larkwood.sources.stored import save_table

# Each line holds a user id followed by the recommended artist ids in rank order.
_LINE_FORMAT = "for %d recommend %s"
_ARTIST_SEPARATOR = "."


def export_lists(recommendations: DataFrame, path: str) -> DataFrame:
    """Write one line per user from short lists of `user_id`, `rank` and `artist_id`.

    Returns `user_id` and `line` as read back from the text files.
    """
    artists = concat_ordered(col("artist_id"), col("rank"), _ARTIST_SEPARATOR)
    lines = recommendations.groupBy("user_id").agg(artists.alias("artists"))
    lines = lines.select(
        format_string(_LINE_FORMAT, "user_id", "artists").alias("line")
    )
    user_id = split("line", " ")[1].cast(recommendations.schema["user_id"].dataType)
    return save_table(lines, path, "text").select(user_id.alias("user_id"), "line")
