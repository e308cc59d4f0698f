"""Readers for raw input: directories of headerless, ``::``-delimited UTF-8 text files with no quoting.

    user::movie::stars::epoch seconds        7::42::3.5::946684800
    movie::title (year)::genres              42::Harbor, The (1994)::Drama|Mystery

A file too large for one writer may be split into part files under a ``file_name=<name>`` subdirectory. Files and
directories whose names start with ``_`` or ``.`` are skipped; batch jobs log a warning for each. A byte-order mark is
stripped at the start of a file. Anywhere else it stays in its field, so a line starting with one has an unparseable ID.
"""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    isnull,
    regexp_extract,
    regexp_replace,
    size,
    split,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from halfstar.functions.dates import from_epoch_seconds
from halfstar.functions.fields import (
    parse_decimal,
    parse_integer,
    rating_rejection_reason,
)
from halfstar.functions.titles import release_year, strip_year
from halfstar.sources.tables import MOVIE_COLUMNS, RATING_COLUMNS
from halfstar.storage.filesystem import list_hidden_entries

log = logging.getLogger(__name__)

FIELD_SEPARATOR = "::"
LINE_SCHEMA = "line string"
MOVIE_FIELDS = ["movie_id", "title", "genres"]

# Ten digits of epoch seconds reach the year 2286; longer values are assumed to be milliseconds or otherwise invalid.
EPOCH_DIGITS = 10


def read_lines(reader: DataFrameReader | DataStreamReader, input_dir: str) -> DataFrame:
    """Recursively read every ``line`` with its source file ``path``, using ``spark.read`` or ``spark.readStream``."""
    lines = (
        reader.schema(LINE_SCHEMA).option("recursiveFileLookup", True).text(input_dir)
    )
    return lines.selectExpr("_metadata.file_path AS path", "line")


def read_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Call ``read_lines`` in batch mode, logging a warning for skipped hidden files and directories."""
    for entry in list_hidden_entries(spark, input_dir):
        if not entry.endswith(("/_SUCCESS", ".crc")):
            log.warning(
                "%s is not read, because its name begins with '_' or '.'", entry
            )
    return read_lines(spark.read, input_dir)


def read_rating_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read rating files into one typed row per line; missing or unparseable fields are null."""
    return parse_rating_lines(read_delivery(spark, input_dir)).select(RATING_COLUMNS)


def read_movie_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read movie files into one typed row per line, splitting the release year out of the title."""
    return parse_movie_lines(read_delivery(spark, input_dir)).select(MOVIE_COLUMNS)


def file_name(path_column: str = "path") -> Column:
    """Extract the original file name from the URI of a file or of one of its part files."""

    def unescape(text: Column) -> Column:
        return url_decode(regexp_replace(text, r"\+", "%2B"))

    partition_value = regexp_extract(path_column, r"/file_name=([^/]+)/[^/]+\z", 1)
    return when(partition_value != "", unescape(unescape(partition_value))).otherwise(
        unescape(substring_index(path_column, "/", -1))
    )


def split_fields(
    lines: DataFrame, field_names: Sequence[str], separator: str = FIELD_SEPARATOR
) -> DataFrame:
    """Add each line's leading fields as string columns (null if missing) and its total field count as ``n_fields``."""
    field_columns = {
        name: get("_fields", index) for index, name in enumerate(field_names)
    }
    split_lines = lines.withColumn("_fields", split("line", re.escape(separator)))
    return split_lines.withColumns({**field_columns, "n_fields": size("_fields")}).drop(
        "_fields"
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``RATING_COLUMNS`` and add the first matching rejection ``reason``, if any."""
    parsed = split_fields(lines, RATING_COLUMNS).withColumns(
        {
            "user_id": parse_integer(col("user_id")),
            "movie_id": parse_integer(col("movie_id")),
            "rating": parse_decimal(col("rating")),
            "rated_at": from_epoch_seconds(
                parse_integer(col("rated_at"), EPOCH_DIGITS)
            ),
        }
    )
    reason = when(col("n_fields") != len(RATING_COLUMNS), "field_count").otherwise(
        rating_rejection_reason()
    )
    return parsed.withColumn("reason", reason).drop("n_fields")


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``MOVIE_COLUMNS`` and add the first matching row-level rejection ``reason``, if any."""
    parsed = split_fields(lines, MOVIE_FIELDS).withColumns(
        {
            "movie_id": parse_integer(col("movie_id")),
            "title": strip_year(col("title")),
            "release_year": release_year(col("title")),
        }
    )
    reason = when(col("n_fields") != len(MOVIE_FIELDS), "field_count").when(
        isnull("movie_id"), "bad_id"
    )
    return parsed.withColumn("reason", reason).drop("n_fields")
