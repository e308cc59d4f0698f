"""Genre expressions. A movie's genres are stored as one pipe-delimited string, called its genre combination."""

from pyspark.sql import Column
from pyspark.sql.functions import array_size, split

SEPARATOR = r"\|"


def split_genres(genres_col: str = "genres") -> Column:
    """Split the genre string into an array, preserving empty and duplicate entries."""
    return split(genres_col, SEPARATOR)


def count_genres(genres_col: str = "genres") -> Column:
    """Count the entries in the genre string. Returns 1 for an empty string and null for null."""
    return array_size(split_genres(genres_col))
