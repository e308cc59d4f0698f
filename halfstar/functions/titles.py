"""Expressions for parsing movie titles."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace

# Catalogue titles end with the release year and move a leading article to the end, as in "Matrix, The (1999)".
YEAR_SUFFIX = r" \(([0-9]{4})\)\z"
TRAILING_ARTICLE = ", The"


def release_year(title: Column) -> Column:
    """Extract the parenthesized year at the end of the title, or null if there is none."""
    return regexp_extract(title, YEAR_SUFFIX, 1).try_cast("int")


def strip_year(title: Column) -> Column:
    """Remove the parenthesized year at the end of the title, if present."""
    return regexp_replace(title, YEAR_SUFFIX, "")


def strip_article(title: Column) -> Column:
    """Remove only the first occurrence of ``, The`` to shorten the title for use as a heading."""
    return regexp_replace(title, rf"(?s)\A(.*?){TRAILING_ARTICLE}", "$1")
