"""Profile, split, model and score user-movie ratings with Spark DataFrames."""

__version__ = "0.2.0"
