"""Rows of DataFrames in a form that tests can compare."""


def rows(df, *cols):
    """Sorted list of tuples of the given columns."""
    return sorted(tuple(r) for r in df.select(*cols).collect())
