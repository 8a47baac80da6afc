"""Table transforms.  Each takes and returns DataFrames and can be chained
with ``DataFrame.transform``."""
