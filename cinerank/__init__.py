"""cinerank: content-based film recommendation as Spark DataFrame jobs.

The package prepares a localised, rated film catalog from raw title tables,
encodes genre labels, finds each viewer's nearest films by exact genre cosine,
scores them on similarity, rating and running time, blends them with
well-rated films from outside the viewer's genres, and reports on inputs and
outputs. Every job is a lazy DataFrame plan: Spark partitions, shuffles and
optimises the work, and nothing passes through the Python driver.

Layout:
    functions/  column expressions (token parsing, number parsing, scoring)
    sources/    table readers and comma-separated file input and output
    operators/  catalog, profile, feature, neighbour and ranking operators
    plans/      composite jobs (recommendation, batch export, reports)
    streaming/  Structured Streaming jobs over arriving profile and title rows
    jobs        one function per named job, taking (spark, input folder)
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
