"""lumenvec: keep text embeddings of relational tables fresh, and search them, on Spark.

The library turns keyed survey tables (comments, ratings, instructors, courses) into one
sentence per row, encodes the sentences in distributed Arrow batches, upserts the vectors
into versioned Parquet tables, clears the work-queue flag, and answers exact and approximate
cosine-similarity searches.  Every operator is a plain function over ``DataFrame`` objects.
"""

__version__ = "0.1.0"
