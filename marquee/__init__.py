"""marquee: a Spark-native movie catalog and content-based recommender.

The package turns paged JSON listings of trending movies into dated raw
snapshots, folds the snapshots into a one-row-per-movie catalog, decodes genre
ids against a genre dimension, publishes the results as Parquet and tables,
and recommends each movie's most similar neighbours by TF-IDF cosine
similarity.  Every operator is a plain function over DataFrames or Columns.
"""

__version__ = "0.1.0"
