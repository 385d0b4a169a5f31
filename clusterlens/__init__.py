"""clusterlens: clustering and outlier analysis of large tables on Spark.

Connection records (or any table with numeric and categorical columns) are
turned into scaled feature vectors, clustered with a reproducible k-means
whose every round is one Spark pass, rated by cost, silhouette and label
entropy, and scored for outliers by distance to their cluster's centre.
"""

__version__ = "0.1.0"
