"""Customer segmentation for personal-finance data, written as Spark jobs.

The library turns multi-currency accounts, savings goals and card and bank
transactions into one feature row per customer, standardizes the features,
projects them on their leading principal components, finds segments and
outliers with an exact distributed DBSCAN, chooses DBSCAN's parameters by a
silhouette-scored grid search, and describes every segment in HKD and in
words.

Sub-packages:

* ``sources``   -- typed readers and writers for raw tables and results.
* ``functions`` -- column expressions shared by the jobs.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- composite jobs (features, fit, search, profiles).
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
