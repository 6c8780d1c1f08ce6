"""Random forests and boosted trees, trained from histograms aggregated across the cluster.

Rows are binned within their partitions (`binning`). Each pass builds per-partition histograms for
all growing trees, merges them in a shuffle and returns only the best splits (`passes`). The result
is a node table used for scoring and explanation in Spark SQL (`ensemble`). Training rows are never
collected to the driver, and the trees do not depend on how the rows are partitioned.
"""
