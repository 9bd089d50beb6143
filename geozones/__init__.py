"""geozones: find zones with little road infrastructure in map extracts, on Spark.

The library reads versioned map element dumps and raw extract documents, selects
traffic-signal nodes, clusters them with reproducible distributed k-means, flags
the clusters whose size is at or below a quantile of cluster sizes, and publishes
points, centres, markers and Web Mercator density cells as tables.  Every step is
a DataFrame transformation, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
