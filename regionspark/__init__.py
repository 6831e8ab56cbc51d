"""regionspark: region-level DNA methylation across many samples, on Spark.

The library reads bedGraph site calls, region lists and region-by-sample
matrices, joins sites to regions by interval overlap, summarises each region
per sample, assembles and filters the region-by-sample matrix, selects marker
regions of one tissue against the rest, clusters regions by average linkage and
lays the result out as heatmap tables.  Every step is a DataFrame plan.
"""

KEY = ("chrom", "region_start", "region_end")

__all__ = ["KEY"]
