"""DataFrame operators: interval overlap, region levels, the region matrix, filters,
clustering and heatmap layout."""
