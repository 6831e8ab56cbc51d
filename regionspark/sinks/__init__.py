"""Writers for the workflow's files: overlaps, level files, manifests, matrices and BED."""
