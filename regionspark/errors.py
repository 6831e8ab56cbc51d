"""Named errors raised by the jobs."""


class RegionSparkError(Exception):
    """Base class of the library's errors."""


class MissingColumnError(RegionSparkError):
    """A required input column is absent."""


class TargetLabelError(RegionSparkError):
    """No sample carries the target label, or no sample is left to compare with."""


class EmptyResultError(RegionSparkError):
    """Preprocessing removed every cell."""


class SampleNameError(RegionSparkError):
    """Sample names cannot become distinct matrix columns."""
