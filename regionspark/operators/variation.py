"""The main axes along which samples differ."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .matrix import LEVELS, RegionMatrix, array_mean
from .similarity import ROUNDING, finite

#: Components with a smaller share of the variance are noise.
LEAST_SHARE = 1e-12


def principal_components(m: RegionMatrix, n: int) -> DataFrame:
    """``sample_name, label, component, score, variance_share`` of the first ``n`` principal components.

    Samples are the observations and regions the variables; a missing level
    counts as its region's mean.  Samples without any level are left out.
    Spark sums the products of every pair of samples over all regions, and the
    driver decomposes that matrix, whose size depends on the samples alone.
    """
    spark = m.spark
    schema = "sample_name string, label string, component int, score double, variance_share double"
    rows = m.rows.select(finite(F.col(LEVELS)).alias("levels")).where(F.exists("levels", lambda x: x.isNotNull()))
    measured = {r[0] for r in rows.select(F.posexplode("levels").alias("place", "level")).where("level is not null").select("place").distinct().collect()}
    if not measured:
        return spark.createDataFrame([], schema)

    def centred(x, mean):
        apart = F.coalesce(x - mean, F.lit(0.0))
        return F.when(F.abs(apart) > ROUNDING * F.abs(mean), apart).otherwise(0.0)

    mean = rows.withColumn("mean", array_mean(F.col("levels")))
    vectors = mean.select(array_to_vector(F.transform("levels", lambda x: centred(x, F.col("mean")))).alias("v"))
    products = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "v")).computeGramianMatrix().toArray()
    total = float(np.trace(products))
    variances, directions = np.linalg.eigh(products)
    found = []
    for component, k in enumerate(np.argsort(-variances)[:n], 1):
        if total <= 0 or variances[k] < LEAST_SHARE * total:
            break
        scores = directions[:, k] * np.sqrt(variances[k])
        scores *= np.sign(scores[np.argmax(np.abs(scores))])
        found += [(m.samples[i], m.labels[i], component, float(scores[i]), float(variances[k] / total)) for i in sorted(measured)]
    return spark.createDataFrame(found, schema)
