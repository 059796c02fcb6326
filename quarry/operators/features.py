"""Feature preparation as an MLlib Estimator/Model pair.

Numeric columns: missing values (NULL or NaN) take the training median
(interpolated), then (x - mean) / population std, statistics taken after
imputation, a zero std counting as 1.  Categorical columns: missing values
take the training mode (smallest on a tie); one-hot on the sorted training
levels with the first level dropped; an unseen level is all zeros.

Fitting passes over the training rows for medians and modes, then for means and
spreads, and keeps only those statistics and the level lists; the
model is pure column expressions, so it scores any table in the JVM and
persists inside a ``PipelineModel``.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.profiling import medians_and_modes


class _PrepParams(HasOutputCol):
    numericCols = Param(Params._dummy(), "numericCols", "numeric input columns", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical input columns",
                            TypeConverters.toListString)
    arrayCol = Param(Params._dummy(), "arrayCol", "optional array<double> copy of the features",
                     TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(outputCol="features", arrayCol="", numericCols=[], categoricalCols=[])


class TabularPreprocessor(Estimator, _PrepParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, outputCol="features", arrayCol=""):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "TabularPreprocessorModel":
        num = self.getOrDefault(self.numericCols)
        cat = self.getOrDefault(self.categoricalCols)
        fills = medians_and_modes(df, num, cat)
        medians = [fills[c] if fills[c] is not None else 0.0 for c in num]
        modes = [fills[c] for c in cat]
        imputed = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(m)) for c, m in zip(num, medians)]
        second = df.agg(*[F.avg(x).alias(f"m{i}") for i, x in enumerate(imputed)],
                        *[F.stddev_pop(x).alias(f"s{i}") for i, x in enumerate(imputed)],
                        *[F.array_sort(F.collect_set(F.coalesce(F.col(c), F.lit(m)))).alias(f"l_{c}")
                          for c, m in zip(cat, modes)]).first()
        means = [float(second[f"m{i}"] or 0.0) for i in range(len(num))]
        stds = [float(second[f"s{i}"]) if second[f"s{i}"] else 1.0 for i in range(len(num))]
        levels = {c: list(second[f"l_{c}"] or []) for c in cat}
        model = TabularPreprocessorModel(
            numericCols=num, categoricalCols=cat, outputCol=self.getOutputCol(),
            arrayCol=self.getOrDefault(self.arrayCol),
            stats=json.dumps({"medians": medians, "means": means, "stds": stds, "modes": modes,
                              "levels": levels}))
        return model._resetUid(self.uid) if hasattr(model, "_resetUid") else model


class TabularPreprocessorModel(Model, _PrepParams, DefaultParamsReadable, DefaultParamsWritable):
    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, outputCol="features", arrayCol="", stats=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def feature_names(self) -> list[str]:
        s = json.loads(self.getOrDefault(self.stats))
        names = list(self.getOrDefault(self.numericCols))
        for c in self.getOrDefault(self.categoricalCols):
            names += [f"{c}={lvl}" for lvl in s["levels"][c][1:]]
        return names

    def feature_exprs(self, df: DataFrame):
        s = json.loads(self.getOrDefault(self.stats))
        types = dict(df.dtypes)
        exprs = []
        for c, med, mean, std in zip(self.getOrDefault(self.numericCols), s["medians"], s["means"], s["stds"]):
            x = F.col(c).cast("double")
            if types[c] in ("double", "float"):
                x = F.when(~F.isnan(x), x)
            exprs.append((F.coalesce(x, F.lit(med)) - F.lit(mean)) / F.lit(std if std != 0 else 1.0))
        for c, mode in zip(self.getOrDefault(self.categoricalCols), s["modes"]):
            v = F.coalesce(F.col(c), F.lit(mode))
            for lvl in s["levels"][c][1:]:
                exprs.append(F.coalesce((v == F.lit(lvl)).cast("double"), F.lit(0.0)))
        return exprs

    def _transform(self, df: DataFrame) -> DataFrame:
        arr = F.array(*self.feature_exprs(df))
        out = df.withColumn(self.getOutputCol(), array_to_vector(arr))
        if self.getOrDefault(self.arrayCol):
            out = out.withColumn(self.getOrDefault(self.arrayCol), arr)
        return out
