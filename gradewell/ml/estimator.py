"""``pyspark.ml`` Estimator and Model wrappers for the boosted-tree grade classifier.

They plug the trainer and the scorer into ``Pipeline``s and the usual
``fit``/``transform`` calls; training and scoring run exactly as in
``gradewell.ml.boosting`` and ``gradewell.ml.scoring``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasSeed
from pyspark.sql import DataFrame

from gradewell.columns import FEATURES, LABEL
from gradewell.ml.boosting import BoostedTreesTrainer, BoostParams
from gradewell.ml.scoring import predict, predict_proba
from gradewell.ml.trees import TreeEnsemble


class _BoostingParams(HasLabelCol, HasPredictionCol, HasSeed):
    featureCols = Param(Params._dummy(), "featureCols", "feature column names, in training order",
                        typeConverter=TypeConverters.toListString)
    numClass = Param(Params._dummy(), "numClass", "number of classes", typeConverter=TypeConverters.toInt)
    numRounds = Param(Params._dummy(), "numRounds", "boosting rounds", typeConverter=TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "maximum tree depth", typeConverter=TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "shrinkage of each tree",
                         typeConverter=TypeConverters.toFloat)
    subsample = Param(Params._dummy(), "subsample", "share of rows per round", typeConverter=TypeConverters.toFloat)
    colsampleByTree = Param(Params._dummy(), "colsampleByTree", "share of features per tree",
                            typeConverter=TypeConverters.toFloat)
    maxBins = Param(Params._dummy(), "maxBins", "histogram bins per feature", typeConverter=TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(featureCols=list(FEATURES), labelCol=LABEL, predictionCol="prediction", numClass=5,
                         numRounds=100, maxDepth=6, learningRate=0.1, subsample=1.0, colsampleByTree=1.0,
                         maxBins=256, seed=42)


class GradeBoostingClassifier(Estimator, _BoostingParams):
    """Softmax gradient-boosted trees; ``fit`` returns a ``GradeBoostingModel``."""

    @keyword_only
    def __init__(self, *, featureCols=None, labelCol=None, predictionCol=None, numClass=None, numRounds=None,
                 maxDepth=None, learningRate=None, subsample=None, colsampleByTree=None, maxBins=None, seed=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame) -> "GradeBoostingModel":
        g = self.getOrDefault
        trainer = BoostedTreesTrainer(features=g(self.featureCols), label=g(self.labelCol),
                                      num_class=g(self.numClass), max_bins=g(self.maxBins))
        params = BoostParams(n_estimators=g(self.numRounds), max_depth=g(self.maxDepth),
                             learning_rate=g(self.learningRate), subsample=g(self.subsample),
                             colsample_bytree=g(self.colsampleByTree), seed=g(self.seed))
        model = GradeBoostingModel(trainer.fit(dataset, params))
        model._set(predictionCol=g(self.predictionCol))
        return model


class GradeBoostingModel(Model, HasPredictionCol):
    """A fitted tree ensemble; ``transform`` adds the predicted class to every row."""

    def __init__(self, ensemble: TreeEnsemble | None = None):
        super().__init__()
        self._setDefault(predictionCol="prediction")
        self.ensemble = ensemble

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict(dataset, self.ensemble, prediction_col=self.getOrDefault(self.predictionCol))

    def probabilities(self, dataset: DataFrame) -> DataFrame:
        """Rows with class margins, softmax probabilities and prediction."""
        return predict_proba(dataset, self.ensemble)

    def save(self, path: str) -> None:
        self.ensemble.save(self._session(), path)

    @classmethod
    def load(cls, path: str) -> "GradeBoostingModel":
        from pyspark.sql import SparkSession
        return cls(TreeEnsemble.load(SparkSession.getActiveSession(), path))

    @staticmethod
    def _session():
        from pyspark.sql import SparkSession
        return SparkSession.getActiveSession()
