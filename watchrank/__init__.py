"""watchrank: video-on-demand recommendations as Spark DataFrame jobs.

Watch and click logs become per-subscriber ratings and engagement features;
ratings are split reproducibly, factor models are trained as distributed
gradient loops, every subscriber's unseen programs are ranked, and the lists
are measured (precision, recall, MAP, MAR, RMSE, list diversity) and
published together with the models and a week-by-week metric history.

Every public function takes and returns DataFrames (or writes them), so the
whole chain stays one lazy Catalyst plan until a sink or an explicit
checkpoint materialises it.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Functions that run inside Python workers (mapInPandas bodies) travel
    # with their code, so executors need no installed copy of this package.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:
    pass
