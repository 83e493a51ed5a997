"""newsrank: batch news search on Spark.

Articles and keyword queries go in; each query gets up to ten DPH-ranked articles
whose titles are pairwise not near duplicates.  Every stage is a DataFrame operator
(see ``newsrank.operators``), composed into jobs in ``newsrank.plans`` and
``newsrank.streaming``; ``newsrank.jobs`` runs each job over a folder of tables.
"""

from pyspark import cloudpickle as _cloudpickle

import newsrank as _self

# Python helpers (stemmer, formatters) ship with the tasks, so workers need not have
# this package installed.
_cloudpickle.register_pickle_by_value(_self)
