"""ledgerflow: FX-trade batch ETL, reporting and streaming jobs on Apache Spark.

Jobs live in :mod:`ledgerflow.plans` (registered by name in :mod:`ledgerflow.jobs`)
and are built from column expressions (:mod:`ledgerflow.functions`), DataFrame
operators (:mod:`ledgerflow.operators`), sources, sinks and streaming queries.
"""

__version__ = "0.1.0"
