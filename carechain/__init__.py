"""carechain: medical-supply analytics and bulk bookkeeping on Apache Spark.

Manufacturers list and stock products, hospitals buy them from a budget and
doctors log what they use.  The package offers

* reports over a snapshot of the ten operational tables (``operators.reports``),
* audits of rules the operational database never enforced (``operators.audits``),
* bulk change operators that apply ordered batches of captured procedure calls
  (``operators.loads``, ``operators.updates``, ``operators.cascades``,
  ``operators.ledger``),
* graph walks over the manager hierarchy and the supply network
  (``operators.graphs``), estimates and samples (``operators.estimates``),
* Structured Streaming versions of the running totals (``streaming``).

Every operator is a function of DataFrames; ``jobs`` wires them to Parquet
folders so that each job can be run as ``job(spark, path)``.
"""

__all__ = ["jobs", "session"]
