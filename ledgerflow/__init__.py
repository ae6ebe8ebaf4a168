"""ledgerflow: reclassify and reconcile accounting ledgers on Spark.

Ledger lines are matched against a prioritised cascade of rule tables to give
each a destination account; lines no rule resolves go to a pluggable scorer;
the close produces a consolidated upload table with audit totals, master-data
exception reports and before/after comparisons. Every step is a lazy
DataFrame -> DataFrame operator.
"""

from ledgerflow.config import DEFAULT_CONFIG, CloseConfig, Route

__all__ = ["CloseConfig", "DEFAULT_CONFIG", "Route"]
