"""Rule-driven validation of large tables on Spark.

Rules (missing values, duplicate keys, length, allowed values, format,
reference, data type and custom predicates) are declared in delimited files
or in Python and evaluated together as DataFrame expressions.  A run returns
the failing rows and a per-rule summary with PASS or FAIL verdicts, and keeps
an audit trail of each batch in partitioned Parquet.
"""

from .rules import FLAG_NAMES, COUNT_NAMES, Reference, Rule, RuleError

__all__ = ["FLAG_NAMES", "COUNT_NAMES", "Reference", "Rule", "RuleError"]
