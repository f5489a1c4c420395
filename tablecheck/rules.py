"""The rule model.

A rule checks one column of one table.  It carries up to eight checks (null,
duplicate, length, allowed values, data type, format, reference and custom
predicate), a row key that labels failing rows, an optional filter that scopes
the rule, a failure threshold and an optional cap on reported rows.

Rules arrive as text (rule files or the rule catalog table).  ``rule_from_row``
turns one normalised catalog row into a validated ``Rule``; parameter problems
raise ``RuleError`` with a short machine-readable reason.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

# Flag columns of a rule, in their fixed order.
FLAG_NAMES = (
    "nullchk",
    "dupchk",
    "lenchk",
    "lovchk",
    "datatypechk",
    "formatchk",
    "refchk",
    "customchk",
)

# Summary count columns, one per flag, in the same order.
COUNT_NAMES = (
    "null_chk_cnt",
    "dup_chk_cnt",
    "len_chk_cnt",
    "lov_chk_cnt",
    "data_type_chk_cnt",
    "format_chk_cnt",
    "ref_chk_cnt",
    "custom_chk_cnt",
)

# Validation reasons, in the order they are tested.
REASONS = (
    "conflict",
    "unknown_group",
    "unknown_column",
    "bad_length",
    "bad_list",
    "bad_type",
    "bad_format",
    "bad_reference",
    "bad_predicate",
)


class RuleError(ValueError):
    """A rule that cannot run; ``reason`` is one of ``REASONS``."""

    def __init__(self, reason: str, message: str):
        super().__init__(f"{reason}: {message}")
        self.reason = reason


@dataclass(frozen=True)
class Reference:
    """Lookup for a referential check: ``schema.table.column`` where ``filter``."""

    table: str
    column: str
    schema: str | None = None
    filter: str | None = None


@dataclass(frozen=True)
class Rule:
    check_id: int
    column: str
    row_key: tuple[str, ...] = ()
    name: str | None = None
    group_id: int | None = None
    app_id: int | None = None
    schema: str | None = None
    table: str | None = None
    row_key_text: str | None = None
    filter: str | None = None
    threshold: float | None = None
    null: bool = False
    duplicate_key: tuple[str, ...] | None = None
    length: tuple[int, int] | None = None
    values: tuple[str, ...] | None = None
    data_type: str | None = None
    pattern: str | None = None
    reference: Reference | None = None
    custom: str | None = None
    error_limit: int | None = None
    active: bool = True
    extra: Mapping[str, object] = field(default_factory=dict, compare=False)

    def __post_init__(self):
        if self.length is not None and self.length[0] > self.length[1]:
            raise RuleError("bad_length", f"rule {self.check_id}: min above max in {self.length}")
        if self.values is not None:
            for token in self.values:
                if token.strip().upper() == "NULL":
                    raise RuleError("bad_list", f"rule {self.check_id}: a value list may not hold NULL")
        if self.data_type is not None:
            parse_type(self.data_type)

    @property
    def enabled(self) -> tuple[bool, ...]:
        """Which of the eight checks are on, in ``FLAG_NAMES`` order."""
        return (
            self.null,
            self.duplicate_key is not None,
            self.length is not None,
            self.values is not None,
            self.data_type is not None,
            self.pattern is not None,
            self.reference is not None,
            self.custom is not None,
        )

    @property
    def label(self) -> str:
        return self.row_key_text if self.row_key_text is not None else ",".join(self.row_key)

    def describe(self) -> str:
        """Human-readable list of the rule's checks, kept in the audit log."""
        parts = []
        if self.filter:
            parts.append(f"where {self.filter}")
        if self.null:
            parts.append("null")
        if self.duplicate_key is not None:
            parts.append("duplicate on (" + ", ".join(self.duplicate_key) + ")")
        if self.length is not None:
            parts.append(f"length ({self.length[0]},{self.length[1]})")
        if self.values is not None:
            parts.append("values (" + ",".join(self.values) + ")")
        if self.data_type is not None:
            parts.append(f"type {self.data_type}")
        if self.pattern is not None:
            parts.append(f"format {self.pattern}")
        if self.reference is not None:
            ref = self.reference
            target = ".".join(p for p in (ref.schema, ref.table, ref.column) if p)
            parts.append(f"reference {target}" + (f" where {ref.filter}" if ref.filter else ""))
        if self.custom is not None:
            parts.append(f"custom {self.custom}")
        return f"{self.column}: " + "; ".join(parts) if parts else f"{self.column}: no checks"


# ---------------------------------------------------------------------------
# Parameter parsing.  Rule cells hold small SQL fragments; these helpers check
# their shape and hand the content to Spark.

_LENGTH = re.compile(r"^\(\s*([+-]?\d+)\s*,\s*([+-]?\d+)\s*\)$")
_LITERAL = r"'(?:[^'\\]|''|\\.)*'|[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?[dDlLfF]?|(?i:null|true|false)"
_LIST = re.compile(rf"^\(\s*(?:{_LITERAL})(?:\s*,\s*(?:{_LITERAL}))*\s*\)$")
_TOKEN = re.compile(_LITERAL)

# Spark SQL type names accepted by the data type check.
_SIMPLE_TYPES = {
    "boolean": "boolean",
    "tinyint": "tinyint",
    "byte": "tinyint",
    "smallint": "smallint",
    "short": "smallint",
    "int": "int",
    "integer": "int",
    "bigint": "bigint",
    "long": "bigint",
    "float": "float",
    "real": "float",
    "double": "double",
    "decimal": "decimal(10,0)",
    "dec": "decimal(10,0)",
    "numeric": "decimal(10,0)",
    "string": "string",
    "date": "date",
    "timestamp": "timestamp",
    "timestamp_ntz": "timestamp_ntz",
    "timestamp_ltz": "timestamp",
    "binary": "binary",
}
_PARAM_TYPE = re.compile(r"^(decimal|dec|numeric)\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)$|^(varchar|char)\s*\(\s*(\d+)\s*\)$")

INTEGER_RANGES = {
    "tinyint": (-(2**7), 2**7 - 1),
    "smallint": (-(2**15), 2**15 - 1),
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}


def blank(text) -> bool:
    return text is None or str(text).strip() == ""


def clean(text) -> str | None:
    """Trimmed text, or None when blank."""
    return None if blank(text) else str(text).strip()


def parse_columns(text: str | None) -> tuple[str, ...]:
    """Comma list of column names, each trimmed: ``'sales_id ,load_date'``."""
    if blank(text):
        return ()
    return tuple(part.strip() for part in str(text).split(",") if part.strip())


def parse_length(text: str) -> tuple[int, int]:
    m = _LENGTH.match(str(text).strip())
    if not m:
        raise RuleError("bad_length", f"length bounds must look like (min,max): {text!r}")
    lo, hi = int(m.group(1)), int(m.group(2))
    if lo > hi:
        raise RuleError("bad_length", f"length minimum {lo} is above maximum {hi}")
    return lo, hi


def parse_value_list(text: str) -> tuple[str, ...]:
    """A SQL list of literals such as ``('USA','IND')``; returns the literal tokens."""
    stripped = str(text).strip()
    if not _LIST.match(stripped):
        raise RuleError("bad_list", f"not a list of literals: {text!r}")
    tokens = tuple(t.group(0) for t in _TOKEN.finditer(stripped[1:-1]))
    if any(t.upper() == "NULL" for t in tokens):
        raise RuleError("bad_list", f"a value list may not hold NULL: {text!r}")
    return tokens


def parse_pattern(text: str) -> str:
    """The regex inside a quoted SQL literal (``'[^0-9]'`` gives ``[^0-9]``)."""
    stripped = str(text).strip()
    if len(stripped) >= 2 and stripped[0] == stripped[-1] and stripped[0] in "'\"":
        return stripped[1:-1]
    return stripped


def parse_type(text: str) -> str:
    """Normalised Spark type name; unknown names raise ``bad_type``."""
    name = re.sub(r"\s+", " ", str(text).strip().lower())
    if name in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[name]
    m = _PARAM_TYPE.match(name)
    if m:
        if m.group(1):
            precision, scale = int(m.group(2)), int(m.group(3) or 0)
            if 1 <= precision <= 38 and scale <= precision:
                return f"decimal({precision},{scale})"
        else:
            return "string"
    raise RuleError("bad_type", f"unknown data type {text!r}")


def flag_on(text) -> bool:
    """A yes/no rule cell: NULL, blank and N switch the check off."""
    return not blank(text) and str(text).strip().upper() != "N"


def rule_from_row(row: Mapping[str, object]) -> Rule:
    """Build a ``Rule`` from one normalised catalog row (see ``sources.config``)."""
    row_key = parse_columns(row.get("rowkey"))
    dup = clean(row.get("dup_chk"))
    duplicate_key = None
    if dup is not None and dup.upper() != "N":
        duplicate_key = row_key if dup.upper() == "Y" else parse_columns(dup)
    ref_col = clean(row.get("ref_chk_col"))
    reference = None
    if ref_col is not None:
        ref_tbl = clean(row.get("ref_chk_tbl"))
        if ref_tbl is None:
            raise RuleError("bad_reference", "a reference check needs a lookup table")
        reference = Reference(
            table=ref_tbl,
            column=ref_col,
            schema=clean(row.get("ref_chk_schema")),
            filter=clean(row.get("ref_chk_filter")),
        )
    length = clean(row.get("len_chk"))
    values = clean(row.get("lov_chk"))
    data_type = clean(row.get("data_type_chk"))
    pattern = clean(row.get("format_chk"))
    threshold = row.get("dq_threshold_per")
    limit = row.get("error_rec_limit")
    app = row.get("dq_app_id")
    return Rule(
        check_id=int(row["dq_check_id"]),
        column=clean(row.get("src_col")) or "",
        row_key=row_key,
        name=clean(row.get("dq_check_nm")),
        group_id=None if row.get("dq_group_id") is None else int(row["dq_group_id"]),
        app_id=None if blank(app) else int(str(app).strip()),
        schema=clean(row.get("src_schema")),
        table=clean(row.get("src_tbl")),
        row_key_text=clean(row.get("rowkey")),
        filter=clean(row.get("filter")),
        threshold=None if threshold is None else float(threshold),
        null=flag_on(row.get("null_chk")),
        duplicate_key=duplicate_key,
        length=None if length is None else parse_length(length),
        values=None if values is None else parse_value_list(values),
        data_type=None if data_type is None else parse_type(data_type),
        pattern=None if pattern is None else parse_pattern(pattern),
        reference=reference,
        custom=clean(row.get("custom_chk")),
        error_limit=None if limit is None else int(limit),
        active=str(row.get("active_flag") or "").strip() == "Y",
    )
