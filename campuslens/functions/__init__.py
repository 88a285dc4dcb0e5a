"""Column-level helpers: integer arithmetic, verdict labels and row-to-text formatting."""

from campuslens.functions.arithmetic import truncated_mean, truncated_div
from campuslens.functions.labels import pass_label, quota_flag
from campuslens.functions.lines import row_line, line_fields

__all__ = ["truncated_mean", "truncated_div", "pass_label", "quota_flag", "row_line", "line_fields"]
