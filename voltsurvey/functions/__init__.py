"""Column builders used across the analyses; all are built-in Spark expressions."""

from voltsurvey.functions.text import (
    clean_text, first_run, replace_first, snake_case, text_after, whole_number,
)
from voltsurvey.functions.logic import (
    format_percent, mean_skip_nulls, mean_strict, share_true, sum_strict,
)
