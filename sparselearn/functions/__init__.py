"""Column expressions shared by every operator: the logistic model's math
and the rules of the ``label id:value ...`` text format."""

from sparselearn.functions.logistic import (
    DECAY,
    INIT_WEIGHT,
    L2,
    LOG_FLOOR,
    is_finite,
    log_loss,
    sigmoid,
    training_class,
)
from sparselearn.functions.text import (
    format_loss,
    line_reason,
    parse_line,
    render_line,
)

__all__ = [
    "DECAY",
    "INIT_WEIGHT",
    "L2",
    "LOG_FLOOR",
    "format_loss",
    "is_finite",
    "line_reason",
    "log_loss",
    "parse_line",
    "render_line",
    "sigmoid",
    "training_class",
]
