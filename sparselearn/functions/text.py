"""Rules of the training text format, as Spark SQL expressions.

A line is ``<label> <id>:<value> <id>:<value> ...``.  Tokens are separated by
runs of space, tab, CR or LF; anything else, including a byte-order mark,
belongs to a token.  The label is an integer with an optional sign.  Every
later token is ``id:value`` with an integer id and a decimal or exponent
value; fields after a second colon are ignored.  Ids are one-based.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparselearn.functions.logistic import is_finite

# What a token, an integer and a number look like in training text.
TOKEN = "[^ \t\r\n]+"
INTEGER = "[+-]?[0-9]+"
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
ENTRY = f"^{INTEGER}:{NUMBER}(:.*)?$"

# Why a line cannot be training input, in the order the checks apply.
BLANK = "blank"
BAD_LABEL = "bad_label"
BAD_TOKEN = "bad_token"
LABEL_RANGE = "label_range"


def tokens(line: Column) -> Column:
    """The line's tokens, in order."""
    return F.regexp_extract_all(line, F.lit(TOKEN), 0)


def _entry_id(token: Column) -> Column:
    return F.split_part(token, F.lit(":"), F.lit(1)).try_cast("bigint")


def _entry_value(token: Column) -> Column:
    return F.split_part(token, F.lit(":"), F.lit(2)).try_cast("double")


def _entry_tokens(toks: Column) -> Column:
    return F.filter(toks, lambda t, i: i > 0)


def label_of(toks: Column) -> Column:
    """The integer label of a tokenised line, null when it is not one."""
    first = F.try_element_at(toks, F.lit(1))
    return F.when(first.rlike(f"^{INTEGER}$"), first.try_cast("int"))


def line_reason(toks: Column, any_size: bool = False) -> Column:
    """First reason a tokenised line is not training input, else null.

    ``label_range`` flags an integer label other than -1, 0 or 1; readers
    that keep any integer label accept such lines.  An integer too large for
    the label's type counts as one only with ``any_size``.
    """
    label = label_of(toks)
    integer = F.try_element_at(toks, F.lit(1)).rlike(f"^{INTEGER}$") if any_size else label.isNotNull()
    bad_entry = F.exists(
        _entry_tokens(toks),
        lambda t: ~t.rlike(ENTRY)
        | _entry_id(t).isNull()
        | ~is_finite(_entry_value(t)),
    )
    return (
        F.when(F.size(toks) == 0, F.lit(BLANK))
        .when(~integer, F.lit(BAD_LABEL))
        .when(bad_entry, F.lit(BAD_TOKEN))
        .when(label.isNull() | ~label.isin(-1, 0, 1), F.lit(LABEL_RANGE))
    )


def parse_line(toks: Column) -> Column:
    """Struct of the label and the entries of a tokenised line.

    Entries keep line order, repeats and stored zeros; ids stay one-based.
    Only meaningful where :func:`line_reason` accepts the line.
    """
    features = F.transform(
        _entry_tokens(toks),
        lambda t: F.struct(
            _entry_id(t).alias("feature_id"), _entry_value(t).alias("value")
        ),
    )
    return F.struct(label_of(toks).alias("label"), features.alias("features"))


def render_line(label: Column, features: Column) -> Column:
    """Training text for a sample with zero-based ids.

    Ids are written one-based; values use Java's shortest round-trip form
    (``1.0E-5``), which reads back to the same double.  A null or empty
    array gives the label alone.
    """
    entries = F.transform(
        features,
        lambda f: F.concat(
            (f["feature_id"] + 1).cast("string"),
            F.lit(":"),
            f["value"].cast("string"),
        ),
    )
    return F.concat_ws(" ", label.cast("string"), entries)


def format_loss(loss: Column) -> Column:
    """A loss written like C's ``%.12g``: 12 significant digits, no trailing
    zeros, ``nan``/``inf`` spelled out.

    Java's ``%g`` keeps trailing zeros, so they are stripped from the digits
    (before the exponent, if any).
    """
    java = F.format_string("%.12g", loss)
    trimmed = F.regexp_replace(java, r"(\.[0-9]*?)0+(e|$)", "$1$2")
    trimmed = F.regexp_replace(trimmed, r"\.(e|$)", "$1")
    return (
        F.when(F.isnan(loss), F.lit("nan"))
        .when(loss == F.lit(float("inf")), F.lit("inf"))
        .when(loss == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(trimmed)
    )
