"""Text rules of the staging layer and the masking of personal data.

Each rule is a Spark SQL fragment over an input expression, so the same text
serves ``selectExpr`` and the SQL of a published view, plus a Column wrapper.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word for title-casing: a maximal run of letters, digits and apostrophes.
_WORD = r"[\pL\pN']"


def trim_sql(x: str) -> str:
    """Strip leading and trailing U+0020 spaces only (tabs stay)."""
    return f"trim({x})"


def title_case_sql(x: str) -> str:
    """Lower-case, then upper-case the first character of every word.

    ``mary-jane`` becomes ``Mary-Jane`` and ``o'neil`` becomes ``O'neil``,
    unlike ``initcap`` which splits on spaces only.
    """
    tokens = f'regexp_extract_all(lower({trim_sql(x)}), r"{_WORD}+|[^\\pL\\pN\']+", 0)'
    fix = (f't -> CASE WHEN t RLIKE r"^{_WORD}" '
           "THEN concat(upper(substr(t, 1, 1)), substr(t, 2)) ELSE t END")
    return f"array_join(transform({tokens}, {fix}), '')"


def upper_trim_sql(x: str) -> str:
    return f"upper({trim_sql(x)})"


def lower_trim_sql(x: str) -> str:
    return f"lower({trim_sql(x)})"


def _q(name: str) -> str:
    return f"`{name}`"


def title_case(name: str) -> Column:
    return F.expr(title_case_sql(_q(name)))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(F.col(first) if isinstance(first, str) else first, F.lit(" "),
                    F.col(last) if isinstance(last, str) else last)


def mask_chars(c: Column | str) -> Column:
    """Replace upper-case letters by X, lower-case by x and digits by n.

    Letters without case and every other character stay, so lengths and
    layout survive.  A second pass changes only the ``n`` of masked digits.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.mask(col, upperChar=F.lit("X"), lowerChar=F.lit("x"), digitChar=F.lit("n"))
