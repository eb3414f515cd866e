"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.spec import ChurnSpec


def is_labelled(spec: ChurnSpec) -> Column:
    """True for rows whose status is exactly the positive or negative class."""
    return F.coalesce(F.col(spec.target).isin(spec.positive, spec.negative), F.lit(False))


def is_unlabelled(spec: ChurnSpec) -> Column:
    """True for rows whose status is exactly the unlabelled (newly joined) value."""
    return F.coalesce(F.col(spec.target) == F.lit(spec.unlabelled), F.lit(False))


def binary_label(spec: ChurnSpec, status: str | None = None) -> Column:
    """1 for the positive class, 0 otherwise, NULL and odd spellings included."""
    return F.col(status or spec.target).eqNullSafe(F.lit(spec.positive)).cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0.0 when the denominator is zero or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def yes_no_label(col: str, dtype: T.DataType, yes: str = "Yes", no: str = "No") -> Column:
    """Render a boolean column in the Yes/No vocabulary; strings pass unchanged."""
    if isinstance(dtype, T.BooleanType):
        return F.when(F.col(col), F.lit(yes)).when(~F.col(col), F.lit(no))
    return F.col(col)


def filled(df: DataFrame, fills: dict) -> list[Column]:
    """Every column of ``df`` in order, with NULLs of the filled ones replaced.

    Booleans are rendered as Yes/No first, so ``coalesce`` never mixes a
    boolean with a string label.
    """
    out = []
    for f in df.schema.fields:
        expr = yes_no_label(f.name, f.dataType)
        if f.name in fills:
            expr = F.coalesce(expr.cast("string"), F.lit(fills[f.name]))
        out.append(expr.alias(f.name))
    return out


def month_to_month_flag(spec: ChurnSpec) -> Column:
    """The contract rule: exactly month-to-month; NULL is not flagged."""
    return F.coalesce(F.col(spec.contract_col) == F.lit(spec.month_to_month), F.lit(False))


def short_tenure_flag(spec: ChurnSpec, months: int = 6) -> Column:
    """The tenure rule: tenure strictly below ``months``; NULL is not flagged."""
    return F.coalesce(F.col(spec.tenure_col) < F.lit(months), F.lit(False))


def grid_value(k: Column | int, steps: int = 100) -> Column:
    """Grid threshold ``k / steps`` as a double, the same value SQL's ``k / 100`` gives."""
    k = F.lit(k) if isinstance(k, int) else k
    return k.cast("double") / F.lit(float(steps))


def grid_bin(score: Column, steps: int = 100) -> Column:
    """How many grid thresholds ``k/steps`` (k = 1..steps-1) the score reaches.

    A row is flagged at grid point k exactly when ``bin >= k``. ``floor(score *
    steps)`` alone is off by one where the product rounds across an integer
    (0.29 * 100 = 28.999...), so the estimate is corrected against the same
    ``k / steps`` doubles the grid uses.
    """
    c = F.floor(score * F.lit(float(steps))).cast("int")
    up = F.when(score >= grid_value(c + 1, steps), F.lit(1)).otherwise(F.lit(0))
    down = F.when(score < grid_value(c, steps), F.lit(1)).otherwise(F.lit(0))
    return F.least(F.greatest(c + up - down, F.lit(0)), F.lit(steps - 1))


def row_fingerprint(cols: list[str], seed: Column | int | str = 0) -> Column:
    """A stable 128-bit hex digest of a seed and whole-row content.

    NULL and empty string hash differently, so rows that differ only there
    stay apart. The digest does not depend on partitioning.
    """
    parts = [F.lit(str(seed)) if not isinstance(seed, Column) else seed.cast("string")]
    for c in cols:
        v = F.col(c).cast("string")
        parts.append(F.when(v.isNull(), F.lit("\u0000N")).otherwise(F.concat(F.lit("\u0000V"), v)))
    return F.md5(F.concat(*parts))


def all_present(columns) -> Column:
    """True when none of ``columns`` is NULL.

    Written as a conjunction of ``isNotNull`` rather than ``dropna``: the
    optimizer infers simple per-column constraints from it, where a
    ``dropna`` over many derived columns makes constraint inference explode.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond
