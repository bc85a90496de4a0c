"""Exact summation of the arbitrary-precision decimal strings that export files may contain.

These values may not fit in integer cents or Spark's widest decimal type. Each string is split into
nine-digit limbs, which are summed as integers by position. Only the total is cast to a double.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    concat,
    expr,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    rpad,
    when,
)

_DIGITS_PER_LIMB = 9

# Once a total has this many digits, less significant limbs no longer affect the nearest double.
_MIN_SIGNIFICANT_DIGITS = 28


def sum_by_limb(df: DataFrame, keys: Sequence[str], decimal_text: Column) -> DataFrame:
    """Sum the limbs of strings like '-12.50' into ``digits``, per key and limb position ``place``.

    Null inputs have a null ``place``. Summing ``row_count`` over positions gives a key's row count.
    """
    integer_part = regexp_extract(decimal_text, "[0-9]+", 0)
    fraction_part = regexp_extract(decimal_text, r"\.([0-9]+)", 1)
    integer_limbs, fraction_limbs = (
        ceil(length(part) / _DIGITS_PER_LIMB).cast("int")
        for part in (integer_part, fraction_part)
    )
    padded = concat(
        lpad(integer_part, integer_limbs * _DIGITS_PER_LIMB, "0"),
        rpad(fraction_part, fraction_limbs * _DIGITS_PER_LIMB, "0"),
    )
    limbs = regexp_extract_all(padded, lit(f".{{{_DIGITS_PER_LIMB}}}"), 0)
    sign = when(decimal_text.startswith("-"), -1).otherwise(1)
    return (
        df.select(
            *keys,
            integer_limbs.alias("_above"),
            sign.alias("_sign"),
            limbs.alias("_groups"),
        )
        .selectExpr(
            *keys, "_above", "_sign", "posexplode_outer(_groups) AS (_index, _group)"
        )
        .groupBy(*keys, expr("_above - 1 - _index AS place"))
        .agg(
            expr("sum(_sign * bigint(_group)) AS digits"),
            expr("count_if(coalesce(_index, 0) = 0) AS row_count"),
        )
    )


def exact_total(exponent: int = 0, where: str = "true") -> Column:
    """Aggregate ``sum_by_limb`` output into a total scaled by ``10 ** exponent``, or 0 if empty.

    The result is the double nearest to the exact sum, or infinite on overflow. ``where`` may name
    a boolean column that selects the rows to include.
    """
    limbs_expr = f"collect_list(struct(place, digits)) FILTER (WHERE place IS NOT NULL AND {where})"
    return expr(
        f"""
        aggregate(
            sort_array({limbs_expr}, false),
            named_struct('digits', CAST(0 AS DECIMAL(38, 0)), 'place', 0),
            (total, next) -> CASE
                WHEN next.place = total.place THEN named_struct(
                    'digits', total.digits + next.digits, 'place', next.place)
                WHEN abs(total.digits) < {10**_MIN_SIGNIFICANT_DIGITS}BD THEN named_struct(
                    'digits', total.digits * {10**_DIGITS_PER_LIMB} + next.digits, 'place', next.place)
                ELSE total
            END,
            total -> double(concat(total.digits, 'E', total.place * {_DIGITS_PER_LIMB} + {exponent:d})))"""
    )
