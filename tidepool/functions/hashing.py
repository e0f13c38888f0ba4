"""The 31-based string hash of the JVM, as a column expression.

``h = sum(u_i * 31^(n-1-i))`` over the UTF-16 code units ``u_i`` of the
text, wrapped to a signed 32-bit integer.  Spark's own ``hash`` is Murmur3
and a different function, so this one is built from array functions: the
text is encoded as UTF-16BE, cut into 16-bit units and folded with
``aggregate``.  Arithmetic stays in BIGINT and wraps with ``pmod``, so ANSI
overflow checks never fire.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO32 = 4294967296
_TWO31 = 2147483648


def _to_signed32(v: Column) -> Column:
    return F.when(v >= _TWO31, v - _TWO32).otherwise(v)


def string_hash31(col: Column) -> Column:
    """Signed 32-bit hash of the text's UTF-16 code units, base 31."""
    hexed = F.hex(F.encode(col, "UTF-16BE"))
    n_units = (F.length(hexed) / 4).cast("int")
    units = F.transform(
        F.sequence(F.lit(0), F.greatest(n_units - 1, F.lit(0))),
        lambda i: F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("bigint"),
    )
    units = F.when(n_units > 0, units).otherwise(F.array().cast("array<bigint>"))
    folded = F.aggregate(units, F.lit(0).cast("bigint"), lambda h, u: F.pmod(h * 31 + u, F.lit(_TWO32)))
    return F.when(col.isNotNull(), _to_signed32(folded).cast("int"))


def scaled_hash(col: Column, factor: int = 12) -> Column:
    """``string_hash31(col) * factor``, wrapped to a signed 32-bit integer."""
    h = F.pmod(string_hash31(col).cast("bigint"), F.lit(_TWO32))
    # The factor is split into 16-bit halves so each product fits in BIGINT.
    f = int(factor) % _TWO32
    f_hi, f_lo = f // 65536, f % 65536
    low = h * F.lit(f_lo)
    high = F.pmod(h * F.lit(f_hi), F.lit(65536)) * F.lit(65536)
    return _to_signed32(F.pmod(low + high, F.lit(_TWO32))).cast("int")
