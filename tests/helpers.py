import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if type(v).__name__ == "Decimal":
        return int(v) if v == int(v) else float(v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(repr(tuple(_norm(x) for x in r)) for r in rows)


def assert_same_rows(spark_rows, duck_rows):
    got, exp = as_multiset(spark_rows), as_multiset(duck_rows)
    only_spark = list((got - exp).elements())[:3]
    only_duck = list((exp - got).elements())[:3]
    assert got == exp, f"only in Spark: {only_spark}; only in DuckDB: {only_duck}"
