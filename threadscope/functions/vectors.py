"""Column expressions over dense vectors stored as array<double>.

They use Spark's higher-order array functions, so they stay in the JVM. The
centre sets they compare against are K small arrays handed in as literals:
their size is bounded by K times the embedding width, never by the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with `value` computed once per row: inside a lambda it would be computed anew for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def sum_array(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def sq_norm(v: Column | str) -> Column:
    return F.aggregate(_col(v), F.lit(0.0), lambda acc, x: acc + x * x)


def norm(v: Column | str) -> Column:
    return F.sqrt(sq_norm(v))


def l2_normalize(v: Column | str) -> Column:
    """v / (|v| + 1e-12): unit length, and an all-zero vector stays zero."""
    return computed_once(_col(v), lambda vv: computed_once(
        norm(vv), lambda n: F.transform(vv, lambda x: x / (n + F.lit(EPS)))))


def dot(a: Column | str, b: Column | str) -> Column:
    return sum_array(F.zip_with(_col(a), _col(b), lambda x, y: x * y))


def sq_distance(a: Column | str, b: Column | str) -> Column:
    return sum_array(F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y)))


def is_zero(v: Column | str) -> Column:
    return F.forall(_col(v), lambda x: x == F.lit(0.0))


def zero_vector_col(length: int) -> Column:
    """An all-zero array<double> of the given length."""
    return F.array_repeat(F.lit(0.0), int(length))


def literal_vectors(vectors: Sequence[Sequence[float]]) -> Column:
    """A K x dim matrix as an array<array<double>> literal."""
    return F.array(*[F.array(*[F.lit(float(x)) for x in row]) for row in vectors])


def euclidean_to_each(v: Column | str, centres: Column) -> Column:
    """Array of Euclidean distances from v to every centre, in centre order."""
    return computed_once(_col(v), lambda vv: F.transform(centres, lambda c: F.sqrt(sq_distance(vv, c))))


def cosine_distance_to_each(q: Column | str, centres: Column) -> Column:
    """Array of 1 - q.c / (|q| |c|) per centre, exactly 1 when either vector is zero."""
    def one(qq: Column, qn: Column, c: Column) -> Column:
        return computed_once(norm(c), lambda cn: F.when((qn == 0) | (cn == 0), F.lit(1.0)).otherwise(
            F.lit(1.0) - dot(qq, c) / (qn * cn)))

    return computed_once(_col(q), lambda qq: computed_once(
        norm(qq), lambda qn: F.transform(centres, lambda c: one(qq, qn, c))))


def round_sig(x: Column | str, digits: int = 12) -> Column:
    """x rounded to `digits` significant digits, for comparisons that treat near-equal values as ties."""
    return F.format_string(f"%.{digits - 1}e", _col(x)).cast("double")


def argmin_with_ties(dists: Column, digits: int = 12) -> Column:
    """0-based index of the least value; values equal to `digits` significant digits tie to the lowest index."""
    return computed_once(F.transform(dists, lambda d: round_sig(d, digits)),
                         lambda rounded: (F.array_position(rounded, F.array_min(rounded)) - F.lit(1)).cast("int"))


def vector_to_json(v: Column | str) -> Column:
    return F.to_json(_col(v))


def json_to_vector(s: Column | str) -> Column:
    return F.from_json(_col(s), "array<double>")
