"""URL host extraction and the JVM string hash used for host bucketing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(c: Column | str) -> Column:
    """The host of a URL, case kept.

    The host is the text after the first ``://`` up to the next ``/``, ``?``,
    ``#`` or the end, without a ``user@`` prefix or a ``:port`` suffix. It is
    NULL when the URL has no ``://``, contains a space, or the host is empty.
    """
    url = _col(c)
    authority = F.regexp_extract(url, r"://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":[0-9]*\z", "")
    return F.when(url.contains("://") & ~url.contains(" ") & (host != ""), host)


def java_string_hash(c: Column | str) -> Column:
    """``String.hashCode`` of a string as a signed 32-bit integer.

    Folds ``h = 31 * h + unit`` over the UTF-16 code units, modulo 2^32.
    Characters outside the Basic Multilingual Plane contribute their two
    surrogate units. NULL gives NULL.
    """
    s = _col(c)
    code_points = F.transform(F.split(s, ""), lambda ch: F.ascii(ch).cast("bigint"))

    def step(h: Column, cp: Column) -> Column:
        single = (h * 31 + cp) % _TWO_32
        offset = cp - 0x10000
        high = F.shiftright(offset, 10) + 0xD800
        low = offset.bitwiseAND(F.lit(0x3FF)) + 0xDC00
        pair = (((h * 31 + high) % _TWO_32) * 31 + low) % _TWO_32
        return F.when(cp > 0xFFFF, pair).otherwise(single)

    unsigned = F.aggregate(code_points, F.lit(0).cast("bigint"), step)
    return F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned).cast("int")


def host_bucket(host: Column | str, n_buckets: int) -> Column:
    """Bucket number in ``[0, n_buckets)`` from the host's JVM string hash.

    A NULL host goes to bucket 0.
    """
    return F.coalesce(F.pmod(java_string_hash(host), F.lit(n_buckets)), F.lit(0)).cast("int")
