"""Repeatable stand-ins for random numbers: they depend on the row alone, so a retried task draws the same."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def salted_md5(key: Column | str, salt: str) -> Column:
    """Hex MD5 of ``<salt>:<key>``, which any other tool can reproduce. A null key counts as empty."""
    return F.md5(F.concat_ws("", F.lit(f"{salt}:"), key))


def percent_bucket(key: Column | str, seed: int) -> Column:
    """A bucket from 0 to 99, read from the first eight hex digits of the key's seeded digest."""
    return (
        F.conv(F.substring(salted_md5(key, str(seed)), 1, 8), 16, 10).cast("long") % 100
    )


def hash_randint(limit: Column | int, *parts: Column | str) -> Column:
    """A whole number from 0 up to but excluding ``limit``, uniform over the values of ``parts``."""
    return F.pmod(F.xxhash64(*parts), F.lit(limit))


def hash_uniform(*parts: Column | str) -> Column:
    """A number in [0, 1), uniform over the values of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(2**53)
