"""Deterministic pseudorandom values derived only from a seed, a row number and a salt.

``rand(seed)`` depends on the partitioning, so its output changes with the cluster size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    floor,
    get,
    lit,
    md5,
    shiftrightunsigned,
    timestamp_add,
    translate,
    xxhash64,
)

from txnrisk.functions.times import time_literal

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class RowRandomGenerator:
    """Generates reproducible random values per row. Different salts give independent values."""

    seed: int
    row_no: Column

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Return a uniformly distributed double in ``[low, high)``."""
        hash_value = xxhash64(lit(f"{self.seed}:{salt}"), self.row_no)
        fraction = shiftrightunsigned(hash_value, 64 - _DOUBLE_BITS) / float(
            2**_DOUBLE_BITS
        )
        return fraction * (high - low) + low

    def index(self, salt: str, size: int) -> Column:
        """Return a random integer in ``[0, size)``."""
        return floor(self.uniform(salt, 0, size))

    def choice(self, salt: str, options: Sequence[str]) -> Column:
        """Return one of the options, chosen uniformly at random."""
        return get(lit(list(options)), self.index(salt, len(options)).cast("int"))

    def uuid(self, salt: str) -> Column:
        """Return a deterministic UUID string in version 4 format."""
        digest = md5(concat(lit(f"{self.seed}:{salt}:"), self.row_no.cast("string")))
        version = concat(lit("4"), digest.substr(14, 3))
        variant = concat(lit("8"), digest.substr(18, 3))
        groups = (
            digest.substr(1, 8),
            digest.substr(9, 4),
            version,
            variant,
            digest.substr(21, 12),
        )
        return concat_ws("-", *groups)

    def iso_time(self, salt: str, start: datetime, end: datetime) -> Column:
        """Return a random timestamp in ``[start, end)`` as an ISO 8601 string."""
        offset_micros = self.index(salt, (end - start) // timedelta(microseconds=1))
        timestamp = timestamp_add("MICROSECOND", offset_micros, time_literal(start))
        return translate(timestamp.cast("string"), " ", "T")
