"""Salt hot keys to spread their rows across tasks."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class Salting:
    """The number of salts for each hot value of an integer key. All other values get salt 0."""

    key: str
    salts: Mapping[int, int] = field(default_factory=dict)

    def salt(self, *spread_by: str) -> Column:
        return hashed_salt(self._count(), *spread_by)

    def copies(self, df: DataFrame) -> DataFrame:
        return replicate_for_salts(df, self._count())

    def _count(self) -> Column:
        return F.coalesce(
            *[
                F.when(F.col(self.key) == key, count)
                for key, count in self.salts.items()
            ],
            F.lit(1)
        )


def replicate_for_salts(df: DataFrame, num_salts: Column) -> DataFrame:
    """Replicate each row once per salt of its key, for joining to a salted DataFrame."""
    return df.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1)))


def hashed_salt(num_salts: Column | int, *spread_by: str) -> Column:
    """Return a salt in ``[0, num_salts)``. It is hashed rather than random, so task retries partition identically."""
    return F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)).cast("int")
