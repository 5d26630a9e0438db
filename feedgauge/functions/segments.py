"""Labels for user segmentation."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MAIN_COUNTRY = "Germany"
SOURCES = ("ads", "organic")
MISSING_LABEL = "missing_value"


@dataclass(frozen=True)
class Bands:
    """Consecutive ranges defined by inclusive upper bounds, plus a label for larger values."""

    up_to: tuple[tuple[int, str], ...]
    above: str

    def label(self, column: str) -> Column:
        """Return the band label for the column's value, or null if the value is null."""
        value = F.col(column)
        band = F.when(value.isNull(), None)
        for upper_bound, name in self.up_to:
            band = band.when(value <= upper_bound, name)
        return band.otherwise(self.above)


# Existing tables and charts use these labels. Some do not match their bounds exactly.
ROLLUP_AGES = Bands(((25, "0-25"), (55, "26-55")), above="55+")
RETENTION_AGES = Bands(((16, "0-15"), (30, "16-30"), (55, "30-55")), above="55+")
EXPERIMENT_AGES = Bands(((16, "0-16"), (55, "17-55")), above="55+")
EXPERIMENT_VIEWS = Bands(((50, "0-50"), (150, "51-150")), above="150+")


def in_country(country: str) -> Column:
    """Return whether the `country` column equals the given country; false for null."""
    return F.col("country").eqNullSafe(country)
