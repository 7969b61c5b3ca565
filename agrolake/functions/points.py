"""Point text to coordinates.

Locations are typed in by hand as ``POINT(lon lat)``. The accepted form is the
one the enrichment services have always received: upper-case ``POINT`` at the
very start, then ``(``, two tokens made of ``-``, ``.`` and ASCII digits separated
by white space, and ``)``; anything after the closing parenthesis is ignored.
Each token must read as a decimal number, so ``1.2.3`` or a lone ``-`` reject the
point. Longitude comes first and no range check is made.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted point text: anchored at the start, trailing text ignored.
POINT_PATTERN = r"^POINT\s*\(\s*([-.0-9]+)\s+([-.0-9]+)\s*\)"


def wkt_point(text: Column) -> Column:
    """``struct<lon double, lat double, is_valid boolean>`` parsed from point text.

    A rejected or NULL text gives ``is_valid`` false and NULL coordinates.
    """
    lon = F.regexp_extract(text, POINT_PATTERN, 1).try_cast("double")
    lat = F.regexp_extract(text, POINT_PATTERN, 2).try_cast("double")
    valid = F.coalesce(text.rlike(POINT_PATTERN) & lon.isNotNull() & lat.isNotNull(), F.lit(False))
    return F.struct(
        F.when(valid, lon).alias("lon"),
        F.when(valid, lat).alias("lat"),
        valid.alias("is_valid"),
    )
