"""Paris districts and their postal codes.

Reports differ in their tolerance for malformed place values, so there are three parsers:

=============== ====== ========== ======
place           strict last two   within
=============== ====== ========== ======
``75011``       11     11         11
``75021``       null   21         21
``75116``       null   16         null
``75011 Paris`` null   null       11
=============== ====== ========== ======
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from arpent.functions.text import first_match

FIRST_DISTRICT, LAST_DISTRICT = 1, 20
DISTRICTS = range(FIRST_DISTRICT, LAST_DISTRICT + 1)
POSTAL_CODE_BASE = 75000
COMMUNE_CODE_BASE = 75100


def postal_code(district: int) -> str:
    """Return the postal code of a district, e.g. ``75015`` for 15."""
    return f"75{district:03d}"


def is_district(number: Column) -> Column:
    """Return whether the number is a valid district (1 to 20)."""
    return number.between(FIRST_DISTRICT, LAST_DISTRICT)


def district_strict(place: Column | str) -> Column:
    """Extract the district if ``place`` is exactly one of ``75001`` to ``75020``."""
    return first_match(place, r"^750(0[1-9]|1[0-9]|20)\z").cast("int")


def district_last_two(place: Column | str) -> Column:
    """Parse the last two characters of ``place`` as an integer, if both are digits."""
    return first_match(F.substring(place, -2, 2), "[0-9]{2}", 0).cast("int")


def district_within(place: Column | str) -> Column:
    """Extract the digits ``NN`` from the first ``750NN`` found anywhere in ``place``."""
    return first_match(place, "750([0-9]{2})").cast("int")


def district_label(district: Column) -> Column:
    """Format a district as ``Paris 1er``, ``Paris 2e`` and so on."""
    suffix = F.when(district == 1, "er").otherwise("e")
    return F.concat(F.lit("Paris "), district.cast("string"), suffix)
