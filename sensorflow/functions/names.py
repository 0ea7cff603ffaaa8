"""Name normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(c: Column) -> Column:
    """Lower-case the whole text, then upper-case only its first character.

    ``NEW HARBOR`` becomes ``New harbor`` (not title case).  Nothing is trimmed,
    so a leading space stays first and nothing visible is capitalised.  The
    result does not depend on the input's case and is idempotent.
    """
    lowered = F.lower(c)
    return F.concat(F.upper(F.substring(lowered, 1, 1)), F.substring(lowered, 2, 2147483647))
