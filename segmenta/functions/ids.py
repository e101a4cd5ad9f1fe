"""Device id classification as native column expressions.

Three rules exist for telling iOS advertising ids (``idfa``) from Android ones
(``adid``):

``default``  the daily jobs' rule: idfa is 32 characters equal to its upper case
             and not all digits; adid is 36 characters equal to its lower case,
             not all digits and without a comma; otherwise NULL.
``cased``    the authoring tool's rule: as ``default`` but the id must contain a
             cased letter (idfa: no lower-case letter; adid: no upper-case one).
``charset``  only ASCII letters, digits and ``-`` are allowed, all-digit ids pass
             and unknown is the empty text.

All are whole-stage-codegen expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IDFA, ADID = "idfa", "adid"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits_only(s: Column) -> Column:
    # A class test instead of ^...$: in Java regexes $ also matches before a final newline.
    return (F.length(s) > 0) & ~s.rlike("[^0-9]")


def classify_ids(c, mode: str = "default") -> Column:
    """Column with ``idfa``, ``adid`` or the unknown value for the id column ``c``."""
    s = _col(c)
    length = F.length(s)
    is_upper = s == F.upper(s)
    is_lower = s == F.lower(s)
    if mode == "default":
        idfa = (length == 32) & is_upper & ~_digits_only(s)
        adid = (length == 36) & is_lower & ~_digits_only(s) & ~s.contains(",")
        return F.when(idfa, F.lit(IDFA)).when(adid, F.lit(ADID))
    if mode == "cased":
        has_upper = s != F.lower(s)
        has_lower = s != F.upper(s)
        idfa = (length == 32) & is_upper & has_upper & ~_digits_only(s)
        adid = (length == 36) & is_lower & has_lower & ~_digits_only(s) & ~s.contains(",")
        return F.when(idfa, F.lit(IDFA)).when(adid, F.lit(ADID))
    if mode == "charset":
        allowed = (length > 0) & ~s.rlike("[^A-Za-z0-9-]")
        idfa = (length == 32) & is_upper & allowed
        adid = (length == 36) & is_lower & allowed
        return F.when(idfa, F.lit(IDFA)).when(adid, F.lit(ADID)).otherwise(F.lit(""))
    raise ValueError(f"unknown classification mode {mode!r}")


def platform_id_type(c) -> Column:
    """Advertising id type implied by an event platform (no trimming)."""
    p = F.lower(_col(c))
    return F.when(p.isin("ios", "ipados"), F.lit(IDFA)).when(p == "android", F.lit(ADID))


def is_excluded_id(c) -> Column:
    """Ids that never enter profiles: NULL or starting with ``CID`` (case-sensitive)."""
    s = _col(c)
    return s.isNull() | s.startswith("CID")
