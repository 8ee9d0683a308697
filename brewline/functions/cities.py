"""Column builder for the accent-free, upper-case city key used by the location lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewline.functions.common import as_column

# Combining diacritical marks, removed after canonical decomposition.
COMBINING_MARKS = r"[\x{0300}-\x{036F}]"

# Spark ships ICU4J (it backs string collations); its static
# Normalizer.decompose(String, boolean compat) gives NFD when compat is false.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def fold_city(city: Column | str) -> Column:
    """Upper-case the city, decompose it canonically (NFD) and drop U+0300 to U+036F.

    Composed and decomposed spellings give the same key, and case and Latin
    accents do not matter: ``Montréal``, ``MONTREAL`` and ``montréal`` all give
    ``MONTREAL``.  Other characters, spaces included, stay; nothing is trimmed;
    null stays null.  Runs in the JVM: ``upper`` is locale-independent and
    the decomposition is ICU's, called through the ``reflect`` SQL function.
    """
    upper = F.upper(as_column(city))
    decomposed = F.call_function(
        "reflect",
        F.lit(_ICU_NORMALIZER),
        F.lit("decompose"),
        F.coalesce(upper, F.lit("")),
        F.lit(False),
    )
    return F.when(upper.isNotNull(), F.regexp_replace(decomposed, COMBINING_MARKS, ""))
