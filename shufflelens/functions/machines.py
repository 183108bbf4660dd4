"""Machine names as the log archive names them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_machine(c: Column) -> Column:
    """Cut an archive name at its last underscore: ``hn0042_45454`` -> ``hn0042``.

    The suffix is the node manager port. Names without an underscore, and
    ``host:port`` forms, are kept. Apply exactly once: the cut is not idempotent
    (``edge_hn0235_45454`` -> ``edge_hn0235`` -> ``edge``).
    """
    return F.regexp_replace(c, r"_[^_]*\z", "")
