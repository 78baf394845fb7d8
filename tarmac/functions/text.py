"""Report line layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def airport_report_line(flights: str = "flights", name: str = "airport_name") -> Column:
    """``count<TAB>airport name``."""
    return F.concat(F.col(flights).cast("string"), F.lit("\t"), F.col(name))


def carrier_report_line(score: str = "score", name: str = "airline_name") -> Column:
    """``(score) name`` with the score as ``%7.3f``, e.g. ``( 30.770) Name``."""
    return F.format_string("(%7.3f) %s", F.col(score), F.col(name))


def route_report_line(score: str = "score", mean: str = "mean_delay",
                      name: str = "airline_name") -> Column:
    """``score mean name`` as ``%7.3f %6.3f %s``, e.g. `` 30.770 -6.000 Name``."""
    return F.format_string("%7.3f %6.3f %s", F.col(score), F.col(mean), F.col(name))
