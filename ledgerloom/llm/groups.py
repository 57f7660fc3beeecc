"""Bringing what is known of a group back to the group's rows, however large a group is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CROWD_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, one row per ``key``, whose column ``size`` counts the group's rows.

    Groups with over a thousandth of all rows would load single tasks of a
    shuffle.  There are fewer than a thousand of them, so they are broadcast;
    the other groups' rows meet by shuffle.  Both tables are read twice and
    should be written ones.
    """
    crowded = F.col(size) * CROWD_SHARE > rows.count()
    crowds = F.broadcast(groups.where(crowded))
    others = rows.join(crowds.select(key), key, "left_anti").join(groups.where(~crowded), key)
    return rows.join(crowds, key).unionByName(others)
