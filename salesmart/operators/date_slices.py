"""Figures of very many slices of dated rows at once.

A slice is a range of days and a set of cells, such as pairs of a region and a category.
Joining every row to every slice that holds it costs rows times slices. Here the rows are
dealt out by member (an order, a customer, a product), every group of members meets all
slices in one task, and each set of cells is gone through once, however many date ranges
ask for it.

``slices`` has one row per slice: slice_id, start_key, end_key (yyyymmdd, inclusive) and
cells, the numbers of its cells as comma-separated text.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task holds at a time, about.
ROWS_PER_PART = 2_000_000
#: Members whose daily figures are laid out side by side.
_MEMBERS_PER_BLOCK = 512
#: Slices ranked together over one block of members.
_SLICES_PER_BLOCK = 2_000
#: Exact amounts travel as two whole numbers: hundred-thousandths, and the rest in 1e-18.
_UNITS, _RESTS = 10**5, 10**13
_NOTHING = np.iinfo(np.int64).min // 2


def parts_for(rows: DataFrame, per_part: int = ROWS_PER_PART) -> int:
    """How many shares to deal ``rows`` into; of a stored table only the footers are read."""
    return max(1, -(-rows.count() // per_part))


def _for_each_part(slices: DataFrame, parts: int) -> DataFrame:
    return slices.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))


def _places(days: np.ndarray, slices: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Per slice the places, among the sorted ``days``, of its first day and after its last."""
    first = np.searchsorted(days, slices["start_key"].to_numpy(), "left")
    return first, np.maximum(first, np.searchsorted(days, slices["end_key"].to_numpy(), "right"))


def _numbers(cells: str) -> np.ndarray:
    return np.array(cells.split(","), dtype=np.int64)


def count_members(rows: pd.DataFrame, slices: pd.DataFrame) -> pd.DataFrame:
    """slice_id and n, the distinct members with a row in the slice.

    A member counts on its first day within a slice: the day lies in the range and the
    member's previous day in the same cells lies before it.
    """
    if rows.empty or slices.empty:
        return pd.DataFrame({"slice_id": [], "n": []}).astype("int64")
    members, _ = pd.factorize(rows["member"])
    days, day = np.unique(rows["day"].to_numpy(), return_inverse=True)
    order = np.lexsort((day, members))
    members, day, cell = members[order], day[order], rows["cell"].to_numpy()[order]
    found = []
    for cells, asked in slices.groupby("cells"):
        wanted = np.zeros(max(cell.max(), _numbers(cells).max()) + 1, bool)
        wanted[_numbers(cells)] = True
        held = wanted[cell]
        who, on = members[held], day[held]
        before = np.full(len(on), -1)
        same = who[1:] == who[:-1]
        before[1:][same] = on[:-1][same]
        first, after = _places(days, asked)
        starts, start = np.unique(first, return_inverse=True)
        ends, end = np.unique(after, return_inverse=True)
        # Per day: how many of the starts are not after it, and of the ends not beyond it.
        started = np.searchsorted(starts, np.arange(-1, len(days)), "right")
        ended = np.searchsorted(ends, np.arange(len(days)), "right")
        shape = (len(starts) + 1, len(ends) + 1)
        pairs = np.bincount(started[before + 1] * shape[1] + ended[on], minlength=shape[0] * shape[1]).reshape(shape)
        until = pairs.cumsum(axis=0).cumsum(axis=1)
        earlier = np.bincount(started[on + 1], minlength=shape[0]).cumsum()
        found.append(pd.DataFrame({"slice_id": asked["slice_id"].to_numpy(), "n": until[start, end] - earlier[start]}))
    return pd.concat(found)


def distinct_members(rows: DataFrame, member: str, slices: DataFrame, parts: int) -> DataFrame:
    """slice_id and n: how many distinct values of ``member`` each slice holds, exactly.

    ``rows`` has ``member``, day (yyyymmdd) and cell; null members do not count. A slice
    without any row may be missing.
    """
    held = rows.where(F.col(member).isNotNull()).select(F.col(member).alias("member"), "day", "cell")
    # A member with very many rows is down to its days and cells before it meets one task.
    dealt = held.distinct().withColumn("part", F.pmod(F.xxhash64("member"), F.lit(parts)))
    asked = _for_each_part(slices, parts)
    counted = dealt.groupBy("part").cogroup(asked.groupBy("part")).applyInPandas(count_members, "slice_id long, n long")
    return counted.groupBy("slice_id").agg(F.sum("n").alias("n"))


def _first_of_each(found: pd.DataFrame, n: int) -> pd.DataFrame:
    ordered = found.sort_values(["slice_id", "units", "rests", "member"], ascending=[True, False, False, True])
    return ordered.groupby("slice_id").head(n)


def _running(block: pd.DataFrame, place: np.ndarray, n_days: int, width: int) -> dict[int, np.ndarray]:
    """Per cell the sums of units, rests and rows of each member before each day."""
    running = {}
    for cell, at in block.groupby("cell").indices.items():
        sums = np.zeros((3, n_days + 1, width), np.int64)
        days, members = block["_day"].to_numpy()[at] + 1, place[at]
        sums[0, days, members] = block["units"].to_numpy()[at]
        sums[1, days, members] = block["rests"].to_numpy()[at]
        sums[2, days, members] = 1
        running[cell] = sums.cumsum(axis=1)
    return running


def rank_members(rows: pd.DataFrame, slices: pd.DataFrame, n: int) -> pd.DataFrame:
    """slice_id, member, units and rests of the ``n`` largest members of each slice."""
    columns = ["slice_id", "member", "units", "rests"]
    if rows.empty or slices.empty:
        return pd.DataFrame({c: [] for c in columns}).astype("int64")
    days, rows["_day"] = np.unique(rows["day"].to_numpy(), return_inverse=True)
    # Large members come first: they set a floor that most others stay under.
    size = rows.groupby("member")["units"].sum().sort_values(ascending=False, kind="stable")
    rows["_place"] = pd.Series(np.arange(len(size)), index=size.index).reindex(rows["member"]).to_numpy()
    rows = rows.sort_values("_place")
    edges = np.searchsorted(rows["_place"], np.arange(0, len(size) + _MEMBERS_PER_BLOCK, _MEMBERS_PER_BLOCK))
    asked = []
    for cells, same in slices.groupby("cells"):
        for at in range(0, len(same), _SLICES_PER_BLOCK):
            some = same.iloc[at : at + _SLICES_PER_BLOCK]
            asked.append((_numbers(cells), some["slice_id"].to_numpy(), *_places(days, some), np.full(len(some), _NOTHING)))
    best = pd.DataFrame({c: [] for c in columns}).astype("int64")
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        names = size.index.to_numpy()[i * _MEMBERS_PER_BLOCK : (i + 1) * _MEMBERS_PER_BLOCK]
        block = rows.iloc[low:high]
        running = _running(block, block["_place"].to_numpy() - i * _MEMBERS_PER_BLOCK, len(days), len(names))
        found, summed = [best], {}
        for cells, ids, first, after, floor in asked:
            key = cells.tobytes()
            if key not in summed:
                summed = {key: sum((running[c] for c in cells if c in running), np.zeros((3, 1, 1), np.int64))}
            sums = summed[key]
            if sums.shape[1] == 1:
                continue
            units = sums[0, after] - sums[0, first]
            units[sums[2, after] == sums[2, first]] = _NOTHING
            if len(names) > n:
                # Carried rests may add a few units, so what is close to the floor stays.
                slack = 0 if not sums[1, -1].any() else len(days) * len(cells) + 1
                close = np.count_nonzero(units >= floor[:, None], axis=1) > n
                floor[close] = np.maximum(floor[close], np.partition(units[close], -n, axis=1)[:, -n] - slack)
            s, m = np.nonzero((units >= floor[:, None]) & (units > _NOTHING))
            rests = sums[1, after[s], m] - sums[1, first[s], m]
            some = {"slice_id": ids[s], "member": names[m], "units": units[s, m] + rests // _RESTS, "rests": rests % _RESTS}
            found.append(_first_of_each(pd.DataFrame(some), n))
        best = _first_of_each(pd.concat(found), n)
    return best[columns]


def largest_members(rows: DataFrame, slices: DataFrame, n: int, parts: int) -> DataFrame:
    """slice_id, member and amount of the ``n`` members with the largest sums in each slice,
    or somewhat more; equal sums go by ``member``, a whole number.

    ``rows`` has group, member, day, cell and amount, one row for each combination of them;
    ``slices`` has a group too and meets only the rows of the same.
    """
    whole = F.floor("amount", F.lit(5)).cast("decimal(19,5)")
    rest = (F.col("amount").cast("decimal(32,18)") - whole).cast("decimal(18,18)")
    dealt = rows.select(
        "group", F.pmod(F.xxhash64("member"), F.lit(parts)).alias("part"), "member", "day", "cell",
        (whole * F.lit(_UNITS)).cast("long").alias("units"),
        (rest * F.lit(Decimal(10**18))).cast("long").alias("rests"),
    )
    asked = _for_each_part(slices, parts)

    def rank(some: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        return rank_members(some, wanted, n)

    keys = ["group", "part"]
    found = dealt.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        rank, "slice_id long, member long, units long, rests long"
    )
    amount = F.col("units").cast("decimal(19,0)") / F.lit(_UNITS)
    rest = F.col("rests").cast("decimal(13,0)") * F.lit(Decimal("1e-18"))
    return found.select("slice_id", "member", (amount.cast("decimal(19,5)") + rest).cast("decimal(38,18)").alias("amount"))
