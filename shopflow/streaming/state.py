"""What streams remember: record positions, admitted clicks, running counts and leaderboards.

Each class keeps Spark state for one group at a time and writes only the
entries that a batch changes. They need the RocksDB state store, which
``shopflow.streaming.jobs`` selects for its queries.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

OFFSETS_PER_BLOCK = 1 << 16
GROUPS_PER_AREA = 4         # tasks that may count one area's clicks of a day


def within(offsets: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Which offsets lie in one of the sorted, disjoint (first, last) ranges."""
    if not len(ranges):
        return np.zeros(len(offsets), dtype=bool)
    place = np.searchsorted(ranges[:, 0], offsets, side="right") - 1
    return (place >= 0) & (offsets <= ranges[place, 1])


def extended(ranges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ranges with further offsets, none of them inside yet; neighbours are joined."""
    parts = np.concatenate([ranges, np.column_stack([offsets, offsets])])
    parts = parts[np.argsort(parts[:, 0])]
    begins = np.flatnonzero(np.append(True, parts[1:, 0] > parts[:-1, 1] + 1))
    return np.column_stack([parts[begins, 0], parts[np.append(begins[1:], len(parts)) - 1, 1]])


class NewRecords(StatefulProcessor):
    """Passes on each record of a block of offsets once, however late it is replayed.

    The state is a list of offset ranges: a single one for a block that was
    read in full, and one more for each gap.
    """

    def init(self, handle) -> None:
        self.ranges = handle.getListState("ranges", "first long, last long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timers) -> Iterator[pd.DataFrame]:
        seen = np.array([tuple(r) for r in self.ranges.get()], dtype=np.int64).reshape(-1, 2)
        new = []
        for batch in rows:
            batch = batch.drop_duplicates("kafka_offset")
            batch = batch[~within(batch["kafka_offset"].to_numpy(), seen)]
            if len(batch):
                seen = extended(seen, batch["kafka_offset"].to_numpy())
                new.append(batch)
        if new:
            self.ranges.put([(int(first), int(last)) for first, last in seen])
        yield from new

    def close(self) -> None:
        pass


def new_records(records: DataFrame) -> DataFrame:
    """Records of a topic stream whose (partition, offset) was not read before.

    A partition's offsets are taken in blocks, so that several tasks share it
    and a replay loads the blocks it touches only.
    """
    blocks = records.withColumn("block", F.floor(F.col("kafka_offset") / OFFSETS_PER_BLOCK))
    return blocks.groupBy("kafka_partition", "block").transformWithStateInPandas(
        NewRecords(), blocks.schema, "append", "None").drop("block")


class Admission(StatefulProcessor):
    """Admits a user's clicks until the ``threshold``-th on one ad in one day, which bans the user.

    State holds a count for each day and ad of the user, so that a click
    counts exactly however late it arrives; a ban replaces them all. The counts
    of a week are one entry, read and written at once, since a call to the state
    costs more than the few ads that a user clicks in a week.
    """

    def __init__(self, threshold: int, order: Iterable[str]):
        self.threshold, self.order = threshold, tuple(order)

    def init(self, handle) -> None:
        self.ban = handle.getValueState("ban", "kafka_partition int, kafka_offset long")
        self.counts = handle.getMapState("counts", "week long", "days array<map<string, long>>")

    def handleInputRows(self, key, rows: Iterator[Row], timers) -> Iterator[Row]:
        known = self.counts.exists()
        if not known and self.ban.exists():
            return
        weeks, out = {}, []
        for click in sorted(rows, key=lambda r: [r[c] for c in self.order]):
            week, weekday = divmod(click["day"].toordinal(), 7)
            if week not in weeks:
                before = self.counts.getValue((week,)) if known else None
                weeks[week] = before[0] if before else [{} for _ in range(7)]
            clicks = weeks[week][weekday]
            number = clicks[click["ad_id"]] = clicks.get(click["ad_id"], 0) + 1
            bans = number >= self.threshold
            out.append(Row(**click.asDict(), admitted=number, bans=bans))
            if bans:
                self.counts.clear()
                self.ban.update((click["kafka_partition"], click["kafka_offset"]))
                yield from out
                return
        for week, days in weeks.items():
            self.counts.updateValue((week,), (days,))
        yield from out

    def close(self) -> None:
        pass


def admitted(clicks: DataFrame, threshold: int, order: Iterable[str]) -> DataFrame:
    """The clicks of a stream that pass the click blacklist.

    Clicks of one batch are taken in the given order. ``admitted`` is the
    click's number among the user's clicks on the ad that day, and ``bans`` is
    true for the click that bans its user.
    """
    schema = StructType([*clicks.schema, StructField("admitted", LongType()), StructField("bans", BooleanType())])
    return clicks.groupBy("user_id").transformWithState(Admission(threshold, order), schema, "append", "None")


class AdCounts(StatefulProcessor):
    """Clicks of each ad in a group so far: the new counts of those that a batch adds to."""

    def init(self, handle) -> None:
        self.counts = handle.getMapState("counts", "ad_id string", "clicks long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timers) -> Iterator[pd.DataFrame]:
        known, clicks = self.counts.exists(), Counter()
        for batch in rows:
            clicks.update(batch["ad_id"].value_counts().to_dict())
        for ad in clicks:
            before = self.counts.getValue((ad,)) if known else None
            clicks[ad] += before[0] if before else 0
            self.counts.updateValue((ad,), (clicks[ad],))
        day, area, _ = key
        yield pd.DataFrame({"day": day, "area": area, "ad_id": clicks.keys(), "clicks": clicks.values()})

    def close(self) -> None:
        pass


class Leaderboard(StatefulProcessor):
    """The n ads with most clicks of a group, from counts that never fall.

    An ad can only enter when its own count changes, so the board and the
    changed counts are all that a new ranking needs.
    """

    def __init__(self, n: int):
        self.n = n

    def init(self, handle) -> None:
        self.board = handle.getListState("board", "ad_id string, clicks long")

    def handleInputRows(self, key, rows: Iterator[Row], timers) -> Iterator[Row]:
        before = [tuple(r) for r in self.board.get()]
        clicks = dict(before) | {r["ad_id"]: r["clicks"] for r in rows}
        best = sorted(clicks.items(), key=lambda ad: (-ad[1], ad[0]))[:self.n]
        if best != before:
            self.board.put(best)
            yield Row(day=key[0], area=key[1], board=[Row(ad_id=ad, clicks=clicks) for ad, clicks in best])

    def close(self) -> None:
        pass


def leaderboards(clicks: DataFrame, n: int) -> DataFrame:
    """The first n ads of each day and area by clicks, then ad_id: a new board after each batch that changes it.

    The ads of a day and area are counted in several groups, so that a busy
    area is spread; its board takes in one row for each ad with new clicks.
    """
    spread = F.pmod(F.hash("ad_id"), F.lit(GROUPS_PER_AREA)).alias("part")
    counts = clicks.select("day", "area", "ad_id", spread).groupBy("day", "area", "part").transformWithStateInPandas(
        AdCounts(), "day date, area string, ad_id string, clicks long", "append", "None")
    return counts.groupBy("day", "area").transformWithState(
        Leaderboard(n), "day date, area string, board array<struct<ad_id: string, clicks: long>>", "append", "None")


# Ship this module with the task by value, so Python workers need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
