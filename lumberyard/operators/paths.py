"""Sequences of event kinds that many visits have in common.

A visit may hold a large share of all events, so it is never gathered as a list.  Events
are read in order of time within short slices, each in a task of its own, and a slice hands
on a shortened sequence that contains exactly the same paths; the sequences of a device's
slices are then joined to visits, a few hours at a time, and shortened in the same way.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumberyard.functions.jsonmaps import parsed_rows
from lumberyard.functions.text import is_digits
from lumberyard.sources.tables import stored

LONGEST = 5
#: Sequences are shortened each time they have grown by so many events.
ROOM = 1000
SLICE_MS = 10_000
#: Visits are first joined within spans of time; a multiple of the slice.
SPAN_MS = 21_600_000
PIECES = "mid string, first long, last long, names array<string>"


def shortened(names: Sequence[str], longest: int = LONGEST) -> list[str]:
    """``names`` without those that no path of up to ``longest`` names needs.

    A path is looked for by taking the earliest match of each of its names in turn.  The depth
    of a place is the least number of names after which that search can stand there; a place
    deeper than ``longest`` is never reached.  What is left has at most as many places as
    there are paths, however long the visit."""
    if len(names) <= longest:
        return list(names)
    # Of each name, the least depth of all places from which its next place would be found.
    depth: dict[str, int] = {}
    kept = []
    for name in names:
        here = depth.get(name, 0) + 1
        if here <= longest:
            kept.append(name)
            for other, least in depth.items():
                if here < least:
                    depth[other] = here
        depth[name] = here
    return kept


def _joined(same: Callable[[tuple, tuple], bool]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Joins neighbouring pieces (``mid``, ``first``, ``last``, ``names``) that are the ``same`` visit or slice."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, names, limit = None, [], ROOM
        for batch in batches:
            done = []
            for piece in batch.itertuples(index=False, name=None):
                if held is not None and same(held, piece):
                    held = (held[0], held[1], piece[2])
                else:
                    if held is not None:
                        done.append((*held, shortened(names)))
                    held, names, limit = piece[:3], [], ROOM
                names.extend(piece[3])
                if len(names) > limit:
                    names = shortened(names)
                    limit = len(names) + ROOM
            yield pd.DataFrame(done, columns=["mid", "first", "last", "names"])
        if held is not None:
            yield pd.DataFrame([(*held, shortened(names))], columns=["mid", "first", "last", "names"])
    return run


def visits(events: DataFrame, gap_ms: int = 600_000, slice_ms: int = SLICE_MS) -> DataFrame:
    """Visits of each device (``mid``, ``first``, ``last``) with the shortened ``names`` of their events.

    A new visit begins after more than ``gap_ms`` of silence; ``slice_ms`` is no longer than that.
    Events without a device or a time belong to no visit."""
    time = F.when(is_digits(F.col("ett"), 1, 18), F.col("ett").cast("bigint"))
    timed = parsed_rows(events, [], F.struct("mid", time.alias("first"), "line_id", "event_pos", "event_name"),
                        lambda r: (r["mid"] != "") & r["first"].isNotNull(), "r").select("r.*")
    pieces = (timed.repartition("mid", F.floor(F.col("first") / slice_ms)).sortWithinPartitions("mid", "first", "line_id", "event_pos")
              .select("mid", "first", F.col("first").alias("last"), F.array("event_name").alias("names"))
              .mapInPandas(_joined(lambda a, b: a[0] == b[0] and a[1] // slice_ms == b[1] // slice_ms), PIECES))
    span = F.floor(F.col("first") / SPAN_MS)
    joined = stored(pieces.repartition("mid", span).sortWithinPartitions("mid", "first")
                    .mapInPandas(_joined(lambda a, b: a[0] == b[0] and a[1] // SPAN_MS == b[1] // SPAN_MS and b[1] - a[2] <= gap_ms),
                                 PIECES), "visits")
    # Only a visit near the border of its span can go on in another one.
    near = (F.col("first") % SPAN_MS <= gap_ms) | (SPAN_MS - F.col("last") % SPAN_MS <= gap_ms)
    return joined.where(~near).unionAll(joined.where(near).repartition("mid").sortWithinPartitions("mid", "first")
                                        .mapInPandas(_joined(lambda a, b: a[0] == b[0] and b[1] - a[2] <= gap_ms), PIECES))


def contained(names: Sequence[str], length: int, known: set[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """Paths of ``length`` names in ``names`` whose shorter beginnings and whose ending are all ``known``."""
    following: list[dict[str, int]] = [{}]
    for place in range(len(names), 0, -1):
        following.append({**following[-1], names[place - 1]: place})
    following.reverse()
    ends = {(): 0}
    for size in range(1, length + 1):
        ends = {path + (name,): place for path, end in ends.items() for name, place in following[end].items()
                if (size == 1 or path[1:] + (name,) in known) and (size == length or path + (name,) in known)}
    return set(ends)


def _counted(length: int, known: set[tuple[str, ...]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for names, n in zip(batch["names"], batch["n"]):
                for path in contained(names, length, known):
                    held[path] += n
        yield pd.DataFrame({"path": pd.Series(map(list, held), dtype="object"), "sessions": pd.Series(held.values(), dtype="int64")})
    return run


def common_paths(found: DataFrame, one_in: int = 100, longest: int = LONGEST) -> DataFrame:
    """Paths of two to ``longest`` names in at least one in ``one_in`` visits, with ``sessions`` and ``share``.

    ``found`` has the ``names`` of each visit; other events may lie between those of a path.
    A path can only be common if it is so without its first and without its last name, so each
    length is counted from the common paths of the length before.  These alone are sent to all
    tasks: part of the result, at most ``one_in`` times as many as a visit contains on average."""
    # Most visits are short and alike: each sequence is searched once.
    sequences = stored(found.groupBy("names").agg(F.count("*").alias("n")), "sequences")
    total = sequences.agg(F.sum("n")).first()[0] or 0
    known: set[tuple[str, ...]] = set()
    common = None
    for length in range(1, longest + 1):
        level = stored(sequences.mapInPandas(_counted(length, known), "path array<string>, sessions long").groupBy("path")
                       .agg(F.sum("sessions").alias("sessions")).where(F.col("sessions") * one_in >= total), "paths")
        known |= {tuple(row["path"]) for row in level.select("path").toLocalIterator()}
        if length > 1:
            common = level if common is None else common.unionAll(level)
    return common.withColumn("share", F.col("sessions") / F.lit(total))
