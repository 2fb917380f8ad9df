"""Common event paths against a search of every visit for every path; the events are made up."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from lumberyard.operators import paths


def all_paths(names, longest=5):
    return {tuple(p) for n in range(2, longest + 1) for p in itertools.combinations(names, n)}


def test_shortened_sequences_keep_every_path():
    rng = random.Random(4)
    for _ in range(300):
        names = rng.choices("abcd"[:rng.randint(1, 4)], k=rng.randint(0, 24))
        short = paths.shortened(names, 3)
        assert all_paths(names, 3) == all_paths(short, 3)
        # Any cut into pieces that are shortened on their own gives the same paths.
        cut = rng.randint(0, len(names))
        joined = paths.shortened(names[:cut], 3) + paths.shortened(names[cut:], 3)
        assert all_paths(names, 3) == all_paths(joined, 3)
    assert len(paths.shortened(list("abcde") * 20_000)) < 200


def test_common_paths_equal_brute_force(spark):
    rng = random.Random(5)
    events, line = [], 0
    for device in range(40):
        # Near the border of two spans.
        time = paths.SPAN_MS - rng.choice([0, 1, 600_000, 2_000_000])
        for _ in range(rng.choice([1, 3, 12, 30])):
            # Steps on either side of the silence that ends a visit, and events at the same moment.
            time += rng.choice([0, 0, 1000, 9_999, 250_000, 600_000, 600_001])
            line += 1
            events.append((f"d{device}", str(time), rng.randint(0, 5) + 10 * line, rng.randint(0, 2), rng.choice("abcde")))
    events += [(None, "5", 1, 0, "a"), ("", "5", 1, 0, "a"), ("d1", "soon", 1, 0, "a"), ("d1", None, 1, 0, "a")]
    df = spark.createDataFrame(events, "mid string, ett string, line_id long, event_pos int, event_name string").repartition(3)

    visits, last = [], {}
    for mid, ett, _, _, name in sorted((e for e in events if e[0] and e[1] and e[1].isdigit()),
                                       key=lambda e: (e[0], int(e[1]), e[2], e[3])):
        if mid not in last or int(ett) - last[mid] > 600_000:
            visits.append([])
        visits[-1].append(name)
        last[mid] = int(ett)
    held = Counter(p for v in visits for p in all_paths(v))
    want = {p: (n, n / len(visits)) for p, n in held.items() if n * 10 >= len(visits)}

    got = {tuple(r["path"]): (r["sessions"], r["share"]) for r in paths.common_paths(paths.visits(df), one_in=10).collect()}
    assert got == want and len({len(p) for p in want}) > 2
    assert not paths.common_paths(paths.visits(df.limit(0))).collect()


def test_long_visits_are_shortened_on_the_way(spark):
    events = [("hot", str(i * 7), i, 0, "abc"[i % 3]) for i in range(9_000)]
    df = spark.createDataFrame(events, "mid string, ett string, line_id long, event_pos int, event_name string")
    (visit,) = paths.visits(df).collect()
    assert (visit["first"], visit["last"]) == (0, 8_999 * 7) and len(visit["names"]) < 30


def test_every_event_is_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def time(i):
        read.add(1)
        return str(i * 1000)

    events = spark.range(500).repartition(2).select(F.lit("d").alias("mid"), time("id").alias("ett"), F.col("id").alias("line_id"),
                                                    F.lit(0).alias("event_pos"), F.lit("a").alias("event_name"))
    paths.visits(events)
    assert read.value == 500
