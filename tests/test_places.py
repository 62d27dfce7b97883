"""Distances and groups agree with comparing every pair, also at the poles, the date line and crowded places."""

import math
import random

import pytest

from geomart.operators.components import components
from geomart.operators.places import distinct_fires, match_incidents
from geomart.operators.proximity import REACH, in_blocks, near_counts, with_groups

POINTS = "day date, latitude double, longitude double"
CENTRES = [(0.0, 0.0), (89.999, 20.0), (-90.0, 0.0), (48.1, 179.999), (70.2, -180.0), (45.0, 30.0)]


def plain_km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def scattered(rng, count, km):
    """Points within a few times ``km`` of the centres."""
    out = []
    for _ in range(count):
        lat, lon = rng.choice(CENTRES)
        reach = 3 * km / 111.2
        new_lat = max(-90.0, min(90.0, lat + rng.uniform(-reach, reach)))
        width = min(180.0, reach / max(1e-6, math.cos(math.radians(new_lat))))
        new_lon = (lon + rng.uniform(-width, width) + 180) % 360 - 180
        out.append((round(new_lat, 5), round(new_lon, 5)))
    return out


def test_near_counts_match_all_pairs(spark):
    import datetime as dt

    rng = random.Random(1)
    days = [dt.date(2025, 6, 1), dt.date(2025, 6, 2), None]
    places = [(rng.choice(days), *p) for p in scattered(rng, 150, 10)] + [(days[0], 91.0, 0.0), (days[0], None, 1.0)]
    points = [(rng.choice(days), *p) for p in scattered(rng, 300, 10)] + [(days[0], 45.0, 181.0)]
    points += [(d, a, b) for d, a, b in places[:20] for _ in range(2)]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in near_counts(
        spark.createDataFrame(places, POINTS), spark.createDataFrame(points, POINTS), 10.0).collect()}
    expected = {}
    for day, lat, lon in places:
        if day and lat is not None and abs(lat) <= 90:
            near = [km for d, a, b in points if d == day and a is not None and abs(a) <= 90 and abs(b) <= 180
                    and (km := plain_km((lat, lon), (a, b))) <= 10]
            if near:
                expected[day, lat, lon] = (len(near), pytest.approx(min(near), abs=1e-9))
    assert found == expected and len(found) > 20


def plain_groups(points, km):
    """The index of the first point of each point's group."""
    label = list(range(len(points)))

    def first(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, (day, *a) in enumerate(points):
        for j, (other, *b) in enumerate(points[:i]):
            if day == other and plain_km(a, b) <= km:
                low, high = sorted((first(i), first(j)))
                label[high] = low
    return [first(i) for i in range(len(points))]


def test_groups_match_all_pairs(spark):
    import datetime as dt

    rng = random.Random(2)
    day = [dt.date(2025, 6, 1), dt.date(2025, 6, 2)]
    points = [(rng.choice(day), *p) for p in scattered(rng, 400, 3)]
    points += [(day[0], 10.0, round(10 + i * 0.0089, 5)) for i in range(60)]  # a long chain
    points += [(day[1], round(20 + rng.uniform(0, 0.01), 5), round(20 + rng.uniform(0, 0.01), 5)) for _ in range(150)]
    points += points[:5]
    df = spark.createDataFrame([(*p, i) for i, p in enumerate(points)], POINTS + ", i int")
    found = {r.i: r["group"] for r in with_groups(df, 1.0).collect()}
    expected = plain_groups(points, 1.0)
    assert len(found) == len(points)
    assert len(set(zip((found[i] for i in range(len(points))), expected))) == len(set(expected)) == len(set(found.values()))


def test_cells_meet_their_neighbours_in_few_copies(spark):
    cells = spark.range(64 * 64).selectExpr("CAST(id % 64 AS int) - 32 AS x", "CAST(id / 64 AS int) - 32 AS y", "5 AS z")
    copies = in_blocks(cells, (REACH, 0), (REACH, REACH), (REACH, REACH))
    assert cells.count() < copies.count() < 2 * cells.count()


def test_components_of_random_graphs(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(50)]
    links += [(5, 5), (2000, 2000)] + [(3000, 3001 + i) for i in range(40)]
    least = {n: n for pair in links for n in pair}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found.get(n, n) == root for n, root in least.items()) and 2000 not in found
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_every_incident_and_detection_counts_once(spark, data_root):
    from geomart.plans.workspace import workspace

    ws = workspace(spark, f"{data_root}/odd")
    events, fires = ws.silver_events(), ws.silver_detections()
    matched = match_incidents(events, fires, "2025-06-01", 30, 10.0)
    window = events.where("event_date BETWEEN '2025-06-01' AND '2025-06-30' AND latitude IS NOT NULL AND longitude IS NOT NULL")
    assert matched.count() == window.count() and matched.where("(n_fires = 0) <> (nearest_km IS NULL)").count() == 0
    grouped = distinct_fires(fires, 1.0).groupBy().sum("n_detections").first()[0]
    assert grouped == fires.where("acq_datetime IS NOT NULL").count()
