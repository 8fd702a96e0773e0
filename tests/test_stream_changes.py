"""Corrected demands and joined streams: any order of arrival gives the batch result, across restarts."""

import datetime as dt
import itertools
import random
import re
import time

from pyspark.sql import functions as F

from rakecast import schemas
from rakecast.operators import extract as ex
from rakecast.operators import series as se
from rakecast.streaming import changes as ch
from rakecast.streaming import flows

D = dt.datetime
SPAN = ("2020-01-01", "2020-12-31", "2020-01-01")


def header(n, raised, met=None, origin="A", qty=5, commodity="CEMT", gauge=1):
    return (f"D{n}", "BOX", "a", "b", raised, None, met, "M", origin, origin, commodity, qty, gauge, None)


def tables(spark):
    stations = spark.createDataFrame([(c, "Z", "Y", c, None) for c in "ABC"], schemas.STATIONS)
    legs = spark.createDataFrame([(f"D{n}", k, "B", 10) for n in range(40) for k in range(1, 2 + n % 3)] + [("D0", 9, "nowhere", 1)], schemas.LEGS)
    return stations, legs


def test_corrections_in_any_order(spark, tmp_path):
    # each demand: first guess, moved and met later, sometimes withdrawn or no longer of the commodity
    rng, last, every = random.Random(1), [], []
    for n in range(36):
        versions = [(*header(n, D(2020, 5, 1 + n % 4), None, "A", 7), 1, False), (*header(n, D(2020, 5, 2), D(2020, 5, 3 + n % 3), "B", None if n % 7 == 0 else n), 2, False)]
        if n % 5 == 0:
            versions.append((*header(n, D(2020, 5, 2)), 3, True))
        elif n % 5 == 1:
            versions.append((*header(n, D(2020, 5, 2), commodity="COAL"), 3, False))
        else:
            last.append(versions[-1][:14])
        orders = list(itertools.permutations(versions))
        every.append([*orders[n % len(orders)], rng.choice(versions)])
    stations, legs = tables(spark)
    counts = ch.legs_per_demand(legs, stations)
    src, table, cp = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "cp")
    for wave in itertools.zip_longest(*every):
        spark.createDataFrame([r for r in wave if r], ch.CHANGES).coalesce(1).write.mode("append").parquet(src)
        ch.start_demand_changes(flows.read_stream(spark, src, ch.CHANGES), counts, stations, table, cp, *SPAN).awaitTermination()
    rows = ex.extract_demand(spark.createDataFrame(last, schemas.HEADER), legs, stations, *SPAN)
    batch = se.movements(rows).where("day is not null").groupBy("station", "day").sum("demand", "met")
    got = sorted(map(tuple, ch.current_sums(spark, table).collect()))
    assert got == sorted(map(tuple, batch.collect())) and {r[0] for r in got} == {"Z/Y/B"}


def test_a_small_batch_does_not_shuffle_all_earlier_changes(spark, tmp_path):
    table, day, other = str(tmp_path / "changes"), dt.date(2020, 5, 1), dt.date(2020, 5, 2)
    ids = spark.range(20_000).select(F.format_string("D%d", "id").alias("demand_id"))
    history = ids.select("demand_id", F.lit(1).alias("change"), F.lit("A").alias("station"), F.lit(day).alias("raised"),
                         F.lit(None).cast("date").alias("met"), F.lit(5).cast("bigint").alias("qty"))
    # moved, twice in the batch; repeated; without an id; new without legs; new with legs
    batch = [("D1", 2, "B", other, None, 7), ("D1", 2, "B", other, None, 7), ("D2", 1, "A", day, None, 5),
             (None, 1, "A", day, None, 1), ("none", 1, "A", day, None, 1), ("new", 1, "A", other, other, None)]
    for k, rows in enumerate((history, spark.createDataFrame(batch, ch.COUNTED_SCHEMA).fillna(0, "qty"))):
        flows.store_batch(rows, table, k, ch.COUNTED_SCHEMA, ch.newest_changes)
    ids.union(spark.createDataFrame([("new",)], "demand_id string")).withColumn("legs", F.lit(2).cast("bigint")).write.parquet(str(tmp_path / "legs"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        stored, changed = (read(spark, table, ch.COUNTED_SCHEMA, 1) for read in (flows.stored_since_merge, flows.stored_in))
        moved = ch.moves(stored, changed, 1, spark.read.parquet(str(tmp_path / "legs")))
        plan = moved._jdf.queryExecution().executedPlan().toString()
        got = sorted(map(tuple, moved.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert re.search(r"BroadcastHashJoin .*LeftSemi", plan)
    assert got == [("A", day, -10, 0, -2), ("A", other, 0, 0, 2), ("A", other, 0, 0, 2), ("B", other, 14, 0, 2)]


def test_many_demands_take_little_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(flows, "MERGE_EVERY", 1)
    n, folders = 90_000, [str(tmp_path / name) for name in ("sums", "cp")]
    stations, legs = tables(spark)[0], spark.range(n).select(F.format_string("D%d", "id").alias("demand_id"), F.lit(2).cast("bigint").alias("legs"))
    one = spark.createDataFrame([(*header(0, D(2020, 5, 1), D(2020, 5, 2)), 1, False)], ch.CHANGES).drop("demand_id", "change", "withdrawn")
    began = time.monotonic()
    for change, withdrawn in ((1, False), (2, True)):
        rows = legs.where("crc32(demand_id) % 3 = 0") if withdrawn else legs
        rows = rows.drop("legs").crossJoin(one).withColumns({"change": F.lit(change), "withdrawn": F.lit(withdrawn)})
        rows.write.mode("append").parquet(str(tmp_path / "in"))
        ch.start_demand_changes(flows.read_stream(spark, str(tmp_path / "in"), ch.CHANGES), legs, stations, *folders, *SPAN).awaitTermination()
    left = 2 * 5 * legs.where("crc32(demand_id) % 3 != 0").count()
    assert sorted(map(tuple, ch.current_sums(spark, folders[0]).collect())) == [("Z/Y/A", D(2020, 5, 1).date(), left, 0), ("Z/Y/A", D(2020, 5, 2).date(), 0, left)]
    assert time.monotonic() - began < 60


def test_headers_and_legs_wait_for_each_other(spark, tmp_path):
    headers = [header(n, D(2020, 3, 1 + n % 20), gauge=1 + (n % 9 == 0)) for n in range(50)]
    stations, legs = tables(spark)
    legs = legs.unionAll(legs.where("demand_id = 'D3'")).collect()
    rng = random.Random(2)
    rng.shuffle(headers)
    rng.shuffle(legs)
    names = {"headers": (headers, schemas.HEADER), "legs": (legs, schemas.LEGS)}
    for k in range(3):
        for name, (rows, schema) in names.items():
            spark.createDataFrame(rows[k::3], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        streams = [flows.read_stream(spark, str(tmp_path / n), schema) for n, (_, schema) in names.items()]
        ch.start_extract(*streams, stations, str(tmp_path / "out"), str(tmp_path / "cp"), *SPAN).awaitTermination()
    batch = ex.extract_demand(*(spark.createDataFrame(r, s) for r, s in names.values()), stations, *SPAN)
    got = sorted(map(repr, ch.extracted_rows(spark, str(tmp_path / "out")).collect()))
    assert len(got) > 60 and got == sorted(map(repr, batch.collect()))
