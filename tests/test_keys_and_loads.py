"""Keys stay gapless for any spread of the ordering number, and loads only ever add."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import landing
from wxstar import schemas
from wxstar.operators import keys
from wxstar.plans import growing
from wxstar.sources.tables import read_daily_raw, table_path


def test_one_far_out_number_does_not_gather_the_rows(spark):
    rows = spark.range(20_000).select((F.col("id") * 3).alias("seq")).union(
        spark.createDataFrame([(2**62,)], "seq bigint")
    )
    rows = rows.repartition(7)
    numbered = keys.number_rows(rows, ["seq"], "n")
    found = [(r.seq, r.n) for r in numbered.orderBy("seq").collect()]
    assert [n for _, n in found] == list(range(1, 20_002))
    assert found[-1] == (2**62, 20_001)


def test_numbering_moves_no_row_after_dealing(spark):
    numbered = keys.number_rows(spark.range(1000).withColumnRenamed("id", "seq"), ["seq"], "n")
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    # The only window runs over the sizes of the ranges.
    assert "row_number" not in plan
    assert numbered.where("n <> seq + 1").isEmpty()


def test_repeated_and_later_loads_keep_earlier_rows(spark, scratch_dir):
    raw = read_daily_raw(spark, table_path(landing("odd"), "daily_raw")).where("landed_at is not null")
    early = raw.where("arrival_seq % 2 = 0")
    assert growing.append_load(early, scratch_dir, 2024) > 0
    before = {tuple(r) for r in growing.read_table(spark, scratch_dir, "fact_weather").collect()}
    assert growing.append_load(early, scratch_dir, 2024) == 0
    growing.append_load(raw, scratch_dir, 2025)
    after = {tuple(r) for r in growing.read_table(spark, scratch_dir, "fact_weather").collect()}
    assert before < after
    assert sorted(r[0] for r in after) == list(range(1, len(after) + 1))


def _landed(spark, readings):
    """Landed rows of (arrival_seq, time, rain_sum, weather_code) of one place; all else is NULL."""
    rows = spark.createDataFrame(readings, "arrival_seq bigint, time string, rain_sum double, weather_code int")
    return rows.select(*[
        F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schemas.DAILY_RAW.fields
    ])


def test_a_load_reads_its_landed_rows_once(spark, scratch_dir):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    raw = _landed(spark, [(i, f"2024-01-{i:02d}", 1.0, 3) for i in range(1, 21)])
    assert growing.append_load(raw.mapInArrow(counted, raw.schema), scratch_dir, 2024) == 42
    assert read.value == 20


def test_later_loads_compare_readings_with_those_of_the_same_days(spark, scratch_dir):
    first = [(1, "2024-01-01", None, None), (2, "2024-01-02", 1.0, 3), (3, "2024-01-02", 1.0, 3), (4, None, 1.0, 3)]
    # Known with NULLs, known, revised, the same values on a new day, twice.
    later = [(5, "2024-01-01", None, None), (6, "2024-01-02", 1.0, 3), (7, "2024-01-02", None, 3)]
    later += [(8, "2024-01-03", 1.0, 3), (8, "2024-01-03", 1.0, 3)]
    growing.append_load(_landed(spark, first), scratch_dir, 2024)
    growing.append_load(_landed(spark, later), scratch_dir, 2025)
    assert growing.append_load(_landed(spark, [(9, "no day", 1.0, 3)]), scratch_dir, 2026) == 0
    facts = growing.read_table(spark, scratch_dir, "fact_weather").orderBy("fact_id")
    assert [(r.fact_id, r.load_year, r.date_id, r.rain_sum) for r in facts.collect()] == [
        (1, 2024, 1, None), (2, 2024, 2, 1.0), (3, 2025, 2, None), (4, 2025, 3, 1.0)
    ]
