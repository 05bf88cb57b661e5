"""Date helpers give UTC answers whatever the session's time zone."""

import datetime as dt

from pyspark.sql import functions as F

from stratum.functions.dates import (format_utc_text, parse_utc_text, strict_iso_date, utc_date,
                                     utc_hour_start, utc_instant)
from stratum.functions.money import exact_sum


def test_utc_helpers_ignore_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(
            utc_date(utc_instant("2026-03-08 02:30:00")).alias("d"),
            utc_date(utc_instant("2026-12-31 23:59:59.999999")).alias("eoy"),
            F.unix_micros(utc_hour_start(utc_instant("2026-03-08 06:59:59"))).alias("h"),
            format_utc_text(parse_utc_text(F.lit("2026-11-30 12:00:00.25"))).alias("text"),
            F.unix_micros(parse_utc_text(F.lit("1970-01-01 00:00:00"))).alias("epoch")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["d"] == dt.date(2026, 3, 8) and row["eoy"] == dt.date(2026, 12, 31)
    assert row["h"] == int(dt.datetime(2026, 3, 8, 6, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert row["text"] == "2026-11-30 12:00:00.250000" and row["epoch"] == 0


def test_strict_dates_and_exact_sums(spark):
    df = spark.createDataFrame([("2024-02-29", 0.1), ("2023-02-29", 0.2), (" 2024-01-01", None),
                                ("2024-1-01", 0.7)], "t string, a double")
    dates = [r[0] for r in df.select(strict_iso_date(F.col("t"))).collect()]
    assert dates == [dt.date(2024, 2, 29), None, None, None]
    assert df.agg(exact_sum(F.col("a"))).first()[0] == 1.0
    assert df.where(F.lit(False)).agg(exact_sum(F.col("a"))).first()[0] is None
