import datetime as dt
import random

from pyspark.sql import functions as F

from fxlake.operators.ordering import previous_in_order


def test_previous_in_order_matches_shift(spark):
    rng = random.Random(3)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for i in range(3000):
        # one hot key with most rows, spread over days with gaps, plus a few sparse keys
        key = "hot" if rng.random() < 0.8 else rng.choice(["a", "b", "c"])
        t = start + dt.timedelta(days=rng.choice([0, 1, 2, 5, 9, 30]), seconds=rng.randint(0, 86399))
        rows.append((key, t, i, rng.random()))
    df = spark.createDataFrame(rows, "k string, t timestamp, id long, v double")
    got = previous_in_order(df, ["k"], ["t", "id"], ["id", "v"], F.to_date("t")).collect()
    got = {r.id: (r.prev_id, r.prev_v) for r in got}
    pdf = df.toPandas().sort_values(["k", "t", "id"])
    pdf["pid"] = pdf.groupby("k")["id"].shift()
    pdf["pv"] = pdf.groupby("k")["v"].shift()
    for r in pdf.itertuples():
        want = (None, None) if r.pid != r.pid else (int(r.pid), r.pv)
        assert got[r.id] == want
