from pyspark.sql import functions as F

from coinledger.functions import ids


def test_packed_ids_come_back_and_differ_as_the_ids_do(spark):
    texts = ["ab" * 32, "AB" * 32, "aB", "ab", "abc", "0abc", "", "x", "\x00", "\x01", "00", "01", "é", "tx-1", "a" * 31, "a" * 32, " ab", None]
    rows = spark.createDataFrame([(t,) for t in texts], "id string")
    found = ids.pack(rows.select("id", F.col("id").alias("p")), "p")
    assert found.where("id is not null").select("p").distinct().count() == len(texts) - 1
    back = found.select("id", ids.unpacked(F.col("p")).alias("back"), F.octet_length("p").alias("size")).collect()
    assert [r["back"] for r in back] == [r["id"] for r in back] == texts
    assert back[0]["size"] == 33
