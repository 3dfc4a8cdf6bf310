"""Orders and lines find the version valid on their day, however many versions a key has."""

import datetime as dt

from pyspark.sql import functions as F

from starcheck.operators import star

FIRST = dt.date(2010, 1, 1)


def test_lines_of_a_product_with_thousands_of_versions(spark):
    # Made-up history: product 1 changes daily for 5,000 days, product 2 never, product 3 ends after ten days.
    daily = spark.range(5000).selectExpr(
        "1L AS Product_ID", "id AS Product_SK", f"date_add(DATE'{FIRST}', CAST(id AS INT)) AS Effective_From",
        f"IF(id < 4999, date_add(DATE'{FIRST}', CAST(id AS INT) + 1), NULL) AS Effective_To",
    )
    others = spark.createDataFrame(
        [(2, -2, FIRST, None), (3, -3, FIRST, FIRST + dt.timedelta(10))], daily.schema
    )
    dim = daily.unionByName(others)
    blocks = {r.Product_ID: (r.n, r.most) for r in star.version_blocks(dim, "Product_ID", "Product_SK").groupBy("Product_ID").agg(
        F.count("*").alias("n"), F.max(F.size("versions")).alias("most")).collect()}
    assert blocks == {1: (71, 71), 2: (1, 1), 3: (1, 1)}

    fact = spark.range(-1, 5100).selectExpr("id AS Order_ID", f"CAST(date_add(DATE'{FIRST}', CAST(id AS INT)) AS TIMESTAMP_NTZ) AS Order_Date")
    lines = fact.select("Order_ID", F.explode(F.expr("sequence(1L, 3L)")).alias("Product_ID"), F.lit(1).cast("long").alias("Quantity"))
    found = {(r.Order_ID, r.Product_ID): (r.Product_SK, r.reason) for r in star.resolve_lines(lines, fact, dim).collect()}
    missing = (None, "no_product_version")
    assert len(found) == 3 * 5101
    for day in range(-1, 5100):
        assert found[day, 1] == (missing if day < 0 else (min(day, 4999), None))
        assert found[day, 2] == (missing if day < 0 else (-2, None))
        assert found[day, 3] == (missing if not 0 <= day < 10 else (-3, None))
