"""Small tables for the tests, written where jobs read them."""


def save(spark, folder, name, rows, schema, files=3):
    """Write rows as a table under the folder."""
    spark.createDataFrame(rows, schema).repartition(files).write.parquet(f"{folder}/{name}.parquet")
